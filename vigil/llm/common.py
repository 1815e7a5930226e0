"""What the corpus operators share: word hashes, held-out rows and stored intermediate tables.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, which is how
``bytes.split`` cuts; texts therefore reach the workers as Arrow binary, undecoded.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vigil.sources.io import job_dir

T = TypeVar("T")

#: Odd multiplier of the polynomial word-window hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared scratch folder and read it from there.

    Later steps then survive the loss of any executor without repeating the work, start from a short
    plan, and read only the columns they need.  The files stay, since the result is read lazily.
    """
    path = job_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def may_learn(doc_id: Column) -> Column:
    """True for documents whose labels a model may learn from; a null id is never used."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 != 2, F.lit(False))


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``df`` at most, chosen by a hash of ``key`` so that reruns agree."""
    rows = df.count()
    if rows <= most:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1_000_000)) < int(1_000_000 * most / rows))


def send_few_texts(spark: SparkSession, rows: int = 2_000) -> None:
    """Let the session send at most ``rows`` rows at once to Python workers.

    Spark's usual 10,000 rows take hundreds of megabytes in an executor when they hold whole texts.
    The setting stays, since the caller's table is computed later.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def return_memory() -> None:
    """Give freed memory back to the system, so that the next step of a long job starts from a small worker."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc keeps freed pages otherwise
    if trim:
        trim(0)


_held: list = [None, None]


def worker_state(key: object, make: Callable[[], T]) -> T:
    """The one object that a worker keeps from task to task; asking with a new key replaces it."""
    if _held[0] != key:
        if _held[1] is not None:  # free the old one before the new one is made
            _held[:] = None, None
            return_memory()
        _held[:] = key, make()
    return _held[1]


def free_worker() -> None:
    """Drop what an earlier step left in this worker, for steps that keep nothing."""
    worker_state(None, lambda: None)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.large_binary()).to_pylist()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _powers(base: int) -> Iterator[np.ndarray]:
    """Ever longer tables of the powers of ``base`` modulo 2**64."""
    size = 1 << 14
    while True:
        table = np.full(size, base, np.uint64)
        table[0] = 1
        yield np.multiply.accumulate(table)
        size *= 4


_tables = {BASE: [np.ones(1, np.uint64), _powers(BASE)], BASE_INVERSE: [np.ones(1, np.uint64), _powers(BASE_INVERSE)]}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of one of the two bases."""
    held = _tables[base]
    while len(held[0]) < n:
        held[0] = next(held[1])
    return held[0][:n]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, equal for equal runs wherever they start."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=sums[1:])
    runs = (sums[size:] - sums[:n]) * powers(BASE_INVERSE, n)
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    return runs ^ (runs >> np.uint64(32))


def settle_repeats(hashes: Sequence[np.ndarray], copies: Sequence[int]) -> tuple[list[np.ndarray], np.ndarray]:
    """Which hashes of a batch occur in it twice or more, per row, and a list of those hashes.

    A row stands for so many ``copies``.  Only the others need be compared with other batches, so no
    hash ever sends more than one row per batch into a shuffle, however common it is.
    """
    if not len(hashes):
        return [], np.empty(0, np.uint64)
    flat = np.concatenate(hashes)
    distinct, back = np.unique(flat, return_inverse=True)
    often = np.bincount(back, np.repeat(np.asarray(copies, float), [len(h) for h in hashes]), len(distinct)) > 1
    return np.split(often[back], np.cumsum([len(h) for h in hashes])[:-1]), distinct[often]


def found_elsewhere(rows: DataFrame, key: str) -> DataFrame:
    """Which unsettled hashes occur in another batch: ``key`` and the sorted positions ``at``.

    ``rows`` has ``open`` (hashes found once in their batch), ``open_at`` (their positions) and
    ``settled`` (hashes found more often, listed once per batch).
    """
    single = rows.select(F.col(key).alias("_key"), F.explode(F.arrays_zip("open", "open_at")).alias("_o")).select(F.col("_o.open").alias("_hash"), F.struct("_key", F.col("_o.open_at").alias("_at")).alias("_where"), F.lit(1).alias("_n"))
    several = rows.select(F.explode("settled").alias("_hash"), F.lit(None).alias("_where"), F.lit(2).alias("_n"))
    return (
        single.union(several)
        .groupBy("_hash")
        .agg(F.sum("_n").alias("_n"), F.collect_list("_where").alias("_where"))
        .where("_n > 1")
        .select(F.explode("_where").alias("_w"))
        .groupBy(F.col("_w._key").alias(key))
        .agg(F.sort_array(F.collect_set("_w._at")).alias("at"))
    )
