"""Removing passages that stand anywhere else in the corpus, by hashes of word windows.

A word goes if some window of ``window`` words around it also begins elsewhere.  That depends on
windows of one length only, so their hashes are counted; longest common runs need not be parsed, nor
does any task need an index of the whole corpus.  To look up few windows, short phrases picked by
their hash come first: every window holds at least one, and equal windows hold the same one.  Only
windows around phrases found twice are then looked up, so a span is found exactly to the word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import as_bytes, found_elsewhere, free_worker, send_few_texts, settle_repeats, store, window_hashes, word_hashes

PHRASE = 8


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``size`` consecutive values, by doubling."""
    done = 1
    while done * 2 <= size:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = size - done
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def picked_phrases(hashes: np.ndarray, window: int, phrase: int = PHRASE) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of phrases that have the smallest hash of some window that holds them."""
    found = window_hashes(hashes, phrase)
    reach = window - phrase + 1
    if len(found) < reach:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = _sliding(found, reach, np.minimum)
    edge = np.zeros(reach - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), reach, np.maximum) == found)
    return at, found[at]


def cover(starts: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that begins at one of ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + window, n), -1)
    return np.cumsum(steps[:n]) > 0


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    flat = np.concatenate(rows) if rows else np.empty(0)
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(kind.to_pandas_dtype(), copy=False), kind))


def _with_lists(columns: dict[str, pa.Array], positions: list[np.ndarray], hashes: list[np.ndarray], copies: list[int]) -> pa.RecordBatch:
    """A batch whose hashes are settled among themselves as far as possible."""
    often, settled = settle_repeats(hashes, copies)
    nothing = np.empty(0, np.uint64)
    lists = {
        "known": _lists([p[o] for p, o in zip(positions, often)], pa.int32()),
        "open": _lists([h[~o].view(np.int64) for h, o in zip(hashes, often)], pa.int64()),
        "open_at": _lists([p[~o] for p, o in zip(positions, often)], pa.int32()),
        "settled": _lists([(settled if k == 0 else nothing).view(np.int64) for k in range(len(hashes))], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns | lists)


LISTS = "known:array<int>,open:array<bigint>,open_at:array<int>,settled:array<bigint>"


@dataclass(frozen=True)
class Repeats:
    """What was found about each text, by ``_text_id``, its hash."""

    indexed: DataFrame  # a row per document: _id, n_words and the _digest of all its words
    copied: DataFrame  # texts of a window or more that several documents share: all their words go
    shortened: DataFrame  # other texts that lose words: _cut has n_removed, digest and kept_text


def find_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text", with_text: bool = False) -> Repeats:
    """Find every word covered by a ``window`` of words that also begins anywhere else.

    Windows are judged on the input, so all copies of a passage go.
    """
    send_few_texts(docs.sparkSession)
    named = docs.select(F.col(key).alias("_id"), F.xxhash64(text).alias("_text_id"), F.col(text).alias("_text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            first: dict[int, int] = {}
            copies, positions, hashes, counts, digests = [], [], [], [], []
            for k, (text_id, value) in enumerate(zip(batch["_text_id"].to_pylist(), as_bytes(batch["_text"]))):
                words = (value or b"").split()
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).digest())
                if (at := first.setdefault(text_id, k)) == k:
                    where, what = picked_phrases(word_hashes(words), window)
                else:  # a copy of an earlier row of the batch
                    copies[at] += 1
                    where, what = np.empty(0, np.int64), np.empty(0, np.uint64)
                copies.append(1)
                positions.append(where)
                hashes.append(what)
            columns = {"_id": batch["_id"], "_text_id": batch["_text_id"], "n_words": pa.array(counts, pa.int64()), "_digest": pa.array(digests, pa.binary())}
            yield _with_lists(columns, positions, hashes, copies)

    id_type = docs.schema[key].dataType.simpleString()
    indexed = store(named.mapInArrow(index, f"_id:{id_type},_text_id:bigint,n_words:bigint,_digest:binary,{LISTS}"))
    copied = store(indexed.where(F.col("n_words") >= window).groupBy("_text_id").count().where("count > 1").select("_text_id", F.lit(True).alias("_copied")))

    seeds = (
        found_elsewhere(indexed, "_text_id")
        .unionByName(indexed.where("size(known) > 0").select("_text_id", F.col("known").alias("at")))
        .groupBy("_text_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("_seeds"))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[int, int] = {}
            rows, copies, positions, hashes = [], [], [], []
            for k, (text_id, value) in enumerate(zip(batch["_text_id"].to_pylist(), as_bytes(batch["_text"]))):
                if text_id in first:
                    copies[first[text_id]] += 1
                    continue
                first[text_id] = len(rows)
                found = window_hashes(word_hashes(value.split()), window)
                seeds = batch["_seeds"][k].values.to_numpy()
                near = np.zeros(len(found) + 1, np.int64)  # windows that hold a phrase found elsewhere
                np.add.at(near, np.clip(seeds - (window - PHRASE), 0, len(found)), 1)
                np.add.at(near, np.minimum(seeds + 1, len(found)), -1)
                where = np.flatnonzero(np.cumsum(near[:-1]) > 0)
                rows.append(k)
                copies.append(1)
                positions.append(where)
                hashes.append(found[where])
            taken = batch.take(pa.array(rows, pa.int64()))
            yield _with_lists({name: taken[name] for name in ("_row", "_text_id", "_text")}, positions, hashes, copies)

    candidates = named.drop("_id").join(store(seeds), "_text_id").withColumn("_row", F.monotonically_increasing_id())
    looked_up = store(candidates.mapInArrow(look_up, f"_row:bigint,_text_id:bigint,_text:string,{LISTS}"))
    elsewhere = found_elsewhere(looked_up, "_row")

    @F.arrow_udf("struct<n_removed:bigint,digest:binary,kept_text:string>")
    def cut(texts: pa.Array, known: pa.Array, more: pa.Array) -> pa.Array:
        removed, digests, kept_texts = [], [], []
        for k, value in enumerate(as_bytes(texts)):
            words = value.split()
            starts = [x.values.to_numpy() for x in (known[k], more[k]) if x.is_valid]
            gone = cover(np.concatenate(starts).astype(np.int64), window, len(words))
            kept = b" ".join([words[i] for i in np.flatnonzero(~gone)])
            removed.append(int(gone.sum()))
            digests.append(hashlib.sha256(kept).digest())
            kept_texts.append(kept.decode("utf-8", "replace") if with_text else None)
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(digests, pa.binary()), pa.array(kept_texts, pa.string())], ["n_removed", "digest", "kept_text"])

    spans = looked_up.join(copied, "_text_id", "left_anti").join(elsewhere, "_row", "left").where("size(known) > 0 OR at IS NOT NULL")
    shortened = store(spans.select("_text_id", cut("_text", "known", "at").alias("_cut")))

    return Repeats(indexed, copied, shortened)


def measure_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words joined by one space) of every row.

    Null and empty texts have no words; a text shorter than the window keeps all of its own.
    """
    found = find_repeats(docs, window, key, text)
    n_removed = F.when(F.col("_copied"), F.col("n_words")).otherwise(F.coalesce("_cut.n_removed", F.lit(0)))
    digest = F.when(F.col("_copied"), F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.lower(F.hex(F.coalesce("_cut.digest", "_digest"))))
    rows = found.indexed.select("_id", "_text_id", "n_words", "_digest").join(found.copied, "_text_id", "left").join(found.shortened, "_text_id", "left")
    return rows.select(F.col("_id").alias(key), "n_words", n_removed.cast("long").alias("n_removed"), digest.alias("kept_sha256"))


def remove_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, all columns kept, without their repeated words; those left without a word are dropped.

    A text that loses words becomes its kept words joined by one space; others stay as they are,
    null and empty ones included.
    """
    found = find_repeats(docs, window, key, text, with_text=True)
    rows = docs.withColumn("_text_id", F.xxhash64(text)).join(found.copied, "_text_id", "left_anti").join(found.shortened, "_text_id", "left")
    kept = rows.withColumn(text, F.when(F.col("_cut").isNotNull(), F.col("_cut.kept_text")).otherwise(F.col(text)))
    return kept.where("_cut IS NULL OR _cut.kept_text <> ''").select(*docs.columns)
