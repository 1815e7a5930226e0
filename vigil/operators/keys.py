"""Surrogate keys, repeatable samples and primary-key discovery."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOW_BITS = (1 << 33) - 1
#: Column combinations whose values a task counts at the same time; its memory grows with them.
COMBOS_A_PASS = 4


def dense_surrogate_keys(df: DataFrame, order: Sequence[Column], key_name: str = "row_num", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a global order without a single-partition window.

    Rows are range-partitioned by the order and sorted within each partition;
    the sorted data is checkpointed (so a lost executor cannot change it),
    each partition's row count is taken, and a row's number is its
    partition's offset plus its place in the partition.  Only one number per
    partition reaches the driver.
    """
    spark = df.sparkSession
    from vigil.sources.io import scratch_root

    scratch_root(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    staged = ordered.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("__mid"), 33)
    counts = dict(
        (r["pid"], r["n"])
        for r in staged.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets = []
    total = 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(total)
        total += counts.get(p, 0)
    if not offsets:
        return staged.drop("__mid").withColumn(key_name, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (pid + 1).cast("int"))
    local = F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))
    return staged.withColumn(key_name, offset + local + 1).drop("__mid")


def key_sample(df: DataFrame, key: Sequence[str], fraction: float, seed: int = 42) -> DataFrame:
    """A repeatable sample chosen by a hash of the key: copies are in or out together."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(buckets))
    return df.where(h < F.lit(int(round(fraction * buckets))))


@dataclass(frozen=True)
class KeyResult:
    success: bool
    key_columns: tuple[str, ...] | None
    row_count: int
    distinct_count: int | None
    candidates_checked: int


def _candidate_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
    ]


def discover_key(df: DataFrame, max_width: int = 3, sample_rows: int = 5_000) -> KeyResult:
    """The smallest column combination that identifies every row, verified over all rows.

    Search goes by width, and within a width by sorted column positions.  A combination with a NULL
    cannot be a key.  Nor can one that repeats among the first ``sample_rows`` rows read, which rules
    out most combinations; the others of a width are verified in their order, ``COMBOS_A_PASS`` in one
    pass over the table, until one holds.
    If whole rows repeat, no subset can be unique and the search stops at once.
    """
    cols = _candidate_columns(df)
    counts = df.agg(F.count(F.lit(1)), *[F.count_if(F.col(f"`{c}`").isNull()) for c in cols]).first()
    n = counts[0]
    if n == 0:
        return KeyResult(False, None, 0, None, 0)
    if _has_repeats(df):
        return KeyResult(False, None, n, None, 1)
    checked = 1
    usable = [c for c, nulls in zip(cols, counts[1:]) if nulls == 0]
    for width in range(1, max_width + 1):
        combos = list(combinations(usable, width))
        checked += len(combos)
        repeated = _repeated(df.limit(sample_rows), combos)
        combos = [c for i, c in enumerate(combos) if i not in repeated]
        for first in range(0, len(combos), COMBOS_A_PASS):
            together = combos[first : first + COMBOS_A_PASS]
            repeated = _repeated(df, together)
            if len(repeated) < len(together):
                return KeyResult(True, next(c for i, c in enumerate(together) if i not in repeated), n, n, checked)
    return KeyResult(False, None, n, None, checked)


def _repeated(df: DataFrame, combos: Sequence[tuple[str, ...]]) -> set[int]:
    """Which column combinations, by place in ``combos``, hold the same values in several rows.

    Values are compared by 128 bits of hashes, so that one pass serves combinations of any types.
    """
    if not combos:
        return set()
    columns = [[F.col(f"`{c}`") for c in combo] for combo in combos]
    digests = F.array(*[F.struct(F.lit(i).alias("combo"), F.xxhash64(*c).alias("a"), F.xxhash64(F.lit(1), *c).alias("b")) for i, c in enumerate(columns)])
    copies = df.select(F.inline(digests)).groupBy("combo", "a", "b").count().where("count > 1")
    return {r[0] for r in copies.select("combo").distinct().collect()}


def _has_repeats(df: DataFrame) -> bool:
    """Whether two whole rows are equal.

    Plain columns are compared by 128 bits of hashes, which take a fraction of the rows' memory.
    Hashes pass over NULLs, so each value goes with a mark that tells whether it is one.
    """
    plain = _candidate_columns(df)
    marked = [x for c in plain for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    nested = [F.to_json(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.MapType) else F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in plain]
    digests = df.select(F.xxhash64(F.lit(0), *marked).alias("a"), F.xxhash64(F.lit(1), *marked).alias("b"), *[c.alias(f"n{i}") for i, c in enumerate(nested)])
    repeated = digests.groupBy(*digests.columns).count().where("count > 1")
    return len(repeated.limit(1).collect()) > 0
