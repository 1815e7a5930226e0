"""Exact percentiles per group without gathering a group into one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
in one task, so a group holding a third of the data would need a third of the
data in one executor.  Here the values are first counted per (group, value)
with map-side partial aggregation, then range-partitioned by (group, value)
so a large group is spread over many partitions.  Each distinct value's rank
range comes from a running count inside its partition plus the counts of the
earlier partitions of the same group (a table of one row per partition and
group).  The values at the ranks a percentile needs are then picked with a
filter, and linear interpolation between the two closest ranks gives the
same result as ``percentile``: position ``p × (n − 1)``, counted from 0.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str | Column,
    percentiles: Sequence[float],
    partitions: int | None = None,
    prefix: str = "p",
) -> DataFrame:
    """One row per group: the group columns, ``n`` and one column per percentile.

    NULL and NaN values are ignored.  Output columns are named
    ``{prefix}0, {prefix}1, ...`` in the order of ``percentiles``.
    """
    from vigil.sources.io import scratch_root

    spark = df.sparkSession
    scratch_root(spark)
    if not group_cols:
        whole = exact_percentiles(df.withColumn("__all", F.lit(0)), ["__all"], value, percentiles, partitions, prefix)
        return whole.drop("__all")
    groups = [f"__g{i}" for i in range(len(group_cols))]
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*[F.col(c).alias(g) for c, g in zip(group_cols, groups)], v.cast("double").alias("__v")).where(
        F.col("__v").isNotNull() & ~F.isnan("__v")
    )
    counts = vals.groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__c"))
    # Without a given number, Spark makes as many partitions as the values need.
    spread = [partitions] if partitions else []
    staged = (
        counts.repartitionByRange(*spread, *groups, "__v")
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # Running count inside each (partition, group); partitions split a large group.
    inner = Window.partitionBy("__pid", *groups).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumn("__cum", F.sum("__c").over(inner))
    # Counts of the earlier partitions of each group: one row per (partition, group).
    per_part = staged.groupBy("__pid", *groups).agg(F.sum("__c").alias("__pc"))
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "__pid", *groups, F.coalesce(F.sum("__pc").over(before), F.lit(0)).alias("__off"),
    )
    totals = per_part.groupBy(*groups).agg(F.sum("__pc").alias("n"))
    ranked = null_safe_join(local, offsets, ["__pid", *groups]).withColumn("__end", F.col("__off") + F.col("__cum"))
    ranked = ranked.withColumn("__start", F.col("__end") - F.col("__c"))
    wanted = totals
    for i, p in enumerate(percentiles):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        wanted = wanted.withColumn(f"__lo{i}", F.floor(pos).cast("long")).withColumn(f"__hi{i}", F.ceil(pos).cast("long")).withColumn(
            f"__fr{i}", pos - F.floor(pos)
        )
    picked = null_safe_join(ranked, wanted, groups)
    covers = []
    aggs = []
    for i in range(len(percentiles)):
        for end in ("lo", "hi"):
            hit = (F.col("__start") <= F.col(f"__{end}{i}")) & (F.col(f"__{end}{i}") < F.col("__end"))
            covers.append(hit)
            aggs.append(F.max(F.when(hit, F.col("__v"))).alias(f"__{end}v{i}"))
    any_cover = covers[0]
    for c in covers[1:]:
        any_cover = any_cover | c
    chosen = picked.where(any_cover).groupBy(*groups).agg(*aggs)
    result = null_safe_join(wanted, chosen, groups, "left")
    outs = []
    for i in range(len(percentiles)):
        lo, hi = F.col(f"__lov{i}"), F.col(f"__hiv{i}")
        outs.append((lo + F.col(f"__fr{i}") * (hi - lo)).alias(f"{prefix}{i}"))
    return result.select(*[F.col(g).alias(c) for g, c in zip(groups, group_cols)], F.col("n"), *outs)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys where NULL matches NULL (a NULL group is a group)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"{k}__r")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{k}__r"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"{k}__r" for k in keys])
