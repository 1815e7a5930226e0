"""Column profiling, rule candidates and data-driven rule suggestions.

Statistics of every column come from one wide aggregate (exact distinct
counts included) and are reshaped to one row per column with ``inline``;
exact quartiles come from the distributed percentile routine, so a column's
values are never gathered into one task.  Only these per-column summaries reach the driver, to turn them
into rule candidates.
"""

from __future__ import annotations

from typing import Any, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.quantiles import exact_percentiles

STATS_SCHEMA = (
    "column_name string, data_type string, row_count bigint, null_count bigint, empty_count bigint, "
    "distinct_count bigint, min string, max string, mean double, stddev double, p25 double, p50 double, p75 double"
)

NESTED = (T.ArrayType, T.MapType, T.StructType)
ORDERED = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)


def _text(c: Column, dtype: T.DataType) -> Column:
    """Values as text: dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss in UTC, numbers plain."""
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _usable(c: Column, dtype: T.DataType) -> Column:
    """NULL for NaN, so aggregates skip it."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def profile_statistics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: counts, extremes as text, and for numbers mean, stddev and quartiles."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    distinct: list[Column] = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        dt = f.dataType
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(c == "") if isinstance(dt, T.StringType) else F.lit(0)).alias(f"e{i}"))
        if isinstance(dt, T.MapType):
            aggs.append(F.lit(None).cast("bigint").alias(f"d{i}"))
        else:
            distinct.append(F.count_distinct(c).alias(f"d{i}"))
        if isinstance(dt, ORDERED) and not isinstance(dt, NESTED):
            u = _usable(c, dt)
            aggs.append(F.min(u).alias(f"lo{i}"))
            aggs.append(F.max(u).alias(f"hi{i}"))
        if isinstance(dt, T.NumericType):
            u = _usable(c, dt).cast("double")
            aggs.append(F.avg(u).alias(f"mu{i}"))
            aggs.append(F.stddev_samp(u).alias(f"sd{i}"))
    # Distinct counts get their own aggregate: mixed with the others, Spark's
    # rewrite would copy every other aggregate's input once per distinct column.
    wide = df.agg(*aggs)
    if distinct:
        wide = wide.crossJoin(df.agg(*distinct))
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    if numeric:
        long = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("double").alias("x")) for c in numeric]))
        )
        quartiles = exact_percentiles(long, ["c"], "x", [0.25, 0.5, 0.75])
        wide = wide.crossJoin(
            quartiles.groupBy().pivot("c", numeric).agg(F.first(F.array("p0", "p1", "p2")))
        )
    rows = []
    for i, f in enumerate(fields):
        dt = f.dataType
        ordered = isinstance(dt, ORDERED) and not isinstance(dt, NESTED)
        numeric_col = isinstance(dt, T.NumericType)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(dt.simpleString()).alias("data_type"),
                F.col("__rows").cast("bigint").alias("row_count"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
                F.col(f"e{i}").cast("bigint").alias("empty_count"),
                F.col(f"d{i}").cast("bigint").alias("distinct_count"),
                (_text(F.col(f"lo{i}"), dt) if ordered else F.lit(None).cast("string")).alias("min"),
                (_text(F.col(f"hi{i}"), dt) if ordered else F.lit(None).cast("string")).alias("max"),
                (F.col(f"mu{i}") if numeric_col else F.lit(None).cast("double")).alias("mean"),
                (F.col(f"sd{i}") if numeric_col else F.lit(None).cast("double")).alias("stddev"),
                (F.col(f"`{f.name}`")[0] if numeric_col else F.lit(None).cast("double")).alias("p25"),
                (F.col(f"`{f.name}`")[1] if numeric_col else F.lit(None).cast("double")).alias("p50"),
                (F.col(f"`{f.name}`")[2] if numeric_col else F.lit(None).cast("double")).alias("p75"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


CANDIDATE_SCHEMA = "column_name string, rule string, min_limit string, max_limit string, allowed array<string>"


def profile_candidates(
    df: DataFrame,
    max_list_values: int = 10,
    max_list_share: float = 0.05,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Candidate rules from statistics: completeness, ranges and small value lists.

    The statistics (one row per column) are collected to the driver; small
    value lists take one more aggregate with a bounded ``collect_set``.
    """
    spark = df.sparkSession
    stats_rows = {r["column_name"]: r for r in (stats or profile_statistics(df)).collect()}
    types = {f.name: f.dataType for f in df.schema.fields}
    out: list[tuple[Any, ...]] = []
    list_columns = []
    for name, dt in types.items():
        s = stats_rows[name]
        n = s["row_count"]
        if s["null_count"] == 0 and n > 0:
            if isinstance(dt, T.StringType) and s["empty_count"] == 0:
                out.append((name, "is_not_null_and_not_empty", None, None, None))
            else:
                out.append((name, "is_not_null", None, None, None))
        if isinstance(dt, (T.NumericType, T.DateType)) and s["min"] is not None:
            out.append((name, "is_in_range", s["min"], s["max"], None))
        if isinstance(dt, T.StringType):
            d = s["distinct_count"] or 0
            if 0 < d <= max_list_values and d <= max_list_share * n:
                list_columns.append(name)
    if list_columns:
        sets = df.agg(*[F.array_sort(F.collect_set(F.col(f"`{c}`"))).alias(c) for c in list_columns]).collect()[0]
        for c in list_columns:
            out.append((c, "is_in_list", None, None, list(sets[c])))
    return spark.createDataFrame(out, CANDIDATE_SCHEMA)


def candidates_to_rule_rows(candidates: DataFrame, rule_set: str, criticality: str = "error") -> DataFrame:
    """Candidate rules as rule-table rows (name ``column_rule``, arguments as JSON)."""
    args = (
        F.when(F.col("rule") == "is_in_range", F.to_json(F.struct(F.col("min_limit"), F.col("max_limit"))))
        .when(F.col("rule") == "is_in_list", F.to_json(F.struct(F.col("allowed"))))
        .otherwise(F.lit("{}"))
    )
    return candidates.select(
        F.lit(rule_set).alias("rule_set"),
        F.concat_ws("_", "column_name", "rule").alias("name"),
        F.lit(criticality).alias("criticality"),
        F.col("rule").alias("function"),
        F.lit(None).cast("string").alias("filter"),
        F.array("column_name").alias("columns"),
        args.alias("arguments"),
    )


SUGGESTION_SCHEMA = "column_name string, template string, support double, status string"


def suggest_rules(
    df: DataFrame,
    min_support: float = 0.99,
    tail: float = 0.001,
    max_list_values: int = 10,
    min_value_share: float = 0.01,
) -> DataFrame:
    """Propose templates per column and keep those the data supports.

    Templates: not_null, non_negative, upper_case, lower_case, in_range (between
    the ``tail`` and ``1 - tail`` exact percentiles) and in_list (values each
    held by at least ``min_value_share`` of non-NULL rows).  Two aggregate
    passes: the second needs the bounds and lists found by the first.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"nn{i}"))
        if isinstance(f.dataType, T.NumericType):
            aggs.append(F.count_if(c >= 0).alias(f"pos{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == F.upper(c)).alias(f"up{i}"))
            aggs.append(F.count_if(c == F.lower(c)).alias(f"low{i}"))
            aggs.append(F.count_distinct(c).alias(f"d{i}"))
    first = df.agg(*aggs).collect()[0]
    n = first["__rows"]
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    tails = {}
    if numeric:
        long = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("double").alias("x")) for c in numeric]))
        )
        tails = {r["c"]: (r["p0"], r["p1"]) for r in exact_percentiles(long, ["c"], "x", [tail, 1 - tail]).collect()}
    out = []
    second: list[Column] = []
    lists = []
    for i, f in enumerate(fields):
        nn = first[f"nn{i}"]
        if n:
            out.append((f.name, "not_null", nn / n))
        if not nn:
            continue
        if isinstance(f.dataType, T.NumericType):
            out.append((f.name, "non_negative", first[f"pos{i}"] / nn))
            q = tails.get(f.name)
            if q is not None and q[0] is not None:
                c = F.col(f"`{f.name}`").cast("double")
                second.append(F.count_if(c.between(float(q[0]), float(q[1]))).alias(f"in{i}"))
        if isinstance(f.dataType, T.StringType):
            out.append((f.name, "upper_case", first[f"up{i}"] / nn))
            out.append((f.name, "lower_case", first[f"low{i}"] / nn))
            if first[f"d{i}"] <= max_list_values:
                lists.append((i, f.name))
    if second:
        res = df.agg(*second).collect()[0]
        for i, f in enumerate(fields):
            if f"in{i}" in res.asDict():
                out.append((f.name, "in_range", res[f"in{i}"] / first[f"nn{i}"]))
    for i, name in lists:
        counts = df.where(F.col(f"`{name}`").isNotNull()).groupBy(f"`{name}`").count().collect()
        nn = first[f"nn{i}"]
        kept = sum(r["count"] for r in counts if r["count"] >= min_value_share * nn)
        out.append((name, "in_list", kept / nn))
    rows = [(c, t, float(s), "proposed") for c, t, s in out if s >= min_support]
    return spark.createDataFrame(rows, SUGGESTION_SCHEMA)
