"""Discovery of columns that never, or hardly ever, exceed other columns of their table.

Numbers are compared with numbers, and dates and timestamps with each other.  All pairs of a table
are counted in one pass over it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _value(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    return F.when(~F.isnan(column), column) if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else column


def _utc_date(column: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(column) / 86_400_000_000).cast("int"))


def _comparable(a: T.StructField, b: T.StructField) -> tuple[Column, Column]:
    """Both columns in a form that ``<=`` compares: a timestamp meets a date by its UTC date."""
    sides = [_value(a), _value(b)]
    if isinstance(a.dataType, T.DateType) != isinstance(b.dataType, T.DateType):
        sides = [_utc_date(side) if isinstance(f.dataType, T.TimestampType) else side for side, f in zip(sides, (a, b))]
    return sides[0], sides[1]


def column_orders(df: DataFrame, least_support: float = 0.95) -> DataFrame:
    """One row per ordered pair of columns with ``lower_column <= upper_column`` in enough rows.

    ``compared_rows`` have a value in both columns (neither NULL nor NaN); ``support`` is the share
    of these that keep the order.  Numbers whose ranges don't overlap are left out, as their order
    says nothing.  Both directions appear if both have the support.
    """
    numbers = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    times = [f for f in df.schema.fields if isinstance(f.dataType, (T.DateType, T.TimestampType))]
    ranges, pairs = {}, []
    for f in numbers:
        ranges[f.name] = (f"low{len(ranges)}", f"high{len(ranges)}")
    bounds = [e for f in numbers for e in (F.min(_value(f)).alias(ranges[f.name][0]), F.max(_value(f)).alias(ranges[f.name][1]))]
    for k, (a, b) in enumerate([*combinations(numbers, 2), *combinations(times, 2)]):
        left, right = _comparable(a, b)
        overlap = F.lit(True)
        if a.name in ranges:
            (low_a, high_a), (low_b, high_b) = ranges[a.name], ranges[b.name]
            overlap = (F.col(low_a) <= F.col(high_b)) & (F.col(low_b) <= F.col(high_a))
        counted = F.struct(F.count_if(left <= right).alias("up"), F.count_if(left >= right).alias("down"), F.count_if(left.isNotNull() & right.isNotNull()).alias("rows"))
        pairs.append((a.name, b.name, f"pair{k}", counted, overlap))
    schema = "lower_column string, upper_column string, compared_rows bigint, support double"
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    counts = df.agg(*bounds, *[counted.alias(name) for _, _, name, counted, _ in pairs])
    orders = [
        F.struct(F.lit(lower).alias("lower_column"), F.lit(upper).alias("upper_column"), F.col(f"{name}.rows").alias("compared_rows"),
                 F.try_divide(F.col(f"{name}.{side}"), F.col(f"{name}.rows")).alias("support"), overlap.alias("overlap"))
        for a, b, name, _, overlap in pairs
        for lower, upper, side in ((a, b, "up"), (b, a, "down"))
    ]
    return counts.select(F.inline(F.array(*orders))).where(F.col("overlap") & (F.col("support") >= least_support)).drop("overlap")


def order_rules(orders: DataFrame) -> DataFrame:
    """The orders of :func:`column_orders`, with their ``table_name``, as rule rows of status proposed."""
    predicate = F.concat(F.lit("`"), "lower_column", F.lit("` <= `"), "upper_column", F.lit("`"))
    return orders.select(
        F.col("table_name").alias("rule_set"),
        F.concat_ws("_", "lower_column", F.lit("not_above"), "upper_column").alias("name"),
        F.lit("warn").alias("criticality"),
        F.lit("sql_expression").alias("function"),
        F.array("lower_column", "upper_column").alias("columns"),
        F.to_json(F.struct(predicate.alias("expression"))).alias("arguments"),
        F.lit(None).cast("string").alias("filter"),
        F.lit("proposed").alias("status"),
        "support",
    )
