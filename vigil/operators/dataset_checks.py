"""Dataset-level checks: uniqueness, references, aggregate bounds, SQL verdicts.

Each check computes a small verdict relation (one row per key, or one row in
all) and joins it back to the input so that every input row gets a verdict and
no row is added or dropped.  Verdicts are reduced to one row per key before the
join, so duplicate reference keys never multiply rows.  Aggregates use partial
(map-side) aggregation, so a hot key is pre-aggregated before any shuffle.

The join back has two steps.  The verdicts of the ``HOT_KEYS`` keys with the
most rows are broadcast, and the other verdicts are joined by key.  Rows that the
first step settled take part in the second one too, since a row is never
duplicated, but they are dealt out by their whole content and the partition they
come from, not by their key.  So no task receives a hot key's rows, however many
there are, nor all those that one partition holds.
Inputs of at most ``SMALL_INPUT`` bytes, which one task can read anyway, skip the first step.
"""

from __future__ import annotations

import re
import uuid
import warnings
from functools import reduce
from operator import and_, or_
from typing import Any, Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.rules import Check, Prepared, RunContext

# Aggregates offered without a warning.
CURATED_AGGREGATES = (
    "count",
    "sum",
    "avg",
    "min",
    "max",
    "stddev",
    "variance",
    "median",
    "mode",
    "skewness",
    "kurtosis",
    "percentile",
    "approx_percentile",
    "count_distinct",
    "approx_count_distinct",
)


def _scope(df: DataFrame, tag: str) -> Column:
    name = f"{tag}in_scope"
    return F.col(name) if name in df.columns else F.lit(True)


def _rows_in_scope(df: DataFrame, ctx: RunContext, tag: str) -> DataFrame:
    """The run's input rows that the rule's filter lets through."""
    source = _source(df, ctx)
    return source.where(_scope(source, tag))


def _source(df: DataFrame, ctx: RunContext) -> DataFrame:
    return df if ctx.source is None else ctx.source


def _row_count(df: DataFrame, tag: str, column: str) -> str | None:
    """The verdict column that counts a key's rows; with a filter it counts too few of them to be of use."""
    return None if f"{tag}in_scope" in df.columns else column


def _expr(df: DataFrame, column: str | Column) -> Column:
    if isinstance(column, Column):
        return column
    return F.col(f"`{column}`") if column in df.columns else F.expr(column)


#: Any key with more than a thousandth of the rows is among so many keys with the most rows.
HOT_KEYS = 1_000
SMALL_INPUT = 1 << 27


def _estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of the size, made from file sizes without reading any row."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_back(
    df: DataFrame,
    verdicts: DataFrame,
    keys: Sequence[str | Column],
    verdict_keys: Sequence[str],
    tag: str,
    source: DataFrame,
    null_safe: bool = True,
    rows: str | None = None,
) -> DataFrame:
    """Left-join a one-row-per-key verdict relation; every input row is kept once.

    ``source`` is the run's input.  Its keys with the most rows are read from the
    verdict column ``rows`` where there is one, and counted otherwise.  Streams,
    whose keys cannot be counted beforehand, take a plain join.
    """
    values = [c for c in verdicts.columns if c not in verdict_keys]
    names, hot_names = ([f"{tag}{kind}{i}" for i in range(len(keys))] for kind in "kh")
    verdict, hot_verdict, is_hot, place = (f"{tag}{c}" for c in ("verdict", "hot_verdict", "is_hot", "place"))
    by_key = verdicts.select(*[F.col(k).alias(n) for k, n in zip(verdict_keys, names)], F.struct(*values).alias(verdict))

    def equal(left: Sequence[Column], right: Sequence[str]) -> Column:
        pairs = [a.eqNullSafe(F.col(b)) if null_safe else a == F.col(b) for a, b in zip(left, right)]
        return reduce(and_, pairs)

    of_row = [_expr(df, k) for k in keys]
    if df.isStreaming or _estimated_bytes(source) <= SMALL_INPUT:
        joined, found = df.join(by_key, equal(of_row, names), "left"), F.col(verdict)
    else:
        if rows is not None:
            busiest = verdicts.orderBy(F.desc(rows)).limit(HOT_KEYS)
            hot = busiest.select(*[F.col(k).alias(n) for k, n in zip(verdict_keys, hot_names)], F.struct(*values).alias(hot_verdict))
        else:
            counted = source.groupBy(*[_expr(source, k).alias(n) for k, n in zip(keys, hot_names)]).count()
            busiest = counted.orderBy(F.desc("count")).limit(HOT_KEYS).drop("count")
            judged = by_key.join(F.broadcast(busiest), equal([F.col(n) for n in hot_names], names)).select(*names, F.col(verdict).alias(hot_verdict))
            hot = busiest.join(F.broadcast(judged), equal([F.col(n) for n in hot_names], names), "left").drop(*names)
        joined = df.join(F.broadcast(hot.withColumn(is_hot, F.lit(True))), equal(of_row, hot_names), "left")
        settled = F.col(is_hot).isNotNull()
        if not null_safe:  # a key with a NULL part matches nothing
            settled = reduce(or_, [k.isNull() for k in of_row], settled)
        # Content and partition number are the same when a task runs again, so a lost executor moves no row.
        simple = (T.NumericType, T.StringType, T.DateType, T.TimestampType)
        content = [F.col(f"`{f.name}`") for f in source.schema if f.name in df.columns and isinstance(f.dataType, simple)]
        dealt = F.pmod(F.hash(F.spark_partition_id(), *content), F.lit(1 << 30)) + 1
        joined = joined.withColumn(place, F.when(settled, dealt).otherwise(0))
        # Always zero, but no literal: the optimizer would turn that into a filter, and deal all rows by key.
        zero = F.pmod(F.hash(*names), F.lit(1))
        by_key = by_key.withColumn(f"{tag}zero", zero)
        joined = joined.join(by_key, equal(of_row, names) & (F.col(place) == F.col(f"{tag}zero")), "left")
        found = F.coalesce(hot_verdict, verdict)
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], found.alias(verdict)).select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.col(verdict)[c].alias(c) for c in values]
    )


def _dataset_check(function, columns, build, arguments=None, name_hint=None) -> Check:
    return Check(
        function=function,
        columns=tuple(str(c) for c in columns),
        build=build,
        kind="dataset",
        arguments=tuple(sorted((arguments or {}).items())),
        name_hint=name_hint,
    )


# --------------------------------------------------------------- uniqueness


def is_unique(columns: Sequence[str] | str, nulls_distinct: bool = True) -> Check:
    """Flags every row whose key occurs more than once.

    With ``nulls_distinct`` (the default) a key with a NULL part passes.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)

    def build(df: DataFrame, ctx: RunContext, tag: str) -> Prepared:
        keys = [_expr(df, c).alias(f"{tag}g{i}") for i, c in enumerate(cols)]
        names = [f"{tag}g{i}" for i in range(len(cols))]
        base = _rows_in_scope(df, ctx, tag).select(*keys)
        if nulls_distinct:
            base = base.where(" AND ".join(f"`{n}` IS NOT NULL" for n in names))
        counts = base.groupBy(*names).agg(F.count(F.lit(1)).alias(f"{tag}copies"))
        frame = join_back(df, counts, cols, names, tag, _source(df, ctx), not nulls_distinct, _row_count(df, tag, f"{tag}copies"))
        copies = F.col(f"{tag}copies")
        message = F.concat(
            F.lit(f"Value of ({', '.join(cols)}) is not unique: "),
            copies.cast("string"),
            F.lit(" rows share it"),
        )
        return Prepared(frame=frame, violated=copies > 1, message=message, detail=copies)

    return _dataset_check("is_unique", cols, build, {"nulls_distinct": nulls_distinct})


# -------------------------------------------------------------- foreign key


def foreign_key(
    columns: Sequence[str] | str,
    ref_columns: Sequence[str] | str,
    ref_df_name: str | None = None,
    ref_table: str | None = None,
    negate: bool = False,
) -> Check:
    """Flags rows whose (composite) key is absent from the reference data.

    Matching is exact; a key with any NULL part passes.  With ``negate`` a row
    fails when its key *is* present.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    refs = [ref_columns] if isinstance(ref_columns, str) else list(ref_columns)
    if len(cols) != len(refs):
        raise TypeError("columns and ref_columns must have the same length")
    if not (ref_df_name or ref_table):
        raise TypeError("one of ref_df_name or ref_table is required")

    def build(df: DataFrame, ctx: RunContext, tag: str) -> Prepared:
        ref = reference_frame(df, ctx, ref_df_name, ref_table)
        names = [f"{tag}r{i}" for i in range(len(refs))]
        ref_keys = (
            ref.select(*[_expr(ref, c).alias(n) for c, n in zip(refs, names)])
            .where(" AND ".join(f"`{n}` IS NOT NULL" for n in names))
            .distinct()
            .withColumn(f"{tag}found", F.lit(True))
        )
        frame = join_back(df, ref_keys, cols, names, tag, _source(df, ctx), null_safe=False)
        present = F.col(f"{tag}found").isNotNull()
        all_set = F.lit(True)
        for c in cols:
            all_set = all_set & _expr(df, c).isNotNull()
        violated = all_set & (present if negate else ~present)
        label = ", ".join(cols)
        where = ref_df_name or ref_table
        message = F.concat(
            F.lit(f"Value of ({label}) "),
            F.lit("is present in" if negate else "is not found in"),
            F.lit(f" reference '{where}'"),
        )
        return Prepared(frame=frame, violated=violated, message=message)

    return _dataset_check(
        "foreign_key", cols, build, {"ref_columns": refs, "ref_df_name": ref_df_name, "ref_table": ref_table}
    )


# --------------------------------------------------------- aggregate bounds


def aggregate_expression(aggr_type: str, column: Column | None, aggr_params: Mapping[str, Any] | None = None) -> Column:
    """A Spark aggregate by name.  ``count`` of ``*`` counts rows; averages and deviations skip NaN like NULL."""
    params = dict(aggr_params or {})
    if aggr_type in ("avg", "mean", "stddev", "variance"):
        column = F.when(~F.isnan(column), column)
    if aggr_type == "count":
        return F.count(F.lit(1)) if column is None else F.count(column)
    if aggr_type == "count_distinct":
        return F.count_distinct(column)
    if aggr_type == "approx_count_distinct":
        return F.approx_count_distinct(column, params.get("rsd", 0.05))
    if aggr_type == "percentile":
        return F.percentile(column, float(params["percentile"]))
    if aggr_type == "approx_percentile":
        return F.percentile_approx(column, float(params["percentile"]), int(params.get("accuracy", 10000)))
    if aggr_type == "mode":
        return F.mode(column, deterministic=True)
    if aggr_type == "stddev":
        return F.stddev_samp(column)
    if aggr_type == "variance":
        return F.var_samp(column)
    if aggr_type not in CURATED_AGGREGATES:
        warnings.warn(f"aggregate '{aggr_type}' is not curated; its result is checked as given", stacklevel=3)
    args = [column] if column is not None else [F.lit(1)]
    return F.call_function(aggr_type, *args)


def _numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.NumericType, T.BooleanType))


def _aggr_check(
    function: str,
    column: str | None,
    aggr_type: str,
    limit: Any,
    group_by: Sequence[str] | None,
    aggr_params: Mapping[str, Any] | None,
    upper: bool,
    row_filter: str | None = None,
) -> Check:
    gb = list(group_by or [])

    def build(df: DataFrame, ctx: RunContext, tag: str) -> Prepared:
        value_col = f"{tag}value"
        target = None if column in (None, "*") else _expr(df, column)
        agg = aggregate_expression(aggr_type, target, aggr_params)
        scoped = _rows_in_scope(df, ctx, tag)
        if row_filter:
            scoped = scoped.where(row_filter)
        if gb:
            names = [f"{tag}g{i}" for i in range(len(gb))]
            grouped = scoped.groupBy(*[_expr(df, g).alias(n) for g, n in zip(gb, names)]).agg(
                agg.alias(value_col), F.count(F.lit(1)).alias(f"{tag}rows")
            )
            dtype = grouped.schema[value_col].dataType
            if not _numeric(dtype):
                raise TypeError(f"aggregate '{aggr_type}' returns {dtype.simpleString()}, not a number")
            frame = join_back(df, grouped, gb, names, tag, _source(df, ctx), rows=_row_count(df, tag, f"{tag}rows"))
        else:
            single = scoped.agg(agg.alias(value_col))
            dtype = single.schema[value_col].dataType
            if not _numeric(dtype):
                raise TypeError(f"aggregate '{aggr_type}' returns {dtype.simpleString()}, not a number")
            # One row by construction, so broadcasting it is safe at any scale.
            frame = df.crossJoin(F.broadcast(single))
        value = F.col(value_col)
        lim = F.lit(limit)
        violated = value > lim if upper else value < lim
        what = "greater than" if upper else "less than"
        message = F.concat(
            F.lit(f"{aggr_type}({column or '*'}) = "),
            F.coalesce(value.cast("string"), F.lit("null")),
            F.lit(f" is {what} {limit}"),
        )
        return Prepared(frame=frame, violated=violated, message=message, detail=value.cast("double"))

    label = [column] if column not in (None, "*") else []
    return _dataset_check(
        function,
        label,
        build,
        {"aggr_type": aggr_type, "limit": limit, "group_by": gb},
        name_hint=None,
    )


def is_aggr_not_greater_than(
    column: str | None = None,
    limit: Any = None,
    aggr_type: str = "count",
    group_by: Sequence[str] | None = None,
    aggr_params: Mapping[str, Any] | None = None,
) -> Check:
    return _aggr_check("is_aggr_not_greater_than", column, aggr_type, limit, group_by, aggr_params, True)


def is_aggr_not_less_than(
    column: str | None = None,
    limit: Any = None,
    aggr_type: str = "count",
    group_by: Sequence[str] | None = None,
    aggr_params: Mapping[str, Any] | None = None,
) -> Check:
    return _aggr_check("is_aggr_not_less_than", column, aggr_type, limit, group_by, aggr_params, False)


# --------------------------------------------------------------- SQL verdicts

_PLACEHOLDER = re.compile(r"\{\{\s*([A-Za-z_][A-Za-z0-9_]*)\s*\}\}")


def bind_views(df: DataFrame, query: str, input_placeholder: str, refs: Mapping[str, DataFrame]) -> str:
    """Register the input and references as uniquely named temp views.

    Only ``{{ name }}`` tokens are replaced, so regular expressions with braces
    inside the SQL are left alone.
    """
    suffix = uuid.uuid4().hex[:12]
    views: dict[str, str] = {}

    def view_for(name: str) -> str:
        if name not in views:
            target = df if name == input_placeholder else refs[name]
            view = f"__dq_{name}_{suffix}"
            target.createOrReplaceTempView(view)
            views[name] = view
        return views[name]

    return _PLACEHOLDER.sub(lambda m: view_for(m.group(1)), query)


def verdict_check(
    function: str,
    verdicts: Callable[[DataFrame, RunContext], DataFrame],
    merge_columns: Sequence[str] | None = None,
    condition_column: str = "condition",
    msg: str | None = None,
    negate: bool = False,
    columns: Sequence[str] = (),
    name: str | None = None,
) -> Check:
    """A dataset check from a caller's verdict relation.

    ``verdicts(df, ctx)`` returns rows of ``merge_columns`` plus a boolean
    ``condition_column`` (true = the key fails).  Several verdicts for one key
    are OR-ed.  Without merge columns the relation's verdict applies to every row.
    """
    keys = list(merge_columns or [])

    def build(df: DataFrame, ctx: RunContext, tag: str) -> Prepared:
        result = verdicts(_source(df, ctx), ctx)
        cond_col = f"{tag}cond"
        if keys:
            names = [f"{tag}m{i}" for i in range(len(keys))]
            reduced = result.groupBy(*[F.col(f"`{k}`").alias(n) for k, n in zip(keys, names)]).agg(
                F.bool_or(F.col(f"`{condition_column}`")).alias(cond_col)
            )
            frame = join_back(df, reduced, keys, names, tag, _source(df, ctx))
        else:
            reduced = result.agg(F.bool_or(F.col(f"`{condition_column}`")).alias(cond_col))
            frame = df.crossJoin(F.broadcast(reduced))
        cond = F.col(cond_col)
        violated = ~cond if negate else cond
        return Prepared(frame=frame, violated=violated, message=F.lit(msg or f"Check '{name or function}' failed"))

    return _dataset_check(function, columns or keys, build, {"merge_columns": keys}, name_hint=name)


def sql_query(
    query: str,
    merge_columns: Sequence[str] | None = None,
    condition_column: str = "condition",
    msg: str | None = None,
    name: str | None = None,
    negate: bool = False,
    input_placeholder: str = "input_view",
    ref_dfs: Mapping[str, DataFrame] | None = None,
) -> Check:
    """Runs SQL over the input (``{{ input_view }}``) and named references.

    Rows of ``merge_columns`` whose condition is true fail; without merge
    columns the single verdict applies to every row.  Rule SQL is trusted code.
    """

    def verdicts(df: DataFrame, ctx: RunContext) -> DataFrame:
        refs = dict(ctx.refs)
        refs.update(ref_dfs or {})
        bound = bind_views(df, query, input_placeholder, refs)
        return df.sparkSession.sql(bound)

    return verdict_check(
        "sql_query", verdicts, merge_columns, condition_column, msg, negate, columns=list(merge_columns or []), name=name
    )


# ------------------------------------------------------- dataset comparison


def compare_datasets(
    columns: Sequence[str],
    ref_columns: Sequence[str],
    ref_df_name: str | None = None,
    ref_table: str | None = None,
    exclude_columns: Sequence[str] | None = None,
) -> Check:
    """Flags rows that are extra (key absent from the reference) or changed.

    The issue message is a JSON log of actual and expected values of each
    changed column.  Rows missing from the input cannot carry an issue; use
    :func:`vigil.operators.compare.compare_frames` to list them as well.
    """
    from vigil.operators.compare import compare_frames

    def build(df: DataFrame, ctx: RunContext, tag: str) -> Prepared:
        ref = reference_frame(df, ctx, ref_df_name, ref_table)
        diff = compare_frames(df, ref, columns, ref_columns, exclude_columns, check_missing_records=False, tag=tag)
        return Prepared(frame=diff.frame, violated=diff.violated, message=diff.message)

    return _dataset_check("compare_datasets", list(columns), build, {"ref_columns": list(ref_columns)})


def reference_frame(df: DataFrame, ctx: RunContext, ref_df_name: str | None, ref_table: str | None) -> DataFrame:
    """A supplied reference DataFrame by name, else the catalog table.

    A reference supplied under the table's name takes precedence, so stored
    rules that name a table can run against any copy of it.
    """
    if ref_df_name:
        return ctx.ref(ref_df_name)
    for key, frame in ctx.refs:
        if key == ref_table:
            return frame
    return df.sparkSession.table(ref_table)
