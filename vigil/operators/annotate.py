"""Applying rules: annotate rows with issues, split, explode and summarise.

All row rules become one projection.  Dataset rules first add helper columns
(an aggregate joined back, or a one-row verdict); then a single ``select``
builds the ``_errors`` and ``_warnings`` arrays from the violation booleans
and drops the helpers.  The arrays are built with ``concat`` of conditional
one-element arrays, which keeps the projection inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.rules import Rule, RunContext, unique_names

ISSUE_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("filter", T.StringType()),
        T.StructField("function", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_time", T.TimestampType()),
        T.StructField("user_metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)
ISSUES_TYPE = T.ArrayType(ISSUE_TYPE)

ERRORS = "_errors"
WARNINGS = "_warnings"


@dataclass(frozen=True)
class FlagSpec:
    rule: Rule
    name: str
    violated: str  # helper column holding the verdict
    message: str  # helper column holding the message
    in_scope: str  # helper column: the rule's filter held
    detail: str | None = None  # helper column: the value behind the verdict


@dataclass(frozen=True)
class Flagged:
    """The input plus one verdict column per rule (helper columns prefixed ``__dq``)."""

    frame: DataFrame
    specs: tuple[FlagSpec, ...]
    input_columns: tuple[str, ...]
    ctx: RunContext


def lacks_columns(df: DataFrame, r: Rule, ctx: RunContext) -> bool:
    """True if ``df`` lacks a column or field that the rule's check or filter names."""
    try:
        scoped = df.withColumn("__dq_in_scope", F.coalesce(F.expr(r.filter), F.lit(False))) if r.filter else df
        prepared = r.check.build(scoped, replace(ctx, source=scoped), "__dq_")
        (prepared.frame or scoped).select(prepared.violated, prepared.message)
    except AnalysisException as problem:
        if (problem.getCondition() or "").split(".")[0] in ("UNRESOLVED_COLUMN", "FIELD_NOT_FOUND"):
            return True
        raise
    return False


def flag_rules(df: DataFrame, rules: Sequence[Rule], ctx: RunContext, on_missing: str = "raise") -> Flagged:
    """Evaluate every rule into helper boolean columns, keeping every input row.

    A rule on a column that the input lacks raises an error.  With ``on_missing="flag"`` it fails on
    every row instead, with a message that says it was not evaluated.
    """
    if on_missing not in ("raise", "flag"):
        raise ValueError(f"on_missing must be 'raise' or 'flag', not '{on_missing}'")
    input_columns = tuple(df.columns)
    names = unique_names(rules)
    frame = df
    # Row checks only need the input's column types: resolving them against the
    # input itself keeps analysis cheap however many joins the dataset checks
    # add to ``frame``.
    probe = df
    projections: list[Column] = []
    specs = []
    for i, (r, name) in enumerate(zip(rules, names)):
        tag = f"__dq{i}_"
        scope_col = f"{tag}in_scope"
        if on_missing == "flag" and lacks_columns(df, r, ctx):
            spec = FlagSpec(r, name, f"__dqv{i}", f"__dqm{i}", f"__dqs{i}")
            specs.append(spec)
            message = F.lit(f"Rule '{name}' was not evaluated: the data lacks a column that it names")
            projections += [F.lit(True).alias(spec.violated), message.alias(spec.message), F.lit(True).alias(spec.in_scope)]
            continue
        scope = F.coalesce(F.expr(r.filter), F.lit(False)) if r.filter else F.lit(True)
        if r.check.kind == "dataset" and r.filter:
            frame = frame.withColumn(scope_col, scope)
            scope = F.col(scope_col)
        if r.check.kind == "row":
            prepared = r.check.build(probe, ctx, tag)
        else:
            # Verdicts come from the input itself: from ``frame`` they would repeat every earlier rule's work.
            source = df.withColumn(scope_col, F.coalesce(F.expr(r.filter), F.lit(False))) if r.filter else df
            prepared = r.check.build(frame, replace(ctx, source=source), tag)
            frame = prepared.frame
        violated = scope & F.coalesce(prepared.violated, F.lit(False))
        detail = f"__dqd{i}" if prepared.detail is not None else None
        spec = FlagSpec(r, name, f"__dqv{i}", f"__dqm{i}", f"__dqs{i}", detail)
        specs.append(spec)
        projections += [
            violated.alias(spec.violated),
            prepared.message.cast("string").alias(spec.message),
            scope.alias(spec.in_scope),
        ]
        if detail:
            projections.append(prepared.detail.alias(detail))
    keep = [F.col(f"`{c}`") for c in input_columns]
    frame = frame.select(*keep, *projections)
    return Flagged(frame=frame, specs=tuple(specs), input_columns=input_columns, ctx=ctx)


def _issue(spec: FlagSpec, ctx: RunContext) -> Column:
    r = spec.rule
    metadata = dict(ctx.user_metadata)
    metadata.update(r.metadata)
    if metadata:
        meta = F.create_map(*[F.lit(x) for kv in sorted(metadata.items()) for x in kv])
    else:
        meta = F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    return F.struct(
        F.lit(spec.name).alias("name"),
        F.col(spec.message).alias("message"),
        F.array(*[F.lit(c) for c in r.check.columns]).cast(T.ArrayType(T.StringType())).alias("columns"),
        F.lit(r.filter).cast("string").alias("filter"),
        F.lit(r.check.function).alias("function"),
        F.lit(ctx.run_id).alias("run_id"),
        F.lit(ctx.now).cast("timestamp").alias("run_time"),
        meta.alias("user_metadata"),
    )


def issues_array(specs: Sequence[FlagSpec], ctx: RunContext) -> Column:
    """NULL when no rule failed, else the failed rules' issues in rule order."""
    if not specs:
        return F.lit(None).cast(ISSUES_TYPE)
    empty = F.array().cast(ISSUES_TYPE)
    parts = [F.when(F.col(s.violated), F.array(_issue(s, ctx))).otherwise(empty) for s in specs]
    arr = F.concat(*parts) if len(parts) > 1 else parts[0]
    return F.when(F.size(arr) > 0, arr)


def annotate_flagged(
    flagged: Flagged,
    errors_column: str = ERRORS,
    warnings_column: str = WARNINGS,
) -> DataFrame:
    for col in (errors_column, warnings_column):
        if col in flagged.input_columns:
            raise ValueError(f"result column '{col}' clashes with an input column")
    errors = [s for s in flagged.specs if s.rule.criticality == "error"]
    warns = [s for s in flagged.specs if s.rule.criticality == "warn"]
    return flagged.frame.select(
        *[F.col(f"`{c}`") for c in flagged.input_columns],
        issues_array(errors, flagged.ctx).alias(errors_column),
        issues_array(warns, flagged.ctx).alias(warnings_column),
    )


def annotate(
    df: DataFrame,
    rules: Sequence[Rule],
    ctx: RunContext,
    errors_column: str = ERRORS,
    warnings_column: str = WARNINGS,
    on_missing: str = "raise",
) -> DataFrame:
    """Every input row plus its error and warning issues (NULL when none).

    ``on_missing`` says what becomes of rules on absent columns; see :func:`flag_rules`.
    """
    return annotate_flagged(flag_rules(df, rules, ctx, on_missing), errors_column, warnings_column)


def valid_rows(annotated: DataFrame, errors_column: str = ERRORS, warnings_column: str = WARNINGS, strict: bool = False) -> DataFrame:
    """Rows without errors (and, if strict, without warnings), result columns dropped."""
    cond = F.col(errors_column).isNull()
    if strict:
        cond = cond & F.col(warnings_column).isNull()
    return annotated.filter(cond).drop(errors_column, warnings_column)


def invalid_rows(annotated: DataFrame, errors_column: str = ERRORS, warnings_column: str = WARNINGS) -> DataFrame:
    """Rows with any error or warning, issue arrays kept."""
    return annotated.filter(F.col(errors_column).isNotNull() | F.col(warnings_column).isNotNull())


def split(
    annotated: DataFrame,
    errors_column: str = ERRORS,
    warnings_column: str = WARNINGS,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantine sets.  Warning-only rows are in both unless ``strict``."""
    quarantine = invalid_rows(annotated, errors_column, warnings_column)
    if strict:
        quarantine = quarantine
    return valid_rows(annotated, errors_column, warnings_column, strict), quarantine


def issue_names(column: str | Column) -> Column:
    """The rule names of an issue array, NULL stays NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.transform(c, lambda x: x["name"])


def explode_issues(
    annotated: DataFrame,
    keep: Sequence[str] | None = None,
    errors_column: str = ERRORS,
    warnings_column: str = WARNINGS,
) -> DataFrame:
    """One row per issue: the kept input columns, ``criticality`` and the issue fields."""
    keep = list(keep if keep is not None else [c for c in annotated.columns if c not in (errors_column, warnings_column)])
    tagged = F.concat(
        F.coalesce(
            F.transform(F.col(errors_column), lambda x: F.struct(F.lit("error").alias("criticality"), x.alias("issue"))),
            F.array().cast(T.ArrayType(T.StructType([T.StructField("criticality", T.StringType()), T.StructField("issue", ISSUE_TYPE)]))),
        ),
        F.coalesce(
            F.transform(F.col(warnings_column), lambda x: F.struct(F.lit("warn").alias("criticality"), x.alias("issue"))),
            F.array().cast(T.ArrayType(T.StructType([T.StructField("criticality", T.StringType()), T.StructField("issue", ISSUE_TYPE)]))),
        ),
    )
    return (
        annotated.filter(F.col(errors_column).isNotNull() | F.col(warnings_column).isNotNull())
        .select(*[F.col(f"`{c}`") for c in keep], F.explode(tagged).alias("_dq_issue"))
        .select(*[F.col(f"`{c}`") for c in keep], "_dq_issue.criticality", "_dq_issue.issue.*")
    )


def rule_summary(flagged: Flagged) -> DataFrame:
    """Per rule: rows in scope, rows failed, and whether it passed.  One aggregate pass."""
    aggs = []
    for s in flagged.specs:
        aggs += [
            F.count_if(F.col(s.in_scope)).alias(f"e_{s.violated}"),
            F.count_if(F.col(s.violated)).alias(f"f_{s.violated}"),
        ]
    spark = flagged.frame.sparkSession
    if not aggs:
        return spark.createDataFrame([], "rule string, criticality string, function string, evaluated bigint, failed bigint, passed boolean")
    counts = flagged.frame.agg(*aggs)
    rows = [
        F.struct(
            F.lit(s.name).alias("rule"),
            F.lit(s.rule.criticality).alias("criticality"),
            F.lit(s.rule.check.function).alias("function"),
            F.col(f"e_{s.violated}").alias("evaluated"),
            F.col(f"f_{s.violated}").alias("failed"),
        )
        for s in flagged.specs
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn("passed", F.col("failed") == 0)


def count_metrics(annotated: DataFrame, errors_column: str = ERRORS, warnings_column: str = WARNINGS) -> list[Column]:
    """The four row-count metrics as aggregate expressions (usable in ``observe``)."""
    return [
        F.count(F.lit(1)).alias("input_row_count"),
        F.count_if(F.col(errors_column).isNotNull()).alias("error_row_count"),
        F.count_if(F.col(warnings_column).isNotNull()).alias("warning_row_count"),
        F.count_if(F.col(errors_column).isNull()).alias("valid_row_count"),
    ]


def failed_names(flagged: Flagged, criticality: str) -> Column:
    """Failed rule names of one severity as an array, NULL when none (no issue structs)."""
    specs = [s for s in flagged.specs if s.rule.criticality == criticality]
    if not specs:
        return F.lit(None).cast(T.ArrayType(T.StringType()))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    parts = [F.when(F.col(s.violated), F.array(F.lit(s.name))).otherwise(empty) for s in specs]
    arr = F.concat(*parts) if len(parts) > 1 else parts[0]
    return F.when(F.size(arr) > 0, arr)


def metric_columns(custom: Mapping[str, Column] | None = None) -> list[Column]:
    return [c.alias(k) for k, c in (custom or {}).items()]
