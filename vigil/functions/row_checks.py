"""Row-level checks.

Each builder binds arguments and returns a :class:`Check` whose condition is a
plain Spark ``Column``: it stays inside whole-stage code generation and needs
no Python worker.  A NULL operand passes every check except the completeness
checks; NaN violates every numeric bound.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Any, Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.rules import Check, Prepared, RunContext

NUMERIC_FLOATS = (T.DoubleType, T.FloatType)


def resolve(df: DataFrame, column: str | Column) -> tuple[Column, T.DataType, str]:
    """A column given by name, dotted path or SQL expression, with its type."""
    if isinstance(column, Column):
        expr = column
        label = str(column)
    elif column in df.columns:
        expr = F.col(f"`{column}`")
        label = column
    else:
        expr = F.expr(column)
        label = column
    dtype = df.select(expr.alias("_")).schema[0].dataType
    return expr, dtype, label


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def _msg(label: str, value: Column, what: str) -> Column:
    return F.concat(F.lit("Value '"), _text(value), F.lit(f"' in column '{label}' {what}"))


def _is_nan(c: Column, dtype: T.DataType) -> Column:
    return F.isnan(c) if isinstance(dtype, NUMERIC_FLOATS) else F.lit(False)


def _limit(value: Any, dtype: T.DataType) -> Column:
    """A literal limit compared in the column's own type (dates given as text)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str) and isinstance(
        dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)
    ):
        return F.lit(value).cast(dtype)
    if isinstance(value, str) and isinstance(dtype, T.NumericType):
        return F.lit(value).cast(dtype)
    return F.lit(value)


def row_check(
    function: str,
    columns: Sequence[str],
    condition: Callable[[DataFrame, RunContext], tuple[Column, Column]],
    arguments: dict | None = None,
) -> Check:
    def build(df: DataFrame, ctx: RunContext, tag: str) -> Prepared:
        violated, message = condition(df, ctx)
        return Prepared(frame=df, violated=violated, message=message)

    return Check(
        function=function,
        columns=tuple(str(c) for c in columns),
        build=build,
        kind="row",
        arguments=tuple(sorted((arguments or {}).items(), key=lambda kv: kv[0])),
    )


# ----------------------------------------------------------------- completeness


def is_not_null(column: str) -> Check:
    def cond(df, ctx):
        c, _, label = resolve(df, column)
        return c.isNull(), F.lit(f"Column '{label}' value is null")

    return row_check("is_not_null", [column], cond)


def is_not_empty(column: str) -> Check:
    def cond(df, ctx):
        c, dtype, label = resolve(df, column)
        return _empty(c, dtype), F.lit(f"Column '{label}' value is empty")

    return row_check("is_not_empty", [column], cond)


def _empty(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c == F.lit("")
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return F.size(c) == 0
    return F.lit(False)


def is_not_null_and_not_empty(column: str, trim_strings: bool = False) -> Check:
    """Fails on NULL, on '' for text (no trimming unless asked) and on empty collections."""

    def cond(df, ctx):
        c, dtype, label = resolve(df, column)
        value = F.trim(c) if trim_strings and isinstance(dtype, T.StringType) else c
        violated = c.isNull() | F.coalesce(_empty(value, dtype), F.lit(False))
        return violated, F.lit(f"Column '{label}' value is null or empty")

    return row_check("is_not_null_and_not_empty", [column], cond)


# ------------------------------------------------------------------- values


def is_in_list(column: str, allowed: Sequence[Any]) -> Check:
    values = [v for v in allowed if v is not None]
    if not values:
        raise TypeError("allowed must hold at least one non-NULL value")

    def cond(df, ctx):
        c, dtype, label = resolve(df, column)
        return ~c.isin(values), _msg(label, c, f"is not in the allowed list: {values}")

    return row_check("is_in_list", [column], cond, {"allowed": list(values)})


def is_not_in_list(column: str, forbidden: Sequence[Any]) -> Check:
    values = [v for v in forbidden if v is not None]

    def cond(df, ctx):
        c, dtype, label = resolve(df, column)
        return c.isin(values), _msg(label, c, f"is in the forbidden list: {values}")

    return row_check("is_not_in_list", [column], cond, {"forbidden": list(values)})


def is_in_range(column: str, min_limit: Any, max_limit: Any) -> Check:
    """Closed range; NaN is outside every range."""

    def cond(df, ctx):
        c, dtype, label = resolve(df, column)
        lo, hi = _limit(min_limit, dtype), _limit(max_limit, dtype)
        violated = _is_nan(c, dtype) | (c < lo) | (c > hi)
        return violated, _msg(label, c, f"is not in range [{min_limit}, {max_limit}]")

    return row_check(
        "is_in_range", [column], cond, {"min_limit": min_limit, "max_limit": max_limit}
    )


def is_not_in_range(column: str, min_limit: Any, max_limit: Any) -> Check:
    def cond(df, ctx):
        c, dtype, label = resolve(df, column)
        lo, hi = _limit(min_limit, dtype), _limit(max_limit, dtype)
        return c.between(lo, hi), _msg(label, c, f"is in range [{min_limit}, {max_limit}]")

    return row_check("is_not_in_range", [column], cond)


def is_not_less_than(column: str, limit: Any) -> Check:
    def cond(df, ctx):
        c, dtype, label = resolve(df, column)
        violated = _is_nan(c, dtype) | (c < _limit(limit, dtype))
        return violated, _msg(label, c, f"is less than {limit}")

    return row_check("is_not_less_than", [column], cond, {"limit": limit})


def is_not_greater_than(column: str, limit: Any) -> Check:
    def cond(df, ctx):
        c, dtype, label = resolve(df, column)
        violated = _is_nan(c, dtype) | (c > _limit(limit, dtype))
        return violated, _msg(label, c, f"is greater than {limit}")

    return row_check("is_not_greater_than", [column], cond, {"limit": limit})


def regex_match(column: str, regex: str, negate: bool = False) -> Check:
    """Requires a match of ``regex`` (Java syntax; the caller anchors it)."""

    def cond(df, ctx):
        c, dtype, label = resolve(df, column)
        matched = c.cast("string").rlike(regex)
        violated = matched if negate else ~matched
        what = "matches" if negate else "does not match"
        return violated, _msg(label, c, f"{what} pattern '{regex}'")

    return row_check("regex_match", [column], cond, {"regex": regex, "negate": negate})


def starts_with(column: str, prefix: str) -> Check:
    def cond(df, ctx):
        c, _, label = resolve(df, column)
        return ~c.startswith(prefix), _msg(label, c, f"does not start with '{prefix}'")

    return row_check("starts_with", [column], cond, {"prefix": prefix})


def not_ends_with(column: str, suffix: str) -> Check:
    def cond(df, ctx):
        c, _, label = resolve(df, column)
        return c.endswith(suffix), _msg(label, c, f"ends with '{suffix}'")

    return row_check("not_ends_with", [column], cond, {"suffix": suffix})


def is_length_in_range(column: str, min_length: int | None = None, max_length: int | None = None) -> Check:
    """Bounds the character length of text; NULL passes."""

    def cond(df, ctx):
        c, _, label = resolve(df, column)
        n = F.char_length(c.cast("string"))
        violated = F.lit(False)
        if min_length is not None:
            violated = violated | (n < F.lit(min_length))
        if max_length is not None:
            violated = violated | (n > F.lit(max_length))
        return violated, _msg(label, c, f"has a length outside [{min_length}, {max_length}]")

    return row_check(
        "is_length_in_range", [column], cond, {"min_length": min_length, "max_length": max_length}
    )


# --------------------------------------------------------------------- time


def is_not_in_future(column: str, offset: int = 0) -> Check:
    """Fails when the time is later than the run clock plus ``offset`` seconds."""

    def cond(df, ctx):
        c, _, label = resolve(df, column)
        limit = ctx.now + timedelta(seconds=offset)
        return c > F.lit(limit), _msg(label, c, f"is later than {limit.isoformat()}")

    return row_check("is_not_in_future", [column], cond, {"offset": offset})


def is_not_in_near_future(column: str, offset: int = 0) -> Check:
    def cond(df, ctx):
        c, _, label = resolve(df, column)
        limit = ctx.now + timedelta(seconds=offset)
        return (c > F.lit(ctx.now)) & (c < F.lit(limit)), _msg(label, c, "is in the near future")

    return row_check("is_not_in_near_future", [column], cond, {"offset": offset})


def is_older_than_n_days(column: str, days: int) -> Check:
    def cond(df, ctx):
        c, _, label = resolve(df, column)
        limit = (ctx.now - timedelta(days=days)).date()
        return F.to_date(c) < F.lit(limit), _msg(label, c, f"is older than {days} days")

    return row_check("is_older_than_n_days", [column], cond, {"days": days})


def is_valid_date(column: str, date_format: str = "yyyy-MM-dd") -> Check:
    """Text that is not NULL must parse as a real date in ``date_format``."""

    def cond(df, ctx):
        c, _, label = resolve(df, column)
        parsed = F.try_to_date(c.cast("string"), date_format)
        return c.isNotNull() & parsed.isNull(), _msg(label, c, f"is not a valid date ({date_format})")

    return row_check("is_valid_date", [column], cond, {"date_format": date_format})


def is_valid_timestamp(column: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> Check:
    def cond(df, ctx):
        c, _, label = resolve(df, column)
        parsed = F.try_to_timestamp(c.cast("string"), F.lit(timestamp_format))
        return (
            c.isNotNull() & parsed.isNull(),
            _msg(label, c, f"is not a valid timestamp ({timestamp_format})"),
        )

    return row_check("is_valid_timestamp", [column], cond, {"timestamp_format": timestamp_format})


# ---------------------------------------------------------------------- SQL


def sql_expression(
    expression: str,
    msg: str | None = None,
    name: str | None = None,
    negate: bool = False,
    columns: Sequence[str] | None = None,
) -> Check:
    """A SQL predicate that must hold; with ``negate`` it must not hold.

    A NULL result passes.
    """

    def cond(df, ctx):
        holds = F.expr(expression)
        violated = holds if negate else ~holds
        text = msg or (f"Value matches expression: {expression}" if negate else f"Value does not match expression: {expression}")
        return violated, F.lit(text)

    check = row_check(
        "sql_expression",
        list(columns or []),
        cond,
        {"expression": expression, "negate": negate},
    )
    if name:
        return Check(
            function=check.function,
            columns=check.columns,
            build=check.build,
            kind=check.kind,
            arguments=check.arguments,
            name_hint=name,
        )
    if not columns:
        return Check(
            function=check.function,
            columns=check.columns,
            build=check.build,
            kind=check.kind,
            arguments=check.arguments,
            name_hint=_expression_name(expression),
        )
    return check


def _expression_name(expression: str) -> str:
    out = "".join(ch if ch.isalnum() else "_" for ch in expression.lower())
    while "__" in out:
        out = out.replace("__", "_")
    return out.strip("_")


def custom_row_check(
    function: str,
    condition: Callable[..., Column],
    columns: Sequence[str] = (),
    message: str | None = None,
    **arguments: Any,
) -> Check:
    """Wrap a caller's function that returns a failing-when-true Column.

    ``condition`` receives the bound columns (as Columns) followed by the
    keyword arguments; no Python runs per row.
    """

    def cond(df, ctx):
        cols = [resolve(df, c)[0] for c in columns]
        violated = condition(*cols, **arguments)
        text = message or f"Check '{function}' failed"
        return violated, F.lit(text)

    return row_check(function, columns, cond, dict(arguments))
