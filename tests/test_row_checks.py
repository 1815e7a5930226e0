"""Row checks on small built rows, including NULL, NaN, empty and boundary values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from vigil.functions import row_checks as rc
from vigil.operators.annotate import flag_rules
from vigil.operators.rules import RunContext, rule

CTX = RunContext.create(now=dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), run_id="test-run")


def verdicts(spark, rows, schema, check):
    df = spark.createDataFrame(rows, schema)
    flagged = flag_rules(df, [rule(check)], CTX)
    return [r[0] for r in flagged.frame.orderBy("id").select(flagged.specs[0].violated).collect()]


def test_not_null_and_not_empty(spark):
    rows = [(1, None), (2, ""), (3, "  "), (4, "x")]
    assert verdicts(spark, rows, "id int, s string", rc.is_not_null_and_not_empty("s")) == [True, True, False, False]
    assert verdicts(spark, rows, "id int, s string", rc.is_not_null("s")) == [True, False, False, False]


def test_not_empty_collections(spark):
    rows = [(1, None), (2, []), (3, [None]), (4, ["a"])]
    assert verdicts(spark, rows, "id int, a array<string>", rc.is_not_null_and_not_empty("a")) == [True, True, False, False]


def test_range_bounds_are_inclusive_and_nan_fails(spark):
    rows = [(1, None), (2, math.nan), (3, 0.0), (4, 100.0), (5, 100.5), (6, -0.1)]
    got = verdicts(spark, rows, "id int, v double", rc.is_in_range("v", 0, 100))
    assert got == [False, True, False, False, True, True]
    assert verdicts(spark, rows, "id int, v double", rc.is_not_less_than("v", 0)) == [False, True, False, False, False, True]
    assert verdicts(spark, rows, "id int, v double", rc.is_not_greater_than("v", 100)) == [False, True, False, False, True, False]


def test_in_list_is_exact_and_null_passes(spark):
    rows = [(1, None), (2, "Zone-A"), (3, "zone-a"), (4, " Zone-A")]
    got = verdicts(spark, rows, "id int, z string", rc.is_in_list("z", ["Zone-A", None]))
    assert got == [False, False, True, True]


def test_regex_needs_caller_anchors(spark):
    rows = [(1, None), (2, "MCH-001"), (3, "MCH-0011"), (4, "mch-001"), (5, "")]
    got = verdicts(spark, rows, "id int, m string", rc.regex_match("m", r"^MCH-\d{3}$"))
    assert got == [False, False, True, True, True]


def test_not_in_future_uses_run_clock(spark):
    ts = [
        (1, None),
        (2, dt.datetime(2025, 7, 4, 0, 0, 0, tzinfo=dt.timezone.utc)),
        (3, dt.datetime(2025, 7, 4, 0, 0, 1, tzinfo=dt.timezone.utc)),
    ]
    got = verdicts(spark, ts, "id int, t timestamp", rc.is_not_in_future("t", 259200))
    assert got == [False, False, True]


def test_valid_date_and_timestamp_text(spark):
    rows = [(1, None), (2, "2025-02-28"), (3, "2025-02-30"), (4, "n/a")]
    assert verdicts(spark, rows, "id int, d string", rc.is_valid_date("d", "yyyy-MM-dd")) == [False, False, True, True]
    rows = [(1, None), (2, "2025-02-28 10:00:00"), (3, "2025-02-30 10:00:00")]
    assert verdicts(spark, rows, "id int, t string", rc.is_valid_timestamp("t", "yyyy-MM-dd HH:mm:ss")) == [False, False, True]


def test_length_counts_characters(spark):
    rows = [(1, None), (2, ""), (3, "é" * 32), (4, "x" * 33)]
    assert verdicts(spark, rows, "id int, s string", rc.is_length_in_range("s", 1, 32)) == [False, True, False, True]


def test_sql_expression_polarity(spark):
    rows = [(1, None, 1), (2, 2, 1), (3, 1, 2)]
    schema = "id int, a int, b int"
    assert verdicts(spark, rows, schema, rc.sql_expression("a >= b")) == [False, False, True]
    assert verdicts(spark, rows, schema, rc.sql_expression("a >= b", negate=True)) == [False, True, False]


def test_nested_targets(spark):
    rows = [(1, None, None), (2, [], {"k": ""}), (3, [None, "x"], {"k": None}), (4, ["p"], {"k": "v"})]
    schema = "id int, parts array<string>, meta map<string,string>"
    first = rc.is_not_null_and_not_empty("try_element_at(parts, 1)")
    assert verdicts(spark, rows, schema, first) == [True, True, True, False]
    key = rc.is_not_null_and_not_empty("meta['k']")
    assert verdicts(spark, rows, schema, key) == [True, True, True, False]


def test_custom_row_check_runs_as_an_expression(spark):
    rows = [(1, None), (2, "v1.0"), (3, "b1.0"), (4, "")]
    check = rc.custom_row_check("starts_with_v", lambda c: ~c.startswith("v"), columns=["fw"])
    assert verdicts(spark, rows, "id int, fw string", check) == [False, False, True, True]
    df = spark.createDataFrame(rows, "id int, fw string")
    plan = flag_rules(df, [rule(check)], CTX).frame._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
