"""Annotation, split, explode, summaries and rules given as data."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from vigil.functions import row_checks as rc
from vigil.operators.annotate import (
    annotate,
    explode_issues,
    flag_rules,
    invalid_rows,
    issue_names,
    rule_summary,
    split,
    valid_rows,
)
from vigil.operators.rules import RuleDefinitionError, RunContext, rule, rules_from_dicts, validate_definitions

CTX = RunContext.create(now=dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), run_id="run-1", user_metadata={"job": "nightly"})

SCHEMA = "parcel long, weight double, route string"
ROUTES = ("north", "south", "Coast", " ", "", None)


def parcels(seed: int, n: int = 300) -> list[tuple]:
    """Random parcels made up for a test: repeats, NULLs, NaN, and weights at and beside the limits."""
    draw = random.Random(seed)
    weights = (None, float("nan"), float("inf"), 2.5, math.nextafter(2.5, 0), 31.0, math.nextafter(31.0, 99), 7.25, -1.0)
    return [(draw.choice((None, *range(40))), draw.choice(weights), draw.choice(ROUTES)) for _ in range(n)]


def code_rules():
    return [
        rule(rc.is_not_null("parcel"), "error"),
        rule(rc.is_in_range("weight", 2.5, 31), "warn"),
        rule(rc.is_not_null_and_not_empty("route"), "error"),
        rule(rc.is_in_list("route", ["north", "south"]), "warn"),
    ]


def expected_issues(row) -> tuple[list[str] | None, list[str] | None]:
    """The rules above in plain Python; NaN is greater than every limit, as in Spark."""
    parcel, weight, route = row
    errors = ["parcel_is_not_null"] * (parcel is None) + ["route_is_not_null_and_not_empty"] * (route in (None, ""))
    off = weight is not None and (math.isnan(weight) or not 2.5 <= weight <= 31)
    warnings = ["weight_is_in_range"] * off + ["route_is_in_list"] * (route is not None and route not in ("north", "south"))
    return errors or None, warnings or None


@pytest.mark.parametrize("seed", [1, 2])
def test_annotation_equals_a_plain_evaluation(spark, seed):
    rows = parcels(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    annotated = annotate(df, code_rules(), CTX)
    got = annotated.select(*df.columns, issue_names("_errors"), issue_names("_warnings")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((*r, *expected_issues(r))) for r in rows)
    valid, quarantine = split(annotated)
    assert valid.count() == sum(expected_issues(r)[0] is None for r in rows)
    assert quarantine.count() == sum(expected_issues(r) != (None, None) for r in rows)
    assert valid.columns == df.columns


def test_issue_fields_and_metadata(spark):
    df = spark.createDataFrame([(None, 7.25, "north")], SCHEMA)
    issue = annotate(df, code_rules(), CTX).select("_errors").first()[0][0]
    assert issue["name"] == "parcel_is_not_null"
    assert issue["run_id"] == "run-1"
    assert issue["function"] == "is_not_null"
    assert issue["user_metadata"] == {"job": "nightly"}


def test_rule_metadata_wins(spark):
    df = spark.createDataFrame([(3, 99.0, "north")], SCHEMA)
    r = rule(rc.is_in_range("weight", 2.5, 31), "warn", user_metadata={"job": "scales"})
    issue = annotate(df, [r], CTX).select("_warnings").first()[0][0]
    assert issue["user_metadata"] == {"job": "scales"}


def test_result_column_clash_raises(spark):
    df = spark.createDataFrame([(1,)], "_errors int")
    with pytest.raises(ValueError):
        annotate(df, code_rules()[:0], CTX)


def test_explode_gives_one_row_per_issue(spark):
    rows = parcels(3)
    issues = explode_issues(annotate(spark.createDataFrame(rows, SCHEMA), code_rules(), CTX), keep=["parcel"])
    assert issues.count() == sum(len(names or []) for r in rows for names in expected_issues(r))


def test_declarative_equals_code(spark):
    df = spark.createDataFrame(parcels(4), SCHEMA)
    defs = [
        {"criticality": "error", "check": {"function": "is_not_null", "arguments": {"column": "parcel"}}},
        {"criticality": "warn", "check": {"function": "is_in_range", "arguments": {"column": "weight", "min_limit": 2.5, "max_limit": 31}}},
        {"criticality": "error", "check": {"function": "is_not_null_and_not_empty", "arguments": {"column": "route"}}},
        {"criticality": "warn", "check": {"function": "is_in_list", "arguments": {"column": "route", "allowed": ["north", "south"]}}},
    ]
    a = annotate(df, rules_from_dicts(defs), CTX).select("parcel", issue_names("_errors"), issue_names("_warnings"))
    b = annotate(df, code_rules(), CTX).select("parcel", issue_names("_errors"), issue_names("_warnings"))
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_for_each_column_and_invalid_definitions():
    defs = [{"check": {"function": "is_not_null", "arguments": {"for_each_column": ["a", "b"]}}}]
    assert [r.rule_name for r in rules_from_dicts(defs)] == ["a_is_not_null", "b_is_not_null"]
    bad = [
        {"criticality": "fatal", "check": {"function": "is_not_null", "arguments": {"column": "a"}}},
        {"check": {"function": "no_such_check", "arguments": {}}},
        {"check": {"function": "regex_match", "arguments": '{"regex": "^WO-"'}},
    ]
    problems = validate_definitions(bad)
    assert [i for i, _ in problems] == [0, 1, 2]
    with pytest.raises(RuleDefinitionError):
        rules_from_dicts(bad)


def test_filter_skips_rows(spark):
    df = spark.createDataFrame([(1, "t", 150.0), (2, "p", 150.0), (3, None, 150.0)], "id int, kind string, v double")
    r = rule(rc.is_in_range("v", 0, 100), filter="kind = 't'")
    flagged = flag_rules(df, [r], CTX)
    got = [x[0] for x in flagged.frame.orderBy("id").select(flagged.specs[0].violated).collect()]
    assert got == [True, False, False]
    summary = rule_summary(flagged).first()
    assert (summary["evaluated"], summary["failed"]) == (1, 1)


def test_valid_and_invalid_handle_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    annotated = annotate(df, code_rules(), CTX)
    assert valid_rows(annotated).count() == 0
    assert invalid_rows(annotated).count() == 0
