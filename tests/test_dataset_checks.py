"""Dataset checks keep every row once, with NULL and duplicate keys."""

from __future__ import annotations

import datetime as dt
import random
import warnings

import pytest

from vigil.operators.annotate import flag_rules, rule_summary
from vigil.operators.dataset_checks import (
    foreign_key,
    is_aggr_not_greater_than,
    is_aggr_not_less_than,
    is_unique,
    sql_query,
    verdict_check,
)
from vigil.operators.rules import RunContext, rule

CTX = RunContext.create(now=dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), run_id="r")


def flags(df, check, order="id"):
    flagged = flag_rules(df, [rule(check)], CTX)
    return [r[0] for r in flagged.frame.orderBy(order).select(flagged.specs[0].violated).collect()]


def test_foreign_key_single_and_composite(spark):
    df = spark.createDataFrame([(1, 40, 7), (2, 55, 7), (3, None, 9)], "id int, a int, b int")
    ref = spark.createDataFrame([(40, 7), (40, 7), (61, 7)], "ra int, rb int")
    ctx = CTX.with_refs({"ref": ref})
    for check in (foreign_key("a", "ra", ref_df_name="ref"), foreign_key(["a", "b"], ["ra", "rb"], ref_df_name="ref")):
        flagged = flag_rules(df, [rule(check)], ctx)
        got = [r[0] for r in flagged.frame.orderBy("id").select(flagged.specs[0].violated).collect()]
        assert got == [False, True, False]
        assert flagged.frame.count() == 3


def test_unique_flags_every_copy_and_null_passes(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, None, 1), (5, None, 1)], "id int, k string, j int")
    assert flags(df, is_unique(["k"])) == [True, True, False, False, False]
    assert flags(df, is_unique(["k"], nulls_distinct=False)) == [True, True, False, True, True]
    assert flags(df, is_unique(["k", "j"])) == [True, True, False, False, False]


def test_aggregate_bounds_whole_and_grouped(spark):
    df = spark.createDataFrame([(1, "x", 10.0), (2, "x", 30.0), (3, None, 5.0), (4, None, None)], "id int, g string, v double")
    assert flags(df, is_aggr_not_greater_than("v", 10, "avg")) == [True] * 4
    assert flags(df, is_aggr_not_greater_than("v", 10, "avg", group_by=["g"])) == [True, True, False, False]
    assert flags(df, is_aggr_not_less_than(None, 5, "count")) == [True] * 4


def test_row_count_verdict_on_empty_input(spark):
    df = spark.createDataFrame([], "id int, v double")
    flagged = flag_rules(df, [rule(is_aggr_not_less_than(None, 1, "count"))], CTX)
    assert flagged.frame.count() == 0
    assert rule_summary(flagged).first()["evaluated"] == 0


def test_non_numeric_aggregate_is_rejected(spark):
    df = spark.createDataFrame([(1, "x")], "id int, s string")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        with pytest.raises(TypeError):
            flag_rules(df, [rule(is_aggr_not_greater_than("s", 5, "collect_set"))], CTX)


def test_sql_query_keyed_and_global(spark):
    df = spark.createDataFrame([(1, "m1", "A"), (2, "m1", "B"), (3, "m2", "A"), (4, None, "C")], "id int, m string, z string")
    keyed = sql_query(
        "SELECT m, count(DISTINCT z) > 1 AS condition FROM {{ input_view }} WHERE m IS NOT NULL GROUP BY m",
        merge_columns=["m"],
    )
    assert flags(df, keyed) == [True, True, False, False]
    whole = sql_query("SELECT count(*) > 3 AS condition FROM {{ input_view }} WHERE z RLIKE '^[A-Z]{1}$'")
    assert flags(df, whole) == [True] * 4


def test_verdict_check_duplicates_do_not_multiply(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, k string")

    def verdicts(frame, ctx):
        return frame.sparkSession.createDataFrame([("a", True), ("a", False), ("a", True)], "k string, condition boolean")

    flagged = flag_rules(df, [rule(verdict_check("dup", verdicts, ["k"]))], CTX)
    assert flagged.frame.count() == 2


def test_scans_grow_with_the_number_of_rules_only(spark, out_dir):
    spark.range(100).selectExpr("id", "id % 5 AS g").write.parquet(out_dir + "/t")
    df = spark.read.parquet(out_dir + "/t")
    scans = []
    for n in (2, 6):
        flagged = flag_rules(df, [rule(is_aggr_not_greater_than("id", k, "max"), name=f"r{k}") for k in range(n)], CTX)
        scans.append(flagged.frame._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
    assert scans == [3, 7]
