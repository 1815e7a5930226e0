"""Verdicts of hot keys reach their rows without gathering them, and rules on absent columns can be reported."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from vigil.functions import row_checks as rc
from vigil.operators import dataset_checks as dc
from vigil.operators.annotate import annotate, flag_rules
from vigil.operators.rules import RunContext, rule

CTX = RunContext.create(now=dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), run_id="r")


@pytest.fixture
def shuffled_joins(spark, monkeypatch):
    """Joins that shuffle unless a side is marked for broadcast, as with large inputs and verdicts of many keys."""
    monkeypatch.setattr(dc, "SMALL_INPUT", 0)
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def checks():
    return {
        "unique": dc.is_unique("k"),
        "reference": dc.foreign_key("k", "r", ref_df_name="known"),
        "group": dc.is_aggr_not_greater_than("v", 40_000, "sum", group_by=["k"]),
        "verdict": dc.verdict_check("odd_keys", lambda df, ctx: df.select("k", (F.col("k") % 2 == 1).alias("condition")), ["k"]),
    }


@pytest.mark.parametrize("name", list(checks()))
@pytest.mark.parametrize("hot", [7, None])
def test_rows_of_a_hot_key_stay_spread(spark, shuffled_joins, monkeypatch, name, hot):
    monkeypatch.setattr(dc, "HOT_KEYS", 5)  # most keys take the other way
    rows = spark.range(0, 40_000, 1, 32).select("id", F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(1_000 + F.col("id") % 3_001).cast("int").alias("k"), F.lit(1).alias("v"))
    known = spark.range(0, 2_500).select(F.col("id").alias("r"))  # of another type than k
    flagged = flag_rules(rows, [rule(checks()[name])], CTX.with_refs({"known": known}))
    tasks = [r[0] for r in flagged.frame.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(tasks) == 40_000
    assert max(tasks) < 10_000  # the hot key alone has 20,000 rows


@pytest.mark.parametrize("name", list(checks()))
def test_rows_of_a_hot_key_in_few_partitions_are_spread(spark, shuffled_joins, name):
    rows = spark.range(0, 20_000, 1, 2).select("id", (F.col("id") % 1 + 7).alias("k"), F.lit(1).alias("v"))
    flagged = flag_rules(rows, [rule(checks()[name])], CTX.with_refs({"known": spark.range(10).select(F.col("id").alias("r"))}))
    verdict = F.max(flagged.specs[0].violated)  # a join whose verdicts nobody reads is left out
    tasks = [r["rows"] for r in flagged.frame.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), verdict).collect()]
    assert sum(tasks) == 20_000 and max(tasks) < 2_500


@pytest.mark.parametrize("filter", [None, "v > 3"])
def test_verdicts_of_hot_and_other_keys_equal_a_plain_evaluation(spark, shuffled_joins, monkeypatch, filter):
    monkeypatch.setattr(dc, "HOT_KEYS", 3)
    draw = random.Random(5)
    data = [(i, draw.choice([None, 1, 1, 1, 2, 2, *range(3, 40)]), draw.randrange(10)) for i in range(150)]
    df = spark.createDataFrame(data, "id int, k int, v int").repartition(5)
    known = spark.createDataFrame([(k,) for k in (1, 4, 5, 5, None)], "r bigint")
    chosen = {
        "unique": dc.is_unique("k"),
        "null_too": dc.is_unique("k", nulls_distinct=False),
        "reference": dc.foreign_key("k", "r", ref_df_name="known"),
        "group": dc.is_aggr_not_greater_than("v", 12, "sum", group_by=["k"]),
    }
    flagged = flag_rules(df, [rule(c, name=n, filter=filter) for n, c in chosen.items()], CTX.with_refs({"known": known}))
    got = {r["id"]: tuple(r[s.violated] for s in flagged.specs) for r in flagged.frame.collect()}
    scope = {i for i, _, v in data if filter is None or v > 3}
    copies = Counter(k for i, k, _ in data if i in scope)
    total = Counter()
    for i, k, v in data:
        total[k] += v if i in scope else 0
    for i, k, _ in data:
        plain = (k is not None and copies[k] > 1, copies[k] > 1, k is not None and k not in (1, 4, 5), total[k] > 12)
        assert got[i] == tuple(i in scope and x for x in plain)


def test_rules_on_absent_columns(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    rules = [
        rule(rc.is_not_null("name"), name="named"),
        rule(rc.is_not_null("town"), "warn", name="town_known"),
        rule(rc.is_not_null("name"), "warn", name="named_adults", filter="age > 17"),
        rule(dc.is_unique("code"), name="one_code"),
    ]
    with pytest.raises(AnalysisException):
        annotate(df, rules, CTX)
    marked = annotate(df, rules, CTX, on_missing="flag").orderBy("id").collect()
    assert [[x["name"] for x in r["_errors"]] for r in marked] == [["one_code"], ["named", "one_code"]]
    assert [[x["name"] for x in r["_warnings"]] for r in marked] == [["town_known", "named_adults"]] * 2
    assert all("not evaluated" in x["message"] for r in marked for x in r["_warnings"])


@pytest.mark.parametrize("name", list(checks()))
def test_hot_keys_are_settled_first_in_inputs_of_some_hundred_megabytes(spark, monkeypatch, name):
    monkeypatch.setattr(dc, "_estimated_bytes", lambda df: 300 << 20)
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("k"), F.lit(1).alias("v"))
    flagged = flag_rules(rows, [rule(checks()[name])], CTX.with_refs({"known": spark.range(2).select(F.col("id").alias("r"))}))
    assert "is_hot" in flagged.frame._jdf.queryExecution().analyzed().toString()
