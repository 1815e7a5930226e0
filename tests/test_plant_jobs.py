"""Promotion, contracts, model versions, redaction and inventories on small hand-worked tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import duck, duck_rows, spark_rows
from vigil.operators.annotate import flag_rules
from vigil.operators.dataset_checks import is_aggr_not_greater_than
from vigil.operators.rules import rule
from vigil.plans import historian, models, notes
from vigil.plans import plant_rules as pr


def stored(entry_id, criticality="error", limits='{"min_limit": 0, "max_limit": 10}', function="is_in_range"):
    row = {"entry_id": entry_id, "rule_set": "t", "rule_name": "x_range", "name": "x_range", "criticality": criticality}
    return row | {"function": function, "columns": ["x"], "arguments": limits, "filter": None, "user_metadata": None}


def test_inventory_looks_into_lists_maps_and_structs(spark):
    # Made-up addresses for the test.
    rows = [(1, "x", ["a@b.test", None], {"10.0.0.1": 1}, (None, 2)), (2, None, None, None, None), (3, "a@b.", ["10.0", ".0.1"], {}, ("y", 1))]
    df = spark.createDataFrame(rows, "id int, s string, l array<string>, m map<string,int>, r struct<a:string,b:int>")
    got = {r["column_name"]: tuple(r)[1:] for r in notes.scan_columns(df).collect()}
    assert got == {"s": (2, 0, None), "l": (2, 1, ["EMAIL_ADDRESS"]), "m": (2, 1, ["IP_ADDRESS"]), "r": (2, 0, None)}


def test_scoring_reads_the_latest_registered_version(spark, out_dir):
    registry = f"{out_dir}/registry"
    row = lambda center: (models.READING_MODEL, "temperature", "reading_value", center, 1.0, 5)
    for center in (0.0, 1e6):
        trained = spark.createDataFrame([row(center)], "model_name string, segment string, feature string, center double, scale double, n bigint")
        models.register_model(spark, trained, registry)
    versions = models.latest_versions(spark.read.parquet(registry)).select("version", "center", "is_latest")
    assert sorted(map(tuple, versions.collect())) == [(1, 0.0, False), (2, 1e6, True)]


def test_retraining_keeps_the_first_version(spark):
    rows = models.anomaly_registry_versions(spark, data_dir("odd")).collect()
    assert {r["version"] for r in rows} == {1, 2}
    newest = {}
    for r in rows:
        newest[r["segment"]] = max(r["version"], newest.get(r["segment"], 0))
    assert all(r["is_latest"] == (r["version"] == newest[r["segment"]]) for r in rows)


def test_conformed_cycles_match_reference_sql(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        assert spark_rows(historian.historian_conform(spark, base)) == duck_rows(duck(base), historian.CONFORMED_CYCLES_SQL)


def test_average_bound_skips_nan(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", 9.0), ("b", None), ("c", float("nan"))], "g string, x double")
    check = rule(is_aggr_not_greater_than(column="x", limit=5, aggr_type="avg", group_by=["g"]))
    flagged = flag_rules(df, [check], pr.plant_context())
    assert sorted(r["g"] for r in flagged.frame.where(F.col(flagged.specs[0].violated)).collect()) == ["b", "b"]
