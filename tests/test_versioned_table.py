"""Merges into a versioned table, and the maintenance tables built on it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vigil.plans import datasets

SCHEMA = "id string, day int, v string"


def content(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_maintenance_loads_in_turn_equal_one_load(spark, out_dir):
    tables = {n: spark.read.parquet(os.path.join(data_dir("odd"), f"{n}.parquet")) for n in ("maintenance_records", "machines")}
    loads, machines = tables["maintenance_records"], tables["machines"]
    days = sorted(r[0] for r in loads.select("ingest_date").distinct().collect())
    half = F.col("ingest_date") < F.lit(days[len(days) // 2])
    whole = datasets.load_maintenance(loads, machines, out_dir + "/whole")
    for part in (loads.where(half), loads.where(~half), loads.where(half)):
        parts = datasets.load_maintenance(part, machines, out_dir + "/parts")
    for view in (datasets.maintenance_silver, datasets.maintenance_quarantine):
        one, other = (view(t.read(spark)).select("maintenance_id", "ingest_date") for t in (whole, parts))
        assert content(one) == content(other) and one.count() > 0
    assert spark.read.parquet(out_dir + "/parts/bronze").count() == loads.count()
