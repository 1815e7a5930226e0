"""Jobs that stop midway go on where they stopped, with the result of an undisturbed run."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vigil.plans import streams
from vigil.streaming import checks as sc


def early_readings(spark):
    readings = spark.read.parquet(os.path.join(data_dir("odd"), "sensor_readings.parquet"))
    first = sorted(r[0] for r in readings.select("ingest_date").distinct().collect() if r[0])[:9]
    return readings.where(F.col("ingest_date").isin(first) | F.col("ingest_date").isNull())


def test_watermarks_outlive_a_stop_in_any_batch(spark, out_dir):
    rows = [(1, 1, "2025-01-01 10:00:00"), (2, 2, "2025-01-05 12:00:00"), (3, 3, "2025-01-04 11:00:00"), (4, 3, "2025-01-04 13:00:00"), (5, 4, None)]
    df = spark.createDataFrame(rows, "id int, day int, ts string").withColumn("ts", F.to_timestamp("ts"))
    state = os.path.join(out_dir, "state")

    def late(batch_id):
        batch = df.where(F.col("day") == batch_id)
        return {r["id"] for r in sc.mark_late(batch, state, "ts", "day", timedelta(hours=24), None, batch_id).where("is_late").collect()}

    assert [late(1), late(2), late(3)] == [set(), set(), {3}]
    assert [late(3), late(3), late(4)] == [{3}, {3}, set()]  # a batch that runs again judges as before


def test_late_readings_are_the_same_after_a_restart(spark, out_dir):
    base = data_dir("odd")
    once = streams.stream_late_quarantine(spark, base, out_dir).count()
    assert streams.stream_late_quarantine(spark, base, out_dir).count() == once > 0
