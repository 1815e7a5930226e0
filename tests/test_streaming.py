"""Streams agree with the batch check, and a restart adds no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vigil.operators.annotate import annotate, issue_names
from vigil.plans import plant_rules as pr
from vigil.plans import streams
from vigil.streaming import checks as sc


def test_stream_split_equals_batch_and_restart_adds_nothing(spark, out_dir):
    base = data_dir("odd")
    valid, quarantine, ckpt = (os.path.join(out_dir, p) for p in ("valid", "quarantine", "ckpt"))
    for _ in range(2):
        sc.stream_split(streams.readings_stream(spark, base), pr.sensor_stream_rules(), pr.plant_context(), valid, quarantine, ckpt)
    batch = annotate(spark.read.parquet(os.path.join(base, "sensor_readings.parquet")), pr.sensor_stream_rules(), pr.plant_context())
    assert spark.read.parquet(valid).count() == batch.where("_errors IS NULL").count()
    q = spark.read.parquet(quarantine).select("reading_id", issue_names("_errors").alias("e"), issue_names("_warnings").alias("w"))
    b = batch.where("_errors IS NOT NULL OR _warnings IS NOT NULL").select(
        "reading_id", issue_names("_errors").alias("e"), issue_names("_warnings").alias("w")
    )
    assert q.exceptAll(b).count() == 0 and b.exceptAll(q).count() == 0


def test_stream_metrics_totals_equal_batch_counts(spark):
    base = data_dir("odd")
    got = {r[0]: r[1] for r in streams.stream_metrics(spark, base).collect()}
    readings = spark.read.parquet(os.path.join(base, "sensor_readings.parquet"))
    batch = annotate(readings, pr.sensor_stream_rules(), pr.plant_context())
    assert got["input_row_count"] == readings.count()
    assert got["error_row_count"] == batch.where("_errors IS NOT NULL").count()


def test_late_marks_follow_earlier_days(spark, out_dir):
    rows = [
        (1, "2025-01-01", "2025-01-01 10:00:00"),
        (2, "2025-01-02", "2025-01-02 12:00:00"),
        (3, "2025-01-03", "2024-12-31 09:00:00"),
        (4, "2025-01-03", None),
        (5, "2025-01-03", "2025-01-01 11:00:00"),
        (6, "2025-01-03", "2025-01-01 13:00:00"),
    ]
    df = spark.createDataFrame(rows, "id int, day string, ts string").select(
        "id", F.to_date("day").alias("ingest_date"), F.to_timestamp("ts").alias("reading_timestamp")
    )
    from datetime import timedelta

    marked = sc.mark_late(df, os.path.join(out_dir, "state"), "reading_timestamp", "ingest_date", timedelta(hours=24), None)
    got = {r["id"]: r["is_late"] for r in marked.collect()}
    assert got == {1: False, 2: False, 3: True, 4: False, 5: True, 6: False}


def test_check_and_save_restart_keeps_one_copy(spark, out_dir):
    base = data_dir("odd")
    paths = [os.path.join(out_dir, p) for p in ("output", "quarantine", "metrics", "ckpt")]
    for _ in range(2):
        sc.check_and_save_stream(streams.readings_stream(spark, base), pr.sensor_stream_rules(), pr.plant_context(), *paths)
    readings = spark.read.parquet(os.path.join(base, "sensor_readings.parquet"))
    assert spark.read.parquet(paths[0]).count() == readings.count()
    totals = {r[0]: r[1] for r in spark.read.parquet(paths[2]).groupBy("metric_name").sum("metric_value").collect()}
    assert totals["input_row_count"] == readings.count()


def test_windows_agree_for_one_and_several_batches(spark, out_dir):
    """The table as a folder of part files, taken one file at a time, loses no reading to future-dated ones."""
    from vigil.plans import streams

    readings = spark.read.parquet(os.path.join(data_dir("sf0.001"), "sensor_readings.parquet"))
    days = sorted(r[0] for r in readings.select("ingest_date").distinct().collect())
    for k in range(4):  # files arrive in order of their days
        some = readings.where(F.col("ingest_date").isin(days[k * len(days) // 4 : (k + 1) * len(days) // 4]))
        some.coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "sensor_readings.parquet"))
    whole = streams.readings_stream

    def one_file_at_a_time(session, base_dir):
        schema = readings.schema
        return session.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(base_dir, "sensor_readings.parquet"))

    key = lambda r: (r["window_start"], r["sensor_type"] or "")
    once = sorted(streams.stream_window_aggregate_check(spark, out_dir).collect(), key=key)
    try:
        streams.readings_stream = one_file_at_a_time
        several = sorted(streams.stream_window_aggregate_check(spark, out_dir).collect(), key=key)
    finally:
        streams.readings_stream = whole
    assert [(key(r), r["n_values"]) for r in once] == [(key(r), r["n_values"]) for r in several]
    assert sum(r["n_values"] for r in once) == readings.where("reading_timestamp IS NOT NULL AND reading_value IS NOT NULL AND NOT isnan(reading_value)").count()


@pytest.fixture
def few_readings(spark, tmp_path):
    """A folder with a table of made-up readings of two days; the last one arrives late."""
    spark.sql("""
        SELECT id AS reading_id, 'SEN-00000001' AS sensor_id, 'MCH-001' AS machine_id, 'voltage' AS sensor_type, 1.0D * id AS reading_value,
          timestamp_seconds(unix_timestamp(TIMESTAMP '2025-01-05 10:00:00') + IF(id = 9, -500000, id * 9000)) AS reading_timestamp,
          DATE '2024-01-01' AS calibration_date, 50 AS battery_level, 'A' AS facility_zone, true AS is_active, 'v1.0.0' AS firmware_version,
          date_add(DATE '2025-01-05', CAST(id DIV 5 AS INT)) AS ingest_date
        FROM range(10)
    """).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    return str(tmp_path)


@pytest.fixture
def written(monkeypatch):
    """The plans of all tables that a stream writes, by folder."""
    write, plans = sc.replace_partitions, {}

    def noted(df, path, *args, **kwargs):
        plans[os.path.basename(path)] = df._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(sc, "replace_partitions", noted)
    return plans


def test_checked_batches_are_written_without_sorting(spark, few_readings, written):
    assert streams.stream_check_and_save(spark, few_readings).count() == 10
    # A constant in the last step, not a column of the persisted rows.
    assert "0 AS batch_id" in written["output"] and "0 AS batch_id" in written["quarantine"]


def test_late_and_other_arrivals_are_written_without_sorting(spark, few_readings, written):
    late = streams.stream_late_quarantine(spark, few_readings).where("is_late")
    assert [r["reading_id"] for r in late.collect()] == [9]
    assert all("0 AS batch_id" in written[sink] for sink in ("arrivals", "late_quarantine", "valid", "quarantine"))
