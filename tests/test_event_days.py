"""Whole event-time days are judged alike whatever way their rows arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vigil.plans import streams
from vigil.streaming import checks as sc

SCHEMA = "reading_id long, sensor_type string, reading_value double, at string, ingest string"
# Made-up readings in three files; the third brings rows for days more than 45 days back.
FILES = [
    [(1, "pressure", 9.0, "2025-01-01 08:00:00", "2025-01-01"), (2, "pressure", 12.0, "2025-01-02 23:59:59", "2025-01-02"), (3, "voltage", None, "2031-01-01 00:00:00", "2025-01-02")],
    [(4, "pressure", 8.0, "2025-01-02 00:00:00", "2025-01-02"), (5, "pressure", 5.0, "2025-01-02 10:00:00", "2025-01-03"), (6, "humidity", float("nan"), None, "2025-01-03")],
    [(7, "pressure", 30.0, "2025-01-01 09:00:00", "2025-04-01"), (3, "voltage", 5.0, "2031-01-01 12:00:00", "2025-04-01"), (7, "pressure", 30.0, "2025-01-01 09:00:00", "2025-04-01")],
]
# After the second file the 2nd of January is in order again; after the third the 1st isn't any more.
EXPECTED = [(1, "2025-01-01", True, False), (3, "2031-01-01", False, True), (3, "2031-01-01", False, True), (7, "2025-01-01", True, True), (7, "2025-01-01", True, True)]


def frame(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.select("reading_id", "sensor_type", "reading_value", F.to_timestamp("at").alias("reading_timestamp"), F.to_date("ingest").alias("ingest_date"))


def land(spark, folder, upto):
    for rows in FILES[:upto]:
        frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def source(spark, folder, files):
    return spark.readStream.schema(frame(spark, []).schema).option("maxFilesPerTrigger", files).parquet(folder)


def marks(df):
    return sorted((r["reading_id"], str(r["window_start"])[:10], r["mean_exceeded"], r["duplicated"]) for r in df.collect())


@pytest.mark.parametrize("files", [1, 3])
def test_batches_do_not_change_the_marks(spark, out_dir, files):
    land(spark, out_dir + "/in", 3)
    for _ in range(2):  # the second run finds nothing new
        assert marks(streams.stream_window_row_marks(spark, "", out_dir + "/out", source(spark, out_dir + "/in", files))) == EXPECTED


def test_a_stop_between_log_and_quarantine_is_made_good(spark, out_dir):
    land(spark, out_dir + "/in", 3)
    calls = []

    def stops_once(rows):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped on purpose")
        return streams.mark_reading_days(rows)

    run = lambda judge: sc.judge_event_days(source(spark, out_dir + "/in", 1), judge, out_dir + "/out", out_dir + "/ckpt", "reading_timestamp")
    with pytest.raises(Exception, match="stopped on purpose"):
        run(stops_once)
    run(stops_once)
    assert marks(sc.quarantined_days(spark, out_dir + "/out")) == EXPECTED


def test_no_readings(spark, out_dir):
    frame(spark, []).coalesce(1).write.parquet(out_dir + "/in")
    assert marks(streams.stream_window_row_marks(spark, "", out_dir + "/out", source(spark, out_dir + "/in", 1))) == []
