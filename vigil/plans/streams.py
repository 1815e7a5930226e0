"""Streaming jobs over sensor readings."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.annotate import annotate, invalid_rows, issue_names
from vigil.operators.dataset_checks import foreign_key
from vigil.operators.rules import rule
from vigil.plans import plant_rules as pr
from vigil.sources.io import job_dir, read_table, table_path
from vigil.streaming import checks as sc

DAY = timedelta(days=1)
LATE_DELAY = timedelta(hours=24)
WINDOW_WATERMARK = "45 days"


def readings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor readings read as a stream (the schema comes from the table itself).

    The path is a pattern, which the file source takes for a single file as well as for a folder of
    part files; files added to the folder later are read too.
    """
    schema = read_table(spark, base_dir, "sensor_readings").schema
    path = table_path(base_dir, "sensor_readings")
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def _plausible_time() -> F.Column:
    """The reading's time, or the end of its arrival day if it claims to be later.

    The watermark follows this column: readings dated in the future would otherwise push it ahead
    and ordinary ones would be dropped as late.
    """
    return F.least("reading_timestamp", F.date_add("ingest_date", 1).cast("timestamp"))


def _day(column: str) -> F.Column:
    """Start of the UTC day that holds a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(column) / 86_400) * 86_400)


def stream_quarantine_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "stream_quarantine_split")
    valid, quarantine = os.path.join(out_dir, "valid"), os.path.join(out_dir, "quarantine")
    sc.stream_split(readings_stream(spark, base_dir), pr.sensor_stream_rules(), pr.plant_context(), valid, quarantine, os.path.join(out_dir, "_checkpoints"))
    v = spark.read.parquet(valid).select(
        "reading_id", F.lit("valid").alias("sink"), F.lit(None).cast("array<string>").alias("error_rules"), issue_names("_warnings").alias("warning_rules")
    )
    q = spark.read.parquet(quarantine).select(
        "reading_id", F.lit("quarantine").alias("sink"), issue_names("_errors").alias("error_rules"), issue_names("_warnings").alias("warning_rules")
    )
    return v.unionByName(q)


def stream_check_and_save(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "stream_check_and_save")
    output = os.path.join(out_dir, "output")
    sc.check_and_save_stream(
        readings_stream(spark, base_dir),
        pr.sensor_stream_rules(),
        pr.plant_context(),
        output,
        os.path.join(out_dir, "quarantine"),
        os.path.join(out_dir, "metrics"),
        os.path.join(out_dir, "_checkpoint"),
    )
    return spark.read.parquet(output).select(
        "reading_id",
        "ingest_date",
        issue_names("_errors").alias("error_rules"),
        issue_names("_warnings").alias("warning_rules"),
        F.col("_errors").isNull().alias("is_valid"),
    )


def stream_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "stream_metrics")
    path = os.path.join(out_dir, "metrics")
    sc.stream_metrics(readings_stream(spark, base_dir), pr.sensor_stream_rules(), pr.plant_context(), path, os.path.join(out_dir, "_checkpoint"))
    return spark.read.parquet(path).groupBy("metric_name").agg(F.sum("metric_value").cast("double").alias("metric_value"))


def stream_late_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Late readings go to quarantine with a 'late' issue; the watermark survives restarts."""
    out_dir = out_dir or job_dir(spark, "stream_late_quarantine")
    ctx = pr.plant_context()
    ignore_after = pr.PLANT_NOW + timedelta(seconds=pr.FUTURE_OFFSET_SECONDS)
    sc.late_quarantine_stream(
        stream if stream is not None else readings_stream(spark, base_dir),
        pr.sensor_stream_rules(),
        ctx,
        out_dir,
        os.path.join(out_dir, "_checkpoint"),
        "reading_timestamp",
        "ingest_date",
        LATE_DELAY,
        ignore_after,
    )
    return spark.read.parquet(os.path.join(out_dir, "arrivals")).select("reading_id", "ingest_date", "is_late")


def _cap() -> F.Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in pr.SENSOR_TYPE_CAPS.items() for x in kv]), F.col("sensor_type"))


def stream_window_aggregate_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily mean reading per sensor type on a stream, against the type's cap."""
    out_dir = out_dir or job_dir(spark, "stream_window_aggregate_check")
    v = F.when(~F.isnan("reading_value"), F.col("reading_value"))
    agg = (
        readings_stream(spark, base_dir)
        .where(F.col("reading_timestamp").isNotNull())
        .withColumn("seen_at", _plausible_time())
        .withWatermark("seen_at", WINDOW_WATERMARK)
        .groupBy(F.window("seen_at", "1 day"), _day("reading_timestamp").alias("window_start"), "sensor_type")
        .agg(F.count(v).alias("n_values"), F.sum(v).alias("total"))
        .select(F.col("window.start").alias("seen_on"), "window_start", "sensor_type", "n_values", "total")
    )
    path = os.path.join(out_dir, "windows")
    sc.windowed_updates(agg, path, os.path.join(out_dir, "_checkpoint"))
    windows = sc.latest_windows(spark, path, ["seen_on", "window_start", "sensor_type"]).groupBy("window_start", "sensor_type")
    latest = windows.agg(F.sum("n_values").alias("n_values"), F.sum("total").alias("total")).withColumn("mean_value", F.try_divide("total", "n_values")).select(
        "window_start", "sensor_type", "n_values", "mean_value",
        F.coalesce(F.col("mean_value") > _cap(), F.lit(False)).alias("violated"),
    )
    violating = latest.where("violated").select("window_start", "sensor_type")
    sc.mark_window_rows(read_table(spark, base_dir, "sensor_readings"), violating, ["sensor_type"], "window_mean_within_cap", os.path.join(out_dir, "quarantine"))
    return latest


def stream_window_duplicates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repeated message ids per event-time day window on a stream."""
    out_dir = out_dir or job_dir(spark, "stream_window_duplicates")
    counts = (
        readings_stream(spark, base_dir)
        .where(F.col("reading_timestamp").isNotNull())
        .withColumn("seen_at", _plausible_time())
        .withWatermark("seen_at", WINDOW_WATERMARK)
        .groupBy(F.window("seen_at", "1 day"), _day("reading_timestamp").alias("window_start"), "reading_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.col("window.start").alias("seen_on"), "window_start", "reading_id", "copies")
    )
    path = os.path.join(out_dir, "windows")
    sc.windowed_updates(counts, path, os.path.join(out_dir, "_checkpoint"))
    windows = sc.latest_windows(spark, path, ["seen_on", "window_start", "reading_id"]).groupBy("window_start", "reading_id")
    duplicated = windows.agg(F.sum("copies").alias("copies")).where(F.col("copies") > 1)
    sc.mark_window_rows(read_table(spark, base_dir, "sensor_readings"), duplicated.select("window_start", "reading_id"), ["reading_id"], "reading_id_unique_in_window", os.path.join(out_dir, "quarantine"))
    return duplicated


def mark_reading_days(rows: DataFrame) -> DataFrame:
    """Whole days of readings with ``mean_exceeded``, ``duplicated`` and the issues these give."""
    value = F.when(~F.isnan("reading_value"), F.col("reading_value"))
    high = rows.groupBy("window_start", "sensor_type").agg(F.avg(value).alias("mean")).where(F.col("mean") > _cap())
    repeated = rows.groupBy("window_start", "reading_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    marked = rows.join(high, ["window_start", "sensor_type"], "left").join(repeated, ["window_start", "reading_id"], "left")
    issues = [
        F.when(F.col("mean").isNotNull(), F.struct(F.lit("window_mean_within_cap").alias("name"), F.format_string("the day's mean is %s", "mean").alias("message"))),
        F.when(F.col("copies").isNotNull(), F.struct(F.lit("reading_id_unique_in_window").alias("name"), F.format_string("%s rows of the day share the id", "copies").alias("message"))),
    ]
    return marked.select(
        *rows.columns,
        F.col("mean").isNotNull().alias("mean_exceeded"),
        F.col("copies").isNotNull().alias("duplicated"),
        F.when(F.coalesce("mean", "copies").isNotNull(), F.array_compact(F.array(*issues))).alias("_errors"),
    )


def stream_window_row_marks(spark: SparkSession, base_dir: str, out_dir: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Readings of days whose mean breaks the type's cap, and readings whose id repeats within the day.

    Readings that came before their day broke the cap are quarantined too, and those of days that
    fall below it again are let go.
    """
    out_dir = out_dir or job_dir(spark, "stream_window_row_marks")
    source = stream if stream is not None else readings_stream(spark, base_dir)
    sc.judge_event_days(source, mark_reading_days, out_dir, os.path.join(out_dir, "_checkpoint"), "reading_timestamp")
    return sc.quarantined_days(spark, out_dir).select("reading_id", "ingest_date", "window_start", "sensor_type", "mean_exceeded", "duplicated")


def stream_foreign_key_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream-static reference check of each reading's sensor; failures are quarantined."""
    out_dir = out_dir or job_dir(spark, "stream_foreign_key_check")
    sensors = read_table(spark, base_dir, "sensors")
    ctx = pr.plant_context().with_refs({"sensors": sensors})
    fk = rule(foreign_key("sensor_id", "sensor_id", ref_df_name="sensors"), name="sensor_exists")
    annotated = annotate(readings_stream(spark, base_dir), [fk], ctx)
    output, quarantine = os.path.join(out_dir, "output"), os.path.join(out_dir, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sc.replace_batch(batch, output, batch_id)
            sc.replace_batch(invalid_rows(batch), quarantine, batch_id)
        finally:
            batch.unpersist()

    q = annotated.writeStream.foreachBatch(write_batch).option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).trigger(availableNow=True).start()
    sc._run(q)
    return spark.read.parquet(output).select("reading_id", "sensor_id", F.col("_errors").isNotNull().alias("sensor_missing"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that state what the streams above return once all input is processed.

LATE_ARRIVALS_SQL = r"""
WITH d AS (SELECT ingest_date, max(CASE WHEN reading_timestamp <= TIMESTAMPTZ '2025-07-04 00:00:00+00'
                                      THEN reading_timestamp END) AS max_ts
           FROM sensor_readings GROUP BY ingest_date),
w AS (SELECT ingest_date, max(max_ts) OVER (ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          - INTERVAL 24 HOURS AS watermark FROM d)
SELECT r.reading_id, r.ingest_date, coalesce(r.reading_timestamp < w.watermark, false) AS is_late
FROM sensor_readings r JOIN w USING (ingest_date)
"""

DAILY_TYPE_MEANS_SQL = r"""
SELECT time_bucket(INTERVAL 1 DAY, reading_timestamp) AS window_start, sensor_type, count(v) AS n_values, avg(v) AS mean_value,
  coalesce(avg(v) > CASE sensor_type WHEN 'temperature' THEN 100 WHEN 'pressure' THEN 10 WHEN 'vibration' THEN 10
                     WHEN 'humidity' THEN 100 WHEN 'voltage' THEN 260 END, false) AS violated
FROM (SELECT *, CASE WHEN NOT isnan(reading_value) THEN reading_value END AS v FROM sensor_readings
      WHERE reading_timestamp IS NOT NULL)
GROUP BY 1, 2
"""

DAILY_DUPLICATE_IDS_SQL = r"""
SELECT time_bucket(INTERVAL 1 DAY, reading_timestamp) AS window_start, reading_id, count(*) AS copies
FROM sensor_readings WHERE reading_timestamp IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

UNKNOWN_SENSORS_SQL = r"""
SELECT reading_id, sensor_id,
       sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE sensor_id IS NOT NULL) AS sensor_missing
FROM sensor_readings
"""

ROWS_OF_FLAGGED_DAYS_SQL = r"""
WITH r AS (SELECT *, time_bucket(INTERVAL 1 DAY, reading_timestamp) AS window_start FROM sensor_readings WHERE reading_timestamp IS NOT NULL),
marks AS (SELECT *, coalesce(avg(CASE WHEN NOT isnan(reading_value) THEN reading_value END) OVER (PARTITION BY window_start, sensor_type)
    > CASE sensor_type WHEN 'temperature' THEN 100 WHEN 'pressure' THEN 10 WHEN 'vibration' THEN 10
      WHEN 'humidity' THEN 100 WHEN 'voltage' THEN 260 END, false) AS mean_exceeded,
    count(*) OVER (PARTITION BY window_start, reading_id) > 1 AS duplicated FROM r)
SELECT reading_id, ingest_date, window_start, sensor_type, mean_exceeded, duplicated FROM marks WHERE mean_exceeded OR duplicated
"""
