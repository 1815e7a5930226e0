"""Structured Streaming forms of the checks.

Row rules are stateless, so a stream is annotated with the same projection as
a batch.  Sinks are Parquet paths with their own checkpoints.  Jobs that write
several sinks per micro-batch use ``foreachBatch`` and replace the batch's own
``batch_id`` partition in every sink, so a replayed batch (after a crash
between the write and the commit) rewrites instead of duplicating.  Runs use
the available-now trigger: process everything present, then stop.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta
from typing import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.annotate import annotate, count_metrics, invalid_rows, valid_rows
from vigil.operators.rules import Rule, RunContext
from vigil.sources.io import path_exists, replace_partitions


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def replace_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows as its own partition of a sink, in place of those of an earlier attempt.

    Give rows without a batch id, persisted ones too: Spark sorts all rows by a partition column, in
    memory, unless it sees in the plan that the column is constant.
    """
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])


def stream_split(
    stream: DataFrame,
    rules: Sequence[Rule],
    ctx: RunContext,
    valid_path: str,
    quarantine_path: str,
    checkpoint_root: str,
) -> None:
    """Two sinks, each with its own checkpoint: rows without errors, and rows with any issue.

    The valid sink keeps the warnings column so warning-only rows stay
    explained; the file sinks commit each batch exactly once.
    """
    annotated = annotate(stream, rules, ctx)
    valid = annotated.where(F.col("_errors").isNull()).drop("_errors")
    quarantine = invalid_rows(annotated)
    q1 = (
        valid.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint_root, "valid"))
        .trigger(availableNow=True)
        .start(valid_path)
    )
    q2 = (
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint_root, "quarantine"))
        .trigger(availableNow=True)
        .start(quarantine_path)
    )
    _run(q1)
    _run(q2)


def check_and_save_stream(
    stream: DataFrame,
    rules: Sequence[Rule],
    ctx: RunContext,
    output_path: str,
    quarantine_path: str,
    metrics_path: str,
    checkpoint: str,
) -> None:
    """One read feeds every sink; each micro-batch replaces its own partition in each sink.

    Per-batch row metrics are written with the batch id and run time.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        annotated = annotate(batch, rules, ctx).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            replace_batch(annotated, output_path, batch_id)
            replace_batch(invalid_rows(annotated), quarantine_path, batch_id)
            m = annotated.agg(*count_metrics(annotated)).collect()[0].asDict()
        finally:
            annotated.unpersist()
        _write_metrics(batch.sparkSession, m, ctx, batch_id, metrics_path)

    q = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)


def _write_metrics(spark: SparkSession, metrics: dict, ctx: RunContext, batch_id: int, path: str) -> None:
    rows = [(k, float(v), ctx.run_id, ctx.now, batch_id) for k, v in metrics.items()]
    df = spark.createDataFrame(rows, "metric_name string, metric_value double, run_id string, run_time timestamp, batch_id bigint")
    replace_partitions(df, path, ["batch_id"])


def stream_metrics(
    stream: DataFrame, rules: Sequence[Rule], ctx: RunContext, metrics_path: str, checkpoint: str
) -> None:
    """Record the four row counts of every micro-batch (a replayed batch replaces its rows)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        annotated = annotate(batch, rules, ctx)
        m = annotated.agg(*count_metrics(annotated)).collect()[0].asDict()
        _write_metrics(batch.sparkSession, m, ctx, batch_id, metrics_path)

    q = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)


def ingest_files(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    format: str = "parquet",
) -> None:
    """Append new files from a landing folder to a bronze table.

    The schema is inferred from the files present at the first run and saved
    beside the checkpoint; later runs reuse it.  The checkpoint records the
    files already processed, so a restart reads only new files.
    """
    schema_file = os.path.join(checkpoint, "_schema.json")
    jvm_exists = path_exists(spark, schema_file)
    if jvm_exists:
        text = spark.read.text(schema_file).collect()
        schema = T.StructType.fromJson(json.loads("".join(r[0] for r in text)))
    else:
        schema = spark.read.format(format).load(landing).schema
        spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(schema_file)
    stream = spark.readStream.schema(schema).format(format).load(landing)
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint, "stream"))
        .trigger(availableNow=True)
        .start(bronze)
    )
    _run(q)


def mark_late(
    batch: DataFrame,
    state_path: str,
    event_time: str,
    day_column: str,
    delay: timedelta,
    ignore_after: datetime | None = None,
    batch_id: int = 0,
) -> DataFrame:
    """Add ``is_late``: the event time is before its day's watermark.

    A day's watermark is the greatest event time of all earlier days, minus
    ``delay``; times after ``ignore_after`` (clock faults) do not move it.
    The state table holds each micro-batch's maxima per day in a partition of
    their own.  A stop at any point leaves those of finished batches as they
    were, and a batch that runs again replaces its own.  The running maximum
    over days is a window over that table only.
    """
    ts = F.col(event_time)
    usable = ts if ignore_after is None else F.when(ts <= F.lit(ignore_after), ts)
    maxima = batch.groupBy(day_column).agg(F.max(usable).alias("max_ts")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    replace_partitions(maxima, state_path, ["batch_id"])
    seen = batch.sparkSession.read.schema(maxima.schema).parquet(state_path).where(F.col("batch_id") <= batch_id)
    maxima = seen.groupBy(day_column).agg(F.max("max_ts").alias("max_ts"))
    from pyspark.sql import Window

    # One row per day: a single-partition running maximum is bounded by the number of days.
    w = Window.orderBy(day_column).rowsBetween(Window.unboundedPreceding, -1)
    marks = maxima.select(day_column, (F.max("max_ts").over(w) - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS")).alias("watermark"))
    out = batch.join(F.broadcast(marks), day_column, "left")
    late = F.coalesce(ts < F.col("watermark"), F.lit(False))
    return out.withColumn("is_late", late).drop("watermark")


def late_quarantine_stream(
    stream: DataFrame,
    rules: Sequence[Rule],
    ctx: RunContext,
    out_dir: str,
    checkpoint: str,
    event_time: str,
    day_column: str,
    delay: timedelta,
    ignore_after: datetime | None,
) -> None:
    """Quarantine rows behind the watermark with a 'late' issue; split the rest as usual."""
    state = os.path.join(checkpoint, "_watermarks")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        marked = mark_late(batch, state, event_time, day_column, delay, ignore_after, batch_id)
        marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            replace_batch(marked.select(*batch.columns, "is_late"), os.path.join(out_dir, "arrivals"), batch_id)
            late = marked.where("is_late").drop("is_late").withColumn(
                "_late", F.array(F.struct(F.lit("late").alias("name"), F.lit("arrived behind the event-time watermark").alias("message")))
            )
            replace_batch(late, os.path.join(out_dir, "late_quarantine"), batch_id)
            annotated = annotate(marked.where(~F.col("is_late")).drop("is_late"), rules, ctx)
            replace_batch(valid_rows(annotated), os.path.join(out_dir, "valid"), batch_id)
            replace_batch(invalid_rows(annotated), os.path.join(out_dir, "quarantine"), batch_id)
        finally:
            marked.unpersist()

    q = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)


def windowed_updates(
    aggregated: DataFrame, out_path: str, checkpoint: str
) -> None:
    """Write the updated windows of each micro-batch, tagged with the batch id.

    With update mode and a watermark, state for closed windows is dropped; the
    sink keeps every batch's updates and a reader takes each window's latest.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_batch(batch, out_path, batch_id)

    q = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def latest_windows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Each window's last emitted value across batches."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in (*keys, "batch_id")]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, "v.*")


def mark_window_rows(
    rows: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    issue: str,
    quarantine_path: str,
    event_time: str = "reading_timestamp",
    window: str = "1 day",
) -> None:
    """Write every row that falls in a flagged (window, key) to the quarantine sink.

    ``windows`` holds ``window_start`` and the keys of the flagged windows; it is
    a verdict table (one row per flagged window), joined to the rows on the
    window start and keys, so no row is repeated.
    """
    tagged = rows.where(F.col(event_time).isNotNull()).withColumn("window_start", F.window(event_time, window)["start"])
    flagged = tagged.join(windows.select("window_start", *keys).distinct(), ["window_start", *keys], "left_semi")
    issues = F.array(F.struct(F.lit(issue).alias("name"), F.lit("row belongs to a flagged event-time window").alias("message")))
    flagged.withColumn("_errors", issues).write.mode("overwrite").parquet(quarantine_path)


def judge_event_days(
    stream: DataFrame,
    judge: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    event_time: str,
) -> None:
    """Judge a stream's rows by whole event-time days, rows that came earlier or later included.

    Every micro-batch first adds its rows to a log of arrivals, kept by UTC day of ``event_time``.
    Then the days it touched are judged again from the log, and their part of the quarantine is
    replaced.  No state is held between batches and no row is ever too late.  ``judge`` takes all
    logged rows of some days, with ``window_start``, and returns them with an array ``_errors``
    that is NULL for rows in order.  A batch that is run again after a stop replaces its own rows
    in the log, so neither restarts nor the borders between batches change the result.  Rows
    without event time belong to no day.
    """
    log, quarantine = os.path.join(out_dir, "arrivals"), os.path.join(out_dir, "quarantine")
    day = F.floor(F.unix_timestamp(event_time) / 86_400).cast("int")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.where(F.col(event_time).isNotNull()).withColumn("event_day", day).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(arrived.hint("rebalance", "event_day"), log, ["event_day", "batch_id"])
        logged = spark.read.schema(arrived.schema).parquet(log)
        days = [r[0] for r in logged.where(F.col("batch_id") == batch_id).select("event_day").distinct().collect()]  # calendar days
        rows = logged.where(F.col("event_day").isin(days)).drop("batch_id")
        judged = judge(rows.withColumn("window_start", F.timestamp_seconds(F.col("event_day") * F.lit(86_400))))
        # Replacing a day needs at least one row of it: an empty row clears days that are in order now.
        # The one without a day gives the quarantine its columns before any row needs it.
        spare = spark.createDataFrame([(d,) for d in [*days, None]], "event_day int")
        marked = judged.where(F.col("_errors").isNotNull()).unionByName(spare, allowMissingColumns=True)
        replace_partitions(marked.hint("rebalance", "event_day"), quarantine, ["event_day"])

    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def quarantined_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that :func:`judge_event_days` holds in quarantine now."""
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).where(F.col("_errors").isNotNull()).drop("event_day")
