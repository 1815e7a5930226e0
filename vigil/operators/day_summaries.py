"""Small summaries of readings per day, from which any period is answered without the readings.

A summary holds an exact count of values, a KLL sketch of their distribution and a Theta sketch of
the sensors seen.  Sketches merge without loss of accuracy, so months, quarters or any other set of
days cost one pass over a few rows a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.sources.io import replace_partitions

VALUES_KEPT = 1000  # ranks are right to about 0.3%
SENSORS_KEPT = 14  # as a power of two: counts are right to about 0.8%


def utc_day(timestamp: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_timestamp(timestamp) / 86_400).cast("int"))


def summarise_days(readings: DataFrame) -> DataFrame:
    """One row per load (``ingest_date``), UTC day and sensor type; rows without a timestamp are left out."""
    value = F.when(~F.isnan("reading_value"), F.col("reading_value"))
    # Theta sketches pass over empty strings, which count as a sensor here.
    sensor = F.concat(F.lit("="), "sensor_id")
    return (
        readings.where(F.col("reading_timestamp").isNotNull())
        .groupBy("ingest_date", utc_day(F.col("reading_timestamp")).alias("day"), "sensor_type")
        .agg(
            F.count(value).alias("n_values"),
            F.kll_sketch_agg_double(value, VALUES_KEPT).alias("distribution"),
            F.theta_sketch_agg(sensor, SENSORS_KEPT).alias("sensors"),
        )
    )


def store_day_summaries(readings: DataFrame, path: str) -> None:
    """Summarise loads and store them; a load summarised again replaces its earlier summaries.

    Readings that come late add a row for their day, which answers merge with that day's others.
    """
    replace_partitions(summarise_days(readings), path, ["ingest_date"])


def monthly_answers(summaries: DataFrame) -> DataFrame:
    """Per UTC month and sensor type: values, their 95th percentile, sensors seen, and sensors gone since the month before."""
    months = summaries.groupBy(F.trunc("day", "month").alias("month"), "sensor_type").agg(
        F.sum("n_values").alias("n_values"),
        F.kll_merge_agg_double("distribution", VALUES_KEPT).alias("distribution"),
        F.theta_union_agg("sensors", SENSORS_KEPT).alias("seen"),
    )
    before = months.select(F.add_months("month", 1).alias("month"), "sensor_type", F.col("seen").alias("seen_before"))
    return months.join(before, ["month", "sensor_type"], "left").select(
        "month",
        "sensor_type",
        "n_values",
        F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("distribution", F.lit(0.95))).alias("p95"),
        F.theta_sketch_estimate("seen").alias("sensors"),
        F.coalesce(F.theta_sketch_estimate(F.theta_difference("seen_before", "seen")), F.lit(0)).cast("bigint").alias("gone_sensors"),
    )
