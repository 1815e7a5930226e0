"""Anomaly jobs over sensor readings and machine cycles."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.anomaly import fit_robust, score_robust
from vigil.plans import plant_rules as pr
from vigil.sources.io import job_dir, path_exists, read_table

READING_FEATURES = ["reading_value", "battery_level"]
READING_MODEL = "sensor_readings_anomaly"
CYCLE_FEATURES = ["torque_nm", "rotational_speed_rpm", "process_temp_k"]
CYCLE_MODEL = "machine_cycles_anomaly"
ANOMALY_THRESHOLD = 0.5
# The first of two trainings sees the readings that arrived before this day.
FIRST_TRAINING_BEFORE = date(2025, 4, 1)


def register_model(spark: SparkSession, model: DataFrame, registry: str) -> DataFrame:
    """Append a model to the registry with the next version for its name, and read that version back."""
    known = model.sparkSession.read.parquet(registry).groupBy("model_name").agg(F.max("version").alias("last")) if path_exists(spark, registry) else None
    last = {} if known is None else {r["model_name"]: r["last"] for r in known.collect()}  # one row per model
    version = F.lit(1)
    for name, number in last.items():
        version = F.when(F.col("model_name") == name, number + 1).otherwise(version)
    folder = os.path.join(job_dir(spark, "trained_model"), "rows")
    model.withColumn("version", version.cast("int")).write.parquet(folder)
    trained = spark.read.parquet(folder)
    trained.coalesce(1).write.mode("append").parquet(registry)
    return trained


def latest_versions(registry: DataFrame) -> DataFrame:
    """The registry with ``is_latest``: true for the rows of each segment's highest version, which scoring reads."""
    newest = F.max("version").over(Window.partitionBy("model_name", "segment"))
    return registry.withColumn("is_latest", F.col("version") == newest)


def numeric_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """The numeric columns of a table, in order, but for ids and others to leave out."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def train_reading_model(readings: DataFrame) -> DataFrame:
    return fit_robust(readings, numeric_features(readings, ["reading_id"]), segment="sensor_type", model_name=READING_MODEL)


def anomaly_train(spark: SparkSession, base_dir: str, registry: str | None = None) -> DataFrame:
    """Fit the per-sensor-type model (plus a global one) and register it."""
    registry = registry or os.path.join(job_dir(spark, "anomaly_train"), "model_registry")
    model = train_reading_model(read_table(spark, base_dir, "sensor_readings"))
    return register_model(spark, model, registry).select(
        "model_name", "segment", "feature", "version", "center", "scale", "n"
    )


def anomaly_registry_versions(spark: SparkSession, base_dir: str, registry: str | None = None) -> DataFrame:
    """Train on the first quarter's readings, then on all of them; return every registered version."""
    registry = registry or os.path.join(job_dir(spark, "anomaly_registry_versions"), "model_registry")
    readings = read_table(spark, base_dir, "sensor_readings")
    for known in (readings.where(F.col("ingest_date") < F.lit(FIRST_TRAINING_BEFORE)), readings):
        register_model(spark, train_reading_model(known), registry)
    return latest_versions(spark.read.parquet(registry)).select("version", "segment", "feature", "center", "scale", "n", "is_latest")


def severity(score: Column) -> Column:
    """``normal``, ``suspicious`` (over 3 scales from the center) or ``severe`` (over 12); NULL without a score."""
    return F.when(score > 0.8, "severe").when(score > ANOMALY_THRESHOLD, "suspicious").when(score.isNotNull(), "normal")


def _scored_readings(spark: SparkSession, base_dir: str, registry: str | None) -> DataFrame:
    """Readings scored by the latest registered model; an empty registry is trained first."""
    registry = registry or os.path.join(job_dir(spark, "anomaly_score"), "model_registry")
    if not path_exists(spark, registry):
        anomaly_train(spark, base_dir, registry)
    model = latest_versions(spark.read.parquet(registry).where(F.col("model_name") == READING_MODEL)).where("is_latest")
    return score_robust(read_table(spark, base_dir, "sensor_readings"), model, READING_FEATURES, segment="sensor_type")


def anomaly_score(spark: SparkSession, base_dir: str, registry: str | None = None) -> DataFrame:
    scored = _scored_readings(spark, base_dir, registry)
    return scored.select("reading_id", "anomaly_score", severity(F.col("anomaly_score")).alias("severity"), "top_feature")


def anomaly_split(spark: SparkSession, base_dir: str, out_dir: str | None = None, registry: str | None = None) -> DataFrame:
    """Write anomalous and normal readings to separate tables; return the anomalous ones."""
    out_dir = out_dir or job_dir(spark, "anomaly_split")
    scored = _scored_readings(spark, base_dir, registry)
    anomalous = F.coalesce(F.col("anomaly_score") > ANOMALY_THRESHOLD, F.lit(False))
    scored.where(anomalous).write.mode("overwrite").parquet(os.path.join(out_dir, "anomalous"))
    scored.where(~anomalous).write.mode("overwrite").parquet(os.path.join(out_dir, "normal"))
    return spark.read.parquet(os.path.join(out_dir, "anomalous")).select("reading_id", "anomaly_score")


def anomaly_with_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both reasons per reading: a rule error and an anomalous value."""
    from vigil.operators.annotate import failed_names, flag_rules

    readings = read_table(spark, base_dir, "sensor_readings")
    model = fit_robust(readings, ["reading_value"], segment="sensor_type", include_global=False, stddev_fallback=False)
    scored = score_robust(readings, model, ["reading_value"], segment="sensor_type", use_global=False)
    rules = [pr.ids_not_empty(), pr.reading_not_in_future(), pr.firmware_starts_with_v()]
    flagged = flag_rules(scored, rules, pr.plant_context())
    rule_error = failed_names(flagged, "error").isNotNull()
    nan = F.isnan("reading_value")
    anomalous = nan | F.coalesce(F.col("anomaly_score") > ANOMALY_THRESHOLD, F.lit(False))
    return flagged.frame.select(
        "reading_id",
        rule_error.alias("rule_error"),
        anomalous.alias("anomalous"),
        (rule_error | anomalous).alias("quarantined"),
    )


def cycle_anomaly_train_score(spark: SparkSession, base_dir: str, registry: str | None = None) -> DataFrame:
    """Per product-type model on cycle features; registers it and scores every cycle."""
    cycles = read_table(spark, base_dir, "machine_cycles")
    registry = registry or os.path.join(job_dir(spark, "cycle_anomaly"), "model_registry")
    model = fit_robust(cycles, CYCLE_FEATURES, segment="product_type", include_global=False, model_name=CYCLE_MODEL)
    registered = register_model(spark, model, registry)
    scored = score_robust(cycles, registered, CYCLE_FEATURES, segment="product_type", use_global=False)
    return scored.select("udi", "anomaly_score")
