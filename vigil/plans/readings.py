"""Row-rule jobs over raw sensor readings and maintenance records."""

from __future__ import annotations

import os
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import row_checks as rc
from vigil.operators.annotate import (
    annotate_flagged,
    explode_issues as explode,
    failed_names,
    flag_rules,
    issue_names,
)
from vigil.operators.dataset_checks import foreign_key
from vigil.operators.rules import Rule, RunContext, rule
from vigil.operators.save import check_and_save, save_results
from vigil.plans import plant_rules as pr
from vigil.sources.io import OutputConfig, job_dir, read_table


def failing_rules_long(df: DataFrame, rules: Sequence[Rule], ctx: RunContext, keep: Sequence[Column | str]) -> DataFrame:
    """One row per failing input row and rule: the kept columns and ``rule_name``."""
    flagged = flag_rules(df, rules, ctx)
    empty = F.array().cast(T.ArrayType(T.StringType()))
    parts = [F.when(F.col(s.violated), F.array(F.lit(s.name))).otherwise(empty) for s in flagged.specs]
    names = F.concat(*parts) if len(parts) > 1 else parts[0]
    return flagged.frame.select(*keep, F.explode(names).alias("rule_name"))


def verdict_rows(df: DataFrame, rules: Sequence[Rule], ctx: RunContext, keep: Sequence[Column | str]) -> DataFrame:
    """Per input row: kept columns, failed error and warning names, validity."""
    flagged = flag_rules(df, rules, ctx)
    errors = failed_names(flagged, "error")
    warns = failed_names(flagged, "warn")
    return flagged.frame.select(
        *keep,
        errors.alias("error_rules"),
        warns.alias("warning_rules"),
        errors.isNull().alias("is_valid"),
        (errors.isNotNull() | warns.isNotNull()).alias("quarantined"),
    )


# ------------------------------------------------------------------ split


def sensor_quarantine_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check raw readings with the plant rule set; write valid and quarantine tables.

    Returns one row per input row with the failed rule names by severity.
    Warning-only rows are valid and quarantined.
    """
    readings = read_table(spark, base_dir, "sensor_readings")
    ctx = pr.plant_context()
    out_dir = out_dir or job_dir(spark, "sensor_quarantine_split")
    flagged = flag_rules(readings, pr.sensor_rules(), ctx)
    annotated = annotate_flagged(flagged)
    save_results(
        annotated,
        OutputConfig(os.path.join(out_dir, "valid"), mode="overwrite"),
        OutputConfig(os.path.join(out_dir, "quarantine"), mode="overwrite"),
    )
    errors = issue_names("_errors")
    warns = issue_names("_warnings")
    return annotated.select(
        "reading_id",
        errors.alias("error_rules"),
        warns.alias("warning_rules"),
        F.col("_errors").isNull().alias("is_valid"),
        (F.col("_errors").isNotNull() | F.col("_warnings").isNotNull()).alias("quarantined"),
    )


def check_and_save_with_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check readings, write output and quarantine, append long metric rows; return this run's rows."""
    readings = read_table(spark, base_dir, "sensor_readings")
    ctx = pr.plant_context()
    out_dir = out_dir or job_dir(spark, "check_and_save_with_metrics")
    metrics_table = OutputConfig(os.path.join(out_dir, "metrics"), mode="append")
    output = OutputConfig(os.path.join(out_dir, "output"), mode="overwrite")
    quarantine = OutputConfig(os.path.join(out_dir, "quarantine"), mode="overwrite")
    check_and_save(
        readings,
        pr.sensor_rules(),
        ctx,
        output,
        quarantine,
        metrics_table=metrics_table,
        run_name="sensor_readings_check",
        input_location="sensor_readings",
    )
    metrics = spark.read.parquet(metrics_table.location).where(F.col("run_id") == ctx.run_id)
    return metrics.select(
        "run_id",
        "run_name",
        "metric_name",
        "metric_value",
        "run_time",
        "input_location",
        "output_location",
        "quarantine_location",
        "error_column_name",
        "warning_column_name",
    )


def run_metrics_observe(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row counts and custom aggregates observed while the checked rows are written."""
    readings = read_table(spark, base_dir, "sensor_readings")
    ctx = pr.plant_context()
    out_dir = out_dir or job_dir(spark, "run_metrics_observe")
    annotated = annotate_flagged(flag_rules(readings, pr.sensor_core_rules(), ctx))
    custom = {
        "max_battery_level": F.max("battery_level").cast("double"),
        "nan_reading_count": F.count_if(F.isnan("reading_value")).cast("double"),
    }
    metrics = save_results(
        annotated,
        OutputConfig(os.path.join(out_dir, "valid"), mode="overwrite"),
        OutputConfig(os.path.join(out_dir, "quarantine"), mode="overwrite"),
        custom_metrics=custom,
    )
    order = ["input_row_count", "error_row_count", "warning_row_count", "valid_row_count", "max_battery_level", "nan_reading_count"]
    rows = [(k, metrics.get(k)) for k in order]
    return spark.createDataFrame(rows, "metric_name string, metric_value double")


def explode_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per issue of the annotated readings: reading_id, criticality, rule_name."""
    readings = read_table(spark, base_dir, "sensor_readings")
    annotated = annotate_flagged(flag_rules(readings, pr.sensor_core_rules(), pr.plant_context()))
    return explode(annotated, keep=["reading_id"]).select("reading_id", "criticality", F.col("name").alias("rule_name"))


def issue_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues per rule, ranked by count, as a dashboard source (one aggregate pass)."""
    readings = read_table(spark, base_dir, "sensor_readings")
    flagged = flag_rules(readings, pr.sensor_core_rules(), pr.plant_context())
    counts = flagged.frame.agg(*[F.count_if(F.col(s.violated)).alias(s.violated) for s in flagged.specs])
    rows = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("rule_name"),
                F.lit(s.rule.criticality).alias("criticality"),
                F.lit(",".join(s.rule.check.columns)).alias("column_names"),
                F.col(s.violated).alias("issue_count"),
            )
            for s in flagged.specs
        ]
    )
    long = counts.select(F.inline(rows)).where(F.col("issue_count") > 0)
    return long.select(
        "*",
        F.rank().over(_whole_order(F.col("issue_count").desc())).cast("int").alias("rank"),
    )


def _whole_order(*order: Column):
    from pyspark.sql import Window

    # A handful of rows (one per rule): a single-partition window is fine here.
    return Window.orderBy(*order)


def result_columns_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Custom result column names plus run and rule metadata on each issue."""
    readings = read_table(spark, base_dir, "sensor_readings")
    ctx = pr.plant_context(job="nightly", plant="north")
    rules = [
        rule(rc.regex_match("machine_id", pr.MACHINE_ID_FORMAT), "warn", user_metadata={"job": "format", "dimension": "validity"}),
        pr.firmware_starts_with_v(),
    ]
    annotated = annotate_flagged(flag_rules(readings, rules, ctx), "_dq_errors", "_dq_warnings")
    issues = explode(annotated, keep=["reading_id"], errors_column="_dq_errors", warnings_column="_dq_warnings")
    return issues.select(
        "reading_id",
        F.when(F.col("criticality") == "error", "_dq_errors").otherwise("_dq_warnings").alias("result_column"),
        F.col("name").alias("rule_name"),
        F.col("user_metadata")["job"].alias("job"),
        F.col("user_metadata")["plant"].alias("plant"),
        F.col("user_metadata")["dimension"].alias("dimension"),
    )


# ------------------------------------------------------------- row rules


def not_null_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    rules = [
        rule(rc.is_not_null_and_not_empty(c))
        for c in ["sensor_id", "machine_id", "facility_zone", "firmware_version"]
    ] + [rule(rc.is_not_null(c)) for c in ["reading_value", "reading_timestamp", "calibration_date"]]
    return failing_rules_long(readings, rules, pr.plant_context(), ["reading_id"])


def range_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    rules = [
        rule(rc.is_in_range("battery_level", 0, 100)),
        rule(rc.is_not_less_than("reading_value", -50)),
        rule(rc.is_not_greater_than("reading_value", 1000)),
    ]
    return failing_rules_long(readings, rules, pr.plant_context(), ["reading_id"])


def future_timestamp_check(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    flagged = failing_rules_long(readings, [pr.reading_not_in_future()], pr.plant_context(), ["reading_id", "reading_timestamp"])
    return flagged.select("reading_id", "reading_timestamp")


def suffix_prefix_check(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    ends_with_space = rc.custom_row_check(
        "ends_with_space", lambda c: c.endswith(" "), columns=["machine_id"], message="machine_id ends with a space"
    )
    rules = [pr.firmware_starts_with_v(), rule(ends_with_space, "error", name="machine_id_ends_with_space")]
    return failing_rules_long(readings, rules, pr.plant_context(), ["reading_id"])


def filtered_rule_check(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    rules = [
        rule(rc.is_in_range("reading_value", 0, 100), name="temperature_in_range", filter="sensor_type = 'temperature'"),
        rule(rc.is_in_range("reading_value", 0, 10), name="pressure_in_range", filter="sensor_type = 'pressure'"),
    ]
    return failing_rules_long(readings, rules, pr.plant_context(), ["reading_id"])


def _two_table_failures(
    spark: SparkSession,
    base_dir: str,
    reading_rules: Sequence[Rule],
    maintenance_rules: Sequence[Rule],
    value: str | None = None,
    maint_value: str | None = None,
    refs: dict | None = None,
) -> DataFrame:
    ctx = pr.plant_context()
    if refs:
        ctx = ctx.with_refs(refs)
    readings = read_table(spark, base_dir, "sensor_readings")
    maint = read_table(spark, base_dir, "maintenance_records")
    out = []
    if reading_rules:
        keep = [F.lit("sensor_readings").alias("table_name"), F.col("reading_id").cast("string").alias("row_key")]
        if value:
            keep.append(F.col(value).cast("string").alias("value"))
        out.append(failing_rules_long(readings, reading_rules, ctx, keep))
    if maintenance_rules:
        keep = [F.lit("maintenance_records").alias("table_name"), F.col("maintenance_id").cast("string").alias("row_key")]
        if maint_value:
            keep.append(F.col(maint_value).cast("string").alias("value"))
        out.append(failing_rules_long(maint, maintenance_rules, ctx, keep))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def allowed_values_check(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _two_table_failures(
        spark,
        base_dir,
        [rule(rc.is_in_list("facility_zone", pr.FACILITY_ZONES))],
        [rule(rc.is_in_list("maintenance_type", pr.MAINTENANCE_TYPES))],
        value="facility_zone",
        maint_value="maintenance_type",
    )
    return result.select("table_name", "row_key", "value")


def regex_format_check(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _two_table_failures(
        spark,
        base_dir,
        [rule(rc.regex_match("machine_id", pr.MACHINE_ID_FORMAT))],
        [rule(rc.regex_match("work_order_id", pr.WORK_ORDER_FORMAT))],
        value="machine_id",
        maint_value="work_order_id",
    )
    return result.select("table_name", "row_key", "value")


def sql_expression_check(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _two_table_failures(
        spark,
        base_dir,
        [pr.calibration_not_after_reading()],
        [
            rule(
                rc.sql_expression("next_scheduled_date >= maintenance_date"),
                name="next_after_date",
            )
        ],
    )
    return result.select("table_name", "row_key", "rule_name")


def foreign_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose sensor and maintenance records whose machine is not registered."""
    sensors = read_table(spark, base_dir, "sensors")
    machines = read_table(spark, base_dir, "machines")
    result = _two_table_failures(
        spark,
        base_dir,
        [rule(foreign_key("sensor_id", "sensor_id", ref_df_name="sensors"))],
        [rule(foreign_key("machine_id", "machine_id", ref_df_name="machines"))],
        value="sensor_id",
        maint_value="machine_id",
        refs={"sensors": sensors, "machines": machines},
    )
    return result.select("table_name", "row_key", "value")


def composite_foreign_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    sensors = read_table(spark, base_dir, "sensors")
    ctx = pr.plant_context().with_refs({"sensors": sensors})
    fk = rule(foreign_key(["sensor_id", "machine_id"], ["sensor_id", "machine_id"], ref_df_name="sensors"))
    return failing_rules_long(readings, [fk], ctx, ["reading_id", "sensor_id", "machine_id"]).drop("rule_name")


def nested_field_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Array elements and map entries as rule targets."""
    ctx = pr.plant_context()
    maint = read_table(spark, base_dir, "maintenance_records")
    metrics = read_table(spark, base_dir, "run_metrics")
    first_part = rule(rc.is_not_null_and_not_empty("try_element_at(parts_list, 1)"), name="first_part_present")
    no_null_part = rule(
        rc.sql_expression("NOT array_contains(transform(parts_list, x -> x IS NULL), true)", columns=["parts_list"]),
        name="parts_no_null_element",
    )
    domain = rule(rc.is_not_null_and_not_empty("user_metadata['domain']"), name="domain_present")
    a = failing_rules_long(
        maint, [first_part, no_null_part], ctx, [F.lit("maintenance_records").alias("table_name"), F.col("maintenance_id").alias("row_key")]
    )
    b = failing_rules_long(metrics, [domain], ctx, [F.lit("run_metrics").alias("table_name"), F.col("run_id").alias("row_key")])
    return a.unionByName(b)


def uniqueness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose single or composite key occurs more than once, with the copy count."""
    from vigil.operators.dataset_checks import is_unique

    readings = read_table(spark, base_dir, "sensor_readings")
    ctx = pr.plant_context()
    rules = [
        rule(is_unique(["reading_id"]), name="reading_id_is_unique"),
        rule(is_unique(["sensor_id", "reading_timestamp"]), name="sensor_ts_is_unique"),
    ]
    flagged = flag_rules(readings, rules, ctx)
    item = T.StructType([T.StructField("rule_name", T.StringType()), T.StructField("copies", T.LongType())])
    empty = F.array().cast(T.ArrayType(item))
    parts = [
        F.when(F.col(s.violated), F.array(F.struct(F.lit(s.name).alias("rule_name"), F.col(s.detail).cast("bigint").alias("copies")))).otherwise(empty)
        for s in flagged.specs
    ]
    exploded = flagged.frame.select("reading_id", F.explode(F.concat(*parts)).alias("f"))
    return exploded.select("reading_id", "f.rule_name", "f.copies")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views by name) that
# state what the jobs above return; the tests compare the two.

SENSOR_VERDICTS_SQL = r"""
WITH f AS (
  SELECT reading_id,
    list_filter([
      CASE WHEN sensor_id IS NULL OR sensor_id = '' THEN 'sensor_id_is_not_null_and_not_empty' END,
      CASE WHEN machine_id IS NULL OR machine_id = '' THEN 'machine_id_is_not_null_and_not_empty' END,
      CASE WHEN reading_timestamp > TIMESTAMPTZ '2025-07-04 00:00:00+00' THEN 'reading_timestamp_is_not_in_future' END,
      CASE WHEN calibration_date > CAST(timezone('UTC', reading_timestamp) AS DATE) THEN 'calib_dt_gt_reading_ts' END,
      CASE WHEN NOT starts_with(firmware_version, 'v') THEN 'firmware_version_not_starts_with_v' END
    ], lambda x: x IS NOT NULL) AS e,
    list_filter([
      CASE WHEN sensor_type = 'temperature' AND (isnan(reading_value) OR reading_value < 0 OR reading_value > 100)
           THEN 'reading_value_is_in_range' END,
      CASE WHEN NOT regexp_matches(machine_id, '^MCH-\d{3}$') THEN 'machine_id_regex_match' END
    ], lambda x: x IS NOT NULL) AS w
  FROM sensor_readings)
SELECT reading_id,
  CASE WHEN len(e) = 0 THEN NULL ELSE e END AS error_rules,
  CASE WHEN len(w) = 0 THEN NULL ELSE w END AS warning_rules,
  len(e) = 0 AS is_valid,
  len(e) + len(w) > 0 AS quarantined
FROM f
"""

READING_ISSUES_SQL = r"""
SELECT reading_id, criticality, rule_name FROM (
  SELECT reading_id, 'error' AS criticality, 'sensor_id_or_machine_id_empty' AS rule_name FROM sensor_readings
   WHERE sensor_id IS NULL OR sensor_id = '' OR machine_id IS NULL OR machine_id = ''
  UNION ALL
  SELECT reading_id, 'warn', 'reading_value_is_in_range' FROM sensor_readings
   WHERE sensor_type = 'temperature' AND (isnan(reading_value) OR reading_value < 0 OR reading_value > 100)
  UNION ALL
  SELECT reading_id, 'warn', 'machine_id_regex_match' FROM sensor_readings WHERE NOT regexp_matches(machine_id, '^MCH-\d{3}$')
  UNION ALL
  SELECT reading_id, 'error', 'firmware_version_not_starts_with_v' FROM sensor_readings WHERE NOT starts_with(firmware_version, 'v')
)
"""

MISSING_VALUES_SQL = r"""
SELECT reading_id, rule_name FROM (
  SELECT reading_id, 'sensor_id_is_not_null_and_not_empty' AS rule_name FROM sensor_readings WHERE sensor_id IS NULL OR sensor_id = ''
  UNION ALL SELECT reading_id, 'machine_id_is_not_null_and_not_empty' FROM sensor_readings WHERE machine_id IS NULL OR machine_id = ''
  UNION ALL SELECT reading_id, 'facility_zone_is_not_null_and_not_empty' FROM sensor_readings WHERE facility_zone IS NULL OR facility_zone = ''
  UNION ALL SELECT reading_id, 'firmware_version_is_not_null_and_not_empty' FROM sensor_readings WHERE firmware_version IS NULL OR firmware_version = ''
  UNION ALL SELECT reading_id, 'reading_value_is_not_null' FROM sensor_readings WHERE reading_value IS NULL
  UNION ALL SELECT reading_id, 'reading_timestamp_is_not_null' FROM sensor_readings WHERE reading_timestamp IS NULL
  UNION ALL SELECT reading_id, 'calibration_date_is_not_null' FROM sensor_readings WHERE calibration_date IS NULL
)
"""

OUT_OF_RANGE_READINGS_SQL = r"""
SELECT reading_id, rule_name FROM (
  SELECT reading_id, 'battery_level_is_in_range' AS rule_name FROM sensor_readings WHERE battery_level < 0 OR battery_level > 100
  UNION ALL SELECT reading_id, 'reading_value_is_not_less_than' FROM sensor_readings WHERE isnan(reading_value) OR reading_value < -50
  UNION ALL SELECT reading_id, 'reading_value_is_not_greater_than' FROM sensor_readings WHERE isnan(reading_value) OR reading_value > 1000
)
"""

FUTURE_READINGS_SQL = r"""
SELECT reading_id, reading_timestamp FROM sensor_readings WHERE reading_timestamp > TIMESTAMPTZ '2025-07-04 00:00:00+00'
"""

FILTERED_RANGE_FAILURES_SQL = r"""
SELECT reading_id, rule_name FROM (
  SELECT reading_id, 'temperature_in_range' AS rule_name FROM sensor_readings
   WHERE sensor_type = 'temperature' AND (isnan(reading_value) OR reading_value < 0 OR reading_value > 100)
  UNION ALL SELECT reading_id, 'pressure_in_range' FROM sensor_readings
   WHERE sensor_type = 'pressure' AND (isnan(reading_value) OR reading_value < 0 OR reading_value > 10)
)
"""

DISALLOWED_VALUES_SQL = r"""
SELECT 'sensor_readings' AS table_name, CAST(reading_id AS VARCHAR) AS row_key, facility_zone AS value FROM sensor_readings
 WHERE facility_zone NOT IN ('Zone-A', 'Zone-B', 'Zone-C', 'Zone-D', 'Zone-E', 'Zone-F')
UNION ALL
SELECT 'maintenance_records', maintenance_id, maintenance_type FROM maintenance_records
 WHERE maintenance_type NOT IN ('preventive', 'corrective', 'predictive', 'inspection')
"""

MALFORMED_IDENTIFIERS_SQL = r"""
SELECT 'sensor_readings' AS table_name, CAST(reading_id AS VARCHAR) AS row_key, machine_id AS value FROM sensor_readings
 WHERE NOT regexp_matches(machine_id, '^MCH-\d{3}$')
UNION ALL
SELECT 'maintenance_records', maintenance_id, work_order_id FROM maintenance_records
 WHERE NOT regexp_matches(work_order_id, '^WO-\d+$')
"""

MISSING_REFERENCES_SQL = r"""
SELECT 'sensor_readings' AS table_name, CAST(r.reading_id AS VARCHAR) AS row_key, r.sensor_id AS value FROM sensor_readings r
 WHERE r.sensor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = r.sensor_id)
UNION ALL
SELECT 'maintenance_records', m.maintenance_id, m.machine_id FROM maintenance_records m
 WHERE m.machine_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM machines k WHERE k.machine_id = m.machine_id)
"""

UNREGISTERED_SENSOR_MACHINE_PAIRS_SQL = r"""
SELECT r.reading_id, r.sensor_id, r.machine_id FROM sensor_readings r
 WHERE r.sensor_id IS NOT NULL AND r.machine_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = r.sensor_id AND s.machine_id = r.machine_id)
"""

REPEATED_KEYS_SQL = r"""
SELECT r.reading_id, 'reading_id_is_unique' AS rule_name, c.copies FROM sensor_readings r
  JOIN (SELECT reading_id, count(*) AS copies FROM sensor_readings GROUP BY reading_id HAVING count(*) > 1) c USING (reading_id)
UNION ALL
SELECT r.reading_id, 'sensor_ts_is_unique', c.copies FROM sensor_readings r
  JOIN (SELECT sensor_id, reading_timestamp, count(*) AS copies FROM sensor_readings
         WHERE sensor_id IS NOT NULL AND reading_timestamp IS NOT NULL
         GROUP BY 1, 2 HAVING count(*) > 1) c
    ON r.sensor_id = c.sensor_id AND r.reading_timestamp = c.reading_timestamp
"""

CROSS_COLUMN_FAILURES_SQL = r"""
SELECT 'sensor_readings' AS table_name, CAST(reading_id AS VARCHAR) AS row_key, 'calib_dt_gt_reading_ts' AS rule_name
FROM sensor_readings WHERE calibration_date > CAST(timezone('UTC', reading_timestamp) AS DATE)
UNION ALL
SELECT 'maintenance_records', maintenance_id, 'next_after_date' FROM maintenance_records
WHERE NOT (next_scheduled_date >= maintenance_date)
"""

PREFIX_SUFFIX_FAILURES_SQL = r"""
SELECT reading_id, 'firmware_version_not_starts_with_v' AS rule_name FROM sensor_readings WHERE NOT starts_with(firmware_version, 'v')
UNION ALL
SELECT reading_id, 'machine_id_ends_with_space' FROM sensor_readings WHERE ends_with(machine_id, ' ')
"""

NESTED_FIELD_FAILURES_SQL = r"""
SELECT 'maintenance_records' AS table_name, maintenance_id AS row_key, 'first_part_present' AS rule_name
FROM maintenance_records WHERE parts_list[1] IS NULL OR parts_list[1] = ''
UNION ALL
SELECT 'maintenance_records', maintenance_id, 'parts_no_null_element' FROM maintenance_records
WHERE list_count(parts_list) < len(parts_list)
UNION ALL
SELECT 'run_metrics', run_id, 'domain_present' FROM run_metrics
WHERE user_metadata['domain'] IS NULL OR user_metadata['domain'] = ''
"""

RUN_METRICS_SQL = r"""
WITH f AS (
  SELECT
    (sensor_id IS NULL OR sensor_id = '' OR machine_id IS NULL OR machine_id = ''
      OR coalesce(NOT starts_with(firmware_version, 'v'), false)) AS err,
    (coalesce(sensor_type = 'temperature' AND (isnan(reading_value) OR reading_value < 0 OR reading_value > 100), false)
      OR coalesce(NOT regexp_matches(machine_id, '^MCH-\d{3}$'), false)) AS warn,
    battery_level, reading_value
  FROM sensor_readings)
SELECT * FROM (VALUES
  ('input_row_count', (SELECT CAST(count(*) AS DOUBLE) FROM f)),
  ('error_row_count', (SELECT CAST(count(*) FILTER (WHERE err) AS DOUBLE) FROM f)),
  ('warning_row_count', (SELECT CAST(count(*) FILTER (WHERE warn) AS DOUBLE) FROM f)),
  ('valid_row_count', (SELECT CAST(count(*) FILTER (WHERE NOT err) AS DOUBLE) FROM f)),
  ('max_battery_level', (SELECT CAST(max(battery_level) AS DOUBLE) FROM f)),
  ('nan_reading_count', (SELECT CAST(count(*) FILTER (WHERE isnan(reading_value)) AS DOUBLE) FROM f))
) AS t(metric_name, metric_value)
"""

ISSUE_BREAKDOWN_SQL = r"""
WITH c AS (
  SELECT 'sensor_id_or_machine_id_empty' AS rule_name, 'error' AS criticality, 'sensor_id,machine_id' AS column_names,
         count(*) FILTER (WHERE sensor_id IS NULL OR sensor_id = '' OR machine_id IS NULL OR machine_id = '') AS issue_count
  FROM sensor_readings
  UNION ALL
  SELECT 'reading_value_is_in_range', 'warn', 'reading_value',
         count(*) FILTER (WHERE sensor_type = 'temperature' AND (isnan(reading_value) OR reading_value < 0 OR reading_value > 100))
  FROM sensor_readings
  UNION ALL
  SELECT 'machine_id_regex_match', 'warn', 'machine_id', count(*) FILTER (WHERE NOT regexp_matches(machine_id, '^MCH-\d{3}$'))
  FROM sensor_readings
  UNION ALL
  SELECT 'firmware_version_not_starts_with_v', 'error', 'firmware_version', count(*) FILTER (WHERE NOT starts_with(firmware_version, 'v'))
  FROM sensor_readings)
SELECT rule_name, criticality, column_names, issue_count, CAST(rank() OVER (ORDER BY issue_count DESC) AS INTEGER) AS rank
FROM c WHERE issue_count > 0
"""
