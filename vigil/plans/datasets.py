"""Dataset-level jobs: SQL verdicts, group limits, aggregates, keys and comparisons."""

from __future__ import annotations

import os
import warnings
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import row_checks as rc
from vigil.operators.annotate import annotate_flagged, flag_rules, invalid_rows, issue_names, valid_rows
from vigil.operators.compare import compare_report
from vigil.operators.dataset_checks import (
    CURATED_AGGREGATES,
    aggregate_expression,
    is_aggr_not_greater_than,
    is_aggr_not_less_than,
    is_unique,
    sql_query,
    verdict_check,
)
from vigil.operators.keys import dense_surrogate_keys, discover_key, key_sample
from vigil.operators.quantiles import exact_percentiles, null_safe_join
from vigil.operators.rules import rule
from vigil.operators.save import save_results
from vigil.plans import plant_rules as pr
from vigil.plans.readings import failing_rules_long
from vigil.sources.io import OutputConfig, append_run, job_dir, read_table, replace_partitions
from vigil.sources.versioned import VersionedTable


def _valid(c: str) -> F.Column:
    """A usable number: not NULL and not NaN."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


# ------------------------------------------------------------ SQL verdicts

# A machine seen in more than one facility zone condemns all of its readings.
MULTI_ZONE_MACHINES_SQL = """
SELECT machine_id, count(DISTINCT facility_zone) > 1 AS condition
FROM {{ input_view }}
WHERE machine_id IS NOT NULL
GROUP BY machine_id
"""

# More than 1% of readings without a value fails the whole dataset.
NULL_READING_SHARE_SQL = """
SELECT try_divide(count_if(reading_value IS NULL), count(*)) > 0.01 AS condition
FROM {{ input_view }}
"""


def sql_query_keyed_check(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    check = rule(sql_query(MULTI_ZONE_MACHINES_SQL, merge_columns=["machine_id"], msg="machine seen in several zones"), name="machine_single_zone")
    flagged = flag_rules(readings, [check], pr.plant_context())
    s = flagged.specs[0]
    return flagged.frame.select("reading_id", "machine_id", F.col(s.violated).alias("failed"))


def sql_query_global_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One verdict for the whole dataset, applied to every row; returns the verdict row."""
    readings = read_table(spark, base_dir, "sensor_readings")
    check = rule(sql_query(NULL_READING_SHARE_SQL, msg="too many readings without a value"), name="null_reading_share")
    flagged = flag_rules(readings, [check], pr.plant_context())
    s = flagged.specs[0]
    out_dir = out_dir or job_dir(spark, "sql_query_global_check")
    annotated = annotate_flagged(flagged)
    save_results(annotated, OutputConfig(os.path.join(out_dir, "annotated"), mode="overwrite"))
    return readings.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.try_divide(F.count_if(F.col("reading_value").isNull()), F.count(F.lit(1))).cast("double").alias("null_share"),
    ).select(
        "row_count",
        "null_share",
        F.coalesce(F.col("null_share") > 0.01, F.lit(False)).alias("failed"),
    )


# ------------------------------------------------------------ group limits

DEFAULT_SENSOR_LIMIT = 100.0


def sensor_limit_group_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sensor fails with all its readings when any reading exceeds its limit."""
    readings = read_table(spark, base_dir, "sensor_readings")
    sensors = read_table(spark, base_dir, "sensors").select("sensor_id", "max_threshold")
    enriched = readings.join(sensors, "sensor_id", "left").withColumn(
        "limit_value", F.coalesce(F.col("max_threshold"), F.lit(DEFAULT_SENSOR_LIMIT))
    )

    def verdicts(df, ctx):
        over = F.isnan("reading_value") | (F.col("reading_value") > F.col("limit_value"))
        return df.groupBy("sensor_id").agg(F.bool_or(F.coalesce(over, F.lit(False))).alias("condition"))

    check = rule(verdict_check("readings_within_limit", verdicts, ["sensor_id"], msg="a reading of this sensor exceeds its limit"))
    flagged = flag_rules(enriched, [check], pr.plant_context())
    s = flagged.specs[0]
    return flagged.frame.where(F.col(s.violated)).select("reading_id", "sensor_id", "limit_value")


def enrich_then_check(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    sensors = read_table(spark, base_dir, "sensors").select(
        "sensor_id",
        F.col("machine_id").alias("sensor_machine_id"),
        "min_threshold",
        "max_threshold",
    )
    enriched = readings.join(sensors, "sensor_id", "left")
    rules = [
        rule(
            rc.custom_row_check(
                "below_min",
                lambda v, lo: lo.isNotNull() & (F.isnan(v) | (v < lo)),
                columns=["reading_value", "min_threshold"],
            ),
            name="below_min",
        ),
        rule(
            rc.custom_row_check(
                "above_max",
                lambda v, hi: hi.isNotNull() & (F.isnan(v) | (v > hi)),
                columns=["reading_value", "max_threshold"],
            ),
            name="above_max",
        ),
        rule(
            rc.custom_row_check("machine_mismatch", lambda m, sm: m != sm, columns=["machine_id", "sensor_machine_id"]),
            name="machine_mismatch",
        ),
    ]
    return failing_rules_long(enriched, rules, pr.plant_context(), ["reading_id"])


# ------------------------------------------------------------ dedupe


def readings_dedupe(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep each re-delivered reading once (copies are identical) and write the table."""
    readings = read_table(spark, base_dir, "sensor_readings")
    out_dir = out_dir or job_dir(spark, "readings_dedupe")
    path = os.path.join(out_dir, "sensor_readings_clean")
    readings.dropDuplicates(["reading_id"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ aggregates

# Whole-dataset bounds on maintenance records: (name, aggregate, column, bound, limit).
MAINTENANCE_AGGREGATE_BOUNDS = [
    ("row_count_min", "count", None, "min", 1),
    ("avg_duration_max", "avg", "duration_minutes", "max", 240),
    ("max_cost_max", "max", "cost", "max", 50000),
    ("avg_cost_min", "avg", "cost", "min", 100),
]


def aggregate_bound_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole-dataset aggregate bounds: one summary row per rule (empty input still reports)."""
    maint = read_table(spark, base_dir, "maintenance_records")
    rules = []
    for name, aggr, col, bound, limit in MAINTENANCE_AGGREGATE_BOUNDS:
        make = is_aggr_not_less_than if bound == "min" else is_aggr_not_greater_than
        rules.append(rule(make(column=col, limit=limit, aggr_type=aggr), name=name))
    out_dir = out_dir or job_dir(spark, "aggregate_bound_check")
    annotated = annotate_flagged(flag_rules(maint, rules, pr.plant_context()))
    save_results(annotated, OutputConfig(os.path.join(out_dir, "annotated"), mode="overwrite"))
    values = maint.agg(
        *[
            aggregate_expression(aggr, None if col is None else F.col(col)).cast("double").alias(name)
            for name, aggr, col, _, _ in MAINTENANCE_AGGREGATE_BOUNDS
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule_name"),
                F.col(name).alias("value"),
                F.coalesce(
                    (F.col(name) >= F.lit(limit)) if bound == "min" else (F.col(name) <= F.lit(limit)),
                    F.lit(True),
                ).alias("passed"),
            )
            for name, _, _, bound, limit in MAINTENANCE_AGGREGATE_BOUNDS
        ]
    )
    return values.select(F.inline(rows))


def grouped_aggregate_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per machine (NULL is a group): row count at most 5% of all rows."""
    readings = read_table(spark, base_dir, "sensor_readings")
    total = readings.agg(F.count(F.lit(1)).alias("total"))
    groups = readings.groupBy("machine_id").agg(F.count(F.lit(1)).alias("row_count"))
    # The total is one row, so broadcasting it is safe at any scale.
    summary = groups.crossJoin(F.broadcast(total)).select(
        "machine_id", "row_count", (F.col("row_count") <= F.col("total") * 0.05).alias("passed")
    )

    def verdicts(df, ctx):
        return summary.select("machine_id", (~F.col("passed")).alias("condition"))

    out_dir = out_dir or job_dir(spark, "grouped_aggregate_check")
    check = rule(verdict_check("is_aggr_not_greater_than", verdicts, ["machine_id"], msg="machine holds more than 5% of readings"), name="machine_share_max")
    annotated = annotate_flagged(flag_rules(readings, [check], pr.plant_context()))
    save_results(annotated, OutputConfig(os.path.join(out_dir, "annotated"), mode="overwrite"))
    return summary


def stat_bound_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Temperature spread per machine: sample standard deviation at most 3.

    The temperature readings are written with an issue on every row of a failing machine.
    """
    temps = read_table(spark, base_dir, "sensor_readings").where(F.col("sensor_type") == "temperature")
    v = _valid("reading_value")
    summary = temps.groupBy("machine_id").agg(
        F.count(v).alias("n_values"), F.stddev_samp(v).alias("stddev_value")
    ).withColumn("failed", F.coalesce(F.col("stddev_value") > 3, F.lit(False)))
    verdicts = lambda df, ctx: summary.select("machine_id", F.col("failed").alias("condition"))
    check = rule(verdict_check("is_aggr_not_greater_than", verdicts, ["machine_id"], msg="temperatures of this machine vary too much"), name="temperature_spread_max")
    path = os.path.join(out_dir or job_dir(spark, "stat_bound_check"), "annotated")
    save_results(annotate_flagged(flag_rules(temps, [check], pr.plant_context())), OutputConfig(path, mode="overwrite"))
    return summary


def _cap_column() -> F.Column:
    return F.element_at(
        F.create_map(*[F.lit(x) for kv in pr.SENSOR_TYPE_CAPS.items() for x in kv]), F.col("sensor_type")
    )


def percentile_bound_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 95th percentile per sensor type against the type's cap.

    The percentile is computed without gathering a sensor type into one task.
    """
    readings = read_table(spark, base_dir, "sensor_readings")
    types = readings.select("sensor_type").distinct()
    p95 = exact_percentiles(readings, ["sensor_type"], "reading_value", [0.95])
    out = null_safe_join(types, p95, ["sensor_type"], "left").select(
        "sensor_type", F.coalesce(F.col("n"), F.lit(0)).alias("n_values"), F.col("p0").alias("p95")
    )
    return out.withColumn("failed", F.coalesce(F.col("p95") > _cap_column(), F.lit(False)))


def approx_percentile_bound_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 95th percentile (accuracy 10,000) per sensor type; one bounded pass."""
    readings = read_table(spark, base_dir, "sensor_readings")
    v = _valid("reading_value")
    out = readings.groupBy("sensor_type").agg(
        F.count(v).alias("n_values"), F.percentile_approx(v, 0.95, 10000).cast("double").alias("p95")
    )
    return out.withColumn("failed", F.coalesce(F.col("p95") > _cap_column(), F.lit(False)))


def distinct_zone_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exactly one facility zone per machine (exact distinct count per group)."""
    readings = read_table(spark, base_dir, "sensor_readings")
    summary = (
        readings.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.count_distinct("facility_zone").alias("zone_count"))
        .withColumn("failed", F.col("zone_count") > 1)
    )
    check = rule(
        is_aggr_not_greater_than(column="facility_zone", limit=1, aggr_type="count_distinct", group_by=["machine_id"]),
        name="one_zone_per_machine",
        filter="machine_id IS NOT NULL",
    )
    out_dir = out_dir or job_dir(spark, "distinct_zone_check")
    annotated = annotate_flagged(flag_rules(readings, [check], pr.plant_context()))
    save_results(annotated, OutputConfig(os.path.join(out_dir, "annotated"), mode="overwrite"))
    return summary


def approx_distinct_daily_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sensors per UTC day against 25% of the registry."""
    readings = read_table(spark, base_dir, "sensor_readings")
    registry = read_table(spark, base_dir, "sensors").agg((F.count(F.lit(1)) * 0.25).alias("threshold"))
    daily = (
        readings.where(F.col("reading_timestamp").isNotNull())
        .groupBy(pr.utc_date("reading_timestamp").alias("reading_date"))
        .agg(F.approx_count_distinct("sensor_id", 0.05).alias("est_sensors"))
    )
    return daily.crossJoin(F.broadcast(registry)).select(
        "reading_date", "est_sensors", (F.col("est_sensors") < F.col("threshold")).alias("failed")
    )


# (aggregate, argument expression, upper limit) requested over all readings.
ANY_AGGREGATE_REQUESTS = [
    ("max", "battery_level", 100),
    ("count_if", "reading_value IS NULL", 100000),
    ("bit_or", "battery_level", 255),
    ("collect_set", "sensor_type", 5),
]


def any_aggregate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bound any built-in aggregate; warn when not curated, reject non-numeric results."""
    readings = read_table(spark, base_dir, "sensor_readings")
    values = readings.agg(
        *[F.call_function(a, F.expr(arg)).alias(f"v{i}") for i, (a, arg, _) in enumerate(ANY_AGGREGATE_REQUESTS)]
    )
    rows = []
    for i, (aggr, arg, limit) in enumerate(ANY_AGGREGATE_REQUESTS):
        curated = aggr in CURATED_AGGREGATES
        if not curated:
            warnings.warn(f"aggregate '{aggr}' is not curated; its result is checked as given", stacklevel=2)
        dtype = values.schema[f"v{i}"].dataType
        rejected = not isinstance(dtype, (T.NumericType, T.BooleanType))
        value = F.lit(None).cast("double") if rejected else F.col(f"v{i}").cast("double")
        passed = F.lit(None).cast("boolean") if rejected else (value <= F.lit(limit))
        rows.append(
            F.struct(
                F.lit(aggr).alias("aggr_type"),
                F.lit(curated).alias("curated"),
                F.lit(rejected).alias("rejected"),
                value.alias("value"),
                passed.alias("passed"),
            )
        )
    return values.select(F.inline(F.array(*rows)))


# ------------------------------------------------------------ keys and order


def machine_zone_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    pairs = readings.select("machine_id", "facility_zone").distinct()
    order = [F.col("machine_id").asc_nulls_first(), F.col("facility_zone").asc_nulls_first()]
    keyed = dense_surrogate_keys(pairs, order, key_name="dim_key")
    return keyed.select("dim_key", "machine_id", "facility_zone")


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings").select("reading_id", "reading_timestamp")
    order = [F.col("reading_timestamp").asc_nulls_first(), F.col("reading_id").asc()]
    return dense_surrogate_keys(readings, order).select("row_num", "reading_id")


def window_predicate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings more than 5 standard deviations from their own sensor's mean.

    The per-sensor statistics are an aggregate joined back, not a window, so a
    hot sensor is pre-aggregated map-side instead of landing in one task.
    """
    readings = read_table(spark, base_dir, "sensor_readings")
    v = _valid("reading_value")
    stats = readings.groupBy("sensor_id").agg(F.avg(v).alias("mu"), F.stddev_samp(v).alias("sd"))
    joined = readings.join(stats, readings["sensor_id"].eqNullSafe(stats["sensor_id"]), "left").drop(stats["sensor_id"])
    far = F.isnan("reading_value") | (F.abs(F.col("reading_value") - F.col("mu")) > 5 * F.col("sd"))
    return joined.where(F.coalesce(far, F.lit(False))).select("reading_id", "sensor_id", "reading_value")


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    return key_sample(readings, ["reading_id"], 0.3).select("reading_id", "ingest_date")


# ------------------------------------------------------------ snapshots


def latest_per_key(df: DataFrame, key: str, order_col: str, as_of=None) -> DataFrame:
    """The row with the greatest ``order_col`` per key (at or before ``as_of``).

    ``max_by`` aggregates map-side, so a key with many loads is reduced before
    the shuffle; rows equal in key and order must be copies.
    """
    src = df if as_of is None else df.where(F.col(order_col) <= F.lit(as_of))
    cols = [c for c in df.columns if c != key]
    latest = src.groupBy(key).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col(order_col)).alias("__row"))
    return latest.select(key, *[F.col(f"__row.`{c}`").alias(c) for c in cols])


def dataset_comparison(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Differences between two snapshots; the written report also logs actual and expected values as JSON."""
    maint = read_table(spark, base_dir, "maintenance_records")
    current = latest_per_key(maint, "maintenance_id", "ingest_date", date(2025, 12, 31))
    earlier = latest_per_key(maint, "maintenance_id", "ingest_date", date(2025, 3, 31))
    # Snapshots hold one row per maintenance_id, so no positional pairing is needed.
    report = compare_report(
        current, earlier, ["maintenance_id"], exclude_columns=["ingest_date"], check_missing_records=True, keys_unique=True
    )
    path = os.path.join(out_dir or job_dir(spark, "dataset_comparison"), "differences")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("maintenance_id", "row_extra", "row_missing", "changed_columns")


def load_maintenance(loads: DataFrame, machines: DataFrame, out_dir: str) -> VersionedTable:
    """Take maintenance loads into bronze, silver and quarantine; returns the table behind the last two.

    Bronze keeps each load unchanged, one folder per ``ingest_date``.  The newest version of each
    record is conformed, checked and merged into one table with its issues, from which
    :func:`maintenance_silver` and :func:`maintenance_quarantine` read.  Both therefore change at the
    same moment: a record that turns faulty leaves silver as it enters quarantine, and the reverse.
    Loads can come one by one, together, late or again; the tables end up the same.
    """
    replace_partitions(loads, os.path.join(out_dir, "bronze"), ["ingest_date"])
    newest = latest_per_key(loads, "maintenance_id", "ingest_date").withColumn("maintenance_type", F.lower(F.trim("maintenance_type")))
    ctx = pr.plant_context().with_refs({"machines": machines})
    table = VersionedTable(os.path.join(out_dir, "records"), "maintenance_id", "ingest_date")
    table.merge(annotate_flagged(flag_rules(newest.select(*loads.columns), pr.maintenance_current_rules(), ctx)))
    return table


def maintenance_silver(records: DataFrame) -> DataFrame:
    """Current records without errors."""
    return valid_rows(records)


def maintenance_quarantine(records: DataFrame) -> DataFrame:
    """Current records with any issue, and their issues."""
    return invalid_rows(records)


def maintenance_medallion(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all maintenance records and tell, for each current record, which rules it breaks."""
    out_dir = out_dir or job_dir(spark, "maintenance_medallion")
    table = load_maintenance(read_table(spark, base_dir, "maintenance_records"), read_table(spark, base_dir, "machines"), out_dir)
    return table.read(spark).select(
        "maintenance_id",
        "ingest_date",
        "maintenance_type",
        issue_names("_errors").alias("error_rules"),
        issue_names("_warnings").alias("warning_rules"),
        F.col("_errors").isNull().alias("is_valid"),
    )


# ------------------------------------------------------------ key discovery

KEY_DISCOVERY_TABLES = ["sensors", "machines", "machine_cycles", "maintenance_records", "sensor_readings", "shift_notes"]


EVIDENCE_SCHEMA = (
    "table_name string, success boolean, key_columns array<string>, row_count bigint, distinct_count bigint, candidates_checked int"
)


def _write_evidence(spark: SparkSession, rows: list, out_dir: str) -> DataFrame:
    """Store each discovery's evidence (row count and distinct count of the key)."""
    evidence = spark.createDataFrame(rows, EVIDENCE_SCHEMA)
    path = os.path.join(out_dir, "key_evidence")
    return append_run(evidence, path)


def key_discovery(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Smallest identifying column combination (width at most 3) per table, with its evidence."""
    rows = []
    for name in KEY_DISCOVERY_TABLES:
        found = discover_key(read_table(spark, base_dir, name))
        cols = list(found.key_columns) if found.success else None
        rows.append((name, found.success, cols, found.row_count, found.distinct_count, found.candidates_checked))
    evidence = _write_evidence(spark, rows, out_dir or job_dir(spark, "key_discovery"))
    return evidence.select("table_name", "success", "key_columns")


def key_discovery_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discover a key on early maintenance loads, then flag repeated keys over all loads."""
    maint = read_table(spark, base_dir, "maintenance_records")
    early = maint.where(F.col("ingest_date") <= F.lit(date(2025, 2, 28))).distinct()
    found = discover_key(early)
    _write_evidence(
        spark,
        [("maintenance_records", found.success, list(found.key_columns or []) or None, found.row_count, found.distinct_count, found.candidates_checked)],
        job_dir(spark, "key_discovery_checks"),
    )
    if not found.success:
        return spark.createDataFrame([], "maintenance_id string, ingest_date date, key_columns array<string>")
    key = list(found.key_columns)
    rows = maint.distinct()
    check = rule(is_unique(key), name="discovered_key_is_unique")
    flagged = flag_rules(rows, [check], pr.plant_context())
    s = flagged.specs[0]
    return flagged.frame.where(F.col(s.violated)).select(
        "maintenance_id", "ingest_date", F.array(*[F.lit(k) for k in key]).alias("key_columns")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables that state what the jobs above return.

MULTI_ZONE_MACHINE_READINGS_SQL = r"""
SELECT r.reading_id, r.machine_id, coalesce(z.n > 1, false) AS failed
FROM sensor_readings r
LEFT JOIN (SELECT machine_id, count(DISTINCT facility_zone) AS n FROM sensor_readings
           WHERE machine_id IS NOT NULL GROUP BY machine_id) z
  ON r.machine_id = z.machine_id
"""

NULL_READING_SHARE_VERDICT_SQL = r"""
SELECT count(*) AS row_count,
       count(*) FILTER (WHERE reading_value IS NULL) / count(*) AS null_share,
       coalesce(count(*) FILTER (WHERE reading_value IS NULL) / count(*) > 0.01, false) AS failed
FROM sensor_readings
"""

SENSOR_LIMIT_GROUPS_SQL = r"""
WITH r AS (
  SELECT r.reading_id, r.sensor_id, r.reading_value, coalesce(s.max_threshold, 100.0) AS limit_value
  FROM sensor_readings r LEFT JOIN sensors s ON r.sensor_id = s.sensor_id),
g AS (
  SELECT sensor_id FROM r GROUP BY sensor_id
  HAVING bool_or(coalesce(isnan(reading_value) OR reading_value > limit_value, false)))
SELECT r.reading_id, r.sensor_id, r.limit_value FROM r JOIN g ON r.sensor_id IS NOT DISTINCT FROM g.sensor_id
"""

MACHINE_SHARE_SQL = r"""
SELECT machine_id, count(*) AS row_count,
       count(*) <= 0.05 * (SELECT count(*) FROM sensor_readings) AS passed
FROM sensor_readings GROUP BY machine_id
"""

MACHINE_TEMPERATURE_SPREAD_SQL = r"""
SELECT machine_id,
       count(CASE WHEN NOT isnan(reading_value) THEN reading_value END) AS n_values,
       stddev_samp(CASE WHEN NOT isnan(reading_value) THEN reading_value END) AS stddev_value,
       coalesce(stddev_samp(CASE WHEN NOT isnan(reading_value) THEN reading_value END) > 3, false) AS failed
FROM sensor_readings WHERE sensor_type = 'temperature' GROUP BY machine_id
"""

ZONES_PER_MACHINE_SQL = r"""
SELECT machine_id, count(DISTINCT facility_zone) AS zone_count, count(DISTINCT facility_zone) > 1 AS failed
FROM sensor_readings WHERE machine_id IS NOT NULL GROUP BY machine_id
"""

MACHINE_ZONE_DIMENSION_SQL = r"""
SELECT row_number() OVER (ORDER BY machine_id ASC NULLS FIRST, facility_zone ASC NULLS FIRST) AS dim_key,
       machine_id, facility_zone
FROM (SELECT DISTINCT machine_id, facility_zone FROM sensor_readings)
"""

DEDUPLICATED_READINGS_SQL = r"""
SELECT DISTINCT * FROM sensor_readings
"""

CURRENT_MAINTENANCE_SQL = r"""
WITH cur AS (
  SELECT DISTINCT ON (maintenance_id) * FROM maintenance_records ORDER BY maintenance_id, ingest_date DESC),
c AS (SELECT *, lower(trim(maintenance_type)) AS mtype FROM cur),
f AS (
  SELECT maintenance_id, ingest_date, mtype,
    list_filter([
      CASE WHEN maintenance_id IS NULL THEN 'maintenance_id_is_not_null' END,
      CASE WHEN duration_minutes < 0 THEN 'duration_positive' END,
      CASE WHEN cost < 0 THEN 'cost_positive' END,
      CASE WHEN machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machines WHERE machine_id IS NOT NULL)
           THEN 'machine_exists' END
    ], lambda x: x IS NOT NULL) AS e,
    list_filter([
      CASE WHEN mtype NOT IN ('preventive', 'corrective', 'predictive', 'inspection') THEN 'type_in_list' END,
      CASE WHEN NOT (next_scheduled_date >= maintenance_date) THEN 'next_after_date' END,
      CASE WHEN NOT regexp_matches(work_order_id, '^WO-\d+$') THEN 'work_order_format' END
    ], lambda x: x IS NOT NULL) AS w
  FROM c)
SELECT maintenance_id, ingest_date, mtype AS maintenance_type,
  CASE WHEN len(e) = 0 THEN NULL ELSE e END AS error_rules,
  CASE WHEN len(w) = 0 THEN NULL ELSE w END AS warning_rules,
  len(e) = 0 AS is_valid
FROM f
"""

SNAPSHOT_DIFFERENCES_SQL = r"""
WITH cur AS (SELECT DISTINCT ON (maintenance_id) * FROM maintenance_records
             WHERE ingest_date <= DATE '2025-12-31' ORDER BY maintenance_id, ingest_date DESC),
ref AS (SELECT DISTINCT ON (maintenance_id) * FROM maintenance_records
        WHERE ingest_date <= DATE '2025-03-31' ORDER BY maintenance_id, ingest_date DESC),
j AS (
  SELECT coalesce(c.maintenance_id, r.maintenance_id) AS maintenance_id,
         r.maintenance_id IS NULL AS row_extra, c.maintenance_id IS NULL AS row_missing,
         list_filter([
           CASE WHEN c.cost IS DISTINCT FROM r.cost THEN 'cost' END,
           CASE WHEN c.duration_minutes IS DISTINCT FROM r.duration_minutes THEN 'duration_minutes' END,
           CASE WHEN c.machine_id IS DISTINCT FROM r.machine_id THEN 'machine_id' END,
           CASE WHEN c.maintenance_date IS DISTINCT FROM r.maintenance_date THEN 'maintenance_date' END,
           CASE WHEN c.maintenance_type IS DISTINCT FROM r.maintenance_type THEN 'maintenance_type' END,
           CASE WHEN c.next_scheduled_date IS DISTINCT FROM r.next_scheduled_date THEN 'next_scheduled_date' END,
           CASE WHEN c.parts_list IS DISTINCT FROM r.parts_list THEN 'parts_list' END,
           CASE WHEN c.safety_check_passed IS DISTINCT FROM r.safety_check_passed THEN 'safety_check_passed' END,
           CASE WHEN c.work_order_id IS DISTINCT FROM r.work_order_id THEN 'work_order_id' END
         ], lambda x: x IS NOT NULL) AS changed
  FROM cur c FULL OUTER JOIN ref r ON c.maintenance_id = r.maintenance_id)
SELECT maintenance_id, row_extra, row_missing,
       CASE WHEN row_extra OR row_missing OR len(changed) = 0 THEN NULL ELSE changed END AS changed_columns
FROM j WHERE row_extra OR row_missing OR len(changed) > 0
"""

SENSOR_REGISTRY_FAILURES_SQL = r"""
SELECT r.reading_id, x.rule_name FROM sensor_readings r
LEFT JOIN sensors s ON r.sensor_id = s.sensor_id,
LATERAL (SELECT unnest(list_filter([
  CASE WHEN s.min_threshold IS NOT NULL AND (isnan(r.reading_value) OR r.reading_value < s.min_threshold) THEN 'below_min' END,
  CASE WHEN s.max_threshold IS NOT NULL AND (isnan(r.reading_value) OR r.reading_value > s.max_threshold) THEN 'above_max' END,
  CASE WHEN r.machine_id <> s.machine_id THEN 'machine_mismatch' END
], lambda v: v IS NOT NULL)) AS rule_name) x
"""

AGGREGATE_BOUNDS_SQL = r"""
WITH v AS (
  SELECT CAST(count(*) AS DOUBLE) AS c, CAST(avg(duration_minutes) AS DOUBLE) AS d,
         CAST(max(cost) AS DOUBLE) AS mx, CAST(avg(cost) AS DOUBLE) AS ac FROM maintenance_records)
SELECT 'row_count_min' AS rule_name, c AS value, coalesce(c >= 1, true) AS passed FROM v
UNION ALL SELECT 'avg_duration_max', d, coalesce(d <= 240, true) FROM v
UNION ALL SELECT 'max_cost_max', mx, coalesce(mx <= 50000, true) FROM v
UNION ALL SELECT 'avg_cost_min', ac, coalesce(ac >= 100, true) FROM v
"""

TYPE_P95_SQL = r"""
SELECT sensor_type, count(v) AS n_values, quantile_cont(v, 0.95) AS p95,
  coalesce(quantile_cont(v, 0.95) > CASE sensor_type WHEN 'temperature' THEN 100 WHEN 'pressure' THEN 10
    WHEN 'vibration' THEN 10 WHEN 'humidity' THEN 100 WHEN 'voltage' THEN 260 END, false) AS failed
FROM (SELECT sensor_type, CASE WHEN NOT isnan(reading_value) THEN reading_value END AS v FROM sensor_readings)
GROUP BY sensor_type
"""

FAR_FROM_SENSOR_MEAN_SQL = r"""
WITH s AS (SELECT sensor_id, avg(v) AS mu, stddev_samp(v) AS sd
           FROM (SELECT sensor_id, CASE WHEN NOT isnan(reading_value) THEN reading_value END AS v FROM sensor_readings)
           GROUP BY sensor_id)
SELECT r.reading_id, r.sensor_id, r.reading_value FROM sensor_readings r
JOIN s ON r.sensor_id IS NOT DISTINCT FROM s.sensor_id
WHERE isnan(r.reading_value) OR abs(r.reading_value - s.mu) > 5 * s.sd
"""
