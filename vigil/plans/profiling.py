"""Profiling jobs: statistics, candidates, generated rules, catalog-wide profiles, suggestions."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.annotate import annotate_flagged, flag_rules
from vigil.operators.column_order import column_orders, order_rules
from vigil.operators.governance import schema_changes
from vigil.operators.profile import (
    candidates_to_rule_rows,
    profile_candidates as candidates_of,
    profile_statistics as statistics_of,
    suggest_rules,
)
from vigil.operators.rules import rules_from_dicts
from vigil.operators.save import save_results
from vigil.plans import plant_rules as pr
from vigil.sources.catalog import match_tables, register_tables
from vigil.sources.io import OutputConfig, append_run, job_dir, read_table
from vigil.sources.rule_table import load_rule_set, rule_rows_to_definitions, store_rule_sets


def append_profile(stats: DataFrame, table_name: str, path: str, run: str | None = None) -> DataFrame:
    """Append statistics with table name and run time to a profile table; returns the run's rows."""
    now = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    return append_run(stats.select(F.lit(table_name).alias("table_name"), "*", now.alias("run_time")), path, run)


def profile_statistics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    readings = read_table(spark, base_dir, "sensor_readings")
    out_dir = out_dir or job_dir(spark, "profile_statistics")
    path = os.path.join(out_dir, "profiles")
    return append_profile(statistics_of(readings), "sensor_readings", path).drop("table_name", "run_time")


def profile_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return candidates_of(read_table(spark, base_dir, "maintenance_records"))


def profile_catalog(
    spark: SparkSession,
    base_dir: str,
    include: tuple[str, ...] = ("machine*", "maint*"),
    exclude: tuple[str, ...] = ("*_cycles",),
    out_dir: str | None = None,
) -> DataFrame:
    """Profile every catalog table matching the patterns into one statistics table."""
    out_dir = out_dir or job_dir(spark, "profile_catalog")
    database = register_tables(spark, base_dir, ["machines", "machine_cycles", "maintenance_records", "sensors"], out_dir)
    path = os.path.join(out_dir, "profiles")
    run = uuid.uuid4().hex
    for name in match_tables(spark, database, include, exclude):
        profiles = append_profile(statistics_of(spark.table(f"{database}.{name}")), name, path, run)
    return profiles.drop("run_time")


def profile_generate_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile even cycles, store the generated rules, apply them to odd cycles."""
    cycles = read_table(spark, base_dir, "machine_cycles")
    out_dir = out_dir or job_dir(spark, "profile_generate_apply")
    earlier = cycles.where(F.col("udi") % 2 == 0)
    newer = cycles.where(F.col("udi") % 2 == 1)
    candidates = candidates_of(earlier)
    # Strings keep their not-empty candidate only as a not-null rule here: the
    # generated set guards completeness, ranges and lists.
    candidates = candidates.withColumn(
        "rule", F.when(F.col("rule") == "is_not_null_and_not_empty", F.lit("is_not_null")).otherwise(F.col("rule"))
    )
    rule_rows = candidates_to_rule_rows(candidates, "machine_cycles")
    table = os.path.join(out_dir, "rules")
    store_rule_sets(rule_rows, table)
    definitions = rule_rows_to_definitions(load_rule_set(spark, table, "machine_cycles"))
    rules = rules_from_dicts(definitions)
    flagged = flag_rules(newer, rules, pr.plant_context())
    annotated = annotate_flagged(flagged)
    save_results(
        annotated,
        OutputConfig(os.path.join(out_dir, "valid"), mode="overwrite"),
        OutputConfig(os.path.join(out_dir, "quarantine"), mode="overwrite"),
    )
    names = F.transform("_errors", lambda x: x["name"])
    return annotated.select("udi", F.array_sort(names).alias("error_rules"), F.col("_errors").isNull().alias("is_valid"))


def rule_suggestion(spark: SparkSession, base_dir: str) -> DataFrame:
    return suggest_rules(read_table(spark, base_dir, "machine_cycles"))


#: Tables searched for columns that never exceed others.
ORDERED_TABLES = ("sensor_readings", "sensors", "machines", "maintenance_records", "machine_cycles")


def column_order_rules(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Columns that stay at or below others in at least 95% of rows; the orders are stored as proposed rules."""
    out_dir = out_dir or job_dir(spark, "column_order_rules")
    found = [column_orders(read_table(spark, base_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in ORDERED_TABLES]
    orders = append_run(reduce(DataFrame.unionByName, found), os.path.join(out_dir, "orders"))
    store_rule_sets(order_rules(orders), os.path.join(out_dir, "rules"))
    return orders


#: Tables whose data is at hand for a new profile.
REPROFILED_TABLES = ("sensor_readings", "maintenance_records", "machine_cycles", "shift_notes")


def schema_change_reprofile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the data of every monitored table whose schema broke, for the columns that it still has.

    A monitored table's name ends in the name of its data and, for copies, a number.  Each data table
    is profiled once, however many monitored tables stand for it.
    """
    snapshots = read_table(spark, base_dir, "schema_snapshots")
    broken = schema_changes(snapshots).where("breaking").groupBy("table_name").agg(F.max("captured_at").alias("last_break"))
    newest = snapshots.groupBy(F.col("table_name").alias("_table")).agg(F.max("captured_at").alias("_newest"))
    columns = (
        snapshots.join(newest, (F.col("table_name") == F.col("_table")) & (F.col("captured_at") == F.col("_newest")))
        .select("table_name", F.col("column_path").alias("column_name"))
        .distinct()
        .join(broken, "table_name")
        .withColumn("_data", F.regexp_replace(F.substring_index("table_name", ".", -1), r"_\d+$", ""))
    )
    wanted = {r["_data"] for r in columns.where(F.col("_data").isin(*REPROFILED_TABLES)).select("_data").distinct().collect()}
    if not wanted:
        return spark.createDataFrame([], "table_name string, column_name string, last_break timestamp, row_count bigint, null_count bigint, distinct_count bigint")
    counts = ["row_count", "null_count", "distinct_count"]
    profiles = [statistics_of(read_table(spark, base_dir, name)).select(F.lit(name).alias("_data"), "column_name", *counts) for name in sorted(wanted)]
    result = columns.join(reduce(DataFrame.unionByName, profiles), ["_data", "column_name"]).select("table_name", "column_name", "last_break", *counts)
    path = os.path.join(out_dir or job_dir(spark, "schema_change_reprofile"), "profiles")
    return append_run(result, path)
