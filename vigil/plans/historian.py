"""Converts the historian's machine cycles into the plant's reading and maintenance tables."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.io import job_dir, read_table

RUN_DATE = date(2025, 7, 1)
READING_COLUMNS = ["sensor_id", "machine_id", "reading_value", "calibration_date", "battery_level", "facility_zone", "is_active", "firmware_version"]
MAINTENANCE_COLUMNS = ["maintenance_id", "machine_id", "maintenance_type", "maintenance_date", "duration_minutes", "cost", "next_scheduled_date", "work_order_id", "parts_list"]


def conform_cycles(cycles: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Each cycle as one reading and one maintenance record; missing inputs give missing values."""
    today = F.lit(run_date)
    torque = F.when(~F.isnan("torque_nm"), F.col("torque_nm"))
    failed = F.col("machine_failure") == 1
    labelled = lambda prefix: F.concat(F.lit(prefix), F.col("udi").cast("string"))
    zone = F.when(F.col("product_type") == "L", "Zone-A").when(F.col("product_type") == "M", "Zone-B").when(F.col("product_type").isNotNull(), "Zone-C")
    return cycles.select(
        labelled("SEN-").alias("sensor_id"),
        F.col("product_id").alias("machine_id"),
        F.col("process_temp_k").alias("reading_value"),
        F.date_sub(today, 30).alias("calibration_date"),
        torque.try_cast("int").alias("battery_level"),
        zone.alias("facility_zone"),
        (F.col("machine_failure") == 0).alias("is_active"),
        F.concat(F.lit("v"), F.col("product_type"), F.lit(".1")).alias("firmware_version"),
        labelled("MTN-").alias("maintenance_id"),
        F.when(failed, "corrective").when(~failed, "preventive").alias("maintenance_type"),
        F.date_sub(today, F.pmod("tool_wear_min", F.lit(30))).alias("maintenance_date"),
        F.col("tool_wear_min").alias("duration_minutes"),
        # Decimals keep the written digits, so that half a cent rounds up.
        F.round(torque.try_cast("decimal(20,8)") * 10, 2).try_cast("decimal(10,2)").alias("cost"),
        F.date_add(today, 90).alias("next_scheduled_date"),
        labelled("WO-").alias("work_order_id"),
        F.array(F.lit("filter"), F.lit("gasket")).alias("parts_list"),
    )


def historian_conform(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the conformed readings and maintenance records as tables; return both side by side."""
    out_dir = out_dir or job_dir(spark, "historian_conform")
    conformed = conform_cycles(read_table(spark, base_dir, "machine_cycles"))
    conformed.select(*READING_COLUMNS, F.lit("process_temperature").alias("sensor_type"), F.lit(RUN_DATE).alias("ingest_date")).write.mode(
        "overwrite"
    ).parquet(os.path.join(out_dir, "sensor_readings"))
    conformed.select(*MAINTENANCE_COLUMNS, F.col("is_active").alias("safety_check_passed"), F.lit(RUN_DATE).alias("ingest_date")).write.mode(
        "overwrite"
    ).parquet(os.path.join(out_dir, "maintenance_records"))
    return conformed


# ---------------------------------------------------------------- reference SQL

CONFORMED_CYCLES_SQL = r"""
WITH c AS (SELECT *, CASE WHEN NOT isnan(torque_nm) THEN torque_nm END AS torque FROM machine_cycles)
SELECT 'SEN-' || udi AS sensor_id, product_id AS machine_id, process_temp_k AS reading_value, DATE '2025-06-01' AS calibration_date,
  CAST(trunc(torque) AS INTEGER) AS battery_level,
  CASE WHEN product_type IS NULL THEN NULL WHEN product_type = 'L' THEN 'Zone-A' WHEN product_type = 'M' THEN 'Zone-B' ELSE 'Zone-C' END AS facility_zone,
  machine_failure = 0 AS is_active, 'v' || product_type || '.1' AS firmware_version, 'MTN-' || udi AS maintenance_id,
  CASE machine_failure WHEN 1 THEN 'corrective' WHEN 0 THEN 'preventive' END AS maintenance_type,
  CAST(DATE '2025-07-01' - CAST(tool_wear_min % 30 AS INTEGER) AS DATE) AS maintenance_date, tool_wear_min AS duration_minutes,
  CAST(round(CAST(torque AS DECIMAL(20,8)) * 10, 2) AS DECIMAL(10,2)) AS cost, DATE '2025-09-29' AS next_scheduled_date,
  'WO-' || udi AS work_order_id, ['filter', 'gasket'] AS parts_list
FROM c
"""
