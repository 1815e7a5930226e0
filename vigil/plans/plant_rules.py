"""The plant's rule sets for sensor readings, maintenance records and machine cycles."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import row_checks as rc
from vigil.operators.dataset_checks import foreign_key
from vigil.operators.rules import Rule, RunContext, rule

# The fixed clock of the plant's scheduled runs (readings are checked as of this instant).
PLANT_NOW = datetime(2025, 7, 1, tzinfo=timezone.utc)
# Readings may be at most three days ahead of the clock (in seconds).
FUTURE_OFFSET_SECONDS = 259_200
# Machine identifiers: MCH- followed by exactly three digits.
MACHINE_ID_FORMAT = r"^MCH-\d{3}$"
# Work orders: WO- followed by digits.
WORK_ORDER_FORMAT = r"^WO-\d+$"
# Registered facility zones.
FACILITY_ZONES = ["Zone-A", "Zone-B", "Zone-C", "Zone-D", "Zone-E", "Zone-F"]
# Allowed maintenance types.
MAINTENANCE_TYPES = ["preventive", "corrective", "predictive", "inspection"]
# Machine-cycle product types (case-sensitive).
PRODUCT_TYPES = ["L", "M", "H"]
# Sensor types and the cap of their readings used by per-type bounds.
SENSOR_TYPE_CAPS = {"temperature": 100.0, "pressure": 10.0, "vibration": 10.0, "humidity": 100.0, "voltage": 260.0}

# The calibration date must not be after the reading's UTC date.
CALIBRATION_AFTER_READING = "calibration_date > to_date(to_utc_timestamp(reading_timestamp, current_timezone()))"


def plant_context(run_id: str | None = None, **metadata: str) -> RunContext:
    return RunContext.create(now=PLANT_NOW, run_id=run_id, user_metadata=metadata or None)


def firmware_starts_with_v() -> Rule:
    check = rc.custom_row_check(
        "firmware_version_starts_with_v",
        lambda c: ~c.startswith("v"),
        columns=["firmware_version"],
        message="Firmware version does not start with 'v'",
    )
    return rule(check, "error", name="firmware_version_not_starts_with_v")


def ids_not_empty() -> Rule:
    """One error when sensor_id or machine_id is NULL or ''."""
    check = rc.custom_row_check(
        "ids_not_null_and_not_empty",
        lambda s, m: s.isNull() | (s == "") | m.isNull() | (m == ""),
        columns=["sensor_id", "machine_id"],
        message="sensor_id or machine_id is null or empty",
    )
    return rule(check, "error", name="sensor_id_or_machine_id_empty")


def temperature_in_range() -> Rule:
    return rule(rc.is_in_range("reading_value", 0, 100), "warn", filter="sensor_type = 'temperature'")


def machine_id_format() -> Rule:
    return rule(rc.regex_match("machine_id", MACHINE_ID_FORMAT), "warn")


def reading_not_in_future() -> Rule:
    return rule(rc.is_not_in_future("reading_timestamp", FUTURE_OFFSET_SECONDS), "error")


def calibration_not_after_reading() -> Rule:
    return rule(
        rc.sql_expression(CALIBRATION_AFTER_READING, msg="calibration after reading", negate=True, columns=["calibration_date", "reading_timestamp"]),
        "error",
        name="calib_dt_gt_reading_ts",
    )


def sensor_rules() -> list[Rule]:
    """The full rule set for raw sensor readings, in the plant's order."""
    return [
        rule(rc.is_not_null_and_not_empty("sensor_id"), "error"),
        rule(rc.is_not_null_and_not_empty("machine_id"), "error"),
        temperature_in_range(),
        machine_id_format(),
        reading_not_in_future(),
        calibration_not_after_reading(),
        firmware_starts_with_v(),
    ]


def sensor_core_rules() -> list[Rule]:
    """The compact rule set used for dashboards and metrics."""
    return [ids_not_empty(), temperature_in_range(), machine_id_format(), firmware_starts_with_v()]


def sensor_stream_rules() -> list[Rule]:
    """The stateless rule set applied to streamed readings."""
    return [ids_not_empty(), temperature_in_range(), machine_id_format(), reading_not_in_future(), firmware_starts_with_v()]


def maintenance_raw_rules() -> list[Rule]:
    """Rules on raw maintenance loads; needs the ``machines`` reference."""
    return [
        rule(rc.is_not_less_than("duration_minutes", 0), "error", name="duration_positive"),
        rule(rc.is_not_less_than("cost", 0), "error", name="cost_positive"),
        rule(foreign_key("machine_id", "machine_id", ref_df_name="machines"), "error", name="machine_exists"),
    ]


def maintenance_current_rules() -> list[Rule]:
    """Rules on the current (conformed) maintenance rows; needs ``machines``."""
    return [
        rule(rc.is_not_null("maintenance_id"), "error", name="maintenance_id_is_not_null"),
        rule(rc.is_not_less_than("duration_minutes", 0), "error", name="duration_positive"),
        rule(rc.is_not_less_than("cost", 0), "error", name="cost_positive"),
        rule(rc.is_in_list("maintenance_type", MAINTENANCE_TYPES), "warn", name="type_in_list"),
        rule(
            rc.sql_expression("next_scheduled_date >= maintenance_date", columns=["next_scheduled_date", "maintenance_date"]),
            "warn",
            name="next_after_date",
        ),
        rule(rc.regex_match("work_order_id", WORK_ORDER_FORMAT), "warn", name="work_order_format"),
        rule(foreign_key("machine_id", "machine_id", ref_df_name="machines"), "error", name="machine_exists"),
    ]


def cycle_rules() -> list[Rule]:
    return [
        rule(rc.is_not_null("udi"), "error", name="udi_not_null"),
        rule(rc.is_in_list("product_type", PRODUCT_TYPES), "error", name="type_in_list"),
        rule(rc.is_in_range("process_temp_k", 290, 320), "warn", name="process_temp_range"),
        rule(rc.is_not_greater_than("torque_nm", 90), "warn", name="torque_max"),
    ]


def utc_date(column: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(column), F.current_timezone()))


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    from vigil.sources.io import read_table

    return read_table(spark, base_dir, name)
