"""Jobs over the check-run history: rates, scores, roll-ups, spikes, drift, drill-down."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import metrics as m
from vigil.operators.day_summaries import monthly_answers, store_day_summaries
from vigil.sources.io import append_run, job_dir, read_table


def failure_rate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.daily_error_rates(read_table(spark, base_dir, "run_metrics"))


def quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.quality_scores(read_table(spark, base_dir, "rule_outcomes"))


def domain_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.domain_rollup(read_table(spark, base_dir, "rule_outcomes"), read_table(spark, base_dir, "run_metrics"))


def metric_spikes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag error-rate spikes and append them to a metric-anomaly table."""
    flags = m.metric_spikes(m.daily_error_rates(read_table(spark, base_dir, "run_metrics")))
    out_dir = out_dir or job_dir(spark, "metric_spikes")
    path = os.path.join(out_dir, "metric_anomalies")
    return append_run(flags, path)


def metric_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.metric_drift(m.daily_error_rates(read_table(spark, base_dir, "run_metrics")))


def metrics_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.drilldown(read_table(spark, base_dir, "run_metrics"), read_table(spark, base_dir, "rule_outcomes"))


def period_summaries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarise the readings day by day, then answer for every month from the stored summaries alone."""
    path = os.path.join(out_dir or job_dir(spark, "period_summaries"), "day_summaries")
    store_day_summaries(read_table(spark, base_dir, "sensor_readings"), path)
    return monthly_answers(spark.read.parquet(path))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables that state what the jobs above return.

DAILY_ERROR_RATES_SQL = r"""
WITH m AS (SELECT DISTINCT ON (run_id, metric_name) * FROM run_metrics),
runs AS (
  SELECT run_id, table_name, run_time,
         max(CASE WHEN metric_name = 'input_row_count' THEN metric_value END) AS input_rows,
         max(CASE WHEN metric_name = 'error_row_count' THEN metric_value END) AS error_rows
  FROM m GROUP BY run_id, table_name, run_time),
ok AS (SELECT *, CAST(timezone('UTC', run_time) AS DATE) AS run_date FROM runs
       WHERE input_rows IS NOT NULL AND error_rows IS NOT NULL),
last AS (SELECT *, row_number() OVER (PARTITION BY table_name, run_date ORDER BY run_time DESC) AS rn FROM ok)
SELECT table_name, run_date, CAST(input_rows AS BIGINT) AS input_rows, CAST(error_rows AS BIGINT) AS error_rows,
       CASE WHEN input_rows <> 0 THEN error_rows / input_rows END AS error_rate
FROM last WHERE rn = 1
"""

TABLE_QUALITY_SCORES_SQL = r"""
WITH o AS (SELECT DISTINCT ON (run_id, rule_name) * FROM rule_outcomes),
s AS (SELECT table_name,
        sum(CASE criticality WHEN 'error' THEN 1.0 WHEN 'warn' THEN 0.25 ELSE 0 END * failed) AS wf,
        sum(CASE criticality WHEN 'error' THEN 1.0 WHEN 'warn' THEN 0.25 ELSE 0 END * evaluated) AS we
      FROM o GROUP BY table_name)
SELECT table_name, CAST(wf AS DOUBLE) AS weighted_failed, CAST(we AS DOUBLE) AS weighted_evaluated,
       CASE WHEN we <> 0 THEN 100.0 * (1 - wf / we) END AS score
FROM s
"""

HIGH_ERROR_RUN_OUTCOMES_SQL = r"""
WITH m AS (SELECT DISTINCT ON (run_id, metric_name) * FROM run_metrics),
runs AS (
  SELECT run_id,
         max(CASE WHEN metric_name = 'input_row_count' THEN metric_value END) AS input_rows,
         max(CASE WHEN metric_name = 'error_row_count' THEN metric_value END) AS error_rows
  FROM m GROUP BY run_id),
o AS (SELECT DISTINCT ON (run_id, rule_name) * FROM rule_outcomes)
SELECT o.run_id, o.table_name, o.rule_name, o.criticality, o.failed
FROM o JOIN runs r ON o.run_id = r.run_id
WHERE r.error_rows > 0.05 * r.input_rows AND o.failed > 0
"""

DOMAIN_ROLLUP_SQL = r"""
WITH o AS (SELECT DISTINCT ON (run_id, rule_name) * FROM rule_outcomes),
s AS (SELECT table_name,
        sum(CASE criticality WHEN 'error' THEN 1.0 WHEN 'warn' THEN 0.25 ELSE 0 END * failed) AS wf,
        sum(CASE criticality WHEN 'error' THEN 1.0 WHEN 'warn' THEN 0.25 ELSE 0 END * evaluated) AS we
      FROM o GROUP BY table_name),
m AS (SELECT DISTINCT ON (run_id, metric_name) * FROM run_metrics),
d AS (SELECT table_name, arg_max_null(user_metadata['domain'], run_time) AS domain FROM m GROUP BY table_name),
j AS (SELECT coalesce(d.domain, 'unknown') AS domain, s.table_name, wf, we FROM s LEFT JOIN d USING (table_name))
SELECT domain, table_name, CASE WHEN sum(we) <> 0 THEN 100.0 * (1 - sum(wf) / sum(we)) END AS score
FROM j GROUP BY ROLLUP (domain, table_name)
"""
