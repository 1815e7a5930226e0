"""Quality metrics over time: daily error rates, scores, roll-ups, spikes and drift.

The inputs are the long metrics table written by check runs and the per-rule
outcome table.  Both may hold rows written twice; copies are removed by their
identity columns.  Metrics of failed runs are NULL and ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ERROR_WEIGHT = 1.0
WARN_WEIGHT = 0.25


def dedupe_metrics(run_metrics: DataFrame) -> DataFrame:
    return run_metrics.dropDuplicates(["run_id", "metric_name"])


def dedupe_outcomes(rule_outcomes: DataFrame) -> DataFrame:
    return rule_outcomes.dropDuplicates(["run_id", "rule_name"])


def _utc_date(c: str) -> F.Column:
    return F.to_date(F.to_utc_timestamp(F.col(c), F.current_timezone()))


def run_counts(run_metrics: DataFrame) -> DataFrame:
    """One row per run with its input and error row counts (runs with both set)."""
    m = dedupe_metrics(run_metrics)
    per_run = m.groupBy("run_id", "table_name", "run_time").agg(
        F.max(F.when(F.col("metric_name") == "input_row_count", F.col("metric_value"))).alias("input_rows"),
        F.max(F.when(F.col("metric_name") == "error_row_count", F.col("metric_value"))).alias("error_rows"),
    )
    return per_run.where(F.col("input_rows").isNotNull() & F.col("error_rows").isNotNull())


def daily_error_rates(run_metrics: DataFrame) -> DataFrame:
    """Per table and UTC day, the last successful run's counts and error rate.

    Same-day reruns replace earlier runs; the rate is NULL when the input is empty.
    """
    runs = run_counts(run_metrics)
    last = runs.groupBy("table_name", _utc_date("run_time").alias("run_date")).agg(
        F.max_by(F.struct("input_rows", "error_rows"), F.col("run_time")).alias("r")
    )
    return last.select(
        "table_name",
        "run_date",
        F.col("r.input_rows").cast("bigint").alias("input_rows"),
        F.col("r.error_rows").cast("bigint").alias("error_rows"),
        F.when(F.col("r.input_rows") != 0, F.col("r.error_rows") / F.col("r.input_rows")).cast("double").alias("error_rate"),
    )


def weighted_sums(rule_outcomes: DataFrame, by: list[str]) -> DataFrame:
    o = dedupe_outcomes(rule_outcomes)
    w = F.when(F.col("criticality") == "error", F.lit(ERROR_WEIGHT)).when(
        F.col("criticality") == "warn", F.lit(WARN_WEIGHT)
    ).otherwise(F.lit(0.0))
    return o.groupBy(*by).agg(
        F.sum(w * F.col("failed")).alias("weighted_failed"),
        F.sum(w * F.col("evaluated")).alias("weighted_evaluated"),
    )


def score(weighted_failed: F.Column, weighted_evaluated: F.Column) -> F.Column:
    """100 × (1 − failed/evaluated), weighted by severity; NULL when nothing was evaluated."""
    return F.when(weighted_evaluated != 0, 100.0 * (1.0 - weighted_failed / weighted_evaluated))


def quality_scores(rule_outcomes: DataFrame) -> DataFrame:
    sums = weighted_sums(rule_outcomes, ["table_name"])
    return sums.select(
        "table_name",
        F.col("weighted_failed").cast("double").alias("weighted_failed"),
        F.col("weighted_evaluated").cast("double").alias("weighted_evaluated"),
        score(F.col("weighted_failed"), F.col("weighted_evaluated")).cast("double").alias("score"),
    )


def table_domains(run_metrics: DataFrame) -> DataFrame:
    """Domain of each table: ``user_metadata['domain']`` of its latest run."""
    m = dedupe_metrics(run_metrics)
    return m.groupBy("table_name").agg(
        F.max_by(F.col("user_metadata")["domain"], F.col("run_time")).alias("domain")
    )


def domain_rollup(rule_outcomes: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Scores per (domain, table), per domain and in total, from summed weights."""
    sums = weighted_sums(rule_outcomes, ["table_name"])
    domains = table_domains(run_metrics)
    joined = sums.join(domains, "table_name", "left").withColumn("domain", F.coalesce(F.col("domain"), F.lit("unknown")))
    rolled = joined.rollup("domain", "table_name").agg(
        F.sum("weighted_failed").alias("wf"), F.sum("weighted_evaluated").alias("we")
    )
    return rolled.select("domain", "table_name", score(F.col("wf"), F.col("we")).cast("double").alias("score"))


def metric_spikes(rates: DataFrame, history: int = 7, z_limit: float = 3.0) -> DataFrame:
    """Days whose rate lies more than ``z_limit`` deviations from the previous ``history`` rates.

    Each table's series is one window partition; a series holds one row per
    day, so a partition stays small however many tables there are.
    """
    series = rates.where(F.col("error_rate").isNotNull())
    w = Window.partitionBy("table_name").orderBy("run_date").rowsBetween(-history, -1)
    stats = series.select(
        "table_name",
        "run_date",
        "error_rate",
        F.count("error_rate").over(w).alias("n"),
        F.avg("error_rate").over(w).alias("mu"),
        F.stddev_samp("error_rate").over(w).alias("sd"),
    ).where(F.col("n") >= history)
    z = F.when(F.col("sd") != 0, (F.col("error_rate") - F.col("mu")) / F.col("sd"))
    return stats.select("table_name", "run_date", "error_rate", z.alias("z")).where(F.abs(F.col("z")) > z_limit)


def metric_drift(rates: DataFrame, recent: int = 14, baseline: int = 28, k: float = 3.0) -> DataFrame:
    """Compare the mean of the last ``recent`` rates with the ``baseline`` rates before them."""
    series = rates.where(F.col("error_rate").isNotNull())
    w = Window.partitionBy("table_name").orderBy(F.col("run_date").desc())
    ranked = series.withColumn("rn", F.row_number().over(w))
    r = F.col("error_rate")
    in_recent = F.col("rn") <= recent
    in_base = (F.col("rn") > recent) & (F.col("rn") <= recent + baseline)
    out = ranked.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(in_recent, r)).alias("recent_mean"),
        F.avg(F.when(in_base, r)).alias("baseline_mean"),
        F.stddev_samp(F.when(in_base, r)).alias("baseline_sd"),
    )
    return out.where(F.col("n") >= recent + baseline).select(
        "table_name",
        "recent_mean",
        "baseline_mean",
        "baseline_sd",
        (F.abs(F.col("recent_mean") - F.col("baseline_mean")) > k * F.col("baseline_sd")).alias("drifted"),
    )


def drilldown(run_metrics: DataFrame, rule_outcomes: DataFrame, error_share: float = 0.05) -> DataFrame:
    """Rule outcomes with failures, for runs whose error share exceeds ``error_share``."""
    runs = run_counts(run_metrics).where(F.col("error_rows") > error_share * F.col("input_rows")).select("run_id")
    o = dedupe_outcomes(rule_outcomes).where(F.col("failed") > 0)
    return o.join(runs, "run_id", "left_semi").select("run_id", "table_name", "rule_name", "criticality", "failed")
