"""Metric series, anomaly models, profiles and schema drift against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vigil.operators import anomaly
from vigil.operators import metrics as m
from vigil.operators.anomaly import fit_robust, score_robust
from vigil.operators.profile import profile_candidates, profile_statistics


def test_spikes_use_the_seven_previous_rates(spark):
    rates = [0.01, 0.011, 0.012, 0.01, 0.009, 0.011, 0.01, 0.5, 0.01]
    rows = [("t", dt.date(2025, 1, 1) + dt.timedelta(days=i), r) for i, r in enumerate(rates)]
    df = spark.createDataFrame(rows, "table_name string, run_date date, error_rate double")
    flagged = m.metric_spikes(df).collect()
    assert [r["run_date"] for r in flagged] == [dt.date(2025, 1, 8)]
    prev = rates[:7]
    z = (0.5 - statistics.mean(prev)) / statistics.stdev(prev)
    assert math.isclose(flagged[0]["z"], z, rel_tol=1e-9)


def test_drift_compares_recent_with_baseline(spark):
    rates = [0.01 + 0.001 * (i % 3) for i in range(28)] + [0.05] * 14
    rows = [("t", dt.date(2025, 1, 1) + dt.timedelta(days=i), r) for i, r in enumerate(rates)]
    out = m.metric_drift(spark.createDataFrame(rows, "table_name string, run_date date, error_rate double")).first()
    assert out["drifted"] is True
    assert math.isclose(out["baseline_sd"], statistics.stdev(rates[:28]), rel_tol=1e-9)


def test_robust_model_matches_numpy(spark):
    readings = spark.read.parquet(os.path.join(data_dir("sf0.01"), "sensor_readings.parquet"))
    model = {(r["segment"], r["feature"]): r for r in fit_robust(readings, ["reading_value"], "sensor_type").collect()}
    pdf = readings.select("sensor_type", "reading_value").toPandas()
    pdf = pdf[pdf.reading_value.notna() & ~np.isnan(pdf.reading_value.astype(float))]
    for seg, grp in pdf.groupby("sensor_type"):
        x = grp.reading_value.to_numpy(dtype=float)
        c = float(np.median(x))
        mad = float(np.median(np.abs(x - c)))
        r = model[(seg, "reading_value")]
        assert math.isclose(r["center"], c, rel_tol=1e-9)
        assert math.isclose(r["scale"], 1.4826 * mad if mad > 0 else float(np.std(x, ddof=1)), rel_tol=1e-9)


def test_scores_fall_back_to_the_global_model(spark):
    train = spark.createDataFrame([("a", float(v)) for v in range(1, 12)] + [("b", float(v)) for v in (5, 5, 5)], "seg string, x double")
    model = fit_robust(train, ["x"], "seg")
    probe = spark.createDataFrame([(1, "a", 6.0), (2, "zz", 100.0), (3, "a", float("nan")), (4, "a", None)], "id int, seg string, x double")
    got = {r["id"]: r["anomaly_score"] for r in score_robust(probe, model, ["x"], "seg").collect()}
    assert got[1] == 0.0 and got[3] == 1.0 and got[4] is None
    assert got[2] > 0.5


def test_profile_statistics_against_pandas(spark):
    rows = [(1, "a", 1.5, dt.date(2024, 1, 2)), (2, "", float("nan"), None), (3, None, 3.5, dt.date(2024, 1, 1)), (3, "b", None, dt.date(2024, 1, 3))]
    df = spark.createDataFrame(rows, "n int, s string, v double, d date")
    stats = {r["column_name"]: r for r in profile_statistics(df).collect()}
    assert stats["n"]["distinct_count"] == 3 and stats["n"]["min"] == "1" and stats["n"]["max"] == "3"
    assert stats["s"]["empty_count"] == 1 and stats["s"]["null_count"] == 1 and stats["s"]["min"] == ""
    assert stats["v"]["mean"] == 2.5 and stats["v"]["p50"] == 2.5 and stats["v"]["max"] == "3.5"
    assert stats["d"]["min"] == "2024-01-01" and stats["d"]["mean"] is None
    cands = {(r["column_name"], r["rule"]) for r in profile_candidates(df).collect()}
    assert ("n", "is_not_null") in cands and ("d", "is_in_range") in cands and ("s", "is_not_null") not in cands


def test_rows_meet_their_segment_centers_without_a_shuffle(spark, monkeypatch):
    rows = spark.range(400).select((F.col("id") % 2).cast("string").alias("kind"), F.col("id").cast("double").alias("x"))
    measured, plans = anomaly.exact_percentiles, []

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return measured(df, *args, **kwargs)

    monkeypatch.setattr(anomaly, "exact_percentiles", noted)
    model = {r["segment"]: r["center"] for r in anomaly.fit_robust(rows, ["x"], segment="kind").collect()}
    assert model == {"0": 199.0, "1": 200.0, None: 199.5}
    assert "strategy=broadcast" in plans[1]


def test_rows_meet_their_segment_models_without_a_shuffle(spark):
    rows = spark.range(400).select((F.col("id") % 2).cast("string").alias("kind"), F.col("id").cast("double").alias("x"))
    scored = anomaly.score_robust(rows, anomaly.fit_robust(rows, ["x"], segment="kind"), ["x"], segment="kind")
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") == 2  # segments and the global model
    assert scored.where("anomaly_score IS NOT NULL").count() == 400
