"""Column orders against a pair-by-pair count, and month answers from day summaries against exact ones."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import duck
from vigil.operators.column_order import column_orders
from vigil.operators.day_summaries import monthly_answers, store_day_summaries
from vigil.plans import history

UTC = dt.timezone.utc


def plain_orders(rows, names, kinds):
    """Compare every pair of like columns row by row."""
    found = {}
    usable = lambda v: v is not None and not (isinstance(v, float) and math.isnan(v))
    for i, lower in enumerate(names):
        for j, upper in enumerate(names):
            if i == j or kinds[i] != kinds[j]:
                continue
            pairs = [(r[i], r[j]) for r in rows if usable(r[i]) and usable(r[j])]
            if kinds[i] == "time":
                day = lambda v: v.date() if isinstance(v, dt.datetime) else v
                if any(isinstance(a, dt.datetime) != isinstance(b, dt.datetime) for a, b in pairs):
                    pairs = [(day(a), day(b)) for a, b in pairs]
            else:
                a, b = ([r[k] for r in rows if usable(r[k])] for k in (i, j))
                if not a or not b or min(a) > max(b) or min(b) > max(a):
                    continue
            if pairs and sum(a <= b for a, b in pairs) / len(pairs) >= 0.95:
                found[lower, upper] = (len(pairs), sum(a <= b for a, b in pairs) / len(pairs))
    return found


def test_orders_equal_a_pairwise_count(spark):
    """Random rows made up for the test: an order with few exceptions, equal columns, NaN, NULL and a range apart."""
    draw = random.Random(5)
    rows = []
    for _ in range(400):
        low = draw.choice((None, draw.randrange(50)))
        begun = dt.datetime(2024, 3, draw.randrange(1, 28), draw.choice((0, 23)), tzinfo=UTC)
        over = None if low is None else draw.choice((float("nan"), low + draw.random() * 9 - (9 if draw.random() < 0.03 else 0)))
        rows.append((low, over, low, 5000 + draw.randrange(9), begun, begun.date(), begun + dt.timedelta(hours=draw.randrange(30)), "x"))
    names = ["low", "over", "same", "far", "begun", "day", "ended", "label"]
    df = spark.createDataFrame(rows, "low int, over double, same long, far int, begun timestamp, day date, ended timestamp, label string")
    expected = plain_orders(rows, names, ["number"] * 4 + ["time"] * 3 + ["text"])
    got = {(r[0], r[1]): (r[2], r[3]) for r in column_orders(df).collect()}
    assert got == expected and ("low", "over") in got and ("same", "low") in got and ("low", "far") not in got
    assert column_orders(df.limit(0)).count() == 0 and column_orders(df.select("label")).count() == 0


EXACT_SQL = """
WITH r AS (SELECT date_trunc('month', reading_timestamp)::DATE AS month, sensor_type, sensor_id,
           CASE WHEN NOT isnan(reading_value) THEN reading_value END AS v FROM sensor_readings WHERE reading_timestamp IS NOT NULL)
SELECT month, sensor_type, list(v) FILTER (v IS NOT NULL), list(DISTINCT sensor_id) FROM r GROUP BY ALL
"""


def test_month_answers_keep_the_stated_errors(spark):
    for folder in ("odd", "sf0.01"):
        exact = {(m, t): (v or [], set(s)) for m, t, v, s in duck(data_dir(folder)).execute(EXACT_SQL).fetchall()}
        got = {(r["month"], r["sensor_type"]): r for r in history.period_summaries(spark, data_dir(folder)).collect()}
        assert got.keys() == exact.keys()
        for (month, kind), (values, sensors) in exact.items():
            r = got[month, kind]
            assert r["n_values"] == len(values)
            if values:
                assert sum(v <= r["p95"] for v in values) >= 0.94 * len(values) and sum(v < r["p95"] for v in values) <= 0.96 * len(values)
            else:
                assert r["p95"] is None
            before = exact.get(((month - dt.timedelta(days=1)).replace(day=1), kind), ([], set()))[1]
            assert abs(r["sensors"] - len(sensors)) <= 0.05 * len(sensors)
            assert abs(r["gone_sensors"] - len(before - sensors)) <= 0.05 * len(before | sensors)


def test_loads_summarised_in_turn_or_again_give_the_same_answers(spark, out_dir):
    readings = spark.read.parquet(os.path.join(data_dir("odd"), "sensor_readings.parquet"))
    early = F.dayofmonth("ingest_date") < 15
    for part in (readings.where(~early), readings.where(early), readings.where(~early)):
        store_day_summaries(part, out_dir + "/parts")
    store_day_summaries(readings, out_dir + "/whole")
    exact = lambda p: sorted(map(str, monthly_answers(spark.read.parquet(out_dir + p)).select("month", "sensor_type", "n_values", "sensors", "gone_sensors").collect()))
    assert exact("/parts") == exact("/whole")
