"""Surrogate keys, repeatable samples and key discovery against brute force."""

from __future__ import annotations

import os
import random
from itertools import combinations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vigil.operators import keys
from vigil.operators.keys import dense_surrogate_keys, discover_key, key_sample


def test_dense_keys_follow_the_global_order(spark):
    readings = spark.read.parquet(os.path.join(data_dir("odd"), "sensor_readings.parquet")).select("reading_id", "reading_timestamp")
    order = [F.col("reading_timestamp").asc_nulls_first(), F.col("reading_id").asc()]
    keyed = dense_surrogate_keys(readings, order, partitions=7).collect()
    n = len(keyed)
    assert sorted(r["row_num"] for r in keyed) == list(range(1, n + 1))
    by_num = [(r["reading_timestamp"], r["reading_id"]) for r in sorted(keyed, key=lambda r: r["row_num"])]
    expected = sorted(by_num, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
    assert by_num == expected


def test_key_sample_is_repeatable_and_keeps_copies_together(spark):
    readings = spark.read.parquet(os.path.join(data_dir("sf0.01"), "sensor_readings.parquet"))
    a = key_sample(readings, ["reading_id"], 0.3)
    b = key_sample(readings, ["reading_id"], 0.3)
    assert sorted(r[0] for r in a.select("reading_id").collect()) == sorted(r[0] for r in b.select("reading_id").collect())
    ids = readings.select("reading_id").distinct().count()
    share = a.select("reading_id").distinct().count() / ids
    assert abs(share - 0.3) < 0.01
    copies = readings.groupBy("reading_id").count()
    sampled = a.groupBy("reading_id").count().withColumnRenamed("count", "sampled")
    assert copies.join(sampled, "reading_id").where("count <> sampled").count() == 0


def test_discover_key_prefers_narrow_then_early_columns(spark):
    df = spark.createDataFrame(
        [(1, "a", "x", 1), (2, "a", "y", 1), (3, "b", "x", 2), (4, "b", "y", 2)], "n int, p string, q string, r int"
    )
    assert discover_key(df).key_columns == ("n",)
    assert discover_key(df.drop("n")).key_columns == ("p", "q")
    dup = df.drop("n").union(df.drop("n").limit(1))
    assert not discover_key(dup).success
    with_null = spark.createDataFrame([(None, "a"), (2, "b")], "n int, p string")
    assert discover_key(with_null).key_columns == ("p",)


def test_discover_key_equals_brute_force(spark):
    draw = random.Random(3)
    for width in (2, 3, 4, 6, 9):
        rows = list({tuple(draw.choice([0.0, 1.5, None] if c == 1 else range(width)) for c in range(4)) for _ in range(30)})
        found = discover_key(spark.createDataFrame(rows, "a int, b double, c int, d int"), sample_rows=6)
        keys = [
            c for n in (1, 2, 3) for c in combinations(range(4), n)
            if all(r[i] is not None for r in rows for i in c) and len({tuple(r[i] for i in c) for r in rows}) == len(rows)
        ]
        assert found.key_columns == (tuple("abcd"[i] for i in keys[0]) if keys else None)


def test_few_combinations_are_counted_at_a_time(spark, monkeypatch):
    count, asked = keys._repeated, []

    def noted(df, combos):
        asked.append(len(combos))
        return count(df, combos)

    monkeypatch.setattr(keys, "_repeated", noted)
    rows = [(i // 2, i % 2, *[i // 2 % 7] * 6) for i in range(60)]
    found = discover_key(spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f int, g int, h int"), sample_rows=1)
    assert found.key_columns == ("a", "b")
    assert asked == [8, 4, 4, 28, 4]  # a sample of one row rules out none


def test_rows_that_differ_only_in_where_a_null_stands_are_no_copies(spark):
    rows = spark.createDataFrame([(1, None, 5, [None, 1]), (1, 5, None, [None, 1]), (1, 5, 5, [None, 1]), (1, 5, 5, [1, None])], "k int, a int, b int, c array<int>")
    assert not keys._has_repeats(rows)
    assert keys._has_repeats(rows.union(rows.limit(1)))
