"""Sketch-based jobs within their stated error, and note summaries against plain Python."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow.parquet as pq

from tests.conftest import data_dir
from vigil.plans import datasets


def test_approx_p95_is_a_present_value_within_rank_error(spark):
    base = data_dir("sf0.01")
    got = {r["sensor_type"]: r for r in datasets.approx_percentile_bound_check(spark, base).collect()}
    table = pq.read_table(os.path.join(base, "sensor_readings.parquet")).to_pandas()
    for kind, grp in table.groupby("sensor_type"):
        x = np.sort(grp.reading_value.dropna().to_numpy(dtype=float))
        x = x[~np.isnan(x)]
        r = got[kind]
        assert r["n_values"] == len(x)
        assert r["p95"] in set(x.tolist())
        lo = np.searchsorted(x, r["p95"], side="left")
        hi = np.searchsorted(x, r["p95"], side="right")
        target = 0.95 * len(x)
        assert lo - 0.0001 * len(x) - 1 <= target <= hi + 0.0001 * len(x) + 1
