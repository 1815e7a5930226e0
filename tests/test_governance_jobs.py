"""Rule tables, stored-rule runs and key discovery on the plant tables, against plain Python."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from vigil.plans import datasets


def test_key_discovery_finds_registry_keys(spark, out_dir):
    got = {r["table_name"]: r for r in datasets.key_discovery(spark, data_dir("sf0.01"), out_dir).collect()}
    assert got["sensors"]["key_columns"] == ["sensor_id"]
    assert got["machines"]["key_columns"] == ["machine_id"]
    assert got["machine_cycles"]["key_columns"] == ["udi"]
    assert not got["sensor_readings"]["success"]
