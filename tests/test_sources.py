"""Reading from a configuration, and history tables that several runs append to."""

from __future__ import annotations

from dataclasses import replace
from vigil.plans import history
from vigil.sources.io import InputConfig, read_input, split_malformed


def test_malformed_records_are_kept_apart(spark, out_dir):
    """A delivery made up for the test: one record in order, one with text for a number, one limited read."""
    spark.createDataFrame([("7;a",), ("x7;b",), ("8;",)], "value string").coalesce(1).write.text(out_dir + "/in")
    options = {"sep": ";", "columnNameOfCorruptRecord": "broken"}
    config = InputConfig(out_dir + "/in", "csv", options, schema="id int, v string, broken string")
    whole, broken = split_malformed(read_input(spark, config).cache(), "broken")
    assert sorted(map(tuple, whole.collect())) == [(7, "a"), (8, None)]
    assert [tuple(r) for r in broken.collect()] == [(None, "b", "x7;b")]
    assert read_input(spark, replace(config, row_limit=1)).count() == 1
