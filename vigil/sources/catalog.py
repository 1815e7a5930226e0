"""Catalog discovery: register tables and find them by wildcard patterns."""

from __future__ import annotations

import fnmatch
import os
import uuid
from typing import Iterable, Sequence

from pyspark.sql import SparkSession

from vigil.sources.io import table_path


def register_tables(spark: SparkSession, base_dir: str, names: Iterable[str], location: str, database: str | None = None) -> str:
    """Create a database located under ``location`` holding external tables over ``base_dir``.

    The tables point at the existing Parquet files; nothing is copied.
    """
    database = database or f"plant_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{os.path.join(location, database)}'")
    for name in names:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{table_path(base_dir, name)}'"
        )
    return database


def match_tables(
    spark: SparkSession,
    database: str,
    include: Sequence[str],
    exclude: Sequence[str] = (),
) -> list[str]:
    """Names of tables in ``database`` matching any include pattern and no exclude pattern.

    ``*`` matches any run of characters; matching is case-sensitive.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    chosen = []
    for name in names:
        if any(fnmatch.fnmatchcase(name, p) for p in include) and not any(
            fnmatch.fnmatchcase(name, p) for p in exclude
        ):
            chosen.append(name)
    return chosen
