"""Reading inputs and writing result tables.

Output locations are paths (Parquet by default) or catalog table names.
Scratch space for a job's own tables lives under the session's checkpoint
directory, the shared folder a cluster names in ``spark.checkpoint.dir``;
a local temporary folder is used only when the session has none set.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets a local one only when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="vigil-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the scratch root."""
    return os.path.join(scratch_root(spark), "jobs", f"{job}-{uuid.uuid4().hex[:10]}")


def table_path(base_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class InputConfig:
    """Where to read: a catalog table name, or a path with a format."""

    location: str
    format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    is_streaming: bool = False
    schema: str | None = None
    row_limit: int | None = None


@dataclass(frozen=True)
class OutputConfig:
    """Where to write: a catalog table name or a path, with mode and options."""

    location: str
    format: str = "parquet"
    mode: str = "append"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    is_path: bool | None = None

    @property
    def path_like(self) -> bool:
        if self.is_path is not None:
            return self.is_path
        return "/" in self.location or ":" in self.location


def read_input(spark: SparkSession, config: InputConfig) -> DataFrame:
    """Batch or streaming read of a table or a path.

    A schema that holds the column of the option ``columnNameOfCorruptRecord`` keeps malformed CSV and
    JSON records there; see :func:`split_malformed`.  ``row_limit`` bounds a trial run on a batch source.
    """
    if config.row_limit is not None and config.is_streaming:
        raise ValueError("a row limit needs a batch source")
    reader = spark.readStream if config.is_streaming else spark.read
    if config.schema:
        reader = reader.schema(config.schema)
    if config.format is None:
        df = reader.table(config.location)
    else:
        df = reader.format(config.format).options(**dict(config.options)).load(config.location)
    return df if config.row_limit is None else df.limit(config.row_limit)


def split_malformed(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows that were read whole, without ``column``; and the others, with their text there and what could be read."""
    if column not in df.columns:
        return df, df.limit(0).withColumn(column, F.lit(None).cast("string"))
    return df.where(F.col(column).isNull()).drop(column), df.where(F.col(column).isNotNull())


def write_output(df: DataFrame, config: OutputConfig) -> None:
    """Write a batch DataFrame to a path or a catalog table."""
    writer = df.write.format(config.format).mode(config.mode).options(**dict(config.options))
    if config.partition_by:
        writer = writer.partitionBy(*config.partition_by)
    if config.path_like:
        writer.save(config.location)
    else:
        writer.saveAsTable(config.location)


def read_output(spark: SparkSession, config: OutputConfig) -> DataFrame:
    if config.path_like:
        return spark.read.format(config.format).options(**dict(config.options)).load(config.location)
    return spark.table(config.location)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...], format: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay.

    Uses dynamic partition overwrite as a writer option on a path, which keeps
    untouched partitions (a catalog ``saveAsTable`` would erase them).
    """
    (
        df.write.format(format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def append_run(df: DataFrame, path: str, run: str | None = None) -> DataFrame:
    """Append rows to a history table under the id of one run, and return that run's rows as stored.

    Several parts of one run can share an id that the caller gives.
    """
    run = run or uuid.uuid4().hex
    df.withColumn("_run", F.lit(run)).write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path).where(F.col("_run") == run).drop("_run")
