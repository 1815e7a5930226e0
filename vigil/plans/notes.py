"""Personal-data jobs over technicians' shift notes."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import pii
from vigil.operators.annotate import annotate_flagged, flag_rules
from vigil.operators.named_entities import find_named_entities, find_names
from vigil.operators.rules import rule
from vigil.operators.save import save_results
from vigil.plans import plant_rules as pr
from vigil.sources.io import OutputConfig, job_dir, read_table


def pii_scan_notes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Notes holding personal data: entity types found and the highest confidence.

    The annotated notes (a warning per note with findings) are written too.
    """
    notes = read_table(spark, base_dir, "shift_notes")
    chosen = pii.select_recognisers(threshold=pii.DEFAULT_THRESHOLD)
    out_dir = out_dir or job_dir(spark, "pii_scan_notes")
    check = rule(pii.does_not_contain_pii("note_text", threshold=pii.DEFAULT_THRESHOLD), "warn", name="note_text_no_pii")
    annotated = annotate_flagged(flag_rules(notes, [check], pr.plant_context()))
    save_results(annotated, OutputConfig(os.path.join(out_dir, "annotated"), mode="overwrite"))
    found = notes.select("note_id", pii.findings(F.col("note_text"), chosen).alias("f")).where(F.size("f") > 0)
    return found.select(
        "note_id",
        F.transform("f", lambda x: x["entity_type"]).alias("entity_types"),
        F.array_max(F.transform("f", lambda x: x["score"])).alias("max_score"),
    )


def pii_filtered_scan(
    spark: SparkSession,
    base_dir: str,
    threshold: float = 0.8,
    entities: tuple[str, ...] = ("EMAIL_ADDRESS", "PHONE_NUMBER"),
    language: str = "en",
) -> DataFrame:
    """Scan with a caller's threshold, entity list and language (other languages are skipped)."""
    notes = read_table(spark, base_dir, "shift_notes").where(F.col("lang") == F.lit(language))
    chosen = pii.select_recognisers(entities, threshold)
    found = notes.select("note_id", pii.findings(F.col("note_text"), chosen).alias("f")).where(F.size("f") > 0)
    return found.select("note_id", F.transform("f", lambda x: x["entity_type"]).alias("entity_types"))


def pii_redact_notes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace personal data with ``<ENTITY_TYPE>`` and store the redacted notes."""
    notes = read_table(spark, base_dir, "shift_notes")
    out_dir = out_dir or job_dir(spark, "pii_redact_notes")
    path = os.path.join(out_dir, "shift_notes_redacted")
    notes.withColumn("note_text", pii.redact(F.col("note_text"))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("note_id", F.col("note_text").alias("redacted_text"))


def pii_entity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct notes and occurrences per language and entity type."""
    notes = read_table(spark, base_dir, "shift_notes").dropDuplicates(["note_id"])
    chosen = pii.select_recognisers(threshold=pii.DEFAULT_THRESHOLD)
    found = notes.select("lang", F.explode(pii.findings(F.col("note_text"), chosen)).alias("f"))
    return found.groupBy("lang", F.col("f.entity_type").alias("entity_type")).agg(
        F.count(F.lit(1)).alias("notes"), F.sum(F.col("f.occurrences").cast("bigint")).alias("occurrences")
    )


def plant_name_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names to look for: the plant's list of known names and those its own tables hold.

    Technician handles (the notes' authors) are PERSON names; facility zones
    of the machine registry are LOCATION names.
    """
    listed = read_table(spark, base_dir, "known_names").select(F.col("full_name").alias("name"), "entity_type")
    people = read_table(spark, base_dir, "shift_notes").select(F.col("author").alias("name"), F.lit("PERSON").alias("entity_type"))
    places = read_table(spark, base_dir, "machines").select(F.col("facility_zone").alias("name"), F.lit("LOCATION").alias("entity_type"))
    return listed.unionByName(people.distinct()).unionByName(places.distinct())


def pii_named_entities(spark: SparkSession, base_dir: str, names: DataFrame | None = None, recogniser=None) -> DataFrame:
    """Person and location names per note, from a name table (and an optional recogniser)."""
    notes = read_table(spark, base_dir, "shift_notes").dropDuplicates(["note_id"])
    names = names if names is not None else plant_name_table(spark, base_dir)
    return find_named_entities(notes, "note_text", ["note_id"], names, recogniser)


def site_report_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where site reports mention known people and places: one row per mention."""
    reports = read_table(spark, base_dir, "site_reports").dropDuplicates(["report_id"])
    names = read_table(spark, base_dir, "known_names").select(F.col("full_name").alias("name"), "entity_type")
    return find_names(reports, "report_text", ["report_id"], names)


INVENTORY_TABLES = ("shift_notes", "site_reports", "maintenance_records", "sensor_readings", "quality_rules", "documents", "pages", "conversations", "events")


def strings_in(column: Column, kind: T.DataType) -> Column | None:
    """All strings of a column as an array, those inside lists, maps and structs included; None if it can hold none."""
    if isinstance(kind, T.StringType):
        return F.array(column)
    if isinstance(kind, T.ArrayType):
        return None if strings_in(F.lit(None), kind.elementType) is None else F.flatten(F.transform(column, lambda x: F.coalesce(strings_in(x, kind.elementType), F.array().cast("array<string>"))))
    if isinstance(kind, T.MapType):
        parts = [strings_in(F.map_keys(column), T.ArrayType(kind.keyType)), strings_in(F.map_values(column), T.ArrayType(kind.valueType))]
    elif isinstance(kind, T.StructType):
        parts = [strings_in(column[f.name], f.dataType) for f in kind.fields]
    else:
        return None
    parts = [F.coalesce(p, F.array().cast("array<string>")) for p in parts if p is not None]
    return F.concat(*parts) if parts else None


def scan_columns(df: DataFrame, recognisers: Sequence[pii.Recogniser] = pii.RECOGNISERS) -> DataFrame:
    """One row per column that can hold strings: rows scanned, rows with personal data and the types found, in one pass."""
    texts = {f.name: found for f in df.schema.fields if (found := strings_in(F.col(f"`{f.name}`"), f.dataType)) is not None}
    # No recogniser matches across a line end, so a row's strings are searched as lines of one text.
    found = df.select(
        *[F.struct(F.col(f"`{name}`").isNotNull().alias("given"), F.array(*[pii.occurrences(F.array_join(values, "\n"), r) > 0 for r in recognisers]).alias("hits")).alias(f"c{k}") for k, (name, values) in enumerate(texts.items())]
    )
    counts = found.agg(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(F.col(f"c{k}.given")).alias("rows_scanned"),
                F.count_if(F.exists(f"c{k}.hits", lambda x: x)).alias("rows_with_pii"),
                F.array_sort(F.array_compact(F.array(*[F.when(F.bool_or(F.col(f"c{k}.hits")[i]), r.entity_type) for i, r in enumerate(recognisers)]))).alias("types"),
            ).alias(f"c{k}")
            for k, name in enumerate(texts)
        ]
    )
    return counts.select(F.inline(F.array(*counts.columns))).withColumn("entity_types", F.when(F.size("types") > 0, F.col("types"))).drop("types")


def pii_catalog_inventory(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which text columns of the plant's tables hold which kinds of personal data; stored with the run's time."""
    path = os.path.join(out_dir or job_dir(spark, "pii_catalog_inventory"), "inventory")
    scans = [scan_columns(read_table(spark, base_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in INVENTORY_TABLES]
    now = F.lit(datetime.now(timezone.utc))
    reduce(DataFrame.unionByName, scans).withColumn("run_time", now).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("run_time") == now).drop("run_time")
