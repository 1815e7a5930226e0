"""Turns raw documents into packed training sequences.

``STAGES`` names the steps in order.  Each takes what the one before it kept, as a table read back
from Parquet, so a lost executor costs no earlier stage.  All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import common, curriculum, jobs, language, ngram_join, packing, repeats
from vigil.sources.io import job_dir, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach, among them those without a letter."""
    model = language.fit_languages(docs.where(common.may_learn(F.col("doc_id"))))
    found = language.identify_languages(docs, model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word shingles, once."""
    return ngram_join.keep_first(docs, percent=80, size=5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 35 words or more that stand in several places."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources meet their targets, in training order."""
    return curriculum.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2048 tokens; every piece carries its ids.

    Sequences are numbered in training order, which is the order of the stored rows, by sixteenths.
    """
    ordered = packing.in_stretches(docs, 16)
    pieces = common.store(packing.cut_documents(ordered, jobs.tokenizer_path(), with_ids=True, keep=["stretch"], compress=True))
    return packing.pack(pieces, stretch="stretch").drop("stretch").withColumn("ids", packing.expand_ids("ids", "length"))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_similar),
    ("repeated_passages", drop_repeated_passages),
    ("curriculum_mix", mix_by_curriculum),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
