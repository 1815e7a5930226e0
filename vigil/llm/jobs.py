"""The corpus operators with production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (
    common,
    curriculum,
    host_rules,
    language,
    nearest,
    ngram_join,
    packing,
    page_text,
    periodic_runs,
    piece_tokens,
    repeats,
    site_quality,
    token_alignment,
    toxicity,
)
from vigil.sources.io import read_table


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a curriculum of 150% of the corpus takes of each document, and when."""
    return curriculum.mix_sources(read_table(spark, sf_dir, "documents")).drop("copies", "source")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents, with their source as host."""
    return host_rules.judge_documents(read_table(spark, sf_dir, "documents").drop("lang", "n_chars"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(common.may_learn(F.col("doc_id"))))
    return language.identify_languages(docs.select("doc_id", common.held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    return page_text.extract_pages(pages, page_text.fit_tag_weights(pages))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(common.may_learn(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.fit_toxicity(docs.join(labels, "doc_id"))
    return toxicity.score_toxicity(docs.select("doc_id", common.held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    return packing.pack(common.store(packing.cut_documents(docs, tokenizer_path())))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is a good one, by its text, its source and its language within the source."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(common.may_learn(F.col("doc_id")))
    return site_quality.classify_quality(docs, labels).withColumn("held_out", common.held_out(F.col("doc_id")))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of every document under links of 85% similarity on four-word shingles."""
    return ngram_join.join_similar(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document loses as part of a 35-word passage that also stands elsewhere."""
    return repeats.measure_repeats(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest.nearest_vectors(read_table(spark, sf_dir, "embeddings"))


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of what they decode to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = piece_tokens.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of each document, its longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("_longest"), lines.alias("_lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.shorter")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("_lines", lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary meet in every document."""
    docs = read_table(spark, sf_dir, "documents")
    paths = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model")
    return token_alignment.align_documents(docs, *paths, digest=True).withColumnRenamed("groups", "groups_sha256")
