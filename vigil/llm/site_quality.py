"""A quality classifier that knows where a document comes from.

A logistic model over whole-text counts gives each document's own evidence.  Labels also give each
host, and each section of a host, a posterior share of good documents; sparse ones are shrunk
towards the level above (section to host, host to all).  A document's score joins both.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import bounded_sample, send_few_texts, store
from vigil.llm.host_rules import beta_prior
from vigil.llm.measures import text_measures


def evidence(m: str = "_m") -> list[Column]:
    """What the classifier looks at, each between 0 and about 1."""
    c = lambda name: F.col(f"{m}.{name}")
    words = F.greatest(c("n_words"), F.lit(1))
    return [
        F.log1p(c("n_words")) / 10,
        F.least(c("n_symbols") / words, F.lit(1.0)),
        c("n_dup_lines") / F.greatest(c("n_lines"), F.lit(1)),
        c("n_repeat_words") / words,
        c("n_upper") / words,
        c("n_distinct") / words,
        F.least(c("word_chars") / words, F.lit(20.0)) / 20,
    ]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights, the constant last, by Newton's method with a small ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[str] = ("source", "lang"),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    most_docs: int = 10_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Return every document's ``key`` and ``levels`` with ``score`` (probability of being good) and ``kept``.

    ``labels`` has a 0 or 1 per key; of repeated keys the smallest label counts.  The logistic model
    learns from a sample of about ``most_docs`` labelled documents, the levels' posteriors from all.
    ``levels`` go from host to section; a null level is a level value of its own.  Null texts count
    as empty.  Without labels of both kinds every document scores 0.5 and is kept.
    """
    send_few_texts(docs.sparkSession)
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_id")).agg(F.min(label).cast("int").alias("_y"))
    measured = docs.select(key, *levels, text_measures(text).alias("_m")).select(key, *levels, F.array(*evidence()).alias("_x"))
    judged = store(measured.join(known, F.col(key) == F.col("_id"), "left").drop("_id"))
    labelled = judged.where("_y IS NOT NULL")
    rows = bounded_sample(labelled.select(key, "_x", "_y"), key, most_docs).select("_x", "_y").toPandas()
    y = rows["_y"].to_numpy(float)
    if len(set(y)) < 2:
        return judged.select(key, *levels, F.lit(0.5).alias("score"), F.lit(True).alias("kept"))
    *weights, constant = fit_logistic(np.stack(rows["_x"].to_numpy()), y).tolist()
    own = sum((F.col("_x")[k] * w for k, w in enumerate(weights)), F.lit(constant))

    logit = lambda p: F.log(p / (1 - p))
    overall = min(max(float(y.mean()), 1e-6), 1 - 1e-6)
    rate, joined = F.lit(overall), judged
    for depth in range(1, len(levels) + 1):
        group = list(levels[:depth])
        counts = store(labelled.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.count("*").alias("_rows"), F.sum("_y").alias("_good")))
        strength = sum(beta_prior(counts, "_good", "_rows"))  # how many documents the level above is worth
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
        joined = joined.join(counts, reduce(and_, same), "left")
        posterior = (F.coalesce("_good", F.lit(0)) + strength * rate) / (F.coalesce("_rows", F.lit(0)) + strength)
        joined = joined.withColumn(f"_rate_{depth}", posterior).drop("_rows", "_good", *[f"_{c}" for c in group])
        rate = F.col(f"_rate_{depth}")
    score = 1 / (1 + F.exp(-(own + logit(rate) - logit(F.lit(overall)))))
    return joined.select(key, *levels, score.alias("score")).withColumn("kept", F.col("score") >= threshold)
