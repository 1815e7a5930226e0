"""Quality rules judged per host.

Each document is measured once.  Rule failures are added up per host; a host's failure rate is
shrunk towards the rate of all hosts by a beta prior fitted to them, so that a host with three
documents is not condemned for one.  The verdict is joined back to the host's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import send_few_texts, store
from vigil.llm.measures import FIELDS, text_measures


def beta_prior(hosts: DataFrame, failed: str = "failed", rows: str = "rows") -> tuple[float, float]:
    """A beta prior whose mean and spread are those of the hosts' rates (method of moments)."""
    rate = F.col(failed) / F.col(rows)
    got = hosts.agg(
        (F.sum(failed) / F.sum(rows)).alias("mean"),
        (F.sum(F.col(rows) * rate * rate) / F.sum(rows)).alias("square"),
        (F.count("*") / F.sum(rows)).alias("per_row"),
    ).first()
    mean = min(max(got["mean"] or 0.0, 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean) * (got["per_row"] or 0.0)  # spread that equal hosts would show by chance
    spread = max((got["square"] or 0.0) - mean * mean - noise, 0.0)
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread > 0 else 1000.0
    return mean * strength, (1 - mean) * strength


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_symbols_per_word: float = 0.5,
    max_dup_line_share: float = 0.5,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Measure, judge and return every document without its text.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of
    them in repeated three-word windows.  ``flawed``: too many symbols or repeated lines.  Both
    count as failures of the host.  Where the host's shrunk rate exceeds ``max_host_rate``, its
    flawed documents are dropped too, so clean documents of a bad host stay.

    Null and empty texts have no words and fail.  Documents without a host form a host of their
    own.  Columns of ``docs`` named like a result column are replaced.
    """
    send_few_texts(docs.sparkSession)
    carried = [c for c in docs.columns if c not in {text, host, *FIELDS, "base_failed", "flawed", "host_rate", "kept"}]
    measured = docs.select(*carried, F.col(host).alias("_host"), text_measures(text).alias("_m")).select(*carried, "_host", "_m.*")
    short = F.col("n_words") < min_words
    repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    flawed = (F.col("n_symbols") > max_symbols_per_word * F.col("n_words")) | (F.col("n_dup_lines") > max_dup_line_share * F.col("n_lines"))
    judged = store(measured.withColumns({"base_failed": short | repetitive, "flawed": flawed}))

    failed = (F.col("base_failed") | F.col("flawed")).cast("long")
    hosts = store(judged.groupBy("_host").agg(F.count("*").alias("rows"), F.sum(failed).alias("failed")))
    a, b = beta_prior(hosts)
    rates = hosts.select(F.col("_host").alias("_of"), ((F.col("failed") + a) / (F.col("rows") + a + b)).alias("host_rate"))
    return (
        judged.join(rates, F.col("_host").eqNullSafe(F.col("_of")))
        .withColumn("kept", ~F.col("base_failed") & ~(F.col("flawed") & (F.col("host_rate") > max_host_rate)))
        .withColumnRenamed("_host", host)
        .drop("_of")
    )
