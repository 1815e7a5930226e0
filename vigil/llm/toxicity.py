"""Toxicity by a learned lexicon, its misspellings, and the words around each hit.

Terms and word beginnings that stand far more often in toxic documents form a trie.  A Levenshtein
automaton for one edit, run over the trie, also finds misspelled terms.  A hit inside quotation
marks reports abuse rather than being it and counts less; hits close together count more.  How
often hits come up per word in toxic and in clean documents then turns a text's count into a
probability, so long texts do not look toxic for their length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import bounded_sample, send_few_texts, store, worker_state

WORD = re.compile(r"[^\W\d_]+")
MARKS = re.compile(r"[\"“”«»„]")
#: Shortest word beginning that can be a lexicon entry, and shortest term that is matched with an edit.
LEAST_STEM, LEAST_FUZZY = 3, 5
#: Words on either side of a hit that make up its context, and what a hit is worth by context.
CONTEXT, QUOTED, MISSPELLED, CLUSTERED = 12, 0.25, 0.5, 1.25
CACHE_ROWS = 120_000
END, STEM = "", "*"


def build_trie(terms: Iterable[str], stems: Iterable[str]) -> dict:
    """A trie of nested dictionaries; ``END`` marks whole terms and ``STEM`` beginnings of words."""
    root: dict = {}
    for mark, entries in ((END, terms), (STEM, stems)):
        for entry in entries:
            node = root
            for letter in entry:
                node = node.setdefault(letter, {})
            node[mark] = True
    return root


def within_one_edit(trie: dict, word: str) -> bool:
    """Whether a whole term of the trie is at most one insertion, deletion or change away from ``word``.

    The automaton's states are positions in ``word`` with the edits spent; only branches of the
    trie on which a state survives are followed.
    """
    n = len(word)
    stack = [(trie, 0, False)]
    while stack:
        node, at, edited = stack.pop()
        if END in node and (n - at == 0 or n - at == 1 and not edited):
            return True
        if at < n and (below := node.get(word[at])):
            stack.append((below, at + 1, edited))
        if not edited:
            if at < n:
                stack.append((node, at + 1, True))
            for letter, below in node.items():
                if letter not in (END, STEM):
                    stack.append((below, at, True))
                    if at < n:
                        stack.append((below, at + 1, True))
    return False


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, clean words that look like misspelled terms, and hits per word in toxic and clean texts."""

    terms: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    clean: frozenset[str] = frozenset()
    toxic_rate: float = 0.01
    clean_rate: float = 0.0001
    prior: float = 0.1


def quoted_strings(text: str) -> set[int]:
    """Which strings between spaces stand inside quotation marks that open and close on one line, close together."""
    quoted: set[int] = set()
    at = 0
    for line in text.split("\n"):
        strings, opened = line.split(), None
        for k, string in enumerate(strings):
            for _ in MARKS.findall(string):
                if opened is None:
                    opened = k
                else:
                    if k - opened <= 2 * CONTEXT:
                        quoted.update(range(at + opened, at + k + 1))
                    opened = None
        at += len(strings)
    return quoted


class Matcher:
    """Looks words up in one model's lexicon, remembering the words it has met."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.exact = build_trie(model.terms, model.stems)
        fuzzy = sorted(t for t in model.terms if len(t) >= LEAST_FUZZY)
        self.fuzzy = build_trie(fuzzy, [])
        self.longest = max(map(len, fuzzy), default=0)
        # One edit leaves the first or the second half of a term as it was.
        halves = [f"{re.escape(t[: len(t) // 2])}|.*{re.escape(t[len(t) // 2 :])}$" for t in fuzzy]
        self.may_match = re.compile("|".join(halves) or r"(?!)").match
        self.met: dict[str, float] = {}

    def worth(self, word: str) -> float:
        """1 for a term or a word with a listed beginning, ``MISSPELLED`` for one edit from a term, else 0."""
        node = self.exact
        for letter in word:
            node = node.get(letter)
            if node is None or STEM in node:
                break
        if node is not None and (STEM in node or END in node):
            return 1.0
        if len(word) < LEAST_FUZZY or not self.may_match(word) or word in self.model.clean:
            return 0.0
        return MISSPELLED * within_one_edit(self.fuzzy, word)

    def worth_of_string(self, string: str) -> float:
        """The worth of the best word in a string without spaces; digits and symbols between letters may disguise one."""
        string = string.lower()
        words = WORD.findall(string)
        if len(words) > 1:
            whole = string[string.index(words[0]) : string.rindex(words[-1]) + len(words[-1])]
            if len(whole) <= self.longest + 1:
                words.append(whole)
        return max(map(self.worth, words), default=0.0)

    def hits(self, text: str | None) -> tuple[float, int]:
        """What the hits in a text are worth by their context, and its number of strings between spaces."""
        strings = (text or "").split()
        if len(self.met) > CACHE_ROWS:
            self.met.clear()
        met = self.met
        for string in set(strings).difference(met):
            met[string] = self.worth_of_string(string)
        worths = list(map(met.__getitem__, strings))
        if not any(worths):
            return 0.0, len(strings)
        found = [k for k, worth in enumerate(worths) if worth]
        quoted = quoted_strings(text or "") if MARKS.search(text or "") else frozenset()
        total = 0.0
        for k, at in enumerate(found):
            near = k > 0 and at - found[k - 1] <= CONTEXT or k + 1 < len(found) and found[k + 1] - at <= CONTEXT
            total += worths[at] * (QUOTED if at in quoted else CLUSTERED if near else 1.0)
        return total, len(strings)

    def probability(self, hits: float, words: int) -> float:
        """How likely a text of so many words with hits of that worth is toxic."""
        m = self.model
        odds = math.log(m.prior / (1 - m.prior)) + hits * math.log(m.toxic_rate / m.clean_rate) - words * (m.toxic_rate - m.clean_rate)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", most_docs: int = 4_000, ratio: float = 15.0) -> ToxicityModel:
    """Learn the lexicon and the hit rates from a sample of about ``most_docs`` labelled documents.

    ``ratio`` is how many times likelier an entry must be in a toxic document than in a clean one.
    Without any toxic or clean document the lexicon is empty and every text scores the prior.
    """
    docs = store(bounded_sample(labelled.where(F.col(label).isNotNull()).select(key, F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("toxic")), key, most_docs))
    counts = docs.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = counts["toxic"] or 0, counts["all"] - (counts["toxic"] or 0)
    if not toxic or not clean:
        return ToxicityModel()
    odds = toxic / clean  # brings counts of clean documents to the scale of the toxic ones
    in_class = lambda kind: (F.sum((F.col("toxic") == kind).cast("int")) * (odds if kind == 0 else 1)).alias("toxic" if kind else "clean")
    words = store(
        docs.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"))
        .where("term <> ''")
        .groupBy("term")
        .agg(in_class(1), in_class(0))
    )
    least = max(4, toxic // 100)
    starts = F.transform(F.sequence(F.lit(LEAST_STEM), F.length("term")), lambda n: F.substring("term", F.lit(1), n))
    beginnings = (
        words.where(F.length("term") >= LEAST_STEM)
        .select("toxic", "clean", F.explode(starts).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("words"))
    )
    likely = lambda df: df.where((F.col("toxic") >= least) & (F.col("toxic") >= ratio * (F.col("clean") + 0.3))).orderBy(F.desc("toxic"), "term").limit(5_000).collect()
    terms = {r["term"] for r in likely(words)}
    found = {r["term"] for r in likely(beginnings.where("words >= 3"))}
    stems = {s for s in found if not any(s[:n] in found for n in range(LEAST_STEM, len(s)))}
    model = ToxicityModel(frozenset(terms), frozenset(stems))

    shared, name = labelled.sparkSession.sparkContext.broadcast(model), uuid4().hex

    @F.arrow_udf("boolean")
    def misspelled(column: pa.Array) -> pa.Array:
        matcher = worker_state(name, lambda: Matcher(shared.value))
        return pa.array([matcher.worth(w) == MISSPELLED for w in column.to_pylist()], pa.bool_())

    lookalikes = words.where("clean > 0").where(misspelled("term")).orderBy(F.desc("clean"), "term").limit(50_000)
    model = replace(model, clean=frozenset(r["term"] for r in lookalikes.collect()))
    found = docs.withColumn("hits", hits_of(model, labelled.sparkSession.sparkContext)("text"))
    rates = {r["toxic"]: r["rate"] for r in found.groupBy("toxic").agg(((F.sum("hits.hits") + 0.5) / (F.sum("hits.words") + 1000)).alias("rate")).collect()}
    clean_rate = max(rates[0], 1e-6)
    return replace(model, toxic_rate=max(rates[1], 2 * clean_rate), clean_rate=clean_rate, prior=toxic / (toxic + clean))


def hits_of(model: ToxicityModel, spark_context):
    """A function that maps a text column to a struct of ``hits``, ``words`` and ``score``."""
    shared, name = spark_context.broadcast(model), uuid4().hex

    @F.arrow_udf("struct<hits:double,words:bigint,score:double>")
    def measure(texts: pa.Array) -> pa.Array:
        matcher = worker_state(name, lambda: Matcher(shared.value))
        counted = [matcher.hits(t) for t in texts.to_pylist()]
        scores = [matcher.probability(*x) for x in counted]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in counted], pa.float64()), pa.array([x[1] for x in counted], pa.int64()), pa.array(scores, pa.float64())], ["hits", "words", "score"])

    return measure


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` on) to every row; columns of those names are replaced.

    Null and empty texts have no hits and score below the share of toxic documents.
    """
    send_few_texts(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    scored = docs.select(*kept, hits_of(model, docs.sparkSession.sparkContext)(text).alias("_found"))
    return scored.select(*kept, F.col("_found.score").alias("score"), (F.col("_found.score") >= threshold).cast("int").alias("predicted"))
