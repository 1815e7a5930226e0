"""Language identification by known words first, character n-grams for the rest.

A known word adds its log frequency in each language.  An unseen word falls back to its longest
known character n-grams, from four characters down to one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import send_few_texts, store, worker_state

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
UNKNOWN = "und"
#: Distinct strings whose scores a worker keeps before it starts afresh.
CACHE_ROWS = 120_000


@dataclass(frozen=True)
class LanguageModel:
    """Per language and word (or padded n-gram): the log of its share of the language."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _grams(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return [padded[k : k + size] for k in range(len(padded) - size + 1)]


def _log_shares(counts: dict[str, np.ndarray], smoothing: float) -> dict[str, np.ndarray]:
    if not counts:
        return {}
    table = np.array(list(counts.values())) + smoothing
    return dict(zip(counts, np.log(table / table.sum(axis=0)).astype(np.float32)))


def sample_languages(docs: DataFrame, lang: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most, shared evenly among the languages; what a rare one leaves goes to the others."""
    rows = {r[lang]: r["count"] for r in docs.groupBy(lang).count().collect()}  # a row per language
    if sum(rows.values()) <= most:
        return docs
    shares: dict[str, float] = {}
    for k, (name, n) in enumerate(sorted(rows.items(), key=lambda x: (x[1], x[0]))):
        shares[name] = min(1.0, most / (len(rows) - k) / n)
        most -= shares[name] * n
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(lang))
    return docs.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 40)) < share * (1 << 40))


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", most_docs: int = 3_000) -> LanguageModel:
    """Count the words of a sample of about ``most_docs`` labelled documents and keep those met twice in a language.

    The sample is drawn per language, so that rare languages keep their share.
    """
    labelled = sample_languages(docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, lang, text), lang, key, most_docs)
    words = labelled.select(lang, F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = store(words.groupBy(lang, "word").agg(F.count("*").alias("n")))
    totals = {r[lang]: r["n"] for r in counts.groupBy(lang).agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], {}, {})
    rows = counts.where("n > 1").orderBy(lang, "word").collect()  # as many as the sample has
    at = {x: k for k, x in enumerate(languages)}
    by_word: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    by_gram: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    scale = np.array([totals[x] for x in languages], float)
    for r in rows:
        k = at[r[lang]]
        by_word[r["word"]][k] += r["n"] / scale[k]
        for size in range(1, LONGEST_GRAM + 1):
            for gram in _grams(r["word"], size):
                by_gram[gram][k] += r["n"] / scale[k]
    return LanguageModel(languages, _log_shares(by_word, 1e-6), _log_shares(by_gram, 1e-5))


class Scorer:
    """Scores texts with one model, remembering the strings between spaces that it has met."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.gram_at = {gram: k for k, gram in enumerate(model.grams, 1)}
        self.gram_rows = np.array([np.zeros(len(model.languages)), *model.grams.values()], np.float32)
        self.forget()

    def forget(self) -> None:
        self.rows = np.zeros((CACHE_ROWS, len(self.model.languages)), np.float32)
        self.at: dict[str, int] = {}
        self.next = 1  # row 0 is for strings without a letter

    def fallback(self, word: str) -> list[int]:
        """The known n-grams of the greatest length of which the word has any."""
        for size in range(LONGEST_GRAM, 0, -1):
            if found := [at for x in _grams(word, size) if (at := self.gram_at.get(x))]:
                return found
        return [0]

    def learn(self, strings: Collection[str]) -> None:
        """Work out the rows of strings not met before."""
        grams: list[int] = []
        starts: list[int] = []
        owners: list[int] = []
        for string in strings:
            words = [word for word in WORD.findall(string.lower()) if any(map(str.isalpha, word))]  # not ½ or ²
            self.at[string] = self.next if words else 0
            for word in words:
                if (known := self.model.words.get(word)) is not None:
                    self.rows[self.next] += known
                else:
                    starts.append(len(grams))
                    owners.append(self.next)
                    grams += self.fallback(word)
            self.next += bool(words)
        if grams:
            sums = np.add.reduceat(self.gram_rows[grams], starts, axis=0)
            np.add.at(self.rows, owners, sums / np.diff([*starts, len(grams)])[:, None])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without a letter."""
        strings = (text or "").split()
        total, letters = np.zeros(len(self.model.languages)), False
        for start in range(0, len(strings), CACHE_ROWS // 2):
            part = strings[start : start + CACHE_ROWS // 2]
            if self.next + len(part) >= CACHE_ROWS:
                self.forget()
            self.learn(set(part).difference(self.at))
            rows = list(map(self.at.__getitem__, part))
            letters = letters or any(rows)
            total += self.rows[rows].sum(axis=0, dtype=float)
        if not letters or not len(total):
            return UNKNOWN, 0.0
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def language_of(model: LanguageModel, spark_context) -> Callable[[str], Column]:
    """A function that maps a text column to a struct of ``lang`` and ``score``."""
    shared, name = spark_context.broadcast(model), uuid4().hex

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        scorer = worker_state(name, lambda: Scorer(shared.value))
        found = [scorer.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of those names are replaced.

    Null texts and texts without a letter get ``und`` and 0, as does every text if the model
    learned from no document.
    """
    send_few_texts(docs.sparkSession)
    found = language_of(model, docs.sparkSession.sparkContext)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, found(text).alias("_found")).select(*kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
