"""Counts over whole texts that quality rules and classifiers build on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vigil.llm.common import as_bytes

SYMBOLS = b"#*$%&|<>"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct")
MEASURES = StructType([StructField(name, LongType()) for name in FIELDS])


def repeated_words(words: list[bytes], size: int = 3) -> tuple[int, int]:
    """Words inside ``size``-word windows found twice or more in the text, and distinct words."""
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    n = len(ids) - size + 1
    if n < 2:
        return 0, len(codes)
    windows = ids[:n]
    for k in range(1, size):
        if k > 1:  # ranks keep the product of two numbers below 2**63
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * len(codes) + ids[k : n + k]
    _, back, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = counts[back] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(size):
        covered[k : n + k] |= twice
    return int(covered.sum()), len(codes)


def measure(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``FIELDS``; a null text counts as an empty one."""
    words = (text or b"").split()
    if not text or not words:
        return 0, 0, len(text or b"") - len((text or b"").translate(None, SYMBOLS)), 0, 0, 0, 0, 0
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words).decode("utf-8", "replace")
    repeats, distinct = repeated_words(words)
    return (
        len(words),
        len(joined),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeats,
        sum(map(bytes.isupper, words)),
        distinct,
    )


@F.arrow_udf(MEASURES)
def text_measures(texts: pa.Array) -> pa.Array:
    """``measure`` of each text of a column."""
    rows = np.array([measure(t) for t in as_bytes(texts)], np.int64).reshape(len(texts), len(FIELDS))
    return pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(FIELDS))], list(FIELDS))
