"""Tokenizer codec, token alignment and periodic runs against plain versions and the libraries."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from vigil.llm import periodic_runs, piece_tokens, token_alignment
from vigil.llm.jobs import run_digests, tokenizer_path

# Made up for the tests: characters that tokenizers treat in different ways.
ODD_CHARACTERS = "ab  the▁\n\r\t;)»é½²٣日本😀​　\0.,'\"<s>0x1=->{}$\\'s\x1c\x85ǅ"


def odd_texts(number: int) -> list[str | None]:
    chosen = random.Random(5)
    made = ["".join(chosen.choice(ODD_CHARACTERS) for _ in range(chosen.randrange(30))) for _ in range(number)]
    return [None, "", " ", "   ", "▁", "<|endoftext|> </s>", "don't  stop", *made]


@pytest.fixture(scope="module")
def texts(spark):
    """Odd texts, one of them twice, and all texts of a small table, under column names that operators use too."""
    stored = [r["text"] for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("text").collect()]
    rows = [(k, text, "kept", 1) for k, text in enumerate(odd_texts(300) + ["same text"] * 2 + stored)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, runs int")


def test_codec_equals_the_library(texts):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = piece_tokens.encode_documents(texts, path).collect()
    assert len(rows) == texts.count()
    for row in rows:
        ids = library.encode(row["text"] or "", add_eos=True)
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids)
        assert row["runs"] == 1


def test_codec_of_an_empty_table(texts):
    assert piece_tokens.encode_documents(texts.limit(0), tokenizer_path("piece_bpe_32k.model")).collect() == []


def test_long_part_without_a_space():
    tokenizer = piece_tokens.PieceTokenizer(tokenizer_path("piece_bpe_32k.model"))
    text = "abcde" * 20_000
    assert np.frombuffer(tokenizer.encode(text), np.int32).tolist() == tokenizer.library.encode(text)


def tokens_with_bytes(text: str) -> list[list[tuple[int, bytes]]]:
    """Both libraries' ids of a text behind a space, each with the bytes it stands for."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    if not hasattr(tokens_with_bytes, "kept"):
        first = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
        first.encode_special_tokens = True
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = {}
        for code in range(0x800):
            letters |= dict(zip(spell(chr(code))[0][0], chr(code).encode()))
        for start in range(0x800, 0x110000, 64):  # the remaining lead bytes
            if not 0xD800 <= start < 0xE000:
                letters |= dict(zip(spell(chr(start))[0][0], chr(start).encode()))
        tokens_with_bytes.kept = first, letters, SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    first, letters, second = tokens_with_bytes.kept
    found = first.encode(" " + text, add_special_tokens=False)
    pieces = [(k, second.id_to_piece(k)) for k in second.encode(text)]
    return [
        [(k, bytes(letters[c] for c in token)) for k, token in zip(found.ids, found.tokens)],
        [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()) for k, p in pieces],
    ]


def plain_alignment(text: str | None) -> tuple[list[tuple[list[int], list[int]]], list[tuple[int, int]], int, int]:
    """Groups, links and numbers of tokens, by looking at every pair of tokens."""
    if not text:
        return [], [], 0, 0
    sides = tokens_with_bytes(text)
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
        return [], [], 0, 0
    spans = []
    for side in sides:
        ends = np.cumsum([len(x) for _, x in side]).tolist()
        spans.append([(k, end - len(x), end) for (k, x), end in zip(side, ends)])
    links = [(a, b) for a, start, end in spans[0] for b, first, last in spans[1] if start < last and first < end]
    shared = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
    groups = [tuple([k for k, start, end in side if low <= start and end <= high] for side in spans) for low, high in zip([0, *shared], shared)]
    return groups, links, len(spans[0]), len(spans[1])


def test_alignment_equals_a_comparison_of_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)  # several passes of merging
    documents = spark.createDataFrame([(k, text, 7) for k, text in enumerate(odd_texts(150) + ["the same text"] * 3)], "doc_id long, text string, n_a int").repartition(5)
    rows = {r["doc_id"]: r for r in token_alignment.align_documents(documents, tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model")).collect()}
    plain = {r["doc_id"]: plain_alignment(r["text"]) for r in documents.collect()}
    counts: dict[tuple[int, int], int] = defaultdict(int)
    for _, links, *_ in plain.values():
        for pair in set(links):
            counts[pair] += 1
    best: dict[int, int] = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    assert rows.keys() == plain.keys()
    for key, (groups, links, n_a, n_b) in plain.items():
        row = rows[key]
        assert row["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, len(groups), len(links))
        assert row["count_sum"] == sum(counts[pair] for pair in links)
        assert row["n_best"] == sum(counts[pair] == best[pair[0]] for pair in links)


def test_alignment_without_tokens(spark):
    paths = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model")
    none = spark.createDataFrame([(1, None), (2, ""), (None, "▁")], "doc_id long, text string")
    rows = token_alignment.align_documents(none, *paths, digest=True).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "2", "None"]
    assert all(r[name] == 0 for r in rows for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    assert all(r["groups"] == "" for r in rows)
    assert token_alignment.align_documents(none.limit(0), *paths).collect() == []


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs by comparing every word with every later one."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if (length := end + period - at) >= max(12, 2 * period) and end > at:
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(number: int) -> list[list[bytes]]:
    """Made-up word lists from small vocabularies, most with a repeated stretch."""
    chosen, made = random.Random(7), []
    for _ in range(number):
        vocabulary = chosen.choice([1, 2, 3, 30])
        words = [b"w%d" % chosen.randrange(vocabulary) for _ in range(chosen.randrange(70))]
        if words and chosen.random() < 0.6:
            at = chosen.randrange(len(words))
            words[at:at] = (words[at : at + chosen.randrange(1, 12)] * 9)[: chosen.randrange(60)]
        made.append(words)
    return made


def test_runs_equal_a_search_by_comparison(monkeypatch):
    monkeypatch.setattr(periodic_runs, "TREE_WORDS", 300)
    lists = repetitive_words(1_500)
    found = periodic_runs.find_runs(lists)
    assert sum(map(len, found)) > 300
    assert found == [plain_runs(words) for words in lists]


def test_collapsed_texts(spark):
    cycle = " ".join(["a b c"] * 6)
    rows = [(1, None), (2, ""), (3, f"x {cycle}\ny"), (4, "a b c " * 3), (4, f"x {cycle}\ny"), (5, "z " * 4_000)]
    found = periodic_runs.find_periodic_runs(spark.createDataFrame(rows, "runs long, text string").withColumnRenamed("runs", "doc_id").selectExpr("*", "1 AS collapsed")).collect()
    by_text = {r["text"]: r for r in found}
    assert len(found) == 6
    assert by_text[None]["runs"] == by_text[""]["runs"] == by_text["a b c " * 3]["runs"] == []
    assert by_text[None]["collapsed"] == ""
    assert [tuple(x) for x in by_text[f"x {cycle}\ny"]["runs"]] == [(1, 18, 3)]
    assert by_text[f"x {cycle}\ny"]["collapsed"] == "x a b c y"
    assert by_text["a b c " * 3]["collapsed"] == "a b c a b c a b c"
    assert by_text["z " * 4_000]["collapsed"] == "z"


def test_digests_name_the_longest_run(spark):
    text = " ".join(["a"] * 12 + ["x"] + ["b"] * 13 + ["y"] + ["c", "d"] * 6 + ["c"])
    row, none = run_digests(spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[1:6] == (3, 13, 13, 1, 13_000)
    assert none[1:6] == (0, None, None, None, None)
