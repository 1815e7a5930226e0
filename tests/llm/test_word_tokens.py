"""The word tokenizer against the tokenizers library.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from vigil.llm import word_tokens
from vigil.llm.jobs import tokenizer_path

ODD = ["it's", "'S", "''ll", "l'été", "<|endoftext|>", "<|ENDOFTEXT|>", "a<|startoftext|>b", "a×b", "÷", "ß", "ÀÉÿ", "a1b22", "!?x", "_a_", "Привет", "日本語", "é", "́", "\xa0", "\x85", "\x1c", "\0", "“q”", "İ", "😀", "½", "y" * 63, "x" * 64, "é" * 32, "z" * 500]


@pytest.fixture(scope="module")
def tokenizer():
    return word_tokens.WordTokenizer(tokenizer_path())


@pytest.mark.parametrize("batch", [1, 300, 1 << 20])
def test_ids_are_those_of_the_library(tokenizer, monkeypatch, batch):
    monkeypatch.setattr(word_tokens, "BATCH_BYTES", batch)
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeiourstTHENLé") for _ in range(rng.randint(1, 15)))
    texts = [None, "", " \n\t", *ODD]
    texts += ["".join(rng.choice([word(), word(), rng.choice(ODD)]) + rng.choice(["", " ", ".\n", ", ", "\t"]) for _ in range(rng.randint(1, 20))) for _ in range(400)]
    found = [ids.tolist() for ids in tokenizer.encode([text and text.encode() for text in texts])]
    assert found == [tokenizer.library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert list(tokenizer.encode([])) == []


def test_a_growing_vocabulary_takes_no_memory():
    tokenizer = word_tokens.WordTokenizer(tokenizer_path())
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(500)).encode() for _ in range(20)]
    assert sum(map(len, tokenizer.encode(texts))) > 10_000 and not tokenizer.strings
