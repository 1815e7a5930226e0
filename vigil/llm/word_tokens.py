"""Ids of byte-pair tokenizers that lower-case and never join characters across a space.

Texts are encoded many at a time.  Their words are cut out and listed once each with array operations,
and the distinct ones are merged side by side: each step joins the best pair of every word at once.
Nothing is kept between batches, so a worker's memory does not grow with the vocabulary of the corpus.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

#: Bytes of text that are encoded together, words that merge together, and bytes of the longest such word.
BATCH_BYTES, MERGED_WORDS, LONGEST = 1_000_000, 20_000, 63
#: Unusual strings whose ids a worker keeps.
CACHE_STRINGS = 100_000

SPACE, LETTER, DIGIT, MARK, OTHER = range(5)
LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and (c.isascii() or c >= "À"))
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
#: The kind of each byte.  Letters beyond ASCII are 0xC3 and a byte from 0x80 on.
KINDS = bytearray([OTHER]) * 256
for _kind, _chars in ((SPACE, " \t\n\v\f\r"), (LETTER, LETTERS), (DIGIT, "0123456789"), (MARK, MARKS)):
    for _byte in _chars.encode():
        KINDS[_byte] = _kind
WORD_END = "</w>"
NEVER = np.iinfo(np.int32).max


class Merges:
    """The merge rules of a tokenizer, applied to many words at once."""

    def __init__(self, vocab: dict[str, int], merges: Sequence[Sequence[str]]) -> None:
        from tokenizers import pre_tokenizers

        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.inner, self.last = np.zeros((2, 256), np.int32)  # the symbol of a byte within a word, and at its end
        for char in LETTERS + MARKS + "0123456789":
            for byte, written in zip(char.encode(), spell(char.lower())[0][0]):
                self.inner[byte], self.last[byte] = vocab[written], vocab[written + WORD_END]
        self.gone = max(vocab.values()) + 1  # stands where no symbol is
        self.made = np.array([vocab[a + b] for a, b in merges], np.int32)
        # A hash table of the pairs: a pair stands in its slot or, if that is taken, in the next free one.
        pairs = np.array([vocab[a] * (self.gone + 1) + vocab[b] for a, b in merges], np.int64)
        self.shift = np.uint64(64 - len(pairs).bit_length() - 2)
        self.pairs = np.full((1 << 64 - int(self.shift)) + len(pairs), -1, np.int64)
        self.ranks = np.full(len(self.pairs), NEVER, np.int32)
        left, slots = np.arange(len(pairs)), self.slots(pairs)
        while len(left):
            free = left[self.pairs[slots[left]] == -1]
            self.pairs[slots[free]] = pairs[free]
            self.ranks[slots[free]] = free
            left = left[self.pairs[slots[left]] != pairs[left]]
            slots[left] += 1

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The place of each pair of symbols among the rules, or NEVER."""
        pairs = first.astype(np.int64) * (self.gone + 1) + second
        slots = self.slots(pairs)
        left = np.flatnonzero((self.pairs[slots] != pairs) & (self.pairs[slots] != -1))
        while len(left):
            slots[left] += 1
            held = self.pairs[slots[left]]
            left = left[(held != pairs[left]) & (held != -1)]
        return np.where(self.pairs[slots] == pairs, self.ranks[slots], NEVER)

    def apply(self, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of at most LONGEST bytes, one word after the other, and each word's number of ids."""
        n, most = len(starts), int(sizes.max())
        # Row p holds the p-th symbols of all words; the rows around them stay empty.
        symbols = np.full((most + 2, n), self.gone, np.int32)
        for p in range(most):
            here = np.flatnonzero(sizes > p)
            byte = chars[starts[here] + p]
            symbols[p + 1, here] = np.where(sizes[here] == p + 1, self.last[byte], self.inner[byte])
        symbols = symbols.reshape(-1)
        best = np.full(len(symbols), NEVER, np.int32)  # the rule that joins a symbol to the next one, and its row
        after = np.arange(len(symbols), dtype=np.int32) + n
        before = after - 2 * n

        def judge(at: np.ndarray, following: np.ndarray) -> None:
            ranks = self.rank(symbols[at], symbols[following])
            best[at] = np.where(ranks == NEVER, NEVER, ranks * (LONGEST + 1) + at // n)

        inside = np.flatnonzero(symbols != self.gone)
        judge(inside, inside + n)
        while True:
            found = best.reshape(-1, n).min(0)  # the leftmost of equals
            words = np.flatnonzero(found != NEVER)
            if not len(words):
                break
            rule, row = np.divmod(found[words], LONGEST + 1)
            at = row * n + words
            joined, previous = after[at], before[at]
            following = after[joined]
            symbols[at], symbols[joined], best[joined] = self.made[rule], self.gone, NEVER
            after[at], before[following] = following, at
            judge(at, following)
            judge(previous, at)
        symbols = symbols.reshape(-1, n).T
        return symbols[symbols != self.gone], (symbols != self.gone).sum(1)


class WordTokenizer:
    """Encodes texts as the tokenizers library does with a file of this kind.

    Runs of letters or of punctuation, and digits, are words of their own.  A string between spaces that
    holds anything else, such as other scripts, an apostrophe before a letter or a special token, goes to
    the library as a whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        model = json.loads(self.library.to_str())["model"]
        self.merges = Merges(model["vocab"], model["merges"])
        special = [re.escape(token.content.encode()) for token in self.library.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or b"(?!)")
        self.strings: dict[bytes, np.ndarray] = {}

    def string(self, string: bytes) -> np.ndarray:
        """The library's ids of a string."""
        if string not in self.strings:
            if len(self.strings) >= CACHE_STRINGS:
                self.strings.clear()
            self.strings[string] = np.array(self.library.encode(string.decode(), add_special_tokens=False).ids, np.int32)
        return self.strings[string]

    def cut(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words start, which bytes are no space, and which words are strings for the library."""
        chars, kinds = np.frombuffer(data, np.uint8), np.frombuffer(data.translate(KINDS), np.uint8)
        solid = kinds != SPACE
        starts = kinds == DIGIT
        starts[0] = True
        starts[1:] |= kinds[1:] != kinds[:-1]
        starts &= solid
        odd = kinds == OTHER
        odd[:-1] |= (chars[:-1] == ord("'")) & (kinds[1:] == LETTER)
        for token in self.special.finditer(data):
            odd[token.start()] = True
        at = np.flatnonzero(starts)
        long = np.flatnonzero(np.diff(at, append=len(data)) > LONGEST)
        odd[at[long]] = True
        if not odd.any():
            return at, solid, np.zeros(len(at), bool)
        edges = np.flatnonzero(solid & np.r_[True, ~solid[:-1]])  # where strings start
        whole = np.zeros(len(edges), bool)
        whole[np.searchsorted(edges, np.flatnonzero(odd), "right") - 1] = True
        string = np.searchsorted(edges, at, "right") - 1
        kept = ~whole[string] | (edges[string] == at)
        return at[kept], solid, whole[string[kept]]

    def encode_batch(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        data = b"\n".join([*texts, b""])
        at, solid, odd = self.cut(data)
        words = np.zeros(len(data), bool)
        words[at] = True
        chars = np.frombuffer(data, np.uint8)[solid]
        offsets = np.append(np.flatnonzero(words[solid]), len(chars)).astype(np.int32)
        listed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(chars)]).dictionary_encode()
        codes, distinct = listed.indices.to_numpy(), listed.dictionary
        ids, firsts, counts = self.encode_words(distinct, np.unique(codes[odd]))
        sizes = counts[codes]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = ids[np.repeat(firsts[codes] - ends[:-1], sizes) + np.arange(ends[-1])]
        stops = ends[np.searchsorted(at, np.cumsum([len(text) + 1 for text in texts]))].tolist()
        return (ids[a:b] for a, b in zip([0, *stops], stops))

    def encode_words(self, words: pa.Array, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct words, in any order, with the first place and the number of each word's ids."""
        starts = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1]
        chars, sizes = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.diff(starts)
        firsts, counts = np.zeros((2, len(words)), np.int64)
        found = [self.string(words[k].as_py()) for k in odd.tolist()]
        counts[odd] = list(map(len, found))
        order = np.argsort(sizes, kind="stable")  # words of like lengths merge together
        order = order[~np.isin(order, odd)] if len(odd) else order
        for at in range(0, len(order), MERGED_WORDS):
            some = order[at : at + MERGED_WORDS]
            ids, counts[some] = self.merges.apply(chars, starts[some], sizes[some])
            found.append(ids)
        order = np.concatenate([odd, order])
        firsts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate([np.empty(0, np.int32), *found]), firsts, counts

    def encode(self, texts: Sequence[bytes | None]) -> Iterator[np.ndarray]:
        """The ids of each text, as 32-bit numbers; none for a null or empty text."""
        some, size = [], 0
        for text in texts:
            some.append(text or b"")
            size += len(some[-1])
            if size >= BATCH_BYTES:
                yield from self.encode_batch(some)
                some, size = [], 0
        if some:
            yield from self.encode_batch(some)
