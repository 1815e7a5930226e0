"""Finding and collapsing stretches of words that repeat with a period.

A run is a longest stretch of at least 12 words, and of two periods, in which words one period apart
are equal; its period is the smallest such distance.  Suffix trees of the words and of their reversal
answer how far two places agree to the right and to the left, each in constant time: the answer is
the depth of two leaves' lowest common ancestor, the least depth on the Euler tour between them.
Every run holds the longest Lyndon word that starts at one of its places, in the order of the words or
in the opposite one, with the run's period as its length.  So the two Lyndon words of each place are
the only candidates, extended both ways.

Trees are built of words that can belong to a run, and of no others: every word of a run stands in a
six-word window that occurs twice within the run.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import BASE, as_bytes, free_worker, send_few_texts, window_hashes, word_hashes

SHORTEST, WINDOW = 12, 6
#: Words of several stretches that share one tree; a longer stretch has a tree of its own.
TREE_WORDS = 20_000


class SuffixTree:
    """Ukkonen's suffix tree of a string of numbers whose last one occurs nowhere else."""

    def __init__(self, string: list[int]) -> None:
        self.string, n = string, len(string)
        self.starts, self.ends = [0], [0]  # the edge into each node; leaves end with the string
        self.children: list[dict[int, int]] = [{}]
        self.suffixes = [0]  # where a leaf's suffix starts
        links = [0]
        starts, ends, children, suffixes = self.starts, self.ends, self.children, self.suffixes

        def add(start: int, end: int, below: dict[int, int], suffix: int) -> int:
            starts.append(start)
            ends.append(end)
            children.append(below)
            suffixes.append(suffix)
            links.append(0)
            return len(starts) - 1

        leaf: dict[int, int] = {}  # leaves share it, as nothing ever grows below them
        node = edge = length = first = 0  # the active place, and the longest suffix without a leaf
        for at, letter in enumerate(string):
            behind = 0  # the node that waits for its suffix link
            while first <= at:
                if not length:
                    edge = at
                below = children[node].get(string[edge])
                if below is None:
                    children[node][string[edge]] = add(at, n, leaf, first)
                    if behind:
                        links[behind] = node
                        behind = 0
                else:
                    size = min(ends[below], at + 1) - starts[below]
                    if length >= size:
                        node, edge, length = below, edge + size, length - size
                        continue
                    middle = starts[below] + length
                    if string[middle] == letter:
                        if behind:
                            links[behind] = node
                        length += 1
                        break
                    split = add(starts[below], middle, {string[middle]: below}, 0)
                    children[split][letter] = add(at, n, leaf, first)
                    children[node][string[edge]] = split
                    starts[below] = middle
                    if behind:
                        links[behind] = split
                    behind = split
                first += 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = first

    def tour(self) -> None:
        """Walk the tree in the order of its letters: leaf ranks, and what the ancestor queries need."""
        starts, ends, children, suffixes, n = self.starts, self.ends, self.children, self.suffixes, len(self.string)
        depths, seen, order = [], [0] * n, []
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node < 0:  # back at a node between two of its children
                depths.append(depth)
                continue
            below = children[node]
            if not below:
                seen[suffixes[node]] = len(depths)
                order.append(suffixes[node])
                depths.append(n - suffixes[node])
                continue
            for letter in sorted(below, reverse=True):
                child = below[letter]
                stack.append((child, depth + ends[child] - starts[child]))
                stack.append((-1, depth))
        self.order, self.seen = order, np.array(seen)
        self.least = [np.array(depths, np.int32)]
        while (step := 1 << (len(self.least) - 1)) * 2 <= len(depths):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters the suffixes that start at ``a`` and at ``b``, two different places each, share."""
        low, high = np.minimum(self.seen[a], self.seen[b]), np.maximum(self.seen[a], self.seen[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self.least[k][low[here]], self.least[k][high[here] - (1 << k)])
        return found


def lyndon_ends(ranks: Sequence[int]) -> np.ndarray:
    """Where the longest Lyndon word of each place ends: at the next place whose suffix ranks lower."""
    ends, open_places = [len(ranks)] * len(ranks), []
    for at, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            ends[open_places.pop()] = at
        open_places.append(at)
    return np.array(ends)


def runs_of(string: list[int]) -> np.ndarray:
    """All runs of a string of numbers, as rows of start, length and period in this order."""
    n = len(string)
    ahead, back = SuffixTree([*string, -1]), SuffixTree([*reversed(string), -1])
    ahead.tour()
    back.tour()
    ranks = np.empty(n + 1, np.int64)
    ranks[ahead.order] = np.arange(n + 1)
    found = []
    for way in (ranks, -ranks):
        a, b = np.arange(n), lyndon_ends(way.tolist())[:n]
        a, b = a[b < n], b[b < n]
        left = np.zeros(len(a), np.int64)
        left[a > 0] = back.agree(n - a[a > 0], n - b[a > 0])
        length = left + (b - a) + ahead.agree(a, b)
        kept = length >= np.maximum(SHORTEST, 2 * (b - a))
        found.append(np.stack([a - left, length, b - a], 1)[kept])
    return np.unique(np.concatenate(found), axis=0)


def stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Start and end of the stretches outside which no word belongs to a run.

    Keeps the windows that occur twice in their stretch, and looks again at the shorter stretches
    that these form, until all windows stay.
    """
    windows = window_hashes(word_hashes(words), WINDOW)
    places, part = np.arange(len(windows)), np.zeros(len(windows), np.uint64)
    while len(places):
        keys = windows[places] + part * np.uint64(BASE)
        in_order = np.sort(keys)  # far cheaper than the order itself, and enough for most texts
        if not (in_order[1:] == in_order[:-1]).any():
            break
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.sort(places[order[np.r_[same, False] | np.r_[False, same]]])
        cuts = np.flatnonzero(np.diff(twice) > WINDOW) + 1  # some word between these two is in neither
        firsts, ends = twice[np.r_[0, cuts]], twice[np.r_[cuts - 1, -1]] + WINDOW
        sizes = np.diff(np.r_[0, cuts, len(twice)])
        long = ends - firsts >= SHORTEST
        if len(twice) == len(places) and long.all():
            return list(zip(firsts.tolist(), ends.tolist()))
        places, part = twice[np.repeat(long, sizes)], np.repeat(np.arange(long.sum(), dtype=np.uint64), sizes[long])
    return []


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, a list of words: start, length and period, in this order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    waiting: list[tuple[int, int, int]] = []  # text, first word, place in the string
    string: list[int] = []
    codes: dict[bytes, int] = {}

    def search() -> None:
        firsts = np.array([at for _, _, at in waiting])
        for start, length, period in runs_of(string).tolist():
            text, first, at = waiting[int(np.searchsorted(firsts, start, "right")) - 1]
            found[text].append((first + start - at, length, period))
        waiting.clear()
        string.clear()
        codes.clear()

    for k, words in enumerate(texts):
        for start, end in stretches(words) if len(words) >= SHORTEST else []:
            if string and len(string) + end - start > TREE_WORDS:
                search()
            waiting.append((k, start, len(string)))
            string += [codes.setdefault(word, 2 * len(codes)) for word in words[start:end]]
            string.append(2 * len(string) + 1)  # an odd number that occurs once keeps stretches apart
    if string:
        search()
    return [sorted(x) for x in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those behind the first period of a run."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (array of start, length and period, in words) and ``collapsed`` to every row.

    ``runs`` is sorted by start, then period.  ``collapsed`` holds the text's words joined by spaces,
    each run cut down to its first period.  Null and empty texts have no runs and collapse to ''.
    Columns of those two names are replaced; repeated rows each get their runs.
    """
    send_few_texts(docs.sparkSession)

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def search(texts: pa.Array) -> pa.Array:
        free_worker()
        words = [(t or b"").split() for t in as_bytes(texts)]
        runs = [sorted(x, key=lambda run: (run[0], run[2])) for x in find_runs(words)]
        flat = np.array([run for x in runs for run in x], np.int64).reshape(-1, 3)
        fields = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), fields)
        return pa.StructArray.from_arrays([lists, pa.array([collapse(*x) for x in zip(words, runs)], pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*kept, search(text).alias("_found")).select(*kept, "_found.*")
