"""Aligning the tokens of two tokenizers over one text, with corpus-wide counts of what meets what.

Both tokenizers cut the same bytes.  Where tokens of both end, a group ends; tokens that share a byte
are linked.  How many documents link a pair of ids is counted outside memory: each batch of documents
deals its pairs by their first side into partitions and keeps each as a sorted, zstd-compressed run.
Runs merge by a heap, some at a time, until one is left per partition.  Since that is ordered by first
side, the highest count of a side is known as soon as the side is over.  The merged counts then meet
the batches' runs again, and every document takes back what its own links count.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import merge
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import free_worker, send_few_texts, store, worker_state
from vigil.llm.piece_tokens import SPACE, PieceTokenizer

#: How a byte-level vocabulary of ranks cuts texts before it merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Partitions of the pairs, runs that merge at once on average, and parts of texts that a worker remembers.
PARTITIONS, FAN_IN, CACHE_PARTS = 16, 64, 900_000

Group = tuple[list[int], list[int]]
Part = tuple[bytes, bytes, int, int, int]


def squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def expand(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def align_ids(a: list[int], b: list[int], ends_a: list[int], ends_b: list[int]) -> tuple[list[Group], list[tuple[int, int]]]:
    """Groups and links of two lists of ids whose tokens end at the given places of the same bytes."""
    groups, links, i, j = [], [], 0, 0
    first_a = first_b = 0
    while i < len(a):
        links.append((a[i], b[j]))
        left = ends_a[i] - ends_b[j]
        i += left <= 0
        j += left >= 0
        if not left:
            groups.append((a[first_a:i], b[first_b:j]))
            first_a, first_b = i, j
    return groups, links


class Aligner(dict[str, Part | None]):
    """Parts of texts met so far: written groups, links, and numbers of tokens of each side and of groups.

    Texts are cut where neither tokenizer joins characters: before spaces and line ends that follow
    other characters, and behind words.  A part whose tokens spell other bytes than its own has None.
    """

    def __init__(self, ranks_path: str, model_path: str) -> None:
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.first = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = PieceTokenizer(model_path)
        self.side_rows = -(-(max(self.bytes_of) + 1) // PARTITIONS)
        self.other_ids = len(self.second.surfaces)
        word = f"[ \\n]?[{self.second.letters}]+(?![^\\W\\d_])|" if self.second.letters else ""
        self.cut = re.compile(word + r"\s*\S+(?:(?![ \n])\s+\S*)*|\s+").findall

    def __missing__(self, part: str) -> Part | None:
        first = self.first.encode_ordinary(part)
        second = memoryview(self.second.merge(part.replace(SPACE, " "))).cast("i").tolist()
        words, pieces = [self.bytes_of[x] for x in first], [self.second.surfaces[x] for x in second]
        found = None
        if b"".join(words) == b"".join(pieces) == part.encode():
            groups, links = align_ids(first, second, list(accumulate(map(len, words))), list(accumulate(map(len, pieces))))
            written = ";".join([f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups])
            rows, others = self.side_rows, self.other_ids  # pairs are numbered by partition, first id, second id
            pairs = array("q", [(a % PARTITIONS * rows + a // PARTITIONS) * others + b for a, b in links])
            found = written.encode(), pairs.tobytes(), len(first), len(second), len(groups)
        self[part] = found
        return found

    def align(self, text: str | None) -> list[Part]:
        """The parts of a text, each aligned; none if the text is null, empty or spelled otherwise by the tokens."""
        if len(self) > CACHE_PARTS:
            self.clear()
        parts = list(map(self.__getitem__, self.cut(" " + text))) if text else []
        return [] if None in parts else parts


def count_pairs(links: list[np.ndarray], span: int) -> Iterator[tuple[int, dict[str, bytes]]]:
    """A run per partition from the links of a batch of documents; ``span`` pair numbers make a partition.

    A run holds its pairs in order, in how many documents each stands, in which, and how often there.
    """
    n = len(links)
    found = np.sort(np.concatenate([x * n + k for k, x in enumerate(links)]))
    firsts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][: len(found)])
    pairs, places = np.divmod(found[firsts], n)
    times = np.diff(np.r_[firsts, len(found)])
    cuts = np.searchsorted(pairs, np.arange(PARTITIONS + 1) * span)
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            distinct, counts = np.unique(pairs[a:b], return_counts=True)
            yield k, {"pairs": squeeze(distinct), "counts": squeeze(counts), "places": squeeze(places[a:b].astype(np.uint16)), "times": squeeze(times[a:b].astype(np.uint32))}


def merge_runs(runs: Iterable[tuple[np.ndarray, np.ndarray]], side: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge runs of pairs and counts by a heap: pairs and their total counts, for one first side after the other."""
    runs = list(runs)

    def sides(k: int) -> Iterator[tuple[int, int, int, int]]:
        found, firsts = np.unique(runs[k][0] // side, return_index=True)
        return zip(found.tolist(), [k] * len(found), firsts.tolist(), [*firsts[1:].tolist(), len(runs[k][0])])

    for _, slices in groupby(merge(*map(sides, range(len(runs)))), itemgetter(0)):
        where = [(runs[k], a, b) for _, k, a, b in slices]
        pairs, back = np.unique(np.concatenate([run[0][a:b] for run, a, b in where]), return_inverse=True)
        yield pairs, np.bincount(back, np.concatenate([run[1][a:b] for run, a, b in where])).astype(np.int64)


def read_runs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return ((expand(p, np.int64), expand(c, np.int64)) for p, c in zip(table["pairs"].to_pylist(), table["counts"].to_pylist()))


def merge_all(runs: DataFrame, batches: int, side: int) -> DataFrame:
    """Merge the runs of each ``part`` of the pairs into one, ``FAN_IN`` at a time; ``best`` marks the highest count of each side."""

    def one(table: pa.Table) -> pa.Table:
        free_worker()
        merged = list(merge_runs(read_runs(table), side))
        columns = {"pairs": [x for x, _ in merged], "counts": [x for _, x in merged], "best": [x == x.max() for _, x in merged]}
        return pa.table({"part": table["part"][:1], "batch": table["batch"][:1]} | {name: [squeeze(np.concatenate(x))] for name, x in columns.items()})

    while True:
        batches = -(-batches // FAN_IN)
        some = runs.groupBy("part", F.pmod(F.xxhash64("batch"), F.lit(batches)).alias("_some"))
        runs = store(some.applyInArrow(one, "part int, batch bigint, pairs binary, counts binary, best binary"))
        if batches == 1:
            return runs


def take_back(runs: pa.Table, merged: pa.Table) -> pa.Table:
    """What the links of each batch's documents count: ``best`` and ``total`` by the document's place in the batch."""
    free_worker()
    rows = []
    if len(runs):
        (all_pairs, all_counts), = read_runs(merged)
        all_best = expand(merged["best"][0].as_py(), bool)
        for run in runs.to_pylist():
            counts = expand(run["counts"], np.int64)
            at = np.repeat(np.searchsorted(all_pairs, expand(run["pairs"], np.int64)), counts)
            places, times = expand(run["places"], np.uint16), expand(run["times"], np.uint32)
            order = np.argsort(places, kind="stable")
            here, firsts = np.unique(places[order], return_index=True)
            sums = [np.add.reduceat((x[at] * times.astype(np.int64))[order], firsts) for x in (all_best, all_counts)]
            rows.append({"batch": run["batch"], "places": squeeze(here), "best": squeeze(sums[0]), "total": squeeze(sums[1])})
    return pa.Table.from_pylist(rows, pa.schema([("batch", pa.int64()), ("places", pa.binary()), ("best", pa.binary()), ("total", pa.binary())]))


def add_up(documents: pa.Table, shares: pa.Table) -> pa.Table:
    """The documents of a batch with what their links count over all partitions."""
    sums = np.zeros((2, 1 << 16), np.int64)
    for share in shares.to_pylist():
        places = expand(share["places"], np.uint16)
        for row, name in zip(sums, ("best", "total")):
            row[places] += expand(share[name], np.int64)
    best, total = sums[:, documents["place"].to_numpy()]
    return documents.drop_columns(["batch", "place"]).append_column("n_best", [best]).append_column("count_sum", [total])


def align_documents(docs: DataFrame, ranks_path: str, model_path: str, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """One row per document: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``n_best`` and ``count_sum``.

    A text behind one space is cut by a byte-level vocabulary (``ranks_path``) and a SentencePiece
    model.  ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``; ``digest`` keeps its
    SHA-256 in hexadecimal instead, which spares the space of writing all ids.  A pair's count is the
    number of documents that link it; ``count_sum`` adds up the counts of a document's links, and
    ``n_best`` of them have the highest count of their first id.

    Null and empty texts, and texts that the tokens of either side spell otherwise, get zeros and ''
    and count for no pair.  Repeated rows count as documents of their own.
    """
    send_few_texts(docs.sparkSession, 1_000)
    side = len(PieceTokenizer(model_path).surfaces)
    sizes = ("n_a", "n_b", "n_groups", "n_links")
    run_columns = ("pairs", "counts", "places", "times")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_state((ranks_path, model_path), lambda: Aligner(ranks_path, model_path))
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            rows, links, written = [], [], []
            for content in batch["_text"].to_pylist():
                parts = aligner.align(content)
                groups = b";".join([x[0] for x in parts])
                links.append(np.frombuffer(b"".join([x[1] for x in parts]), np.int64))
                rows.append((*(sum([x[k] for x in parts]) for k in (2, 3, 4)), len(links[-1])))
                written.append(sha256(groups).hexdigest() if digest and parts else groups.decode())
            n, table = len(rows), np.array(rows, np.int64).reshape(-1, 4)
            runs = list(count_pairs(links, aligner.side_rows * side)) if n else []
            documents = [pa.array([task + number] * n, pa.int64()), pa.array(range(n), pa.int32()), batch["_key"], *map(pa.array, table.T), pa.array(written, pa.string()), pa.nulls(n, pa.int32()), *[pa.nulls(n, pa.binary())] * 4]
            names = ["batch", "place", "_key", *sizes, "groups", "part", *run_columns]
            yield pa.RecordBatch.from_arrays(documents, names)
            m = len(runs)
            kept = [pa.nulls(m, x.type) for x in documents[1:8]]
            yield pa.RecordBatch.from_arrays([pa.array([task + number] * m, pa.int64()), *kept, pa.array([k for k, _ in runs], pa.int32()), *(pa.array([run[x] for _, run in runs], pa.binary()) for x in run_columns)], names)

    key_type = docs.schema[key].dataType.simpleString()
    counted = f"_key {key_type}, {', '.join(f'{x} bigint' for x in sizes)}, groups string"
    aligned = store(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(align, f"batch bigint, place int, {counted}, part int, {', '.join(f'{x} binary' for x in run_columns)}"))
    documents = aligned.where("part is null").select("batch", "place", "_key", *sizes, "groups")
    runs = aligned.where("part is not null").select("batch", "part", *run_columns)
    batches = runs.select("batch").distinct().count()
    if not batches:
        return documents.select(F.col("_key").alias(key), *sizes, "groups", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    merged = merge_all(runs.select("part", "batch", "pairs", "counts"), batches, side)
    spread = -(-batches // FAN_IN)  # each merged run meets so many lots of a partition's runs
    lots = runs.withColumn("lot", F.pmod(F.xxhash64("batch"), F.lit(spread)).cast("int")).groupBy("part", "lot")
    copies = merged.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))).groupBy("part", "lot")
    shares = lots.cogroup(copies).applyInArrow(take_back, "batch bigint, places binary, best binary, total binary")
    result = documents.groupBy("batch").cogroup(shares.groupBy("batch")).applyInArrow(add_up, f"{counted}, n_best bigint, count_sum bigint")
    return result.withColumnRenamed("_key", key)
