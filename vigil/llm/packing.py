"""Packing tokenised documents into training sequences with as little padding as possible.

Best-fit packing looks at lengths only, so it is planned over the histogram of lengths, which has
at most one row per length whatever the number of documents.  The plan says which sequences hold
how many pieces of each length; a piece takes the slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from vigil.llm.common import as_bytes, free_worker, send_few_texts, store, worker_state
from vigil.llm.word_tokens import WordTokenizer

SEPARATOR = (0).to_bytes(4, "little")
#: Pieces of one length that one task numbers on average.
BLOCK_ROWS = 20_000


def cut_documents(docs: DataFrame, tokenizer_path: str, most: int = 2048, key: str = "doc_id", text: str = "text", with_ids: bool = False, keep: Sequence[str] = (), compress: bool = False) -> DataFrame:
    """One row per piece: ``key``, ``keep``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    A document's ids end with the separator 0.  Only documents of more than ``most`` ids are cut,
    into pieces of ``most``; the last may be shorter.  A null text counts as empty: one separator.
    With ``compress``, ``ids`` are stored and shuffled compressed; ``expand_ids`` restores them.
    """

    send_few_texts(docs.sparkSession)
    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        tokenizer = worker_state(tokenizer_path, lambda: WordTokenizer(tokenizer_path))
        codec = pa.Codec("zstd")
        rows, ends = [], [0]
        for encoded in tokenizer.encode(as_bytes(texts)):
            ids = encoded.tobytes() + SEPARATOR
            for piece, at in enumerate(range(0, len(ids), 4 * most)):
                part = ids[at : at + 4 * most]
                rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part), (codec.compress(part, asbytes=True) if compress else part) if with_ids else None))
            ends.append(len(rows))
        kinds = (("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary()))
        fields = [pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(kinds)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, [name for name, _ in kinds]))

    # Exploded where it is computed: of a column, Spark also filters out empty lists, and cuts all texts again for that.
    pieces = docs.select(key, *keep, F.explode(cut(text)).alias("_p")).select(key, *keep, "_p.*")
    return pieces if with_ids else pieces.drop("ids")


@F.arrow_udf(BinaryType())
def expand_ids(ids: pa.Array, lengths: pa.Array) -> pa.Array:
    """The ids of pieces that were cut with ``compress``, from their columns ``ids`` and ``length``."""
    free_worker()
    codec = pa.Codec("zstd")
    return pa.array([codec.decompress(x, 4 * n, asbytes=True) for x, n in zip(ids.to_pylist(), lengths.to_pylist())], pa.binary())


def plan_slots(counts: Mapping[int, int], most: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Yields runs of slots: length, rank of its first piece, first sequence, pieces per sequence,
    offset of the first of them, and number of pieces.  Sequences with equal room are kept as one
    range of numbers, so the work depends on the number of distinct lengths only.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free ids: ranges of sequences (first, number)
    sizes: list[int] = []  # the keys of room, in order
    opened = 0

    def put(free: int, first: int, number: int) -> None:
        if free and number:
            if free not in room:
                room[free] = []
                insort(sizes, free)
            room[free].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, number = room[free].pop()
                if not room[free]:
                    del room[free], sizes[at]
            else:
                free, first, number = most, opened, -(-left // (most // length))
                opened += number
            each = free // length
            full = min(number, left // each)
            if full:
                yield length, rank, first, each, most - free, full * each
                put(free - each * length, first, full)
                left, rank = left - full * each, rank + full * each
            if full < number:
                if left:  # the last sequence takes what is left
                    yield length, rank, first + full, left, most - free, left
                    put(free - left * length, first + full, 1)
                    full, left = full + 1, 0
                put(free, first + full, number - full)


def in_stretches(docs: DataFrame, stretches: int) -> DataFrame:
    """Add ``stretch``, from 0: which of so many equal parts of a stored table's row order a row stands in.

    ``docs`` is read straight from the Parquet files that a sorted table was written to.  Rows that
    come from elsewhere have no such order and are all in stretch 0.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return docs.withColumn("stretch", F.lit(0))
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    rows = docs.select("*", part.alias("_part"), F.col("_metadata.row_index").alias("_row"))
    parts = rows.groupBy("_part").agg(F.count("*").alias("_rows"))  # a row per file
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    parts = parts.select(F.col("_part").alias("_of"), before.alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    stretch = F.floor((F.col("_before") + F.col("_row")) * stretches / F.col("_all")).cast("int")
    return rows.join(F.broadcast(parts), F.col("_part") == F.col("_of")).select(*[c for c in docs.columns if c != "stretch"], stretch.alias("stretch"))


def pack(pieces: DataFrame, most: int = 2048, key: str = "doc_id", stretch: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; a sequence's pieces stand gapless from 0.

    ``pieces`` has a ``length`` from 1 to ``most`` in each row and is read twice, so store it first.
    An empty table gives an empty one.  Rows equal in key, piece and checksum may swap slots.

    With the name of a column ``stretch`` of a few numbers from 0, each stretch is packed by itself and
    sequences are numbered stretch after stretch, which keeps a training order up to that grain.
    """
    rows = pieces.count()
    order = F.xxhash64(key, "piece", "ids_crc32")
    # Pieces of one kind are equal in stretch and length.
    kind = F.col("length") if stretch is None else F.col(stretch) * (most + 1) + F.col("length")
    blocked = pieces.withColumn("_kind", kind.cast("long")).withColumn("_block", F.pmod(order, F.lit(max(1, rows // BLOCK_ROWS))))
    per_block = store(blocked.groupBy("_kind", "_block").agg(F.count("*").alias("_rows")))
    counts: dict[int, dict[int, int]] = {}
    for r in per_block.groupBy("_kind").agg(F.sum("_rows").alias("n")).collect():  # at most `most` rows a stretch
        counts.setdefault(r["_kind"] // (most + 1), {})[r["_kind"] % (most + 1)] = r["n"]
    runs, opened = [], 0
    for part, lengths in sorted(counts.items()):
        planned = list(plan_slots(lengths, most))
        runs += [(part * (most + 1) + length, rank, opened + first, *rest) for length, rank, first, *rest in planned]
        opened += max(first + -(-n // each) for _, _, first, each, _, n in planned)
    table = np.array(sorted(runs), np.int64).reshape(-1, 6)
    shared = pieces.sparkSession.sparkContext.broadcast(table)  # a few runs per length

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def slot(kinds: pa.Array, ranks: pa.Array) -> pa.Array:
        free_worker()
        t = shared.value
        kind, rank = kinds.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        found = np.empty(len(kind), np.int64)
        for one in np.unique(kind):
            low, high = np.searchsorted(t[:, 0], [one, one + 1])
            here = kind == one
            found[here] = low + np.searchsorted(t[low:high, 1], rank[here], "right") - 1
        _, start, first, each, offset, _ = t[found].T if len(t) else np.zeros((6, 0), np.int64)
        turn, place = np.divmod(rank - start, each)
        return pa.StructArray.from_arrays([pa.array(first + turn), pa.array(offset + place * (kind % (most + 1)))], ["sequence_id", "offset"])

    before = per_block.withColumn("_before", F.sum("_rows").over(Window.partitionBy("_kind").orderBy("_block")) - F.col("_rows")).drop("_rows")
    within = Window.partitionBy("_kind", "_block").orderBy(order, key, "piece", "ids_crc32")
    ranked = blocked.withColumn("_rank", F.row_number().over(within) - 1).join(store(before), ["_kind", "_block"])
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return ranked.select(*kept, slot("_kind", (F.col("_rank") + F.col("_before")).cast("long")).alias("_slot")).select(*kept, "_slot.*")
