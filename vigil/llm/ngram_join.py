"""Similarity join of documents on word n-grams by T-occurrence search.

Two documents with a high Jaccard similarity share at least T shingles.  The search keeps an
inverted list of documents per shingle.  For each document it merges the short lists, counting how
often a candidate comes up, and looks the survivors up in the few long lists by binary search.

To spread the search, documents that share a band of ``ROWS`` minimum hashes are put into one group.
There are so many bands that a pair just similar enough falls into no common one with a probability
under ``MISSED``.  Groups too large for one task are searched part against part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import as_bytes, free_worker, send_few_texts, store, window_hashes, word_hashes
from vigil.llm.components import components

ROWS, MISSED = 3, 1e-12
#: Shingles that one task searches at once, about 30 MB with their index.
PART_SHINGLES = 500_000
#: Times a long list's binary search costs as much as reading one entry of a short one.
PROBE_COST = 0.1

_MIX = np.random.default_rng(21).integers(1, 1 << 63, ROWS, np.uint64) | np.uint64(1)


def shingles(text: bytes | None, size: int = 4) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``size`` words, A-Z in lower case; of all its words if it has fewer."""
    words = (text or b"").lower().split()
    return np.unique(window_hashes(word_hashes(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def set_id(found: np.ndarray) -> int:
    """A hash of a set of shingles."""
    mixed = (found ^ (found >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64).view(np.int64)) if len(found) else 0


def band_factors(percent: int) -> np.ndarray:
    """A multiplier for each minimum hash of all the bands that pairs of this similarity need."""
    shared = (min(percent, 99) / 100) ** ROWS  # how likely such a pair agrees in one band
    bands = math.ceil(math.log(MISSED) / math.log1p(-shared))
    return np.random.default_rng(20).integers(1, 1 << 63, bands * ROWS, np.uint64) | np.uint64(1)


def band_keys(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One hash per band of the set's minimum hashes."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(found), 4096):
        products = found[start : start + 4096, None] * factors
        least = np.minimum(least, (products ^ (products >> np.uint64(32))).min(axis=0))
    keys = (least.reshape(-1, ROWS) * _MIX).sum(axis=1, dtype=np.uint64) + np.arange(len(factors) // ROWS, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)


def similar_sets(sets: list[np.ndarray], percent: int, other: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Links between sets whose intersection is ``percent`` of their union or more.

    Every pair of linked sets ends up connected; a link between two sets that are connected already
    may be left out.  With ``other`` (true for the sets of a second part), only links across count.
    """
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sizes = np.array([len(sets[k]) for k in order], np.int64)
    flat = np.concatenate([sets[k] for k in order]) if order else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(order)), sizes)
    by_shingle = np.argsort(flat, kind="stable")  # within a list, documents stand in order of size
    lists = owner[by_shingle]
    distinct, begins = np.unique(flat[by_shingle], return_index=True)
    ends = np.append(begins[1:], len(flat))
    group = np.arange(len(order))  # of sets that are connected so far
    side = None if other is None else other[order]
    for at, k in enumerate(order):
        if at == 0 or not sizes[at]:
            continue
        first = int(np.searchsorted(sizes[:at], -(-percent * sizes[at] // 100)))
        where = np.searchsorted(distinct, sets[k])
        lengths = ends[where] - begins[where]
        where = where[lengths > 1]  # the others hold this document alone
        least = -(-percent * int(sizes[at]) // 100)
        if first == at or len(where) < least:
            continue
        where = where[np.argsort(ends[where] - begins[where], kind="stable")]
        longest = int(ends[where[-1]] - begins[where[-1]])
        n_long = min(int(least / (PROBE_COST * np.log2(longest) + 1)), least - 1)
        short, long = where[: len(where) - n_long], where[len(where) - n_long :]
        counts = np.bincount(np.concatenate([lists[begins[w] : ends[w]] for w in short]), minlength=at)[:at]
        wanted = group[:at] != group[at]
        wanted[:first] = False
        if side is not None:
            wanted &= side[:at] != side[at]
        found = np.flatnonzero(wanted & (counts >= least - n_long))
        shared = counts[found]
        for n, w in enumerate(long):
            if not len(found):
                break
            entries = lists[begins[w] : ends[w]]
            spot = np.searchsorted(entries, found)
            shared = shared + (entries[np.minimum(spot, len(entries) - 1)] == found)
            if n % 8 == 7:
                alive = shared >= least - (n_long - n - 1)
                found, shared = found[alive], shared[alive]
        for y in found[100 * shared >= percent * (sizes[found] + sizes[at] - shared)]:
            if group[y] != group[at]:
                group[group == group[at]] = group[y]
                yield k, order[y]


def join_similar(docs: DataFrame, percent: int = 85, size: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Two rows link when their shingles' intersection is ``percent`` of the union or more; a component
    holds all rows that links connect and is named after its smallest key.  Rows without a word link
    with nothing.  Rows with a null key count as links but name no component.
    """
    send_few_texts(docs.sparkSession)
    id_type = docs.schema[key].dataType.simpleString()
    factors = band_factors(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shingle counts and set ids; of each band's sets in a batch, only the first goes on to other batches."""
        free_worker()
        for batch in batches:
            counts, ids, pairs = [], [], []
            first_of: dict[int, int] = {}
            met: set[int] = set()
            for value in as_bytes(batch["_text"]):
                found = shingles(value, size)
                own = set_id(found)
                counts.append(len(found))
                ids.append(own)
                bands: list[tuple[int, int]] = []
                if len(found) and own not in met:
                    met.add(own)
                    firsts = set()
                    for band in band_keys(found, factors).view(np.int64).tolist():
                        first = first_of.setdefault(band, own)
                        if first == own:
                            bands.append((band, own))
                        else:
                            firsts.add(first)
                    for first in firsts:  # a key of the two sets' own links them directly
                        link = hash((first, own))
                        bands += [(link, first), (link, own)]
                pairs.append(bands)
            flat = [x for row in pairs for x in row]
            struct = pa.StructArray.from_arrays([pa.array([x[0] for x in flat], pa.int64()), pa.array([x[1] for x in flat], pa.int64())], ["band", "set"])
            bands = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32()), struct)
            yield pa.RecordBatch.from_pydict({"_id": batch["_id"], "n_shingles": pa.array(counts, pa.int64()), "_set": pa.array(ids, pa.int64()), "_bands": bands})

    named = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    described = store(named.mapInArrow(describe, f"_id:{id_type},n_shingles:bigint,_set:bigint,_bands:array<struct<band:bigint,set:bigint>>"))
    together = described.select(F.explode("_bands").alias("_b")).groupBy("_b.band").agg(F.min("_b.set").alias("a"), F.collect_set("_b.set").alias("sets")).where("size(sets) > 1")
    groups = store(components(together.select("a", F.explode("sets").alias("b"))))

    sizes = described.where("n_shingles > 0").groupBy("_set").agg(F.min("_id").alias("_first"), F.max("n_shingles").alias("_size"))
    members = store(groups.join(sizes, groups["node"] == sizes["_set"]).select("_set", "_first", "_size", "component"))
    loads = members.groupBy("component").agg(F.sum("_size").alias("_load"))
    buckets = max(1, int((members.agg(F.sum("_size")).first()[0] or 0) // PART_SHINGLES) * 2)
    parts = F.ceil(F.col("_load") / PART_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("_set"), F.col("_parts")).cast("int")
    # A small group shares a task with others; a large one is cut into parts, and each pair of parts is a task.
    tasks = F.when(F.col("_parts") == 1, F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(buckets)).alias("group"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("_parts") - 1), lambda k: F.struct(F.col("component").alias("group"), F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    )
    placed = members.join(store(loads), "component").withColumn("_parts", parts).select("_set", "_first", own.alias("_part"), tasks.alias("_tasks"))

    def reshingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(x, size) for x in as_bytes(batch["_text"])]
            right = [k for k, (x, own) in enumerate(zip(found, batch["_set"].to_pylist())) if set_id(x) == own]  # a key may repeat with other texts
            values = [found[k] for k in right]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), pa.array(np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64)))
            taken = batch.take(pa.array(right, pa.int64()))
            yield pa.RecordBatch.from_pydict({"_set": taken["_set"], "_part": taken["_part"], "_tasks": taken["_tasks"], "_shingles": lists})

    task_type = "struct<group:bigint,i:int,j:int>"
    texts = named.join(placed, F.col("_id") == F.col("_first")).select("_set", "_part", "_tasks", "_text")
    sets = texts.mapInArrow(reshingle, f"_set:bigint,_part:int,_tasks:array<{task_type}>,_shingles:array<bigint>")

    def search(table: pa.Table) -> pa.Table:
        ids, where = np.unique(table["_set"].to_numpy(), return_index=True)
        table = table.take(where)
        column = table["_shingles"].combine_chunks()
        values = [x.values.to_numpy().view(np.uint64) for x in column]
        across = table["i"][0].as_py() != table["j"][0].as_py()
        group = np.arange(len(ids))
        for a, b in similar_sets(values, percent, table["_part"].to_numpy() == table["i"][0].as_py() if across else None):
            low, high = sorted((group[a], group[b]))
            group[group == high] = low
        linked = np.flatnonzero(group != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    dealt = sets.select("_set", "_part", "_shingles", F.explode("_tasks").alias("_task")).select("_set", "_part", "_shingles", "_task.*")
    linked = store(components(dealt.groupBy("group", "i", "j").applyInArrow(search, "a:bigint,b:bigint")))

    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "_set"))
    rows = store(described.select("_id", "n_shingles", "_set").join(linked.withColumnRenamed("node", "_set"), "_set", "left").select("_id", "n_shingles", component.alias("_component")))
    least = store(rows.where("_component IS NOT NULL").groupBy("_component").agg(F.min("_id").alias("_least")))
    return rows.join(least, "_component", "left").select(F.col("_id").alias(key), "n_shingles", F.coalesce("_least", "_id").alias("component_id"))


def keep_first(docs: DataFrame, percent: int = 85, size: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose key names their component, each text of a key once; rows without a key stay."""
    named = join_similar(docs, percent, size, key=key, text=text).where(F.col(key) == F.col("component_id")).select(F.col(key).alias("_kept")).distinct()
    kept = docs.join(named, F.col(key) == F.col("_kept"), "left").where(F.col("_kept").isNotNull() | F.col(key).isNull()).drop("_kept")
    return kept.withColumn("_text_id", F.xxhash64(text)).dropDuplicates([key, "_text_id"]).select(*docs.columns)
