"""Mixing sources to target weights that change while training goes on.

A source's schedule gives its weight in each phase of training.  Its integral over all phases is
the source's share of the mix, and its running integral is the demand for its tokens so far.  A
document is due when that demand reaches the words that stand before it in its source, so
inverting the demand gives its position in training, and sorting by position gives the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.common import store

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source that one task adds up, on average.
BLOCK_ROWS = 20_000


def source_targets(sources: DataFrame, total_share: float, most: float) -> DataFrame:
    """Add ``target``: shares by ``weight`` of ``total_share`` times all sizes, none above ``most`` times its source.

    What a full source cannot take is shared among the others by weight, until none is above.
    That ends with every source at ``least(most * size, weight * level)`` for one common level.
    In order of ``most * size / weight`` the full sources come first, which gives the level
    without repeated sharing.  ``sources`` has a row a source.
    """
    by_limit = Window.orderBy(F.col("_limit") / F.col("weight"), "_rank")
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(0, Window.unboundedFollowing)
    rest = F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    level = rest / F.sum("weight").over(from_here)
    return (
        sources.withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("_limit", F.col("_level") * F.col("weight")), F.col("_limit")))
        .drop("_limit", "_level")
    )


def position_at(words: Column, target: Column, phases: Sequence[float], weights: Column) -> Column:
    """When, from 0 to 1, the demand of a source with these phase ``weights`` reaches ``words`` of its ``target``."""
    lengths = [b - a for a, b in zip([0.0, *phases], phases)]
    area = [weights[k] * F.lit(length) for k, length in enumerate(lengths)]
    whole = sum(area[1:], area[0])
    due = F.when(target > 0, words / target * whole).otherwise(F.lit(0.0))
    position, done, start = F.lit(1.0), whole, 1.0
    for k in reversed(range(len(lengths))):
        start -= lengths[k]
        done = sum(area[1:k], area[0]) if k else F.lit(0.0)
        inside = F.lit(start) + F.when(weights[k] > 0, (due - done) / weights[k]).otherwise(F.lit(0.0))
        position = F.when(due < done + area[k], inside).otherwise(position)
    return position


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most: float = 2.0,
    phases: Sequence[float] = (0.5, 0.9, 1.0),
    tilts: Sequence[Sequence[float]] = ((1.2, 0.9, 0.4), (0.8, 1.1, 1.6)),
    whole: bool = False,
    keep: Sequence[str] = ("doc_id",),
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Decide how many words the mix takes of each document, and when.

    Sources in code-point order, null last, get ``weights`` in turn and ``tilts`` in turn; a tilt
    multiplies the weight in each phase, and phases end at ``phases``.  Within a source, documents
    stand in the order of a hash of their id and are read again from the start once all are taken.
    The copy at which the target is reached is cut there, or with ``whole`` taken if at least half
    of it fits.

    Returns ``keep``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``position``
    of the first copy (null if none), sorted by position.  ``copies`` has a position per copy.  Null
    and empty texts have size 0 and take part with no words; an empty table gives an empty one.
    """
    sized = store(
        docs.select(
            *[F.col(c).alias(f"_keep_{k}") for k, c in enumerate(keep)],
            F.col(source).alias("_source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("_order", F.xxhash64(*[f"_keep_{k}" for k in range(len(keep))], F.lit(29)))
    )
    blocks = max(1, sized.count() // BLOCK_ROWS)
    sized = sized.withColumn("_block", F.pmod("_order", F.lit(blocks)))
    per_block = store(sized.groupBy("_source", "_block").agg(F.sum("size").alias("_block_size")))

    rank = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    in_turn = lambda values: F.element_at(F.lit(list(values)), (F.col("_rank") % len(values) + 1).cast("int"))
    sources = (
        per_block.groupBy("_source")
        .agg(F.sum("_block_size").alias("source_size"))
        .withColumn("_rank", rank)
        .withColumn("weight", in_turn([float(x) for x in weights]))
        .withColumn("_tilt", in_turn([[float(x) for x in t] for t in tilts]))
    )
    offsets = F.sum("_block_size").over(Window.partitionBy("_source").orderBy("_block")) - F.col("_block_size")
    plan = store(
        per_block.withColumn("_block_at", offsets)
        .join(source_targets(sources, total_share, most).withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")))
        .select(F.col("_of"), F.col("_block").alias("_of_block"), "_block_at", "source_size", "target", "_tilt")
    )
    within = Window.partitionBy("_source", "_block").orderBy("_order", *[f"_keep_{k}" for k in range(len(keep))], "size")
    placed = (
        sized.withColumn("_at", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(plan, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_of_block")))
        .withColumn("_at", F.col("_at") + F.col("_block_at"))
    )
    starts = [F.col("_at") + F.col("source_size") * k for k in range(int(-(-most // 1)))]
    left = [F.col("target") - at for at in starts]
    if whole:
        taken = [F.when(rest * 2 >= F.col("size"), F.col("size")).otherwise(0) for rest in left]
    else:
        taken = [F.greatest(F.lit(0), F.least(F.col("size"), F.round(rest).cast("long"))) for rest in left]
    positions = [F.when(got > 0, position_at(at, F.col("target"), phases, F.col("_tilt"))) for at, got in zip(starts, taken)]
    return (
        placed.withColumn("taken", sum(taken[1:], taken[0]).cast("long"))
        .withColumn("copies", F.array_compact(F.array(*positions)))
        .withColumn("position", F.get("copies", F.lit(0)))
        .select(
            *[F.col(f"_keep_{k}").alias(c) for k, c in enumerate(keep)],
            F.col("_source").alias(source), "size", "source_size", "target", "taken", "position", "copies",
        )
        .orderBy(F.col("position").asc_nulls_last(), *keep)
    )


def training_order(docs: DataFrame, key: str = "doc_id", text: str = "text", **mix) -> DataFrame:
    """The mix itself: whole documents, one row per copy taken, sorted by their position in training.

    Takes the parameters of ``mix_sources``.  Rows that repeat both key and text count once each
    towards the targets and are taken alike.
    """
    marked = docs.withColumn("_text_id", F.xxhash64(text))
    mixed = mix_sources(marked, whole=True, keep=(key, "_text_id"), text=text, **mix)
    plan = mixed.where("size(copies) > 0").select(F.col(key).alias("_of"), F.col("_text_id").alias("_of_text"), "copies").dropDuplicates(["_of", "_of_text"])
    taken = marked.join(plan, F.col(key).eqNullSafe(F.col("_of")) & F.col("_text_id").eqNullSafe(F.col("_of_text")))
    return taken.withColumn("_position", F.explode("copies")).orderBy("_position", key, "_text_id").select(*docs.columns)
