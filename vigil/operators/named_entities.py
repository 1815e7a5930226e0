"""Names of people and places found in texts by a table of known names.

Texts and names are cut into lower-cased words.  An index tells for every word that begins a name how
many words such names have; only there are longer sequences of a text formed and looked up.  Both
lookups are joins on equal keys, which Spark broadcasts or shuffles by the measured size of the
index.  Names can have any length.  A caller may add an Arrow-batched recogniser for what a list
cannot express.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Letters, marks, digits and underscores; single hyphens, apostrophes and dots join them, but not a possessive 's.
WORD = r"[\p{L}\p{M}\p{N}_]+(?:[-.'’](?!s(?![\p{L}\p{M}\p{N}_]))[\p{L}\p{M}\p{N}_]+)*"


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0), F.array().cast("array<string>"))


def find_names(df: DataFrame, text_column: str, key_columns: list[str], names: DataFrame) -> DataFrame:
    """One row per place in a text where a known name stands.

    ``names`` has ``name`` and ``entity_type``; letter case, line ends and punctuation between words
    make no difference.  ``key_columns`` must identify a text.  Returns them with ``position`` (of
    the name's first word, from 0), ``name`` (its words), ``n_words`` and ``entity_types`` (sorted; a
    name listed as person and as place has both).  A name that lies wholly inside a longer one found
    there isn't returned; names that merely share words are.
    """
    known = (
        names.select(words(F.col("name")).alias("name"), "entity_type").where(F.size("name") > 0)
        .groupBy("name").agg(F.array_sort(F.collect_set("entity_type")).alias("entity_types"))
    )
    first_words = known.groupBy(F.col("name")[0].alias("word")).agg(F.collect_set(F.size("name")).alias("lengths"))
    longest = known.agg(F.max(F.size("name"))).first()[0] or 1
    texts = df.select(*key_columns, words(F.col(text_column)).alias("words"))
    # Each word carries those after it that the longest name could need.
    ahead = F.transform("words", lambda _, at: F.slice("words", at + 1, longest))
    starts = texts.select(*key_columns, F.posexplode(ahead).alias("position", "ahead")).withColumn("word", F.col("ahead")[0])
    sequences = (
        starts.join(first_words, "word")
        .select(*key_columns, "position", "ahead", F.explode("lengths").alias("n_words"))
        .where(F.size("ahead") >= F.col("n_words"))
        .select(*key_columns, "position", "n_words", F.slice("ahead", 1, F.col("n_words")).alias("name"))
    )
    found = sequences.join(known, "name").withColumn("end", F.col("position") + F.col("n_words"))
    earlier = Window.partitionBy(*key_columns).orderBy("position", F.desc("n_words")).rowsBetween(Window.unboundedPreceding, -1)
    outside = found.withColumn("covered", F.max("end").over(earlier)).where("covered IS NULL OR end > covered")
    return outside.select(*key_columns, "position", F.array_join("name", " ").alias("name"), "n_words", "entity_types")


def find_named_entities(
    df: DataFrame,
    text_column: str,
    key_columns: list[str],
    names: DataFrame,
    recogniser: Callable[[pd.Series], pd.Series] | None = None,
) -> DataFrame:
    """One row per (key, entity_type) found, with the number of occurrences.

    ``names`` is as in :func:`find_names`.  ``recogniser`` maps a batch of texts to lists of entity
    types and runs in an iterator of Arrow batches.
    """
    types = find_names(df, text_column, key_columns, names).select(*key_columns, F.explode("entity_types").alias("entity_type"))
    if recogniser is not None:

        @F.pandas_udf(T.ArrayType(T.StringType()))
        def recognise(texts: pd.Series) -> pd.Series:
            return recogniser(texts.fillna(""))

        types = types.unionByName(df.select(*key_columns, F.explode(recognise(F.col(text_column))).alias("entity_type")))
    return types.groupBy(*key_columns, "entity_type").agg(F.count(F.lit(1)).alias("occurrences"))
