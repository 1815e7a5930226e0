"""Robust per-segment anomaly models: median and median absolute deviation.

Training reshapes the chosen features to long rows (segment, feature, value)
and computes two exact grouped medians (distributed, so a large segment is not
gathered into one task): the median per (segment, feature), then the median
absolute deviation around it.  The model is a small table that is
appended to a registry with a version.  Scoring joins each row to its
segment's model (falling back to a global model for unseen segments) and
takes the largest robust z-score over the features.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.quantiles import exact_percentiles, null_safe_join

MAD_TO_SIGMA = 1.4826
#: A model of so many segments still goes to every task as a whole.
SMALL_MODEL = 100_000
MODEL_SCHEMA = "model_name string, segment string, feature string, version int, center double, scale double, n bigint"


def _long(df: DataFrame, features: Sequence[str], segment: str | None) -> DataFrame:
    seg = F.col(segment).cast("string") if segment else F.lit(None).cast("string")
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    return df.select(seg.alias("segment"), F.inline(items)).where(F.col("x").isNotNull() & ~F.isnan("x"))


def _join_segments(df: DataFrame, segments: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Join rows with a table of one row per segment, leaving them where they are if there are few segments.

    Dealing rows out by segment would send all rows of a frequent one to a single task.
    """
    few = segments.limit(SMALL_MODEL + 1).count() <= SMALL_MODEL
    return df.join(F.broadcast(segments) if few else segments, condition, how)


def fit_robust(
    df: DataFrame,
    features: Sequence[str],
    segment: str | None = None,
    include_global: bool = True,
    stddev_fallback: bool = True,
    model_name: str = "anomaly_model",
    version: int = 1,
) -> DataFrame:
    """One model row per kept (segment, feature); the global segment is NULL.

    ``center`` is the median (linear interpolation); ``scale`` is 1.4826 × the
    median absolute deviation, else the sample standard deviation when that is
    0 (if ``stddev_fallback``); a feature whose scale is 0 or NULL is skipped.
    """
    long = _long(df, features, segment)
    if segment and include_global:
        # Rows without a segment count for the global model alone.
        long = long.where("segment IS NOT NULL").unionByName(long.withColumn("segment", F.lit(None).cast("string")))
    keys = ["segment", "feature"]
    stats = long.groupBy(*keys).agg(F.stddev_samp("x").alias("sd"), F.count(F.lit(1)).alias("n"))
    medians = exact_percentiles(long, keys, "x", [0.5], prefix="center").select(*keys, F.col("center0").alias("center")).checkpoint()
    centers = null_safe_join(stats, medians, keys)
    c = medians.select(F.col("segment").alias("c_segment"), F.col("feature").alias("c_feature"), "center")
    dev = _join_segments(
        long, c, F.col("segment").eqNullSafe(F.col("c_segment")) & (F.col("feature") == F.col("c_feature"))
    ).select("segment", "feature", F.abs(F.col("x") - F.col("center")).alias("d"))
    mads = exact_percentiles(dev, keys, "d", [0.5], prefix="mad").select(*keys, F.col("mad0").alias("mad"))
    model = null_safe_join(centers, mads, keys).select("segment", "feature", "center", "sd", "n", "mad")
    scale = F.when(F.col("mad") > 0, F.col("mad") * MAD_TO_SIGMA)
    if stddev_fallback:
        scale = scale.otherwise(F.col("sd"))
    return model.select(
        F.lit(model_name).alias("model_name"),
        "segment",
        "feature",
        F.lit(version).cast("int").alias("version"),
        F.col("center").cast("double").alias("center"),
        scale.cast("double").alias("scale"),
        F.col("n").cast("bigint").alias("n"),
    ).where(F.col("scale").isNotNull() & (F.col("scale") > 0)).checkpoint()


def score_robust(
    df: DataFrame,
    model: DataFrame,
    features: Sequence[str],
    segment: str | None = None,
    use_global: bool = True,
) -> DataFrame:
    """Add ``anomaly_score`` (z/(z+3); 1.0 for NaN; NULL without a usable feature)
    and ``top_feature`` (first feature in order on ties).

    A row uses its segment's model when the segment has one, else the global
    (NULL-segment) model.
    """
    wide = model.groupBy("segment").agg(
        *[
            F.first(F.when(F.col("feature") == f, F.struct("center", "scale")), ignorenulls=True).alias(f"__m{i}")
            for i, f in enumerate(features)
        ]
    )
    seg_models = wide.where(F.col("segment").isNotNull())
    scored = df
    if segment:
        renamed = seg_models.select(F.col("segment").alias("__seg"), *[F.col(f"__m{i}").alias(f"__s{i}") for i in range(len(features))])
        scored = _join_segments(scored, renamed, F.col(segment).cast("string") == F.col("__seg"), "left")
        has_seg = F.col("__seg").isNotNull()
    else:
        has_seg = F.lit(False)
    if use_global:
        glob = wide.where(F.col("segment").isNull()).select(*[F.col(f"__m{i}").alias(f"__g{i}") for i in range(len(features))])
        # The global model is a single row, so broadcasting it is always safe.
        scored = scored.crossJoin(F.broadcast(glob)) if glob is not None else scored
    zs: list[Column] = []
    for i, f in enumerate(features):
        seg_m = F.col(f"__s{i}") if segment else F.lit(None)
        if use_global:
            m = F.when(has_seg, seg_m).otherwise(F.col(f"__g{i}"))
        else:
            m = seg_m
        x = F.col(f).cast("double")
        z = F.when(m.isNotNull() & x.isNotNull(), F.when(F.isnan(x), F.lit(float("inf"))).otherwise(F.abs(x - m["center"]) / m["scale"]))
        zs.append(z)
    z_max = F.greatest(*zs) if len(zs) > 1 else zs[0]
    score = F.when(z_max.isNull(), F.lit(None).cast("double")).when(
        z_max == float("inf"), F.lit(1.0)
    ).otherwise(z_max / (z_max + 3.0))
    top = F.lit(None).cast("string")
    for i in reversed(range(len(features))):
        top = F.when(zs[i].isNotNull() & (zs[i] == z_max), F.lit(features[i])).otherwise(top)
    helper = [c for c in scored.columns if c.startswith("__")]
    return scored.withColumn("anomaly_score", score).withColumn("top_feature", top).drop(*helper)
