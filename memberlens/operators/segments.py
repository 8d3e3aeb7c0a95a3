"""Divide members into segments of similar behaviour.

Every feature is replaced by its rank among all members, so neither units nor a few
very large balances matter; k-means (Spark MLlib) then divides the ranks.  Ranks come
from counts of distinct values, so a value that most members share is one row.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.config import FEATURE_COLUMNS
from memberlens.session import materialize

SEGMENTS = 6
# k-means may settle on a poor division, so it starts this many times and the best one counts.
STARTS = 12


def feature_ranks(features: DataFrame) -> DataFrame:
    """``MemberID`` and ``ranks``: per feature the share of members below the member's value, plus half of those equal to it.

    ``features`` has one row per member and no nulls except in features that are null
    throughout, which are left out.
    """
    values = [F.struct(F.lit(n).alias("feature"), F.col(name).cast("double").alias("value")) for n, name in enumerate(FEATURE_COLUMNS)]
    stacked = features.select("MemberID", F.inline(F.array(*values))).where("value is not null")
    counts = stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("equal"))
    # Distinct values lie in order over the partitions: those below are all of earlier partitions and the earlier ones here.
    ordered = materialize(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("feature", "part").agg(F.sum("equal").alias("held"))
    earlier = F.sum("held").over(Window.partitionBy("feature").orderBy("part")) - F.col("held")
    everyone = F.sum("held").over(Window.partitionBy("feature"))
    parts = parts.select("feature", "part", earlier.alias("earlier"), everyone.alias("everyone"))
    here = F.sum("equal").over(Window.partitionBy("feature", "part").orderBy("value")) - F.col("equal") / 2
    ranks = ordered.withColumn("here", here).join(parts, ["feature", "part"])
    ranks = ranks.select("feature", "value", ((F.col("earlier") + F.col("here")) / F.col("everyone")).alias("rank"))
    ranked = stacked.join(ranks, ["feature", "value"]).groupBy("MemberID")
    return ranked.agg(F.array_sort(F.collect_list(F.struct("feature", "rank")))["rank"].alias("ranks"))


def member_segments(features: DataFrame, k: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """``MemberID`` and ``segment``, from 1 for the largest; repeated members count once.

    With fewer than ``k`` distinct sets of ranks, each is a segment.
    """
    ranked = materialize(feature_ranks(features.dropDuplicates(["MemberID"])).withColumn("point", array_to_vector("ranks")))
    if ranked.isEmpty():
        return ranked.select("MemberID", F.lit(1).alias("segment"))
    models = [KMeans(k=k, seed=seed, featuresCol="point", predictionCol="cluster", maxIter=200, tol=1e-6).fit(ranked) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    divided = materialize(best.transform(ranked).select("MemberID", "cluster"))
    # At most k rows.
    sizes = divided.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    numbers = sizes.select("cluster", F.row_number().over(Window.orderBy(F.desc("size"), "cluster")).alias("segment"))
    return divided.join(F.broadcast(numbers), "cluster").select("MemberID", "segment")


def segment_profile(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment its number of members and the mean of each feature (for a flag, the share of members that have it)."""
    joined = features.dropDuplicates(["MemberID"]).join(segments, "MemberID")
    means = [F.avg(F.col(name).cast("double")).alias(name) for name in FEATURE_COLUMNS]
    return joined.groupBy("segment").agg(F.count(F.lit(1)).alias("members"), *means)
