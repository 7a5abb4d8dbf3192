"""Evaluation metrics computed as aggregations.

Each metric is a group-by plus a distributed scan, so its cost grows with the
number of distinct scores and never routes a whole table through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.scan import prefix


def exact_auc_by_group(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Exact area under ROC of ``score`` against a 0/1 ``label`` per group.

    AUC = P(score of a positive > score of a negative), ties counting one
    half; NULL when a class is absent. Scores are first reduced to distinct
    values with their positive and negative counts, then the negatives below
    each value come from a bucketed prefix sum.
    """
    per_value = df.groupBy(group, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    per_value = per_value.persist(StorageLevel.MEMORY_AND_DISK)
    scanned = prefix(per_value, score, {"_neg_below": (F.col("_neg"), "sum")}, by=[group])
    contrib = F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * F.lit(0.5))
    out = scanned.groupBy(group).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(contrib).alias("_u")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return out.select(group, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def distribution_distances(known: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far each column's values in ``new`` are from those in ``known``.

    One row per column: ``feature``, ``n_known`` and ``n_new`` values, ``mean_known``, ``mean_new``
    and ``distance``, the largest difference between the shares of both sides' values that are
    at most v, over all v (the Kolmogorov-Smirnov statistic). NULL and NaN are no values; without
    values on a side its mean and the distance are NULL. Values are first reduced to their counts
    on both sides, which one running sum then merges.
    """
    def values(df: DataFrame, is_new: int) -> DataFrame:
        each = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
        return df.select(F.inline(each)).where(F.col("value").isNotNull() & ~F.isnan("value")).withColumn("new", F.lit(is_new))

    counts = values(known, 0).union(values(new, 1)).groupBy("feature", "value").agg(
        F.count_if(F.col("new") == 0).alias("known"), F.count_if(F.col("new") == 1).alias("new"))
    total = counts.groupBy("feature").agg(
        F.sum("known").alias("n_known"), F.sum("new").alias("n_new"),
        *[F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"mean_{side}") for side in ("known", "new")])
    upto = prefix(counts, "value", {f"{side}_below": (F.col(side), "sum") for side in ("known", "new")}, by=["feature"])
    shares = [F.try_divide(F.col(f"{side}_below") + F.col(side), F.col(f"n_{side}")) for side in ("known", "new")]
    gap = upto.join(F.broadcast(total), "feature").groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    names = known.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(total, "feature", "left").join(gap, "feature", "left").select(
        "feature", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_known", "n_new")],
        "mean_known", "mean_new", "distance")


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """Root mean squared error as a one-row frame with the row count."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
