"""Scores that rank rows against the whole table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.scan import prefix


def with_rank_scores(df: DataFrame, scores: Mapping[str, Column], levels: int = 5) -> DataFrame:
    """``df`` with a score from 1 to ``levels`` for each expression, under its name.

    A score is 1 + floor(levels * b / N), where b of the N rows have a strictly lower value, so
    equal values score alike. Only the few values at which the scores rise are needed: they come
    from a running sum over the counts of distinct values, and no row is ranked on its own.
    Expressions are numeric and not NULL.
    """
    each = F.array(*[F.struct(F.lit(name).alias("score"), c.cast("double").alias("value")) for name, c in scores.items()])
    counts = df.select(F.inline(each)).groupBy("score", "value").agg(F.count(F.lit(1)).alias("n"))
    n = df.count()
    below = prefix(counts, "value", {"below": (F.col("n"), "sum")}, by=["score"])
    rises = below.groupBy("score").agg(F.array(*[
        F.min(F.when(F.col("below") * levels >= n * step, F.col("value"))) for step in range(1, levels)]).alias("at")).collect()
    at = {r["score"]: [v for v in r["at"] if v is not None] for r in rises}
    return df.withColumns({name: sum([(c.cast("double") >= v).cast("int") for v in at.get(name, [])], F.lit(1))
                           for name, c in scores.items()})
