"""Connected components of a graph given as a table of links.

Links are rewritten in rounds until every vertex points at the smallest vertex
of its component: first each vertex hands its larger neighbours to its smallest
one, then its smaller neighbours. The number of links never grows, no vertex's
neighbours are gathered in one place, and the number of rounds follows the
logarithm of the longest path, not its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import kept


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u")).toDF("u", "v")
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low).distinct()


def components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of the two-column table ``links``.

    ``component`` is the smallest vertex that can be reached. Rows with a null
    or with twice the same vertex link nothing; vertices that only occur in
    such rows, and an empty table, give no rows.
    """
    a, b = (F.col(c) for c in links.columns)
    links = kept(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    mark = F.struct(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    state = links.agg(mark).first()[0]
    while state[0]:
        links = kept(_small_star(_large_star(links)))
        before, state = state, links.agg(mark).first()[0]
        if state == before:
            break
    return links.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
