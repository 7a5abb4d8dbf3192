"""Mixing of sources to target weights by weighted fair queueing.

Every source has a weight, and all sources are served at once, each at a rate in
proportion to its target. A source's documents wait in a shuffled order, and a
document's virtual finish time is the number of the source's words up to its end,
divided by the target. The mix is all documents in order of finish time, cut where
it has reached its budget. Running totals are sums within buckets plus the sums of
earlier buckets, so neither a large source nor the whole order passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, shuffle_partitions
from cartwheel.operators.scan import dense_ids
from cartwheel.session import stored

# Weights of the sources in alphabetical order, repeating.
WEIGHTS = (5, 2, 1)
# Times that a document may be used.
REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
BUCKETS_PER_PARTITION = 4


def n_words(text: Column | str) -> Column:
    """Number of words parted by white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _with_total_before(rows: DataFrame, value: str, bucket: str, order: Sequence[str], name: str,
                       within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier ones, by ``bucket`` and then ``order``."""
    groups = [*within, bucket]
    inside = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*groups).agg(F.sum(value).alias("_sum"))
    offsets = totals.select(*groups, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    local = rows.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return local.join(offsets, groups).withColumn(name, F.col("_local") + F.col("_offset")).drop("_local", "_offset")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS,
                   budget: int | None = None) -> DataFrame:
    """``sizes`` (source_key, source_size) with the ``target`` of each source.

    Sources share the budget, by default the sum of all sizes, by weight. None gets more
    than ``repeats`` times its size; what it can't take is shared by the others.
    """
    rank = dense_ids(sizes, "source_key", "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = stored(sizes.join(rank, "source_key").select(
        "source_key", "source_size", weight.alias("weight"), (F.col("source_size") * repeats).alias("most")), "mix_sources")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("most") < F.col("weight") * level
        taken, open_weight = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (budget - (taken or 0)) / open_weight if open_weight else float("inf")
        if higher <= level or not open_weight:
            break
        level = higher
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level))
    return sources.select("source_key", "source_size", target.alias("target"))


def mix(docs: DataFrame, size: str = "size", source: str = "source", key: Sequence[str] = ("doc_id",),
        weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, budget: int | None = None) -> DataFrame:
    """The place of every document in a mix of all sources.

    One row per row of ``docs``: ``doc`` (the row as it was), ``size``, ``source_size`` and
    ``target`` (its source's), ``taken`` (words that the mix takes from it) and ``copies``, one
    (position, words) for each time it is used, where ``position`` counts the words of the mix
    before it. The last document of a source is cut where the source reaches its target.

    ``docs`` must hold a column with each document's size; rows should be narrow, as they are
    shuffled. A null or negative size counts as 0, and such documents take no words. Rows
    without a source are one source, the last in order. The shuffled order follows from a hash
    of ``key``, so reruns agree; rows that repeat key and size are used one after the other.
    """
    n = BUCKETS_PER_PARTITION * shuffle_partitions(docs)
    # Any source sorts before the key of rows without one.
    source_key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(">"))
    mark = F.xxhash64(*key)
    rows = docs.select(F.struct("*").alias("doc"), source_key.alias("source_key"), mark.alias("mark"),
                       F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
                       F.floor((mark / F.lit(2.0 ** 64) + 0.5) * n).alias("bucket"))
    sizes = stored(rows.groupBy("source_key").agg(F.sum("size").alias("source_size")), "mix_sizes")
    targets = source_targets(sizes, weights, repeats, budget)
    if budget is None:
        budget = sizes.agg(F.sum("source_size")).first()[0] or 0
    queued = _with_total_before(rows.join(targets, "source_key"), "size", "bucket", ["mark", "size"], "before", ["source_key"])
    same = Window.partitionBy("source_key", "bucket").orderBy("mark", "size")
    queued = queued.withColumn("row", F.row_number().over(same))

    # A copy begins where the source's earlier copies and documents end.
    begin = F.col("before") + F.col("copy") * F.col("source_size")
    served = F.greatest(F.least(F.col("size"), F.floor("target") - begin), F.lit(0))
    copies = queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn("words", served)
    copies = copies.where("copy = 0 OR words > 0")
    finish = F.when(F.col("words") > 0, (begin + F.col("words")) / F.col("target"))
    # Finish times up to 1 are dense in words, so equal steps of time hold alike many; unused documents are dealt by hash.
    slot = F.when(F.col("words") > 0, F.least(F.floor(finish * n), F.lit(n - 1))).otherwise(F.lit(n) + F.pmod("mark", F.lit(n)))
    ordered = _with_total_before(copies.withColumns({"finish": finish, "slot": slot}), "words", "slot",
                                 ["finish", "source_key", "copy", "mark", "row"], "position")
    words = F.greatest(F.least(F.col("words"), F.lit(budget) - F.col("position")), F.lit(0))
    used = F.when(words > 0, F.struct("position", words.alias("words")))
    return (ordered.withColumns({"used": used, "words": words}).groupBy("source_key", "bucket", "row")
            .agg(*[F.first(c).alias(c) for c in ("doc", "size", "source_size", "target")],
                 F.sum("words").alias("taken"), F.array_sort(F.collect_list("used")).alias("copies"))
            .drop("source_key", "bucket", "row"))


def in_order(mixed: DataFrame) -> DataFrame:
    """The mix as it is to be written: a row (position, words, doc) for each use of a document, sorted."""
    return mixed.select(F.inline("copies"), "doc").orderBy("position")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    sized = stored(documents(spark, root).select("doc_id", "source", n_words("text").alias("size")), "mix_documents")
    return mix(sized).select("doc.doc_id", "size", "source_size", "target", "taken")
