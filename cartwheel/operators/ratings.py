"""Rating feeds: de-duplication, current ratings per pair and batch upserts.

Events may be re-delivered (same rating_id), re-rated (a later event for the
same customer and product) or late (an older ``rated_at`` arriving after a
newer one). The current rating of a pair is the event with the largest
``rated_at``, ties broken by the largest ``rating_id``; a late event never
replaces a newer one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.sampling import hashed_is_train

PAIR = ["CustomerID", "StockID"]
SPLIT_SEED = 24
TRAIN_FRACTION = 0.8


def _latest(c: str = "m") -> list[Column]:
    return [F.col(f"{c}.rating").alias("rating"), F.col(f"{c}.rated_at").alias("rated_at"),
            F.col(f"{c}.rating_id").alias("rating_id")]


def events(feed: DataFrame) -> DataFrame:
    """One row per rating_id (re-deliveries are identical copies)."""
    return feed.dropDuplicates(["rating_id"])


def current(feed: DataFrame) -> DataFrame:
    """Current rating per (CustomerID, StockID) with the number of distinct events."""
    ev = events(feed)
    g = ev.groupBy(*PAIR).agg(
        F.max(F.struct("rated_at", "rating_id", "rating")).alias("m"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return g.select(*PAIR, *_latest(), "n_events")


def current_ratings(feed: DataFrame) -> DataFrame:
    """Pairs whose current rating is not NULL: (CustomerID, StockID, rating)."""
    return current(feed).where(F.col("rating").isNotNull()).select(*PAIR, "rating")


def is_train(seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> Column:
    return hashed_is_train(seed, fraction, "CustomerID", "StockID")


def with_side(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("side", F.when(is_train(), "train").otherwise("test"))


def _exists(spark, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def upsert(store: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of events into the current-ratings table at ``store``.

    The store keeps an event log (``events/batch=N``) and a change log
    (``changes/batch=N``) holding the new current row of every pair the batch
    touched. Each batch writes only its own partitions, so rerunning a batch
    after a failure rewrites the same output and the result does not depend
    on how the feed was cut into batches.
    """
    spark = batch.sparkSession
    new = events(batch)
    if _exists(spark, f"{store}/events"):
        seen = spark.read.parquet(f"{store}/events").where(F.col("batch") < batch_id).select("rating_id")
        new = new.join(seen, "rating_id", "left_anti")
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    new.write.mode("overwrite").parquet(f"{store}/events/batch={batch_id}")
    fresh = new.groupBy(*PAIR).agg(
        F.max(F.struct("rated_at", "rating_id", "rating")).alias("m"),
        F.count(F.lit(1)).alias("n_new"),
    )
    if _exists(spark, f"{store}/changes"):
        prev = read_store(spark, store, before=batch_id)
        prev = prev.select(*PAIR, F.struct("rated_at", "rating_id", "rating").alias("p"), "n_events")
        merged = fresh.join(prev, PAIR, "left").select(
            *PAIR,
            F.when(F.col("p").isNull() | (F.col("m") > F.col("p")), F.col("m")).otherwise(F.col("p")).alias("m"),
            (F.col("n_new") + F.coalesce(F.col("n_events"), F.lit(0))).alias("n_events"),
        )
    else:
        merged = fresh.select(*PAIR, "m", F.col("n_new").alias("n_events"))
    merged.select(*PAIR, *_latest(), "n_events").write.mode("overwrite") \
        .parquet(f"{store}/changes/batch={batch_id}")
    new.unpersist()


def read_store(spark, store: str, before: int | None = None) -> DataFrame:
    """The current-ratings table: the latest change of each pair."""
    ch = spark.read.parquet(f"{store}/changes")
    if before is not None:
        ch = ch.where(F.col("batch") < before)
    g = ch.groupBy(*PAIR).agg(F.max(F.struct("batch", "rating", "rated_at", "rating_id", "n_events")).alias("m"))
    return g.select(*PAIR, *_latest(), F.col("m.n_events").alias("n_events"))
