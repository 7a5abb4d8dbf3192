"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir
from cartwheel.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps reread it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def id_order() -> Column:
    """``doc_id`` as a number that is never null: rows without an id come last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1))


def row_key() -> list[Column]:
    """Columns ``_row_id`` and ``_row_hash``, which only rows that repeat id and text share."""
    return [id_order().alias("_row_id"), F.xxhash64("text").alias("_row_hash")]


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For vertices 0..n-1 linked by (a, b): the smallest vertex that each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
