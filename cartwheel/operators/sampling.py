"""Seeded, partition-independent splits and folds.

A row's side depends only on an MD5 of its key text, never on partitioning,
row order or a random generator, so repeated runs and reruns after executor
loss assign every row to the same side without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.text import hash_bucket, seeded_key

_SPAN = float(2**32)


def hashed_is_train(seed: int, fraction: float, *key: Column | str) -> Column:
    """True when the MD5 bucket of '<seed>:<key...>' falls below ``fraction``."""
    return hash_bucket(seeded_key(seed, *key)) < F.lit(fraction * _SPAN)


def with_side(df: DataFrame, *key: str, seed: int = 24, train_fraction: float = 0.6,
              name: str = "side") -> DataFrame:
    """Add ``side`` = 'train' or 'test' from a seeded hash of the key columns."""
    return df.withColumn(
        name, F.when(hashed_is_train(seed, train_fraction, *key), "train").otherwise("test")
    )


def hashed_fold(seed: int, folds: int, *key: Column | str) -> Column:
    """Fold number in [0, folds) from the MD5 of 'fold:<seed>:<key...>'."""
    return (hash_bucket(seeded_key(f"fold:{seed}", *key)) % F.lit(folds)).cast("int")


def split(df: DataFrame, *key: str, seed: int = 24, train_fraction: float = 0.6) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive (train, test) frames by hashed key."""
    cond = hashed_is_train(seed, train_fraction, *key)
    return df.where(cond), df.where(~cond)


def cap(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a total order; a top-k, not a sample."""
    return df.orderBy(*order_by).limit(n)
