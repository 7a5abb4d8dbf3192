"""Distributed prefix aggregates ("scans") over an ordered column.

A window ordered over a whole table runs in a single task. Instead the order
column is cut at its quantiles into ranges (buckets) of alike numbers of rows,
wherever its values lie: each bucket computes its local running aggregate in
parallel, the bucket totals are combined before any shuffle and scanned on their
own, and the resulting offsets are joined back.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets for each shuffle partition, which evens out their sizes.
BUCKETS_PER_PARTITION = 4


def with_quantile_bucket(df: DataFrame, order_col: str, buckets: int, name: str = "_bucket") -> DataFrame:
    """``df`` with the number of the range of ``order_col`` that each row falls in, ascending."""
    d = df.withColumn("_order", F.col(order_col).cast("double"))
    cuts = sorted(set(d.approxQuantile("_order", [i / buckets for i in range(1, buckets)], 0.25 / buckets)))
    if not cuts:
        return d.withColumn(name, F.lit(0)).drop("_order")
    splits = [float("-inf"), *cuts, float("inf")]
    d = Bucketizer(splits=splits, inputCol="_order", outputCol=name, handleInvalid="keep").transform(d)
    return d.withColumn(name, F.col(name).cast("int")).drop("_order")


def _combine(kind: str, a: Column, b: Column) -> Column:
    if kind == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if kind == "max":
        return F.greatest(a, b)
    raise ValueError(kind)


def _agg(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "max": F.max}[kind](c)


def prefix(df: DataFrame, order_col: str, values: dict[str, tuple[Column, str]],
           by: tuple[str, ...] | list[str] = (), buckets: int | None = None) -> DataFrame:
    """Add, per name, the sum or max of a column over rows earlier in ``order_col``.

    "Earlier" is strict: rows with a smaller ``order_col`` in the same ``by``
    group. ``order_col`` must be numeric and unique within each group (for
    example a line position, or distinct values after a group-by). Sums over no
    rows are 0; maxima over no rows are NULL.
    """
    by = list(by)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    d = with_quantile_bucket(df, order_col, buckets or BUCKETS_PER_PARTITION * parts)
    for name, (c, _) in values.items():
        d = d.withColumn(f"_v_{name}", c)

    earlier = Window.partitionBy(*by, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = d.repartition(parts, *by, "_bucket")
    for name, (_, kind) in values.items():
        local = local.withColumn(f"_l_{name}", _agg(kind, F.col(f"_v_{name}")).over(earlier))

    totals = d.groupBy(*by, "_bucket").agg(
        *[_agg(kind, F.col(f"_v_{name}")).alias(f"_t_{name}") for name, (_, kind) in values.items()]
    )
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        *[_agg(kind, F.col(f"_t_{name}")).over(before).alias(f"_o_{name}") for name, (_, kind) in values.items()],
    )
    out = local.join(offsets, [*by, "_bucket"], "left")
    for name, (_, kind) in values.items():
        out = out.withColumn(name, _combine(kind, F.col(f"_l_{name}"), F.col(f"_o_{name}")))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in values for p in "vlo"]
    return out.drop(*[c for c in drop if c in out.columns])


def ordinals(df: DataFrame, order_col: str, name: str = "ordinal", buckets: int | None = None) -> DataFrame:
    """Consecutive 0-based ordinals in ``order_col`` order, without a global window."""
    out = prefix(df, order_col, {name: (F.lit(1).cast("long"), "sum")}, buckets=buckets)
    return out.withColumn(name, F.col(name).cast("long"))


def dense_ids(df: DataFrame, col: str, name: str = "id") -> DataFrame:
    """0-based dense ids for the distinct values of ``col`` in ascending order.

    The distinct values are range-partitioned and sorted, then each row's id is
    its position inside its partition plus the number of values in earlier
    partitions. The sorted frame is checkpointed to the shared checkpoint folder
    so both passes see the same partition boundaries.
    """
    from cartwheel.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    d = (df.select(col).distinct().orderBy(col)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id())
         .checkpoint())
    sizes = d.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = d.join(F.broadcast(offsets), "_pid")
    return out.select(col, (F.col("_off") + F.col("_mid") - F.col("_first")).alias(name))
