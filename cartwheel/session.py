"""Small helpers around the caller's SparkSession.

The library never creates or configures a session for the caller. Jobs that
write intermediate tables, models or stream checkpoints put them under the
shared folder named by ``spark.checkpoint.dir``; on a cluster that setting must
point at storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="cartwheel-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session.

    On a cluster it must be set: a machine-local temporary folder would lose
    data when an executor goes away. A single-machine (``local``) session
    without the setting gets one temporary folder for the process.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        root = _local_root()
    return str(root).rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the checkpoint folder for this library's own outputs.

    With ``fresh`` a random component is appended so concurrent runs never
    share a folder.
    """
    pieces = [checkpoint_root(spark), "cartwheel", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


def save_tables(spark: SparkSession, name: str, tables: dict[str, DataFrame], out: str | None = None) -> str:
    """Write each table as Parquet to a folder of its name under ``out``, and return ``out``.

    Without ``out`` they go to a new folder under the checkpoint folder. Nothing is overwritten.
    """
    out = out or work_path(spark, name)
    for table, df in tables.items():
        df.write.parquet(f"{out}/{table}")
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table under the checkpoint folder and read back from there.

    Later steps reread the table instead of computing it again, its size is known to the
    planner, and nothing stays in the executors' memory.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into ``parts``, unless Spark's own number of shuffle partitions is as large.

    A grouping or join by these keys then keeps the parts, so what a task reads stays the same however large the input is.
    """
    return df.repartition(parts, *keys) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
