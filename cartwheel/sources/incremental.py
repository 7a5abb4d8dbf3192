"""Incremental, restartable loading of export files into a curated table.

Each file's good records are written to their own partition of the target
(``file_key`` = MD5 of the file name) with dynamic partition overwrite, then
the file is recorded in a manifest. A run that stops between the two steps
rewrites the same partition on restart, so no file is lost or doubled, and a
file already in the manifest is skipped even if offered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.csv_export import retail_records


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def loaded_files(spark: SparkSession, manifest: str) -> DataFrame:
    if _exists(spark, manifest):
        return spark.read.parquet(manifest).select("file").distinct()
    return spark.createDataFrame([], "file string")


def load_new_files(lines: DataFrame, target: str, manifest: str, quarantine: str) -> int:
    """Load the retail files in ``lines`` that the manifest does not list yet.

    Returns the number of files loaded by this run.
    """
    spark = lines.sparkSession
    pending = lines.join(loaded_files(spark, manifest), "file", "left_anti")
    names = pending.select("file").distinct()
    good, bad = retail_records(pending)
    key = F.md5(F.col("file"))
    (good.withColumn("file_key", key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_key").parquet(target))
    (bad.withColumn("file_key", key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_key").parquet(quarantine))
    done = names.withColumn("loaded_at", F.current_timestamp()).persist()
    n = done.count()
    if n:
        done.write.mode("append").parquet(manifest)
    done.unpersist()
    return n


def read_target(spark: SparkSession, target: str) -> DataFrame:
    from cartwheel.sources.csv_export import RETAIL_COLUMNS
    return spark.read.parquet(target).select("file", "line_no", *RETAIL_COLUMNS)
