"""Structured Streaming forms of the incremental jobs.

Every job reads Parquet files as they arrive in a source folder, keeps its
progress in a checkpoint folder and writes through ``foreachBatch`` into
batch-numbered partitions (``batch=N``). Rewriting a partition with the same
batch number is idempotent, so a restart after a failure neither loses nor
repeats rows. Keyed tables are kept as a change log: each batch writes the new
value of every key it touched, and the table is the latest change per key.
Runs use ``availableNow`` triggers, so a call processes what has arrived and
stops; calling again with the same checkpoint resumes.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.functions.text import int_text, invoice_ts, is_blank, norm_code, trim_ws
from cartwheel.operators import ratings as RT
from cartwheel.operators.baskets import nonempty, sorted_set
from cartwheel.operators.readings import FEATURES, rename, usable
from cartwheel.operators.scan import prefix
from cartwheel.sources.csv_export import retail_records


def source(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over the Parquet files arriving in ``folder``, oldest first; None takes all that have arrived at once."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(handler).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def latest_per_key(spark: SparkSession, changes: str, keys: list[str], values: list[str], before: int | None = None) -> DataFrame:
    """The change-log table read back: the value from the highest batch (below ``before``) per key."""
    ch = spark.read.parquet(changes)
    if before is not None:
        ch = ch.where(F.col("batch") < before)
    g = ch.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("m"))
    return g.select(*keys, *[F.col(f"m.{v}").alias(v) for v in values])


# Retail export lines -> parsed retail table.

def retail_ingest(stream: DataFrame, target: str, quarantine: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = retail_records(batch)
        _write(good, target, batch_id)
        _write(bad, quarantine, batch_id)

    _run(stream, checkpoint, handle)


def _added_to(changes: str, new: DataFrame, keys: list[str], totals: dict[str, Column], batch_id: int) -> DataFrame:
    """Each row of ``new``, a batch's values per key, brought together with what earlier batches left in the table.

    The table is the job's only state: it need not fit into the executors' memory, and a batch that
    runs again after a failure starts from the same earlier batches.
    """
    spark = new.sparkSession
    if not RT._exists(spark, changes):
        return new
    known = latest_per_key(spark, changes, keys, list(totals), before=batch_id)
    both = new.withColumn("is_new", F.lit(True)).unionByName(known.withColumn("is_new", F.lit(False)))
    return both.groupBy(*keys).agg(*[total.alias(c) for c, total in totals.items()], F.bool_or("is_new").alias("touched")) \
        .where("touched").drop("touched")


# Invoice lines -> invoice baskets of normalised codes.

def invoice_baskets(stream: DataFrame, changes: str, checkpoint: str) -> None:
    """Each micro-batch adds its codes and lines to the table's baskets of the invoices that it touches."""
    lines = stream.where(~is_blank("InvoiceNo")).select(
        trim_ws("InvoiceNo").alias("InvoiceNo"), nonempty(norm_code("StockCode")).alias("code"))
    totals = {"items": F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))), "n_lines": F.sum("n_lines")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        baskets = batch.groupBy("InvoiceNo").agg(sorted_set(F.col("code")).alias("items"), F.count(F.lit(1)).alias("n_lines"))
        _write(_added_to(changes, baskets, ["InvoiceNo"], totals, batch_id), changes, batch_id)

    _run(lines, checkpoint, handle)


def read_invoice_baskets(spark: SparkSession, changes: str) -> DataFrame:
    return latest_per_key(spark, changes, ["InvoiceNo"], ["items", "n_lines"])


# Invoice lines -> net quantity per known customer and code.

TOTAL_KEYS, TOTALS = ["customer_id", "code"], ["net_quantity", "n_lines"]


def customer_item_totals(stream: DataFrame, changes: str, checkpoint: str) -> None:
    """Each micro-batch is added to the table's totals of the keys that it touches."""
    lines = stream.where(~is_blank("InvoiceNo")).select(
        int_text("CustomerID").alias("customer_id"), norm_code("StockCode").alias("code"),
        int_text("Quantity").alias("q")).where(F.col("customer_id").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy(*TOTAL_KEYS).agg(F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("net_quantity"),
                                                F.count(F.lit(1)).alias("n_lines"))
        _write(_added_to(changes, totals, TOTAL_KEYS, {c: F.sum(c) for c in TOTALS}, batch_id), changes, batch_id)

    _run(lines, checkpoint, handle)


def read_customer_item_totals(spark: SparkSession, changes: str) -> DataFrame:
    return latest_per_key(spark, changes, TOTAL_KEYS, TOTALS)


# Rating events -> current rating per customer and product.

def ratings_latest(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Each micro-batch is merged with the same upsert as the batch job."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        RT.upsert(store, batch, batch_id)

    _run(stream, checkpoint, handle)


# Invoice lines -> daily line and invoice counts with a 30-day lateness bound.

def daily_line_counts(stream: DataFrame, parts: str, checkpoint: str, lateness_days: int = 30) -> None:
    """Counts per invoice day, dropping lines dated more than ``lateness_days``
    before the latest event time of all lines that arrived before them.

    The latest event time seen so far is carried between micro-batches in the
    output (one value per batch); within a batch it comes from a bucketed
    prefix maximum in arrival order.
    """
    spark = stream.sparkSession
    events = stream.where(~is_blank("InvoiceNo")).select(
        "line_no", trim_ws("InvoiceNo").alias("invoice"), invoice_ts("InvoiceDate").alias("event_time")
    ).where(F.col("event_time").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        carried = None
        marks = f"{parts}/_marks"
        if RT._exists(spark, marks):
            carried = spark.read.parquet(marks).where(F.col("batch") < batch_id).agg(F.max("max_time")).first()[0]
        b = prefix(batch, "line_no", {"_prior": (F.col("event_time"), "max")})
        prior = F.greatest(F.col("_prior"), F.lit(carried).cast("timestamp")) if carried else F.col("_prior")
        limit = prior - F.expr(f"INTERVAL {lateness_days} DAYS")
        kept = b.where(prior.isNull() | (F.col("event_time") >= limit))
        counts = kept.groupBy(F.to_date("event_time").alias("day"), "invoice").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("invoice").startswith("C")).alias("n_cancelled_lines"))
        _write(counts, f"{parts}/counts", batch_id)
        top = batch.agg(F.max("event_time").alias("max_time"))
        if carried:
            top = top.select(F.greatest("max_time", F.lit(carried).cast("timestamp")).alias("max_time"))
        _write(top, marks, batch_id)

    _run(events, checkpoint, handle)


def read_daily_line_counts(spark: SparkSession, parts: str) -> DataFrame:
    c = spark.read.parquet(f"{parts}/counts")
    return c.groupBy("day").agg(F.sum("n_lines").cast("long").alias("n_lines"),
                                F.count_distinct("invoice").alias("n_invoices"),
                                F.sum("n_cancelled_lines").cast("long").alias("n_cancelled_lines"))


# Machine readings -> one failure prediction per reading.

def failure_scoring(stream: DataFrame, model: PipelineModel, target: str, checkpoint: str) -> None:
    """Score each distinct reading once; unusable readings get NULL outputs."""
    from cartwheel.operators.classify import assemble
    readings = rename(stream).dropDuplicates(["udi"])
    ok = F.coalesce(usable(), F.lit(False))
    filled = readings.withColumn("_ok", ok)
    for c in FEATURES:
        filled = filled.withColumn(c, F.when(F.col("_ok"), F.col(c).cast("double")).otherwise(F.lit(0.0)))
    scored = model.transform(assemble(filled))
    from pyspark.ml.functions import vector_to_array
    out = scored.select(
        "udi",
        F.when(F.col("_ok"), vector_to_array("probability")[1]).alias("probability"),
        F.when(F.col("_ok"), F.col("prediction").cast("int")).alias("prediction"),
    )
    q = (out.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
