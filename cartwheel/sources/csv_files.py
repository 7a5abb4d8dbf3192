"""Loading of CSV files by path, in parallel even where records run over several lines.

Spark splits large text files into blocks, but a CSV reader that allows line breaks in
quoted fields must read each file from its start. Here the blocks are read as plain lines.
A line starts a record when the quotes before it are balanced. Counting the quotes of each
block tells how the next one begins, so every task puts the records of its own blocks
together as it reads them. Only lines of records that cross from one block to the next are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.text import DECIMAL_PATTERN

QUOTES = {"quote": '"', "escape": '"'}
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
BLOCK = ["file", "block", "length"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines with their file, block, place (rising within a block) and whether their quotes are ``odd``."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return (spark.read.text(path, lineSep="\n")
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.col("_metadata.file_block_length").alias("length"))
            .withColumns({"place": F.monotonically_increasing_id(), "odd": quotes % 2 == 1}))


def _blocks(lines: DataFrame) -> DataFrame:
    """One row per block: where it begins, its first and last odd line, and whether a record is open at its ends.

    ``opened_in`` is the block in which the record that is open at the beginning started.
    """
    odd = F.when(F.col("odd"), F.col("place"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy(*BLOCK).agg(F.min("place").alias("begin"), F.min(odd).alias("first_odd"), F.max(odd).alias("last_odd"),
                                       F.count_if("odd").alias("n"))
    ends = counts.withColumn("begins_open", F.coalesce(F.sum("n").over(earlier), F.lit(0)) % 2 == 1).withColumn(
        "ends_open", F.col("begins_open") != (F.col("n") % 2 == 1))
    opening = F.when(F.col("ends_open") & (F.col("n") > 0), F.col("block"))
    return ends.withColumn("opened_in", F.max(opening).over(earlier)).drop("n")


def _put_together(lines: DataFrame) -> DataFrame:
    """Records out of ``lines`` in order; in each task the first line starts one and the last ends one."""
    import pyarrow as pa  # needed for CSV files alone
    import pyarrow.compute as pc

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.concat_batches([rest, batch])
            odd = batch["odd"].to_numpy(zero_copy_only=False).astype(np.int64)
            upto = np.cumsum(odd)
            starts, whole = np.flatnonzero((upto - odd) % 2 == 0), batch.num_rows
            if whole and upto[-1] % 2:  # the last record goes on in the next batch
                whole, starts = int(starts[-1]), starts[:-1]
            rest = batch.slice(whole) if whole < batch.num_rows else None
            text = batch["value"]
            records = pa.ListArray.from_arrays(pa.array([*starts, whole], pa.int32()), text)
            yield pa.RecordBatch.from_arrays(
                [pc.binary_join(records, pa.scalar("\n", text.type)), batch["is_first"].take(pa.array(starts))],
                names=["record", "is_first"])

    return lines.select("value", "odd", "is_first").mapInArrow(joined, "record string, is_first boolean")


def records(spark: SparkSession, path: str) -> DataFrame:
    """(record, is_first) for every CSV record of the files at ``path``, with its inner line breaks.

    ``is_first`` marks the first record of a file, usually its header. The line break at a
    record's end, blank lines between records and a leading byte-order mark are no part of one.
    """
    lines = _lines(spark, path)
    found = lines.join(F.broadcast(_blocks(lines)), BLOCK, "left")
    # Both readings of the files must have cut them alike, which depends on the number of cores.
    cut_alike = F.when(F.col("begin").isNull(), F.raise_error(F.lit("the files were split in another way meanwhile")).cast("boolean"))
    # An open record goes on up to the first odd line, and the last odd line starts the one that stays open.
    goes_on = F.col("begins_open") & (F.col("first_odd").isNull() | (F.col("place") <= F.col("first_odd")))
    stays_open = F.col("ends_open") & F.coalesce(F.col("place") >= F.col("last_odd"), F.lit(False))
    found = found.select("value", "odd", "file", "block", "place", "opened_in", goes_on.alias("goes_on"),
                         F.coalesce(cut_alike, goes_on | stays_open).alias("crosses"),
                         ((F.col("block") == 0) & (F.col("place") == F.col("begin"))).alias("is_first"))

    whole = _put_together(found.where(~F.col("crosses")))
    start = F.when(F.col("goes_on"), F.col("opened_in")).otherwise(F.col("block"))
    pieces = F.array_sort(F.collect_list(F.struct("block", "place", "value")))
    crossing = found.where("crosses").groupBy("file", start.alias("start")).agg(
        F.array_join(F.transform(pieces, lambda s: s["value"]), "\n").alias("record"), F.bool_or("is_first").alias("is_first"))
    record = F.regexp_replace("record", r"\r\z", "")
    return whole.union(crossing.select("record", "is_first")).select(
        F.when(F.col("is_first"), F.ltrim(record, F.lit("\ufeff"))).otherwise(record).alias("record"), "is_first").where("record != ''")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file, or a folder of them, with every field as the text that it holds.

    Case, outer spaces, leading zeros, backslashes and words like ``NA`` stay as they are, and
    an empty field is an empty string. Column names come from the header. Reading fails if the
    path doesn't exist, or once a file turns up whose header differs from the first one's.
    Fields that a short record lacks are empty; fields beyond the header are dropped.
    """
    names = spark.read.options(header=True, **QUOTES).csv(path).columns
    schema = ", ".join(f"_{i} string" for i in range(len(names)))
    fields = [F.coalesce(F.col(f"f._{i}"), F.lit("")) for i in range(len(names))]
    parsed = records(spark, path).withColumn("f", F.from_csv("record", schema, QUOTES))
    other = F.raise_error(F.concat(F.lit("a file has another header: "), F.col("record"))).cast("boolean")
    same = F.array(*fields) == F.array(*map(F.lit, names))
    data = parsed.where(F.when(~F.col("is_first"), True).when(same, False).otherwise(other))
    return data.select(*[f.alias(n) for f, n in zip(fields, names)])


def with_inferred_types(texts: DataFrame) -> DataFrame:
    """``texts`` with numbers where all values of a column are numbers.

    A column becomes ``long`` if its values are integers that fit, else ``double`` if they are
    decimal numbers or ``NaN``, else it stays text. Empty fields are NULL and have no say, so a
    column without values stays text.
    """
    def double(c: str) -> Column:
        return F.when(F.col(c) == "NaN", F.lit(float("nan"))).when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c).try_cast("double"))

    def long(c: str) -> Column:
        return F.when(F.col(c).rlike(INTEGER_PATTERN), F.col(c).try_cast("long"))

    given = {c: f"_{i}" for i, c in enumerate(texts.columns)}
    df = texts.toDF(*given.values()).replace("", None)
    counts = reduce(lambda a, b: a + b, [[F.count(c).alias(c), F.count(long(c)).alias(f"{c}l"), F.count(double(c)).alias(f"{c}d")]
                                         for c in given.values()])
    n = df.agg(*counts).first()

    def typed(c: str) -> Column:
        if not n[c]:
            return F.col(c)
        return long(c) if n[f"{c}l"] == n[c] else double(c) if n[f"{c}d"] == n[c] else F.col(c)

    return df.select(*[typed(c).alias(name) for name, c in given.items()])


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file, or a folder of them, with ``long``, ``double`` and text columns as the values are."""
    return with_inferred_types(read_csv_text(spark, path))
