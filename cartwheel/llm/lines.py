"""Removal of repeated chunks of lines.

A rolling hash runs over the hashes of every two consecutive lines. Where such a
hash occurs in more than one place, the first place, by ``doc_id`` and position,
stays. A chunk begins and ends where these hashes stop following one earlier
passage, so its boundaries depend on its content only: text inserted before or
after it shifts nothing, and no repeated run of two or more lines lies between two
boundaries. Each chunk is then compared with that earlier passage byte by byte, and
only equal ones are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, id_order

# Chunks with fewer letters and digits are closing brackets, blank lines or common statements, which code can't spare.
MIN_LETTERS = 40
_WIDE = "decimal(38,0)"
_LINES = 2 ** 31  # more than a text can have


def _first_line() -> Column:
    """The place of a row's first line in the corpus. Only rows that repeat id and text share it."""
    row = id_order().cast(_WIDE) * F.lit(_LINES) + F.pmod(F.xxhash64("text"), F.lit(_LINES))
    return (row.cast(_WIDE) * F.lit(_LINES)).cast(_WIDE)


def _marks() -> Column:
    """The hash of every two consecutive lines of ``text``."""
    hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    n = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 2, n), lambda a, b: F.xxhash64(a, b))


def _passage(start: Column, n: Column) -> Column:
    return F.array_join(F.slice("_lines", start + 1, n), "\n")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Chunks that seem to repeat an earlier passage: ``_row``, ``start``, ``n`` lines, ``first_row``, ``first_start``."""
    found = (docs.select(_first_line().alias("_row"), F.posexplode(_marks()).alias("pos", "mark"))
             .withColumn("place", (F.col("_row") + F.col("pos")).cast(_WIDE)))
    firsts = (found.groupBy("mark").agg(F.min("place").alias("first"), F.max("place").alias("last"))
              .where("first < last").drop("last"))
    shift = (F.col("first") - F.col("pos")).cast(_WIDE)
    later = found.join(firsts, "mark").where("place > first").select("_row", "pos", "first", shift.alias("shift"))
    run = F.col("pos") - F.dense_rank().over(Window.partitionBy("_row", "shift").orderBy("pos"))
    chunks = later.withColumn("run", run).groupBy("_row", "shift", "run").agg(
        F.min("pos").alias("start"), (F.max("pos") - F.min("pos") + 2).alias("n"), F.min("first").alias("first"))
    first_start = F.pmod("first", F.lit(_LINES).cast(_WIDE))
    return chunks.select("_row", "start", "n", (F.col("first") - first_start).cast(_WIDE).alias("first_row"),
                         first_start.cast("int").alias("first_start"))


def _texts(docs: DataFrame, chunks: DataFrame, min_letters: int) -> DataFrame:
    """The text of each earlier passage that ``chunks`` name, if it has ``min_letters`` letters and digits."""
    asked = chunks.groupBy("first_row").agg(F.collect_set(F.struct("first_start", "n")).alias("asked"))
    # A generated column is computed once for a row, not once for each passage.
    held = (docs.select(_first_line().alias("first_row"), "text").join(asked, "first_row")
            .select("first_row", "asked", F.explode(F.array(F.split("text", "\n"))).alias("_lines")))
    passages = held.select("first_row", F.explode(F.transform("asked", lambda c: F.struct(
        c.first_start.alias("first_start"), c.n.alias("n"), _passage(c.first_start, c.n).alias("passage")))).alias("p"))
    letters = rf"^(?:[^\p{{L}}\p{{N}}]*+[\p{{L}}\p{{N}}]){{{min_letters}}}"
    return (passages.select("first_row", "p.*").where(F.col("passage").rlike(letters))
            .dropDuplicates(["first_row", "first_start", "n"]))


def line_dedup(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``docs`` with repeated chunks of lines cut from ``text``, and ``n_lines`` and ``n_removed``.

    A chunk has two lines or more and at least ``min_letters`` letters and digits. A line that
    recurs without a neighbour is never removed, nor is the first occurrence of a
    chunk. Rows that repeat both id and text are one place and stay alike; rows
    without ``doc_id`` come last. Null texts stay null with 0 lines. Columns of
    ``docs`` named ``n_lines`` or ``n_removed`` give way to the new ones.
    """
    docs = docs.drop("n_lines", "n_removed")
    chunks = repeated_chunks(docs)
    copies = (chunks.join(_texts(docs, chunks, min_letters), ["first_row", "first_start", "n"]).groupBy("_row")
              .agg(F.collect_set(F.struct("start", "n", "passage")).alias("_copies")))
    held = docs.withColumn("_row", _first_line()).join(copies, "_row", "left").select(
        *docs.columns, "_copies", F.explode(F.array(F.split("text", "\n"))).alias("_lines"))
    equal = F.filter("_copies", lambda c: _passage(c.start, c.n) == c.passage)
    gone = F.array_distinct(F.flatten(F.transform(equal, lambda c: F.sequence(c.start, c.start + c.n - 1))))
    held = held.select(*docs.columns, "_lines", F.explode(F.array(gone)).alias("_gone"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    # Twice each line's number, and one more if the line goes: in order, they stand beside the lines.
    order = F.sort_array(F.concat(F.transform(stay, lambda i: i * 2), F.transform("_gone", lambda i: i * 2 + 1)))
    left = F.array_join(F.zip_with("_lines", order, lambda line, o: F.when(o % 2 == 0, line)), "\n")
    text = F.when(F.size("_gone") > 0, left).otherwise(F.col("text")).alias("text")
    return held.select(*[text if c == "text" else F.col(c) for c in docs.columns],
                       F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
                       F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated chunks of lines, and the lines it had and lost."""
    return line_dedup(documents(spark, root).select("doc_id", "text"))
