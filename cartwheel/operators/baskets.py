"""Invoice and customer baskets built from raw retail lines.

Raw lines keep every field as text. These operators normalise the keys,
aggregate per invoice or per customer and return baskets as sorted arrays,
which is the input of itemset mining. Groupings are plain ``groupBy``
aggregations. Where there are more lines than Spark's number of shuffle
partitions can take, lines are dealt into more parts first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.text import collapse_ws, int_text, is_blank, norm_code, num_text, trim_ws
from cartwheel.session import dealt

# Lines that a task groups where there are many.
LINES_PER_TASK = 500_000


def line_parts(lines: DataFrame) -> int:
    """The number of parts that ``lines`` are grouped in."""
    return math.ceil(lines.count() / LINES_PER_TASK)


def with_invoice(lines: DataFrame) -> DataFrame:
    """Lines that carry an invoice number, with ``invoice`` = trimmed InvoiceNo."""
    return lines.where(~is_blank("InvoiceNo")).withColumn("invoice", trim_ws("InvoiceNo"))


def nonempty(c: Column) -> Column:
    """The value, or NULL when it is empty (so set aggregates skip it)."""
    return F.when(c != "", c)


def sorted_set(c: Column) -> Column:
    """Ascending array of the distinct non-NULL values in the group; [] if none."""
    return F.array_sort(F.collect_set(c))


def invoice_baskets(lines: DataFrame, item: Column | None = None, key: str = "InvoiceNo") -> DataFrame:
    """One row per invoice: ``key`` and ``items``, the sorted set of non-empty items.

    By default items are normalised stock codes.
    """
    item = norm_code("StockCode") if item is None else item
    # A column of its own, so that an item is cleaned once, not for the comparison too.
    df = with_invoice(lines).select(F.col("invoice").alias(key), item.alias("_item"))
    return dealt(df, line_parts(lines), key).groupBy(key).agg(sorted_set(nonempty(F.col("_item"))).alias("items"))


def invoice_concat(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Per invoice, normalised codes joined by ``sep`` in line order, repeats kept."""
    df = with_invoice(lines).select("invoice", "line_no", norm_code("StockCode").alias("code"))
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "code")))
    return df.groupBy("invoice").agg(
        F.array_join(F.transform(ordered, lambda s: s["code"]), sep).alias("codes")
    ).withColumnRenamed("invoice", "InvoiceNo")


def item_totals(lines: DataFrame, key: str = "CustomerID", item: str = "Description",
                quantity: Column | None = None) -> DataFrame:
    """Net quantity per (key, item); returns offset purchases, NULLs are ignored.

    A group whose quantities are all NULL totals 0.
    """
    q = num_text("Quantity") if quantity is None else quantity
    df = with_invoice(lines).select(key, item, q.alias("_q"))
    return dealt(df, line_parts(lines), key, item).groupBy(key, item).agg(F.coalesce(F.sum("_q"), F.lit(0.0)).alias("total"))


def held(total: Column) -> Column:
    """0 when net <= 0, 1 when net >= 1, NULL in between (or undefined)."""
    return F.when(F.isnan(total), None).when(total <= 0, 0).when(total >= 1, 1).cast("int")


def net_baskets(totals: DataFrame, key: str = "CustomerID", item: str = "Description") -> DataFrame:
    """One row per key with the sorted items held (net >= 1); [] when none."""
    return totals.groupBy(key).agg(
        sorted_set(F.when(F.col("total") >= 1, F.col(item))).alias("items")
    )


def customer_baskets(lines: DataFrame) -> DataFrame:
    """Customer (CustomerID text as given) -> sorted descriptions held on net."""
    return net_baskets(dealt(item_totals(lines), line_parts(lines), "CustomerID"))


def pivot_totals(lines: DataFrame, columns: list[str], key: str = "CustomerID", item: str = "Description",
                 rest: str = "(other)") -> DataFrame:
    """Net quantities as one row per key and one column per name in ``columns``, missing as 0.

    Items match a name when they are equal but for case and white space. Items that
    match none are summed in ``rest``, so a row's columns add up to the key's total.
    Lines get their column before they are summed, so totals are grouped only once.
    """
    names = sorted({" ".join(c.upper().split()) for c in columns} - {"", key.upper()})
    named = lines.withColumn("_name", F.upper(collapse_ws(item)))
    listed = named.withColumn("_column", F.when(F.col("_name").isin(*names), F.col("_name")).otherwise(F.lit(rest)))
    return item_totals(listed, key, "_column").groupBy(key).pivot("_column", [*names, rest]).agg(F.sum("total")).na.fill(0.0)


def customer_ids(lines: DataFrame) -> DataFrame:
    """Lines with a known customer: ``customer_id`` = int(CustomerID) not NULL."""
    return lines.withColumn("customer_id", int_text("CustomerID")).where(F.col("customer_id").isNotNull())


def clean_description_text(c: str = "Description") -> Column:
    """Description trimmed with white-space runs collapsed; NULL if empty."""
    d = collapse_ws(c)
    return F.when(d != "", d)

