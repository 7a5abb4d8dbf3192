"""Sales reports over curated invoice lines.

The functions take lines as ``retail.curate`` returns them, without the description. A purchase is a line that isn't cancelled
and has a quantity above 0; repeated lines count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.matching import latest_match
from cartwheel.operators.ranking import with_rank_scores
from cartwheel.plans import retail as R
from cartwheel.session import stored
from cartwheel.sources.tables import retail_lines

PURCHASE = "NOT cancelled AND quantity > 0"
AMOUNT = "quantity * unit_price"


def match_returns(lines: DataFrame) -> DataFrame:
    """Each returned line with the purchase that it most likely reverses.

    That is the customer's latest purchase of the code, not after the return, of at least the
    returned quantity; NULLs if there is none. A purchase may match several returns.
    """
    code = F.when(F.col("code") != "", F.col("code"))
    columns = ["customer_id", code.alias("known_code"), "invoice_ts", "line_no"]
    returns = lines.where("cancelled AND quantity < 0").select(*columns, "code", "quantity", (-F.col("quantity").cast("long")).alias("n"))
    purchases = lines.where(PURCHASE).select(*columns, "invoice", F.col("quantity").cast("long").alias("n"))
    matched = latest_match(returns, purchases, ["customer_id", "known_code"], "invoice_ts", "n", "line_no", ["invoice"])
    return matched.select("line_no", "customer_id", "code", "quantity", F.col("match.line_no").alias("purchase_line_no"),
                          F.col("match.invoice").alias("purchase_invoice"))


def customer_value(lines: DataFrame) -> DataFrame:
    """Last purchase, invoices and net value of each known customer who bought, with scores from 1 to 5.

    Cancelled lines lower the value. ``recency``, ``frequency`` and ``value`` rank the three columns.
    """
    bought = F.expr(f"{PURCHASE} AND invoice_ts IS NOT NULL")
    # An invoice has many lines: reduced to one row each, its number is counted without a large shuffle.
    invoices = lines.where("customer_id IS NOT NULL").groupBy("customer_id", "invoice").agg(
        F.max(F.when(bought, F.col("invoice_ts"))).alias("last"), F.sum(F.expr(AMOUNT)).alias("amount"))
    customers = invoices.groupBy("customer_id").agg(
        F.max("last").alias("last_purchase"), F.count("last").alias("n_invoices"),
        F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 2).alias("net_value")).where("last_purchase IS NOT NULL")
    return with_rank_scores(customers, {"recency": F.unix_micros("last_purchase"), "frequency": F.col("n_invoices"),
                                        "value": F.col("net_value")})


def sales_report(lines: DataFrame) -> DataFrame:
    """Sales, refunds, invoices and customers per month and country, with subtotals and a grand total.

    ``country`` or ``month`` is NULL in rows over all of them. Lines without a time, quantity or
    price are left out.
    """
    known = lines.where("invoice_ts IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL")
    # Every grouping gets a copy of each row, so lines are first summed by invoice and customer.
    parts = known.groupBy(F.trunc("invoice_ts", "month").alias("month"), "country", "invoice", "customer_id").agg(
        F.sum(F.when(~F.col("cancelled"), F.expr(AMOUNT))).alias("sold"), F.sum(F.when(F.col("cancelled"), F.expr(AMOUNT))).alias("refunded"))
    report = parts.cube("month", "country").agg(
        F.coalesce(F.sum("sold"), F.lit(0.0)).alias("sales"), F.coalesce(F.sum("refunded"), F.lit(0.0)).alias("refunds"),
        F.count_distinct("invoice").alias("n_invoices"), F.count_distinct("customer_id").alias("n_customers"))
    return report.where("n_invoices > 0")  # without lines there is no total


def customer_retention(lines: DataFrame) -> DataFrame:
    """For customers by the month of their first purchase: how many buy in each later month, and for how much."""
    bought = lines.where(f"{PURCHASE} AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL")
    months = bought.groupBy("customer_id", F.trunc("invoice_ts", "month").alias("month")).agg(
        F.sum(F.col("quantity") * F.coalesce("unit_price", F.lit(0.0))).alias("sales"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = months.join(first, "customer_id").groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("sales").alias("sales"))
    size = active.where("months_after = 0").select("cohort", F.col("n_active").alias("cohort_size"))
    return active.join(size, "cohort").select("cohort", "months_after", "cohort_size", "n_active",
                                              (F.col("n_active") / F.col("cohort_size")).alias("share"), "sales")


# Jobs over the tables in a folder.

def _curated(spark: SparkSession, root: str) -> DataFrame:
    return stored(R.curate(retail_lines(spark, root)).drop("description"), "sales_lines")


def return_matching_job(spark: SparkSession, root: str) -> DataFrame:
    return match_returns(_curated(spark, root))


def customer_value_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_value(_curated(spark, root))


def sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_report(_curated(spark, root))


def customer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention(_curated(spark, root))


# Reference SQL (DuckDB dialect) stating what the jobs return.

_LINES = f"""
SELECT line_no, invoice, starts_with(invoice, 'C') AS cancelled, {R._code('StockCode')} AS code, {R._int('Quantity')} AS quantity,
       {R._num('UnitPrice')} AS unit_price, {R._int('CustomerID')} AS customer_id, {R._trim('Country')} AS country,
       {R._ts('InvoiceDate')} AS invoice_ts FROM ({R._KEPT})"""

RETURN_MATCHING_SQL = f"""
WITH l AS MATERIALIZED ({_LINES}),
r AS (SELECT * FROM l WHERE cancelled AND quantity < 0),
m AS (SELECT r.line_no, p.line_no AS purchase_line_no, p.invoice FROM r JOIN l p
      ON p.customer_id = r.customer_id AND p.code = r.code AND p.code <> '' AND NOT p.cancelled
      AND p.quantity >= -r.quantity AND p.invoice_ts <= r.invoice_ts
      QUALIFY row_number() OVER (PARTITION BY r.line_no ORDER BY p.invoice_ts DESC, p.line_no DESC) = 1)
SELECT r.line_no, customer_id, code, quantity, purchase_line_no, m.invoice AS purchase_invoice FROM r LEFT JOIN m USING (line_no)"""

CUSTOMER_VALUE_SQL = f"""
WITH l AS MATERIALIZED (SELECT *, NOT cancelled AND quantity > 0 AND invoice_ts IS NOT NULL AS bought FROM ({_LINES})
                        WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, max(invoice_ts) FILTER (WHERE bought) AS last_purchase,
             count(DISTINCT invoice) FILTER (WHERE bought) AS n_invoices, round(coalesce(sum(quantity * unit_price), 0), 2) AS net_value
      FROM l GROUP BY 1 HAVING bool_or(bought))
SELECT *, {', '.join(f"CAST(1 + 5 * (rank() OVER (ORDER BY {c}) - 1) // count(*) OVER () AS INTEGER)"
                     for c in ('last_purchase', 'n_invoices', 'net_value'))} FROM c"""

SALES_REPORT_SQL = f"""
WITH l AS MATERIALIZED (SELECT *, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, quantity * unit_price AS amount FROM ({_LINES})
                        WHERE invoice_ts IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL)
SELECT month, country, coalesce(sum(amount) FILTER (WHERE NOT cancelled), 0) AS sales,
       coalesce(sum(amount) FILTER (WHERE cancelled), 0) AS refunds, count(DISTINCT invoice) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers
FROM l GROUP BY CUBE (month, country)"""

CUSTOMER_RETENTION_SQL = f"""
WITH p AS MATERIALIZED (SELECT *, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM ({_LINES})
                        WHERE NOT cancelled AND quantity > 0 AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM p GROUP BY 1),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_after, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS n_active, count(DISTINCT customer_id) / any_value(cohort_size) AS share,
       sum(quantity * coalesce(unit_price, 0)) AS sales
FROM p JOIN c USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, month"""
