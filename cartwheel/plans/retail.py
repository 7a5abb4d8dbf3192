"""Retail-line preparation, basket building and data-quality jobs.

Raw invoice lines keep every field as text. These jobs type and clean them,
build invoice and customer baskets, and report on codes, descriptions,
duplicates and late arrivals. Each ``*_job(spark, root)`` reads the tables in
``root`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.text import (STOP_WORDS, clean_description, collapse_ws, int_text,
                                      invoice_ts, is_blank, norm_code, num_text, trim_ws)
from cartwheel.operators import baskets as B
from cartwheel.operators.scan import dense_ids, ordinals, prefix
from cartwheel.session import save_tables
from cartwheel.sources.tables import products, read_table, retail_lines

TEXT_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                "UnitPrice", "CustomerID", "Country")


def cast_columns(lines: DataFrame) -> DataFrame:
    """Typed invoice lines: ints and doubles from text, malformed values NULL."""
    return lines.select(
        "line_no",
        int_text("InvoiceNo").alias("InvoiceNo"),
        "StockCode", "Description",
        int_text("Quantity").alias("Quantity"),
        num_text("UnitPrice").alias("UnitPrice"),
        int_text("CustomerID").alias("CustomerID"),
    )


def drop_missing_invoices(lines: DataFrame) -> DataFrame:
    return lines.where(~is_blank("InvoiceNo"))


def stock_code_spellings(lines: DataFrame) -> DataFrame:
    """Each raw StockCode spelling with its normalised code and line count."""
    return lines.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n_lines")) \
        .select("StockCode", norm_code("StockCode").alias("code"), "n_lines")


def coerce_quantity(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", num_text("Quantity").alias("quantity"))


def split_items(lines: DataFrame) -> DataFrame:
    """The comma-joined code text of each invoice split back into its pieces."""
    concat = B.invoice_concat(lines)
    items = F.split(F.col("codes"), ",", -1)
    return concat.select("InvoiceNo", items.alias("items"), F.size(items).alias("n_items"))


def clean_descriptions(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", clean_description("Description").alias("description"))


def exclude_stop_descriptions(lines: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    return lines.where(F.col("Description").isNull() | ~F.col("Description").isin(*stop_words))


def binarize_holdings(lines: DataFrame) -> DataFrame:
    totals = B.item_totals(lines)
    return totals.select("CustomerID", "Description", B.held(F.col("total")).alias("held"))


def row_ordinals(lines: DataFrame) -> DataFrame:
    return ordinals(lines.select("line_no"), "line_no")


def item_index(lines: DataFrame) -> DataFrame:
    """Dense ids 0..k-1 for the distinct non-empty codes, in code order."""
    codes = lines.select(norm_code("StockCode").alias("code")).where(F.col("code") != "")
    counts = codes.groupBy("code").agg(F.count(F.lit(1)).alias("n_lines"))
    ids = dense_ids(counts.select("code"), "code", "StockID")
    return counts.join(ids, "code").select("code", F.col("StockID").cast("int"), "n_lines")


def description_variants(lines: DataFrame) -> DataFrame:
    df = lines.select(norm_code("StockCode").alias("code"), B.clean_description_text().alias("d")) \
        .where(F.col("d").isNotNull())
    g = df.groupBy("code").agg(B.sorted_set(F.col("d")).alias("descriptions"),
                               F.count(F.lit(1)).alias("n_lines"))
    return g.withColumn("n_descriptions", F.size("descriptions")).where(F.col("n_descriptions") >= 2) \
        .select("code", "descriptions", "n_descriptions", "n_lines")


def customer_item_ratings(lines: DataFrame) -> DataFrame:
    """Implicit ratings: positive net int quantity per known customer and code id."""
    ids = item_index(lines).select("code", "StockID")
    known = B.customer_ids(B.with_invoice(lines)).select(
        "customer_id", norm_code("StockCode").alias("code"), int_text("Quantity").alias("q"))
    totals = known.groupBy("customer_id", "code").agg(F.sum("q").alias("rating"))
    return totals.where(F.col("rating") > 0).join(ids, "code").select(
        F.col("customer_id").alias("CustomerID"), "StockID", F.col("rating").cast("double"))


def invoice_summary(lines: DataFrame) -> DataFrame:
    df = B.with_invoice(lines).select(
        "invoice", B.nonempty(norm_code("StockCode")).alias("code"),
        int_text("Quantity").alias("q"), num_text("UnitPrice").alias("p"),
        invoice_ts("InvoiceDate").alias("ts"))
    return df.groupBy("invoice").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("code").alias("n_codes"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("net_quantity"),
        F.coalesce(F.sum(F.col("q") * F.col("p")), F.lit(0.0)).alias("value"),
        F.min("ts").alias("first_ts"),
    ).select(F.col("invoice").alias("InvoiceNo"), "n_lines", "n_codes", "net_quantity", "value",
             F.col("invoice").startswith("C").alias("cancelled"), "first_ts")


def product_code_match(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct line codes with the product they match (smallest StockID), or NULL."""
    codes = lines.select(norm_code("StockCode").alias("code")).where(F.col("code") != "") \
        .groupBy("code").agg(F.count(F.lit(1)).alias("n_lines"))
    keys = catalogue.select(norm_code("StockCode").alias("code"), "StockID") \
        .groupBy("code").agg(F.min("StockID").alias("StockID"))
    return codes.join(keys, "code", "left").select("code", F.col("StockID").cast("int"), "n_lines")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in all eight text fields, with two or more lines.

    Hashes are counted first, so that only lines whose hash recurs are compared by their texts.
    """
    hashed = lines.withColumn("_hash", F.xxhash64(*TEXT_COLUMNS))
    recurring = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    g = hashed.join(recurring, "_hash", "left_semi").groupBy(*TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"),
                                         F.min("line_no").alias("first_line_no"))
    return g.where(F.col("n_copies") >= 2).withColumn("extra", F.col("n_copies") - 1)


def late_lines(lines: DataFrame, tolerance_hours: float = 24.0) -> DataFrame:
    """Lines dated more than ``tolerance_hours`` before a line that arrived earlier."""
    df = lines.select("line_no", trim_ws("InvoiceNo").alias("InvoiceNo"),
                      invoice_ts("InvoiceDate").alias("event_time")).where(F.col("event_time").isNotNull())
    df = prefix(df, "line_no", {"prior_max": (F.col("event_time"), "max")})
    lag = (F.unix_micros("prior_max") - F.unix_micros("event_time")) / F.lit(3.6e9)
    return df.where(lag > F.lit(tolerance_hours)).select(
        "line_no", "InvoiceNo", "event_time", "prior_max", lag.alias("lag_hours"))


def curate(lines: DataFrame) -> DataFrame:
    """The curated, typed form of raw lines (one row per kept source line)."""
    df = B.with_invoice(lines)
    return df.select(
        "line_no", F.col("invoice"),
        F.col("invoice").startswith("C").alias("cancelled"),
        norm_code("StockCode").alias("code"),
        B.clean_description_text().alias("description"),
        int_text("Quantity").alias("quantity"),
        num_text("UnitPrice").alias("unit_price"),
        int_text("CustomerID").alias("customer_id"),
        trim_ws("Country").alias("country"),
        invoice_ts("InvoiceDate").alias("invoice_ts"),
    )


def write_curated(lines: DataFrame, out: str | None = None) -> str:
    """Write the table ``lines`` of curated lines and the table ``counts`` under ``out``, and return ``out``.

    ``counts`` has one row: all lines read, and those dropped for a blank invoice.
    """
    out = save_tables(lines.sparkSession, "retail_curated", {"lines": curate(lines)}, out)
    # Curating drops nothing else. An observed metric would save the counts, but a session that has observed
    # one can't apply logistic models any more: they refer to the session, which no longer serialises.
    n, kept = lines.count(), lines.sparkSession.read.parquet(f"{out}/lines").count()
    counts = lines.sparkSession.createDataFrame([(n, n - kept)], "lines long, dropped_blank_invoice long")
    save_tables(lines.sparkSession, "retail_curated", {"counts": counts}, out)
    return out


def frequent_codes(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` codes with most lines; counts are exact (zero estimation error)."""
    counts = lines.groupBy(norm_code("StockCode").alias("code")).agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.orderBy(F.desc("n_lines"), "code").limit(k)


def distinct_customers_by_country(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country."""
    df = lines.select(trim_ws("Country").alias("country"), int_text("CustomerID").alias("c")) \
        .where(F.col("c").isNotNull())
    return df.groupBy("country").agg(F.approx_count_distinct("c", rsd).alias("n_customers"))


def unit_price_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per code, exact count and approximate 50/90/99th percentile prices."""
    df = lines.select(norm_code("StockCode").alias("code"), num_text("UnitPrice").alias("price")) \
        .where((F.col("code") != "") & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    g = df.groupBy("code").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("_q"))
    return g.select("code", "n_prices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


# Jobs over the tables in a folder.

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return retail_lines(spark, root)


def cast_columns_job(spark, root):
    return cast_columns(_lines(spark, root))


def drop_missing_invoices_job(spark, root):
    return drop_missing_invoices(_lines(spark, root))


def stock_codes_job(spark, root):
    return stock_code_spellings(_lines(spark, root))


def coerce_quantity_job(spark, root):
    return coerce_quantity(_lines(spark, root))


def invoice_concat_job(spark, root):
    return B.invoice_concat(_lines(spark, root))


def invoice_baskets_job(spark, root):
    return B.invoice_baskets(_lines(spark, root))


def customer_item_totals_job(spark, root):
    return B.item_totals(_lines(spark, root))


def customer_item_pivot_job(spark, root):
    """Net quantity per customer, with a column for each description of the product list."""
    listed = read_table(spark, root, "products").select("Description").distinct().collect()  # a list of fixed size
    return B.pivot_totals(_lines(spark, root), [r[0] for r in listed if r[0]])


def customer_baskets_job(spark, root):
    return B.customer_baskets(_lines(spark, root))


def binarize_holdings_job(spark, root):
    return binarize_holdings(_lines(spark, root))


def clean_descriptions_job(spark, root):
    return clean_descriptions(_lines(spark, root))


def exclude_stop_descriptions_job(spark, root):
    return exclude_stop_descriptions(_lines(spark, root))


def split_items_job(spark, root):
    return split_items(_lines(spark, root))


def row_ordinals_job(spark, root):
    return row_ordinals(_lines(spark, root))


def item_index_job(spark, root):
    return item_index(_lines(spark, root))


def description_variants_job(spark, root):
    return description_variants(_lines(spark, root))


def customer_item_ratings_job(spark, root):
    return customer_item_ratings(_lines(spark, root))


def invoice_summary_job(spark, root):
    return invoice_summary(_lines(spark, root))


def product_code_match_job(spark, root):
    return product_code_match(_lines(spark, root), products(spark, root))


def duplicate_lines_job(spark, root):
    return duplicate_lines(_lines(spark, root))


def late_lines_job(spark, root):
    return late_lines(_lines(spark, root))


def curate_job(spark, root, out: str | None = None):
    """The curated lines; they and the count of dropped lines are saved under ``out``."""
    return spark.read.parquet(write_curated(_lines(spark, root), out) + "/lines")


def frequent_codes_job(spark, root):
    return frequent_codes(_lines(spark, root), 20)


def customers_by_country_job(spark, root):
    return distinct_customers_by_country(_lines(spark, root))


def unit_price_quantiles_job(spark, root):
    return unit_price_quantiles(_lines(spark, root))


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the exact jobs above return. The text helpers mirror the
# column expressions in cartwheel.functions.text.

_WS = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _code(x: str) -> str:
    return _trim(f"regexp_replace(lower({x}), '{_WS}+', ' ', 'g')")


def _collapse(x: str) -> str:
    return _trim(f"regexp_replace({x}, '{_WS}+', ' ', 'g')")


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({_trim(x)}, '{_DEC}') THEN TRY_CAST({_trim(x)} AS DOUBLE) END)"


def _int(x: str) -> str:
    n = _num(x)
    return f"(CASE WHEN {n} > -2147483649 AND {n} < 2147483648 THEN CAST(trunc({n}) AS INTEGER) END)"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} = '')"


def _ts(x: str) -> str:
    return f"try_strptime({_trim(x)}, '%m/%d/%Y %H:%M')"


_KEPT = f"SELECT *, {_trim('InvoiceNo')} AS invoice FROM retail_lines WHERE NOT {_blank('InvoiceNo')}"
_STOPS = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"

CAST_COLUMNS_SQL = f"""
SELECT line_no, {_int('InvoiceNo')} AS InvoiceNo, StockCode, Description, {_int('Quantity')} AS Quantity,
       {_num('UnitPrice')} AS UnitPrice, {_int('CustomerID')} AS CustomerID
FROM retail_lines"""

DROP_MISSING_INVOICES_SQL = f"SELECT * FROM retail_lines WHERE NOT {_blank('InvoiceNo')}"

STOCK_CODES_SQL = f"""
SELECT StockCode, {_code('StockCode')} AS code, count(*) AS n_lines FROM retail_lines GROUP BY StockCode"""

COERCE_QUANTITY_SQL = f"SELECT line_no, {_num('Quantity')} AS quantity FROM retail_lines"

INVOICE_CONCAT_SQL = f"""
SELECT invoice AS InvoiceNo, string_agg({_code('StockCode')}, ',' ORDER BY line_no) AS codes
FROM ({_KEPT}) GROUP BY invoice"""

INVOICE_BASKETS_SQL = f"""
WITH l AS (SELECT invoice, {_code('StockCode')} AS code FROM ({_KEPT}))
SELECT invoice AS InvoiceNo, coalesce(list_sort(list(DISTINCT code) FILTER (WHERE code <> '')), []) AS items
FROM l GROUP BY invoice"""

CUSTOMER_ITEM_TOTALS_SQL = f"""
SELECT CustomerID, Description, coalesce(sum({_num('Quantity')}), 0.0) AS total
FROM ({_KEPT}) GROUP BY CustomerID, Description"""

CUSTOMER_BASKETS_SQL = f"""
WITH t AS ({CUSTOMER_ITEM_TOTALS_SQL})
SELECT CustomerID, coalesce(list_sort(list(Description) FILTER (WHERE total >= 1)), []) AS items
FROM t GROUP BY CustomerID"""

BINARIZE_HOLDINGS_SQL = f"""
WITH t AS ({CUSTOMER_ITEM_TOTALS_SQL})
SELECT CustomerID, Description,
       CASE WHEN isnan(total) THEN NULL WHEN total <= 0 THEN 0 WHEN total >= 1 THEN 1 END AS held
FROM t"""

CLEAN_DESCRIPTIONS_SQL = f"""
SELECT line_no, array_to_string(list_filter(
         CASE WHEN {_trim('Description')} = '' THEN []
              ELSE regexp_split_to_array({_trim('Description')}, '{_WS}+') END,
         lambda t: NOT list_contains({_STOPS}, t)
                   AND NOT coalesce(regexp_full_match(t, '0|[1-9][0-9]*') AND TRY_CAST(t AS BIGINT) < 100, false)),
       ' ') AS description
FROM retail_lines"""

EXCLUDE_STOP_DESCRIPTIONS_SQL = f"""
SELECT * FROM retail_lines WHERE Description IS NULL OR NOT list_contains({_STOPS}, Description)"""

SPLIT_ITEMS_SQL = f"""
WITH c AS ({INVOICE_CONCAT_SQL})
SELECT InvoiceNo, string_split(codes, ',') AS items, CAST(len(string_split(codes, ',')) AS INTEGER) AS n_items
FROM c"""

ROW_ORDINALS_SQL = "SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS ordinal FROM retail_lines"

ITEM_INDEX_SQL = f"""
WITH c AS (SELECT {_code('StockCode')} AS code, count(*) AS n_lines FROM retail_lines GROUP BY 1)
SELECT code, CAST(row_number() OVER (ORDER BY code) - 1 AS INTEGER) AS StockID, n_lines
FROM c WHERE code <> ''"""

DESCRIPTION_VARIANTS_SQL = f"""
WITH d AS (SELECT {_code('StockCode')} AS code, {_collapse('Description')} AS d FROM retail_lines),
g AS (SELECT code, list_sort(list(DISTINCT d)) AS descriptions, count(*) AS n_lines FROM d WHERE d <> '' GROUP BY code)
SELECT code, descriptions, CAST(len(descriptions) AS INTEGER) AS n_descriptions, n_lines
FROM g WHERE len(descriptions) >= 2"""

CUSTOMER_ITEM_RATINGS_SQL = f"""
WITH ids AS (SELECT code, StockID FROM ({ITEM_INDEX_SQL})),
r AS (SELECT {_int('CustomerID')} AS c, {_code('StockCode')} AS code, {_int('Quantity')} AS q FROM ({_KEPT}))
SELECT r.c AS CustomerID, ids.StockID, CAST(sum(q) AS DOUBLE) AS rating
FROM r JOIN ids USING (code) WHERE r.c IS NOT NULL
GROUP BY r.c, ids.StockID HAVING sum(q) > 0"""

INVOICE_SUMMARY_SQL = f"""
WITH l AS (SELECT invoice, {_code('StockCode')} AS code, {_int('Quantity')} AS q, {_num('UnitPrice')} AS p,
                  {_ts('InvoiceDate')} AS ts FROM ({_KEPT}))
SELECT invoice AS InvoiceNo, count(*) AS n_lines, count(DISTINCT CASE WHEN code <> '' THEN code END) AS n_codes,
       CAST(coalesce(sum(q), 0) AS BIGINT) AS net_quantity, coalesce(sum(q * p), 0.0) AS value,
       starts_with(invoice, 'C') AS cancelled, min(ts) AS first_ts
FROM l GROUP BY invoice"""

PRODUCT_CODE_MATCH_SQL = f"""
WITH c AS (SELECT {_code('StockCode')} AS code, count(*) AS n_lines FROM retail_lines GROUP BY 1),
p AS (SELECT {_code('StockCode')} AS code, min(StockID) AS StockID FROM products GROUP BY 1)
SELECT c.code, CAST(p.StockID AS INTEGER) AS StockID, c.n_lines FROM c LEFT JOIN p USING (code) WHERE c.code <> ''"""

DUPLICATE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS n_copies, min(line_no) AS first_line_no, count(*) - 1 AS extra
FROM retail_lines GROUP BY ALL HAVING count(*) >= 2"""

LATE_LINES_SQL = f"""
WITH t AS (SELECT line_no, {_trim('InvoiceNo')} AS InvoiceNo, {_ts('InvoiceDate')} AS event_time FROM retail_lines),
p AS (SELECT *, max(event_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM t WHERE event_time IS NOT NULL)
SELECT line_no, InvoiceNo, event_time, prior_max,
       (epoch_us(prior_max) - epoch_us(event_time)) / 3.6e9 AS lag_hours
FROM p WHERE event_time < prior_max - INTERVAL 1 DAY"""

FREQUENT_CODES_SQL = f"""
SELECT {_code('StockCode')} AS code, count(*) AS n_lines FROM retail_lines GROUP BY 1
ORDER BY n_lines DESC, code LIMIT 20"""
