import pytest
from pyspark.sql import functions as F

from cartwheel.plans import retail as RJ
from compare import assert_same, duck

EXACT = [
    (RJ.cast_columns_job, RJ.CAST_COLUMNS_SQL),
    (RJ.drop_missing_invoices_job, RJ.DROP_MISSING_INVOICES_SQL),
    (RJ.stock_codes_job, RJ.STOCK_CODES_SQL),
    (RJ.coerce_quantity_job, RJ.COERCE_QUANTITY_SQL),
    (RJ.invoice_concat_job, RJ.INVOICE_CONCAT_SQL),
    (RJ.invoice_baskets_job, RJ.INVOICE_BASKETS_SQL),
    (RJ.customer_item_totals_job, RJ.CUSTOMER_ITEM_TOTALS_SQL),
    (RJ.customer_baskets_job, RJ.CUSTOMER_BASKETS_SQL),
    (RJ.binarize_holdings_job, RJ.BINARIZE_HOLDINGS_SQL),
    (RJ.clean_descriptions_job, RJ.CLEAN_DESCRIPTIONS_SQL),
    (RJ.exclude_stop_descriptions_job, RJ.EXCLUDE_STOP_DESCRIPTIONS_SQL),
    (RJ.split_items_job, RJ.SPLIT_ITEMS_SQL),
    (RJ.row_ordinals_job, RJ.ROW_ORDINALS_SQL),
    (RJ.item_index_job, RJ.ITEM_INDEX_SQL),
    (RJ.description_variants_job, RJ.DESCRIPTION_VARIANTS_SQL),
    (RJ.customer_item_ratings_job, RJ.CUSTOMER_ITEM_RATINGS_SQL),
    (RJ.invoice_summary_job, RJ.INVOICE_SUMMARY_SQL),
    (RJ.product_code_match_job, RJ.PRODUCT_CODE_MATCH_SQL),
    (RJ.duplicate_lines_job, RJ.DUPLICATE_LINES_SQL),
    (RJ.late_lines_job, RJ.LATE_LINES_SQL),
    (RJ.frequent_codes_job, RJ.FREQUENT_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_exact_against_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_only_lines_with_recurring_hashes_are_compared(spark):
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, "A"), (6, None)]
    lines = spark.createDataFrame(rows, "line_no long, text string").select(
        "line_no", *[F.col("text").alias(c) for c in RJ.TEXT_COLUMNS])
    found = RJ.duplicate_lines(lines)
    assert sorted(tuple(r) for r in found.select("first_line_no", "n_copies", "extra").collect()) == [(1, 2, 1), (4, 2, 1)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
