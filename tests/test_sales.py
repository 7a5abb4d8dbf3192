import datetime as dt
import random

import pytest
from compare import assert_same, duck

from cartwheel.operators.matching import latest_match
from cartwheel.operators.ranking import with_rank_scores
from cartwheel.plans import retail, sales

LINES = ("line_no long, InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, "
         "UnitPrice string, CustomerID string, Country string")


@pytest.mark.parametrize("job, sql", [
    (sales.return_matching_job, sales.RETURN_MATCHING_SQL), (sales.customer_value_job, sales.CUSTOMER_VALUE_SQL),
    (sales.sales_report_job, sales.SALES_REPORT_SQL), (sales.customer_retention_job, sales.CUSTOMER_RETENTION_SQL)])
def test_exact_against_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql, digits=4)


def curated(spark, rows):
    """Lines from (invoice, code, quantity, date, price, customer); line numbers follow the order."""
    return retail.curate(spark.createDataFrame(
        [(i, inv, code, "", q, day, price, who, "France") for i, (inv, code, q, day, price, who) in enumerate(rows)], LINES))


def test_return_finds_the_latest_purchase_that_is_large_enough(spark):
    lines = curated(spark, [
        ("1", "a1", "5", "1/1/2025 10:00", "1", "7"), ("2", " A1", "9", "1/2/2025 10:00", "1", "7.0"),
        ("3", "A1", "2", "1/3/2025 10:00", "1", "7"), ("4", "A1", "9", "1/9/2025 10:00", "1", "7"),
        ("5", "A1", "9", "1/3/2025 10:00", "1", "8"), ("C6", "a1 ", "-5", "1/3/2025 10:00", "1", "7"),
        ("C7", "A1", "-2", "1/3/2025 10:00", "1", "7"), ("C8", "A1", "-10", "1/9/2025 10:00", "1", "7"),
        ("C9", "", "-1", "1/9/2025 10:00", "1", "7"), ("C10", "A1", "-1", "1/9/2025 10:00", "1", ""), ("C11", "A1", "-1", "?", "1", "7"),
        ("12", "A1", "9", "1/9/2025 10:00", "1", "7"), ("C13", "A1", "-2147483648", "1/9/2025 10:00", "1", "7"),
        ("C14", "A1", "-9", "1/9/2025 10:00", "1", "7")])
    found = {r.line_no: (r.purchase_line_no, r.purchase_invoice) for r in sales.match_returns(lines).collect()}
    none = (None, None)
    assert found == {5: (1, "2"), 6: (2, "3"), 7: none, 8: none, 9: none, 10: none, 12: none, 13: (11, "12")}


def test_latest_match_equals_trying_all_pairs(spark):
    r = random.Random(4)
    start = dt.datetime(2025, 1, 1)

    def rows(n, first):
        return [(r.choice("aaaaab") if r.random() < 0.95 else None, start + dt.timedelta(hours=r.randint(0, 60)), r.randint(0, 70), first + i)
                for i in range(n)]
    wanted, offered = rows(150, 0), rows(400, 1000)
    schema = "k string, t timestamp, n long, id long"
    out = latest_match(spark.createDataFrame(wanted, schema), spark.createDataFrame(offered, schema), ["k"], "t", "n", "id")
    want = {}
    for k, t, n, i in wanted:
        fits = [(pt, pi) for pk, pt, pn, pi in offered if k is not None and pk == k and pt <= t and pn >= n > 0]
        want[i] = max(fits)[1] if fits else None
    assert {r.id: r.match and r.match.id for r in out.collect()} == want


def test_equal_values_score_alike(spark):
    values = [1] * 40 + [2] * 5 + list(range(3, 58))
    out = with_rank_scores(spark.createDataFrame([(v,) for v in values], "v long"), {"s": sales.F.col("v")}).collect()
    assert {r.v: r.s for r in out} == {v: 1 + 5 * sum(x < v for x in values) // len(values) for v in values}
    assert with_rank_scores(spark.createDataFrame([], "v long"), {"s": sales.F.col("v")}).count() == 0


def test_subtotals_count_an_invoice_once(spark):
    lines = curated(spark, [("1", "A", "2", "1/5/2025 1:00", "1.5", "7"), ("1", "B", "1", "2/5/2025 1:00", "1", "7"),
                            ("C2", "A", "-1", "2/6/2025 1:00", "1.5", ""), ("3", "A", "x", "2/6/2025 1:00", "1", "9")])
    out = {(str(r.month), r.country): tuple(r)[2:] for r in sales.sales_report(lines).collect()}
    total = (4.0, -1.5, 2, 1)
    assert out[("None", None)] == out[("None", "France")] == total
    assert out[("2025-01-01", None)] == (3.0, 0.0, 1, 1) and out[("2025-02-01", "France")] == (1.0, -1.5, 2, 1) and len(out) == 6
    assert sales.sales_report(lines.where("false")).count() == 0
