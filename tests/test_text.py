import math

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import text as T


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_text_to_int(spark):
    vals = ["12", "C12", "", "17850.0", " 7 ", "2.9", "3000000000", "-2.9", "1e2", None]
    got = [r[0] for r in one_col(spark, vals).select(T.int_text("v")).collect()]
    assert got == [12, None, None, 17850, 7, 2, None, -2, 100, None]


def test_text_to_number_never_nan(spark):
    vals = ["12", " 3 ", "12.5", "1e2", "-4", "NA", "NaN", "1,25", ""]
    got = [r[0] for r in one_col(spark, vals).select(T.num_text("v")).collect()]
    assert got == [12.0, 3.0, 12.5, 100.0, -4.0, None, None, None, None]


def test_code_normalisation_handles_unicode_space(spark):
    vals = ["  84  029 ", "84 029", "84\t029", "AbC"]
    got = [r[0] for r in one_col(spark, vals).select(T.norm_code("v")).collect()]
    assert got == ["84 029", "84 029", "84 029", "abc"]


def test_white_space_of_plain_and_other_texts(spark):
    vals = ["  a   b ", "a b", "a\t b\x1cc", "\u2003é \xa0 b\n", "é  b", "", " ", "\t", None]
    rows = one_col(spark, vals).select(T.collapse_ws("v"), T.split_ws("v")).collect()
    assert [tuple(r) for r in rows] == [(None, None) if v is None else (" ".join(v.split()), v.split()) for v in vals]


def test_stop_words_and_small_numbers(spark):
    got = one_col(spark, ["set of 12 red RED mug mug 100 07", "   ", "of"]) \
        .select(T.clean_description("v")).collect()
    assert [r[0] for r in got] == ["RED mug mug 100 07", "", ""]


def test_binarize(spark):
    from cartwheel.operators.baskets import held
    vals = [-3.0, 0.0, 0.5, 1.0, 12.0, float("nan")]
    got = [r[0] for r in one_col(spark, vals, "double").select(held(F.col("v"))).collect()]
    assert got == [0, 0, None, 1, 1, None]


def test_invoice_dates_parse_in_utc(spark):
    got = one_col(spark, ["1/5/2025 1:02", "12/25/2025 13:02", "2025-01-01", ""]) \
        .select(F.date_format(T.invoice_ts("v"), "yyyy-MM-dd HH:mm")).collect()
    assert [r[0] for r in got] == ["2025-01-05 01:02", "2025-12-25 13:02", None, None]


@pytest.mark.parametrize("n", [1, 7, 1000])
def test_ordinals_are_dense(spark, n):
    from cartwheel.operators.scan import ordinals
    df = spark.range(n).select((F.col("id") * 3 + 5).alias("line_no"))
    got = sorted((r.line_no, r.ordinal) for r in ordinals(df, "line_no", buckets=16).collect())
    assert got == [(i * 3 + 5, i) for i in range(n)]
