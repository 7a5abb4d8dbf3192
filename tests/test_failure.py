import pytest
from pyspark.sql import functions as F

from cartwheel.plans import failure as FJ
from cartwheel.sources.tables import machine_readings
from compare import assert_same, duck

EXACT = [
    (FJ.minimum_slice_job, FJ.MINIMUM_SLICE_SQL),
    (FJ.hashed_split_job, FJ.HASHED_SPLIT_SQL),
    (FJ.split_counts_job, FJ.SPLIT_COUNTS_SQL),
    (FJ.training_cap_job, FJ.TRAINING_CAP_SQL),
    (FJ.formula_features_job, FJ.FORMULA_FEATURES_SQL),
    (FJ.fold_balance_job, FJ.FOLD_BALANCE_SQL),
    (FJ.readings_rename_job, FJ.READINGS_RENAME_SQL),
    (FJ.feature_roc_auc_job, FJ.FEATURE_ROC_AUC_SQL),
    (FJ.label_check_job, FJ.LABEL_CHECK_SQL),
    (FJ.rate_by_type_job, FJ.RATE_BY_TYPE_SQL),
    (FJ.summary_job, FJ.READINGS_SUMMARY_SQL),
    (FJ.naive_bayes_job, FJ.NAIVE_BAYES_HOLDOUT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_exact_against_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_validate_matches_sql(spark, sf001):
    assert_same(FJ.validate(machine_readings(spark, sf001)), duck(sf001), FJ.VALIDATE_SQL)


def test_label_areas_hand_case(spark):
    from cartwheel.operators.classify import class_counts, label_areas
    rows = [(1.0, 1.0)] * 2 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 5
    df = spark.createDataFrame(rows, "prediction double, label double")
    r = label_areas(class_counts(df)).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 2, 5)
    assert r.auc_roc == pytest.approx(2 / 3)
    assert r.auc_pr == pytest.approx(0.6)
    zero = label_areas(class_counts(df.withColumn("prediction", F.lit(0.0)))).first()
    assert zero.auc_roc == pytest.approx(0.5)
    assert zero.auc_pr == pytest.approx(0.4)


def test_ranking_by_raw_score_keeps_areas_of_logistic_and_forest(spark, sf001):
    by_probability = {r.position: r for r in FJ.cross_validate_job(spark, sf001).collect()}
    by_raw_score = {r.position: r for r in FJ.cross_validate_raw_job(spark, sf001).collect()}
    assert len(by_raw_score) == 7 and by_raw_score.keys() == by_probability.keys()
    for position in sorted(by_raw_score)[:5]:  # the others are naive Bayes, whose log scores rank differently
        assert by_raw_score[position].metric == pytest.approx(by_probability[position].metric, abs=1e-9)
    for flag, choose in (("best", max), ("worst", min)):
        wanted = choose(r.metric for r in by_raw_score.values())
        assert [r.metric for r in by_raw_score.values() if r[flag]] == [wanted]
