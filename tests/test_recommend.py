import pytest
from pyspark.sql import functions as F

from cartwheel.operators import ratings as RT
from cartwheel.plans import recommend as RJ
from cartwheel.sources.tables import item_ratings
from compare import assert_same, duck

EXACT = [
    (RJ.latest_upsert_job, RJ.LATEST_UPSERT_SQL),
    (RJ.split_job, RJ.RATINGS_SPLIT_SQL),
    (RJ.baseline_job, RJ.BASELINE_RMSE_SQL),
    (RJ.quality_report_job, RJ.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_exact_against_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_upsert_is_independent_of_batching(spark, sf001, tmp_path):
    feed = item_ratings(spark, sf001)
    want = RT.current(feed)
    # The same feed cut into uneven batches, with one batch repeated (a rerun).
    cuts = [(0, 100), (100, 101), (101, 900), (900, 10**9)]
    store = str(tmp_path / "store")
    for i, (lo, hi) in enumerate(cuts):
        RT.upsert(store, feed.where((F.col("rating_id") >= lo) & (F.col("rating_id") < hi)), i)
    RT.upsert(store, feed.where((F.col("rating_id") >= 101) & (F.col("rating_id") < 900)), 2)
    got = RT.read_store(spark, store)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_event_never_replaces_newer(spark, tmp_path):
    rows = [(1, 7, 3, 4.0, "2025-01-02 00:00:00"), (2, 7, 3, 1.0, "2025-01-01 00:00:00"),
            (2, 7, 3, 1.0, "2025-01-01 00:00:00"), (3, 7, 3, None, "2025-01-03 00:00:00")]
    feed = spark.createDataFrame(rows, "rating_id long, CustomerID int, StockID int, rating double, rated_at string") \
        .withColumn("rated_at", F.to_timestamp("rated_at"))
    first = RT.current(feed.where("rating_id < 3")).first()
    assert (first.rating, first.rating_id, first.n_events) == (4.0, 1, 2)
    last = RT.current(feed).first()
    assert last.rating is None and last.n_events == 3


def test_als_beats_mean_on_planted_low_rank_ratings(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    rows = [(u, i, (1 + u % 5) * (1 + i % 4) / 4.0) for u in range(60) for i in range(40)]
    ratings = spark.createDataFrame(rows, "CustomerID int, StockID int, rating double")
    train, test = RJ.split(ratings)
    model = RJ.fit(train)
    scored = RJ.predict(model, test)
    rmse = RegressionEvaluator(labelCol="rating", predictionCol="prediction").evaluate(scored)
    mean = train.agg(F.avg("rating")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert rmse < base / 2
    # Predictions are dot products of the stored factors.
    u = {r.id: r.features for r in model.userFactors.collect()}
    v = {r.id: r.features for r in model.itemFactors.collect()}
    for r in scored.limit(20).collect():
        assert r.prediction == pytest.approx(sum(a * b for a, b in zip(u[r.CustomerID], v[r.StockID])), rel=1e-4)


def test_top_recommendations_skip_rated_items(spark, sf001):
    out = RJ.als_top_job(spark, sf001)
    train, _ = RJ.split(RJ._ratings(spark, sf001))
    assert out.join(train, ["CustomerID", "StockID"]).count() == 0
    assert out.groupBy("CustomerID").count().where("count > 10").count() == 0


def test_top_recommendations_equal_all_scores_ranked(spark):
    # Customer 0 rated every product, customer u every (u + 1)-th one.
    rows = [(u, i, (1 + u % 5) * (1 + i % 7) / 7.0) for u in range(12) for i in range(0, 70, u + 1)]
    train = spark.createDataFrame(rows, "CustomerID int, StockID int, rating double")
    model = RJ.fit(train)
    got = {}
    for r in RJ.top_unrated(model, train, 10).orderBy("CustomerID", "rank").collect():
        got.setdefault(r.CustomerID, []).append(r.prediction)
    items = {r.id: r.features for r in model.itemFactors.collect()}
    rated = {(u, i) for u, i, _ in rows}
    for user in model.userFactors.collect():
        scores = sorted((sum(a * b for a, b in zip(user.features, f)) for i, f in items.items()
                         if (user.id, i) not in rated), reverse=True)[:10]
        assert got.get(user.id, []) == pytest.approx(scores, rel=1e-3, abs=1e-4)


def test_report_keeps_ratings_and_model(spark, sf001, tmp_path):
    from pyspark.ml.recommendation import ALSModel
    out = str(tmp_path / "report")
    row = RJ.recommender_report_job(spark, sf001, out).first()
    ratings = spark.read.parquet(f"{out}/ratings")
    assert ratings.count() == row.n_ratings
    scored = RJ.predict(ALSModel.load(f"{out}/model"), RJ.split(ratings)[1])
    assert scored.count() == row.n_scored


def test_search_prefers_the_lower_cross_validated_error(spark, sf01, tmp_path):
    rows = RJ.search_job(spark, sf01, str(tmp_path)).orderBy("position").collect()
    assert [(r["rank"], r.regularisation) for r in rows] == [(10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1)]
    best = min(rows, key=lambda r: (r.cv_rmse, r.position))
    assert [r.position for r in rows if r.best] == [best.position] == [r.position for r in rows if r.test_rmse is not None]
    train, test = RJ.split(RJ._ratings(spark, sf01).persist())
    fold = RJ.hashed_fold(24, 3, "CustomerID", "StockID")
    errors, n = [], 0
    for f in range(3):  # the first candidate once more, fold by fold
        scored = RJ.predict(RJ.fit(train.where(fold != f)), train.where(fold == f)).selectExpr(
            "count(*) AS n", "sqrt(avg(power(prediction - rating, 2))) AS e").first()
        errors, n = [*errors, scored.e], n + scored.n
    assert {r.n_scored for r in rows} == {n}
    assert rows[0].cv_rmse == pytest.approx(sum(errors) / 3, rel=0.05)
    model = RJ.ALSModel.load(f"{tmp_path}/model")
    again = RJ.predict(model, test).selectExpr("sqrt(avg(power(prediction - rating, 2)))").first()[0]
    assert best.test_rmse == pytest.approx(again) and model.rank == best["rank"]
