"""Recommender jobs: current ratings, baselines and ALS matrix factorisation.

Ratings come either from the explicit rating feed or, for the purchase-based
report, from positive net quantities per customer and product code. Train and
test sides are assigned by a seeded hash of the pair, so they do not depend on
partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators import ratings as RT
from cartwheel.operators.sampling import hashed_fold
from cartwheel.plans.retail import customer_item_ratings
from cartwheel.session import save_tables, stored, work_path
from cartwheel.sources.tables import item_ratings, retail_lines

RANK = 10
ITERATIONS = 5
REGULARISATION = 0.01
SEED = 24
TOP_K = 10
# Settings that the search tries, and the folds that it tries them on.
RANKS = (10, 20)
REGULARISATIONS = (0.01, 0.1)
FOLDS = 3
# Ratings that one block of the factorisation holds, which bounds a task's memory.
RATINGS_PER_BLOCK = 1_000_000


def als(rank: int = RANK, max_iter: int = ITERATIONS, reg: float = REGULARISATION, seed: int = SEED) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="CustomerID",
               itemCol="StockID", ratingCol="rating", coldStartStrategy="drop", implicitPrefs=False)


def split(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    return ratings.where(RT.is_train()), ratings.where(~RT.is_train())


def sized(estimator: ALS, ratings: DataFrame) -> ALS:
    """``estimator`` with enough blocks for the number of ratings."""
    return estimator.setNumBlocks(max(10, math.ceil(ratings.count() / RATINGS_PER_BLOCK)))


def fit(train: DataFrame) -> ALSModel:
    data = train.select("CustomerID", "StockID", F.col("rating").cast("float").alias("rating"))
    return sized(als(), data).fit(data)


@dataclass
class Search:
    candidates: DataFrame
    best_model: ALSModel


def search(train: DataFrame, test: DataFrame, ranks=RANKS, regularisations=REGULARISATIONS, parallelism: int = 4) -> Search:
    """Choose rank and regularisation by cross-validated error, and refit the best on all of ``train``.

    Folds follow from a seeded hash of customer and product. Pairs whose customer or product is
    missing in the other folds can't be scored. One row per candidate: ``position``, ``rank``,
    ``regularisation``, ``n_scored`` pairs, ``cv_rmse`` (mean of the folds' errors), ``best`` and
    ``test_rmse``, the error of the refitted best on ``test``, NULL for the others.
    """
    fold = hashed_fold(SEED, FOLDS, *RT.PAIR)
    data = stored(train.select(*RT.PAIR, F.col("rating").cast("float").alias("rating"), fold.alias("fold")), "training_ratings")
    estimator = sized(als(), data)
    grid = ParamGridBuilder().addGrid(estimator.rank, list(ranks)).addGrid(estimator.regParam, list(regularisations)).build()
    error = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    model = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=error, numFolds=FOLDS, foldCol="fold",
                           parallelism=parallelism, seed=SEED).fit(data)
    best = min(range(len(grid)), key=lambda i: (model.avgMetrics[i], i))
    # A pair is scored if its customer and its product each have a rating in another fold.
    known = data
    for c in RT.PAIR:
        folds = data.groupBy(c).agg(F.min("fold").alias("low"), F.max("fold").alias("high"))
        known = known.join(folds, c).where("low != fold OR high != fold").drop("low", "high")
    n, test_error = known.count(), error.evaluate(predict(model.bestModel, test))
    rows = [(i, p[estimator.rank], p[estimator.regParam], n, float(model.avgMetrics[i]), i == best, test_error if i == best else None)
            for i, p in enumerate(grid)]
    return Search(train.sparkSession.createDataFrame(
        rows, "position int, rank int, regularisation double, n_scored long, cv_rmse double, best boolean, test_rmse double"),
        model.bestModel)


def factors(model: ALSModel) -> DataFrame:
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("int"), "features")
    return users.unionByName(items)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Predicted rating for pairs whose customer and product were both trained."""
    return model.transform(pairs).select("CustomerID", "StockID", "rating", "prediction")


def baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test RMSE of the global training mean and of per-item training means."""
    mu = F.lit(train.agg(F.avg("rating")).first()[0]).cast("double")
    items = train.groupBy("StockID").agg(F.avg("rating").alias("item_mu"))
    t = test.join(items, "StockID", "left")
    err_g = mu - F.col("rating")
    err_i = F.coalesce(F.col("item_mu"), mu) - F.col("rating")
    agg = t.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err_g * err_g)).alias("g"),
                F.sqrt(F.avg(err_i * err_i)).alias("i"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("global_mean").alias("predictor"), F.col("n").alias("n_test"), F.col("g").alias("rmse")),
        F.struct(F.lit("item_mean").alias("predictor"), F.col("n").alias("n_test"), F.col("i").alias("rmse")),
    )).alias("r")).select("r.*")


def top_unrated(model: ALSModel, train: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per trained customer, the ``k`` trained products with the highest predicted
    rating among those the customer has not rated, ties to the smaller StockID.

    A customer with r rated products is sure of k others among the best k + r.
    Customers are ranked in classes of r, each up to four times the one before,
    so the candidates stay in proportion to the ratings.
    """
    rated = train.select("CustomerID", "StockID")
    size = F.ceil(F.log2(F.count("StockID")) / 2).cast("int")
    per_user = rated.groupBy("CustomerID").agg(size.alias("size")).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = [r["size"] for r in per_user.select("size").distinct().collect()]  # at most 16 values
    if not sizes:
        return train.sparkSession.createDataFrame([], "CustomerID int, rank int, StockID int, prediction float")
    cands = reduce(DataFrame.unionByName, [
        model.recommendForUserSubset(per_user.where(F.col("size") == s).select("CustomerID"), k + 4 ** s)
        for s in sizes])
    flat = cands.select("CustomerID", F.explode("recommendations").alias("r")) \
        .select("CustomerID", F.col("r.StockID").alias("StockID"), F.col("r.rating").alias("prediction"))
    unrated = flat.join(rated, ["CustomerID", "StockID"], "left_anti")
    order = Window.partitionBy("CustomerID").orderBy(F.desc("prediction"), "StockID")
    ranked = unrated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("CustomerID", F.col("rank").cast("int"), "StockID", "prediction")


def purchase_report(lines: DataFrame, out: str | None = None) -> DataFrame:
    """Ratings from purchases, ALS on the hashed 80%, held-out RMSE and coverage.

    The ratings and the fitted model are saved under ``out``.
    """
    ratings = customer_item_ratings(lines).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = split(ratings)
    model = fit(train)
    out = save_tables(lines.sparkSession, "recommender_report", {"ratings": ratings}, out)
    model.save(f"{out}/model")
    scored = predict(model, test)
    mu = F.lit(train.agg(F.avg("rating")).first()[0]).cast("double")
    err = F.col("prediction").cast("double") - F.col("rating")
    base = mu - F.col("rating")
    s = scored.agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(err * err)).alias("rmse"),
                   F.sqrt(F.avg(base * base)).alias("baseline_rmse")).first()
    c = ratings.agg(F.count(F.lit(1)).alias("n_ratings"), F.count_if(~RT.is_train()).alias("n_test")).first()
    ratings.unpersist()
    row = [(c["n_ratings"], c["n_test"], s["n_scored"], s["rmse"], s["baseline_rmse"])]
    return lines.sparkSession.createDataFrame(
        row, "n_ratings bigint, n_test bigint, n_scored bigint, rmse double, baseline_rmse double")


# Jobs over the tables in a folder.

def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return RT.current_ratings(item_ratings(spark, root))


def latest_upsert_job(spark, root, batches: int = 3):
    """Merge the feed in ``batches`` rating_id ranges; the result is the full merge."""
    feed = item_ratings(spark, root)
    store = work_path(spark, "ratings_current")
    bounds = feed.agg(F.min("rating_id"), F.max("rating_id")).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return RT.current(feed)
    step = (hi - lo) // batches + 1
    for b in range(batches):
        part = feed.where((F.col("rating_id") >= lo + b * step) & (F.col("rating_id") < lo + (b + 1) * step))
        RT.upsert(store, part, b)
    return RT.read_store(spark, store)


def split_job(spark, root):
    return RT.with_side(_ratings(spark, root))


def baseline_job(spark, root):
    train, test = split(_ratings(spark, root))
    return baselines(train, test)


def fitted(spark: SparkSession, root: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    ratings = _ratings(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = split(ratings)
    return fit(train), train, test


def als_fit_job(spark, root, out: str | None = None):
    """The factors of customers and products; the model is saved as ``out``."""
    model, _, _ = fitted(spark, root)
    model.save(out or work_path(spark, "models", "als"))
    return factors(model)


def als_predict_job(spark, root):
    model, _, test = fitted(spark, root)
    return predict(model, test)


def als_top_job(spark, root):
    model, train, _ = fitted(spark, root)
    return top_unrated(model, train)


def search_job(spark, root, out: str | None = None):
    """The candidates for the recommender; they and the chosen model are saved under ``out``."""
    found = search(*split(stored(_ratings(spark, root), "ratings")))
    out = save_tables(spark, "recommender_search", {"candidates": found.candidates}, out)
    found.best_model.save(f"{out}/model")
    return found.candidates


def recommender_report_job(spark, root, out: str | None = None):
    return purchase_report(retail_lines(spark, root), out)


def quality_report(feed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Counts of re-deliveries, NULL and out-of-range ratings, re-rated pairs,
    late events and events for unknown products."""
    from cartwheel.operators.scan import prefix
    n_rows = feed.agg(F.count(F.lit(1)).alias("n_rows"))
    ev = RT.events(feed).persist(StorageLevel.MEMORY_AND_DISK)
    r = F.col("rating")
    bad = (r < 1) | (r > 5) | ((r * 2) != F.floor(r * 2))
    known = catalogue.select("StockID").distinct().withColumn("_known", F.lit(True))
    basic = ev.join(known, "StockID", "left").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(r.isNull()).alias("n_null_rating"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("n_out_of_range"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown_product"),
    )
    rerated = ev.groupBy(*RT.PAIR).agg(F.count(F.lit(1)).alias("c")).agg(
        F.count_if(F.col("c") >= 2).alias("n_rerated_pairs"))
    scanned = prefix(ev.select("rating_id", "rated_at"), "rating_id",
                     {"_prior": (F.col("rated_at"), "max")})
    late = scanned.agg(F.count_if(F.col("rated_at") < F.col("_prior")).alias("n_late"))
    vals = {**n_rows.first().asDict(), **basic.first().asDict(), **rerated.first().asDict(),
            **late.first().asDict()}
    cols = ["n_rows", "n_redelivered", "n_events", "n_null_rating", "n_out_of_range",
            "n_rerated_pairs", "n_late", "n_unknown_product"]
    vals["n_redelivered"] = vals["n_rows"] - vals["n_events"]
    return feed.sparkSession.createDataFrame([tuple(vals[c] for c in cols)],
                                             ", ".join(f"{c} bigint" for c in cols))


def quality_report_job(spark, root):
    from cartwheel.sources.tables import products
    return quality_report(item_ratings(spark, root), products(spark, root))


# Reference SQL (DuckDB dialect) for the exact rating-feed jobs.

_CURRENT = """
WITH e AS (SELECT DISTINCT * FROM item_ratings),
c AS (SELECT *, row_number() OVER (PARTITION BY CustomerID, StockID ORDER BY rated_at DESC, rating_id DESC) AS rn,
             count(*) OVER (PARTITION BY CustomerID, StockID) AS n_events FROM e)
SELECT CustomerID, StockID, rating, rated_at, rating_id, n_events FROM c WHERE rn = 1"""

_SIDE = ("CASE WHEN CAST('0x' || substr(md5('24:' || CAST(CustomerID AS VARCHAR) || ':' || CAST(StockID AS VARCHAR)),"
         " 1, 8) AS BIGINT) >= 0.8 * 4294967296 THEN 'test' ELSE 'train' END")

LATEST_UPSERT_SQL = _CURRENT

RATINGS_SPLIT_SQL = f"""
SELECT CustomerID, StockID, rating, {_SIDE} AS side FROM ({_CURRENT}) WHERE rating IS NOT NULL"""

BASELINE_RMSE_SQL = f"""
WITH s AS ({RATINGS_SPLIT_SQL}),
mu AS (SELECT avg(rating) AS mu FROM s WHERE side = 'train'),
im AS (SELECT StockID, avg(rating) AS item_mu FROM s WHERE side = 'train' GROUP BY StockID),
t AS (SELECT s.rating, mu.mu, coalesce(im.item_mu, mu.mu) AS item_mu
      FROM s LEFT JOIN im USING (StockID), mu WHERE s.side = 'test')
SELECT 'global_mean' AS predictor, count(*) AS n_test, sqrt(avg((mu - rating) ^ 2)) AS rmse FROM t
UNION ALL
SELECT 'item_mean', count(*), sqrt(avg((item_mu - rating) ^ 2)) FROM t"""

QUALITY_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM item_ratings),
l AS (SELECT *, max(rated_at) OVER (ORDER BY rating_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM e)
SELECT (SELECT count(*) FROM item_ratings) AS n_rows,
       (SELECT count(*) FROM item_ratings) - count(*) AS n_redelivered,
       count(*) AS n_events,
       count_if(rating IS NULL) AS n_null_rating,
       count_if(rating < 1 OR rating > 5 OR rating * 2 <> floor(rating * 2)) AS n_out_of_range,
       (SELECT count(*) FROM (SELECT 1 FROM e GROUP BY CustomerID, StockID HAVING count(*) >= 2)) AS n_rerated_pairs,
       count_if(rated_at < prior) AS n_late,
       count_if(StockID NOT IN (SELECT StockID FROM products)) AS n_unknown_product
FROM l"""
