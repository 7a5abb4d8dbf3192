"""Failure classifiers and the cross-validated search between them.

The three model families are MLlib estimators. A single ``Pipeline`` whose
stages are supplied by each parameter map lets one ``CrossValidator`` search
across families; folds come from a hashed column so they do not depend on
partitioning. Training data is persisted once and reused by all fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import RFormula, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.readings import FEATURES, LABEL

SEED = 24
LOGISTIC_REGULARISATION = (0.01, 0.04)
LOGISTIC_MIX = (0.1, 0.4)
LOGISTIC_ITERATIONS = 10
FOREST_TREES = 50
NAIVE_BAYES_SMOOTHING = (0.4, 1.0)


def formula(label: str = LABEL, features=FEATURES) -> str:
    return f"{label} ~ {' + '.join(features)}"


def featurize(df: DataFrame, label: str = LABEL, features=FEATURES) -> DataFrame:
    """Add ``features`` (vector) and ``label`` (double) from an additive formula."""
    return RFormula(formula=formula(label, features)).fit(df).transform(df)


def assemble(df: DataFrame, label: str = LABEL, features=FEATURES) -> DataFrame:
    """Same vector as ``featurize`` without fitting a formula (numeric inputs only)."""
    out = VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
    return out.withColumn("label", F.col(label).cast("double"))


def logistic(reg: float, mix: float, max_iter: int = LOGISTIC_ITERATIONS) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=mix)


def forest(trees: int = FOREST_TREES, seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, maxDepth=5, impurity="gini", bootstrap=True, seed=seed)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    return NaiveBayes(smoothing=smoothing, modelType="multinomial")


@dataclass(frozen=True)
class Candidate:
    label: str
    estimator: object


def candidates(seed: int = SEED) -> list[Candidate]:
    """The seven candidates in search order, labelled by class and grid values."""
    out = [
        Candidate(f"LogisticRegression[{r}, {m}]", logistic(r, m))
        for r in LOGISTIC_REGULARISATION
        for m in LOGISTIC_MIX
    ]
    out.append(Candidate("RandomForestClassifier[]", forest(seed=seed)))
    out += [Candidate(f"NaiveBayes[{s}]", naive_bayes(s)) for s in NAIVE_BAYES_SMOOTHING]
    return out


def evaluator(score: str = "probability") -> BinaryClassificationEvaluator:
    """Exact (unbinned) area under ROC of ``score`` against ``label``."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label",
                                         metricName="areaUnderROC", numBins=0)


def fold_balance(df: DataFrame, fold_col: str = "fold", label: str = "label", folds: int = 3) -> DataFrame:
    """Rows, positives and negatives per fold; ``ok`` when both classes occur."""
    spark = df.sparkSession
    all_folds = spark.range(folds).select(F.col("id").cast("int").alias(fold_col))
    counts = df.groupBy(fold_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("n_pos"),
        F.count_if(F.col(label) == 0).alias("n_neg"),
    )
    return (
        all_folds.join(F.broadcast(counts), fold_col, "left")
        .na.fill(0, ["n", "n_pos", "n_neg"])
        .withColumn("ok", (F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    )


def check_folds(df: DataFrame, fold_col: str = "fold", label: str = "label", folds: int = 3) -> None:
    """Raise before any fit when a fold lacks one of the classes."""
    bad = [r[fold_col] for r in fold_balance(df, fold_col, label, folds).where(~F.col("ok")).collect()]
    if bad:
        raise ValueError(f"cross-validation folds {bad} lack a class; the area would be meaningless")


@dataclass
class SearchResult:
    leaderboard: DataFrame
    best_model: PipelineModel
    best_label: str
    worst_label: str


def search(train: DataFrame, fold_col: str = "fold", score: str = "probability",
           seed: int = SEED, parallelism: int = 4, folds: int = 3) -> SearchResult:
    """Cross-validate the seven candidates and refit the best on all of ``train``.

    ``train`` must carry ``features``, ``label`` and an integer fold column.
    The leaderboard has one row per candidate: position, model, metric and
    best/worst flags; the lowest position wins ties.
    """
    spark: SparkSession = train.sparkSession
    check_folds(train, fold_col, "label", folds)
    cands = candidates(seed)
    pipeline = Pipeline(stages=[])
    grid = []
    for c in cands:
        grid += ParamGridBuilder().baseOn({pipeline.stages: [c.estimator]}).build()
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator(score),
                        foldCol=fold_col, numFolds=folds, parallelism=parallelism, seed=seed)
    data = train.select("features", "label", fold_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = cv.fit(data)
    finally:
        data.unpersist()
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    worst = min(range(len(metrics)), key=lambda i: (metrics[i], i))
    rows = [(i, c.label, float(metrics[i]), i == best, i == worst) for i, c in enumerate(cands)]
    board = spark.createDataFrame(
        rows, "position int, model string, metric double, best boolean, worst boolean"
    )
    return SearchResult(board, model.bestModel, cands[best].label, cands[worst].label)


def failure_probability(scored: DataFrame, col: str = "probability") -> DataFrame:
    """Replace the probability vector with the probability of class 1."""
    return scored.withColumn(col, vector_to_array(F.col(col)).getItem(1))


def class_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row of confusion-matrix cells for 0/1 label and prediction."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def label_areas(counts: DataFrame) -> DataFrame:
    """ROC and PR areas of a 0/1 classifier from its confusion cells.

    ROC = (1 + r - f) / 2 and PR = r*p + (1 - r)(p + pi) / 2; with no predicted
    positives ROC is 0.5 and PR is pi; with no actual positives both are 0.
    """
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    pos, neg, n = tp + fn, fp + tn, tp + fp + fn + tn
    r = tp / pos
    f = F.when(neg > 0, fp / neg).otherwise(F.lit(0.0))
    p = tp / (tp + fp)
    pi = pos / n
    roc = (F.when(pos == 0, F.lit(0.0)).when(tp + fp == 0, F.lit(0.5))
           .otherwise((F.lit(1.0) + r - f) / 2))
    pr = (F.when(pos == 0, F.lit(0.0)).when(tp + fp == 0, pi)
          .otherwise(r * p + (F.lit(1.0) - r) * (p + pi) / 2))
    return counts.withColumn("auc_roc", roc).withColumn("auc_pr", pr)
