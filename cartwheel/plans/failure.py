"""Failure-classification jobs over machine readings.

The shipped workload: rename and clean readings, split them by a seeded hash of
the reading id, search seven classifiers by 3-fold cross-validation, refit the
winner and report its held-out class counts and areas. The other jobs here are
the pieces of that path exposed on their own, plus profiling and screening
reports over the same table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import classify as C
from cartwheel.operators import readings as R
from cartwheel.operators.metrics import exact_auc_by_group
from cartwheel.session import save_tables


def in_training_order(df: DataFrame) -> DataFrame:
    """Fix the partitioning and row order of model input.

    Tree bootstraps draw per partition, so a stable layout makes repeated fits
    of the forest agree.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, "udi").sortWithinPartitions("udi")


def renamed(raw: DataFrame) -> DataFrame:
    """Readings with the short column names; other columns as given."""
    return R.rename(raw)


def formula_features(raw: DataFrame) -> DataFrame:
    """udi, the five features as an array of doubles, and the label."""
    df = C.featurize(R.model_readings(raw))
    return df.select("udi", vector_to_array("features").alias("features"), "label")


def hashed_split(raw: DataFrame) -> DataFrame:
    """One row per udi with side 'train' or 'test'."""
    df = R.distinct_readings(raw).select("udi").distinct()
    return df.withColumn("side", F.when(R.is_train(), "train").otherwise("test"))


def split_counts(raw: DataFrame) -> DataFrame:
    """Readings per side; both sides always appear."""
    side = hashed_split(raw)
    counts = side.agg(F.count_if(F.col("side") == "train").alias("train"),
                      F.count_if(F.col("side") == "test").alias("test"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train").alias("n")),
        F.struct(F.lit("test").alias("split"), F.col("test").alias("n")),
    )).alias("s")).select("s.*")


def training_rows(raw: DataFrame) -> DataFrame:
    """Usable, distinct training readings."""
    return R.model_readings(raw).where(R.is_train())


def test_rows(raw: DataFrame) -> DataFrame:
    return R.model_readings(raw).where(~R.is_train())


def training_cap(raw: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` training readings with the smallest udi."""
    return training_rows(raw).select("udi", "target").orderBy("udi").limit(n)


def _fit_score(raw: DataFrame, estimator) -> DataFrame:
    train = C.assemble(in_training_order(training_rows(raw)))
    test = C.assemble(test_rows(raw))
    model = estimator.fit(train)
    scored = C.failure_probability(model.transform(test))
    return scored.select("udi", "label", "probability", "prediction")


def naive_bayes_model(raw: DataFrame, smoothing: float = 1.0) -> DataFrame:
    return _fit_score(raw, C.naive_bayes(smoothing))


def logistic_model(raw: DataFrame, reg: float = 0.01, mix: float = 0.1) -> DataFrame:
    return _fit_score(raw, C.logistic(reg, mix))


def forest_model(raw: DataFrame, trees: int = C.FOREST_TREES, seed: int = C.SEED) -> DataFrame:
    return _fit_score(raw, C.forest(trees, seed))


def _cv_input(raw: DataFrame, max_rows: int | None) -> DataFrame:
    train = training_rows(raw)
    if max_rows is not None:
        train = train.orderBy("udi").limit(max_rows)
    return C.assemble(in_training_order(train)).withColumn("fold", R.fold())


def fold_balance(raw: DataFrame) -> DataFrame:
    return C.fold_balance(_cv_input(raw, None).select("fold", "label")).select(
        "fold", "n", "n_pos", "n_neg", "ok")


def model_search(raw: DataFrame, score: str = "probability", max_rows: int | None = None,
                 parallelism: int = 4) -> C.SearchResult:
    return C.search(_cv_input(raw, max_rows), score=score, parallelism=parallelism)


def cross_validate(raw: DataFrame, score: str = "probability", max_rows: int | None = None) -> DataFrame:
    """Leaderboard of the seven candidates by mean fold area of ``score``."""
    return model_search(raw, score, max_rows).leaderboard


def held_out_report(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Held-out class counts and 0/1 areas of a fitted model."""
    scored = model.transform(C.assemble(test_rows(raw)))
    counts = C.label_areas(C.class_counts(scored))
    return counts.select(
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("test_rows"),
        (F.col("tp") + F.col("fn")).alias("actual_1"),
        (F.col("fp") + F.col("tn")).alias("actual_0"),
        (F.col("tp") + F.col("fp")).alias("predicted_1"),
        (F.col("fn") + F.col("tn")).alias("predicted_0"),
        F.col("auc_roc").alias("auc_roc_labels"),
        F.col("auc_pr").alias("auc_pr_labels"),
    )


def failure_model_report(raw: DataFrame, max_rows: int | None = None,
                         model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Choose the best classifier, refit it, and report held-out results.

    When ``model_path`` is given the refitted winner is saved there for the
    scoring jobs. The tables ``leaderboard`` and ``unusable_readings`` (those with
    a missing or negative feature) are saved under ``out``.
    """
    result = model_search(raw, max_rows=max_rows)
    if model_path:
        result.best_model.write().overwrite().save(model_path)
    unusable = R.distinct_readings(raw).where(~R.usable())
    save_tables(raw.sparkSession, "failure_report",
                {"leaderboard": result.leaderboard, "unusable_readings": unusable}, out)
    report = held_out_report(result.best_model, raw)
    return report.select(F.lit(result.best_label).alias("best_model"),
                         F.lit(result.worst_label).alias("worst_model"), "*")


def chosen_model(raw: DataFrame, model_path: str) -> PipelineModel:
    """The winner saved by ``failure_model_report``, chosen now if absent."""
    spark = raw.sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(model_path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        model_search(raw).best_model.write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def score_readings(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """udi, failure probability and 0/1 prediction; NULL for unusable rows.

    ``readings`` are renamed, distinct readings.
    """
    ok = readings.where(R.usable())
    bad = readings.where(~F.coalesce(R.usable(), F.lit(False)))
    scored = C.failure_probability(model.transform(C.assemble(ok)))
    good = scored.select("udi", "probability", F.col("prediction").cast("int").alias("prediction"))
    nulls = bad.select("udi", F.lit(None).cast("double").alias("probability"),
                       F.lit(None).cast("int").alias("prediction"))
    return good.unionByName(nulls)


def batch_scoring(raw: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Score every distinct reading with the chosen model and write the table."""
    model = chosen_model(raw, model_path)
    score_readings(model, R.distinct_readings(raw)).write.mode("overwrite").parquet(output_path)
    return raw.sparkSession.read.parquet(output_path)


def minimum_slice(raw: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Naive Bayes on the hashed training side; actual and predicted counts on the rest."""
    data = C.assemble(R.model_readings(raw)).withColumn("_train", R.is_train())
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    model = C.naive_bayes(smoothing).fit(data.where("_train"))
    scored = model.transform(data)
    test = ~F.col("_train")
    y, p = F.col("label"), F.col("prediction")
    return scored.agg(
        F.count_if("_train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.count_if(test & (y == 1)).alias("actual_1"),
        F.count_if(test & (y == 0)).alias("actual_0"),
        F.count_if(test & (p == 1)).alias("predicted_1"),
        F.count_if(test & (p == 0)).alias("predicted_0"),
    )


def feature_roc_auc(raw: DataFrame, features=R.FEATURES) -> DataFrame:
    """Exact ROC area of each raw measurement, under its name in the raw table, as a failure score."""
    given = {new: old for old, new in R.READING_RENAMES.items()}
    df = R.distinct_readings(raw)
    long = df.select(
        "target",
        F.explode(F.array(*[F.struct(F.lit(given.get(c, c)).alias("feature"), F.col(c).cast("double").alias("value"))
                            for c in features])).alias("f"),
    ).select("f.feature", "f.value", F.col("target").alias("label")).where(F.col("value").isNotNull())
    return exact_auc_by_group(long, "feature", "value", "label")


def failure_type_label_check(raw: DataFrame) -> DataFrame:
    """The reported failure type used as a 0/1 prediction of the label."""
    df = R.distinct_readings(raw).select(
        F.col("target").alias("label"),
        F.when(F.lower(F.trim(F.col("fail_type"))) == "no failure", 0).otherwise(1).alias("prediction"),
    )
    return C.label_areas(C.class_counts(df))


def failure_rate_by_type(raw: DataFrame) -> DataFrame:
    df = R.distinct_readings(raw).withColumn("type", R.product_type())
    return df.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("target") == 1).alias("n_failed")
    ).withColumn("failure_rate", F.col("n_failed") / F.col("n"))


def readings_summary(raw: DataFrame, columns=("air_temperature_k", "process_temperature_k",
                                              "rotational_speed_rpm", "torque_nm", "tool_wear_min")) -> DataFrame:
    """Counts, NULLs, range, mean and sample deviation of each measurement."""
    cols = [c for c in columns if c in raw.columns]
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.count_if(v.isNull()).alias(f"{c}__null"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd")]
    wide = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n_values"),
                              F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__min").alias("min"),
                              F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"),
                              F.col(f"{c}__sd").alias("stddev")) for c in cols])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def validate(raw: DataFrame) -> DataFrame:
    return R.validate(raw).select("udi", "type", "ok", "reason")


def write_validated(raw: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write fit readings and flagged readings to separate tables."""
    flagged = R.validate(raw).persist(StorageLevel.MEMORY_AND_DISK)
    flagged.where("ok").drop("ok", "reason", "_n").write.mode("overwrite").parquet(valid_path)
    flagged.where(~F.col("ok")).drop("_n").write.mode("overwrite").parquet(quarantine_path)
    flagged.unpersist()
    return raw.sparkSession.read.parquet(valid_path)


def model_dir(spark: SparkSession, name: str, root: str) -> str:
    """Stable model location for one input folder, shared by report and scoring."""
    import hashlib

    from cartwheel.session import work_path
    tag = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "models", name, tag, fresh=False)



# Jobs over the machine_readings table in a folder of Parquet tables.

def _raw(spark: SparkSession, root: str) -> DataFrame:
    from cartwheel.sources.tables import machine_readings
    return machine_readings(spark, root)


def readings_rename_job(spark: SparkSession, root: str) -> DataFrame:
    return renamed(_raw(spark, root))


def formula_features_job(spark: SparkSession, root: str) -> DataFrame:
    return formula_features(_raw(spark, root))


def hashed_split_job(spark: SparkSession, root: str) -> DataFrame:
    return hashed_split(_raw(spark, root))


def split_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return split_counts(_raw(spark, root))


def training_cap_job(spark: SparkSession, root: str) -> DataFrame:
    return training_cap(_raw(spark, root), 500)


def naive_bayes_job(spark: SparkSession, root: str) -> DataFrame:
    return naive_bayes_model(_raw(spark, root), 1.0)


def logistic_job(spark: SparkSession, root: str) -> DataFrame:
    return logistic_model(_raw(spark, root), 0.01, 0.1)


def forest_job(spark: SparkSession, root: str) -> DataFrame:
    return forest_model(_raw(spark, root))


def cross_validate_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_validate(_raw(spark, root), "probability")


def cross_validate_raw_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_validate(_raw(spark, root), "rawPrediction")


def fold_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return fold_balance(_raw(spark, root))


def model_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The best model's held-out results; the leaderboard and the readings set aside are saved under ``out``."""
    return failure_model_report(_raw(spark, root), model_path=model_dir(spark, "failure_winner", root), out=out)


def minimum_slice_job(spark: SparkSession, root: str) -> DataFrame:
    return minimum_slice(_raw(spark, root))


def batch_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    from cartwheel.session import work_path
    return batch_scoring(_raw(spark, root), model_dir(spark, "failure_winner", root),
                         work_path(spark, "failure_predictions"))


def feature_roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_roc_auc(_raw(spark, root))


def label_check_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_type_label_check(_raw(spark, root))


def rate_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_rate_by_type(_raw(spark, root))


def summary_job(spark: SparkSession, root: str) -> DataFrame:
    return readings_summary(_raw(spark, root))


def validate_job(spark: SparkSession, root: str) -> DataFrame:
    from cartwheel.session import work_path
    raw = _raw(spark, root)
    base = work_path(spark, "readings_validated")
    write_validated(raw, base + "/valid", base + "/quarantine")
    return validate(raw)


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) that states what the exact jobs above return.

_DUCK_READINGS = """
WITH d AS (SELECT DISTINCT * FROM machine_readings),
u AS (
  SELECT udi, target,
         air_temperature_k AS x1, process_temperature_k AS x2, CAST(rotational_speed_rpm AS DOUBLE) AS x3,
         torque_nm AS x4, CAST(tool_wear_min AS DOUBLE) AS x5,
         CAST('0x' || substr(md5('24:' || CAST(udi AS VARCHAR)), 1, 8) AS BIGINT) < 0.6 * 4294967296 AS is_train,
         CAST('0x' || substr(md5('fold:24:' || CAST(udi AS VARCHAR)), 1, 8) AS BIGINT) % 3 AS fold
  FROM d
  WHERE air_temperature_k >= 0 AND process_temperature_k >= 0 AND rotational_speed_rpm >= 0
    AND torque_nm >= 0 AND tool_wear_min >= 0
)"""

NAIVE_BAYES_SCORES_SQL = _DUCK_READINGS + """,
cls AS (SELECT * FROM (VALUES (0), (1)) v(c)),
st AS (
  SELECT c, count(u.udi) AS n_c, coalesce(sum(x1), 0) s1, coalesce(sum(x2), 0) s2, coalesce(sum(x3), 0) s3,
         coalesce(sum(x4), 0) s4, coalesce(sum(x5), 0) s5
  FROM cls LEFT JOIN u ON u.target = cls.c AND u.is_train GROUP BY c
),
th AS (
  SELECT c, ln((n_c + 1.0) / ((SELECT sum(n_c) FROM st) + 2.0)) AS prior,
         ln((s1 + 1.0) / (s1 + s2 + s3 + s4 + s5 + 5.0)) t1, ln((s2 + 1.0) / (s1 + s2 + s3 + s4 + s5 + 5.0)) t2,
         ln((s3 + 1.0) / (s1 + s2 + s3 + s4 + s5 + 5.0)) t3, ln((s4 + 1.0) / (s1 + s2 + s3 + s4 + s5 + 5.0)) t4,
         ln((s5 + 1.0) / (s1 + s2 + s3 + s4 + s5 + 5.0)) t5
  FROM st
),
sc AS (
  SELECT u.udi, u.target, u.is_train,
         z.prior + x1 * z.t1 + x2 * z.t2 + x3 * z.t3 + x4 * z.t4 + x5 * z.t5 AS s0,
         o.prior + x1 * o.t1 + x2 * o.t2 + x3 * o.t3 + x4 * o.t4 + x5 * o.t5 AS s1
  FROM u, th z, th o WHERE z.c = 0 AND o.c = 1
)"""

MINIMUM_SLICE_SQL = NAIVE_BAYES_SCORES_SQL + """
SELECT count_if(is_train) AS train_rows, count_if(NOT is_train) AS test_rows,
       count_if(NOT is_train AND target = 1) AS actual_1, count_if(NOT is_train AND target = 0) AS actual_0,
       count_if(NOT is_train AND s1 > s0) AS predicted_1, count_if(NOT is_train AND NOT s1 > s0) AS predicted_0
FROM sc"""

NAIVE_BAYES_HOLDOUT_SQL = NAIVE_BAYES_SCORES_SQL + """
SELECT udi, CAST(target AS DOUBLE) AS label, 1.0 / (1.0 + exp(s0 - s1)) AS probability,
       CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction
FROM sc WHERE NOT is_train"""

HASHED_SPLIT_SQL = """
SELECT DISTINCT udi,
  CASE WHEN CAST('0x' || substr(md5('24:' || CAST(udi AS VARCHAR)), 1, 8) AS BIGINT) < 0.6 * 4294967296
       THEN 'train' ELSE 'test' END AS side
FROM machine_readings"""

SPLIT_COUNTS_SQL = """
WITH s AS (""" + HASHED_SPLIT_SQL + """)
SELECT k.split, CAST(count(s.udi) AS BIGINT) AS n
FROM (VALUES ('train'), ('test')) k(split) LEFT JOIN s ON s.side = k.split GROUP BY k.split"""

TRAINING_CAP_SQL = _DUCK_READINGS + """
SELECT udi, target FROM u WHERE is_train ORDER BY udi LIMIT 500"""

FORMULA_FEATURES_SQL = _DUCK_READINGS + """
SELECT udi, [x1, x2, x3, x4, x5] AS features, CAST(target AS DOUBLE) AS label FROM u"""

FOLD_BALANCE_SQL = _DUCK_READINGS + """
SELECT CAST(f.fold AS INTEGER) AS fold, count(u.udi) AS n, count_if(u.target = 1) AS n_pos,
       count_if(u.target = 0) AS n_neg, count_if(u.target = 1) > 0 AND count_if(u.target = 0) > 0 AS ok
FROM (VALUES (0), (1), (2)) f(fold) LEFT JOIN u ON u.fold = f.fold AND u.is_train
GROUP BY f.fold"""

READINGS_RENAME_SQL = """
SELECT udi, product_code AS Product_ID, product_type, air_temperature_k AS air_temp,
       process_temperature_k AS pro_temp, rotational_speed_rpm AS rot_speed, torque_nm AS Torq,
       tool_wear_min AS tool_wear, target, failure_type AS fail_type
FROM machine_readings"""

FEATURE_ROC_AUC_SQL = """
WITH d AS (SELECT DISTINCT * FROM machine_readings),
l AS (
  SELECT 'air_temperature_k' AS feature, air_temperature_k AS v, target FROM d
  UNION ALL SELECT 'process_temperature_k', process_temperature_k, target FROM d
  UNION ALL SELECT 'rotational_speed_rpm', CAST(rotational_speed_rpm AS DOUBLE), target FROM d
  UNION ALL SELECT 'torque_nm', torque_nm, target FROM d
  UNION ALL SELECT 'tool_wear_min', CAST(tool_wear_min AS DOUBLE), target FROM d
),
g AS (SELECT feature, v, count_if(target = 1) AS pos, count_if(target = 0) AS neg FROM l WHERE v IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT feature, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY feature"""

_LABEL_AREAS = """
SELECT tp, fp, fn, tn,
  CASE WHEN tp + fn = 0 THEN 0.0 WHEN tp + fp = 0 THEN 0.5
       ELSE (1 + tp / (tp + fn) - CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0 END) / 2 END AS auc_roc,
  CASE WHEN tp + fn = 0 THEN 0.0 WHEN tp + fp = 0 THEN (tp + fn) / (tp + fp + fn + tn)
       ELSE (tp / (tp + fn)) * (tp / (tp + fp))
            + (1 - tp / (tp + fn)) * (tp / (tp + fp) + (tp + fn) / (tp + fp + fn + tn)) / 2 END AS auc_pr
FROM c"""

LABEL_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM machine_readings),
p AS (SELECT target AS y, CASE WHEN lower(trim(failure_type)) = 'no failure' THEN 0 ELSE 1 END AS yhat FROM d),
c AS (SELECT count_if(y = 1 AND yhat = 1)::DOUBLE tp, count_if(y = 0 AND yhat = 1)::DOUBLE fp,
             count_if(y = 1 AND yhat = 0)::DOUBLE fn, count_if(y = 0 AND yhat = 0)::DOUBLE tn FROM p)
""" + _LABEL_AREAS.replace("SELECT tp, fp, fn, tn,", "SELECT CAST(tp AS BIGINT) tp, CAST(fp AS BIGINT) fp, CAST(fn AS BIGINT) fn, CAST(tn AS BIGINT) tn,")

RATE_BY_TYPE_SQL = """
WITH d AS (SELECT DISTINCT * FROM machine_readings)
SELECT upper(trim(product_type)) AS type, count(*) AS n, count_if(target = 1) AS n_failed,
       count_if(target = 1) / count(*) AS failure_rate
FROM d GROUP BY 1"""

READINGS_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS n_values, count_if({c} IS NULL) AS n_null,
       min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev
FROM machine_readings"""
    for c in ("air_temperature_k", "process_temperature_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min")
)

VALIDATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM machine_readings),
k AS (SELECT *, count(*) OVER (PARTITION BY udi) AS n_udi FROM d)
SELECT udi, upper(trim(product_type)) AS type,
  CASE WHEN n_udi > 1 THEN 'duplicate_udi'
       WHEN air_temperature_k IS NULL OR process_temperature_k IS NULL OR rotational_speed_rpm IS NULL
            OR torque_nm IS NULL OR tool_wear_min IS NULL THEN 'null_feature'
       WHEN air_temperature_k < 0 OR process_temperature_k < 0 OR rotational_speed_rpm < 0
            OR torque_nm < 0 OR tool_wear_min < 0 THEN 'negative_feature'
       WHEN upper(trim(product_type)) NOT IN ('L', 'M', 'H') THEN 'bad_type'
       WHEN (target = 1 AND failure_type = 'No Failure')
            OR (target = 0 AND failure_type NOT IN ('No Failure', 'Random')) THEN 'label_mismatch'
  END AS reason
FROM k"""
VALIDATE_SQL = "SELECT udi, type, reason IS NULL AS ok, reason FROM (" + VALIDATE_SQL + ")"
