"""Jobs around the chosen failure model.

They save the winner of the model search with a table that describes it, show what it does
at different alarm levels, train it straight from CSV files with any number of measurements,
and measure how far new readings are from those that it has learned from.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartwheel.operators import classify as C
from cartwheel.operators import readings as R
from cartwheel.operators.metrics import distribution_distances
from cartwheel.plans import failure
from cartwheel.session import save_tables, work_path
from cartwheel.sources.csv_export import MACHINE_COLUMNS, machine_records
from cartwheel.sources.csv_files import read_csv
from cartwheel.sources.tables import csv_lines, machine_readings

MEASUREMENTS = ("air_temperature_k", "process_temperature_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min")
NON_FEATURES = ("udi", "product_code", "product_type", "failure_type", "target")
ALARM_LEVELS = tuple(range(5, 100, 5))

# Parameters of the candidates as MLlib names them, and as the table of the winner does.
PARAMETERS = {"regParam": "regularisation double", "elasticNetParam": "mix double", "maxIter": "iterations int",
              "numTrees": "trees int", "smoothing": "smoothing double"}


def save_winner(raw: DataFrame, out: str) -> DataFrame:
    """Search for the best failure model, save it under ``out`` and return its description.

    The row, also saved as the table ``winner``, has the model's label, position and family, the
    parameters that its family has, its mean cross-validated area, the rows and features that it
    was trained on, and the path to load it from.
    """
    spark = raw.sparkSession
    result = failure.model_search(raw)
    result.best_model.save(f"{out}/model")
    best = result.leaderboard.where("best").first()
    given = {p.name: v for p, v in result.best_model.stages[0].extractParamMap().items()}
    row = (best["model"], best["position"], best["model"].split("[")[0], *[given.get(p) for p in PARAMETERS], best["metric"],
           failure.training_rows(raw).count(), list(R.FEATURES), f"{out}/model")
    table = spark.createDataFrame([row], "model string, position int, family string, " + ", ".join(PARAMETERS.values())
                                  + ", cv_auc double, train_rows long, features array<string>, path string")
    save_tables(spark, "failure_winner", {"winner": table}, out)
    return spark.read.parquet(f"{out}/winner")


def load_winner(winner: DataFrame) -> PipelineModel:
    """The model that a table made by ``save_winner`` describes."""
    return PipelineModel.load(winner.first()["path"])


def alarm_levels(scored: DataFrame, levels=ALARM_LEVELS) -> DataFrame:
    """What alarms above each level in per cent catch, from ``probability`` and the 0/1 ``label``.

    All levels are counted in one pass: ``tp``, ``fp``, ``fn`` and ``tn``, and the ``precision`` and
    ``recall`` that follow, NULL where nothing could be caught.
    """
    p, failed = F.col("probability"), F.col("label") == 1
    counts = scored.agg(F.array(*[F.struct(
        F.lit(level).alias("level_pct"),
        F.count_if((p > level / 100) & failed).alias("tp"), F.count_if((p > level / 100) & ~failed).alias("fp"),
        F.count_if(~(p > level / 100) & failed).alias("fn"), F.count_if(~(p > level / 100) & ~failed).alias("tn"))
        for level in levels]).alias("levels"))
    return counts.select(F.inline("levels")).select(
        "*", F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide("tp", F.col("tp") + F.col("fn")).alias("recall"))


def report_from_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Choose, train and test a failure model on the machine CSV files at ``path``.

    Every numeric column is a feature, except ids and outcomes, so another measurement in the
    files is another feature. Under ``out`` the tables ``readings`` and ``unusable_readings`` (those
    with a missing, negative or NaN feature) and the model are saved. Exact repeats count once.
    """
    files = read_csv(spark, path)
    numeric = {f.name for f in files.schema if isinstance(f.dataType, NumericType)}
    features = [c for c in R.feature_columns(files, NON_FEATURES) if c in numeric]
    names = {c: f"feature_{i}" for i, c in enumerate(features)}  # any name may stand in a header
    renamed = files.distinct().withColumnsRenamed(names)
    out = save_tables(spark, "failure_file_report", {"readings": renamed}, out)
    readings, fit = spark.read.parquet(f"{out}/readings"), R.usable(names.values())
    save_tables(spark, "failure_file_report", {"unusable_readings": readings.where(~fit)}, out)

    usable = C.assemble(readings.where(fit), features=names.values())
    train, test = usable.where(R.is_train()), usable.where(~R.is_train())
    result = C.search(failure.in_training_order(train).withColumn("fold", R.fold()))
    result.best_model.save(f"{out}/model")
    area = C.evaluator().evaluate(result.best_model.transform(test))
    return usable.agg(F.lit(features).alias("features"), F.count_if(R.is_train()).alias("train_rows"),
                      F.count_if(~R.is_train()).alias("test_rows"),
                      F.count_if(~R.is_train() & (F.col("label") == 1)).alias("actual_1"),
                      F.lit(result.best_label).alias("best_model"), F.lit(area).alias("auc_roc"))


def drift(known: DataFrame, new: DataFrame) -> DataFrame:
    """Distance of each measurement in ``new`` readings from the ``known`` ones; exact repeats count once."""
    return distribution_distances(*[df.select(*MACHINE_COLUMNS).distinct() for df in (known, new)], MEASUREMENTS)


# Jobs over the tables in a folder.

def winner_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return save_winner(machine_readings(spark, root), out or work_path(spark, "failure_winner"))


def alarm_levels_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alarm levels of the winning model on the held-out readings; the model is saved under ``out``."""
    raw = machine_readings(spark, root)
    model = load_winner(winner_job(spark, root, out))
    return alarm_levels(C.failure_probability(model.transform(C.assemble(failure.test_rows(raw)))))


def drift_job(spark: SparkSession, root: str) -> DataFrame:
    return drift(machine_readings(spark, root), machine_records(csv_lines(spark, root))[0])
