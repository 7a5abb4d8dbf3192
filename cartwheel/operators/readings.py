"""Preparation of machine readings for the failure models.

Readings arrive with long descriptive column names. The model jobs rename them,
drop exact repeats, and set aside readings whose measurements cannot feed a
multinomial model (NULL or negative values).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.text import trim_ws
from cartwheel.operators.sampling import hashed_fold, hashed_is_train

# Source column -> short name used by the model jobs.
READING_RENAMES = {
    "product_code": "Product_ID",
    "air_temperature_k": "air_temp",
    "process_temperature_k": "pro_temp",
    "rotational_speed_rpm": "rot_speed",
    "torque_nm": "Torq",
    "tool_wear_min": "tool_wear",
    "failure_type": "fail_type",
}

# Columns that are identifiers, categories or outcomes rather than features.
NON_FEATURES = ("udi", "Product_ID", "product_type", "fail_type", "target")

FEATURES = ("air_temp", "pro_temp", "rot_speed", "Torq", "tool_wear")

LABEL = "target"
SPLIT_SEED = 24
TRAIN_FRACTION = 0.6
FOLDS = 3


def rename(df: DataFrame, mapping: dict[str, str] = READING_RENAMES) -> DataFrame:
    """Rename columns; names match case-insensitively and absent ones are skipped."""
    lower = {c.lower(): c for c in df.columns}
    present = {lower[k.lower()]: v for k, v in mapping.items() if k.lower() in lower}
    return df.withColumnsRenamed(present) if present else df


def feature_columns(df: DataFrame, exclude=NON_FEATURES) -> list[str]:
    """Every column except the excluded ones, in input order."""
    missing = [c for c in exclude if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return [c for c in df.columns if c not in exclude]


def usable(features=FEATURES) -> Column:
    """True when every feature is present, a number and non-negative."""
    return reduce(lambda a, b: a & b, [
        F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) & (F.col(c) >= 0) for c in features])


def distinct_readings(raw: DataFrame) -> DataFrame:
    """Renamed readings with exact repeats counted once."""
    return rename(raw).distinct()


def model_readings(raw: DataFrame, features=FEATURES) -> DataFrame:
    """Distinct readings fit for training: no NULL or negative feature."""
    return distinct_readings(raw).where(usable(features))


def is_train(key: str = "udi", seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> Column:
    return hashed_is_train(seed, fraction, key)


def fold(key: str = "udi", seed: int = SPLIT_SEED, folds: int = FOLDS) -> Column:
    return hashed_fold(seed, folds, key)


def product_type(c: str = "product_type") -> Column:
    """Quality variant with mis-keyed case and spaces repaired."""
    return F.upper(trim_ws(c))


def validate(raw: DataFrame, features=FEATURES) -> DataFrame:
    """Distinct readings with the first reason, if any, that makes a row unfit.

    Reasons in order: another distinct row shares the udi, a NULL feature, a
    negative feature, an unknown quality variant, a label contradicting the
    reported failure type.
    """
    df = distinct_readings(raw).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("udi")))
    t = product_type()
    null_feature = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in features])
    negative = reduce(lambda a, b: a | b, [F.col(c) < 0 for c in features])
    mismatch = ((F.col("target") == 1) & (F.col("fail_type") == "No Failure")) | (
        (F.col("target") == 0) & ~F.col("fail_type").isin("No Failure", "Random")
    )
    reason = (
        F.when(F.col("_n") > 1, "duplicate_udi")
        .when(null_feature, "null_feature")
        .when(F.coalesce(negative, F.lit(False)), "negative_feature")
        .when(~F.coalesce(t.isin("L", "M", "H"), F.lit(False)), "bad_type")
        .when(F.coalesce(mismatch, F.lit(False)), "label_mismatch")
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("type", t)
        .withColumn("ok", F.col("reason").isNull())
    )
