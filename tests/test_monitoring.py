import math
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import classify as C
from cartwheel.operators.metrics import distribution_distances
from cartwheel.plans import failure, monitoring
from cartwheel.sources.tables import machine_readings


def distance(a, b):
    """Largest difference of the shares of values up to v, tried for every v."""
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)


def test_distances_equal_trying_every_value(spark):
    r = random.Random(2)
    known = [(round(r.gauss(0, 3), 1), r.randint(0, 5)) for _ in range(700)]
    new = [(round(r.gauss(1, 3), 1), r.randint(1, 9)) for _ in range(300)]
    frames = [spark.createDataFrame(side, "a double, b long") for side in (known, new)]
    out = {r.feature: r for r in distribution_distances(*frames, ["a", "b"]).collect()}
    back = {r.feature: r.distance for r in distribution_distances(*frames[::-1], ["a", "b"]).collect()}
    for i, c in enumerate("ab"):
        x, y = [v[i] for v in known], [v[i] for v in new]
        assert out[c].distance == pytest.approx(distance(x, y), abs=1e-12) and back[c] == pytest.approx(out[c].distance)
        assert (out[c].n_known, out[c].n_new) == (700, 300)
        assert out[c].mean_new == pytest.approx(sum(y) / len(y))
    assert {r.distance for r in distribution_distances(frames[0], frames[0], ["a", "b"]).collect()} == {0.0}


def test_distance_without_values(spark):
    known = spark.createDataFrame([(1.0, None), (math.nan, None), (None, None)], "a double, b double")
    out = {r.feature: tuple(r)[1:] for r in distribution_distances(known, known.where("false"), ["a", "b"]).collect()}
    assert out == {"a": (1, 0, 1.0, None, None), "b": (0, 0, None, None, None)}


def test_alarm_levels_by_hand(spark):
    scored = spark.createDataFrame([(0.05, 1.0), (0.5, 1.0), (0.51, 1.0), (0.9, 0.0), (0.1, 0.0)], "probability double, label double")
    out = {r.level_pct: tuple(r)[1:] for r in monitoring.alarm_levels(scored, (5, 50, 95)).collect()}
    assert out == {5: (2, 2, 1, 0, 0.5, 2 / 3), 50: (1, 1, 2, 1, 0.5, 1 / 3), 95: (0, 0, 3, 2, None, 0.0)}


def test_winner_is_described_and_loads(spark, sf001, tmp_path):
    raw = machine_readings(spark, sf001)
    row = monitoring.winner_job(spark, sf001, str(tmp_path)).first()
    board = failure.cross_validate(raw).where("best").first()
    assert (row.model, row.position, row.cv_auc) == (board.model, board.position, board.metric)
    assert row.train_rows == failure.training_rows(raw).count() and row.family == row.model.split("[")[0]
    own = {"LogisticRegression": {"regularisation", "mix", "iterations"}, "RandomForestClassifier": {"trees"},
           "NaiveBayes": {"smoothing"}}[row.family]
    every = {"regularisation", "mix", "iterations", "trees", "smoothing"}
    assert {p for p in every if row[p] is not None} == own
    model = monitoring.load_winner(spark.read.parquet(f"{tmp_path}/winner"))
    scored = C.failure_probability(model.transform(C.assemble(failure.test_rows(raw))))
    counts = C.class_counts(scored).first()
    at_half = monitoring.alarm_levels(scored).where("level_pct = 50").first()
    assert at_half.tp + at_half.fp == counts.tp + counts.fp


def write_files(spark, root, path, **more):
    readings = machine_readings(spark, root).distinct().withColumns({k: F.expr(v) for k, v in more.items()})
    readings.write.csv(str(path), header=True)
    return str(path)


def test_another_measurement_is_another_feature(spark, sf01, tmp_path):
    path = write_files(spark, sf01, tmp_path / "in", **{"power.w": "torque_nm * rotational_speed_rpm", "note": "'text'"})
    row = monitoring.report_from_files(spark, path, str(tmp_path / "out")).first()
    assert row.features == [*monitoring.MEASUREMENTS, "power.w"]
    raw = machine_readings(spark, sf01)
    assert (row.train_rows, row.test_rows) == (failure.training_rows(raw).count(), failure.test_rows(raw).count())
    assert row.auc_roc > 0.8
    aside = spark.read.parquet(f"{tmp_path}/out/unusable_readings").count()
    assert aside + row.train_rows + row.test_rows == raw.distinct().count()
