"""Model fitting, scoring rules, round trip and held-out quality with small presets."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnflow.operators import models as mdl
from churnflow.plans.models import training_rows
from churnflow.plans.training_data import stratified
from churnflow.schemas import FEATURES, LABEL


def _split(spark, folder):
    rows = training_rows(spark, folder)
    parts = stratified(rows, "line_no", LABEL).select("line_no", "split")
    joined = rows.join(parts, "line_no")
    return joined.where(F.col("split") == "train"), joined.where(F.col("split") == "test")


def test_logistic_beats_chance_and_round_trips(spark, small_dir, scratch):
    train, test = _split(spark, small_dir)
    model, info = mdl.fit(mdl.PRESETS["logistic_regression"], train)
    scored = mdl.score(model, test, ["line_no", LABEL])
    auc = mdl.roc_points(scored).first()["auc"]
    assert auc > 0.6
    model.write().overwrite().save(f"{scratch}/m")
    again = mdl.score(PipelineModel.load(f"{scratch}/m"), test, ["line_no"]).withColumnRenamed(
        "churn_probability", "p2")
    joined = scored.join(again.select("line_no", "p2"), "line_no")
    assert joined.where(F.col("churn_probability") != F.col("p2")).count() == 0


def test_prediction_threshold_and_confidence(spark, small_dir):
    train, test = _split(spark, small_dir)
    model, _ = mdl.fit(mdl.PRESETS["logistic_regression"], train)
    rows = mdl.score(model, test, ["line_no"]).collect()
    for r in rows:
        assert r.prediction == (1 if r.churn_probability >= 0.5 else 0)
        assert math.isclose(r.confidence, max(r.churn_probability, 1 - r.churn_probability))


def test_boosted_patience_keeps_best_round(spark, small_dir):
    train, test = _split(spark, small_dir)
    preset = mdl.Preset("weighted_boosted_trees", {"maxDepth": 3, "stepSize": 0.3, "minInstancesPerNode": 20},
                        balanced=True, max_rounds=12, patience=3)
    model, info = mdl.fit(preset, train, test)
    assert 1 <= info["best_round"] <= info["fitted_rounds"] <= 12
    assert model.stages[-1].getNumTrees == info["best_round"]
    pairs = mdl.feature_importances(model, "weighted_boosted_trees")
    assert len(pairs) == len(FEATURES) and all(v >= 0 for _, v in pairs)
    assert math.isclose(sum(v for _, v in pairs), 1.0, rel_tol=1e-6)


def test_roc_points_run_from_origin_to_one(spark):
    # Made-up scores and labels with ties for the test.
    df = spark.createDataFrame([(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.3, 0.0), (0.1, 0.0)],
                               "churn_probability double, churned double")
    pts = mdl.roc_points(df).orderBy(F.desc("threshold")).collect()
    assert (pts[0].fpr, pts[0].tpr) == (0.0, 0.0) and (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    # Positives at 0.9 and 0.8, negatives at 0.8, 0.3 and 0.1: AUC = (3 + 0.5 + 2) / 6.
    assert math.isclose(pts[0].auc, 5.5 / 6)


def test_fits_share_their_rows_among_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    for n, parts in ((50, 1), (20_000, 1), (20_001, min(2, cores)), (60_000, min(3, cores))):
        sized = mdl._sized(spark.range(0, n, 1, 1), n)
        assert sized.rdd.getNumPartitions() == parts and sized.count() == n
