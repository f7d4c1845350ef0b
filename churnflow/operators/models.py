"""Churn classifiers with MLlib: presets, fitting, scoring and evaluation.

Each family is a ``Pipeline``: alphabetical ``StringIndexer`` codes for the
text features (fitted on training rows only), a ``VectorAssembler`` that
fixes the feature order, and the estimator. The three boosting libraries of
the original stack are restated as presets of one estimator of boosted trees;
they have the same capability but are different fitted models. The random
forest and the boosted trees are the library's own estimators: MLlib's forest
takes a table of counts per task for every node, and its boosting scores and
samples all rows anew in several jobs for each of up to 1000 rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.operators.boosting import BoostedClassifier
from churnflow.operators.forest import ForestClassifier
from churnflow.operators.metrics import confusion_aggs, ratio_metrics
from churnflow.operators.ranks import running_totals
from churnflow.schemas import CATEGORICAL_FEATURES, FEATURES, LABEL, NUMERIC_FEATURES

WEIGHT = "__weight"
HELD_OUT = "__held_out"
SEED = 42


@dataclass(frozen=True)
class Preset:
    """A model family: estimator settings plus how rounds are chosen."""

    family: str
    params: dict = field(default_factory=dict)
    balanced: bool = False
    max_rounds: int | None = None
    patience: int | None = None


PRESETS = {
    "logistic_regression": Preset("logistic_regression", {"maxIter": 1000, "tol": 1e-4, "C": 1.0}, balanced=True),
    "decision_tree": Preset("decision_tree", {"impurity": "gini", "maxDepth": 15, "minInstancesPerNode": 30,
                                              "minInfoGain": 0.01}, balanced=True),
    "random_forest": Preset("random_forest", {"numTrees": 200, "maxDepth": 20, "minInstancesPerNode": 5,
                                              "featureSubsetStrategy": "sqrt", "bootstrap": True},
                            balanced=True),
    "boosted_trees": Preset("boosted_trees", {"maxIter": 300, "maxDepth": 6, "stepSize": 0.05,
                                              "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}),
    "weighted_boosted_trees": Preset("weighted_boosted_trees", {"maxDepth": 6, "stepSize": 0.05,
                                                                "minInstancesPerNode": 20},
                                     balanced=True, max_rounds=1000, patience=50),
    "best_round_boosted_trees": Preset("best_round_boosted_trees", {"maxDepth": 6, "stepSize": 0.05,
                                                                    "maxBins": 128},
                                       max_rounds=500, patience=50),
}


def model_frame(df: DataFrame) -> DataFrame:
    """Model inputs as the model sees them: numbers as float (then double), text as given."""
    cols = []
    for c in df.columns:
        if c in NUMERIC_FEATURES:
            cols.append(F.col(c).cast("float").cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def _estimator(preset: Preset, n_train: int):
    p = dict(preset.params)
    common = {"featuresCol": "features", "labelCol": LABEL}
    if preset.balanced:
        common["weightCol"] = WEIGHT
    if preset.family == "logistic_regression":
        c = p.pop("C")
        return LogisticRegression(regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                                  standardization=False, fitIntercept=True, **p, **common)
    if preset.family == "decision_tree":
        return DecisionTreeClassifier(seed=SEED, **p, **common)
    if preset.family == "random_forest":
        # These two are how the forest always draws rows and features.
        if (p.pop("bootstrap", True), p.pop("featureSubsetStrategy", "sqrt")) != (True, "sqrt"):
            raise ValueError("the forest draws bootstrap rows and the square root of the number of features")
        return ForestClassifier(featuresCol="features", labelCol=LABEL, rowCol="line_no", balanced=preset.balanced, seed=SEED, **p)
    return BoostedClassifier(featuresCol="features", labelCol=LABEL, rowCol="line_no", balanced=preset.balanced, seed=SEED,
                             heldOutCol=HELD_OUT if preset.patience is not None else None, patience=preset.patience,
                             maxIter=p.pop("maxIter", preset.max_rounds), featureShare=float(p.pop("featureSubsetStrategy", 1)), **p)


def build_pipeline(preset: Preset, n_train: int) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__code", stringOrderType="alphabetAsc",
                              handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    # Requests may leave numbers out; those get the median of the training rows.
    filled = Imputer(strategy="median", inputCols=list(NUMERIC_FEATURES),
                     outputCols=[f"{c}__filled" for c in NUMERIC_FEATURES])
    inputs = [f"{c}__code" if c in CATEGORICAL_FEATURES else f"{c}__filled" for c in FEATURES]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[*indexers, filled, assembler, _estimator(preset, n_train)])


def _label_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    tot = counts.select(F.sum("__c").alias("__n"), F.count(F.lit(1)).alias("__k"))
    return counts.crossJoin(tot).select(label, (F.col("__n") / (F.col("__k") * F.col("__c"))).alias(WEIGHT))


def _sized(df: DataFrame, n: int, least: int = 20_000, most: int = 1_000_000) -> DataFrame:
    """Partitions for iterative fits: each holds ``least`` to ``most`` rows, and all cores have a like share where there are enough."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(-(-n // least), cores * -(-n // (cores * most))))
    now = df.rdd.getNumPartitions()
    return df.coalesce(parts) if now > parts else df.repartition(parts) if now < parts else df


def fit(preset: Preset, train: DataFrame, valid: DataFrame | None = None) -> tuple[PipelineModel, dict]:
    """Fit a family on the training rows.

    Families with a round budget and patience keep the round with the lowest
    validation log loss, stopping once ``patience`` rounds have passed
    without improvement. Codes and medians come from the training rows alone.
    """
    train = model_frame(train)
    if preset.balanced:
        train = train.join(F.broadcast(_label_weights(train)), LABEL)
    n = train.count()
    train = _sized(train, n).persist()
    info: dict = {"family": preset.family, "train_rows": n}
    try:
        pipeline = build_pipeline(preset, n)
        if preset.patience is None:
            return pipeline.fit(train), info
        if valid is None:
            raise ValueError(f"{preset.family} needs validation rows to choose its round")
        *steps, estimator = pipeline.getStages()
        prepared = Pipeline(stages=steps).fit(train)
        needed = ["line_no", LABEL, "features"]
        rows = prepared.transform(train).select(*needed, F.lit(False).alias(HELD_OUT)).unionByName(
            prepared.transform(model_frame(valid)).select(*needed, F.lit(True).alias(HELD_OUT)))
        model = estimator.fit(_sized(rows, n))
        return PipelineModel(stages=[*prepared.stages, model]), info | model.info
    finally:
        train.unpersist()


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus churn_probability, prediction (p >= 0.5) and confidence max(p, 1-p)."""
    inputs = [c for c in dict.fromkeys([*keep, *FEATURES]) if c in df.columns]
    scored = model.transform(model_frame(df.select(*inputs)))
    p = vector_to_array(F.col("probability"))[1]
    p = F.when(~F.isnan(p), p)
    return scored.select(*keep, p.alias("churn_probability")).select(
        *keep, "churn_probability",
        F.when(F.col("churn_probability") >= 0.5, F.lit(1)).when(F.col("churn_probability").isNotNull(), F.lit(0))
        .cast("int").alias("prediction"),
        F.greatest(F.col("churn_probability"), F.lit(1.0) - F.col("churn_probability")).alias("confidence"))


def roc_points(scored: DataFrame, label: str = LABEL, score_col: str = "churn_probability") -> DataFrame:
    """ROC points per distinct score (threshold descending) plus the +inf start, with the AUC.

    Counts per distinct score are summed in descending score order with the
    bucketed running totals; the trapezoid for each point uses the counts
    just before it, so no lag window is needed.
    """
    rows = scored.where(F.col(score_col).isNotNull() & F.col(label).isin(0, 1))
    per = rows.groupBy(F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    per = per.withColumn("__neg_t", -F.col("threshold"))
    cum = running_totals(per, ["__neg_t"], ["pos", "neg"])
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = cum.crossJoin(F.broadcast(totals)).select(
        "threshold", (F.col("neg_cum") / F.col("N")).alias("fpr"), (F.col("pos_cum") / F.col("P")).alias("tpr"),
        ((F.col("neg_cum") - (F.col("neg_cum") - F.col("neg"))) / F.col("N")
         * ((F.col("pos_cum") + F.col("pos_cum") - F.col("pos")) / (2 * F.col("P")))).alias("__area"))
    auc = pts.agg(F.sum("__area").alias("auc"))
    start = totals.select(F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.drop("__area").unionByName(start).crossJoin(F.broadcast(auc))


def auc_of(scored: DataFrame, label: str = LABEL) -> Column:
    return roc_points(scored, label).select(F.first("auc")).scalar()


def evaluation_table(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Metric/value rows: confusion counts, accuracy, precision, recall, F1, ROC AUC, log loss."""
    eps = 1e-15
    p = F.least(F.greatest(F.col("churn_probability"), F.lit(eps)), F.lit(1 - eps))
    ll = F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p))
    counts = scored.agg(*confusion_aggs(label, "prediction"), F.avg(ll).alias("log_loss"))
    table = counts.select("tn", "fp", "fn", "tp", *ratio_metrics(), "log_loss").withColumn("roc_auc", auc_of(scored, label))
    names = [("true_negatives", "tn"), ("false_positives", "fp"), ("false_negatives", "fn"),
             ("true_positives", "tp"), ("accuracy_score", "accuracy"), ("precision_score", "precision"),
             ("recall_score", "recall"), ("f1_score", "f1"), ("roc_auc", "roc_auc"), ("log_loss", "log_loss")]
    return table.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
                                            for m, c in names])).alias("r")).select("r.*")


def split_metrics(scored_train: DataFrame, scored_test: DataFrame, family: str, label: str = LABEL) -> DataFrame:
    """One row: row counts, accuracy and class-1 F1 on both parts, test ROC AUC."""
    def part(df: DataFrame, name: str) -> DataFrame:
        c = df.agg(F.count(F.lit(1)).alias("n"), *confusion_aggs(label, "prediction"))
        m = c.select("n", *ratio_metrics())
        return m.select(F.col("n").alias(f"{name}_rows"), F.col("accuracy").alias(f"{name}_accuracy"),
                        F.col("f1").alias(f"{name}_f1"))
    tr, te = part(scored_train, "train"), part(scored_test, "test")
    return tr.crossJoin(te).select(
        F.lit(family).alias("model_type"), F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"),
        F.col("train_accuracy").alias("training_accuracy"), "test_accuracy",
        F.col("train_f1").alias("training_f1_score"), F.col("test_f1").alias("test_f1_score"),
        auc_of(scored_test, label).alias("test_auc"))


def feature_importances(model: PipelineModel, family: str, top: int = 10) -> list[tuple[str, float]]:
    """(feature, importance) for the ten inputs: tree importances or absolute coefficients."""
    est = model.stages[-1]
    if family == "logistic_regression":
        values = [abs(float(v)) for v in est.coefficients.toArray()]
    else:
        values = [float(v) for v in est.featureImportances.toArray()]
    pairs = sorted(zip(FEATURES, values), key=lambda kv: (-kv[1], kv[0]))
    return pairs[:top]


def is_finite(x: float | None) -> bool:
    return x is not None and not math.isnan(x) and not math.isinf(x)
