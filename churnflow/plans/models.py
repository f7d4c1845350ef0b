"""Model jobs: train each family, evaluate, compare, explain, save/reload, score, retrain.

Fitted models are cached under the shared folder, keyed by the training
table's path, size and modification time plus the family preset, so the
evaluation and scoring jobs load a model once instead of refitting it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnflow.operators import models as mdl
from churnflow.operators.requests import (MODEL_INPUT_LEVELS, MODEL_INPUT_RANGES, canonical_columns, model_input_validation,
                                          validate_request_rows)
from churnflow.plans.runs import best_per_family, decide_promotion, gate
from churnflow.plans.training_data import canonical_training, stratified
from churnflow.schemas import FEATURES, LABEL, MODEL_FAMILIES
from churnflow.session import run_folder, shared_root
from churnflow.sources import layers as lake
from churnflow.sources.tables import read_table, table_path

CACHE_VERSION = "7"
RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("experiment", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                                    T.StructField("value", T.StringType())]))),
    T.StructField("metrics", T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                                       T.StructField("value", T.DoubleType())]))),
    T.StructField("params", T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                                      T.StructField("value", T.StringType())]))),
])


# ---------------------------------------------------------------- data and split

def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete training lines under canonical names with the label, without customer_id."""
    raw = read_table(spark, tables_dir, "training_raw")
    complete = raw.na.drop("any", subset=["age", "gender", "tenure", "usage_frequency", "support_calls",
                                          "payment_delay", "subscription_type", "contract_length",
                                          "total_spend", "last_interaction", "churn"])
    return canonical_training(complete).drop("customer_id")


def split_rows(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42):
    """(train, test) parts of the complete lines, stratified on the label by seeded hash.

    The split assignment (line_no, split) is written once per training file
    and seed under the shared folder and read back by later jobs.
    """
    rows = training_rows(spark, tables_dir)
    key = hashlib.sha1(json.dumps([CACHE_VERSION, _source_fingerprint(spark, table_path(tables_dir, "training_raw")),
                                   test_size, seed]).encode()).hexdigest()[:20]
    base = f"{shared_root(spark)}/churnflow/splits/{key}"
    path = _finished_attempt(spark, base, "_SUCCESS")
    if path is None:
        path = f"{base}/{lake.new_version_name()}"
        stratified(rows, "line_no", LABEL, test_size, seed).select("line_no", "split").write.parquet(path)
    parts = spark.read.parquet(path)
    joined = rows.join(parts, "line_no")
    return (joined.where(F.col("split") == "train").drop("split"),
            joined.where(F.col("split") == "test").drop("split"))


# ---------------------------------------------------------------- model cache

def _source_fingerprint(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    if status.isDirectory():
        summary = fs.getContentSummary(hpath)
        return f"{fs.makeQualified(hpath)}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"
    return f"{fs.makeQualified(hpath)}:{status.getLen()}:{status.getModificationTime()}"


def model_key(spark: SparkSession, tables_dir: str, family: str) -> str:
    preset = mdl.PRESETS[family]
    text = json.dumps([CACHE_VERSION, _source_fingerprint(spark, table_path(tables_dir, "training_raw")),
                       family, preset.params, preset.balanced, preset.max_rounds, preset.patience], sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def _cache_base(spark: SparkSession, tables_dir: str, family: str) -> str:
    if family not in mdl.PRESETS:
        raise ValueError(f"unknown model family {family!r}; known: {', '.join(MODEL_FAMILIES)}")
    return f"{shared_root(spark)}/churnflow/models/{family}-{model_key(spark, tables_dir, family)}"


def _finished_attempt(spark: SparkSession, base: str, marker: str) -> str | None:
    """The oldest attempt folder under ``base`` that holds ``marker`` (attempts never overwrite)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{name}/{marker}")):
            return f"{base}/{name}"
    return None


def _model_path(spark: SparkSession, tables_dir: str, family: str) -> str | None:
    return _finished_attempt(spark, _cache_base(spark, tables_dir, family), "_COMPLETE")


def model_info(spark: SparkSession, tables_dir: str, family: str) -> dict:
    """Fit details and split metrics of a cached model (fitting it first if needed)."""
    path = _model_path(spark, tables_dir, family)
    if path is not None:
        return json.loads(spark.read.text(f"{path}/info").first()[0])
    return fitted_model(spark, tables_dir, family)[1]


def fitted_model(spark: SparkSession, tables_dir: str, family: str) -> tuple[PipelineModel, dict, str]:
    """The family's model fitted on the training part: loaded from the cache or fitted and saved.

    Each fit is saved to a new attempt folder and marked complete last, so a
    crashed fit leaves nothing a reader would pick up.
    """
    path = _model_path(spark, tables_dir, family)
    if path is not None:
        info = json.loads(spark.read.text(f"{path}/info").first()[0])
        return PipelineModel.load(f"{path}/model"), info, path
    train, test = split_rows(spark, tables_dir)
    model, info = mdl.fit(mdl.PRESETS[family], train, test)
    keep = ["line_no", LABEL]
    metrics = mdl.split_metrics(mdl.score(model, train, keep), mdl.score(model, test, keep), family).first()
    info.update({"features": FEATURES, "label": LABEL, "labels": [0.0, 1.0], "params": mdl.PRESETS[family].params,
                 "metrics": metrics.asDict()})
    path = f"{_cache_base(spark, tables_dir, family)}/{lake.new_version_name()}"
    model.write().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(info),)], "value string").coalesce(1).write.text(f"{path}/info")
    spark.createDataFrame([("ok",)], "value string").coalesce(1).write.text(f"{path}/_COMPLETE")
    return model, info, path


# ---------------------------------------------------------------- training reports

METRICS_SCHEMA = ("model_type string, train_rows bigint, test_rows bigint, training_accuracy double, "
                  "test_accuracy double, training_f1_score double, test_f1_score double, test_auc double")
METRIC_COLUMNS = ["model_type", "train_rows", "test_rows", "training_accuracy", "test_accuracy",
                  "training_f1_score", "test_f1_score", "test_auc"]


def family_metrics(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    """Split metrics of a family, computed once when the model is fitted and cached with it."""
    m = model_info(spark, tables_dir, family)["metrics"]
    return spark.createDataFrame([tuple(m[k] for k in METRIC_COLUMNS)], METRICS_SCHEMA)


def _trainer(family: str):
    def report(spark: SparkSession, tables_dir: str) -> DataFrame:
        return family_metrics(spark, tables_dir, family)
    report.__doc__ = f"Fit the {family.replace('_', ' ')} churn classifier and report its split metrics."
    report.__name__ = f"train_{family}"
    return report


train_logistic = _trainer("logistic_regression")
train_tree = _trainer("decision_tree")
train_forest = _trainer("random_forest")
train_boosted = _trainer("boosted_trees")
train_boosted_weighted = _trainer("weighted_boosted_trees")
train_boosted_best_round = _trainer("best_round_boosted_trees")


def run_record(spark: SparkSession, experiment: str, tags: dict[str, str], metrics: dict[str, float],
               params: dict[str, str], start: dt.datetime) -> DataFrame:
    end = dt.datetime.now(dt.timezone.utc)
    row = (uuid.uuid4().hex, experiment, "FINISHED", start, end,
           [(k, str(v)) for k, v in tags.items()], [(k, float(v)) for k, v in metrics.items() if mdl.is_finite(v)],
           [(k, str(v)) for k, v in params.items()])
    return spark.createDataFrame([row], RUN_SCHEMA)


def ensure_fitted(spark: SparkSession, tables_dir: str, families: list[str] | None = None,
                  workers: int = 3) -> dict[str, dict | None]:
    """Fit (or load) several families concurrently; a failed family maps to None.

    Fits are independent Spark jobs, so a few of them share the cluster at
    once instead of queueing behind each other's many small stages.
    """
    families = list(families or MODEL_FAMILIES)
    split_rows(spark, tables_dir)

    def one(family: str) -> dict | None:
        try:
            return model_info(spark, tables_dir, family)
        except Exception:
            return None

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return dict(zip(families, pool.map(one, families)))


def train_all_families(spark: SparkSession, tables_dir: str, runs_path: str | None = None,
                       families: list[str] | None = None) -> DataFrame:
    """Fit every family on the same split, log one training run each, report their metrics.

    A family that fails to fit is left out and does not stop the others.
    """
    runs_path = runs_path or f"{run_folder(spark, 'runs')}/model_runs"
    ensure_fitted(spark, tables_dir, families)
    out = []
    for family in families or MODEL_FAMILIES:
        start = dt.datetime.now(dt.timezone.utc)
        try:
            info = model_info(spark, tables_dir, family)
            path = _model_path(spark, tables_dir, family)
        except Exception:
            # A family that fails to fit is reported by its absence.
            continue
        row = info["metrics"]
        metrics = {k: row[k] for k in METRIC_COLUMNS[3:]}
        run = run_record(spark, "churn_training", {"task": "training", "model_type": family, "model_path": path},
                         metrics, {k: v for k, v in info.get("params", {}).items()}, start)
        run.write.mode("append").parquet(runs_path)
        out.append(tuple(row[k] for k in METRIC_COLUMNS))
    return spark.createDataFrame(out, METRICS_SCHEMA)


def champion_family(spark: SparkSession, tables_dir: str) -> str:
    """The retraining champion: best held-out F1 over the six families (ties to the first listed)."""
    best = None
    infos = ensure_fitted(spark, tables_dir)
    for family in MODEL_FAMILIES:
        if infos.get(family) is None:
            continue
        f1 = infos[family]["metrics"]["test_f1_score"]
        if best is None or f1 > best[1]:
            best = (family, f1)
    if best is None:
        raise ValueError("no model family could be fitted")
    return best[0]


def feature_importance(spark: SparkSession, tables_dir: str, model_type: str = "random_forest") -> DataFrame:
    """Top ten features of a fitted model by importance (trees) or absolute coefficient."""
    model, _, _ = fitted_model(spark, tables_dir, model_type)
    pairs = mdl.feature_importances(model, model_type)
    return spark.createDataFrame([(model_type, i + 1, f, v) for i, (f, v) in enumerate(pairs)],
                                 "model_type string, rank int, feature string, importance double")


def model_roundtrip(spark: SparkSession, tables_dir: str, model_type: str = "logistic_regression",
                    folder: str | None = None) -> DataFrame:
    """Save a fitted model with its encoders and feature order, reload it, and score both ways."""
    model, _, _ = fitted_model(spark, tables_dir, model_type)
    folder = folder or f"{run_folder(spark, 'roundtrip')}/model"
    model.write().save(folder)
    reloaded = PipelineModel.load(folder)
    _, test = split_rows(spark, tables_dir)
    a = mdl.score(model, test, ["line_no"]).select("line_no", "churn_probability")
    b = mdl.score(reloaded, test, ["line_no"]).select("line_no", F.col("churn_probability").alias("reloaded_probability"))
    return a.join(b, "line_no").select("line_no", "churn_probability", "reloaded_probability",
                                       F.coalesce(F.col("churn_probability") == F.col("reloaded_probability"),
                                                  F.col("churn_probability").isNull()
                                                  & F.col("reloaded_probability").isNull()).alias("same"))


# ---------------------------------------------------------------- evaluation

def _winner_family(spark: SparkSession, tables_dir: str) -> str:
    """The family of the retraining winner named by the tracked runs (``best_model``)."""
    best = best_per_family(read_table(spark, tables_dir, "model_runs")).where(F.col("is_best")).first()
    if best is None:
        raise ValueError("no finished training run to take the model family from")
    return best["model_type"]


def _scored_test(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    model, _, _ = fitted_model(spark, tables_dir, family)
    _, test = split_rows(spark, tables_dir)
    return mdl.score(model, test, ["line_no", LABEL])


def evaluate_model(spark: SparkSession, tables_dir: str, model_type: str | None = None) -> DataFrame:
    """Metric/value table of the chosen (default: winning) family on the held-out part."""
    family = model_type or _winner_family(spark, tables_dir)
    return mdl.evaluation_table(_scored_test(spark, tables_dir, family))


def roc_curve_auc(spark: SparkSession, tables_dir: str, model_type: str | None = None) -> DataFrame:
    """ROC points per distinct score and the trapezoid AUC on the held-out part."""
    family = model_type or _winner_family(spark, tables_dir)
    return mdl.roc_points(_scored_test(spark, tables_dir, family))


def compare_models(spark: SparkSession, tables_dir: str, baseline: str = "logistic_regression",
                   candidate: str = "decision_tree") -> DataFrame:
    """Metric-by-metric comparison of two families on the same held-out rows."""
    base = evaluate_model(spark, tables_dir, baseline)
    cand = evaluate_model(spark, tables_dir, candidate).withColumnRenamed("value", "candidate")
    joined = base.withColumnRenamed("value", "baseline").join(cand, "metric", "left")
    cand_v = F.coalesce(F.col("candidate"), F.lit(0.0))
    return joined.select("metric", "baseline", cand_v.alias("candidate"),
                         (cand_v - F.col("baseline")).alias("improvement"),
                         F.when(F.col("baseline") == 0, F.lit(0.0))
                         .otherwise(100.0 * (cand_v - F.col("baseline")) / F.col("baseline")).alias("improvement_pct"))


def export_predictions(spark: SparkSession, tables_dir: str, model_type: str | None = None) -> DataFrame:
    """Held-out lines with their inputs, label and the model's predicted class."""
    model = champion_model(spark, tables_dir, model_type)
    _, test = split_rows(spark, tables_dir)
    scored = mdl.score(model, test, ["line_no", *FEATURES, LABEL])
    return scored.select("line_no", *FEATURES, F.col(LABEL).cast("bigint").alias(LABEL), "prediction")


def write_predictions_csv(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


# ---------------------------------------------------------------- scoring

def champion_model(spark: SparkSession, tables_dir: str, model_type: str | None = None) -> PipelineModel:
    """The model scoring jobs load once per job: the retraining champion unless a family is named."""
    return fitted_model(spark, tables_dir, model_type or champion_family(spark, tables_dir))[0]


def canonical_request_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload's keys resolved to the ten canonical model-input names."""
    return canonical_columns(read_table(spark, tables_dir, "score_requests"))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request-contract check per row and whole-batch verdicts."""
    return validate_request_rows(read_table(spark, tables_dir, "score_requests"))


def validate_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First model-input error per payload (empty when valid)."""
    return model_input_validation(read_table(spark, tables_dir, "score_requests"))


# ---------------------------------------------------------------- weekly retraining

def retrain_and_promote(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Train all families, pick the best by held-out F1, evaluate, gate, and promote.

    The winner's evaluation run is logged with its training run id; the gate
    checks it; the promotion decision compares its F1 with the champion's
    latest evaluation. The champion alias moves only when the decision says
    promote and the gate passed. Returns one summary row.
    """
    root = root or run_folder(spark, "retrain")
    runs_path = f"{root}/model_runs"
    metrics = train_all_families(spark, tables_dir, runs_path)
    order = F.array_position(F.array(*[F.lit(f) for f in MODEL_FAMILIES]), F.col("model_type"))
    best = metrics.orderBy(F.desc("test_f1_score"), order).first()
    if best is None:
        raise ValueError("no model family could be fitted")
    family = best["model_type"]
    new_runs = spark.read.parquet(runs_path)
    train_run = new_runs.where(F.exists("tags", lambda e: (e["key"] == "model_type") & (e["value"] == family))) \
        .orderBy(F.desc("start_time")).first()["run_id"]
    start = dt.datetime.now(dt.timezone.utc)
    table = {r["metric"]: r["value"] for r in evaluate_model(spark, tables_dir, family).collect()}
    eval_run = run_record(spark, "churn_evaluation", {"task": "evaluation", "model_type": family,
                                                      "source_run_id": train_run}, table, {}, start)
    eval_run.write.mode("append").parquet(runs_path)
    eval_id = eval_run.first()["run_id"]
    all_runs = read_table(spark, tables_dir, "model_runs").unionByName(spark.read.parquet(runs_path))
    verdict = gate(all_runs.where(F.col("run_id") == eval_id)).first()
    versions = read_table(spark, tables_dir, "model_versions")
    next_version = (versions.where(F.col("model_name") == "churn_classifier").agg(F.max("version")).first()[0] or 0) + 1
    candidate = spark.createDataFrame(
        [("churn_classifier", int(next_version), train_run, [], dt.datetime.now(dt.timezone.utc), "READY")],
        versions.schema)
    registry = versions.unionByName(candidate)
    decision = decide_promotion(registry, all_runs, "churn_classifier", int(next_version)).first()
    promoted = bool(decision["promote"]) and bool(verdict["passed"])
    if promoted:
        moved = registry.select("model_name", "version", "run_id", F.when(
            (F.col("model_name") == "churn_classifier") & (F.col("version") == next_version),
            F.array_union(F.array_remove("aliases", "champion"), F.array(F.lit("champion"))))
            .otherwise(F.array_remove("aliases", "champion")).alias("aliases"), "created_at", "status")
        moved.write.mode("errorifexists").parquet(f"{root}/model_versions")
    else:
        registry.write.mode("errorifexists").parquet(f"{root}/model_versions")
    row = (family, train_run, eval_id, table.get("f1_score"), table.get("accuracy_score"), table.get("roc_auc"),
           bool(verdict["passed"]), list(verdict["failed"]), int(next_version), decision["decision"], promoted)
    return spark.createDataFrame([row], "model_type string, training_run_id string, evaluation_run_id string, "
                                        "f1_score double, accuracy_score double, roc_auc double, gate_passed boolean, "
                                        "gate_failed array<string>, candidate_version bigint, decision string, "
                                        "promoted boolean")


# ---------------------------------------------------------------- reference SQL for request checks (DuckDB)

_REQ_PAIRS = [("Age", "age"), ("Tenure", "tenure_months"), ("Usage_Frequency", "usage_frequency"),
              ("Support_Calls", "support_calls"), ("Payment_Delay", "payment_delay_days"),
              ("Total_Spend", "total_spend"), ("Last_Interaction", "last_interaction_days"), ("Gender", "gender"),
              ("Subscription_Type", "subscription_type"), ("Contract_Length", "contract_length")]


def _key_sql(request: str, canonical: str) -> str:
    ci = f"list_filter(keys, lambda k: lower(k) = '{request.lower()}')"
    return (f"CASE WHEN list_contains(keys, '{request}') THEN '{request}' WHEN len({ci}) > 0 THEN {ci}[-1] "
            f"WHEN list_contains(keys, '{canonical}') THEN '{canonical}' END")


def _path(key: str) -> str:
    return f"('$.\"' || {key} || '\"')"


_RESOLVED = (
    "WITH o AS (SELECT request_id, batch_id, endpoint, CASE WHEN json_valid(payload) THEN payload END AS j "
    "FROM score_requests WHERE payload IS NOT NULL), "
    "o2 AS (SELECT *, json_keys(j) AS keys FROM o WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'), "
    "r AS (SELECT request_id, j, "
    + ", ".join(f"{_key_sql(r, c)} AS k_{c}" for r, c in _REQ_PAIRS) + " FROM o2) ")

CANONICAL_REQUEST_COLUMNS_SQL = _RESOLVED + (
    "SELECT request_id, "
    + ", ".join(f"json_extract_string(j, {_path(f'k_{c}')}) AS {c}" for c in FEATURES)
    + ", list_filter([" + ", ".join(f"CASE WHEN k_{c} IS NULL THEN '{c}' END" for _, c in _REQ_PAIRS)
    + "], lambda x: x IS NOT NULL) AS missing FROM r")

_NUM_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def _model_error_sql() -> str:
    parts = ["CASE WHEN len(missing) > 0 THEN 'Missing required fields: ' || array_to_string(missing, ', ')"]
    for c, lo, hi in MODEL_INPUT_RANGES:
        t = f"t_{c}"
        v = (f"(CASE WHEN {t} = 'BOOLEAN' THEN (CASE WHEN s_{c} = 'true' THEN 1.0 ELSE 0.0 END) "
             f"ELSE TRY_CAST(s_{c} AS DOUBLE) END)")
        parts.append(f"WHEN {t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({t} IN {_NUM_TYPES} OR {t} = 'BOOLEAN') "
                     f"THEN '{c} must be a number'")
        parts.append(f"WHEN {t} IS NOT NULL AND {t} <> 'NULL' AND (isnan({v}) OR {v} < {lo} OR {v} > {hi}) "
                     f"THEN '{c} must be between {lo} and {hi}'")
    for c, levels, message in MODEL_INPUT_LEVELS:
        lv = ", ".join(f"'{x}'" for x in levels)
        parts.append(f"WHEN NOT coalesce(t_{c} = 'VARCHAR' AND s_{c} IN ({lv}), false) THEN $${message}$$")
    return " ".join(parts) + " ELSE '' END"


VALIDATE_MODEL_INPUTS_SQL = _RESOLVED + (
    ", v AS (SELECT request_id, list_filter([" + ", ".join(f"CASE WHEN k_{c} IS NULL THEN '{c}' END" for c in FEATURES)
    + "], lambda x: x IS NOT NULL) AS missing, "
    + ", ".join(f"json_type(j, {_path(f'k_{c}')}) AS t_{c}, json_extract_string(j, {_path(f'k_{c}')}) AS s_{c}"
                for c in FEATURES)
    + " FROM r) SELECT request_id, (" + _model_error_sql() + ") = '' AS is_valid, " + _model_error_sql()
    + " AS error FROM v")


def _request_check_sql() -> str:
    checks = []
    ints = [("Age", 18, 65), ("Tenure", 1, 60), ("Usage_Frequency", 1, 30), ("Support_Calls", 0, 10),
            ("Payment_Delay", 0, 30), ("Last_Interaction", 1, 30)]
    for n, lo, hi in ints:
        t, s = f"json_type(j, '$.\"{n}\"')", f"json_extract_string(j, '$.\"{n}\"')"
        val = (f"CASE WHEN {t} IN {_NUM_TYPES} AND TRY_CAST({s} AS DOUBLE) = floor(TRY_CAST({s} AS DOUBLE)) "
               f"THEN TRY_CAST({s} AS DOUBLE) WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') "
               f"THEN TRY_CAST({s} AS DOUBLE) END")
        checks.append(f"CASE WHEN coalesce(({val}) BETWEEN {lo} AND {hi}, false) THEN NULL ELSE '{n}' END")
    t, s = "json_type(j, '$.\"Total_Spend\"')", "json_extract_string(j, '$.\"Total_Spend\"')"
    val = (f"CASE WHEN {t} IN {_NUM_TYPES} THEN TRY_CAST({s} AS DOUBLE) "
           f"WHEN {t} = 'VARCHAR' THEN TRY_CAST(trim({s}) AS DOUBLE) END")
    checks.append(f"CASE WHEN coalesce(NOT isnan({val}) AND ({val}) BETWEEN 100 AND 1000, false) THEN NULL "
                  f"ELSE 'Total_Spend' END")
    for n, levels in [("Gender", ["Male", "Female"]), ("Subscription_Type", ["Basic", "Standard", "Premium"]),
                      ("Contract_Length", ["Monthly", "Quarterly", "Annual"])]:
        t, s = f"json_type(j, '$.\"{n}\"')", f"json_extract_string(j, '$.\"{n}\"')"
        lv = ", ".join(f"'{x}'" for x in levels)
        checks.append(f"CASE WHEN coalesce({t} = 'VARCHAR' AND {s} IN ({lv}), false) THEN NULL ELSE '{n}' END")
    return "list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL)"


VALIDATE_REQUESTS_SQL = (
    "WITH o AS (SELECT request_id, batch_id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' "
    "THEN payload END AS j FROM score_requests WHERE endpoint IN ('/predict', '/predict/batch')), "
    "c AS (SELECT request_id, batch_id, " + _request_check_sql() + " AS violations FROM o), "
    "b AS (SELECT batch_id, bool_and(len(violations) = 0) AND count(*) BETWEEN 1 AND 1000 AS batch_valid "
    "FROM c GROUP BY batch_id) "
    "SELECT request_id, c.batch_id, len(violations) = 0 AS valid, violations, batch_valid FROM c JOIN b USING (batch_id)")
