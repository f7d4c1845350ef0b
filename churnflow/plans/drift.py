"""Drift monitoring job and its reports: baseline training file vs recent production log."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.parsing import parse_log_time
from churnflow.functions.stats import chi2_sf_sql, ks_sf_sql, normal_two_sided_p_sql
from churnflow.operators import drift as dr
from churnflow.operators.metrics import confusion_aggs, ratio_metrics
from churnflow.operators.ranks import running_totals
from churnflow.plans.predictions import RECENT_PREDICTIONS_SQL, recent_rows
from churnflow.plans.training_data import canonical_training
from churnflow.schemas import FEATURES, NUMERIC_FEATURES
from churnflow.session import shared_root
from churnflow.sources.tables import read_table

NOT_FEATURES = {"target", "prediction", "timestamp", "churned"}


def _baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_training(read_table(spark, tables_dir, "training_raw"))


def _current(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None, days: int) -> DataFrame:
    return recent_rows(read_table(spark, tables_dir, "prediction_log"), as_of, days)


def _monitored(features: list[str] | None = None) -> list[str]:
    return [f for f in (features or FEATURES) if f not in NOT_FEATURES]


def drift_inputs(baseline: DataFrame, current: DataFrame, features: list[str] | None = None):
    """Roles, the checkpointed value-count table and the per-column summary.

    The count table is small (distinct values per column) and feeds several
    tests, so it is written to the checkpoint folder once instead of being
    recomputed from the raw rows by each test.
    """
    roles = dr.column_roles(baseline, current, _monitored(features))
    shared_root(baseline.sparkSession)
    counts = dr.value_counts(baseline, current, roles).checkpoint(eager=True)
    return roles, counts, dr.column_summary(counts, roles)


def drift_column_roles(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                       days: int = 30) -> DataFrame:
    """Monitored features with their role and value counts."""
    base, cur = _baseline(spark, tables_dir), _current(spark, tables_dir, as_of, days)
    roles = dr.column_roles(base, cur, _monitored())
    return dr.column_summary(dr.value_counts(base, cur, roles), roles).select(
        "column_name", "role", F.col("distinct_values").cast("bigint"), "baseline_values")


def _tests(spark, tables_dir, as_of, days, log=None):
    base = _baseline(spark, tables_dir)
    cur = _current(spark, tables_dir, as_of, days) if log is None else recent_rows(log, as_of, days)
    _, counts, summary = drift_inputs(base, cur)
    return counts, summary, base, cur


def column_drift(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                 days: int = 30) -> DataFrame:
    """Per-feature drift with the test chosen by type, cardinality and baseline size."""
    counts, summary, _, _ = _tests(spark, tables_dir, as_of, days)
    return dr.column_drift(counts, summary)


def _one_test(name: str):
    def report(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
               days: int = 30) -> DataFrame:
        counts, summary, _, _ = _tests(spark, tables_dir, as_of, days)
        return dr.drift_by_tests(counts, summary)[name]
    return report


def drift_ks(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, days: int = 30) -> DataFrame:
    """Kolmogorov-Smirnov test of every numeric feature."""
    return _one_test("ks")(spark, tables_dir, as_of, days)


def drift_chi_square(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                     days: int = 30) -> DataFrame:
    """Chi-square test of every categorical or low-cardinality feature."""
    return _one_test("chisquare")(spark, tables_dir, as_of, days)


def drift_z_test(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                 days: int = 30) -> DataFrame:
    """Two-proportion z test of every two-valued feature."""
    return _one_test("z")(spark, tables_dir, as_of, days)


def drift_wasserstein(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                      days: int = 30) -> DataFrame:
    """Normalised Wasserstein distance of every numeric feature."""
    return _one_test("wasserstein")(spark, tables_dir, as_of, days)


def drift_jensen_shannon(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                         days: int = 30) -> DataFrame:
    """Jensen-Shannon distance of every categorical or low-cardinality feature."""
    return _one_test("jensenshannon")(spark, tables_dir, as_of, days)


def drift_summary(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                  days: int = 30) -> DataFrame:
    """Share of drifted features, status and both sample sizes."""
    counts, summary, base, cur = _tests(spark, tables_dir, as_of, days)
    return dr.summarize(dr.column_drift(counts, summary), base.select(F.count(F.lit(1))).scalar(),
                        cur.select(F.count(F.lit(1))).scalar())


def drift_check(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                days: int = 30) -> DataFrame:
    """The monitoring report: each feature's drift row with the dataset verdict repeated."""
    return drift_report(spark, tables_dir, read_table(spark, tables_dir, "prediction_log"), as_of, days)


def drift_report(spark: SparkSession, tables_dir: str, log: DataFrame, as_of: dt.datetime | None = None,
                 days: int = 30) -> DataFrame:
    """Drift of the logged inputs in ``log`` against the training data, with the dataset verdict repeated."""
    counts, summary, base, cur = _tests(spark, tables_dir, as_of, days, log)
    per_col = dr.column_drift(counts, summary)
    verdict = dr.summarize(per_col, base.select(F.count(F.lit(1))).scalar(),
                           cur.select(F.count(F.lit(1))).scalar())
    return per_col.crossJoin(F.broadcast(verdict.drop("drifted_columns", "total_columns")))


def write_report(report: DataFrame, path: str, html_path: str | None = None) -> dict:
    """Write the drift report as JSON (and optionally HTML); raise if it cannot be built.

    The report is one row per monitored feature, so it is small enough to
    gather for the JSON document.
    """
    rows = [r.asDict() for r in report.collect()]
    if not rows:
        raise ValueError("drift report is empty; no feature could be compared")
    doc = {"summary": {k: rows[0][k] for k in ("drift_share", "drift_status", "dataset_drift",
                                               "reference_rows", "current_rows")},
           "columns": {r["column_name"]: {k: r[k] for k in dr.RESULT_COLUMNS[1:]} for r in rows}}
    text = json.dumps(doc, indent=2, default=str, allow_nan=True)
    jvm_write_text(report.sparkSession, path, text)
    if html_path:
        body = "".join(f"<tr><td>{r['column_name']}</td><td>{r['statistical_test']}</td>"
                       f"<td>{r['drift_score']}</td><td>{r['drift_detected']}</td></tr>" for r in rows)
        jvm_write_text(report.sparkSession, html_path,
                       f"<html><body><h1>Drift: {doc['summary']['drift_status']}</h1><table>{body}</table>"
                       "</body></html>")
    return doc


def jvm_write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text document through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _windows(spark: SparkSession, tables_dir: str, as_of, days, baseline_end):
    log = read_table(spark, tables_dir, "prediction_log")
    current = recent_rows(log, as_of, days)
    parsed = parse_log_time("timestamp")
    if baseline_end is not None:
        end = F.lit(baseline_end).cast("timestamp")
    else:
        ref = F.lit(as_of).cast("timestamp") if as_of is not None else log.select(F.max(parsed)).scalar()
        end = ref - F.make_dt_interval(F.lit(int(days)))
    baseline = log.withColumn("parsed_at", parsed).where(F.col("parsed_at") < end)
    return baseline, current


def prediction_drift(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                     days: int = 30, baseline_end: dt.datetime | None = None) -> DataFrame:
    """Drift of predictions and observed labels between an earlier and the recent window.

    By default the earlier window is everything before the recent one.
    """
    baseline, current = _windows(spark, tables_dir, as_of, days, baseline_end)
    roles = {"prediction": "numeric", "churned": "numeric"}
    shared_root(spark)
    counts = dr.value_counts(baseline, current, roles).checkpoint(eager=True)
    summary = dr.column_summary(counts, roles)
    tests = dr.drift_by_tests(counts, summary.withColumn("distinct_values", F.lit(2)))
    small = summary.where(F.col("baseline_values") <= dr.SMALL_SAMPLE).select("column_name")
    large = summary.where(F.col("baseline_values") > dr.SMALL_SAMPLE).select("column_name")
    return tests["z"].join(small, "column_name", "left_semi").unionByName(
        tests["jensenshannon"].join(large, "column_name", "left_semi"))


def performance_comparison(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                           days: int = 30, baseline_end: dt.datetime | None = None) -> DataFrame:
    """Accuracy, precision, recall and F1 of logged predictions, earlier vs recent window."""
    baseline, current = _windows(spark, tables_dir, as_of, days, baseline_end)
    both = baseline.select(F.lit("reference").alias("side"), "churned", "prediction").unionByName(
        current.select(F.lit("current").alias("side"), "churned", "prediction"))
    labelled = both.where(F.col("churned").isin(0, 1))
    sides = spark.createDataFrame([("reference",), ("current",)], "side string")
    counts = labelled.groupBy("side").agg(F.count(F.lit(1)).alias("n"), *confusion_aggs())
    counts = sides.join(counts, "side", "left").na.fill(0, ["n", "tn", "fp", "fn", "tp"])
    return counts.select("side", F.col("n").cast("bigint"), *ratio_metrics())


def _sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _baseline(spark, tables_dir).select(F.lit("baseline").alias("side"), *NUMERIC_FEATURES)
    cur = read_table(spark, tables_dir, "prediction_log").select(F.lit("current").alias("side"), *NUMERIC_FEATURES)
    return base.unionByName(cur)


def sample_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, non-null count, min, max, mean and sample deviation per side and numeric feature."""
    both = _sides(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in NUMERIC_FEATURES:
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"),
                             F.avg(x).alias("mean"), F.stddev_samp(x).alias("std")).alias(c))
    wide = both.groupBy("side").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").alias("s")) for c in NUMERIC_FEATURES])
    return wide.select("side", "rows", F.explode(entries).alias("e")).select(
        "side", "e.feature", "rows", "e.s.n", "e.s.min", "e.s.max", "e.s.mean", "e.s.std")


def _ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = read_table(spark, tables_dir, "training_raw").select(F.lit("baseline").alias("side"), "age")
    cur = read_table(spark, tables_dir, "prediction_log").select(F.lit("current").alias("side"), "age")
    return base.unionByName(cur).where(F.col("age").isNotNull())


def histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width age histograms per side over each side's own range (last bin closed)."""
    ages = _ages(spark, tables_dir)
    rng = ages.groupBy("side").agg(F.min("age").alias("lo0"), F.max("age").alias("hi0"))
    rng = rng.select("side", F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # One small row per side; adaptive execution broadcasts it.
    binned = ages.join(rng, "side").select(
        "side", F.least(F.floor((F.col("age") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("side", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = rng.select("side", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["side", "bin"], "left").select(
        "side", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def rank_binned_means(spark: SparkSession, tables_dir: str, bins: int = 150) -> DataFrame:
    """Mean of each rank bin of the sorted ages per side, and the variance of those means.

    Work happens on distinct values: each value covers a run of sorted
    positions (from running counts), and the run is split arithmetically
    into the bins it overlaps, so no row-level global sort is needed.
    """
    ages = _ages(spark, tables_dir).select("side", F.col("age").cast("double").alias("v"))
    counts = ages.groupBy("side", "v").agg(F.count(F.lit(1)).alias("c"))
    cum = running_totals(counts, ["v"], ["c"], ["side"])
    n = counts.groupBy("side").agg(F.sum("c").alias("n"))
    runs = cum.join(n, "side").select("side", "v", "c", "n", (F.col("c_cum") - F.col("c")).alias("s"),
                                      (F.col("c_cum") - 1).alias("e"))
    b = F.lit(bins)

    def bin_of(i):
        return F.when(F.col("n") <= 1, F.lit(0)).otherwise(F.greatest(
            F.floor((b * i + F.col("n") - 2) / (F.col("n") - 1)) - 1, F.lit(0)))

    spans = runs.select("*", F.explode(F.sequence(bin_of(F.col("s")).cast("int"), bin_of(F.col("e")).cast("int")))
                        .alias("bin"))
    start = F.when(F.col("bin") == 0, F.lit(0)).otherwise(F.floor(F.col("bin") * (F.col("n") - 1) / b) + 1)
    end = F.when(F.col("n") <= 1, F.lit(0)).otherwise(F.floor((F.col("bin") + 1) * (F.col("n") - 1) / b))
    part = spans.select("side", "v", "bin", (F.least(F.col("e"), end) - F.greatest(F.col("s"), start) + 1).alias("k"))
    per_bin = part.where(F.col("k") > 0).groupBy("side", "bin").agg(
        F.sum("k").alias("values"), (F.sum(F.col("k") * F.col("v")) / F.sum("k")).alias("mean"))
    var = per_bin.groupBy("side").agg(F.var_samp("mean").alias("means_variance"))
    return per_bin.join(var, "side").select("side", F.col("bin").cast("int"), F.col("values").cast("bigint"),
                                            "mean", "means_variance")


# ---------------------------------------------------------------- reference SQL (DuckDB)


_RAW_NAME = {"tenure_months": "tenure", "payment_delay_days": "payment_delay",
             "last_interaction_days": "last_interaction"}
_CATEGORICAL = {"gender", "subscription_type", "contract_length"}


def _stack_sql(feature: str, side: int, source: str, raw: bool) -> str:
    col = _RAW_NAME.get(feature, feature) if raw else feature
    if feature in _CATEGORICAL:
        return (f"SELECT '{feature}' AS column_name, {side} AS side, NULL::DOUBLE AS num, {col}::VARCHAR AS txt "
                f"FROM {source} WHERE {col} IS NOT NULL")
    return (f"SELECT '{feature}' AS column_name, {side} AS side, {col}::DOUBLE AS num, NULL::VARCHAR AS txt "
            f"FROM {source} WHERE {col} IS NOT NULL")


_DRIFT_CTES = (
    "WITH cur AS (" + RECENT_PREDICTIONS_SQL + "), s AS ("
    + " UNION ALL ".join([_stack_sql(f, 0, "training_raw", True) for f in FEATURES]
                         + [_stack_sql(f, 1, "cur", False) for f in FEATURES]) + "), "
    "k AS (SELECT column_name, num, txt, count(*) FILTER (WHERE side = 0) AS cb, "
    "count(*) FILTER (WHERE side = 1) AS cc FROM s GROUP BY ALL), "
    "m AS (SELECT column_name, CASE WHEN column_name IN ('gender', 'subscription_type', 'contract_length') "
    "THEN 'categorical' ELSE 'numeric' END AS role, count(*) AS distinct_values, sum(cb) AS baseline_values, "
    "sum(cc) AS current_values FROM k GROUP BY column_name), "
    "kk AS (SELECT k.*, m.baseline_values AS bm, m.current_values AS cn, m.role, m.distinct_values FROM k JOIN m USING (column_name)), "
    "cdf AS (SELECT column_name, num, bm, cn, "
    "sum(cb) OVER (PARTITION BY column_name ORDER BY num) / bm AS fb, "
    "sum(cc) OVER (PARTITION BY column_name ORDER BY num) / cn AS fc, "
    "lead(num) OVER (PARTITION BY column_name ORDER BY num) AS nxt FROM kk WHERE role = 'numeric'), "
    "ks AS (SELECT column_name, 'ks' AS statistical_test, max(abs(fb - fc)) AS statistic, "
    + ks_sf_sql("sqrt(any_value(bm)::DOUBLE * any_value(cn) / (any_value(bm) + any_value(cn))) * max(abs(fb - fc))")
    + " AS drift_score, 0.05 AS threshold FROM cdf GROUP BY column_name), "
    "sd AS (SELECT column_name, sqrt(sum(cb * pow(num - mu, 2)) / sum(cb)) AS std_pop FROM "
    "(SELECT *, sum(num * cb) OVER (PARTITION BY column_name) / sum(cb) OVER (PARTITION BY column_name) AS mu "
    "FROM kk WHERE role = 'numeric' AND cb > 0) GROUP BY column_name), "
    "ws AS (SELECT c.column_name, 'wasserstein' AS statistical_test, sum(abs(fb - fc) * coalesce(nxt - num, 0)) AS statistic, "
    "sum(abs(fb - fc) * coalesce(nxt - num, 0)) / greatest(any_value(sd.std_pop), 0.001) AS drift_score, "
    "0.1 AS threshold FROM cdf c JOIN sd USING (column_name) GROUP BY c.column_name), "
    "lc AS (SELECT * FROM kk WHERE role = 'categorical' OR distinct_values <= 5), "
    "chi0 AS (SELECT column_name, sum(CASE WHEN cb > 0 THEN pow(cc - cb::DOUBLE / bm * cn, 2) / (cb::DOUBLE / bm * cn) END) AS st, "
    "count(*) AS levels, count(*) FILTER (WHERE cb = 0 AND cc > 0) AS new_levels FROM lc GROUP BY column_name), "
    "chi AS (SELECT column_name, 'chisquare' AS statistical_test, "
    "CASE WHEN new_levels > 0 THEN 'inf'::DOUBLE ELSE coalesce(st, 0.0) END AS statistic, "
    "CASE WHEN new_levels > 0 THEN 0.0 WHEN levels <= 1 THEN 1.0 ELSE " + chi2_sf_sql("st", "levels - 1")
    + " END AS drift_score, 0.05 AS threshold FROM chi0), "
    "js AS (SELECT column_name, 'jensenshannon' AS statistical_test, "
    "sqrt(greatest(sum(CASE WHEN cb > 0 THEN cb::DOUBLE / bm * ln((cb::DOUBLE / bm) / ((cb::DOUBLE / bm + cc::DOUBLE / cn) / 2)) ELSE 0 END"
    " + CASE WHEN cc > 0 THEN cc::DOUBLE / cn * ln((cc::DOUBLE / cn) / ((cb::DOUBLE / bm + cc::DOUBLE / cn) / 2)) ELSE 0 END) / 2, 0)) AS statistic, "
    "0.1 AS threshold FROM lc GROUP BY column_name), "
    "zt0 AS (SELECT column_name, arg_max(cb, (num, txt)) AS b1, arg_max(cc, (num, txt)) AS c1, any_value(bm) AS mm, "
    "any_value(cn) AS nn FROM kk WHERE distinct_values <= 2 GROUP BY column_name), "
    "zt1 AS (SELECT *, (b1 + c1)::DOUBLE / (mm + nn) AS pp FROM zt0), "
    "zt AS (SELECT column_name, 'z' AS statistical_test, CASE WHEN pp <= 0 OR pp >= 1 THEN 0.0 ELSE "
    "(b1::DOUBLE / mm - c1::DOUBLE / nn) / sqrt(pp * (1 - pp) * (1.0 / mm + 1.0 / nn)) END AS statistic, 0.05 AS threshold FROM zt1), "
    "choice AS (SELECT column_name, CASE WHEN baseline_values <= 1000 THEN "
    "CASE WHEN role = 'numeric' AND distinct_values > 5 THEN 'ks' WHEN distinct_values <= 2 THEN 'z' ELSE 'chisquare' END "
    "ELSE CASE WHEN role = 'numeric' AND distinct_values > 5 THEN 'wasserstein' ELSE 'jensenshannon' END END AS statistical_test FROM m), "
    "alltests AS ("
    "SELECT column_name, statistical_test, statistic, drift_score, threshold, drift_score < 0.05 AS drift_detected FROM ks "
    "UNION ALL SELECT column_name, statistical_test, statistic, drift_score, threshold, drift_score >= 0.1 FROM ws "
    "UNION ALL SELECT column_name, statistical_test, statistic, drift_score, threshold, drift_score < 0.05 FROM chi "
    "UNION ALL SELECT column_name, statistical_test, statistic, statistic, threshold, statistic >= 0.1 FROM js "
    "UNION ALL SELECT column_name, statistical_test, statistic, " + normal_two_sided_p_sql("statistic")
    + ", threshold, " + normal_two_sided_p_sql("statistic") + " < 0.05 FROM zt), "
    "cd AS (SELECT a.* FROM alltests a JOIN choice USING (column_name, statistical_test)), "
    "verdict AS (SELECT count(*) FILTER (WHERE drift_detected) AS drifted_columns, count(*) AS total_columns, "
    "CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE drift_detected))::DOUBLE / count(*) ELSE 0.0 END AS drift_share, "
    "(SELECT count(*) FROM training_raw) AS reference_rows, (SELECT count(*) FROM cur) AS current_rows FROM cd) ")

_RESULT = "column_name, statistical_test, statistic, drift_score, threshold, drift_detected"

DRIFT_COLUMN_ROLES_SQL = _DRIFT_CTES + "SELECT column_name, role, distinct_values, baseline_values::BIGINT AS baseline_values FROM m"
COLUMN_DRIFT_SQL = _DRIFT_CTES + f"SELECT {_RESULT} FROM cd"
DRIFT_KS_SQL = _DRIFT_CTES + f"SELECT {_RESULT} FROM alltests WHERE statistical_test = 'ks'"
DRIFT_WASSERSTEIN_SQL = _DRIFT_CTES + f"SELECT {_RESULT} FROM alltests WHERE statistical_test = 'wasserstein'"
DRIFT_CHI_SQUARE_SQL = _DRIFT_CTES + f"SELECT {_RESULT} FROM alltests WHERE statistical_test = 'chisquare'"
DRIFT_JENSEN_SHANNON_SQL = _DRIFT_CTES + f"SELECT {_RESULT} FROM alltests WHERE statistical_test = 'jensenshannon'"
DRIFT_Z_TEST_SQL = _DRIFT_CTES + f"SELECT {_RESULT} FROM alltests WHERE statistical_test = 'z'"
_STATUS = "CASE WHEN drift_share > 0.5 THEN 'HIGH' WHEN drift_share > 0.2 THEN 'MEDIUM' ELSE 'LOW' END"
DRIFT_SUMMARY_SQL = _DRIFT_CTES + (
    f"SELECT drifted_columns, total_columns, drift_share, {_STATUS} AS drift_status, drift_share >= 0.5 AS dataset_drift, "
    "reference_rows, current_rows FROM verdict")
DRIFT_CHECK_SQL = _DRIFT_CTES + (
    f"SELECT {_RESULT}, drift_share, {_STATUS} AS drift_status, drift_share >= 0.5 AS dataset_drift, "
    "reference_rows, current_rows FROM cd, verdict")

_PARSED = ("CASE WHEN regexp_full_match(\"timestamp\", '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2}(\\.\\d+)?|"
           "T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z?)') THEN TRY_CAST(regexp_replace(replace(\"timestamp\", 'T', ' '), "
           "'Z$', '') AS TIMESTAMP) AT TIME ZONE 'UTC' END")
_WINDOWS = (
    f"WITH p AS (SELECT *, {_PARSED} AS parsed_at FROM prediction_log), "
    "ref AS (SELECT max(parsed_at) AS r, count(parsed_at) AS valid FROM p), "
    "cur AS (SELECT p.* FROM p, ref WHERE ref.valid = 0 OR p.parsed_at >= ref.r - INTERVAL 30 DAY), "
    "base AS (SELECT p.* FROM p, ref WHERE p.parsed_at < ref.r - INTERVAL 30 DAY) ")

PERFORMANCE_COMPARISON_SQL = _WINDOWS + """,
 bothsides AS (SELECT 'reference' AS side, churned, prediction FROM base UNION ALL
          SELECT 'current', churned, prediction FROM cur),
 l AS (SELECT * FROM bothsides WHERE churned IN (0, 1)),
 c AS (SELECT s.side, count(l.side) AS n,
         count(*) FILTER (WHERE l.churned = 1 AND l.prediction = 1) AS tp,
         count(*) FILTER (WHERE l.churned = 0 AND l.prediction = 1) AS fp,
         count(*) FILTER (WHERE l.churned = 1 AND l.prediction = 0) AS fn,
         count(*) FILTER (WHERE l.churned = l.prediction) AS correct
       FROM (VALUES ('reference'), ('current')) s(side) LEFT JOIN l ON l.side = s.side GROUP BY s.side),
 r AS (SELECT side, n, CASE WHEN n > 0 THEN correct::DOUBLE / n ELSE 0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT side, n, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM r
"""

PREDICTION_DRIFT_SQL = _WINDOWS + """,
 s AS (SELECT 'prediction' AS column_name, 0 AS side, prediction::DOUBLE AS v FROM base WHERE prediction IS NOT NULL
       UNION ALL SELECT 'prediction', 1, prediction::DOUBLE FROM cur WHERE prediction IS NOT NULL
       UNION ALL SELECT 'churned', 0, churned::DOUBLE FROM base WHERE churned IS NOT NULL
       UNION ALL SELECT 'churned', 1, churned::DOUBLE FROM cur WHERE churned IS NOT NULL),
 k AS (SELECT column_name, v, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cc
       FROM s GROUP BY ALL),
 m AS (SELECT column_name, sum(cb) AS bm, sum(cc) AS cn FROM k GROUP BY column_name),
 kk AS (SELECT * FROM k JOIN m USING (column_name)),
 zt0 AS (SELECT column_name, arg_max(cb, v) AS b1, arg_max(cc, v) AS c1, any_value(bm) AS mm, any_value(cn) AS nn
         FROM kk GROUP BY column_name),
 zt AS (SELECT column_name, CASE WHEN pp <= 0 OR pp >= 1 THEN 0.0 ELSE
        (b1::DOUBLE / mm - c1::DOUBLE / nn) / sqrt(pp * (1 - pp) * (1.0 / mm + 1.0 / nn)) END AS statistic, mm
        FROM (SELECT *, (b1 + c1)::DOUBLE / (mm + nn) AS pp FROM zt0)),
 js AS (SELECT column_name, sqrt(greatest(sum(
        CASE WHEN cb > 0 THEN cb::DOUBLE / bm * ln((cb::DOUBLE / bm) / ((cb::DOUBLE / bm + cc::DOUBLE / cn) / 2)) ELSE 0 END
        + CASE WHEN cc > 0 THEN cc::DOUBLE / cn * ln((cc::DOUBLE / cn) / ((cb::DOUBLE / bm + cc::DOUBLE / cn) / 2)) ELSE 0 END)
        / 2, 0)) AS statistic, any_value(bm) AS mm FROM kk GROUP BY column_name)
SELECT column_name, 'z' AS statistical_test, statistic, """ + normal_two_sided_p_sql("statistic") + """ AS drift_score,
       0.05 AS threshold, """ + normal_two_sided_p_sql("statistic") + """ < 0.05 AS drift_detected FROM zt WHERE mm <= 1000
UNION ALL
SELECT column_name, 'jensenshannon', statistic, statistic, 0.1, statistic >= 0.1 FROM js WHERE mm > 1000
"""

_NUM_RAW = [(_RAW_NAME.get(f, f), f) for f in NUMERIC_FEATURES]
SAMPLE_COMPARISON_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'baseline' AS side, '{f}' AS feature, count(*) AS rows, count({r}) AS n, min({r}) AS min, "
     f"max({r}) AS max, avg({r}) AS mean, stddev_samp({r}) AS std FROM training_raw" for r, f in _NUM_RAW]
    + [f"SELECT 'current', '{f}', count(*), count({f}), min({f}), max({f}), avg({f}), stddev_samp({f}) "
       f"FROM prediction_log" for _, f in _NUM_RAW])

_AGES = ("WITH a AS (SELECT 'baseline' AS side, age FROM training_raw WHERE age IS NOT NULL UNION ALL "
         "SELECT 'current', age FROM prediction_log WHERE age IS NOT NULL) ")

HISTOGRAM_SQL = _AGES + """,
 r0 AS (SELECT side, min(age) AS lo0, max(age) AS hi0 FROM a GROUP BY side),
 r AS (SELECT side, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
 rw AS (SELECT *, (hi - lo) / 50 AS w FROM r),
 b AS (SELECT a.side, CAST(least(floor((a.age - rw.lo) / rw.w) + 1, 50) AS INTEGER) AS bin FROM a JOIN rw USING (side)),
 c AS (SELECT side, bin, count(*) AS rows FROM b GROUP BY ALL)
SELECT rw.side, CAST(g.bin AS INTEGER) AS bin, rw.lo + (g.bin - 1) * rw.w AS lower, rw.lo + g.bin * rw.w AS upper,
       coalesce(c.rows, 0) AS rows
FROM rw, range(1, 51) g(bin) LEFT JOIN c ON c.side = rw.side AND c.bin = g.bin
"""

RANK_BINNED_MEANS_SQL = _AGES + """,
 o AS (SELECT side, age, row_number() OVER (PARTITION BY side ORDER BY age) - 1 AS i,
              count(*) OVER (PARTITION BY side) AS n FROM a),
 b AS (SELECT side, age, CASE WHEN n <= 1 THEN 0 ELSE greatest(ceil(i * 150.0 / (n - 1)) - 1, 0) END AS bin FROM o),
 g AS (SELECT side, CAST(bin AS INTEGER) AS bin, count(*) AS "values", avg(age) AS mean FROM b GROUP BY ALL)
SELECT side, bin, "values", mean, var_samp(mean) OVER (PARTITION BY side) AS means_variance FROM g
"""
