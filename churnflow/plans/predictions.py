"""Reports over the prediction log: recent sample, totals, confusion and accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.parsing import PARSE_LOG_TIME_SQL, parse_log_time
from churnflow.operators.metrics import confusion_aggs, ratio_metrics
from churnflow.sources.tables import read_table


def _as_of(df: DataFrame, as_of: dt.datetime | None, parsed: Column) -> Column:
    """A given reference time, or by default the newest parsed time in the log."""
    if as_of is not None:
        return F.lit(as_of).cast("timestamp")
    return df.select(F.max(parsed)).scalar()


def recent_rows(log: DataFrame, as_of: dt.datetime | None = None, days: int = 30,
                time_col: str = "timestamp", check_empty: bool = True) -> DataFrame:
    """Rows whose parsed time is at or after ``as_of - days``, plus ``parsed_at``.

    If no row has a parsable time, every row is kept. An empty result raises.
    """
    if not 1 <= int(days) <= 365:
        raise ValueError("days must be between 1 and 365")
    parsed = parse_log_time(F.col(time_col))
    with_time = log.withColumn("parsed_at", parsed)
    any_valid = log.select(F.count(parsed) > 0).scalar()
    cutoff = _as_of(log, as_of, parsed) - F.make_dt_interval(F.lit(int(days)))
    kept = with_time.where(~any_valid | (F.col("parsed_at") >= cutoff))
    if check_empty and kept.isEmpty():
        raise ValueError(f"no production rows in the last {days} days; nothing to compare")
    return kept


def recent_predictions(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                       days: int = 30) -> DataFrame:
    """The current drift sample: prediction-log rows of the last ``days`` days."""
    return recent_rows(read_table(spark, tables_dir, "prediction_log"), as_of, days)


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total predictions, CHURN (1) and ACTIVE (0) counts and the churn percentage."""
    log = read_table(spark, tables_dir, "prediction_log")
    agg = log.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.col("prediction") == 1).alias("churn"),
                  F.count_if(F.col("prediction") == 0).alias("active"))
    return agg.select("total", "churn", "active",
                      F.when(F.col("total") > 0, 100.0 * F.col("churn") / F.col("total"))
                      .otherwise(F.lit(0.0)).alias("churn_percent"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged predictions against feedback labels: all four (actual, predicted) cells."""
    log = read_table(spark, tables_dir, "prediction_log").where(F.col("churned").isin(0, 1))
    counts = log.groupBy(F.col("churned").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual bigint, predicted bigint")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 against feedback labels, per month and overall.

    One grouping-sets aggregation: the per-month groups and the grand total
    come from the same pass; rows without a parsable time only reach the total.
    """
    log = read_table(spark, tables_dir, "prediction_log").where(F.col("churned").isin(0, 1))
    log = log.withColumn("month", F.trunc(F.to_date(parse_log_time("timestamp")), "month"))
    grouped = log.rollup("month").agg(F.count(F.lit(1)).alias("n"), *confusion_aggs(),
                                      F.grouping("month").alias("__total"))
    grouped = grouped.where((F.col("__total") == 1) | F.col("month").isNotNull())
    return grouped.select(F.when(F.col("__total") == 0, F.col("month")).alias("month"),
                          "n", *ratio_metrics())


RECENT_PREDICTIONS_SQL = f"""
WITH p AS (SELECT *, {PARSE_LOG_TIME_SQL} AS parsed_at FROM prediction_log)
SELECT * FROM p
WHERE (SELECT count(parsed_at) FROM p) = 0
   OR parsed_at >= (SELECT max(parsed_at) FROM p) - INTERVAL 30 DAY
"""

PREDICTION_SUMMARY_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE prediction = 1) AS churn,
       count(*) FILTER (WHERE prediction = 0) AS active,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE prediction = 1) / count(*)
            ELSE 0.0 END AS churn_percent
FROM prediction_log
"""

CONFUSION_MATRIX_SQL = """
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM prediction_log l
        WHERE l.churned = a.actual AND l.prediction = p.predicted) AS rows
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
"""

_METRICS_SELECT = """
       count(*) AS n,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE churned = prediction))::DOUBLE / count(*) ELSE 0 END AS accuracy,
       CASE WHEN count(*) FILTER (WHERE prediction = 1) > 0 THEN
            (count(*) FILTER (WHERE churned = 1 AND prediction = 1))::DOUBLE / count(*) FILTER (WHERE prediction = 1) ELSE 0 END AS precision,
       CASE WHEN count(*) FILTER (WHERE churned = 1) > 0 THEN
            (count(*) FILTER (WHERE churned = 1 AND prediction = 1))::DOUBLE / count(*) FILTER (WHERE churned = 1) ELSE 0 END AS recall
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH l AS (SELECT *, date_trunc('month', {PARSE_LOG_TIME_SQL})::DATE AS month
           FROM prediction_log WHERE churned IN (0, 1)),
     g AS (SELECT month, {_METRICS_SELECT} FROM l WHERE month IS NOT NULL GROUP BY month
           UNION ALL
           SELECT NULL::DATE AS month, {_METRICS_SELECT} FROM l)
SELECT month, n, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM g
"""
