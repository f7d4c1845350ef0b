"""Service and scheduler health from the access log and task attempts.

Dashboards over scraped counters are restated as exact aggregates over the
log tables: tumbling windows are ``window()`` groups (aligned to the epoch,
hence to the hour), and histogram quantiles are interpolated inside fixed
buckets from per-bucket cumulative counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow.operators.quantiles import exact_quantiles
from churnflow.operators.dedup import pick_per_key
from churnflow.session import run_folder
from churnflow.sources.tables import read_table, read_table_stream
from churnflow.streaming import request_metrics as live

LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0]
BATCH_BOUNDS = [1.0, 5.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0]


def _window_start(ts: str, minutes: int) -> Column:
    return F.window(ts, f"{minutes} minutes").start


def request_rate(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Requests and requests per second per window, by path and for all paths (path null)."""
    log = read_table(spark, tables_dir, "request_log").select(
        _window_start("request_ts", minutes).alias("window_start"), "path")
    grouped = log.rollup("window_start", "path").agg(
        F.count(F.lit(1)).alias("requests"), F.grouping("window_start").alias("__g"))
    return grouped.where(F.col("__g") == 0).select(
        "window_start", "path", "requests", (F.col("requests") / (minutes * 60.0)).alias("rate_per_s"))


def error_rate(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Requests, 5xx errors and error percentage per window."""
    log = read_table(spark, tables_dir, "request_log")
    return (log.groupBy(_window_start("request_ts", minutes).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status").between(500, 599)).alias("errors"))
            .select("window_start", "requests", "errors",
                    (100.0 * F.col("errors") / F.col("requests")).alias("error_percent")))


def bucket_quantile(cum: Sequence[Column], n: Column, bounds: Sequence[float], q: float) -> Column:
    """Quantile ``q`` interpolated inside cumulative buckets (the +Inf bucket last).

    The first bucket whose cumulative count reaches ``q * n`` holds the rank;
    the value is interpolated linearly between its bounds (0 below the first).
    A rank in the +Inf bucket gives the largest finite bound.
    """
    rank = F.lit(q) * n
    expr = None
    for i, upper in enumerate(list(bounds) + [None]):
        lower = 0.0 if i == 0 else bounds[i - 1]
        below = F.lit(0) if i == 0 else cum[i - 1]
        if upper is None:
            value = F.lit(float(bounds[-1]))
        else:
            value = F.lit(lower) + F.lit(upper - lower) * (rank - below) / (cum[i] - below)
        cond = cum[i] >= rank
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _histogram_quantiles(df: DataFrame, value: str, ts: str, minutes: int,
                         bounds: Sequence[float], qs: Sequence[float], metric: str) -> DataFrame:
    x = F.col(value).cast("double")
    cum_aggs = [F.count_if(x <= F.lit(b)).alias(f"__c{i}") for i, b in enumerate(bounds)]
    counts = (df.where(x.isNotNull())
              .groupBy(_window_start(ts, minutes).alias("window_start"))
              .agg(F.count(F.lit(1)).alias("n"), *cum_aggs))
    cum = [F.col(f"__c{i}") for i in range(len(bounds))] + [F.col("n")]
    rows = F.array(*[F.struct(F.lit(float(q)).alias("q"),
                              bucket_quantile(cum, F.col("n"), bounds, q).alias("value")) for q in qs])
    return counts.select(F.lit(metric).alias("metric"), "window_start", "n",
                         F.explode(rows).alias("__r")).select(
        "metric", "window_start", "__r.q", "n", "__r.value")


def bucket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency p50/p95/p99 per 5 minutes and batch-size p50/p95 per 10 minutes."""
    log = read_table(spark, tables_dir, "request_log")
    latency = _histogram_quantiles(log, "duration_s", "request_ts", 5, LATENCY_BOUNDS,
                                   [0.5, 0.95, 0.99], "latency_s")
    batches = _histogram_quantiles(log.where(F.col("path") == "/predict/batch"), "batch_size",
                                   "request_ts", 10, BATCH_BOUNDS, [0.5, 0.95], "batch_size")
    return latency.unionByName(batches)


def _counted_predictions(log: DataFrame, minutes: int) -> DataFrame:
    """One row per (line, result) with the number of predictions it stands for."""
    single = F.array(F.struct(F.col("result").alias("result"), F.lit(1).cast("bigint").alias("k")))
    batch = F.array(
        F.struct(F.lit("churn").alias("result"), F.col("churn_count").cast("bigint").alias("k")),
        F.struct(F.lit("no_churn").alias("result"),
                 (F.col("batch_size") - F.col("churn_count")).cast("bigint").alias("k")))
    endpoint = (F.when((F.col("path") == "/predict") & F.col("result").isNotNull(), F.lit("single"))
                .when((F.col("path") == "/predict/customer") & F.col("result").isNotNull(),
                      F.lit("customer_id"))
                .when((F.col("path") == "/predict/batch") & F.col("churn_count").isNotNull(),
                      F.lit("batch")))
    rows = log.select(_window_start("request_ts", minutes).alias("window_start"),
                      endpoint.alias("endpoint"), "result", "churn_count", "batch_size")
    rows = rows.where(F.col("endpoint").isNotNull())
    return rows.select("window_start", "endpoint", F.explode(
        F.when(F.col("endpoint") == "batch", batch).otherwise(single)).alias("__p")).select(
        "window_start", "endpoint", "__p.result", F.col("__p.k").alias("k"))


def prediction_mix(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Predictions by window, endpoint and result; overall rows per result with churn %."""
    counted = _counted_predictions(read_table(spark, tables_dir, "request_log"), minutes)
    per = counted.groupBy("window_start", "endpoint", "result").agg(F.sum("k").alias("predictions"))
    overall = counted.groupBy("result").agg(F.sum("k").alias("predictions"))
    total = overall.select(
        F.sum("predictions").alias("__all"),
        F.sum(F.when(F.col("result") == "churn", F.col("predictions")).otherwise(0)).alias("__churn"))
    overall = overall.crossJoin(F.broadcast(total)).select(
        F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("string").alias("endpoint"),
        "result", "predictions", (F.col("predictions") / (minutes * 60.0)).alias("rate_per_s"),
        F.when(F.col("__all") > 0, 100.0 * F.col("__churn") / F.col("__all")).alias("churn_percent"))
    per = per.select("window_start", "endpoint", "result", "predictions",
                     (F.col("predictions") / (minutes * 60.0)).alias("rate_per_s"),
                     F.lit(None).cast("double").alias("churn_percent"))
    return per.unionByName(overall).where(F.col("predictions") > 0).select(
        "window_start", "endpoint", "result", F.col("predictions").cast("bigint"), "rate_per_s",
        "churn_percent")


def lookup_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of by-id feature lookups that found the customer, per UTC day and overall."""
    log = read_table(spark, tables_dir, "request_log").where(
        (F.col("path") == "/predict/customer") & F.col("lookup_ok").isNotNull())
    grouped = log.withColumn("day", F.to_date("request_ts")).rollup("day").agg(
        F.count(F.lit(1)).alias("lookups"), F.count_if(F.col("lookup_ok")).alias("succeeded"),
        F.grouping("day").alias("__g"))
    return grouped.select("day", "lookups", "succeeded",
                          F.try_divide(100.0 * F.col("succeeded"), F.col("lookups")).alias("success_percent"))


def _seconds(a: str, b: str) -> Column:
    return (F.unix_micros(F.col(a)) - F.unix_micros(F.col(b))) / 1e6


def job_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs by outcome, p95 run duration and p95 task start delay per scheduled job."""
    tasks = read_table(spark, tables_dir, "task_runs")
    run = ["deployment", "dag_id", "run_id"]
    latest = pick_per_key(tasks, run + ["task_id"], [F.col("try_number"), F.col("ti_id")])
    state = F.col("state")
    run_state = latest.groupBy(*run).agg(
        F.max(state.isin("failed", "upstream_failed").cast("int")).alias("__f"),
        F.max((state.isNull() | state.isin("running", "up_for_retry")).cast("int")).alias("__r"))
    run_state = run_state.select(*run, F.when(F.col("__f") == 1, F.lit("failed"))
                                 .when(F.col("__r") == 1, F.lit("running"))
                                 .otherwise(F.lit("success")).alias("run_state"))
    spans = tasks.groupBy(*run).agg(
        F.min("start_date").alias("__s"), F.max("end_date").alias("__e"),
        F.count_if(F.col("start_date").isNull() | F.col("end_date").isNull()).alias("__nulls"))
    runs = run_state.join(spans, run)
    duration = F.when(F.col("run_state").isin("success", "failed") & (F.col("__nulls") == 0),
                      _seconds("__e", "__s"))
    per_job = runs.groupBy("deployment", "dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("run_state") == "success").alias("success_runs"),
        F.count_if(F.col("run_state") == "failed").alias("failed_runs"),
        F.count_if(F.col("run_state") == "running").alias("running_runs"))
    for rows, seconds, name in ((runs, duration, "p95_run_duration_s"),
                                (tasks, _seconds("start_date", "queued_at"), "p95_start_delay_s")):
        slow = exact_quantiles(rows.withColumn("value", seconds), ["deployment", "dag_id"], [0.95])
        per_job = per_job.join(slow.select("deployment", "dag_id", F.col("q")[0].alias(name)), ["deployment", "dag_id"], "left")
    return per_job.select(
        "deployment", "dag_id", "runs", "success_runs", "failed_runs", "running_runs",
        "p95_run_duration_s", "p95_start_delay_s")


def failed_task_ranking(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Tasks ranked by failed attempts finished in the 24 hours before ``as_of``.

    By default ``as_of`` is the start of the hour after the newest finish time.
    The ranking window runs over the per-task aggregate, never over raw rows.
    """
    tasks = read_table(spark, tables_dir, "task_runs")
    if as_of is None:
        ref = tasks.select(F.date_trunc("hour", F.max("end_date")) + F.expr("INTERVAL 1 HOUR")).scalar()
    else:
        ref = F.lit(as_of).cast("timestamp")
    recent = tasks.where((F.col("end_date") >= ref - F.expr("INTERVAL 24 HOURS")) & (F.col("end_date") < ref))
    per_task = recent.groupBy("deployment", "dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("finished"), F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(F.col("state") == "success").alias("success"))
    w = Window.partitionBy("deployment").orderBy(F.desc("failed"), "dag_id", "task_id")
    return per_task.select("deployment", "dag_id", "task_id", "finished", "failed", "success",
                           (F.col("finished") / 24.0).alias("finish_rate_per_h"),
                           F.row_number().over(w).cast("int").alias("rank"))


REQUEST_RATE_SQL = """
WITH l AS (SELECT time_bucket(INTERVAL 5 MINUTE, request_ts) AS window_start, path FROM request_log)
SELECT window_start, path, count(*) AS requests, count(*) / 300.0 AS rate_per_s FROM l
GROUP BY window_start, path
UNION ALL
SELECT window_start, NULL AS path, count(*), count(*) / 300.0 FROM l GROUP BY window_start
"""

ERROR_RATE_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, request_ts) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
       100.0 * count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_percent
FROM request_log GROUP BY 1
"""


def _bucket_sql(metric: str, col: str, minutes: int, bounds: Sequence[float], qs: Sequence[float],
                where: str) -> str:
    cums = ", ".join(f"count(*) FILTER (WHERE {col} <= {b}) AS c{i}" for i, b in enumerate(bounds))
    parts = []
    for q in qs:
        cases = []
        for i in range(len(bounds) + 1):
            below = "0" if i == 0 else f"c{i - 1}"
            cur = f"c{i}" if i < len(bounds) else "n"
            lower = 0.0 if i == 0 else bounds[i - 1]
            if i < len(bounds):
                val = f"{lower} + {bounds[i] - lower} * ({q} * n - {below}) / ({cur} - {below})"
            else:
                val = f"{bounds[-1]}"
            cases.append(f"WHEN {cur} >= {q} * n THEN {val}")
        parts.append(f"SELECT '{metric}' AS metric, window_start, {q} AS q, n, "
                     f"CASE {' '.join(cases)} END AS value FROM b")
    return (f"(WITH b AS (SELECT time_bucket(INTERVAL {minutes} MINUTE, request_ts) AS window_start, "
            f"count(*) AS n, {cums} FROM request_log WHERE {col} IS NOT NULL {where} GROUP BY 1) "
            + " UNION ALL ".join(parts) + ")")


BUCKET_QUANTILES_SQL = (
    "SELECT * FROM " + _bucket_sql("latency_s", "duration_s", 5, LATENCY_BOUNDS, [0.5, 0.95, 0.99], "")
    + " UNION ALL SELECT * FROM "
    + _bucket_sql("batch_size", "batch_size", 10, BATCH_BOUNDS, [0.5, 0.95], "AND path = '/predict/batch'"))

PREDICTION_MIX_SQL = """
WITH c AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, request_ts) AS window_start, 'single' AS endpoint,
         result, 1::BIGINT AS k FROM request_log WHERE path = '/predict' AND result IS NOT NULL
  UNION ALL
  SELECT time_bucket(INTERVAL 5 MINUTE, request_ts), 'customer_id', result, 1::BIGINT
  FROM request_log WHERE path = '/predict/customer' AND result IS NOT NULL
  UNION ALL
  SELECT time_bucket(INTERVAL 5 MINUTE, request_ts), 'batch', 'churn', churn_count::BIGINT
  FROM request_log WHERE path = '/predict/batch' AND churn_count IS NOT NULL
  UNION ALL
  SELECT time_bucket(INTERVAL 5 MINUTE, request_ts), 'batch', 'no_churn', (batch_size - churn_count)::BIGINT
  FROM request_log WHERE path = '/predict/batch' AND churn_count IS NOT NULL),
 o AS (SELECT result, sum(k) AS predictions FROM c GROUP BY result)
SELECT window_start, endpoint, result, sum(k)::BIGINT AS predictions, sum(k) / 300.0 AS rate_per_s,
       NULL::DOUBLE AS churn_percent
FROM c GROUP BY window_start, endpoint, result HAVING sum(k) > 0
UNION ALL
SELECT NULL, NULL, result, predictions::BIGINT, predictions / 300.0,
       CASE WHEN (SELECT sum(predictions) FROM o) > 0 THEN
         100.0 * (SELECT coalesce(sum(predictions), 0) FROM o WHERE result = 'churn') / (SELECT sum(predictions) FROM o) END
FROM o WHERE predictions > 0
"""

LOOKUP_SUCCESS_RATE_SQL = """
WITH l AS (SELECT CAST(request_ts AS DATE) AS day, lookup_ok FROM request_log
           WHERE path = '/predict/customer' AND lookup_ok IS NOT NULL)
SELECT day, count(*) AS lookups, count(*) FILTER (WHERE lookup_ok) AS succeeded,
       100.0 * count(*) FILTER (WHERE lookup_ok) / count(*) AS success_percent FROM l GROUP BY day
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE lookup_ok), 100.0 * count(*) FILTER (WHERE lookup_ok) / count(*)
FROM l HAVING count(*) > 0
"""

JOB_RUN_STATS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deployment, dag_id, run_id, task_id
                 ORDER BY try_number DESC, ti_id DESC) AS rn FROM task_runs) WHERE rn = 1),
 rs AS (SELECT deployment, dag_id, run_id,
          CASE WHEN bool_or(state IN ('failed', 'upstream_failed')) THEN 'failed'
               WHEN bool_or(state IS NULL OR state IN ('running', 'up_for_retry')) THEN 'running'
               ELSE 'success' END AS run_state
        FROM latest GROUP BY 1, 2, 3),
 sp AS (SELECT deployment, dag_id, run_id, min(start_date) AS s, max(end_date) AS e,
               count(*) FILTER (WHERE start_date IS NULL OR end_date IS NULL) AS nulls
        FROM task_runs GROUP BY 1, 2, 3),
 runs AS (SELECT rs.*, CASE WHEN run_state IN ('success', 'failed') AND nulls = 0 THEN
                 (epoch_us(e) - epoch_us(s)) / 1e6 END AS dur
          FROM rs JOIN sp USING (deployment, dag_id, run_id)),
 j AS (SELECT deployment, dag_id, count(*) AS runs,
              count(*) FILTER (WHERE run_state = 'success') AS success_runs,
              count(*) FILTER (WHERE run_state = 'failed') AS failed_runs,
              count(*) FILTER (WHERE run_state = 'running') AS running_runs,
              quantile_cont(dur, 0.95) AS p95_run_duration_s
       FROM runs GROUP BY 1, 2),
 d AS (SELECT deployment, dag_id,
              quantile_cont((epoch_us(start_date) - epoch_us(queued_at)) / 1e6, 0.95) AS p95_start_delay_s
       FROM task_runs WHERE start_date IS NOT NULL AND queued_at IS NOT NULL GROUP BY 1, 2)
SELECT j.*, d.p95_start_delay_s FROM j LEFT JOIN d USING (deployment, dag_id)
"""

FAILED_TASK_RANKING_SQL = """
WITH ref AS (SELECT date_trunc('hour', max(end_date)) + INTERVAL 1 HOUR AS t FROM task_runs),
 r AS (SELECT deployment, dag_id, task_id, count(*) AS finished,
              count(*) FILTER (WHERE state = 'failed') AS failed,
              count(*) FILTER (WHERE state = 'success') AS success
       FROM task_runs, ref WHERE end_date >= ref.t - INTERVAL 24 HOUR AND end_date < ref.t
       GROUP BY 1, 2, 3)
SELECT *, finished / 24.0 AS finish_rate_per_h,
       CAST(row_number() OVER (PARTITION BY deployment ORDER BY failed DESC, dag_id, task_id) AS INTEGER) AS rank
FROM r
"""


def streaming_request_metrics(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-window request counts and error share from the access log read as a stream."""
    root = root or run_folder(spark, "request_metrics")
    live.run(read_table_stream(spark, tables_dir, "request_log"), root)
    return live.emitted(spark, root)


STREAMING_REQUEST_METRICS_SQL = """
WITH p AS (SELECT *, max(request_ts) OVER (ORDER BY log_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
           FROM request_log),
 k AS (SELECT * FROM p WHERE prior IS NULL OR request_ts >= prior - INTERVAL 1 HOUR)
SELECT time_bucket(INTERVAL 5 MINUTE, request_ts) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
       100.0 * count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_percent,
       count(*) / 300.0 AS rate_per_s
FROM k GROUP BY 1
"""
