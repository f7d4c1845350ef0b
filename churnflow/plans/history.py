"""Reports over time: training sets as of a past day, monthly movements, and what became of each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow.operators.asof import asof_join
from churnflow.operators.layers import silver_rules
from churnflow.schemas import FEATURES
from churnflow.session import run_folder
from churnflow.sources.tables import read_table


def unique_feature_rows(rows: DataFrame) -> DataFrame:
    """One row per customer and event time: the last created one, equal ones merged by each column's largest value."""
    newest = [F.max(F.struct("created_timestamp", c))[c].alias(c) for c in [*FEATURES, "churned"]]
    return rows.groupBy("customer_id", "event_timestamp").agg(*newest)


def point_in_time_training_set(spark: SparkSession, tables_dir: str, horizon: dt.timedelta = dt.timedelta(days=30),
                               path: str | None = None) -> DataFrame:
    """Each observed label with the customer's features as of ``horizon`` earlier, written as Parquet.

    A model fitted on it predicts churn ahead of time, since no feature is younger than that.
    """
    rows = unique_feature_rows(read_table(spark, tables_dir, "feature_rows"))
    labels = rows.where("churned is not null").select("customer_id", F.col("event_timestamp").alias("label_time"), "churned").withColumn(
        "as_of", F.timestamp_micros(F.unix_micros("label_time") - horizon // dt.timedelta(microseconds=1)))
    features = rows.select("customer_id", F.col("event_timestamp").alias("feature_time"), *FEATURES)
    joined = asof_join(labels, features, "customer_id", "as_of", "feature_time")
    out = joined.select("customer_id", "label_time", "churned", *[f"match.{c}" for c in ["feature_time", *FEATURES]])
    path = path or run_folder(spark, "training_set")
    out.write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def churn_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by their state at the end of one month and of the next: absent, active or churned.

    A month without rows for a customer keeps the state. Such stays are not
    expanded into a row for each month: they are added where they begin, taken
    off where they end, and summed up over the months.
    """
    rows = read_table(spark, tables_dir, "bronze_events").where("created_at is not null")
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    state = F.when(~F.coalesce(silver_rules(), F.lit(False)), "absent").when(F.col("churn") == 1, "churned").otherwise("active")
    ends = rows.select("customer_id", month.alias("m"), state.alias("state"), F.struct("created_at", "src_offset", "src_partition").alias(
        "age")).groupBy("customer_id", "m").agg(F.max_by("state", "age").alias("state"))
    own = Window.partitionBy("customer_id").orderBy("m")
    ends = ends.select("m", "state", F.lag("state", 1, "absent").over(own).alias("before"), F.lead("m").over(own).alias("next"))
    moves = ends.groupBy("m", F.col("before").alias("from_state"), F.col("state").alias("to_state")).agg(F.count("*").alias("customers"))

    steps = F.explode(F.array(F.struct((F.col("m") + 1).alias("m"), F.lit(1).alias("step")),
                              F.struct(F.col("next").alias("m"), F.lit(-1).alias("step"))))
    steps = ends.where("state != 'absent'").select("state", steps.alias("s")).where("s.m is not null").groupBy(
        "state", "s.m").agg(F.sum("s.step").alias("step"))
    # From here on there is one row for each month and state.
    months = ends.agg(F.min("m").alias("first"), F.max("m").alias("last")).select(F.explode(F.expr("sequence(first, last)")).alias("m"))
    grid = months.select("m", F.explode(F.array(F.lit("active"), F.lit("churned"))).alias("state")).join(steps, ["m", "state"], "left")
    so_far = Window.partitionBy("state").orderBy("m")
    stays = grid.select("m", F.col("state").alias("from_state"), F.col("state").alias("to_state"),
                        F.sum(F.coalesce("step", F.lit(0))).over(so_far).alias("customers"))
    return moves.unionByName(stays).where("from_state != 'absent' or to_state != 'absent'").groupBy("m", "from_state", "to_state").agg(
        F.sum("customers").alias("customers")).where("customers > 0").select(
            F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
            "from_state", "to_state", "customers")


def feature_freshness(spark: SparkSession, tables_dir: str, end_time: dt.datetime | None = None) -> DataFrame:
    """How far each customer's online snapshot row lags behind their newest feature row.

    ``end_time`` is the last materialisation, by default 00:30 UTC on the day of the newest feature row.
    """
    rows = read_table(spark, tables_dir, "feature_rows")
    end = F.lit(end_time) if end_time else F.date_trunc(
        "day", F.lit(rows.agg(F.max("event_timestamp")).first()[0])) + F.expr("interval 30 minutes")
    times = rows.groupBy("customer_id").agg(F.max(F.when(F.col("event_timestamp") <= end, F.col("event_timestamp"))).alias("online_time"),
                                            F.max("event_timestamp").alias("newest_time"))
    lag = (F.unix_micros("newest_time") - F.unix_micros("online_time")) / 1e6
    return times.select("*", lag.alias("lag_s"), (F.col("online_time").isNull() | (lag > 0)).alias("stale"))


def customer_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last layer that each customer reaches, and which fields of the newest bronze row keep them from the next."""
    bronze = read_table(spark, tables_dir, "bronze_events")
    newest = F.max_by(F.struct("age", "tenure", "total_spend", "churn", "created_at"),
                      F.struct(F.col("created_at").isNull(), "created_at", "src_offset", "src_partition"))
    known = bronze.groupBy("customer_id").agg(F.count("*").alias("bronze_rows"), newest.alias("r")).select(
        F.col("customer_id").cast("string").alias("customer_id"), "bronze_rows", "r.*")
    valid = {"age": F.col("age").between(18, 100), "tenure": F.col("tenure").between(0, 120),
             "total_spend": (F.col("total_spend") > 0) & ~F.isnan("total_spend"), "churn": F.col("churn").isNotNull()}
    broken = F.filter(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(c)) for c, ok in valid.items()]), lambda c: c.isNotNull())
    undated = F.when(F.col("created_at").isNull(), F.array(F.lit("created_at"))).otherwise(F.array().cast("array<string>"))
    known = known.withColumn("broken", broken).select(
        "customer_id", "bronze_rows", F.when(F.size("broken") > 0, "bronze").when(F.col("created_at").isNull(), "silver").otherwise("gold")
        .alias("last_layer"), F.when(F.size("broken") > 0, F.col("broken")).otherwise(undated).alias("reasons"))
    features = read_table(spark, tables_dir, "feature_rows").groupBy("customer_id").agg(
        F.count("*").alias("feature_rows"), F.max("event_timestamp").alias("last_feature_time"))
    return known.join(features, "customer_id", "full").select(
        "customer_id", F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"), F.coalesce("last_layer", F.lit("none")).alias("last_layer"),
        F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"), F.coalesce("feature_rows", F.lit(0)).alias("feature_rows"),
        "last_feature_time")


def customer_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """From when to when each customer held a plan, contract and churn state, written as Parquet.

    A period ends with the customer's next batch that changes one of them or breaks
    the silver rules; ``valid_to`` is null while it lasts. Undated rows are ignored.
    """
    state = ["subscription_type", "contract_length", "churn"]
    rows = read_table(spark, tables_dir, "bronze_events").where("created_at is not null").select(
        "customer_id", "created_at", F.struct("src_offset", "src_partition").alias("position"),
        F.struct(*state, F.coalesce(silver_rules(), F.lit(False)).alias("valid")).alias("version"))
    # One row per customer and batch is left before the windows, also of a customer with very many rows.
    versions = rows.groupBy("customer_id", "created_at").agg(F.max_by("version", "position").alias("version"))
    own = Window.partitionBy("customer_id").orderBy("created_at")
    changed = ~F.lag("version").over(own).eqNullSafe(F.col("version"))
    periods = versions.select("*", F.lead("created_at").over(own).alias("next"), changed.cast("int").alias("changed")).withColumn(
        "period", F.sum("changed").over(own)).where("version.valid")
    out = periods.groupBy("customer_id", "period").agg(
        F.min("created_at").alias("valid_from"), F.max_by("next", "created_at").alias("valid_to"),
        F.first("version").alias("version"), F.count("*").alias("versions")).select(
            "customer_id", "valid_from", "valid_to", *[f"version.{c}" for c in state], "versions")
    path = path or run_folder(spark, "customer_history")
    out.write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)


# ---------------------------------------------------------------- reference SQL

CUSTOMER_HISTORY_SQL = """
WITH v AS (SELECT customer_id, created_at, subscription_type AS s, contract_length AS c, churn, coalesce(
                    age BETWEEN 18 AND 100 AND tenure BETWEEN 0 AND 120 AND total_spend > 0 AND NOT isnan(total_spend)
                    AND churn IS NOT NULL, false) AS valid
           FROM bronze_events WHERE created_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id, created_at ORDER BY src_offset DESC, src_partition DESC) = 1),
n AS (SELECT *, lead(created_at) OVER w AS next, row_number() OVER w AS place,
             row_number() OVER (PARTITION BY customer_id, valid, s, c, churn ORDER BY created_at) AS own_place
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY created_at))
SELECT customer_id, min(created_at) AS valid_from, arg_max_null(next, created_at) AS valid_to, s AS subscription_type,
       c AS contract_length, churn, count(*) AS versions
FROM n WHERE valid GROUP BY customer_id, s, c, churn, place - own_place
"""

POINT_IN_TIME_TRAINING_SET_SQL = f"""
WITH ranked AS (SELECT *, rank() OVER (PARTITION BY customer_id, event_timestamp ORDER BY created_timestamp DESC NULLS LAST) AS r
                FROM feature_rows),
u AS (SELECT customer_id, event_timestamp, {', '.join(f'max({c}) AS {c}' for c in [*FEATURES, 'churned'])}
      FROM ranked WHERE r = 1 GROUP BY customer_id, event_timestamp)
SELECT l.customer_id, l.event_timestamp AS label_time, l.churned, f.event_timestamp AS feature_time, {', '.join(f'f.{c}' for c in FEATURES)}
FROM (SELECT *, event_timestamp - INTERVAL 30 DAY AS as_of FROM u WHERE churned IS NOT NULL) l
ASOF LEFT JOIN u f ON l.customer_id = f.customer_id AND l.as_of >= f.event_timestamp
"""

CHURN_MOVEMENTS_SQL = """
WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(created_at)), date_trunc('month', max(created_at)),
                                              INTERVAL 1 MONTH)) AS month FROM bronze_events),
ends AS (SELECT customer_id, month, row_number() OVER (PARTITION BY customer_id, month ORDER BY created_at DESC, src_offset DESC) AS r,
                CASE WHEN age BETWEEN 18 AND 100 AND tenure BETWEEN 0 AND 120 AND total_spend > 0 AND NOT isnan(total_spend)
                          AND churn IS NOT NULL THEN CASE WHEN churn = 1 THEN 'churned' ELSE 'active' END ELSE 'absent' END AS state
         FROM months JOIN bronze_events ON created_at < month + INTERVAL 1 MONTH),
states AS (SELECT customer_id, month, state AS to_state,
                  coalesce(lag(state) OVER (PARTITION BY customer_id ORDER BY month), 'absent') AS from_state FROM ends WHERE r = 1)
SELECT CAST(month AS DATE) AS month, from_state, to_state, count(*) AS customers FROM states
WHERE from_state != 'absent' OR to_state != 'absent' GROUP BY ALL
"""

FEATURE_FRESHNESS_SQL = """
WITH e AS (SELECT date_trunc('day', max(event_timestamp)) + INTERVAL 30 MINUTE AS end_time FROM feature_rows),
t AS (SELECT customer_id, max(event_timestamp) FILTER (event_timestamp <= end_time) AS online_time, max(event_timestamp) AS newest_time
      FROM feature_rows, e GROUP BY customer_id)
SELECT *, (epoch_us(newest_time) - epoch_us(online_time)) / 1e6 AS lag_s, coalesce(online_time < newest_time, true) AS stale FROM t
"""

CUSTOMER_TRACE_SQL = """
WITH b AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS bronze_rows, row_number() OVER (
             PARTITION BY customer_id ORDER BY created_at DESC NULLS FIRST, src_offset DESC, src_partition DESC) AS r FROM bronze_events),
broken AS (SELECT *, list_filter([CASE WHEN coalesce(age BETWEEN 18 AND 100, false) THEN NULL ELSE 'age' END,
                                  CASE WHEN coalesce(tenure BETWEEN 0 AND 120, false) THEN NULL ELSE 'tenure' END,
                                  CASE WHEN coalesce(total_spend > 0 AND NOT isnan(total_spend), false) THEN NULL ELSE 'total_spend' END,
                                  CASE WHEN churn IS NULL THEN 'churn' END], lambda x: x IS NOT NULL) AS fields FROM b WHERE r = 1),
f AS (SELECT customer_id, count(*) AS feature_rows, max(event_timestamp) AS last_feature_time FROM feature_rows GROUP BY customer_id)
SELECT coalesce(CAST(broken.customer_id AS VARCHAR), f.customer_id) AS customer_id, coalesce(bronze_rows, 0) AS bronze_rows,
       CASE WHEN bronze_rows IS NULL THEN 'none' WHEN len(fields) > 0 THEN 'bronze' WHEN created_at IS NULL THEN 'silver' ELSE 'gold' END
         AS last_layer,
       CASE WHEN bronze_rows IS NULL THEN [] WHEN len(fields) > 0 THEN fields WHEN created_at IS NULL THEN ['created_at'] ELSE [] END
         AS reasons,
       coalesce(feature_rows, 0) AS feature_rows, last_feature_time
FROM broken FULL JOIN f ON CAST(broken.customer_id AS VARCHAR) = f.customer_id
"""
