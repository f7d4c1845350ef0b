"""Preparing the raw training file: cleaning, feature-file import, encodings, splits."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow.functions import features as fx
from churnflow.operators.quantiles import exact_quantiles
from churnflow.operators.dedup import first_per_key
from churnflow.operators.profile import value_counts
from churnflow.operators.ranks import seeded_hash_sql, seeded_rank
from churnflow.schemas import CONTRACT_LEVELS, GENDER_LEVELS, SUBSCRIPTION_LEVELS
from churnflow.sources.tables import read_table

RAW_TEXT = ["gender", "subscription_type", "contract_length"]
RAW_ALL = ["line_no", "customer_id", "age", "gender", "tenure", "usage_frequency", "support_calls",
           "payment_delay", "subscription_type", "contract_length", "total_spend",
           "last_interaction", "churn"]
DEFAULT_LOAD_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
NINETY_DAYS_US = 90 * 86400 * 1_000_000


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_raw")


def canonical_training(raw: DataFrame) -> DataFrame:
    """The raw training columns under canonical (gold) names."""
    return raw.withColumnsRenamed({"tenure": "tenure_months", "payment_delay": "payment_delay_days",
                                   "last_interaction": "last_interaction_days", "churn": "churned"})


# ---------------------------------------------------------------- cleaning

def quartile_bands(df: DataFrame, col: str, labels: list[str]) -> DataFrame:
    """``pd.qcut`` into quartiles: interpolated edges, right-closed, minimum included.

    The five edges are one row of exact quantiles attached to every line;
    repeated edges raise an error at run time, as ``qcut`` does.
    """
    edges = exact_quantiles(df, [], [0.0, 0.25, 0.5, 0.75, 1.0], col).withColumnRenamed("q", "__q")
    x = F.col(col)
    e = [F.col("__q")[i] for i in range(5)]
    distinct_edges = F.size(F.array_distinct(F.col("__q"))) == 5
    band = F.when(~distinct_edges, F.raise_error(F.lit(
        f"quartile edges of {col} repeat; cannot cut into four bands")).cast("string"))
    band = band.when(x.isNull(), F.lit(None).cast("string")).when((x >= e[0]) & (x <= e[1]), F.lit(labels[0]))
    for i in range(1, 4):
        band = band.when((x > e[i]) & (x <= e[i + 1]), F.lit(labels[i]))
    return df.crossJoin(F.broadcast(edges)).withColumn(f"__band_{col}", band).drop("__q")


def clean_training(raw: DataFrame) -> DataFrame:
    """Drop incomplete lines, keep each customer's first line, truncate integers, add features."""
    complete = raw.na.drop("any")
    first = first_per_key(complete, "customer_id", "line_no")
    typed = first.select(
        "line_no", F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("age").cast("bigint").alias("age"), "gender",
        F.col("tenure").cast("bigint").alias("tenure"), "usage_frequency",
        F.col("support_calls").cast("bigint").alias("support_calls"), "payment_delay",
        "subscription_type", "contract_length", "total_spend",
        F.col("last_interaction").cast("bigint").alias("last_interaction"), "churn")
    feats = typed.select(
        "*",
        fx.ratio_plus_one("tenure", "age").alias("Tenure_Age_Ratio"),
        fx.ratio_plus_one("total_spend", "usage_frequency").alias("Spend_per_Usage"),
        fx.ratio_plus_one("support_calls", "tenure").alias("Support_Calls_per_Tenure"))
    banded = quartile_bands(feats, "total_spend", fx.SPENDING_LABELS)
    return banded.select(
        *typed.columns, "Tenure_Age_Ratio", "Spend_per_Usage", "Support_Calls_per_Tenure",
        F.col("__band_total_spend").alias("Spending_Group"),
        fx.tenure_group("tenure", fx.TENURE_EDGES_NOTEBOOK).alias("Tenure_Group"))


def clean_training_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed training data set with the notebook's features."""
    return clean_training(_training(spark, tables_dir))


def write_processed_csv(df: DataFrame, path: str) -> str:
    """Write the processed training data as CSV with a header line."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


# ---------------------------------------------------------------- feature-file import

def feature_file_from_training(raw: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                               event_time_col: str | None = None) -> DataFrame:
    """Raw training lines in the offline feature-source layout.

    Event times come from ``event_time_col`` when the caller has one;
    otherwise they are spread over the 90 days before ``load_time`` by a hash
    of the line number, so re-running gives the same times.
    """
    load = F.lit(load_time).cast("timestamp")
    offset_us = F.pmod(F.conv(F.substring(F.md5(F.col("line_no").cast("string")), 1, 15), 16, 10)
                       .cast("bigint"), F.lit(NINETY_DAYS_US)) + 1
    event = (F.col(event_time_col).cast("timestamp") if event_time_col
             else F.timestamp_micros(F.unix_micros(load) - offset_us))
    return raw.select(
        "line_no",
        F.col("customer_id").cast("bigint").cast("string").alias("customer_id"),
        event.alias("event_timestamp"), load.alias("created_timestamp"),
        "age", "gender", F.col("tenure").alias("tenure_months"), "usage_frequency", "support_calls",
        F.col("payment_delay").alias("payment_delay_days"), "subscription_type", "contract_length",
        "total_spend", F.col("last_interaction").alias("last_interaction_days"),
        fx.ratio_plus_one("tenure", "age").alias("tenure_age_ratio"),
        fx.ratio_plus_one("total_spend", "usage_frequency").alias("spend_per_usage"),
        fx.ratio_plus_one("support_calls", "tenure").alias("support_calls_per_tenure"),
        fx.avg_monthly_spend("total_spend", "tenure").alias("avg_monthly_spend"),
        fx.churn_risk_score("payment_delay", "support_calls", "tenure", "last_interaction")
        .alias("churn_risk_score"),
        F.col("churn").cast("bigint").alias("churned"))


def import_feature_file(spark: SparkSession, tables_dir: str,
                        load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The training file as a feature-store source with ratios, spend and risk score."""
    return feature_file_from_training(_training(spark, tables_dir), load_time)


# ---------------------------------------------------------------- union

def union_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines and production log rows stacked by canonical column name."""
    train = canonical_training(_training(spark, tables_dir)).select(
        F.lit("training").alias("source"), F.col("line_no").alias("source_row"), "*").drop("line_no")
    prod = read_table(spark, tables_dir, "prediction_log").select(
        F.lit("production").alias("source"), F.col("log_id").alias("source_row"), "*").drop("log_id")
    cols = ["source", "source_row", "customer_id", "age", "gender", "tenure_months", "usage_frequency",
            "support_calls", "payment_delay_days", "subscription_type", "contract_length",
            "total_spend", "last_interaction_days", "churned", "prediction", "timestamp"]
    return train.unionByName(prod, allowMissingColumns=True).select(
        *[F.col(c).cast("bigint").alias(c) if c == "churned" else F.col(c) for c in cols])


# ---------------------------------------------------------------- encodings

MAX_BROADCAST_LEVELS = 100_000


def one_hot_long(df: DataFrame, key: str, fields: list[str], salt_buckets: int = 64) -> DataFrame:
    """Long-form indicators per line and kept level; the first level of each field is dropped.

    Levels are a small table of distinct values. It is broadcast when its
    counted size is under ``MAX_BROADCAST_LEVELS``; otherwise lines and
    levels meet in a salted join so no single field lands in one task.
    """
    stacked = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields
    ])).alias("__p")).select(key, "__p.*")
    levels = stacked.where(F.col("value").isNotNull()).select("field", F.col("value").alias("level")).distinct()
    first = levels.groupBy("field").agg(F.min("level").alias("__first"))
    kept = levels.join(first, "field").where(F.col("level") != F.col("__first")).drop("__first")
    n_levels = kept.count()
    if n_levels <= MAX_BROADCAST_LEVELS:
        pairs = stacked.join(F.broadcast(kept), "field")
    else:
        salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
        pairs = (stacked.withColumn("__salt", F.pmod(F.xxhash64(key), F.lit(salt_buckets)))
                 .join(kept.withColumn("__salt", salts), ["field", "__salt"]).drop("__salt"))
    return pairs.select(key, F.concat_ws("_", "field", "level").alias("indicator"),
                        F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows for gender, subscription type and contract length, first level dropped."""
    return one_hot_long(_training(spark, tables_dir), "line_no", RAW_TEXT)


def _ordinal(col: str, levels: list[str]):
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col))
    return F.when(pos > 0, (pos - 1).cast("int"))


def ordinal_codes(df: DataFrame, key: str = "line_no") -> DataFrame:
    """Fixed ordinal codes; unknown or null values get a null code and known = false."""
    coded = df.select(key, _ordinal("gender", GENDER_LEVELS).alias("gender_code"),
                      _ordinal("subscription_type", SUBSCRIPTION_LEVELS).alias("subscription_code"),
                      _ordinal("contract_length", CONTRACT_LEVELS).alias("contract_code"))
    known = F.col("gender_code").isNotNull() & F.col("subscription_code").isNotNull() & F.col(
        "contract_code").isNotNull()
    return coded.withColumn("known", known)


def ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal codes of the training file's categories with a known-levels flag."""
    return ordinal_codes(_training(spark, tables_dir))


def quarantine_unknown_levels(df: DataFrame, path: str) -> str:
    """Write the lines whose categories fall outside the known levels."""
    df.where(~F.col("known")).write.mode("errorifexists").parquet(path)
    return path


def label_code_tables(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, code): distinct non-null values numbered in code-point order."""
    levels = value_counts(df, cols, keep_null=False).select("column_name", F.col("level").alias("value"))
    w = Window.partitionBy("column_name").orderBy("value")
    return levels.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_label_codes(df: DataFrame, tables: DataFrame, key: str, cols: dict[str, str]) -> DataFrame:
    """Replace each text column by its code (null stays null); one small join per column."""
    out = df.select(key, *cols.keys())
    for col, code_name in cols.items():
        t = tables.where(F.col("column_name") == col).select(
            F.col("value").alias(col), F.col("code").alias(code_name))
        out = out.join(t, col, "left").drop(col)
    return out.select(key, *cols.values())


LABEL_CODE_COLUMNS = {"gender": "gender_code", "subscription_type": "subscription_code",
                      "contract_length": "contract_code"}


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted-order integer codes of each text column of the training file."""
    raw = _training(spark, tables_dir)
    tables = label_code_tables(raw, RAW_TEXT)
    return apply_label_codes(raw, tables, "line_no", LABEL_CODE_COLUMNS)


def save_code_tables(spark: SparkSession, tables_dir: str, path: str) -> str:
    """Persist the value-to-code tables so codes can be decoded later."""
    label_code_tables(_training(spark, tables_dir), RAW_TEXT).write.mode("errorifexists").parquet(path)
    return path


# ---------------------------------------------------------------- splits and weights

def holdout(df: DataFrame, key: str, frac: float = 0.8, seed: int = 123) -> DataFrame:
    """Exactly ``round(frac * n)`` rows marked train by seeded hash rank; the rest test."""
    n = df.select(F.count(F.lit(1))).scalar()
    ranked = seeded_rank(df.select(key), seed, key)
    return ranked.select(key, F.when(F.col("__rank") <= F.round(F.lit(frac) * n), F.lit("train"))
                         .otherwise(F.lit("test")).alias("split"))


def holdout_split(spark: SparkSession, tables_dir: str, frac: float = 0.8, seed: int = 123) -> DataFrame:
    """Seeded exact-size 80/20 holdout of the training file's lines."""
    return holdout(_training(spark, tables_dir), "line_no", frac, seed)


def write_holdout(df: DataFrame, split: DataFrame, key: str, path: str) -> dict[str, str]:
    """Write the train and test parts as separate Parquet folders."""
    joined = df.join(split, key)
    out = {}
    for part in ("train", "test"):
        target = f"{path}/{part}"
        joined.where(F.col("split") == part).drop("split").write.mode("errorifexists").parquet(target)
        out[part] = target
    return out


def stratified_allocation(counts: list[tuple[object, int]], test_size: float) -> dict[object, int]:
    """Test rows per label: ceil(test_size * n) in all, each label within 1 of its share.

    Each label gets the floor of its share; the remaining rows go to the
    labels with the largest fractional parts (ties to the smaller label).
    """
    n = sum(c for _, c in counts)
    total = math.ceil(test_size * n - 1e-9)
    exact = {lab: test_size * c for lab, c in counts}
    alloc = {lab: math.floor(v + 1e-9) for lab, v in exact.items()}
    rest = total - sum(alloc.values())
    order = sorted(exact, key=lambda lab: (-(exact[lab] - alloc[lab]), lab))
    for lab in order[:max(rest, 0)]:
        alloc[lab] += 1
    return alloc


def stratified(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split keeping each label's share; rows with a null label are left out.

    Only the per-label counts (one row per label) reach the driver.
    """
    rows = df.where(F.col(label).isNotNull()).select(key, label)
    counts = [(r[0], int(r[1])) for r in rows.groupBy(label).count().collect()]
    alloc = stratified_allocation(counts, test_size)
    spark = df.sparkSession
    quota = spark.createDataFrame([(float(k), int(v)) for k, v in alloc.items()], f"{label} double, __quota long") \
        if counts else spark.createDataFrame([], f"{label} double, __quota long")
    ranked = seeded_rank(rows, seed, key, partition_cols=[label])
    return ranked.join(F.broadcast(quota), label).select(
        key, label, F.when(F.col("__rank") <= F.col("__quota"), F.lit("test")).otherwise(F.lit("train"))
        .alias("split"))


def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded label-stratified train/test split of the training file."""
    return stratified(_training(spark, tables_dir), "line_no", "churn", test_size, seed)


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per label: lines and the balanced weight n / (k * lines)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("lines"))
    tot = counts.select(F.sum("lines").alias("__n"), F.count(F.lit(1)).alias("__k"))
    return counts.crossJoin(F.broadcast(tot)).select(
        label, "lines", (F.col("__n") / (F.col("__k") * F.col("lines"))).alias("weight"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights for the churn label."""
    return balanced_weights(_training(spark, tables_dir), "churn")


# ---------------------------------------------------------------- reference SQL

CLEAN_TRAINING_FILE_SQL = """
WITH c AS (SELECT * FROM training_raw WHERE COLUMNS(*) IS NOT NULL),
 f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn FROM c)
       WHERE rn = 1),
 t AS (SELECT line_no, trunc(customer_id)::BIGINT AS customer_id, trunc(age)::BIGINT AS age, gender,
              trunc(tenure)::BIGINT AS tenure, usage_frequency, trunc(support_calls)::BIGINT AS support_calls,
              payment_delay, subscription_type, contract_length, total_spend,
              trunc(last_interaction)::BIGINT AS last_interaction, churn FROM f),
 q AS (SELECT quantile_cont(total_spend, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM t)
SELECT t.*,
  CASE WHEN age + 1 <> 0 THEN tenure::DOUBLE / (age + 1) END AS Tenure_Age_Ratio,
  CASE WHEN usage_frequency + 1 <> 0 THEN total_spend / (usage_frequency + 1) END AS Spend_per_Usage,
  CASE WHEN tenure + 1 <> 0 THEN support_calls::DOUBLE / (tenure + 1) END AS Support_Calls_per_Tenure,
  CASE WHEN total_spend >= e[1] AND total_spend <= e[2] THEN 'Low'
       WHEN total_spend > e[2] AND total_spend <= e[3] THEN 'Medium'
       WHEN total_spend > e[3] AND total_spend <= e[4] THEN 'High'
       WHEN total_spend > e[4] AND total_spend <= e[5] THEN 'Very High' END AS Spending_Group,
  CASE WHEN tenure > 0 AND tenure <= 12 THEN '<1yr' WHEN tenure > 12 AND tenure <= 24 THEN '1-2yr'
       WHEN tenure > 24 AND tenure <= 36 THEN '2-3yr' WHEN tenure > 36 AND tenure <= 100 THEN '3+yr'
  END AS Tenure_Group
FROM t, q
"""

IMPORT_FEATURE_FILE_SQL = f"""
SELECT line_no, CAST(trunc(customer_id)::BIGINT AS VARCHAR) AS customer_id,
  make_timestamp(epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') -
      ((('0x' || substr(md5(CAST(line_no AS VARCHAR)), 1, 15))::BIGINT % {NINETY_DAYS_US}) + 1))
      AT TIME ZONE 'UTC' AS event_timestamp,
  TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_timestamp,
  age, gender, tenure AS tenure_months, usage_frequency, support_calls,
  payment_delay AS payment_delay_days, subscription_type, contract_length, total_spend,
  last_interaction AS last_interaction_days,
  CASE WHEN age + 1 <> 0 THEN tenure / (age + 1) END AS tenure_age_ratio,
  CASE WHEN usage_frequency + 1 <> 0 THEN total_spend / (usage_frequency + 1) END AS spend_per_usage,
  CASE WHEN tenure + 1 <> 0 THEN support_calls / (tenure + 1) END AS support_calls_per_tenure,
  total_spend / CASE WHEN tenure < 1 THEN 1 ELSE tenure END AS avg_monthly_spend,
  CASE WHEN r < 0 THEN 0.0 WHEN r > 1 THEN 1.0 ELSE r END AS churn_risk_score,
  CAST(churn AS BIGINT) AS churned
FROM (SELECT *, 0.3 * payment_delay + 0.2 * support_calls / CASE WHEN tenure < 1 THEN 1 ELSE tenure END
                + 0.5 * (1 - last_interaction / 30.0) AS r FROM training_raw) t
"""

UNION_DATASETS_SQL = """
SELECT 'training' AS source, line_no AS source_row, customer_id, age, gender, tenure AS tenure_months,
       usage_frequency, support_calls, payment_delay AS payment_delay_days, subscription_type,
       contract_length, total_spend, last_interaction AS last_interaction_days,
       CAST(churn AS BIGINT) AS churned, NULL::BIGINT AS prediction, NULL::VARCHAR AS "timestamp"
FROM training_raw
UNION ALL
SELECT 'production', log_id, NULL::DOUBLE, age, gender, tenure_months, usage_frequency, support_calls,
       payment_delay_days, subscription_type, contract_length, total_spend, last_interaction_days,
       churned, prediction, "timestamp"
FROM prediction_log
"""

ONE_HOT_ENCODE_SQL = "\nUNION ALL\n".join(f"""
SELECT t.line_no, '{f}_' || l.level AS indicator, CASE WHEN t.{f} = l.level THEN 1 ELSE 0 END AS value
FROM training_raw t,
     (SELECT DISTINCT {f} AS level FROM training_raw WHERE {f} IS NOT NULL
      AND {f} <> (SELECT min({f}) FROM training_raw)) l""" for f in RAW_TEXT)


def _ordinal_sql(col: str, levels: list[str]) -> str:
    cases = " ".join(f"WHEN {col} = '{v}' THEN {i}" for i, v in enumerate(levels))
    return f"CAST(CASE {cases} END AS INTEGER)"


ORDINAL_ENCODE_SQL = f"""
SELECT line_no, {_ordinal_sql('gender', GENDER_LEVELS)} AS gender_code,
       {_ordinal_sql('subscription_type', SUBSCRIPTION_LEVELS)} AS subscription_code,
       {_ordinal_sql('contract_length', CONTRACT_LEVELS)} AS contract_code,
       ({_ordinal_sql('gender', GENDER_LEVELS)} IS NOT NULL AND
        {_ordinal_sql('subscription_type', SUBSCRIPTION_LEVELS)} IS NOT NULL AND
        {_ordinal_sql('contract_length', CONTRACT_LEVELS)} IS NOT NULL) AS known
FROM training_raw
"""

LABEL_ENCODE_SQL = """
SELECT t.line_no, CAST(g.code AS INTEGER) AS gender_code, CAST(s.code AS INTEGER) AS subscription_code,
       CAST(c.code AS INTEGER) AS contract_code
FROM training_raw t
LEFT JOIN (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM
           (SELECT DISTINCT gender AS v FROM training_raw WHERE gender IS NOT NULL)) g ON t.gender = g.v
LEFT JOIN (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM
           (SELECT DISTINCT subscription_type AS v FROM training_raw WHERE subscription_type IS NOT NULL)) s
       ON t.subscription_type = s.v
LEFT JOIN (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM
           (SELECT DISTINCT contract_length AS v FROM training_raw WHERE contract_length IS NOT NULL)) c
       ON t.contract_length = c.v
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT line_no, CASE WHEN row_number() OVER (ORDER BY {seeded_hash_sql(123, 'line_no')}, line_no)
                     <= round(0.8 * (SELECT count(*) FROM training_raw)) THEN 'train' ELSE 'test' END AS split
FROM training_raw
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT churn, count(*) AS lines FROM training_raw WHERE churn IS NOT NULL GROUP BY churn)
SELECT churn, lines, (SELECT sum(lines) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * lines) AS weight FROM c
"""

STRATIFIED_SPLIT_SQL = f"""
WITH r AS (SELECT line_no, churn FROM training_raw WHERE churn IS NOT NULL),
 c AS (SELECT churn, count(*) AS cnt FROM r GROUP BY churn),
 a AS (SELECT churn, floor(0.2 * cnt + 1e-9) AS base, 0.2 * cnt - floor(0.2 * cnt + 1e-9) AS frac FROM c),
 o AS (SELECT *, row_number() OVER (ORDER BY frac DESC, churn) AS pos FROM a),
 q AS (SELECT churn, base + CASE WHEN pos <= (SELECT ceil(0.2 * sum(cnt) - 1e-9) FROM c)
                                     - (SELECT sum(base) FROM a) THEN 1 ELSE 0 END AS quota FROM o)
SELECT r.line_no, r.churn,
       CASE WHEN row_number() OVER (PARTITION BY r.churn ORDER BY {seeded_hash_sql(42, 'r.line_no')}, r.line_no)
                 <= q.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q ON r.churn = q.churn
"""
