"""Data-quality and exploration reports over bronze and the raw training file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators import profile as prof
from churnflow.operators.dedup import rows_with_repeated_key
from churnflow.sources.tables import read_table

TRAINING_NUMERIC = ["customer_id", "age", "tenure", "usage_frequency", "support_calls",
                    "payment_delay", "total_spend", "last_interaction", "churn"]
TRAINING_TEXT = ["gender", "subscription_type", "contract_length"]
OUTLIER_MEASURES = ["age", "tenure", "usage_frequency", "support_calls", "payment_delay",
                    "total_spend"]
BOX_MEASURES = OUTLIER_MEASURES + ["last_interaction"]
BRONZE_NUMERIC = ["age", "tenure", "usage_frequency", "support_calls", "payment_delay",
                  "total_spend", "last_interaction", "churn"]
APPROX_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_raw")


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_events")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze column: type, missing (null or NaN) and present counts."""
    return prof.null_profile(_bronze(spark, tables_dir))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """describe() of each numeric training column with exact interpolated quartiles."""
    return prof.numeric_profile(_training(spark, tables_dir), TRAINING_NUMERIC)


def categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its count per text column."""
    return prof.categorical_profile(_training(spark, tables_dir), TRAINING_TEXT)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze levels (exact text, null included) of each categorical column with row counts."""
    return prof.value_counts(_bronze(spark, tables_dir), TRAINING_TEXT)


def duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies of whole bronze rows and surplus rows per customer."""
    bronze = _bronze(spark, tables_dir)
    per_row = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("c")).agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    per_key = bronze.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c")).agg(
        F.count(F.lit(1)).alias("customers"), F.max("c").alias("max_rows_per_customer"))
    return per_row.crossJoin(per_key).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("surplus_rows"),
        F.col("customers").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("customers")).cast("bigint").alias("surplus_by_customer"),
        F.col("max_rows_per_customer").cast("bigint"))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the 1.5-IQR fences per numeric training feature."""
    return prof.iqr_outliers(_training(spark, tables_dir), OUTLIER_MEASURES)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per churn value (null included) and their share of the file."""
    return prof.share_of_rows(_training(spark, tables_dir), "churn")


def churn_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churned and retained line counts per level of each categorical field."""
    return prof.label_crosstab(_training(spark, tables_dir), TRAINING_TEXT, "churn")


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot quartiles, whiskers and outliers per measure and churn value."""
    return prof.box_stats(_training(spark, tables_dir), BOX_MEASURES, "churn")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every numeric training column pair."""
    return prof.correlation_matrix(_training(spark, tables_dir), TRAINING_NUMERIC)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines whose customer_id occurs on two or more lines."""
    return rows_with_repeated_key(_training(spark, tables_dir), "customer_id", "copies")


def approx_numeric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based percentiles of every numeric bronze column (1/10000 rank error)."""
    return prof.approx_quantiles(_bronze(spark, tables_dir), BRONZE_NUMERIC, APPROX_PROBS)


def equal_width_bands(spark: SparkSession, tables_dir: str, column: str = "support_calls",
                      label: str = "churn", bins: int = 5) -> DataFrame:
    """Label counts by equal-width right-closed bands of ``column`` (``pd.cut`` bins).

    The range is one tiny aggregate; band edges follow from it as scalar
    expressions, and every line is then labelled with a band by comparison.
    """
    df = _training(spark, tables_dir).where(F.col(column).isNotNull() & F.col(label).isNotNull())
    rng = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    width = hi - lo
    const_lo = F.when(lo == 0, F.lit(-0.001)).otherwise(lo - 0.001 * F.abs(lo))
    const_hi = F.when(hi == 0, F.lit(0.001)).otherwise(hi + 0.001 * F.abs(hi))
    edges = []
    for i in range(bins + 1):
        e = lo + F.lit(float(i)) * width / F.lit(float(bins))
        if i == 0:
            e = e - 0.001 * width
        edges.append(e)
    band_rows = F.when(width == 0, F.array(F.struct(
        F.lit(1).alias("band"), const_lo.alias("lower_edge"), const_hi.alias("upper_edge")))
    ).otherwise(F.array(*[F.struct(F.lit(i + 1).alias("band"), edges[i].alias("lower_edge"),
                                   edges[i + 1].alias("upper_edge")) for i in range(bins)]))
    bands = rng.where(lo.isNotNull()).select(F.explode(band_rows).alias("b")).select("b.*")
    labels = df.select(F.col(label).alias("churn")).distinct()
    grid = bands.crossJoin(labels)
    # Edges are a single row; attach them to each line and label the band by comparison.
    x = F.col(column).cast("double")
    band_of = F.when(F.col("__w") == 0, F.lit(1))
    for i in range(1, bins):
        band_of = band_of.when(x <= F.col(f"__e{i}"), F.lit(i))
    band_of = band_of.otherwise(F.lit(bins))
    edge_row = rng.select((hi - lo).alias("__w"), *[edges[i].alias(f"__e{i}") for i in range(1, bins)])
    counts = (df.crossJoin(F.broadcast(edge_row))
              .select(band_of.alias("band"), F.col(label).alias("churn"))
              .groupBy("band", "churn").agg(F.count(F.lit(1)).alias("lines")))
    return grid.join(counts, ["band", "churn"], "left").select(
        F.col("band").cast("int"), "lower_edge", "upper_edge", "churn",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


# ---- reference SQL over the same tables (DuckDB dialect) ----

BRONZE_ALL = ["customer_id", "age", "gender", "tenure", "usage_frequency", "support_calls",
              "payment_delay", "subscription_type", "contract_length", "total_spend",
              "last_interaction", "churn", "ingest_date", "created_at", "src_partition", "src_offset"]
_BRONZE_TYPES = {"customer_id": "bigint", "age": "bigint", "gender": "string", "tenure": "bigint",
                 "usage_frequency": "bigint", "support_calls": "bigint", "payment_delay": "bigint",
                 "subscription_type": "string", "contract_length": "string", "total_spend": "float",
                 "last_interaction": "bigint", "churn": "bigint", "ingest_date": "date",
                 "created_at": "timestamp", "src_partition": "int", "src_offset": "bigint"}


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if _BRONZE_TYPES[c] == "float" else f"{c} IS NULL"


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_BRONZE_TYPES[c]}' AS data_type, "
    f"count(*) FILTER (WHERE {_missing_sql(c)}) AS missing, "
    f"count(*) - count(*) FILTER (WHERE {_missing_sql(c)}) AS present FROM bronze_events"
    for c in BRONZE_ALL)

NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM training_raw"
    for c in TRAINING_NUMERIC)

CATEGORICAL_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name,
       (SELECT count({c}) FROM training_raw) AS count,
       (SELECT count(DISTINCT {c}) FROM training_raw) AS unique,
       (SELECT {c} FROM training_raw WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS top,
       (SELECT count(*) FROM training_raw WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS freq""" for c in TRAINING_TEXT)

DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS rows FROM bronze_events GROUP BY {c}"
    for c in TRAINING_TEXT)

DUPLICATE_COUNTS_SQL = """
WITH r AS (SELECT count(*) AS rows FROM bronze_events),
     d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bronze_events)),
     k AS (SELECT count(*) AS customers, max(c) AS max_rows_per_customer
           FROM (SELECT customer_id, count(*) AS c FROM bronze_events GROUP BY customer_id))
SELECT rows, distinct_rows, rows - distinct_rows AS surplus_rows, customers,
       rows - customers AS surplus_by_customer, max_rows_per_customer
FROM r, d, k
"""

IQR_OUTLIERS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM training_raw
        WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers,
       CASE WHEN n > 0 THEN 100.0 * (SELECT count(*) FROM training_raw
        WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) / n END AS percent
FROM (SELECT count({c}) AS n, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3
      FROM training_raw) s""" for c in OUTLIER_MEASURES)

CLASS_BALANCE_SQL = """
SELECT churn, count(*) AS lines, count(*)::DOUBLE / (SELECT count(*) FROM training_raw) AS share
FROM training_raw GROUP BY churn
"""

CHURN_CROSSTAB_SQL = "\nUNION ALL\n".join(f"""
SELECT '{d}' AS dimension, {d} AS level, count(*) FILTER (WHERE churn = 0) AS churn_0,
       count(*) FILTER (WHERE churn = 1) AS churn_1
FROM training_raw WHERE {d} IS NOT NULL AND churn IS NOT NULL GROUP BY {d}""" for d in TRAINING_TEXT)

BOX_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{m}' AS measure, s.churn, s.n, s.q1, s.median, s.q3,
       min(t.{m}) FILTER (WHERE t.{m} >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
       max(t.{m}) FILTER (WHERE t.{m} <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high,
       count(*) FILTER (WHERE t.{m} < s.q1 - 1.5 * (s.q3 - s.q1)
                           OR t.{m} > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers
FROM (SELECT churn, count(*) AS n, quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median,
             quantile_cont({m}, 0.75) AS q3
      FROM training_raw WHERE {m} IS NOT NULL AND churn IS NOT NULL GROUP BY churn) s
JOIN training_raw t ON t.churn = s.churn AND t.{m} IS NOT NULL
GROUP BY s.churn, s.n, s.q1, s.median, s.q3""" for m in BOX_MEASURES)


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    if a == b:
        corr = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND "
                f"var_samp({a}) FILTER (WHERE {both}) > 0 THEN 1.0 END")
    else:
        corr = (f"CASE WHEN var_samp({a}) FILTER (WHERE {both}) > 0 AND "
                f"var_samp({b}) FILTER (WHERE {both}) > 0 THEN "
                f"covar_samp({a}, {b}) FILTER (WHERE {both}) / "
                f"(stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both})) END")
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n, "
            f"{corr} AS corr FROM training_raw")


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in TRAINING_NUMERIC for b in TRAINING_NUMERIC)

DUPLICATE_ROWS_SQL = """
SELECT t.line_no, t.customer_id, t.age, t.gender, t.tenure, t.usage_frequency, t.support_calls,
       t.payment_delay, t.subscription_type, t.contract_length, t.total_spend, t.last_interaction,
       t.churn, c.copies
FROM training_raw t
JOIN (SELECT customer_id, count(*) AS copies FROM training_raw WHERE customer_id IS NOT NULL
      GROUP BY customer_id HAVING count(*) > 1) c ON t.customer_id = c.customer_id
"""

EQUAL_WIDTH_BANDS_SQL = """
WITH d AS (SELECT support_calls AS x, churn FROM training_raw
           WHERE support_calls IS NOT NULL AND churn IS NOT NULL),
     r AS (SELECT min(x) AS lo, max(x) AS hi FROM d),
     b AS (
       SELECT i + 1 AS band,
              CASE WHEN i = 0 THEN lo - 0.001 * (hi - lo) ELSE lo + i * (hi - lo) / 5.0 END AS lower_edge,
              lo + (i + 1) * (hi - lo) / 5.0 AS upper_edge
       FROM r, range(5) t(i) WHERE hi > lo
       UNION ALL
       SELECT 1, CASE WHEN lo = 0 THEN -0.001 ELSE lo - 0.001 * abs(lo) END,
                 CASE WHEN hi = 0 THEN 0.001 ELSE hi + 0.001 * abs(hi) END
       FROM r WHERE hi = lo),
     lab AS (SELECT d.churn, CASE WHEN r.hi = r.lo THEN 1
                  WHEN d.x <= r.lo + 1 * (r.hi - r.lo) / 5.0 THEN 1
                  WHEN d.x <= r.lo + 2 * (r.hi - r.lo) / 5.0 THEN 2
                  WHEN d.x <= r.lo + 3 * (r.hi - r.lo) / 5.0 THEN 3
                  WHEN d.x <= r.lo + 4 * (r.hi - r.lo) / 5.0 THEN 4 ELSE 5 END AS band
             FROM d, r)
SELECT CAST(b.band AS INTEGER) AS band, b.lower_edge, b.upper_edge, c.churn,
       (SELECT count(*) FROM lab WHERE lab.band = b.band AND lab.churn = c.churn) AS lines
FROM b, (SELECT DISTINCT churn FROM d) c
"""
