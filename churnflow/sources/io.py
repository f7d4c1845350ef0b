"""File readers and writers: datasets by suffix, CSV exports, the prediction log, SQL over layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnflow.sources import layers as lake

LAYERS = ("bronze", "silver", "gold")


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV (header, inferred types) or Parquet dataset chosen by its suffix.

    The suffix check ignores case; ``.csv``, ``.parquet`` and ``.pq`` are
    accepted and anything else is an error.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".csv"):
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    if lower.endswith(".parquet") or lower.endswith(".pq"):
        return spark.read.parquet(path)
    raise ValueError(f"unsupported file type for {path!r}; use .csv, .parquet or .pq")


def export_csv(df: DataFrame, path: str) -> str:
    """Write a DataFrame as CSV with a header; fails if ``path`` exists."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def log_predictions(rows: DataFrame, log_path: str, date_col: str = "log_date") -> int:
    """Append scored rows to the prediction log, partitioned by day; return the log's row count."""
    rows.write.mode("append").partitionBy(date_col).parquet(log_path)
    return rows.sparkSession.read.parquet(log_path).count()


def select_model_columns(df: DataFrame, features: Sequence[str] | None = None, label: str = "churned") -> DataFrame:
    """Drop blank or unnamed header columns, keep the model features, numbers as float.

    Unnamed columns are blank names, pandas-style ``Unnamed: n`` and Spark's
    ``_cN`` for blank CSV headers. Without ``features`` every remaining column
    except the label is kept.
    """
    def unnamed(c: str) -> bool:
        s = c.strip()
        return s == "" or s.startswith("Unnamed") or (s.startswith("_c") and s[2:].isdigit())

    named = [c for c in df.columns if not unnamed(c)]
    keep = list(features) if features is not None else [c for c in named if c != label]
    missing = [c for c in keep if c not in df.columns]
    if missing:
        raise ValueError(f"missing model columns: {', '.join(missing)}")
    out = []
    for c in keep:
        if isinstance(df.schema[c].dataType, T.NumericType):
            out.append(F.col(f"`{c}`").cast("float").alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def register_layers(spark: SparkSession, lake_root: str, database: str = "churn") -> list[str]:
    """Create the database if absent and expose each layer's current version as a view.

    Returns the registered view names; a layer without a finished version is skipped.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for layer in LAYERS:
        current = lake.read_current(spark, f"{lake_root.rstrip('/')}/{layer}")
        if current is None:
            continue
        current.createOrReplaceTempView(layer)
        names.append(layer)
    return names


def layer_sql(spark: SparkSession, lake_root: str, query: str) -> DataFrame:
    """Ad-hoc SQL over the bronze, silver and gold views of a lake."""
    register_layers(spark, lake_root)
    return spark.sql(query)
