"""Dataset readers and writers (rows made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnflow.sources import io


def test_read_dataset_by_suffix(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    io.export_csv(df, f"{scratch}/d.CSV")
    df.write.parquet(f"{scratch}/d.pq")
    assert io.read_dataset(spark, f"{scratch}/d.CSV").count() == 2
    assert io.read_dataset(spark, f"{scratch}/d.pq").count() == 2
    with pytest.raises(ValueError):
        io.read_dataset(spark, f"{scratch}/d.json")


def test_select_model_columns_drops_unnamed_and_casts(spark):
    df = spark.createDataFrame([(1, 2.5, "Male", 0, 7)], "`Unnamed: 0` int, age double, gender string, churned long, _c4 int")
    out = io.select_model_columns(df)
    assert out.columns == ["age", "gender"]
    assert dict(out.dtypes)["age"] == "float"


def test_log_predictions_returns_total(spark, scratch):
    rows = spark.createDataFrame([(1, 0), (2, 1)], "request_id long, prediction long").withColumn(
        "log_date", F.to_date(F.lit("2026-01-01")))
    assert io.log_predictions(rows, f"{scratch}/log") == 2
    assert io.log_predictions(rows, f"{scratch}/log") == 4
