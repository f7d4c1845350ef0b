"""Jobs that write: layer rebuilds, exports, reports, quarantines and split folders."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from churnflow.plans import drift, training_data
from churnflow.sources import layers as lake


def test_export_fails_without_gold(spark, scratch):
    with pytest.raises(FileNotFoundError):
        lake.export_parquet(spark, f"{scratch}/none/gold", f"{scratch}/out")


def test_drift_report_is_written_as_json(spark, odd_dir, scratch):
    report = drift.drift_check(spark, odd_dir)
    path = f"{scratch}/report.json"
    doc = drift.write_report(report, path, f"{scratch}/report.html")
    on_disk = json.load(open(path))
    assert on_disk["summary"]["drift_status"] in ("LOW", "MEDIUM", "HIGH")
    assert set(on_disk["columns"]) == {r.column_name for r in report.collect()} == set(doc["columns"])
    assert os.path.exists(f"{scratch}/report.html")


def test_unknown_levels_and_holdout_folders(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/training_raw.parquet")
    codes = training_data.ordinal_codes(raw)
    training_data.quarantine_unknown_levels(codes, f"{scratch}/unknown")
    assert spark.read.parquet(f"{scratch}/unknown").count() == codes.where(~F.col("known")).count()
    parts = training_data.write_holdout(raw, training_data.holdout(raw, "line_no"), "line_no", f"{scratch}/split")
    n_train = spark.read.parquet(parts["train"]).count()
    n_test = spark.read.parquet(parts["test"]).count()
    assert n_train + n_test == raw.count() and n_train == round(0.8 * raw.count())


def test_processed_csv_has_a_header(spark, odd_dir, scratch):
    clean = training_data.clean_training_file(spark, odd_dir)
    training_data.write_processed_csv(clean, f"{scratch}/processed")
    back = spark.read.option("header", True).csv(f"{scratch}/processed")
    assert back.columns == clean.columns and back.count() == clean.count()
