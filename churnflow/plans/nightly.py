"""The nightly chain: new topic records into bronze, silver and gold from all of bronze, and fresh online features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators import store
from churnflow.plans.ingest import SILVER_INCREMENTAL_MERGE_SQL
from churnflow.plans.layers import rebuild_layers
from churnflow.plans.store import _SNAPSHOT_ORDER
from churnflow.schemas import FEATURE_ROW_COLUMNS
from churnflow.session import run_folder
from churnflow.sources import layers as lake
from churnflow.sources.commits import CommitLog
from churnflow.sources.tables import read_table
from churnflow.streaming import ingest as stream

RUN_TIME = dt.datetime(2027, 1, 1, 0, 30, tzinfo=dt.timezone.utc)


def export_features(gold: DataFrame, root: str) -> None:
    """Append the rows of ``gold`` that the exports under ``root`` don't hold yet, all with one commit."""
    log = CommitLog(gold.sparkSession, root)
    rows = gold.select(*FEATURE_ROW_COLUMNS)
    while True:
        entries = log.entries()
        new = rows.subtract(log.read("features", rows.schema, entries))
        if new.isEmpty() or log.commit(len(entries), features=log.write(new, "features")):
            return


def nightly_refresh(spark: SparkSession, tables_dir: str, run_time: dt.datetime = RUN_TIME, root: str | None = None) -> DataFrame:
    """Ingest, rebuild silver and gold, export gold to the feature source, and publish the online snapshot as of ``run_time``.

    Every step under ``root`` either counts as a whole or not at all, and finds what an
    earlier run of it left. So a run that broke off anywhere is simply started again.
    Customers without a row in tonight's gold keep their older features.
    """
    root = root or run_folder(spark, "nightly")
    stream.ingest(spark, stream.topic_stream(spark, tables_dir), f"{root}/ingest")
    bronze = read_table(spark, tables_dir, "bronze_events").unionByName(stream.ingested(spark, f"{root}/ingest"))
    rebuild_layers(spark, bronze, f"{root}/layers", run_time=run_time)
    gold = lake.read_current(spark, f"{root}/layers/gold")
    features = read_table(spark, tables_dir, "feature_rows").select(*FEATURE_ROW_COLUMNS)
    if gold is not None:
        export_features(gold, f"{root}/exports")
        exported = CommitLog(spark, f"{root}/exports").read("features", gold.select(*FEATURE_ROW_COLUMNS).schema)
        features = features.unionByName(exported)
    end = F.timestamp_micros(F.lit(store.epoch_micros(run_time)))
    return spark.read.parquet(lake.publish_version(store.snapshot(features, end), f"{root}/online"))


# ---------------------------------------------------------------- reference SQL

NIGHTLY_REFRESH_SQL = f"""
WITH source AS (
  SELECT {', '.join(FEATURE_ROW_COLUMNS)} FROM feature_rows
  UNION ALL
  SELECT CAST(customer_id AS VARCHAR), created_at, TIMESTAMPTZ '2027-01-01 00:30:00+00', CAST(age AS FLOAT), gender, CAST(tenure AS FLOAT),
         CAST(usage_frequency AS FLOAT), CAST(support_calls AS FLOAT), CAST(payment_delay AS FLOAT), subscription_type, contract_length,
         CAST(total_spend AS FLOAT), CAST(last_interaction AS FLOAT), churn
  FROM ({SILVER_INCREMENTAL_MERGE_SQL}) silver WHERE created_at IS NOT NULL)
SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_SNAPSHOT_ORDER}) AS r
                           FROM source WHERE event_timestamp <= TIMESTAMPTZ '2027-01-01 00:30:00+00') WHERE r = 1
"""
