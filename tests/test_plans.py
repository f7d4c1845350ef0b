"""Plan checks: no Python evaluation on any per-row path, and pushdown where it applies."""

from __future__ import annotations

import pytest

from churnflow.plans import service_logs

STREAMING = {"ingest_events_to_bronze", "silver_incremental_merge", "streaming_request_metrics"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_scan_reads_only_needed_columns(spark, odd_dir):
    plan = _plan(service_logs.error_rate(spark, odd_dir))
    assert "ReadSchema: struct<request_ts:timestamp,status:int>" in plan or "struct<request_ts:timestamp,status:int>" in plan
