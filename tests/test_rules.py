"""Boundary rows for the feature formulas, validity rules and decisions (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd
import pytest
from churnflow.operators import profile as prof
from churnflow.plans.predictions import recent_rows

UTC = dt.timezone.utc


def bronze_row(cid, age=30, tenure=10, spend=300.0, churn=1, created=dt.datetime(2026, 1, 1, tzinfo=UTC),
               offset=1):
    return (cid, age, "Male", tenure, 5, 2, 3, "Basic", "Monthly", spend, 10, churn, created and created.date(),
            created, 0, offset)


def test_quartiles_interpolate_like_pandas(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "x double")
    row = prof.numeric_profile(df, ["x"]).first()
    assert row.q25 == 1.75 and row.q75 == 5.25
    s = pd.Series([1.0, 2.0, 4.0, 9.0])
    assert math.isclose(row.std, s.std())


def test_recent_rows_keeps_all_without_times(spark):
    df = spark.createDataFrame([(1, None), (2, "junk")], "log_id long, timestamp string")
    assert recent_rows(df, days=30).count() == 2
    df2 = spark.createDataFrame([(1, None), (2, "2026-01-01 00:00:00")], "log_id long, timestamp string")
    assert [r.log_id for r in recent_rows(df2, days=30).collect()] == [2]
    with pytest.raises(ValueError):
        recent_rows(df2, as_of=dt.datetime(2027, 6, 1, tzinfo=UTC), days=30)


def test_reports_cut_days_in_utc_whatever_the_session_zone(spark, odd_dir):
    from churnflow.plans import service_logs
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = service_logs.lookup_success_rate(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = service_logs.lookup_success_rate(spark, odd_dir).collect()
    assert sorted(map(tuple, shifted), key=str) == sorted(map(tuple, utc), key=str)
