"""Reports over time and the registry: against SQL and against plain loops."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnflow.operators.asof import asof_join
from churnflow.operators.quantiles import exact_quantiles
from churnflow.plans import history, nightly, registry
from tests.oracle import assert_matches

CASES = [(history.point_in_time_training_set, history.POINT_IN_TIME_TRAINING_SET_SQL),
         (history.churn_movements, history.CHURN_MOVEMENTS_SQL),
         (history.feature_freshness, history.FEATURE_FRESHNESS_SQL),
         (history.customer_trace, history.CUSTOMER_TRACE_SQL),
         (history.customer_history, history.CUSTOMER_HISTORY_SQL),
         (nightly.nightly_refresh, nightly.NIGHTLY_REFRESH_SQL)]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_reference_sql(spark, odd_dir, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("stretch", [dt.timedelta(minutes=7), dt.timedelta(days=400)])
def test_asof_join_equals_a_search(spark, stretch):
    chance, start = random.Random(2), dt.datetime(2026, 3, 1)
    time = lambda: start + dt.timedelta(minutes=chance.randint(0, 500))
    # Key 1 holds most rows.
    right = sorted({(1 if chance.random() < 0.8 else chance.randint(2, 4), time()) for _ in range(150)})
    left = [(i, chance.choice([1, 1, 1, 2, 9]), time()) for i in range(200)]
    found = asof_join(spark.createDataFrame(left, "id int, k int, at timestamp"), spark.createDataFrame(right, "k int, t timestamp"),
                      "k", "at", "t", stretch).select("id", "match.t").collect()
    expected = {}
    for i, key, at in left:
        place = bisect.bisect_right(right, (key, at)) - 1
        expected[i] = right[place][1] if place >= 0 and right[place][0] == key else None
    assert {r.id: r.t for r in found} == expected and len(found) == len(left)


def test_month_totals_connect(spark, odd_dir):
    rows = history.churn_movements(spark, odd_dir).collect()
    total = lambda month, side, state: sum(r.customers for r in rows if r.month == month and r[side] == state)
    months = sorted({r.month for r in rows})
    for month, after in zip(months, months[1:]):
        for state in ("active", "churned"):
            assert total(month, "to_state", state) == total(after, "from_state", state)


@pytest.mark.parametrize("partitions", ["3", "200"])
def test_exact_quantiles_equal_the_builtin_with_any_number_of_buckets(spark, odd_dir, partitions):
    rows = spark.read.parquet(f"{odd_dir}/bronze_events.parquet").where("contract_length is not null and not isnan(total_spend)")
    places, before = [0.0, 0.1, 0.5, 0.95, 1.0], spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.contract_length: r.q for r in exact_quantiles(rows, ["contract_length"], places, "total_spend").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = rows.groupBy("contract_length").agg(F.percentile("total_spend", places).alias("q")).collect()
    assert found == {r.contract_length: r.q for r in expected}
