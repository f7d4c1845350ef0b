"""Laws the jobs must keep: splits, incremental folds, replays, round trips, rank helpers."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
from pyspark.sql import functions as F
from churnflow.operators import profile as prof
from churnflow.operators.ranks import prior_max, running_totals, seeded_rank
from churnflow.plans import training_data as td
from churnflow.plans.predictions import recent_rows
from churnflow.schemas import EVENT_FIELDS
from churnflow.sources.events import bronze_rows, decode_messages, encode_rows, rejected_rows

UTC = dt.timezone.utc


def test_holdout_is_exact_and_layout_free(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/training_raw.parquet")
    a = td.holdout(raw, "line_no").collect()
    b = td.holdout(raw.repartition(7), "line_no").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = raw.count()
    assert sum(r.split == "train" for r in a) == round(0.8 * n) and len(a) == n
    c = td.holdout(raw, "line_no", seed=7).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_stratified_split_keeps_shares(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/training_raw.parquet")
    out = td.stratified(raw, "line_no", "churn").toPandas()
    kept = raw.where(F.col("churn").isNotNull()).count()
    assert len(out) == kept and out.line_no.is_unique
    assert (out.split == "test").sum() == math.ceil(0.2 * kept)
    for _, g in out.groupby("churn"):
        assert abs((g.split == "test").sum() - 0.2 * len(g)) <= 1


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, 400)
    df = spark.createDataFrame([(int(i), int(v), int(i % 3)) for i, v in enumerate(vals)], "k long, v long, g int")
    out = running_totals(df, ["v", "k"], ["v"], ["g"], n_buckets=8).toPandas().sort_values(["g", "v", "k"])
    for _, part in out.groupby("g"):
        assert (part.v_cum.to_numpy() == part.v.cumsum().to_numpy()).all()


def test_prior_max_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vals = rng.integers(0, 1000, 300)
    df = spark.createDataFrame([(int(i), int(v)) for i, v in enumerate(vals)], "seq long, x long")
    out = prior_max(df, "seq", "x", n_buckets=6).toPandas().sort_values("seq")
    expected = [None] + list(np.maximum.accumulate(vals)[:-1])
    got = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else int(v) for v in out.prior_max]
    assert got == [None if e is None else int(e) for e in expected]


def test_seeded_rank_is_a_permutation(spark):
    df = spark.range(500).withColumnRenamed("id", "line_no")
    ranks = sorted(r["__rank"] for r in seeded_rank(df, 1, "line_no", n_buckets=16).collect())
    assert ranks == list(range(1, 501))


def test_encode_then_decode_returns_the_rows(spark, odd_dir):
    bronze = spark.read.parquet(f"{odd_dir}/bronze_events.parquet")
    enc = encode_rows(bronze).select(F.lit("t").alias("topic"), F.col("src_partition").alias("msg_partition"),
                                     F.col("src_offset").alias("msg_offset"), "msg_key", "msg_value")
    back = bronze_rows(decode_messages(enc))
    expected = bronze.where(F.col("created_at").isNotNull())
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    sample = enc.first()
    assert set(json.loads(sample.msg_value)) == set(EVENT_FIELDS)


def test_decode_agrees_with_python_json(spark, odd_dir):
    msgs = spark.read.parquet(f"{odd_dir}/event_messages.parquet")
    decoded = decode_messages(msgs).select("msg_offset", "msg_partition", "reason", "age", "customer_id").toPandas()
    raw = msgs.toPandas()
    for row in raw.itertuples():
        if row.msg_value is None:
            continue
        try:
            obj = json.loads(row.msg_value)
        except ValueError:
            obj = None
        got = decoded[(decoded.msg_offset == row.msg_offset) & (decoded.msg_partition == row.msg_partition)].iloc[0]
        if not isinstance(obj, dict):
            assert got.reason == "not_json"
        elif isinstance(obj.get("age"), int) and not isinstance(obj.get("age"), bool) and got.reason is None:
            assert got.age == obj["age"]
    total = msgs.count()
    ok = bronze_rows(decode_messages(msgs)).count()
    bad = rejected_rows(decode_messages(msgs)).count()
    assert ok + bad == total


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    bronze = spark.read.parquet(f"{odd_dir}/bronze_events.parquet")
    out = prof.approx_quantiles(bronze, ["age"], [0.05, 0.5, 0.95]).collect()
    ages = np.sort(np.array([r.age for r in bronze.select("age").where(F.col("age").isNotNull()).collect()]))
    n = len(ages)
    for r in out:
        lo = np.searchsorted(ages, r.value, side="left")
        hi = np.searchsorted(ages, r.value, side="right")
        target = r.p * n
        assert r.n == n and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_recent_rows_plan_has_no_python_udf(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/prediction_log.parquet")
    plan = recent_rows(log, days=30, check_empty=False)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_file_takes_a_given_time_column(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/training_raw.parquet").withColumn(
        "seen_at", F.lit(dt.datetime(2026, 3, 1, tzinfo=UTC)))
    out = td.feature_file_from_training(raw, event_time_col="seen_at")
    assert out.select("event_timestamp").distinct().count() == 1
