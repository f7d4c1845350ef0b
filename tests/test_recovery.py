"""Jobs that meet the remains of a crashed run, or a machine in another time zone."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from churnflow.sources import layers as lake
from churnflow.sources.events import decode_messages


def test_a_crashed_attempt_does_not_block_the_next(spark, scratch):
    # Made up for the test: what a write leaves that was killed before it finished.
    os.makedirs(f"{scratch}/out/_attempts/batch_id=0-killed/_temporary")
    rows = spark.range(5)
    assert lake.write_once(rows, f"{scratch}/out/batch_id=0")
    assert not lake.write_once(spark.range(9), f"{scratch}/out/batch_id=0")
    assert spark.read.parquet(f"{scratch}/out").count() == 5


@pytest.fixture()
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_numbers_with_a_type_suffix_are_rejected_and_fractions_cut(spark):
    # Made-up topic records for the test.
    base = {"customer_id": 7, "age": 33.9999999999, "created_at": "2026-01-02T00:00:00", "total_spend": "500"}
    rows = [("t", 0, i, "7", json.dumps(v)) for i, v in enumerate([base | {"created_at": "2026-01-02T00:00:00Z"},
                                                                   base | {"total_spend": "500d"}])]
    out = decode_messages(spark.createDataFrame(
        rows, "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string")).orderBy("msg_offset").collect()
    assert out[0].age == 33 and out[0].total_spend == 500 and out[0].reason is None
    assert out[1].reason == "bad_type:total_spend"
