"""Streams: restarts neither lose nor repeat records, and match batch results."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from churnflow.plans import ingest
from churnflow.schemas import BRONZE_SCHEMA
from churnflow.sources.events import bronze_rows, decode_messages
from churnflow.streaming import ingest as stream


def same_rows(left, right) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def split_table(spark, table: str, folder: str, key: str, pieces: int) -> list[str]:
    """Write a table's rows into one file for each range of ``key``."""
    rows = spark.read.parquet(table)
    edges = [float("-inf"), *rows.approxQuantile(key, [i / pieces for i in range(1, pieces)], 0.0), float("inf")]
    out = []
    for i in range(pieces):
        out.append(f"{folder}/piece={i}")
        rows.where((F.col(key) > edges[i]) & (F.col(key) <= edges[i + 1])).coalesce(1).write.parquet(out[-1])
    return out


def test_a_new_checkpoint_over_old_bronze_loses_and_repeats_nothing(spark, odd_dir, scratch):
    table = f"{odd_dir}/event_messages.parquet"
    rows = spark.read.parquet(table)
    for name, half in (("first", rows.where("msg_offset % 2 = 0")), ("second", rows.where("msg_offset % 3 != 0"))):
        half.write.parquet(f"{scratch}/{name}/event_messages.parquet")
    # The halves overlap, and their offsets interleave.
    for name in ("first", "second", "first"):
        stream.ingest(spark, stream.topic_stream(spark, f"{scratch}/{name}"), f"{scratch}/tables", tempfile.mkdtemp(dir=scratch))
    expected = bronze_rows(decode_messages(rows.where("msg_offset % 2 = 0 or msg_offset % 3 != 0")))
    assert same_rows(stream.ingested(spark, f"{scratch}/tables"), expected)


def test_bronze_schema_has_sixteen_columns():
    assert len(BRONZE_SCHEMA.fields) == 16
