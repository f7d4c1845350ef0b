"""Drain the event topic into bronze and quarantine, exactly once.

Beside the rows, every micro-batch records the topic positions it took in.
Bronze rows, rejects and positions count from one commit on. A record whose
position is known is skipped, so a replayed batch, a restart in the middle of
one, and even a new checkpoint over an old bronze table neither lose nor
repeat a record. With ``availableNow`` the query processes what is there and
stops; a batch without new records writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.schemas import BRONZE_SCHEMA, QUARANTINE_SCHEMA
from churnflow.sources.commits import CommitLog
from churnflow.sources.events import bronze_rows, decode_messages, from_kafka, rejected_rows
from churnflow.sources.tables import read_table_stream


POSITION = ["topic", "msg_partition", "msg_offset"]
POSITIONS = "topic string, msg_partition int, msg_offset bigint"


def topic_stream(spark: SparkSession, tables_dir: str | None = None, kafka: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records as a stream, from the earliest offset.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``) the
    Kafka source is used; otherwise the ``event_messages`` table folder.
    """
    if kafka:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return from_kafka(reader.load())
    return read_table_stream(spark, tables_dir, "event_messages", max_files_per_trigger)


def without_known(records: DataFrame, known: DataFrame) -> DataFrame:
    """``records`` whose topic position is not in ``known``, each position once.

    Only known positions within the batch's own range of offsets are read;
    for records that arrive in order there are none.
    """
    low, high = records.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    known = known.where(F.col("msg_offset").between(low, high)) if low is not None else known
    return records.dropDuplicates(POSITION).join(known, POSITION, "left_anti")


def write_batch(records: DataFrame, root: str) -> None:
    """Take the new ones of ``records`` into the tables under ``root``, all with one commit."""
    spark = records.sparkSession
    log = CommitLog(spark, root)
    records = records.persist()
    try:
        while True:
            entries = log.entries()
            decoded = decode_messages(without_known(records, log.read("positions", POSITIONS, entries))).persist()
            try:
                if decoded.isEmpty():
                    return
                if log.commit(len(entries), bronze=log.write(bronze_rows(decoded), "bronze"),
                              quarantine=log.write(rejected_rows(decoded), "quarantine"),
                              positions=log.write(decoded.select(*POSITION), "positions")):
                    return
                # Another writer committed first and may have taken some of these records.
            finally:
                decoded.unpersist()
    finally:
        records.unpersist()


def ingest(spark: SparkSession, records: DataFrame, root: str, checkpoint: str | None = None) -> None:
    """Run the ingest stream into the tables under ``root`` until no new records remain."""
    query = (records.writeStream.foreachBatch(lambda batch, _: write_batch(batch, root))
             .option("checkpointLocation", checkpoint or f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """The bronze rows taken in so far."""
    return CommitLog(spark, root).read("bronze", BRONZE_SCHEMA)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """The rejected records so far, each with its first reason."""
    return CommitLog(spark, root).read("quarantine", QUARANTINE_SCHEMA)
