"""Silver kept up to date by upserts, always equal to a full rebuild.

Kept is each customer's newest row *before* validation, since an invalid
newest row must keep removing its customer; silver is the valid part of
these rows. They lie in parts by a hash of the customer id. A batch rewrites
only the parts of its own customers, and one commit names the current folder of
every part. The newest of old and new rows is the same however often
a batch is merged, so replays and new checkpoints change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators.layers import latest_bronze_rows, silver_rules
from churnflow.schemas import BRONZE_SCHEMA
from churnflow.sources.commits import CommitLog
from churnflow.sources.events import bronze_rows, decode_messages

PARTS = 64


def merge_rows(new_rows: DataFrame, root: str, parts: int = PARTS) -> None:
    """Upsert bronze rows into the state under ``root``.

    ``parts`` applies to a new state only; choose it so that one part is about one task's work.
    """
    spark = new_rows.sparkSession
    log = CommitLog(spark, root)
    while True:
        last = log.latest() or {"number": -1, "parts": parts, "folders": {}}
        part = F.pmod(F.xxhash64("customer_id"), F.lit(last["parts"])).cast("int")
        touched = [str(r.part) for r in new_rows.select(part.alias("part")).distinct().collect()]
        if not touched:
            return
        rows, old = new_rows, [f"{root}/{last['folders'][p]}" for p in touched if p in last["folders"]]
        if old:
            rows = rows.unionByName(spark.read.schema(BRONZE_SCHEMA).parquet(*old))
        folder = log.new_folder("customers")
        latest_bronze_rows(rows).withColumn("part", part).repartition("part").write.partitionBy("part").parquet(f"{root}/{folder}")
        if log.commit(last["number"] + 1, parts=last["parts"],
                      folders=last["folders"] | {p: f"{folder}/part={p}" for p in touched}):
            return


def upsert_stream(records: DataFrame, root: str, checkpoint: str | None = None) -> None:
    """Merge topic records into silver as a stream, until none are left."""
    query = (decode_messages(records).writeStream.foreachBatch(lambda batch, _: merge_rows(bronze_rows(batch), root))
             .option("checkpointLocation", checkpoint or f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver as of the newest commit."""
    last = CommitLog(spark, root).latest()
    if last is None:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    folders = [f"{root}/{f}" for f in last["folders"].values()]
    return spark.read.schema(BRONZE_SCHEMA).parquet(*folders).where(silver_rules())
