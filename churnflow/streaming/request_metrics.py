"""Live request counts and error share per 5-minute window from the access log stream.

Lateness rule: a line is dropped when its time is more than ``lateness``
before the newest time among lines written before it (smaller ``log_seq``).
Spark's watermark only advances between micro-batches, so the rule is
applied explicitly: inside a batch with a bucketed prefix maximum, across
batches with the newest time so far. Window counts stay open until the
newest time minus the lateness passes the window's end; then they are emitted
once. Open windows, emitted ones, the newest time and the last line taken in
count from one commit on, so a restart at any point, also with a new
checkpoint, continues where the last commit left off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators.ranks import prior_max
from churnflow.sources.commits import CommitLog

STATE_SCHEMA = "window_start timestamp, requests bigint, errors bigint"


def kept_lines(lines: DataFrame, lateness: dt.timedelta, carried_max: Column | None = None) -> DataFrame:
    """Lines not more than ``lateness`` older than the newest earlier line."""
    with_prior = prior_max(lines, "log_seq", "request_ts", "__prior")
    prior = F.col("__prior") if carried_max is None else F.greatest(F.col("__prior"), carried_max)
    limit = prior - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness.total_seconds()))
    return with_prior.where(prior.isNull() | (F.col("request_ts") >= limit)).drop("__prior")


def window_counts(lines: DataFrame, minutes: int = 5) -> DataFrame:
    return lines.groupBy(F.window("request_ts", f"{minutes} minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("errors"))


def finish(counts: DataFrame, minutes: int = 5) -> DataFrame:
    return counts.select("window_start", "requests", "errors",
                         (100.0 * F.col("errors") / F.col("requests")).alias("error_percent"),
                         (F.col("requests") / (minutes * 60.0)).alias("rate_per_s"))


def final_metrics(lines: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=1), minutes: int = 5) -> DataFrame:
    """The stream's final result computed over a whole table at once."""
    return finish(window_counts(kept_lines(lines, lateness), minutes), minutes)


def process_batch(batch: DataFrame, root: str, lateness: dt.timedelta, minutes: int) -> None:
    """Fold one micro-batch into the open windows; emit those that the newest time has passed."""
    spark = batch.sparkSession
    log = CommitLog(spark, root)
    while True:
        last = log.latest() or {"number": -1, "last_seq": None, "newest": None, "open": None}
        new = batch if last["last_seq"] is None else batch.where(F.col("log_seq") > last["last_seq"])
        last_seq, newest = new.agg(F.max("log_seq"), F.unix_micros(F.max("request_ts"))).first()
        if last_seq is None:
            return
        carried = None if last["newest"] is None else F.timestamp_micros(F.lit(last["newest"]))
        newest = max(newest, last["newest"] or newest)
        merged = log.read("open", STATE_SCHEMA, [last]).unionByName(window_counts(kept_lines(new, lateness, carried), minutes))
        merged = merged.groupBy("window_start").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors")).persist()
        passed = F.unix_micros("window_start") + minutes * 60_000_000 <= newest - lateness // dt.timedelta(microseconds=1)
        try:
            if log.commit(last["number"] + 1, last_seq=last_seq, newest=newest, open=log.write(merged.where(~passed), "open"),
                          emitted=log.write(merged.where(passed), "emitted")):
                return
        finally:
            merged.unpersist()


def run(lines: DataFrame, root: str, lateness: dt.timedelta = dt.timedelta(hours=1),
        minutes: int = 5, checkpoint: str | None = None) -> None:
    """Run the metrics stream until the source is drained."""
    query = (lines.writeStream
             .foreachBatch(lambda batch, _: process_batch(batch, root, lateness, minutes))
             .option("checkpointLocation", checkpoint or f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def emitted(spark: SparkSession, root: str, flush: bool = True, minutes: int = 5) -> DataFrame:
    """Windows emitted so far, plus (with ``flush``) the still-open ones at end of input."""
    log = CommitLog(spark, root)
    entries = log.entries()
    out = log.read("emitted", STATE_SCHEMA, entries)
    if flush:
        out = out.unionByName(log.read("open", STATE_SCHEMA, entries[-1:]))
    return finish(out, minutes)
