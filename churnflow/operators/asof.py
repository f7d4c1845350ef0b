"""As-of join: each left row with the newest right row of its key at or before its time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              stretch: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """``left`` with a column ``match``: the right row as a struct, or null if there is none.

    ``right`` must be unique by key and time. The rows of a key are sorted only
    within stretches of time, and the newest row of each stretch is carried on to
    the later ones, so a key that holds a large part of all rows is spread over many tasks.
    """
    bucket = F.floor(F.unix_micros("t") / (stretch // dt.timedelta(microseconds=1)))
    found = F.struct(*right.columns)
    rows = right.select(F.col(key).alias("k"), F.col(right_time).alias("t"), found.alias("match"), F.lit(None).alias("row")).unionByName(
        left.select(F.col(key).alias("k"), F.col(left_time).alias("t"), F.lit(None).alias("match"), F.struct(*left.columns).alias("row")))
    rows = rows.withColumn("bucket", bucket)
    # At equal times the right row comes first.
    so_far = Window.partitionBy("k", "bucket").orderBy("t", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    near = rows.withColumn("near", F.last("match", ignorenulls=True).over(so_far)).where("row is not null")
    before = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.groupBy("k", "bucket").agg(F.max_by("match", F.when(F.col("match").isNotNull(), F.col("t"))).alias("newest"))
    carried = newest.select("k", "bucket", F.last("newest", ignorenulls=True).over(before).alias("carried"))
    return near.join(carried, ["k", "bucket"], "left").select("row.*", F.coalesce("near", "carried").alias("match"))
