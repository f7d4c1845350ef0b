"""Connected components of link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest member) for every id in ``edges`` (a, b).

    Alternates large-star and small-star steps: each links all neighbours of
    an id to their minimum, so a component becomes a star in a number of
    rounds that grows with the logarithm of its size. Every round is a
    written table, so lineage stays short and a lost executor costs one step.
    Ids that occur only in links to themselves have no row.
    """
    spark = edges.sparkSession
    place = run_folder(spark, "components")
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
    before = None
    for step in range(100):
        if step:
            both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
            lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
            large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
            low = large.groupBy("u").agg(F.min("v").alias("low"))
            small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
            pairs = small.union(low.select("u", F.col("low").alias("v"))).where("u > v")
        pairs.distinct().write.parquet(f"{place}/{step}")
        pairs = spark.read.schema("u long, v long").parquet(f"{place}/{step}")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = state
    raise RuntimeError("components did not settle in 100 rounds")


def tile_labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a block of a link matrix, the smallest id that each row and column id is connected to inside it."""
    low_rows, low_columns = rows.copy(), columns.copy()
    top = np.iinfo(np.int64).max
    while linked.size:
        new_rows = np.minimum(low_rows, np.where(linked, low_columns[None, :], top).min(axis=1))
        new_columns = np.minimum(low_columns, np.where(linked, new_rows[:, None], top).min(axis=0))
        if (new_rows == low_rows).all() and (new_columns == low_columns).all():
            break
        low_rows, low_columns = new_rows, new_columns
    return low_rows, low_columns
