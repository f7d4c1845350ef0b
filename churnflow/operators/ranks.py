"""Global order without a single-partition window.

A window ordered over a whole table runs in one task. Instead, rows are cut
into range buckets by approximate quantiles of the ordering value; each
bucket's totals are summed (a small table), turned into bucket offsets, and
added to running sums computed inside each bucket. Equal values always land
in the same bucket, so the result is exact; only the bucket sizes depend on
the sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"


def _bucket_bounds(df: DataFrame, order_col: str, partition_cols: Sequence[str], n_buckets: int) -> DataFrame:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    grouped = df.groupBy(*partition_cols) if partition_cols else df.groupBy()
    return grouped.agg(F.array_distinct(
        F.percentile_approx(F.col(order_col), probs, 10000)).alias("__bounds"))


def with_buckets(df: DataFrame, order_col: str, partition_cols: Sequence[str] = (),
                 n_buckets: int | None = None) -> DataFrame:
    """Add a range bucket id that is monotone in ``order_col`` within each partition.

    The bucket bounds are one small row per partition value and are joined
    back; bucket = number of bounds strictly below the value.
    """
    # A cluster's shuffle partitions are set for its data, so the buckets grow with it.
    n_buckets = n_buckets or max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = _bucket_bounds(df, order_col, partition_cols, n_buckets)
    if partition_cols:
        joined = df.join(bounds, list(partition_cols), "left")
    else:
        joined = df.crossJoin(F.broadcast(bounds))
    v = F.col(order_col)
    bucket = F.size(F.filter(F.coalesce(F.col("__bounds"), F.array()), lambda b: b < v))
    return joined.withColumn(_BUCKET, bucket).drop("__bounds")


def running_totals(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str],
                   partition_cols: Sequence[str] = (), n_buckets: int | None = None,
                   suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` in ``order_cols`` order per partition.

    ``order_cols`` must give a total order within each partition (add a
    unique column as the last one if needed); the first of them drives the
    bucketing.
    """
    parts = list(partition_cols)
    b = with_buckets(df, order_cols[0], parts, n_buckets)
    totals = b.groupBy(*parts, _BUCKET).agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols])
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, _BUCKET, *[
        F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}") for c in sum_cols])
    inside = Window.partitionBy(*parts, _BUCKET).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0)
    local = b.select("*", *[F.sum(c).over(inside).alias(f"__l_{c}") for c in sum_cols])
    out = local.join(offsets, [*parts, _BUCKET])
    return out.select(*df.columns, *[(F.col(f"__o_{c}") + F.col(f"__l_{c}")).alias(f"{c}{suffix}")
                                     for c in sum_cols])


def seeded_hash(seed: int, key: str) -> Column:
    """A 60-bit pseudo-random value decided by ``seed`` and ``key`` alone.

    md5 of ``'<seed>:<key>'``, first 15 hex digits; the same on any cluster
    layout or file order, and reproducible in SQL engines that have md5.
    """
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_hash_sql(seed: int, key: str) -> str:
    return f"('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 15))::BIGINT"


def seeded_rank(df: DataFrame, seed: int, key: str, partition_cols: Sequence[str] = (),
                n_buckets: int | None = None, rank_col: str = "__rank") -> DataFrame:
    """1-based rank of each row by its seeded hash (ties by key), per partition.

    Uniform hashes spread rows evenly over range buckets, so no bucket is hot.
    """
    hashed = df.withColumn("__h", seeded_hash(seed, key)).withColumn("__one", F.lit(1))
    ranked = running_totals(hashed, ["__h", key], ["__one"], partition_cols, n_buckets)
    return ranked.withColumnRenamed("__one_cum", rank_col).drop("__h", "__one")


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max",
              n_buckets: int | None = None) -> DataFrame:
    """Add the largest ``value_col`` among rows with a smaller ``order_col`` (null for the first).

    Bucket maxima give the prefix over earlier buckets (a small window over
    bucket ids); a window inside each bucket gives the rest.
    """
    b = with_buckets(df, order_col, (), n_buckets)
    maxima = b.groupBy(_BUCKET).agg(F.max(value_col).alias("__bmax"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select(_BUCKET, F.max("__bmax").over(before).alias("__prev_buckets"))
    inside = Window.partitionBy(_BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = b.select("*", F.max(value_col).over(inside).alias("__prev_rows"))
    out = local.join(F.broadcast(offsets), _BUCKET)
    prior = F.greatest(F.col("__prev_buckets"), F.col("__prev_rows"))
    return out.select(*df.columns, prior.alias(out_col))
