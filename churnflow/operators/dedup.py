"""Pick one row per key, or list the rows whose key repeats.

Picking is an aggregation (``max`` / ``min`` of a struct whose leading fields
are the ordering keys), not a ``row_number`` window: the aggregation combines
map-side, so a key holding a third of all rows arrives at the shuffle as one
row per map task instead of as one giant window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"
_PICK = "__pick"


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 newest: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the largest (or smallest) ``order``.

    ``order`` is compared left to right; a null field ranks below any value.
    Rows that tie on every ordering field are told apart by the row's own
    values, so the pick is deterministic for any input order.
    """
    payload = F.struct(*[F.col(c) for c in df.columns]).alias(_ROW)
    ranked = F.struct(*[o.alias(f"__k{i}") for i, o in enumerate(order)], payload)
    agg = F.max(ranked) if newest else F.min(ranked)
    return df.groupBy(*keys).agg(agg.alias(_PICK)).select(f"{_PICK}.{_ROW}.*")


def latest_per_key(df: DataFrame, key: str, time_col: str,
                   tie_breakers: Sequence[str] = (), null_time_newest: bool = True) -> DataFrame:
    """Newest row per key by ``time_col``, then by each tie-breaker, descending.

    With ``null_time_newest`` a null time beats every time, as a stable sort
    that puts nulls last and keeps the last row would do.
    """
    order = []
    if null_time_newest:
        order.append(F.col(time_col).isNull())
    order.append(F.col(time_col))
    order.extend(F.col(c) for c in tie_breakers)
    return pick_per_key(df, [key], order, newest=True)


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """First row per key in the order of ``order_col`` (such as a line number).

    Rows with a null key form one group of their own, as in pandas.
    """
    return pick_per_key(df, [key], [F.col(order_col)], newest=False)


def rows_with_repeated_key(df: DataFrame, key: str, count_col: str = "copies") -> DataFrame:
    """Every row whose (non-null) key occurs at least twice, with the key's row count.

    The per-key counts are a map-side combined aggregate joined back on the
    key; adaptive skew-join splitting handles a hot key on the row side.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key).count()
              .where(F.col("count") > 1).withColumnRenamed("count", count_col))
    return df.join(counts, on=key, how="inner").select(*df.columns, count_col)
