"""Exact quantiles without gathering a column in one task.

Rows are first reduced to one count for each distinct value. Running totals
over the values give every value its ranks, and each quantile is interpolated
between the two values whose ranks enclose it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.operators.ranks import running_totals


def exact_quantiles(values: DataFrame, groups: Sequence[str], probabilities: Sequence[float], value: str = "value") -> DataFrame:
    """One row per group (columns without nulls) with ``q``, the interpolated quantiles of its non-null values in order."""
    groups = list(groups)
    counts = values.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("n"))
    totals = counts.groupBy(*groups).agg(F.sum("n").alias("total"))
    ranked = running_totals(counts, [value], ["n"], groups).join(F.broadcast(totals) if not groups else totals, groups or F.lit(True))
    picks, out = [], []
    for i, p in enumerate(probabilities):
        place = F.lit(float(p)) * (F.col("total") - 1)
        for side, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            holds = (F.col("n_cum") - F.col("n") <= rank) & (rank < F.col("n_cum"))
            picks.append(F.max(F.when(holds, F.col(value).cast("double"))).alias(f"{side}{i}"))
        low, high = F.col(f"low{i}"), F.col(f"high{i}")
        out.append(F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high))
    return ranked.groupBy(*groups, "total").agg(*picks).select(*groups, F.array(*out).alias("q"))
