"""Column profiles computed as single wide aggregations.

Each profile reads its input once: one aggregate expression per column (or
per column pair) inside a single ``agg``, so Spark combines map-side and
shuffles one partial row per task. The one-row result is then reshaped into
one row per column. Exact quantiles come from counts per distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnflow.operators.quantiles import exact_quantiles


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, c: str) -> Column:
    cond = F.col(c).isNull()
    if _is_float(df.schema[c].dataType):
        cond = cond | F.isnan(c)
    return cond


def present_values(df: DataFrame, c: str) -> Column:
    """The column as double with NaN turned into null (pandas treats NaN as missing)."""
    x = F.col(c).cast("double")
    if _is_float(df.schema[c].dataType):
        x = F.when(~F.isnan(c), x)
    return x


def _rows_from_struct(one_row: DataFrame, names: Sequence[str], field_alias: str) -> DataFrame:
    """Turn a one-row frame of struct columns ``names`` into one row per name."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias(field_alias), F.col(f"`{n}`").alias("__v")) for n in names]))
    return one_row.select(stacked.alias("__r")).select(f"__r.{field_alias}", "__r.__v.*")


def stacked_values(df: DataFrame, cols: Sequence[str], name: str = "column_name", keep: Sequence[str] = ()) -> DataFrame:
    """One row for each row and column: the column's ``name`` and its present ``value``."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), present_values(df, c).alias("value")) for c in cols])).alias("__p")).select(*keep, "__p.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Type, missing count (null, or NaN in float columns) and present count per column."""
    total = F.count(F.lit(1))
    aggs = [F.struct(F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                     F.count_if(_missing(df, c)).alias("missing"),
                     (total - F.count_if(_missing(df, c))).alias("present")).alias(c)
            for c in df.columns]
    return _rows_from_struct(df.agg(*aggs), df.columns, "column_name")


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max over non-null values."""
    aggs = []
    for c in cols:
        x = present_values(df, c)
        aggs.append(F.struct(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                             F.min(x).alias("min"), F.max(x).alias("max")).alias(c))
    quartiles = exact_quantiles(stacked_values(df, cols), ["column_name"], [0.25, 0.5, 0.75])
    return _rows_from_struct(df.agg(*aggs), cols, "column_name").join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", F.get("q", F.lit(0)).alias("q25"), F.get("q", F.lit(1)).alias("q50"),
        F.get("q", F.lit(2)).alias("q75"), "max")


def value_counts(df: DataFrame, cols: Sequence[str], keep_null: bool = True) -> DataFrame:
    """(column_name, level, rows) for every value of each column, exact text.

    The columns are stacked into (column_name, level) pairs and counted;
    partial aggregation collapses each map task to its distinct values.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in cols])).alias("__p")).select("__p.*")
    if not keep_null:
        stacked = stacked.where(F.col("level").isNotNull())
    return stacked.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def categorical_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest) and its count."""
    counts = value_counts(df, cols, keep_null=False)
    best = F.min(F.struct((-F.col("rows")).alias("neg"), F.col("level").alias("level")))
    per_col = counts.groupBy("column_name").agg(
        F.sum("rows").alias("count"), F.count(F.lit(1)).alias("unique"), best.alias("__b"))
    names = F.array(*[F.lit(c) for c in cols])
    all_cols = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    return all_cols.join(per_col, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        F.col("__b.level").alias("top"),
        (-F.col("__b.neg")).cast("bigint").alias("freq"))


def quantile_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row per column: n, q1, q3, iqr and the ``k``-IQR fences."""
    values = stacked_values(df, cols)
    counts = values.groupBy("column_name").agg(F.count("value").alias("n"))
    rows = counts.join(exact_quantiles(values, ["column_name"], [0.25, 0.75]), "column_name", "left").select(
        "column_name", "n", F.get("q", F.lit(0)).alias("q1"), F.get("q", F.lit(1)).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return rows.select("column_name", "n", "q1", "q3", iqr.alias("iqr"),
                       (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Count and percent of values strictly outside the IQR fences, per column.

    The fences are one small row per column; they are attached to every row
    as scalar subqueries, so the second pass is a plain filtered count.
    """
    fences = quantile_fences(df, cols, k)
    wide = fences.select(*[F.struct(
        F.max(F.when(F.col("column_name") == c, F.col("lower"))).alias("lo"),
        F.max(F.when(F.col("column_name") == c, F.col("upper"))).alias("hi")).alias(c)
        for c in cols])
    counted = df.crossJoin(F.broadcast(wide.select(
        *[F.col(c).alias(f"__f_{c}") for c in cols]))).agg(*[
            F.count_if((present_values(df, c) < F.col(f"__f_{c}.lo"))
                       | (present_values(df, c) > F.col(f"__f_{c}.hi"))).alias(c) for c in cols])
    outl = counted.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("outliers")) for c in cols
    ])).alias("__o")).select("__o.*")
    joined = fences.join(outl, "column_name")
    return joined.select(
        "column_name", "n", "q1", "q3", "iqr", "lower", "upper", "outliers",
        F.when(F.col("n") > 0, 100.0 * F.col("outliers") / F.col("n")).alias("percent"))


def share_of_rows(df: DataFrame, col: str, count_name: str = "lines") -> DataFrame:
    """Rows per distinct value (null is its own row) and their share of all rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.select(F.sum(count_name).alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, count_name, (F.col(count_name) / F.col("__total")).alias("share"))


def label_crosstab(df: DataFrame, dims: Sequence[str], label: str) -> DataFrame:
    """Counts of label 0 and 1 per level of each dimension (zeros for empty cells)."""
    stacked = df.select(F.col(label).alias("__y"), F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level"))
        for d in dims])).alias("__p")).select("__y", "__p.*")
    return (stacked.where(F.col("level").isNotNull() & F.col("__y").isNotNull())
            .groupBy("dimension", "level")
            .agg(F.count_if(F.col("__y") == 0).alias("churn_0"),
                 F.count_if(F.col("__y") == 1).alias("churn_1")))


def box_stats(df: DataFrame, measures: Sequence[str], group: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whisker ends and outlier count per measure and group value."""
    stacked = stacked_values(df.withColumn("__g", F.col(group)), measures, "measure", ["__g"])
    stacked = stacked.where(F.col("value").isNotNull() & F.col("__g").isNotNull())
    stats = stacked.groupBy("measure", "__g").agg(F.count(F.lit(1)).alias("n")).join(
        exact_quantiles(stacked, ["measure", "__g"], [0.25, 0.5, 0.75]), ["measure", "__g"]).select(
            "measure", "__g", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(("q1", "median", "q3"))])
    iqr = F.col("q3") - F.col("q1")
    stats = stats.select("*", (F.col("q1") - k * iqr).alias("__lo"), (F.col("q3") + k * iqr).alias("__hi"))
    # One small row per (measure, group); adaptive execution broadcasts it at run time.
    joined = stacked.join(stats.select("measure", "__g", "__lo", "__hi"), ["measure", "__g"])
    whiskers = joined.groupBy("measure", "__g").agg(
        F.min(F.when(F.col("value") >= F.col("__lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("__hi"), F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < F.col("__lo")) | (F.col("value") > F.col("__hi"))).alias("outliers"))
    return stats.join(whiskers, ["measure", "__g"]).select(
        "measure", F.col("__g").alias(group), "n", "q1", "median", "q3",
        "whisker_low", "whisker_high", "outliers")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation per ordered pair over pairwise-complete rows.

    Each row is stacked into one (pair, x, y) entry per unordered pair with
    both values present, and the pairs are aggregated together; the work per
    row equals one wide aggregate's, without its huge generated code. The
    correlation is built from ``covar_samp`` and the pairwise standard
    deviations with a guarded division, so a constant column gives null
    instead of an error. Each pair is emitted in both orders.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), present_values(df, a).alias("x"),
                 present_values(df, b).alias("y")) for a, b in pairs])).alias("__p")).select("__p.*")
    stacked = stacked.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    corr = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    per = stacked.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), corr.alias("corr"))
    per = per.withColumn("corr", F.when(F.col("a") == F.col("b"), F.when(F.col("corr").isNotNull(), F.lit(1.0)))
                         .otherwise(F.col("corr")))
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    grid = df.sparkSession.range(1).select(F.explode(names).alias("g")).select("g.*")
    full = grid.join(per, ["a", "b"], "left").select(
        "a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "corr")
    mirrored = full.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "corr")
    return full.unionByName(mirrored).select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), "n", "corr")


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per column with exact value counts.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per column;
    ``accuracy`` 10000 bounds the relative rank error by 1/10000.
    """
    aggs = []
    for c in cols:
        x = present_values(df, c)
        aggs.append(F.struct(F.count(x).alias("n"),
                             F.percentile_approx(x, list(probs), accuracy).alias("v")).alias(c))
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                        F.col(f"`{c}`.n").alias("n"), F.col(f"`{c}`.v")[i].alias("value"))
               for c in cols for i, p in enumerate(probs)]
    return one.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")
