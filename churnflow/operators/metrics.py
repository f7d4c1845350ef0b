"""Binary classification metrics as aggregate expressions over label/prediction columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_aggs(label: str = "churned", prediction: str = "prediction") -> list[Column]:
    y, p = F.col(label), F.col(prediction)
    return [F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")]


def ratio_metrics(tn="tn", fp="fp", fn="fn", tp="tp") -> list[Column]:
    """accuracy, precision, recall and F1 of class 1 from the four counts (0 on empty)."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in (tn, fp, fn, tp))
    n = tn + fp + fn + tp
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(2 * precision * recall, precision + recall)
    return [_ratio(tp + tn, n).alias("accuracy"), precision.alias("precision"),
            recall.alias("recall"), f1.alias("f1")]


def classification_summary(df: DataFrame, group_cols: list[str] | None = None,
                           label: str = "churned", prediction: str = "prediction") -> DataFrame:
    """n, accuracy, precision, recall, F1 per group over rows labelled 0 or 1."""
    rows = df.where(F.col(label).isin(0, 1))
    grouped = rows.groupBy(*(group_cols or []))
    counts = grouped.agg(F.count(F.lit(1)).alias("n"), *confusion_aggs(label, prediction))
    return counts.select(*(group_cols or []), "n", *ratio_metrics())
