"""Binary classification quality: confusion counts and per-class metrics.

Labels keep their original values (0 negative, 4 positive). ``cmXY`` counts
rows of truth X predicted as Y. Recall and precision are 0 when their
denominator is 0; F1 is null when precision + recall is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["accuracy", "recall_0", "recall_4", "precision_0", "precision_4", "f1_0", "f1_4"]
COUNT_COLUMNS = ["cm00", "cm04", "cm40", "cm44"]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r))


def with_metrics(counts: DataFrame, neg: int = 0, pos: int = 4) -> DataFrame:
    """Add n_rows and the metric columns to a frame holding cm00, cm04, cm40, cm44."""
    cm00, cm04, cm40, cm44 = (F.col(c) for c in COUNT_COLUMNS)
    df = counts.withColumn("n_rows", cm00 + cm04 + cm40 + cm44)
    df = (
        df.withColumn("accuracy", _ratio(cm00 + cm44, F.col("n_rows")))
        .withColumn("recall_0", _ratio(cm00, cm00 + cm04))
        .withColumn("recall_4", _ratio(cm44, cm40 + cm44))
        .withColumn("precision_0", _ratio(cm00, cm00 + cm40))
        .withColumn("precision_4", _ratio(cm44, cm04 + cm44))
    )
    return df.withColumn("f1_0", _f1(F.col("precision_0"), F.col("recall_0"))).withColumn(
        "f1_4", _f1(F.col("precision_4"), F.col("recall_4"))
    )


def confusion_counts(df: DataFrame, group: list[str], truth: str = "label", pred: str = "prediction",
                     neg: int = 0, pos: int = 4) -> DataFrame:
    """Confusion counts per group; rows whose truth is not neg or pos are ignored."""
    t, p = F.col(truth), F.col(pred)
    return (
        df.filter(t.isin(neg, pos))
        .groupBy(*group)
        .agg(
            F.count_if((t == neg) & (p == neg)).alias("cm00"),
            F.count_if((t == neg) & (p == pos)).alias("cm04"),
            F.count_if((t == pos) & (p == neg)).alias("cm40"),
            F.count_if((t == pos) & (p == pos)).alias("cm44"),
        )
    )


def quality(df: DataFrame, group: list[str], truth: str = "label", pred: str = "prediction") -> DataFrame:
    """Counts and metrics per group, in one aggregation."""
    return with_metrics(confusion_counts(df, group, truth, pred))
