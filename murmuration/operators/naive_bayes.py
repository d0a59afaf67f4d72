"""Multinomial Naive Bayes on hashed term vectors.

State is additive: per class the number of training rows ``N_c`` and per
class and bucket the summed feature value ``F_cj``. Training is therefore one
partially-aggregated ``groupBy(label, idx)``, and models trained on disjoint
data merge by adding. Scoring uses

    score_c = ln(N_c / N) + sum_j x_j (ln(F_cj + a) - ln(T_c + a D)),  T_c = sum_j F_cj

which splits into a per-row constant (through ``sum_j x_j``) and a sum over
the buckets the class has seen, so the features only meet the model's
positive buckets in a broadcast join whose size is bounded by classes x D.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.session import ship_library

# A model side with at most this many rows is broadcast to every task.
MAX_BROADCAST_ROWS = 8 * 1024 * 1024


@dataclass
class NaiveBayesModel:
    """Naive Bayes state: ``weights`` (label, idx, weight) and ``class_rows`` (label, class_rows)."""

    weights: DataFrame
    class_rows: DataFrame
    n_features: int
    classes: tuple = (0, 4)
    alpha: float = 1.0
    meta: dict = field(default_factory=dict)

    def table(self) -> DataFrame:
        """One row per class and bucket with positive weight, with the class's row count."""
        return (
            self.weights.join(F.broadcast(self.class_rows), "label")
            .select(F.col("label").cast("int"), F.col("idx").cast("int"), F.col("weight").cast("double"),
                    F.col("class_rows").cast("bigint"))
        )

    def merge(self, other: "NaiveBayesModel") -> "NaiveBayesModel":
        """Add two models trained on disjoint data."""
        if other.n_features != self.n_features:
            raise ValueError("models with different hash widths cannot be merged")
        w = self.weights.unionByName(other.weights).groupBy("label", "idx").agg(F.sum("weight").alias("weight"))
        c = self.class_rows.unionByName(other.class_rows).groupBy("label").agg(F.sum("class_rows").alias("class_rows"))
        return NaiveBayesModel(w, c, self.n_features, self.classes, self.alpha)

    def class_stats(self) -> dict:
        """Per class: rows and total weight (a few numbers, read on the driver)."""
        tot = self.weights.groupBy("label").agg(F.sum("weight").alias("total"))
        rows = self.class_rows.join(tot, "label", "left").collect()
        stats = {int(r.label): (int(r.class_rows), float(r.total or 0.0)) for r in rows}
        return {c: stats.get(c, (0, 0.0)) for c in self.classes}


def fit(features: DataFrame, rows: DataFrame, n_features: int, classes=(0, 4), alpha: float = 1.0) -> NaiveBayesModel:
    """Train from long features ``(key, label, idx, value)`` and training rows ``(key, label)``.

    ``rows`` includes rows without terms; they count towards ``N_c``.
    """
    weights = (
        features.filter(F.col("label").isin(*classes))
        .groupBy("label", "idx")
        .agg(F.sum("value").alias("weight"))
        .filter(F.col("weight") > 0)
    )
    class_rows = rows.filter(F.col("label").isin(*classes)).groupBy("label").agg(F.count(F.lit(1)).alias("class_rows"))
    return NaiveBayesModel(weights, class_rows, n_features, tuple(classes), alpha)


def from_table(table: DataFrame, n_features: int, classes=(0, 4), alpha: float = 1.0) -> NaiveBayesModel:
    """Rebuild a model from its one-table form (label, idx, weight, class_rows)."""
    return NaiveBayesModel(
        table.select("label", "idx", "weight"),
        table.groupBy("label").agg(F.max("class_rows").alias("class_rows")),
        n_features, tuple(classes), alpha,
    )


def score(model: NaiveBayesModel, features: DataFrame, rows: DataFrame, key: list[str], round_digits: int = 9) -> DataFrame:
    """Scores ``score_<c>`` and ``prediction`` for every row of ``rows``.

    ``features`` is the long form ``(key..., idx, value)``; rows without
    features get the prior alone. Ties go to the smaller class label.
    """
    stats = model.class_stats()
    n_total = sum(n for n, _ in stats.values())
    la = math.log(model.alpha)
    prior = {c: (math.log(n / n_total) if n > 0 else float("-inf")) for c, (n, _) in stats.items()}
    lnden = {c: la - math.log(t + model.alpha * model.n_features) for c, (_, t) in stats.items()}
    lw = model.weights.select(
        "idx", *[F.when(F.col("label") == c, F.log(F.col("weight") + model.alpha) - la).alias(f"lw_{c}") for c in model.classes]
    ).groupBy("idx").agg(*[F.max(f"lw_{c}").alias(f"lw_{c}") for c in model.classes])
    if model.n_features * len(model.classes) <= MAX_BROADCAST_ROWS:
        lw = F.broadcast(lw)
    sums = (
        features.join(lw, "idx", "left")
        .groupBy(*key)
        .agg(F.sum("value").alias("_sx"), *[F.sum(F.col("value") * F.coalesce(F.col(f"lw_{c}"), F.lit(0.0))).alias(f"_s{c}")
                                            for c in model.classes])
    )
    out = rows.join(sums, key, "left")
    for c in model.classes:
        out = out.withColumn(
            f"score_{c}",
            F.lit(prior[c]) + F.coalesce(F.col("_sx"), F.lit(0.0)) * F.lit(lnden[c]) + F.coalesce(F.col(f"_s{c}"), F.lit(0.0)),
        )
    return out.drop("_sx", *[f"_s{c}" for c in model.classes]).withColumn("prediction", argmax_class(model.classes, round_digits))


def confusion(model: NaiveBayesModel, rows: DataFrame, round_digits: int = 9) -> list[int]:
    """``[cm00, cm04, cm40, cm44]`` on ``rows`` (label, vec) by the rule of ``score`` for two classes.

    The weights (classes x D) go to the rows, so only counts are shuffled.
    """
    spark, (neg, pos) = rows.sparkSession, sorted(model.classes)
    found = model.weights.toPandas()
    class_rows = {r["label"]: r["class_rows"] for r in model.class_rows.collect()}
    n = np.array([class_rows.get(c, 0) for c in (neg, pos)], float)
    weights = np.zeros((model.n_features, 2))
    for k, c in enumerate((neg, pos)):
        own = found[found["label"] == c]
        weights[own["idx"].to_numpy(), k] = own["weight"].to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        prior = np.where(n > 0, np.log(n / n.sum()), -np.inf)
    sent = spark.sparkContext.broadcast((prior, np.log(weights + model.alpha) - np.log(weights.sum(axis=0) + model.alpha * model.n_features)))

    def count(batches):
        prior, log_share = sent.value
        for batch in batches:
            lengths, truth = batch.column("idx").value_lengths().to_numpy(), batch.column("positive").to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(lengths)), lengths)
            terms = log_share[batch.column("idx").flatten().to_numpy()] * batch.column("val").flatten().to_numpy()[:, None]
            scores = [np.round(prior[k] + np.bincount(row, terms[:, k], len(lengths)), round_digits) for k in (0, 1)]
            cells = np.bincount(2 * truth + (scores[1] > scores[0]), minlength=4)
            yield pa.RecordBatch.from_arrays([pa.array([int(c)], pa.int64()) for c in cells], ["cm00", "cm04", "cm40", "cm44"])

    ship_library(spark)
    known = rows.where(F.col("label").isin(neg, pos)).select((F.col("label") == pos).alias("positive"), "vec.idx", "vec.val")
    sums = known.mapInArrow(count, "cm00 long, cm04 long, cm40 long, cm44 long").groupBy().sum().first()
    return [c or 0 for c in sums]


def argmax_class(classes, round_digits: int = 9):
    """The class with the largest (rounded) score; ties go to the smaller label."""
    ordered = sorted(classes)
    best = F.lit(ordered[0])
    best_score = F.round(F.col(f"score_{ordered[0]}"), round_digits)
    for c in ordered[1:]:
        s = F.round(F.col(f"score_{c}"), round_digits)
        best = F.when(s > best_score, F.lit(c)).otherwise(best)
        best_score = F.greatest(best_score, s)
    return best.cast("int")
