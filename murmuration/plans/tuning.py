"""Choice of each classifier's setting by cross-validation over the posts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import linear as lin
from murmuration.operators.features import feature_rows
from murmuration.operators.naive_bayes import argmax_class
from murmuration.plans import classify
from murmuration.plans.common import CLASSES, HASH_WIDTH, TRAIN_BATCHES, batches, is_labelled, post_vectors
from murmuration.plans.linear import TRAIN_SHARDS, evaluate_stored, save_linear
from murmuration.session import cut_lineage
from murmuration.sources import model_store

FOLDS = 5
#: The settings tried: smoothing of Naive Bayes, regularisation of the linear SVM and step cap of PA.
SETTINGS = {"NB": (0.01, 0.1, 1.0, 10.0), "SGD": (1e-5, 1e-4, 1e-3), "PA": (0.01, 0.1, 1.0)}
DEFAULTS = {"NB": 1.0, "SGD": 1e-4, "PA": 1.0}
#: Folds trained side by side; each keeps TRAIN_SHARDS cores busy.
FOLDS_AT_ONCE = 3
SCHEMA = "classifier string, setting double, n_rows bigint, n_right bigint, accuracy double, chosen boolean, test_accuracy double"


def _usable_folds(sizes: dict[tuple[int, int], int]) -> list[int]:
    """Folds that hold rows and whose other folds hold every label."""
    others = lambda fold, label: sum(n for (f, y), n in sizes.items() if f != fold and y == label)
    return [f for f in sorted({f for f, _ in sizes}) if all(others(f, c) for c in CLASSES)]


def naive_bayes_right(vec: DataFrame, sizes: dict, folds: list[int], alphas: tuple, n_features: int = HASH_WIDTH) -> dict[float, int]:
    """Rows of ``folds`` predicted right under each alpha by the sums of the other folds, all in one join.

    ``vec`` holds post_id, label, fold and vec; ``sizes`` the rows per fold and label.
    """
    feats = feature_rows(vec, ["post_id", "label", "fold"])
    without = lambda c: F.array(*(F.sum(F.when((F.col("fold") != f) & (F.col("label") == c), F.col("value")).otherwise(0.0)) for f in range(FOLDS)))
    weights = feats.groupBy("idx").agg(*(without(c).alias(f"f_{c}") for c in CLASSES))  # at most one row per bucket
    totals = {(r.fold, r.label): r.total for r in feats.groupBy("fold", "label").agg(F.sum("value").alias("total")).collect()}
    others = lambda table, fold, c: sum(x for (f, y), x in table.items() if f != fold and y == c)
    stats = [(f, *(float(others(t, f, c)) for t in (sizes, totals) for c in CLASSES)) for f in folds]
    stats = vec.sparkSession.createDataFrame(stats, "fold int, " + ", ".join(f"{x}_{c} double" for x in "nt" for c in CLASSES))
    part = lambda c, alpha: F.sum(F.col("value") * F.log(F.get(f"f_{c}", F.col("fold")) + alpha))
    sums = feats.join(F.broadcast(weights), "idx").groupBy("post_id").agg(
        F.sum("value").alias("size"), *(part(c, a).alias(f"s_{c}_{i}") for i, a in enumerate(alphas) for c in CLASSES))
    rows = vec.select("post_id", "label", "fold").join(F.broadcast(stats), "fold").join(sums, "post_id", "left")
    n, zero = sum(F.col(f"n_{c}") for c in CLASSES), F.lit(0.0)
    score = lambda c, i, a: (F.log(F.col(f"n_{c}") / n) + F.coalesce(f"s_{c}_{i}", zero)
                             - F.coalesce("size", zero) * F.log(F.col(f"t_{c}") + a * n_features)).alias(f"score_{c}")
    scored = rows.select("label", F.inline(F.array(*(F.struct(F.lit(a).alias("alpha"), *(score(c, i, a) for c in CLASSES)) for i, a in enumerate(alphas)))))
    right = scored.groupBy("alpha").agg(F.count_if(argmax_class(CLASSES) == F.col("label")).alias("n"))
    return {r.alpha: r.n for r in right.collect()}


def linear_right(vec: DataFrame, folds: list[int], settings: list[tuple[str, float]], seed: int = 42) -> dict[tuple[str, float], int]:
    """Rows of ``folds`` predicted right with each (classifier, setting), by models of the other folds; one pass trains all settings."""

    def counts(fold: int) -> list[list[int]]:
        models, _ = lin.multi_pass([blank_model(*s) for s in settings], vec.where(F.col("fold") != fold), "post_id", TRAIN_SHARDS, seed)
        return lin.confusion(models, vec.where(F.col("fold") == fold))

    with ThreadPoolExecutor(FOLDS_AT_ONCE) as pool:
        found = list(pool.map(counts, folds))
    return {s: sum(fold[i][0] + fold[i][3] for fold in found) for i, s in enumerate(settings)}


def blank_model(classifier: str, setting: float) -> lin.LinearModel:
    return lin.LinearModel.blank(classifier.lower(), HASH_WIDTH, **{"alpha" if classifier == "SGD" else "c": setting})


def choose(classifier: str, right: dict[float, int]) -> float:
    """The setting with most rows right; ties go to the default, then to the smaller one."""
    return min(right, key=lambda s: (-right[s], s != DEFAULTS[classifier], s))


def tune_classifiers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cross-validated accuracy of every setting on batches 1-120, and accuracy on later posts of the chosen ones.

    Folds are post_id modulo 5. Each chosen model is trained on all folds, stored as
    ``tuned_<classifier>`` with its setting and scored as stored. A fold is skipped if
    the others lack a label; without any usable fold there is no row and no model.
    """
    root = root or model_store.default_root(spark)
    vec = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled() & batches(*TRAIN_BATCHES))
    vec = cut_lineage(vec.withColumn("fold", F.pmod("post_id", F.lit(FOLDS)).cast("int")))
    sizes = {(r.fold, r.label): r["count"] for r in vec.groupBy("fold", "label").count().collect()}
    folds = _usable_folds(sizes)
    if not folds:
        return spark.createDataFrame([], SCHEMA)
    right = {"NB": naive_bayes_right(vec, sizes, folds, SETTINGS["NB"])}
    for (classifier, setting), n in linear_right(vec, folds, [(k, s) for k in ("SGD", "PA") for s in SETTINGS[k]]).items():
        right.setdefault(classifier, {})[setting] = n
    chosen = {k: choose(k, right[k]) for k in SETTINGS}

    bayes = classify.train_from_vectors(vec, "post_id")
    bayes.alpha = chosen["NB"]
    classify.save_model(spark, bayes, "tuned_nb", root)
    for m in lin.multi_pass([blank_model(k, chosen[k]) for k in ("SGD", "PA")], vec, "post_id", TRAIN_SHARDS)[0]:
        save_linear(spark, m, f"tuned_{m.kind}", root)
    tested = {k: (classify.evaluate_stored if k == "NB" else evaluate_stored)(spark, data_dir, f"tuned_{k.lower()}", root).first() for k in SETTINGS}

    n_rows = sum(n for (f, _), n in sizes.items() if f in folds)
    rows = [(k, s, n_rows, right[k][s], right[k][s] / n_rows, s == chosen[k], tested[k]["accuracy"] if s == chosen[k] and tested[k] else None)
            for k in SETTINGS for s in SETTINGS[k]]
    return spark.createDataFrame(rows, SCHEMA)
