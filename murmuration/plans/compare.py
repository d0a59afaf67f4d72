"""The three classifiers side by side on later posts: their vote, what they know by heart, and why Naive Bayes errs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.metrics import COUNT_COLUMNS, METRIC_COLUMNS, quality
from murmuration.functions.text import cleaned, terms
from murmuration.operators import linear as lin
from murmuration.operators import naive_bayes as nb
from murmuration.operators.features import feature_rows, vector_of_terms, with_vectors
from murmuration.plans.classify import trained_model
from murmuration.plans.common import TEST_BATCHES, TRAIN_BATCHES, batches, is_labelled, post_vectors, posts
from murmuration.plans.linear import train_side_by_side
from murmuration.session import cut_lineage, work_path

CLASSIFIERS = ("pa", "nb", "sgd")


def has_all_classes(model: nb.NaiveBayesModel) -> bool:
    """Whether the model has learned rows of every class."""
    return all(n > 0 for n, _ in model.class_stats().values())


def side_by_side(rows: DataFrame, nb_model: nb.NaiveBayesModel, linear_models: list[lin.LinearModel]) -> DataFrame:
    """Add each classifier's prediction to ``rows`` (post_id, vec, ...) as a column named after it.

    Margins are rounded before their sign is taken, so the order in which Spark adds
    them up cannot part posts with the same words.
    """
    features, out = feature_rows(rows, ["post_id"]), rows.drop("vec")
    out = nb.score(nb_model, features, out, ["post_id"]).withColumnRenamed("prediction", "nb").drop(*(f"score_{c}" for c in nb_model.classes))
    for m in linear_models:
        sign = F.when(F.round("margin", 12) > 0, m.classes[1]).otherwise(m.classes[0]).cast("int")
        out = lin.predict(m, features, out, ["post_id"]).withColumn(m.kind, sign).drop("margin", "prediction")
    return out


def _later_posts(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame | None:
    """``rows`` with the predictions of the classifiers trained on batches 1-120; None if those lack a label."""
    model = trained_model(spark, data_dir, batches(*TRAIN_BATCHES), "nb_train")
    if not has_all_classes(model):
        return None
    return side_by_side(rows, model, train_side_by_side(spark, data_dir, ("pa", "sgd")))


def _one_row_each(predicted: DataFrame, names, *keep: str) -> DataFrame:
    """One row per post and classifier of ``names``: keep..., classifier, prediction."""
    each = F.array(*(F.struct(F.lit(n.upper()).alias("classifier"), F.col(n).alias("prediction")) for n in names))
    return predicted.select(*keep, F.inline(each))


def majority_vote(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """What at least two of the three classifiers say about every post of batches 121-152, and whether all agree.

    The quality of the vote and of each classifier per batch is written to ``log``.
    """
    rows = post_vectors(spark, data_dir, ["batch_no", "label"], batches(*TEST_BATCHES))
    predicted = _later_posts(spark, data_dir, rows)
    if predicted is None:
        return spark.createDataFrame([], "post_id bigint, batch_no bigint, pa int, nb int, sgd int, vote int, unanimous boolean")
    pa, other, sgd = (F.col(c) for c in CLASSIFIERS)
    voted = cut_lineage(predicted.withColumn("vote", F.when((pa == other) | (pa == sgd), pa).otherwise(other)))
    measured = quality(_one_row_each(voted, [*CLASSIFIERS, "vote"], "batch_no", "label"), ["batch_no", "classifier"])
    measured.select("batch_no", "classifier", *METRIC_COLUMNS, "n_rows").write.mode("overwrite").parquet(log or work_path(spark, "tables", "vote_log"))
    return voted.select("post_id", "batch_no", *CLASSIFIERS, "vote", ((pa == other) & (pa == sgd)).alias("unanimous"))


def seen_text_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality on later posts whose cleaned text was in training, and on those with a new text."""
    digest = F.sha2(cleaned(F.col("text")), 256).alias("digest")
    known = posts(spark, data_dir, ["batch_no", "label", "text"], is_labelled() & batches(*TRAIN_BATCHES)).select(digest, F.lit(True).alias("known")).distinct()
    test = posts(spark, data_dir, ["batch_no", "label", "text"], is_labelled() & batches(*TEST_BATCHES))
    rows = with_vectors(test, "text").select("post_id", "label", "vec", digest).join(known, "digest", "left")
    predicted = _later_posts(spark, data_dir, rows.select("post_id", "label", "vec", F.coalesce("known", F.lit(False)).alias("seen")))
    if predicted is None:
        return spark.createDataFrame([], "classifier string, seen boolean, n_rows bigint, cm00 bigint, cm04 bigint, cm40 bigint, cm44 bigint, accuracy double")
    measured = quality(_one_row_each(predicted, CLASSIFIERS, "seen", "label"), ["classifier", "seen"])
    return measured.select("classifier", "seen", "n_rows", *COUNT_COLUMNS, "accuracy")


def explain_scores(model: nb.NaiveBayesModel, rows: DataFrame) -> DataFrame:
    """How far each bucket of ``rows`` (post_id, label, prediction, vec) pulled from the label to the prediction.

    Returns post_id, idx and pull; the row without idx is the part of the class
    sizes. A post's pulls add up to the difference of its two scores.
    """
    stats, alpha = model.class_stats(), model.alpha
    total = sum(n for n, _ in stats.values())
    own = {c: F.sum(F.when(F.col("label") == c, F.col("weight")).otherwise(0.0)).alias(f"w_{c}") for c in model.classes}
    weights = model.weights.groupBy("idx").agg(*own.values())
    if model.n_features <= nb.MAX_BROADCAST_ROWS:
        weights = F.broadcast(weights)  # a row per bucket at most
    of = lambda column, value: F.coalesce(*(F.when(F.col(column) == c, value(c)) for c in model.classes))
    log_share = lambda c: F.log(F.coalesce(f"w_{c}", F.lit(0.0)) + alpha) - math.log(stats[c][1] + alpha * model.n_features)
    prior = lambda c: F.lit(math.log(stats[c][0] / total))
    by_bucket = feature_rows(rows, ["post_id", "label", "prediction"]).join(weights, "idx", "left").select(
        "post_id", "idx", (F.col("value") * (of("prediction", log_share) - of("label", log_share))).alias("pull"))
    return by_bucket.unionByName(rows.select("post_id", F.lit(None).cast("int").alias("idx"), (of("prediction", prior) - of("label", prior)).alias("pull")))


def explain_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every later post that Naive Bayes gets wrong, each bucket's pull towards the wrong class and the words in it."""
    model = trained_model(spark, data_dir, batches(*TRAIN_BATCHES), "nb_train")
    if not has_all_classes(model):
        return spark.createDataFrame([], "post_id bigint, batch_no bigint, label int, prediction int, idx int, terms array<string>, pull double")
    test = with_vectors(posts(spark, data_dir, ["batch_no", "label", "text"], is_labelled() & batches(*TEST_BATCHES)), "text")
    scored = nb.score(model, feature_rows(test, ["post_id"]), test, ["post_id"])
    wrong = cut_lineage(scored.where("prediction <> label").select("post_id", "batch_no", "label", "prediction", "vec", F.array_distinct(terms(F.col("text"))).alias("terms")))
    words = wrong.select("post_id", F.explode("terms").alias("term"))
    words = words.withColumn("idx", vector_of_terms(F.array("term"), model.n_features)["idx"][0])
    words = words.groupBy("post_id", "idx").agg(F.array_sort(F.collect_list("term")).alias("terms"))
    pulls = explain_scores(model, wrong).join(words, ["post_id", "idx"], "left")
    return pulls.join(wrong.select("post_id", "batch_no", "label", "prediction"), "post_id").select(
        "post_id", "batch_no", "label", "prediction", "idx", "terms", "pull")
