"""Training from the live feed in runs of limited time, and how good the stored models have become."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.metrics import COUNT_COLUMNS, quality
from murmuration.operators import linear as lin
from murmuration.operators import naive_bayes as nb
from murmuration.plans.common import TEST_BATCHES, batches, is_labelled, post_vectors
from murmuration.session import fresh_path
from murmuration.sources import model_store
from murmuration.streaming.common import LINE_SCHEMA, TimeLimit, file_stream, table_stream_path
from murmuration.streaming.learn import frozen_predictions, latest_models, train_stream

RESULT_SCHEMA = ("classifier string, n_learned bigint, n_rows bigint, cm00 bigint, cm04 bigint, cm40 bigint, cm44 bigint, "
                 "accuracy double")


def stream_models(spark: SparkSession, root: str) -> tuple[nb.NaiveBayesModel, list[lin.LinearModel]] | None:
    """The classifiers as the last training run committed them; None before any has learned both labels."""
    if not model_store.committed_versions(spark, root, "stream_nb"):
        return None
    parts, meta = model_store.load(spark, root, "stream_nb")
    learned = nb.NaiveBayesModel(parts["weights"], parts["class_rows"], 2 ** meta["hash_bits"], alpha=meta["alpha"])
    if not all(n for n, _ in learned.class_stats().values()):
        return None
    return learned, [m for m in latest_models(spark, root) if m.kind != "nb"]


def score_stream_models(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Labelled records that each stored classifier has learned, and its quality on the posts of batches 121-152."""
    models = stream_models(spark, root)
    if models is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    n_learned = sum(n for n, _ in models[0].class_stats().values())
    test = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled() & batches(*TEST_BATCHES), models[0].n_features)
    found = quality(frozen_predictions(test, *models, key=("post_id",)), ["classifier"])
    return found.select("classifier", F.lit(n_learned).cast("bigint").alias("n_learned"), "n_rows", *COUNT_COLUMNS, "accuracy")


def timed_training(spark: SparkSession, data_dir: str, limit: TimeLimit = TimeLimit(until_idle=True), out: str | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """Learn the whole feed in runs that end at a time limit, each going on with the models of the one before.

    ``limit`` must let a run end once no lines are left; that run is the last.
    """
    if not limit.until_idle:
        raise ValueError("runs that never find the feed empty would follow one another for ever")
    out, checkpoint = out or fresh_path(spark, "timed-training"), checkpoint or fresh_path(spark, "timed-training-ckpt")
    lines = file_stream(spark, table_stream_path(data_dir, "feed_lines"), LINE_SCHEMA)
    while not train_stream(lines, out, checkpoint, close=True, limit=limit):
        pass
    return score_stream_models(spark, data_dir, f"{out}/models")
