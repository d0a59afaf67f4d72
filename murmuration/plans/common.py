"""Inputs shared by the jobs over the posts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators.features import DEFAULT_BITS, with_vectors
from murmuration.sources.tables import distinct_posts, read_table

HASH_WIDTH = 2**DEFAULT_BITS
CLASSES = (0, 4)
# Batches used for training and for held-out scoring in the table-based jobs.
TRAIN_BATCHES = (1, 120)
TEST_BATCHES = (121, 152)


def posts(spark: SparkSession, data_dir: str, columns: list[str], where: Column | None = None) -> DataFrame:
    """Distinct posts with the given columns.

    Redelivered rows are whole-row copies, so a filter may run before the
    de-duplication; it then reaches the Parquet scan.
    """
    df = read_table(spark, data_dir, "posts").select("post_id", *[c for c in columns if c != "post_id"])
    if where is not None:
        df = df.filter(where)
    return distinct_posts(df)


def batches(lo: int, hi: int) -> Column:
    return F.col("batch_no").between(lo, hi)


def is_labelled(classes=CLASSES) -> Column:
    return F.col("label").isin(*classes)


def post_vectors(spark: SparkSession, data_dir: str, columns: list[str], where: Column | None = None,
                 n_features: int = HASH_WIDTH) -> DataFrame:
    """Distinct posts with a sparse vector column ``vec`` (text is dropped)."""
    return with_vectors(posts(spark, data_dir, [*columns, "text"], where), "text", n_features).drop("text")

