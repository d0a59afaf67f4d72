"""Readers for the input tables and the shared de-duplication of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POST_COLUMNS = ["post_id", "batch_no", "arrived_at", "posted_at", "author", "label", "text"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_posts(posts: DataFrame, copies: bool = False) -> DataFrame:
    """One row per post_id.

    Rows sharing a post_id are whole-row copies, so de-duplicating on the
    selected columns gives one row per post. Grouping on all of them keeps
    the aggregation hash-based (no sort) and partial on the map side, so only
    one row per post and partition crosses the shuffle. With ``copies`` the
    number of delivered rows is kept as a column.
    """
    if copies:
        return posts.groupBy(*posts.columns).agg(F.count(F.lit(1)).alias("copies"))
    return posts.distinct()


def read_posts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct posts, reading only the needed columns from the scan."""
    df = read_table(spark, data_dir, "posts")
    if columns:
        df = df.select("post_id", *[c for c in columns if c != "post_id"])
    return distinct_posts(df)


def labelled(df: DataFrame, classes=(0, 4)) -> DataFrame:
    """Rows whose label is one of the classes."""
    return df.filter(F.col("label").isin(*classes))
