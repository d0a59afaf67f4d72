"""Data-quality jobs over the posts table: de-duplication, validation,
label balance, lateness and per-batch profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions.text import char_length, terms
from murmuration.operators.sampling import with_split
from murmuration.plans.common import CLASSES, is_labelled
from murmuration.plans.vocabulary import TOKENS_SQL
from murmuration.plans.common import posts as read_posts
from murmuration.session import work_path
from murmuration.sources.tables import POST_COLUMNS, distinct_posts, read_table

# The stream's first micro-batch window opens here; each window lasts 5 s.
STREAM_START = "2026-03-02 10:00:00"
WINDOW_SECONDS = 5


def dedupe_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per post_id with the number of delivered copies; written as a table."""
    df = distinct_posts(read_table(spark, data_dir, "posts"), copies=True).select(*POST_COLUMNS, "copies")
    out = out or work_path(spark, "tables", "posts_deduped")
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Posts unfit for training, with every reason that applies; written as a quarantine table."""
    p = distinct_posts(read_table(spark, data_dir, "posts").select("post_id", "label", "text"), copies=True)
    label = F.col("label")
    reasons = F.array_compact(F.array(
        F.when(F.size(terms(F.col("text"))) == 0, F.lit("empty_text")),
        F.when(label.isNull(), F.lit("null_label")),
        F.when(label.isNotNull() & ~label.isin(*CLASSES), F.lit("other_label")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
    ))
    df = p.select("post_id", F.array_sort(reasons).alias("reasons"), "copies").filter(F.size("reasons") > 0)
    out = out or work_path(spark, "tables", "posts_quarantine")
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per batch and raw label value (null its own group), with the share of the batch."""
    p = read_posts(spark, data_dir, ["batch_no", "label"])
    counts = p.groupBy("batch_no", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("batch_no"))).select(
        "batch_no", "label", "n", "share")


def batch_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes present among each batch's labelled posts; flags one-class batches."""
    p = read_posts(spark, data_dir, ["batch_no", "label"])
    lab = F.when(is_labelled(), F.col("label"))
    df = p.groupBy("batch_no").agg(F.array_sort(F.collect_set(lab)).alias("classes"), F.count(lab).alias("n_labelled"))
    return df.select("batch_no", F.col("classes").cast("array<int>"), (F.size("classes") == 1).alias("one_class"), "n_labelled")


def late_posts(spark: SparkSession, data_dir: str, late_after_s: int = 60) -> DataFrame:
    """Posts written more than a minute before arrival ('late') or after it ('ahead')."""
    p = read_posts(spark, data_dir, ["batch_no", "arrived_at", "posted_at"], F.col("posted_at").isNotNull())
    lag = (F.unix_micros("arrived_at") - F.unix_micros("posted_at")) / F.lit(1e6)
    kind = F.when(lag > late_after_s, "late").when(lag < 0, "ahead")
    start = F.unix_micros(F.to_timestamp(F.lit(STREAM_START)))
    window_start = F.timestamp_micros(start + (F.col("batch_no") - 1) * F.lit(WINDOW_SECONDS * 1_000_000))
    return p.select("post_id", "batch_no", window_start.alias("window_start"), lag.alias("lag_seconds"),
                    kind.alias("kind")).filter(F.col("kind").isNotNull())


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: posts, label mix, empty posts, authors, mean term count, longest text, rows delivered."""
    raw = read_table(spark, data_dir, "posts").select("post_id", "batch_no", "author", "label", "text")
    p = distinct_posts(raw, copies=True)
    n_terms = F.size(terms(F.col("text")))
    label = F.col("label")
    return p.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(label == 4).alias("n_pos"),
        F.count_if(label == 0).alias("n_neg"),
        F.count_if(label.isNull()).alias("n_null_label"),
        F.count_if(label.isNotNull() & ~label.isin(*CLASSES)).alias("n_other_label"),
        F.count_if(n_terms == 0).alias("n_empty"),
        F.count_distinct("author").alias("n_authors"),
        F.avg(n_terms).alias("mean_terms"),
        F.max(char_length(F.col("text"))).alias("max_chars"),
        F.sum("copies").alias("n_rows_delivered"),
    )


def holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled posts split per batch into training and exactly ceil(fraction * n) held-out rows."""
    p = read_posts(spark, data_dir, ["batch_no", "label"], is_labelled())
    return with_split(p, "batch_no", "post_id", fraction, seed).select("post_id", "batch_no", "label", "is_test")


# Reference SQL (DuckDB) of the exact jobs above, over views named after the tables.
DEDUPE_POSTS_SQL = """
SELECT DISTINCT ON (post_id) post_id, batch_no, arrived_at, posted_at, author, label, text,
       count(*) OVER (PARTITION BY post_id) AS copies
FROM posts
"""

LABEL_BALANCE_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, batch_no, label FROM posts),
c AS (SELECT batch_no, label, count(*) AS n FROM p GROUP BY batch_no, label)
SELECT batch_no, label, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY batch_no) AS share FROM c
"""

BATCH_CLASSES_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, batch_no, label FROM posts)
SELECT batch_no,
       coalesce(list_sort(list_distinct(list(label) FILTER (WHERE label IN (0, 4)))), []::INT[]) AS classes,
       len(coalesce(list_distinct(list(label) FILTER (WHERE label IN (0, 4))), []::INT[])) = 1 AS one_class,
       count(*) FILTER (WHERE label IN (0, 4)) AS n_labelled
FROM p GROUP BY batch_no
"""

LATE_POSTS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, batch_no, arrived_at, posted_at FROM posts WHERE posted_at IS NOT NULL),
l AS (SELECT post_id, batch_no,
             TIMESTAMP '2026-03-02 10:00:00' + (batch_no - 1) * INTERVAL 5 SECOND AS window_start,
             (epoch_us(arrived_at) - epoch_us(posted_at)) / 1e6 AS lag_seconds FROM p)
SELECT post_id, batch_no, window_start, lag_seconds, CASE WHEN lag_seconds > 60 THEN 'late' ELSE 'ahead' END AS kind
FROM l WHERE lag_seconds > 60 OR lag_seconds < 0
"""

_TERM_COUNT_SQL = f"len(list_filter({TOKENS_SQL}, lambda w: length(w) >= 2))"

VALIDATE_POSTS_SQL = f"""
WITH c AS (SELECT post_id, any_value(label) AS label, any_value(text) AS text, count(*) AS copies FROM posts GROUP BY post_id),
t AS (SELECT post_id, label, copies, {_TERM_COUNT_SQL} AS n_terms FROM c),
r AS (SELECT post_id, copies,
             list_sort(list_filter(['empty_text', 'null_label', 'other_label', 'repeated'], lambda x:
               (x = 'empty_text' AND n_terms = 0) OR (x = 'null_label' AND label IS NULL)
               OR (x = 'other_label' AND label IS NOT NULL AND label NOT IN (0, 4)) OR (x = 'repeated' AND copies > 1))) AS reasons
      FROM t)
SELECT post_id, reasons, copies FROM r WHERE len(reasons) > 0
"""

BATCH_PROFILE_SQL = f"""
WITH c AS (SELECT post_id, any_value(batch_no) AS batch_no, any_value(author) AS author, any_value(label) AS label,
                  any_value(text) AS text, count(*) AS copies FROM posts GROUP BY post_id),
t AS (SELECT *, {_TERM_COUNT_SQL} AS n_terms FROM c)
SELECT batch_no, count(*) AS n_posts, count(*) FILTER (WHERE label = 4) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
       count(*) FILTER (WHERE label IS NULL) AS n_null_label,
       count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (0, 4)) AS n_other_label,
       count(*) FILTER (WHERE n_terms = 0) AS n_empty, count(DISTINCT author) AS n_authors, avg(n_terms) AS mean_terms,
       max(coalesce(length(text), 0)) AS max_chars, sum(copies) AS n_rows_delivered
FROM t GROUP BY batch_no
"""


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: how concentrated the posts are on few authors.

    One row per batch: posts with a non-null author, distinct authors, the
    most active author (ties to the smaller handle) with its share, and the
    Herfindahl index (sum of squared author shares; 1 means one author
    wrote everything). A single author flooding the feed shows up here
    before it skews the models.
    """
    p = read_posts(spark, data_dir, ["batch_no", "author"], F.col("author").isNotNull())
    per = p.groupBy("batch_no", "author").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("batch_no").agg(
        F.sum("n").alias("n_posts"), F.count(F.lit(1)).alias("n_authors"),
        F.min_by("author", F.struct((-F.col("n")).alias("neg"), "author")).alias("top_author"),
        F.max("n").alias("top_n"), F.sum(F.col("n") * F.col("n")).alias("_sq"))
    return g.select("batch_no", "n_posts", "n_authors", "top_author", (F.col("top_n") / F.col("n_posts")).alias("top_share"),
                    (F.col("_sq") / (F.col("n_posts") * F.col("n_posts"))).alias("hhi"))


AUTHOR_CONCENTRATION_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, batch_no, author FROM posts WHERE author IS NOT NULL),
per AS (SELECT batch_no, author, count(*) AS n FROM p GROUP BY batch_no, author)
SELECT batch_no, sum(n) AS n_posts, count(*) AS n_authors, arg_min(author, (-n, author)) AS top_author,
       max(n) / sum(n) AS top_share, sum(n * n) / (sum(n) * sum(n)) AS hhi
FROM per GROUP BY batch_no
"""
