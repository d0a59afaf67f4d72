"""Vocabulary jobs: cleaned texts, term counts, growth per batch, hashing
diagnostics and small-memory estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions.text import STOP_WORDS, char_length, terms, tokens
from murmuration.operators.features import vector_of_terms
from murmuration.plans.common import HASH_WIDTH, is_labelled
from murmuration.plans.common import posts as read_posts
from murmuration.sources.tables import read_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's cleaned text and token count."""
    p = read_posts(spark, data_dir, ["text"])
    t = tokens(F.col("text"))
    return p.select("post_id", F.array_join(t, " ").alias("cleaned"), F.size(t).cast("int").alias("n_tokens"))


def term_occurrences(spark: SparkSession, data_dir: str, columns=(), where=None) -> DataFrame:
    """One row per term occurrence ``(post_id, columns..., term)``."""
    p = read_posts(spark, data_dir, [*columns, "text"], where)
    return p.select("post_id", *columns, F.explode(terms(F.col("text"))).alias("term"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every term and the number of posts containing it."""
    occ = term_occurrences(spark, data_dir)
    per_post = occ.groupBy("term", "post_id").agg(F.count(F.lit(1)).alias("c"))
    return per_post.groupBy("term").agg(F.sum("c").alias("n_occurrences"), F.count(F.lit(1)).alias("n_posts"))


def top_terms_by_label(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most frequent terms of negative and of positive posts."""
    occ = term_occurrences(spark, data_dir, ["label"], is_labelled())
    counts = occ.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n_occurrences")).persist()
    # per label an ordered top-k: each task keeps its own best k and only those meet, so no
    # task ever holds a label's whole vocabulary
    parts = []
    for c in (0, 4):
        best = (counts.filter(F.col("label") == c).orderBy(F.col("n_occurrences").desc(), F.col("term").asc())
                .limit(top).collect())
        parts += [(c, i + 1, r.term, r.n_occurrences) for i, r in enumerate(best)]
    counts.unpersist()
    return spark.createDataFrame(parts, "label int, rank int, term string, n_occurrences bigint")


def distinct_terms_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terms per batch, how many are new, and the running vocabulary size."""
    occ = term_occurrences(spark, data_dir, ["batch_no"])
    first_seen = occ.groupBy("term").agg(F.min("batch_no").alias("first_batch"))
    per_batch = occ.select("batch_no", "term").distinct().groupBy("batch_no").agg(F.count(F.lit(1)).alias("n_terms"))
    new = first_seen.groupBy(F.col("first_batch").alias("batch_no")).agg(F.count(F.lit(1)).alias("new_terms"))
    all_batches = read_posts(spark, data_dir, ["batch_no"]).select("batch_no").distinct()
    w = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        all_batches.join(per_batch, "batch_no", "left").join(new, "batch_no", "left")
        .select("batch_no", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("new_terms", F.lit(0)).alias("new_terms"))
        .withColumn("cumulative_terms", F.sum("new_terms").over(w))
    )


def hashed_features(spark: SparkSession, data_dir: str, n_features: int = HASH_WIDTH) -> DataFrame:
    """Sparse L2-normalised hashed term counts, one row per post and non-zero bucket."""
    from murmuration.operators.features import hashed_features as features

    return features(read_posts(spark, data_dir, ["batch_no", "text"]), n_features)


def hash_collisions(spark: SparkSession, data_dir: str, n_features: int = HASH_WIDTH) -> DataFrame:
    """Buckets that receive two or more distinct terms of the corpus."""
    occ = term_occurrences(spark, data_dir)
    per_term = occ.groupBy("term").agg(F.count(F.lit(1)).alias("occ"))
    per_term = per_term.withColumn("idx", vector_of_terms(F.array("term"), n_features)["idx"][0])
    return (
        per_term.groupBy("idx")
        .agg(F.count(F.lit(1)).cast("int").alias("n_terms"), F.array_sort(F.collect_list("term")).alias("terms"),
             F.sum("occ").alias("n_occurrences"))
        .filter(F.col("n_terms") >= 2)
    )


def documents_clean(spark: SparkSession, data_dir: str, n_features: int = HASH_WIDTH) -> DataFrame:
    """Tokens, terms and distinct buckets of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    t = tokens(F.col("text"))
    df = docs.select("doc_id", t.alias("tok"))
    df = df.withColumn("vec", vector_of_terms(F.filter("tok", lambda w: F.length(w) >= 2), n_features))
    return df.select(
        "doc_id", F.size("tok").cast("bigint").alias("n_tokens"),
        F.size(F.filter("tok", lambda w: F.length(w) >= 2)).cast("bigint").alias("n_terms"),
        F.size("vec.idx").cast("bigint").alias("n_buckets"))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct terms per batch (0 for a batch without terms)."""
    occ = term_occurrences(spark, data_dir, ["batch_no"])
    found = occ.groupBy("batch_no").agg(F.hll_sketch_estimate(F.hll_sketch_agg("term", 14)).alias("n_terms_est"))
    every = read_table(spark, data_dir, "posts").select("batch_no").distinct()
    return every.join(found, "batch_no", "left").fillna(0, ["n_terms_est"])


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors per batch and, from the merged sketches, overall."""
    p = read_posts(spark, data_dir, ["batch_no", "author"])  # null authors add nothing to a sketch
    per_batch = p.groupBy("batch_no").agg(F.hll_sketch_agg("author", 14).alias("sk"))
    overall = per_batch.agg(F.hll_union_agg("sk").alias("sk")).select(F.lit(None).cast("bigint").alias("batch_no"), "sk")
    return per_batch.unionByName(overall).select("batch_no", F.hll_sketch_estimate("sk").alias("n_authors_est"))


def approx_top_terms(spark: SparkSession, data_dir: str, top: int = 50, tracked: int = 10000) -> DataFrame:
    """Frequent-items sketch of the fifty most common terms, in one pass."""
    occ = term_occurrences(spark, data_dir)
    top_k = occ.agg(F.expr(f"approx_top_k(term, {int(top)}, {int(tracked)})").alias("t"))
    return top_k.select(F.inline("t")).select(F.col("item").alias("term"), F.col("count").cast("bigint").alias("est_count"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """KLL estimates of median, 90th and 99th percentile text length per label group."""
    p = read_posts(spark, data_dir, ["label", "text"])
    grp = F.when(F.col("label") == 0, "0").when(F.col("label") == 4, "4").otherwise("other")
    df = p.select(grp.alias("label_group"), char_length(F.col("text")).alias("len"))
    q = df.groupBy("label_group").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("len", 800).alias("sk"))
    return q.select("label_group", "n", *[
        F.kll_sketch_get_quantile_bigint("sk", F.lit(x)).cast("bigint").alias(name)
        for x, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99"))])


# Reference SQL (DuckDB) of the exact vocabulary jobs, over views named after the tables.
STOP_LIST_SQL = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
# İ lower-cases to i + combining dot (U+0307), as in Python and Java, so words holding it are dropped
TOKENS_SQL = (
    "list_filter(regexp_split_to_array(lower(replace(translate(coalesce(text, ''), '!?''', ''), 'İ', 'i' || chr(775))), "
    "'[\\p{Z}\\t-\\r\\x{1c}-\\x{1f}\\x{85}]+'), "
    "lambda w: regexp_full_match(w, '[\\p{L}\\p{N}]+') AND NOT list_contains(" + STOP_LIST_SQL + ", w))"
)

CLEAN_TEXT_SQL = f"""
WITH p AS (SELECT DISTINCT ON (post_id) post_id, text FROM posts),
t AS (SELECT post_id, {TOKENS_SQL} AS tok FROM p)
SELECT post_id, array_to_string(tok, ' ') AS cleaned, CAST(len(tok) AS INTEGER) AS n_tokens FROM t
"""

_TERMS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (post_id) post_id, batch_no, label, text FROM posts),
o AS (SELECT post_id, batch_no, label, unnest(list_filter({TOKENS_SQL}, lambda w: length(w) >= 2)) AS term FROM p)
"""

TERM_COUNTS_SQL = _TERMS_SQL + """
SELECT term, count(*) AS n_occurrences, count(DISTINCT post_id) AS n_posts FROM o GROUP BY term
"""

TOP_TERMS_BY_LABEL_SQL = _TERMS_SQL + """
, c AS (SELECT label, term, count(*) AS n_occurrences FROM o WHERE label IN (0, 4) GROUP BY label, term),
r AS (SELECT label, term, n_occurrences,
             row_number() OVER (PARTITION BY label ORDER BY n_occurrences DESC, term COLLATE "C") AS rank FROM c)
SELECT CAST(label AS INTEGER) AS label, CAST(rank AS INTEGER) AS rank, term, n_occurrences FROM r WHERE rank <= 20
"""

DISTINCT_TERMS_PER_BATCH_SQL = _TERMS_SQL + """
, f AS (SELECT term, min(batch_no) AS first_batch FROM o GROUP BY term),
b AS (SELECT DISTINCT batch_no FROM p),
per AS (SELECT batch_no, count(DISTINCT term) AS n_terms FROM o GROUP BY batch_no),
new AS (SELECT first_batch AS batch_no, count(*) AS new_terms FROM f GROUP BY first_batch)
SELECT b.batch_no, coalesce(per.n_terms, 0) AS n_terms, coalesce(new.new_terms, 0) AS new_terms,
       sum(coalesce(new.new_terms, 0)) OVER (ORDER BY b.batch_no) AS cumulative_terms
FROM b LEFT JOIN per USING (batch_no) LEFT JOIN new USING (batch_no)
"""
