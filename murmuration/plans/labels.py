"""Jobs on what the labels of posts say: doubtful labels and the sentiment of hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.text import WHITESPACE_SPLIT
from murmuration.operators.features import feature_rows
from murmuration.operators.naive_bayes import MAX_BROADCAST_ROWS, argmax_class
from murmuration.plans.classify import score_unlabelled
from murmuration.plans.common import CLASSES, HASH_WIDTH, is_labelled, post_vectors, posts

#: What a piece of text must begin with to name a hashtag.
HASHTAG = r"^#([\p{L}\p{N}_]+)"


def leave_one_out_scores(rows: DataFrame, n_features: int = HASH_WIDTH, alpha: float = 1.0, classes=CLASSES) -> DataFrame:
    """Naive Bayes scores of every labelled row (post_id, label, vec) by the model of all other rows.

    The sums over all rows are made once; a row's own part is subtracted from
    them while it is scored. Rows without which a class would be empty are left out.
    """
    features = feature_rows(rows, ["post_id", "label"])
    own = lambda c, value: F.when(F.col("label") == c, value).otherwise(0.0)
    sums = features.groupBy("idx").agg(*(F.sum(own(c, F.col("value"))).alias(f"f_{c}") for c in classes))
    totals = rows.agg(
        *(F.count_if(F.col("label") == c).alias(f"n_{c}") for c in classes),
        *(F.sum(own(c, F.aggregate("vec.val", F.lit(0.0), lambda t, x: t + x))).alias(f"t_{c}") for c in classes),
    ).first()
    if n_features <= MAX_BROADCAST_ROWS:
        sums = F.broadcast(sums)  # a row per bucket at most
    rest = {c: F.greatest(F.col(f"f_{c}") - own(c, F.col("value")), F.lit(0.0)) for c in classes}
    scored = features.join(sums, "idx").groupBy("post_id").agg(
        F.sum("value").alias("size"), *(F.sum(F.col("value") * F.log(rest[c] + alpha)).alias(f"s_{c}") for c in classes),
    )
    out = rows.join(scored, "post_id", "left").withColumn("size", F.coalesce("size", F.lit(0.0)))
    others = {c: F.lit(totals[f"n_{c}"]) - (F.col("label") == c).cast("long") for c in classes}
    for c in classes:
        weight = F.lit(totals[f"t_{c}"] or 0.0) - own(c, F.col("size")) + alpha * n_features
        prior = F.log(F.when(others[c] > 0, others[c]) / F.lit(sum(totals[f"n_{k}"] for k in classes) - 1))
        out = out.withColumn(f"score_{c}", prior + F.coalesce(f"s_{c}", F.lit(0.0)) - F.col("size") * F.log(weight))
    kept = out.where(" AND ".join(f"score_{c} IS NOT NULL" for c in classes))
    return kept.withColumn("prediction", argmax_class(classes)).drop("size", "vec", *(f"s_{c}" for c in classes))


def contradicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts that a model of all other posts would label otherwise: candidates for a wrong label."""
    rows = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled())
    return leave_one_out_scores(rows).where("prediction <> label").select("post_id", "batch_no", "label", "score_0", "score_4")


def hashtags(text) -> F.Column:
    """The distinct hashtags of a text column in lower case, without '#'; a word must begin with its tag."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), WHITESPACE_SPLIT), lambda w: w.rlike(HASHTAG))
    return F.array_distinct(F.transform(words, lambda w: F.lower(F.regexp_extract(w, HASHTAG, 1))))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How positive the posts about each hashtag are, with predictions where a post has no usable label."""
    tagged = posts(spark, data_dir, ["author", "label", "text"], F.col("text").contains("#"))
    predicted = score_unlabelled(spark, data_dir).select("post_id", "prediction")
    named = tagged.select("post_id", "author", "label", F.explode(hashtags(F.col("text"))).alias("hashtag")).join(predicted, "post_id", "left")
    positive = F.when(is_labelled(), F.col("label")).otherwise(F.col("prediction")) == CLASSES[1]
    counted = named.groupBy("hashtag").agg(F.count("*").alias("n_posts"), F.count_if(positive).alias("n_pos"), F.countDistinct("author").alias("n_authors"))
    return counted.select("hashtag", "n_posts", "n_pos", (F.col("n_pos") / F.col("n_posts")).alias("pos_share"), "n_authors")
