"""Naive Bayes jobs over the posts and documents tables.

Training rows are distinct posts labelled 0 or 4; vectors are hashed term
counts at width 2^18. Models are written to the versioned model store under
the session's checkpoint folder before they are used or returned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions.metrics import COUNT_COLUMNS, METRIC_COLUMNS, quality, with_metrics
from murmuration.functions.text import terms
from murmuration.operators import naive_bayes as nb
from murmuration.operators.features import feature_rows, vector_of_terms, with_vectors
from murmuration.plans.common import (CLASSES, HASH_WIDTH, TEST_BATCHES, TRAIN_BATCHES, batches, is_labelled,
                                      post_vectors)
from murmuration.plans.common import posts as read_posts
from murmuration.session import cut_lineage, work_path
from murmuration.sources import fs, model_store
from murmuration.sources.tables import read_table, table_path

MODEL_COLUMNS = ["label", "idx", "weight", "class_rows"]


def train_from_vectors(vec: DataFrame, key: str, n_features: int = HASH_WIDTH, classes=CLASSES) -> nb.NaiveBayesModel:
    rows = vec.select(key, "label")
    return nb.fit(feature_rows(vec, [key, "label"]), rows, n_features, classes)


def save_model(spark: SparkSession, model: nb.NaiveBayesModel, name: str, root: str | None = None, **meta) -> nb.NaiveBayesModel:
    """Commit the model as the next version of ``name`` and return it read back from the store."""
    root = root or model_store.default_root(spark)
    version = model_store.next_version(spark, root, name)
    model_store.save(
        spark, root, name, version, {"weights": model.weights, "class_rows": model.class_rows},
        {"kind": "nb", "hash_bits": int(math.log2(model.n_features)), "classes": list(model.classes),
         "alpha": model.alpha, **meta},
    )
    return load_model(spark, name, root, version)


def load_model(spark: SparkSession, name: str, root: str | None = None, version: int | None = None) -> nb.NaiveBayesModel:
    root = root or model_store.default_root(spark)
    parts, meta = model_store.load(spark, root, name, version)
    return nb.NaiveBayesModel(parts["weights"], parts["class_rows"], 2 ** meta["hash_bits"], tuple(meta["classes"]),
                              meta["alpha"], meta)


def trained_model(spark: SparkSession, data_dir: str, where=None, name: str = "nb", n_features: int = HASH_WIDTH) -> nb.NaiveBayesModel:
    cond = is_labelled() & (where if where is not None else F.lit(True))
    vec = post_vectors(spark, data_dir, ["batch_no", "label"], cond, n_features)
    return save_model(spark, train_from_vectors(vec, "post_id", n_features), name)


def train_stored(spark: SparkSession, data_dir: str, name: str, root: str | None = None) -> nb.NaiveBayesModel:
    """Go on training the latest version of a stored Naive Bayes model with its own hash width, classes and alpha.

    The sums of the labelled posts of batches 1-120 are added and committed as the next version.
    """
    model = load_model(spark, name, root)
    vec = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled() & batches(*TRAIN_BATCHES), model.n_features)
    return save_model(spark, model.merge(train_from_vectors(vec, "post_id", model.n_features, model.classes)), name, root)


def evaluate_stored(spark: SparkSession, data_dir: str, name: str, root: str | None = None, version: int | None = None) -> DataFrame:
    """Held-out quality (batches 121-152) of a committed Naive Bayes model, without training."""
    model = load_model(spark, name, root, version)
    test = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled() & batches(*TEST_BATCHES), model.n_features)
    scored = nb.score(model, feature_rows(test, ["post_id"]), test.select("post_id", "label"), ["post_id"])
    return quality(scored.withColumn("model", F.lit(name)), ["model"])


def nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes trained on labelled posts of batches 1-120, as stored."""
    return trained_model(spark, data_dir, batches(*TRAIN_BATCHES), "nb_train").table()


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and predictions for every post of batches 121-152 (any label)."""
    model = trained_model(spark, data_dir, batches(*TRAIN_BATCHES), "nb_train")
    vec = post_vectors(spark, data_dir, ["batch_no"], batches(*TEST_BATCHES))
    scored = nb.score(model, feature_rows(vec, ["post_id"]), vec.select("post_id", "batch_no"), ["post_id"])
    return scored.select("post_id", "batch_no", "score_0", "score_4", "prediction")


def score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label posts without a usable label with a model trained on every labelled post."""
    model = trained_model(spark, data_dir, None, "nb_all_labelled")
    vec = post_vectors(spark, data_dir, ["label"], F.col("label").isNull() | ~is_labelled())
    scored = nb.score(model, feature_rows(vec, ["post_id"]), vec.select("post_id", "label"), ["post_id"])
    out = scored.select("post_id", F.col("label").alias("raw_label"), "score_0", "score_4", "prediction",
                        F.lit(model.meta.get("version")).cast("bigint").alias("model_version"),
                        F.lit(model.meta.get("name")).alias("model_name"))
    path = work_path(spark, "tables", "unlabelled_predictions")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("post_id", "raw_label", "score_0", "score_4", "prediction")


def nb_merge_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge models trained on odd and on even batches 1-120 and commit the result."""
    vec = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled() & batches(*TRAIN_BATCHES))
    odd = train_from_vectors(vec.filter(F.col("batch_no") % 2 == 1), "post_id")
    even = train_from_vectors(vec.filter(F.col("batch_no") % 2 == 0), "post_id")
    odd = save_model(spark, odd, "nb_odd_batches")
    even = save_model(spark, even, "nb_even_batches")
    merged = save_model(spark, odd.merge(even), "nb_merged", sources=["nb_odd_batches", "nb_even_batches"])
    return merged.table()


def nb_hash_width_sweep(spark: SparkSession, data_dir: str, bits=(10, 12, 14, 16, 18, 20)) -> DataFrame:
    """Held-out quality of Naive Bayes at several hash widths; texts are read and cleaned once."""
    raw = read_posts(spark, data_dir, ["batch_no", "label", "text"], is_labelled() & batches(TRAIN_BATCHES[0], TEST_BATCHES[1]))
    raw = cut_lineage(raw.select("post_id", "batch_no", "label", terms(F.col("text")).alias("terms")))
    out = []
    for b in bits:
        d = 2**b
        of = lambda span: raw.filter(batches(*span)).select("post_id", "label", vector_of_terms(F.col("terms"), d).alias("vec"))
        out.append((b, *nb.confusion(train_from_vectors(of(TRAIN_BATCHES), "post_id", d), of(TEST_BATCHES))))
    res = with_metrics(spark.createDataFrame([r for r in out if sum(r[1:])], "features int, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)))
    return res.select(F.col("features").cast("int"), "n_rows", *COUNT_COLUMNS, "accuracy", "f1_0", "f1_4")


def prequential_scores(vec: DataFrame, n_features: int = HASH_WIDTH, alpha: float = 1.0, classes=CLASSES) -> DataFrame:
    """Test-then-train scores: every labelled post of batch b is scored by the model of batches < b.

    No model is rebuilt per batch. Per-batch sums are turned into running
    sums with windows: bucket sums by a window over each (bucket) ordered by
    batch, class counts and totals by a window over the (few) batch rows.
    A bucket's key holds at most two rows per batch, so no key grows with
    the data. Only batches whose model has seen both classes are scored.
    """
    feats = feature_rows(vec, ["post_id", "batch_no", "label"])
    c0, c1 = classes
    # per batch and bucket: class sums (deltas) and the query marker
    delta = feats.groupBy("batch_no", "idx").agg(
        *[F.sum(F.when(F.col("label") == c, F.col("value")).otherwise(0.0)).alias(f"d{c}") for c in classes]
    )
    w_idx = Window.partitionBy("idx").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    cum = delta.select("batch_no", "idx", *[F.coalesce(F.sum(f"d{c}").over(w_idx), F.lit(0.0)).alias(f"F{c}") for c in classes])
    # per batch: class row counts and total weights, accumulated over earlier batches
    per_batch = vec.groupBy("batch_no").agg(*[F.count_if(F.col("label") == c).alias(f"n{c}") for c in classes])
    tot = delta.groupBy("batch_no").agg(*[F.sum(f"d{c}").alias(f"t{c}") for c in classes])
    w_b = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    hist = per_batch.join(tot, "batch_no", "left").select(
        "batch_no",
        *[F.coalesce(F.sum(f"n{c}").over(w_b), F.lit(0)).alias(f"N{c}") for c in classes],
        *[F.coalesce(F.sum(f"t{c}").over(w_b), F.lit(0.0)).alias(f"T{c}") for c in classes],
    ).filter((F.col(f"N{c0}") > 0) & (F.col(f"N{c1}") > 0))
    la = math.log(alpha)
    sums = (
        feats.join(cum, ["batch_no", "idx"])
        .groupBy("post_id", "batch_no")
        .agg(F.sum("value").alias("sx"), *[F.sum(F.col("value") * (F.log(F.col(f"F{c}") + alpha) - la)).alias(f"s{c}") for c in classes])
    )
    rows = vec.select("post_id", "batch_no", "label").join(hist, "batch_no").join(sums, ["post_id", "batch_no"], "left")
    n_all = F.col(f"N{c0}") + F.col(f"N{c1}")
    for c in classes:
        rows = rows.withColumn(
            f"score_{c}",
            F.log(F.col(f"N{c}") / n_all)
            + F.coalesce(F.col("sx"), F.lit(0.0)) * (F.lit(la) - F.log(F.col(f"T{c}") + alpha * n_features))
            + F.coalesce(F.col(f"s{c}"), F.lit(0.0)),
        )
    return rows.withColumn("prediction", nb.argmax_class(classes)).select("post_id", "batch_no", "label", "score_0", "score_4", "prediction")


def nb_prequential_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: quality of the model trained on all earlier batches."""
    vec = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled())
    scored = prequential_scores(vec)
    return quality(scored, ["batch_no"]).select("batch_no", "n_rows", *COUNT_COLUMNS, *METRIC_COLUMNS)


def nb_top_buckets(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Per class, the buckets with the largest log-likelihood ratio, with the training terms behind them."""
    model = trained_model(spark, data_dir, batches(*TRAIN_BATCHES), "nb_train")
    stats = model.class_stats()
    la = {c: math.log(t + model.alpha * model.n_features) for c, (_, t) in stats.items()}
    c0, c1 = model.classes
    w = model.weights.groupBy("idx").agg(
        *[F.sum(F.when(F.col("label") == c, F.col("weight")).otherwise(0.0)).alias(f"w{c}") for c in model.classes]
    )
    l0 = F.log(F.col(f"w{c0}") + model.alpha) - la[c0]
    l1 = F.log(F.col(f"w{c1}") + model.alpha) - la[c1]
    ratios = w.select("idx", (l0 - l1).alias(f"r{c0}"), (l1 - l0).alias(f"r{c1}"))
    ranked = ratios.select("idx", F.stack(F.lit(2), F.lit(c0), F.col(f"r{c0}"), F.lit(c1), F.col(f"r{c1}")).alias("label", "log_ratio"))
    win = Window.partitionBy("label").orderBy(F.col("log_ratio").desc(), F.col("idx").asc())
    top_rows = ranked.withColumn("rank", F.row_number().over(win)).filter(F.col("rank") <= top)
    # terms of the training posts that land in the chosen buckets
    raw = read_posts(spark, data_dir, ["batch_no", "label", "text"], is_labelled() & batches(*TRAIN_BATCHES))
    term_rows = raw.select(F.explode(terms(F.col("text"))).alias("term")).distinct()
    term_rows = term_rows.withColumn("idx", vector_of_terms(F.array("term"), model.n_features)["idx"][0])
    chosen = top_rows.select("idx").distinct()
    behind = term_rows.join(F.broadcast(chosen), "idx").groupBy("idx").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    return top_rows.join(behind, "idx", "left").select(
        F.col("label").cast("int"), F.col("rank").cast("int"), F.col("idx").cast("int"), "log_ratio",
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"))


def documents_nb_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes on documents labelled by language (4 for 'en'), holding out doc_id % 5 = 0."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.when(F.col("lang") == "en", 4).otherwise(0).alias("label"), "text")
    vec = with_vectors(docs, "text").drop("text").withColumn("test", F.col("doc_id") % 5 == 0)
    model = save_model(spark, train_from_vectors(vec.filter(~F.col("test")), "doc_id"), "nb_documents")
    test = vec.filter(F.col("test"))
    scored = nb.score(model, feature_rows(test, ["doc_id"]), test.select("doc_id", "label"), ["doc_id"])
    return quality(scored.withColumn("g", F.lit(1)), ["g"]).select("n_rows", *COUNT_COLUMNS, "accuracy", "f1_0", "f1_4")


def commit_nb_batches(spark: SparkSession, data_dir: str, root: str | None = None, name: str = "nb_versions") -> tuple[str, list[int]]:
    """Learn every batch that the store lacks; returns the store's folder and its versions in order.

    Version b holds the sums over batches 1..b. Versions are stored as per-batch
    additive deltas, written in one job partitioned by version (dynamic
    overwrite, so a retried version is replaced, not duplicated) and then
    committed in batch order by marker files. Other input starts a store of its own.
    """
    root = root or model_store.default_root(spark)
    base = f"{root.rstrip('/')}/{name}-{fs.fingerprint(spark, table_path(data_dir, 'posts'))}"
    all_batches = [r[0] for r in read_table(spark, data_dir, "posts").select("batch_no").distinct().orderBy("batch_no").collect()]
    done = {int(n[1:]) for n in fs.list_names(spark, f"{base}/_commits") if n[1:].isdigit()}
    pending = [b for b in all_batches if b not in done]
    if pending:
        vec = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled() & F.col("batch_no").isin(*pending))
        feats = feature_rows(vec, ["post_id", "batch_no", "label"])
        w = feats.groupBy(F.col("batch_no").alias("version"), "label", "idx").agg(F.sum("value").alias("weight"))
        c = vec.groupBy(F.col("batch_no").alias("version"), "label").agg(F.count(F.lit(1)).alias("class_rows"))
        w.repartition("version").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(f"{base}/weights")
        c.repartition("version").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(f"{base}/class_rows")
        for b in pending:
            fs.write_text(spark, f"{base}/_commits/v{b}", "{}")
    return base, sorted(done | set(pending))


def nb_model_versions(spark: SparkSession, data_dir: str, root: str | None = None, name: str = "nb_versions") -> DataFrame:
    """Naive Bayes committed batch by batch; version b holds the sums over batches 1..b.

    A rerun on the same input skips committed batches and resumes after the last one.
    """
    base, committed = commit_nb_batches(spark, data_dir, root, name)
    versions = spark.createDataFrame([(int(b),) for b in committed], "version bigint")
    w = spark.read.parquet(f"{base}/weights").filter(F.col("version").isin(*committed))
    c = spark.read.parquet(f"{base}/class_rows").filter(F.col("version").isin(*committed))
    run = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = w.filter(F.col("weight") > 0).groupBy("label", "idx").agg(F.min("version").alias("version"))
    per = (versions
           .join(c.groupBy("version").agg(*[F.sum(F.when(F.col("label") == k, F.col("class_rows")).otherwise(0)).alias(f"r{k}") for k in CLASSES]), "version", "left")
           .join(w.groupBy("version").agg(*[F.sum(F.when(F.col("label") == k, F.col("weight")).otherwise(0.0)).alias(f"t{k}") for k in CLASSES]), "version", "left")
           .join(first.groupBy("version").agg(*[F.count_if(F.col("label") == k).alias(f"f{k}") for k in CLASSES]), "version", "left"))
    return per.select(
        "version",
        *[F.sum(F.coalesce(F.col(f"r{k}"), F.lit(0))).over(run).cast("bigint").alias(f"rows_{k}") for k in CLASSES],
        *[F.sum(F.coalesce(F.col(f"f{k}"), F.lit(0))).over(run).cast("bigint").alias(f"buckets_{k}") for k in CLASSES],
        *[F.sum(F.coalesce(F.col(f"t{k}"), F.lit(0.0))).over(run).alias(f"total_weight_{k}") for k in CLASSES])


def nb_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability of Naive Bayes posteriors on held-out batches.

    The model of batches 1-120 scores the labelled posts of batches 121-152;
    the posterior of the positive class, 1 / (1 + exp(score_0 - score_4)),
    is cut into ``bins`` equal-width bins. One row per non-empty bin: posts,
    mean predicted probability and observed share of positive posts. A
    well-calibrated model has the two close in every bin.
    """
    model = trained_model(spark, data_dir, batches(*TRAIN_BATCHES), "nb_train")
    vec = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled() & batches(*TEST_BATCHES))
    scored = nb.score(model, feature_rows(vec, ["post_id"]), vec.select("post_id", "label"), ["post_id"])
    p4 = 1.0 / (1.0 + F.exp(F.col("score_0") - F.col("score_4")))
    b = F.least(F.floor(p4 * bins), F.lit(bins - 1)).cast("int")
    return (scored.select(b.alias("bin"), p4.alias("p4"), (F.col("label") == 4).cast("double").alias("pos"))
            .groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("p4").alias("mean_predicted"),
                                F.avg("pos").alias("observed_positive"))
            .select("bin", (F.col("bin") / bins).alias("lower"), ((F.col("bin") + 1) / bins).alias("upper"),
                    "n", "mean_predicted", "observed_positive"))
