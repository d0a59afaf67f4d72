"""Every version of the classifiers in one store, scored together.

After each batch the classifiers are committed as what that batch changed, so the weights of
consecutive versions are running sums. Some versions at a time are sent to the rows, which
are scored where they are. The SVM
shrinks all weights at every step; its changes are stored before shrinking, and each
version holds the factor.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.metrics import COUNT_COLUMNS, METRIC_COLUMNS, with_metrics
from murmuration.operators import linear as lin
from murmuration.operators.batch_pass import BatchState, learn_batches
from murmuration.plans.classify import commit_nb_batches
from murmuration.plans.common import CLASSES, HASH_WIDTH, TEST_BATCHES, TRAIN_BATCHES, batches, is_labelled, post_vectors
from murmuration.plans.linear import TRAIN_SHARDS
from murmuration.session import cut_lineage, ship_library
from murmuration.sources import fs, model_store
from murmuration.sources.tables import read_table, table_path

LINEAR = ("pa", "sgd")
#: Versions sent to the rows together (at most 8 MB each).
VERSIONS_AT_ONCE = 8


def _linear_store(spark: SparkSession, data_dir: str, root: str) -> tuple[str, dict[int, dict]]:
    """Folder of the linear classifiers' versions for this input, and each committed version's settings."""
    base = f"{root.rstrip('/')}/linear_batches-{fs.fingerprint(spark, table_path(data_dir, 'posts'))}"
    names = [n for n in fs.list_names(spark, f"{base}/_commits") if n[1:].isdigit()]
    return base, {int(n[1:]): json.loads(fs.read_text(spark, f"{base}/_commits/{n}")) for n in names}


def _changes(spark: SparkSession, base: str, versions: list[int]) -> DataFrame:
    """kind, version, idx and change of the committed versions of the linear classifiers."""
    return spark.read.schema("kind string, idx int, change double, version long").parquet(f"{base}/changes").where(F.col("version").isin(*versions))


def _last_models(spark: SparkSession, base: str, done: dict[int, dict]) -> list[lin.LinearModel]:
    """The linear classifiers as the last committed version left them, else blank ones."""
    models = [lin.LinearModel.blank(kind, HASH_WIDTH, shards=TRAIN_SHARDS) for kind in LINEAR]
    if done:
        sums = _changes(spark, base, list(done)).groupBy("kind", "idx").agg(F.sum("change").alias("w")).toPandas()
        for m in models:
            own, state = sums[sums["kind"] == m.kind], done[max(done)][m.kind]
            m.w[own["idx"].to_numpy()] = own["w"].to_numpy() * state["scale"]
            m.b, m.t = state["intercept"], state["t"]
    return models


def commit_linear_batches(spark: SparkSession, data_dir: str, root: str | None = None, upto: int | None = None) -> tuple[str, dict[int, dict]]:
    """Learn, in order, the batches that the store lacks (up to number ``upto``), committing one version after each.

    Goes on from the last committed version, whichever application made it. All
    missing batches take one distributed pass. Returns the store's folder and its versions.
    """
    root = root or model_store.default_root(spark)
    base, done = _linear_store(spark, data_dir, root)
    present = read_table(spark, data_dir, "posts").select("batch_no").distinct()
    pending = sorted(r[0] for r in present.collect() if r[0] > max(done, default=-1) and (upto is None or r[0] <= upto))
    if not pending:
        return base, done
    rows = cut_lineage(post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled() & batches(pending[0], pending[-1])))
    last = done[max(done)] if done else {k: BatchState(1.0 / TRAIN_SHARDS, 0.0, 1).params() for k in LINEAR}
    changes, states = learn_batches(_last_models(spark, base, done), rows, "post_id", TRAIN_SHARDS, scales=[last[k]["scale"] for k in LINEAR])
    kind = F.element_at(F.lit(list(LINEAR)), F.col("model") + 1).alias("kind")
    summed = changes.groupBy("version", kind, "idx").agg(F.sum("change").alias("change"))
    summed.repartition("version").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(f"{base}/changes")
    for b in pending:  # a batch may hold no labelled post
        last = {k: own[b].params() if b in own else last[k] for k, own in zip(LINEAR, states, strict=True)}
        fs.write_text(spark, f"{base}/_commits/v{b}", json.dumps(last))
        done[b] = last
    return base, done


def _class_totals(spark: SparkSession, base: str, versions: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """What Naive Bayes has learned up to each version: rows and summed weights per class."""
    rows = spark.read.parquet(f"{base}/class_rows").withColumnRenamed("class_rows", "n").withColumn("part", F.lit(0))
    sums = spark.read.parquet(f"{base}/weights").select(F.col("weight").alias("n"), "label", "version", F.lit(1).alias("part"))
    added = rows.unionByName(sums).where(F.col("version").isin(*versions)).groupBy("version", "part", "label").agg(F.sum("n").alias("n")).collect()
    total, out = np.zeros((2, len(CLASSES))), {}
    for v in versions:
        for r in added:
            if r.version == v:
                total[r.part, CLASSES.index(r.label)] += r.n
        out[v] = tuple(total.copy())
    return out


def _weights(spark: SparkSession, nb_base: str, linear_base: str, versions: list[int], wanted: list[int], alpha: float) -> Iterator[tuple[list[int], np.ndarray]]:
    """Some of the ``wanted`` versions at a time with their weights: buckets x versions x (log weight per class, PA, SGD)."""
    kinds = [*map(str, CLASSES), *LINEAR]
    # what happened between two wanted versions counts as one change
    reached = F.get(F.filter(F.lit(wanted).cast("array<long>"), lambda v: v >= F.col("version")), F.lit(0)).alias("version")
    learned = spark.read.parquet(f"{nb_base}/weights").where(F.col("version").isin(*versions)).select("version", F.col("label").cast("string").alias("kind"), "idx", F.col("weight").alias("change"))
    every = learned.unionByName(_changes(spark, linear_base, versions)).select(reached, "kind", "idx", "change")
    every = cut_lineage(every.where("version IS NOT NULL").groupBy("version", "kind", "idx").agg(F.sum("change").alias("change")))
    now = np.zeros((HASH_WIDTH, len(kinds)))
    for i in range(0, len(wanted), VERSIONS_AT_ONCE):
        some = wanted[i:i + VERSIONS_AT_ONCE]
        changes = every.where(F.col("version").isin(*some)).toPandas()
        weights = np.empty((HASH_WIDTH, len(some), len(kinds)))
        for j, v in enumerate(some):
            for k, kind in enumerate(kinds):
                own = changes[(changes["version"] == v) & (changes["kind"] == kind)]
                now[own["idx"], k] += own["change"]
            weights[:, j] = now
        weights[:, :, :len(CLASSES)] = np.log1p(weights[:, :, :len(CLASSES)] / alpha)
        yield some, weights


def _count_versions(spark: SparkSession, weights: np.ndarray, versions: list[int], base: np.ndarray, per_term: np.ndarray, states: np.ndarray):
    """Confusion counts of some versions on the rows of a task (newest, positive, idx, val), for ``mapInArrow``.

    ``base`` and ``per_term`` (versions x classes) are the part of a Naive Bayes score that all
    rows share and the part that grows with a row's values, ``states`` scale and intercept of PA and SGD.
    """
    used = np.flatnonzero(weights.any(axis=(1, 2)))
    place = np.zeros(len(weights), np.int32)  # place 0 holds the weights of all unused buckets
    place[used] = np.arange(1, len(used) + 1)
    table = np.vstack([np.zeros((1, weights[0].size)), weights[used].reshape(len(used), weights[0].size)])
    sent, order = spark.sparkContext.broadcast((place, table)), np.array(versions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (place, table), found = sent.value, {}
        for batch in batches:
            n, lengths = batch.num_rows, batch.column("idx").value_lengths().to_numpy()
            idx, value = batch.column("idx").flatten().to_numpy(), batch.column("val").flatten().to_numpy()
            filled, sums = np.flatnonzero(lengths), np.zeros((n, table.shape[1]))
            if len(filled):
                sums[filled] = np.add.reduceat(table[place[idx]] * value[:, None], (np.cumsum(lengths) - lengths)[filled])
            sums = sums.reshape(n, len(order), -1)
            size = np.bincount(np.repeat(np.arange(n), lengths), value, n)
            scores = np.round(base + size[:, None, None] * per_term + sums[:, :, :len(CLASSES)], 9)
            margins = sums[:, :, len(CLASSES):] * states[:, :, 0] + states[:, :, 1]
            positive = np.concatenate([scores[:, :, 1:] > scores[:, :, :1], margins > 0], axis=2)
            newest, truth = batch.column("newest").to_numpy(), batch.column("positive").to_numpy(zero_copy_only=False)
            for limit in np.unique(newest):
                counts = []
                for side in (False, True):
                    own = positive[(newest == limit) & (truth == side)]
                    counts += [len(own) - own.sum(axis=0), own.sum(axis=0)]
                found[limit] = found.get(limit, 0) + np.stack(counts, axis=-1)
        rows = [(limit, int(v), k, *map(int, c)) for limit, counts in found.items() for v, per in zip(order, counts) if v <= limit for k, c in enumerate(per)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 7)], ["newest", "version", "k", *COUNT_COLUMNS])

    return run


def count_all_versions(rows: DataFrame, nb_base: str, linear_base: str, states: dict[int, dict], alpha: float = 1.0,
                       wanted: list[int] | None = None, newest: str | None = None) -> DataFrame:
    """Confusion counts of all versions in ``states`` on ``rows`` (label, vec): classifier, version, newest, cm00, cm04, cm40, cm44.

    Versions that have not learned both labels are left out. ``wanted`` names the
    versions to score, if not all. The column ``newest`` of ``rows``, where given, holds
    the last version that scores the row; counts are kept apart by it. Rows are scored where
    they are, by some versions at a time, so only counts are shuffled.
    """
    spark, versions = rows.sparkSession, sorted(states)
    limit = F.col(newest) if newest else F.lit(max(versions, default=0))
    rows = cut_lineage(rows.select(limit.cast("long").alias("newest"), (F.col("label") == CLASSES[1]).alias("positive"), "vec.idx", "vec.val"))
    totals = _class_totals(spark, nb_base, versions)
    ready = [v for v in sorted(wanted or versions) if all(totals[v][0] > 0)]
    ship_library(spark)
    out = []
    for some, weights in _weights(spark, nb_base, linear_base, versions, ready, alpha):
        n, t = (np.array([totals[v][i] for v in some]) for i in (0, 1))
        shared = np.log(n / n.sum(axis=1, keepdims=True)), math.log(alpha) - np.log(t + alpha * HASH_WIDTH)
        linear = np.array([[(states[v][k]["scale"], states[v][k]["intercept"]) for k in LINEAR] for v in some])
        found = rows.mapInArrow(_count_versions(spark, weights, some, *shared, linear), "newest long, version long, k long, " + ", ".join(f"{c} long" for c in COUNT_COLUMNS))
        out += found.groupBy("k", "version", "newest").agg(*(F.sum(c) for c in COUNT_COLUMNS)).collect()
    names = ["NB", *(k.upper() for k in LINEAR)]
    return spark.createDataFrame([(names[k], *rest) for k, *rest in out], "classifier string, version long, newest long, " + ", ".join(f"{c} long" for c in COUNT_COLUMNS))


def evaluate_stored_models(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quality on batches 121-152 of every version of the three classifiers that learned batches 1-120.

    Versions that the store lacks are learned and committed first; those it has are only read.
    """
    nb_base, _ = commit_nb_batches(spark, data_dir, root)
    linear_base, states = commit_linear_batches(spark, data_dir, root, upto=TRAIN_BATCHES[1])
    test = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled() & batches(*TEST_BATCHES))
    counts = count_all_versions(test, nb_base, linear_base, {v: s for v, s in states.items() if v <= TRAIN_BATCHES[1]})
    return with_metrics(counts).select("classifier", "version", "n_rows", *COUNT_COLUMNS, *METRIC_COLUMNS)
