"""Linear classifiers trained by one pass over the rows: SGD on the hinge
loss with L2 regularisation (a linear SVM) and passive-aggressive PA-I.

Both rules are sequential. A pass is run as iterative parameter mixing:
rows are assigned to ``shards`` by a seeded hash, each shard makes one
ordered pass in its own task starting from the broadcast weights, and the
shards' results are averaged. With one shard this is the exact sequential
rule. A pass over many rows goes in rounds, each continuing from the average
of the one before, so a task sorts a bounded number of rows. The number of
shards is a parameter and is stored with the model.

Labels map to y = -1 (negative class) and +1 (positive class); a row is
predicted positive when ``w.x + b > 0``. Updates (``p`` taken before the step):

    SGD   eta = 1 / (alpha (t0 + t - 1));  w <- (1 - eta alpha) w
          if y p <= 1:  w <- w + eta y x,  b <- b + 0.01 eta y
    PA-I  rows without terms are skipped
          tau = min(C, max(0, 1 - y p) / |x|^2);  w <- w + tau y x,  b <- b + 0.01 tau y

The SGD shrink is kept as a running scale factor, so a step costs only the
row's non-zero terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.session import fresh_path, ship_library

INTERCEPT_DECAY = 0.01
SGD_T0 = 1000.0
MAX_BROADCAST_ROWS = 8 * 1024 * 1024
#: Rows that a shard sorts and learns in one round.
ROUND_ROWS = 500_000


@dataclass
class LinearModel:
    kind: str  # "sgd" or "pa"
    n_features: int
    w: np.ndarray
    b: float = 0.0
    t: int = 1
    alpha: float = 1e-4
    c: float = 1.0
    shards: int = 1
    classes: tuple = (0, 4)
    meta: dict = field(default_factory=dict)

    @classmethod
    def blank(cls, kind: str, n_features: int, **kw) -> "LinearModel":
        return cls(kind, n_features, np.zeros(n_features), **kw)

    def weights(self, spark: SparkSession) -> DataFrame:
        """Non-zero weights as ``(idx, weight)``."""
        nz = np.flatnonzero(self.w)
        pdf = pd.DataFrame({"idx": nz.astype(np.int32), "weight": self.w[nz]})
        return spark.createDataFrame(pdf, "idx int, weight double")

    def table(self, spark: SparkSession) -> DataFrame:
        """Weights plus one row with null idx holding the intercept."""
        b = spark.createDataFrame([(None, float(self.b))], "idx int, weight double")
        return self.weights(spark).unionByName(b)

    def params(self) -> dict:
        return {"kind": self.kind, "hash_bits": int(math.log2(self.n_features)), "intercept": self.b, "t": self.t,
                "alpha": self.alpha, "c": self.c, "shards": self.shards, "classes": list(self.classes)}


def _steps(kind, scale, u, b, t, alpha, c, ys, idx_l, val_l):
    """Learn rows in order, changing ``u`` in place; the weights are scale * u. Returns (scale, b, t)."""
    for y, idx, val in zip(ys, idx_l, val_l):
        own = u[idx]
        p = scale * float(own @ val) + b if len(idx) else b
        if kind == "sgd":
            eta = 1.0 / (alpha * (SGD_T0 + t - 1))
            scale *= 1.0 - eta * alpha
            if y * p <= 1.0:
                if len(idx):
                    u[idx] = own + (eta * y / scale) * val
                b += INTERCEPT_DECAY * eta * y
            t += 1
        else:
            sq = float(val @ val)
            if sq == 0.0:
                continue
            tau = min(c, max(0.0, 1.0 - y * p) / sq)
            if tau > 0.0:
                u[idx] = own + tau * y * val
                b += INTERCEPT_DECAY * tau * y
    return scale, b, t


def _one_pass(kind, w0, b0, t0, alpha, c, ys, idx_l, val_l):
    """Sequential pass of one model; returns (scale, u, b, t) with weights scale * u."""
    u = w0.copy()
    scale, b, t = _steps(kind, 1.0, u, float(b0), int(t0), alpha, c, ys, idx_l, val_l)
    return scale, u, b, t


def row_views(batch: pa.RecordBatch) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Buckets and values of each row of a batch (idx, val), as views of two arrays."""
    ends = np.cumsum(batch.column("idx").value_lengths().to_numpy(), dtype=np.int64).tolist()
    spans = list(zip([0, *ends], ends))
    idx, val = batch.column("idx").flatten().to_numpy().astype(np.int64), batch.column("val").flatten().to_numpy()
    return [idx[a:b] for a, b in spans], [val[a:b] for a, b in spans]


def one_task_per_shard(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` dealt to tasks by ``_shard`` itself; hashing so few numbers would put several shards into one task."""
    return rows.repartitionById(shards, F.col("_shard"))


def stored_by_round(rows: DataFrame, number: Column) -> DataFrame:
    """``rows`` stored apart by ``_round``, which is ``number``, so that a round reads its own rows only."""
    path = fresh_path(rows.sparkSession, "rounds")
    rows.withColumn("_round", number).write.partitionBy("_round").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _confusion(w, b, ys, idx_l, val_l):
    """[cm00, cm04, cm40, cm44] of predicting positive iff w.x + b > 0 (y > 0 is the positive class)."""
    if len(ys) == 0:
        return [0, 0, 0, 0]
    lens = np.fromiter((len(a) for a in idx_l), dtype=np.int64, count=len(idx_l))
    r = np.repeat(np.arange(len(idx_l)), lens)
    fi = np.concatenate(idx_l) if lens.sum() else np.zeros(0, np.int64)
    fv = np.concatenate(val_l) if lens.sum() else np.zeros(0)
    pred = (np.bincount(r, weights=w[fi] * fv, minlength=len(idx_l)) + b) > 0
    truth = ys > 0
    return [int(np.sum(~truth & ~pred)), int(np.sum(~truth & pred)), int(np.sum(truth & ~pred)), int(np.sum(truth & pred))]


def _nb_counts(ys, idx_l, val_l, d):
    """Per class (row 0 negative, row 1 positive): summed values per bucket and row counts."""
    f = np.zeros(2 * d)
    n = np.zeros(2)
    for y, idx, val in zip(ys, idx_l, val_l):
        c = 1 if y > 0 else 0
        n[c] += 1
        if len(idx):
            f[c * d + idx] += val
    return f, n


def _nb_confusion(f, n, alpha, ys, idx_l, val_l, d):
    """Confusion counts of multinomial Naive Bayes with counts ``f`` (2*D) and rows ``n`` (ties to negative)."""
    if len(ys) == 0:
        return [0, 0, 0, 0]
    tot = n.sum()
    prior = np.where(n > 0, np.log(np.maximum(n, 1e-300) / max(tot, 1e-300)), -np.inf)
    lw = np.log(f.reshape(2, d) + alpha) - np.log(f.reshape(2, d).sum(axis=1, keepdims=True) + alpha * d)
    pred = []
    for idx, val in zip(idx_l, val_l):
        s0 = prior[0] + float(lw[0, idx] @ val)
        s1 = prior[1] + float(lw[1, idx] @ val)
        pred.append(round(s1, 9) > round(s0, 9))
    pred = np.array(pred)
    truth = ys > 0
    return [int(np.sum(~truth & ~pred)), int(np.sum(~truth & pred)), int(np.sum(truth & ~pred)), int(np.sum(truth & pred))]


def _phased(kinds, w0s, b0s, t0s, alphas, cs):
    """Single-task sequential run over consecutive batches.

    For each batch in order (``_batch``): learn its phase-0 rows, score its
    phase-1 rows, then learn them. Kind "nb" holds Naive Bayes counts:
    weights are the 2 x D class sums (flattened) and ``b0`` the two class
    row counts. Emits, per batch and model, the weight changes of that batch
    and the confusion counts of its phase-1 rows.
    """

    def run(it):
        pdf = pd.concat(list(it), ignore_index=True)
        pdf = pdf.sort_values(["_batch", "_phase", "_ord"], kind="stable")
        state = []
        for mi, kind in enumerate(kinds):
            w = w0s[mi].value.copy()
            if kind == "nb":
                state.append([w, np.asarray(b0s[mi], dtype=np.float64).copy(), 0])
            else:
                state.append([w, float(b0s[mi]), int(t0s[mi])])
        frames = []
        for batch, bdf in pdf.groupby("_batch", sort=True):
            parts = []
            for ph in (0, 1):
                q = bdf[bdf["_phase"] == ph]
                parts.append((q["_y"].to_numpy(), [np.asarray(a, dtype=np.int64) for a in q["idx"]],
                              [np.asarray(a, dtype=np.float64) for a in q["val"]]))
            for mi, kind in enumerate(kinds):
                w_before, b, t = state[mi]
                if kind == "nb":
                    d = len(w_before) // 2
                    f0, n0 = _nb_counts(*parts[0], d)
                    f1, n1 = _nb_counts(*parts[1], d)
                    cm = _nb_confusion(w_before + f0, b + n0, alphas[mi], *parts[1], d)
                    delta = f0 + f1
                    state[mi] = [w_before + delta, b + n0 + n1, 0]
                    b_out, n_out = b + n0 + n1, 0
                else:
                    scale, u, b1, t1 = _one_pass(kind, w_before, b, t, alphas[mi], cs[mi], *parts[0])
                    w1 = scale * u
                    cm = _confusion(w1, b1, *parts[1])
                    scale, u, b2, t2 = _one_pass(kind, w1, b1, t1, alphas[mi], cs[mi], *parts[1])
                    w2 = scale * u
                    delta = w2 - w_before
                    state[mi] = [w2, b2, t2]
                    b_out, n_out = b2, t2
                changed = np.flatnonzero(delta)
                frames.append(pd.DataFrame({"model": mi, "batch": batch, "idx": changed.astype(np.int32),
                                            "delta": delta[changed], "b0": np.nan, "b1": np.nan, "t": 0,
                                            "cm00": 0, "cm04": 0, "cm40": 0, "cm44": 0}))
                bo = np.atleast_1d(np.asarray(b_out, dtype=np.float64))
                frames.append(pd.DataFrame({"model": [mi], "batch": [batch], "idx": [-1], "delta": [0.0],
                                            "b0": [bo[0]], "b1": [bo[1] if len(bo) > 1 else np.nan], "t": [n_out],
                                            "cm00": [cm[0]], "cm04": [cm[1]], "cm40": [cm[2]], "cm44": [cm[3]]}))
        yield pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(
            {c: [] for c in ("model", "batch", "idx", "delta", "b0", "b1", "t", "cm00", "cm04", "cm40", "cm44")})

    return run


SEQ_SCHEMA = ("model int, batch long, idx int, delta double, b0 double, b1 double, t long, "
              "cm00 long, cm04 long, cm40 long, cm44 long")


def learn_score_learn(models: list, rows: DataFrame, key: str, phase_col: str, seed: int = 42, batch_col: str | None = None):
    """Learn phase-0 rows, score phase-1 rows, then learn them, batch after batch, in one task (no shuffle).

    For rows of several consecutive batches (``batch_col``) that together
    fit one task. Returns the final models and a list, per batch in order,
    of ``(batch, [models after the batch], [confusion counts per model])``.
    """
    spark = rows.sparkSession
    neg, pos = models[0].classes
    prepared = rows.filter(F.col("label").isin(neg, pos)).select(
        (F.col(batch_col).cast("long") if batch_col else F.lit(0).cast("long")).alias("_batch"),
        F.col(phase_col).cast("int").alias("_phase"),
        F.xxhash64(F.lit(seed + 1), F.col(key)).alias("_ord"),
        F.when(F.col("label") == pos, 1.0).otherwise(-1.0).alias("_y"),
        F.col("vec.idx").alias("idx"), F.col("vec.val").alias("val")).coalesce(1)
    ship_library(spark)
    bcs = [spark.sparkContext.broadcast(m.w) for m in models]
    fn = _phased([m.kind for m in models], bcs, [m.b for m in models], [m.t for m in models],
                 [m.alpha for m in models], [m.c for m in models])
    pdf = prepared.mapInPandas(fn, SEQ_SCHEMA).toPandas()
    for bc in bcs:
        bc.unpersist()
    steps = []
    current = list(models)
    for batch in sorted(pdf["batch"].unique()):
        part_b = pdf[pdf["batch"] == batch]
        nxt, counts = [], []
        for mi, model in enumerate(current):
            part = part_b[part_b["model"] == mi]
            meta = part[part["idx"] == -1].iloc[0]
            d = part[part["idx"] >= 0]
            w = model.w.copy()
            if len(d):
                w += np.bincount(d["idx"].to_numpy(), weights=d["delta"].to_numpy(), minlength=len(w))
            if model.kind == "nb":
                m = LinearModel("nb", model.n_features, w, np.array([meta["b0"], meta["b1"]]), model.t, model.alpha,
                                model.c, 1, model.classes)
            else:
                m = LinearModel(model.kind, model.n_features, w, float(meta["b0"]), int(meta["t"]), model.alpha, model.c,
                                1, model.classes)
            nxt.append(m)
            counts.append([int(meta[c]) for c in ("cm00", "cm04", "cm40", "cm44")])
        current = nxt
        steps.append((int(batch), nxt, counts))
    return current, steps


def _step_all(kinds, w0s, b0s, t0s, alphas, cs, score_first: bool):
    """Passes of several models over the shards of a partition, for ``mapInArrow``.

    Rows come sorted by shard and order and are learnt as they stream in, so a
    shard never has to fit in memory. A shard's weights are ``scale * w0 +
    delta``; only buckets that a row changed are returned. With ``score_first``
    the rows are also scored by each model's starting weights.
    """

    def start():
        return [[1.0, w0s[mi].value.copy(), float(b0s[mi]), int(t0s[mi]), np.zeros(4, np.int64)] for mi in range(len(kinds))]

    def result(shard, n, models):
        frames = []
        for mi, (scale, u, b, _, cm) in enumerate(models):
            w0 = w0s[mi].value
            changed = np.flatnonzero(u != w0)
            frames.append(pd.DataFrame({"model": mi, "shard": shard, "idx": np.append(changed, -1).astype(np.int32),
                                        "delta": np.append(scale * (u[changed] - w0[changed]), 0.0), "b": b, "n": n,
                                        "scale": scale, "cm00": cm[0], "cm04": cm[1], "cm40": cm[2], "cm44": cm[3]}))
        return pa.RecordBatch.from_pandas(pd.concat(frames, ignore_index=True), PASS_ARROW, preserve_index=False)

    def run(batches):
        shard, n, models = None, 0, []
        for batch in batches:
            shards, ys, (idx, val) = batch.column("_shard").to_numpy(), batch.column("_y").to_numpy(), row_views(batch)
            cuts = (np.flatnonzero(np.diff(shards)) + 1).tolist()
            for first, end in zip([0, *cuts], [*cuts, len(shards)]):
                if first == end:
                    continue
                if shards[first] != shard:
                    if models:
                        yield result(shard, n, models)
                    shard, n, models = int(shards[first]), 0, start()
                n += end - first
                rows = ys[first:end], idx[first:end], val[first:end]
                for mi, m in enumerate(models):
                    if score_first:
                        m[4] += _confusion(w0s[mi].value, b0s[mi], *rows)
                    m[0], m[2], m[3] = _steps(kinds[mi], m[0], m[1], m[2], m[3], alphas[mi], cs[mi], *rows)
        if models:
            yield result(shard, n, models)

    return run


PASS_SCHEMA = ("model int, shard int, idx int, delta double, b double, n long, scale double, "
               "cm00 long, cm04 long, cm40 long, cm44 long")
_ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
PASS_ARROW = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, PASS_SCHEMA.split(","))])


def multi_pass(models: list[LinearModel], rows: DataFrame, key: str, shards: int | None = None, seed: int = 42,
               score_first: bool = False, order: str | None = None, round_rows: int = ROUND_ROWS):
    """One pass of each model over ``rows`` (key, label, vec).

    ``rows`` are read more than once, so they should be stored.

    Rows are visited in the order of a seeded hash of the key, or of the
    ``order`` column when given. ``shards`` (by default what the models were
    made with) sets how many passes run side by side, whatever the number of
    rows, and is stored with the result. Beyond ``round_rows`` rows for each shard the
    pass goes in rounds, in the same order, and the shards are averaged after each.

    Returns the updated models (``meta["shrink"]``: the factor by which the pass
    shrank all earlier weights) and, per model, the confusion counts
    ``[cm00, cm04, cm40, cm44]`` of scoring the rows before the pass (zeros
    unless ``score_first``).
    """
    spark = rows.sparkSession
    neg, pos = models[0].classes
    rows = rows.filter(F.col("label").isin(neg, pos))
    s = shards or max(m.shards for m in models)
    prepared = rows.select(
        F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(s)).cast("int").alias("_shard"),
        (F.col(order).cast("long") if order else F.xxhash64(F.lit(seed + 1), F.col(key))).alias("_ord"),
        F.when(F.col("label") == pos, 1.0).otherwise(-1.0).alias("_y"),
        F.col("vec.idx").alias("idx"), F.col("vec.val").alias("val"),
    )
    ship_library(spark)
    rounds = math.ceil(rows.count() / (s * round_rows))
    if rounds <= 1:
        return _one_round(models, prepared, s, score_first)
    counts = confusion(models, rows) if score_first else [[0, 0, 0, 0] for _ in models]
    cuts = prepared.approxQuantile("_ord", [i / rounds for i in range(1, rounds)], 0.1 / rounds)
    stored = stored_by_round(prepared, sum((F.col("_ord").cast("double") > c).cast("int") for c in cuts))
    shrink = [1.0] * len(models)
    for i in range(rounds):
        models, _ = _one_round(models, stored.where(F.col("_round") == i).drop("_round"), s, False)
        shrink = [x * m.meta.get("shrink", 1.0) for x, m in zip(shrink, models)]
    for m, x in zip(models, shrink):
        m.meta["shrink"] = x
    return models, counts


def _one_round(models: list[LinearModel], prepared: DataFrame, s: int, score_first: bool):
    """Pass of every shard from the same weights, then their average; see ``multi_pass``."""
    spark = prepared.sparkSession
    bcs = [spark.sparkContext.broadcast(m.w) for m in models]
    fn = _step_all([m.kind for m in models], bcs, [m.b for m in models], [m.t for m in models],
                   [m.alpha for m in models], [m.c for m in models], score_first)
    res = one_task_per_shard(prepared, s).sortWithinPartitions("_shard", "_ord").mapInArrow(fn, PASS_SCHEMA)
    # combine the shards in Spark, in one aggregation: per model one sum per changed bucket,
    # and (under idx -1) the shard totals
    comb = (res.groupBy("model", "idx")
            .agg(F.sum("delta").alias("delta"), F.count(F.lit(1)).alias("k"), F.sum("scale").alias("scale"),
                 F.sum("b").alias("b"), F.max("n").alias("n"), *[F.sum(c).alias(c) for c in ("cm00", "cm04", "cm40", "cm44")])
            .toPandas())
    deltas = comb[comb["idx"] >= 0]
    metas = comb[comb["idx"] == -1].set_index("model")
    for bc in bcs:
        bc.unpersist()
    if metas.empty:
        return list(models), [[0, 0, 0, 0] for _ in models]
    out, counts = [], []
    for mi, model in enumerate(models):
        meta = metas.loc[mi]
        k = int(meta["k"])
        w = model.w.copy()
        shrink = 1.0
        if model.kind == "sgd":
            # each shard's weights are scale_s * w0 + delta_s; average over the shards that saw rows
            shrink = float(meta["scale"]) / k
            w *= shrink
        d = deltas[deltas["model"] == mi]
        if len(d):
            w += np.bincount(d["idx"].to_numpy(), weights=d["delta"].to_numpy(), minlength=model.n_features) / k
        b = float(meta["b"]) / k
        t = model.t + (int(meta["n"]) if model.kind == "sgd" else 0)
        out.append(LinearModel(model.kind, model.n_features, w, b, t, model.alpha, model.c, s, model.classes, {"shrink": shrink}))
        counts.append([int(meta[c]) for c in ("cm00", "cm04", "cm40", "cm44")])
    return out, counts


def fit_pass(model: LinearModel, rows: DataFrame, key: str, shards: int | None = None, seed: int = 42,
             order: str | None = None) -> LinearModel:
    """One pass over ``rows`` (key, label, vec) from ``model``; returns the updated model."""
    return multi_pass([model], rows, key, shards, seed, order=order)[0][0]


def margins(model_weights: DataFrame, intercept: float, features: DataFrame, rows: DataFrame, key: list[str],
            n_features: int, pos: int = 4, neg: int = 0) -> DataFrame:
    """``margin = w.x + b`` and ``prediction`` for every row (rows without terms get b)."""
    w = F.broadcast(model_weights) if n_features <= MAX_BROADCAST_ROWS else model_weights
    dots = features.join(w, "idx").groupBy(*key).agg(F.sum(F.col("value") * F.col("weight")).alias("_dot"))
    out = rows.join(dots, key, "left").withColumn("margin", F.coalesce(F.col("_dot"), F.lit(0.0)) + F.lit(float(intercept)))
    return out.drop("_dot").withColumn("prediction", F.when(F.col("margin") > 0, F.lit(pos)).otherwise(F.lit(neg)).cast("int"))


def predict(model: LinearModel, features: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    spark = rows.sparkSession
    neg, pos = model.classes
    return margins(model.weights(spark), model.b, features, rows, key, model.n_features, pos, neg)


def confusion(models: list[LinearModel], rows: DataFrame) -> list[list[int]]:
    """Per model, ``[cm00, cm04, cm40, cm44]`` on ``rows`` (label, vec), all in one job without a shuffle of rows."""
    spark, (neg, pos) = rows.sparkSession, models[0].classes
    weights, intercepts = [spark.sparkContext.broadcast(m.w) for m in models], [m.b for m in models]

    def count(batches):
        for batch in batches:
            part = batch.column("_y").to_numpy(), *row_views(batch)
            counts = np.array([_confusion(w.value, b, *part) for w, b in zip(weights, intercepts)], np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, counts.T), pa.array(range(len(counts)), pa.int32())], ["cm00", "cm04", "cm40", "cm44", "model"])

    ship_library(spark)
    signed = rows.where(F.col("label").isin(neg, pos)).select(F.when(F.col("label") == pos, 1.0).otherwise(-1.0).alias("_y"), "vec.idx", "vec.val")
    sums = signed.mapInArrow(count, "cm00 long, cm04 long, cm40 long, cm44 long, model int").groupBy("model").sum("cm00", "cm04", "cm40", "cm44")
    found = {r[0]: list(r[1:]) for r in sums.collect()}
    return [found.get(i, [0, 0, 0, 0]) for i in range(len(models))]


def nb_sums(rows: DataFrame, key: str, n_features: int):
    """Class sums (2 x D, flattened: negative then positive) and class row counts of ``rows`` (Spark aggregations)."""
    from murmuration.operators.features import feature_rows

    f = np.zeros(2 * n_features)
    w = (feature_rows(rows, [key, "label"]).groupBy("label", "idx").agg(F.sum("value").alias("s")).toPandas())
    if len(w):
        f[np.where(w["label"].to_numpy() == 4, 1, 0) * n_features + w["idx"].to_numpy()] = w["s"].to_numpy()
    c = {int(r.label): int(r.n) for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    return f, np.array([float(c.get(0, 0)), float(c.get(4, 0))])


def nb_confusion_distributed(f: np.ndarray, n: np.ndarray, rows: DataFrame, key: str, n_features: int, alpha: float = 1.0):
    """Confusion counts of Naive Bayes with driver-held counts on ``rows``, scored by a broadcast join."""
    from murmuration.functions.metrics import confusion_counts
    from murmuration.operators import naive_bayes as nb
    from murmuration.operators.features import feature_rows

    spark = rows.sparkSession
    cl, ix = np.nonzero(f.reshape(2, n_features))
    weights = spark.createDataFrame(pd.DataFrame({"label": np.where(cl == 1, 4, 0).astype(np.int32), "idx": ix.astype(np.int32),
                                                  "weight": f.reshape(2, n_features)[cl, ix]}), "label int, idx int, weight double")
    class_rows = spark.createDataFrame([(0, int(n[0])), (4, int(n[1]))], "label int, class_rows bigint")
    model = nb.NaiveBayesModel(weights, class_rows, n_features, (0, 4), alpha)
    scored = nb.score(model, feature_rows(rows, [key]), rows.select(key, "label"), [key])
    r = confusion_counts(scored.withColumn("_g", F.lit(1)), ["_g"]).first()
    return [int(r.cm00), int(r.cm04), int(r.cm40), int(r.cm44)] if r else [0, 0, 0, 0]


def large_batch_step(models: list, rows: DataFrame, key: str, phase_col: str, seed: int):
    """Learn / score / learn one batch too large for one task: sharded passes and Spark aggregations."""
    train, test = rows.filter(~F.col(phase_col)), rows.filter(F.col(phase_col))
    linear = [m for m in models if m.kind != "nb"]
    lin_counts = []
    if linear:
        linear, _ = multi_pass(linear, train, key, seed=seed)
        linear, lin_counts = multi_pass(linear, test, key, seed=seed, score_first=True)
    out, counts, li = [], [], 0
    for m in models:
        if m.kind == "nb":
            f0, n0 = nb_sums(train, key, m.n_features)
            w1, b1 = m.w + f0, np.asarray(m.b, dtype=np.float64) + n0
            cm = nb_confusion_distributed(w1, b1, test, key, m.n_features, m.alpha)
            f1, n1 = nb_sums(test, key, m.n_features)
            out.append(LinearModel("nb", m.n_features, w1 + f1, b1 + n1, m.t, m.alpha, m.c, 1, m.classes))
            counts.append(cm)
        else:
            out.append(linear[li])
            counts.append(lin_counts[li])
            li += 1
    return out, counts


def plan_runs(sizes: dict, order: list, max_task_rows: int) -> list[list]:
    """Group consecutive batches into runs of at most ``max_task_rows`` rows; a larger batch is a run of its own."""
    runs, cur, cur_rows = [], [], 0
    for b in order:
        n = sizes.get(b, 0)
        if cur and (cur_rows + n > max_task_rows or n > max_task_rows):
            runs.append(cur)
            cur, cur_rows = [], 0
        cur.append(b)
        cur_rows += n
    if cur:
        runs.append(cur)
    return runs


def sequential_learn(models: list, split: DataFrame, key: str, phase_col: str = "is_test", batch_col: str = "batch_no",
                     seed: int = 42, max_task_rows: int = 100_000):
    """Learn / score / learn every batch in order; returns the final models and per-batch steps (see ``learn_in_order``)."""
    steps = list(learn_in_order(models, split, key, phase_col, batch_col, seed, max_task_rows))
    return steps[-1][1] if steps else models, steps


def learn_in_order(models: list, split: DataFrame, key: str, phase_col: str = "is_test", batch_col: str = "batch_no",
                   seed: int = 42, max_task_rows: int = 100_000) -> Iterator[tuple]:
    """Learn / score / learn every batch in order, giving ``(batch, models after it, counts)`` as soon as it is learned.

    ``split`` is read once per run, so it should be stored apart by ``batch_col``. Runs of consecutive batches that fit ``max_task_rows`` go through one
    task; a larger batch is handled by ``large_batch_step``. Both visit the rows
    in the same order and follow the same rule, so models of one shard come out
    alike whichever way a batch takes.
    """
    sizes2 = {(r[batch_col], r[phase_col]): r["n"] for r in
              split.groupBy(batch_col, phase_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    order = sorted({k[0] for k in sizes2})
    sizes = {b: sizes2.get((b, False), 0) + sizes2.get((b, True), 0) for b in order}
    for run in plan_runs(sizes, order, max_task_rows):
        rows = split.filter(F.col(batch_col).isin(*run))
        if len(run) == 1 and sizes[run[0]] > max_task_rows:
            b = run[0]
            models, counts = large_batch_step(models, rows, key, phase_col, seed)
            yield int(b), models, counts
        else:
            models, steps = learn_score_learn(models, rows, key, phase_col, seed, batch_col=batch_col)
            yield from steps
