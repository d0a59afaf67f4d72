"""Mini-batch k-means, one Spark job per batch.

The centres (k x D doubles, bounded by the hash width, not by the data) are
broadcast to the tasks. Each task assigns its rows to the nearest centre
(squared distance rounded to 1e-12, ties to the smaller id) and adds them to
a dense per-task accumulator; only the non-zero sums leave the task, and
``groupBy(cluster, idx)`` combines them. The driver then applies

    c <- (n c + sum x) / (n + m),  n <- n + m       (centres with m = 0 stay)

which is the streaming update of mini-batch k-means with one step per
batch. Committing a version per batch is handed to a background writer so
the next batch does not wait for the write.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.session import ship_library
from murmuration.sources import model_store

ROUND_DIGITS = 12
MAX_MODEL_VALUES = 64 * 1024 * 1024


def assign_arrays(centres: np.ndarray, cnorm: np.ndarray, idx_lists, val_lists):
    """Nearest centre and squared distance for a batch of sparse rows (NumPy, vectorised)."""
    n = len(idx_lists)
    lens = np.fromiter((len(a) for a in idx_lists), dtype=np.int64, count=n)
    idx = np.concatenate(list(idx_lists)).astype(np.int64) if lens.sum() else np.zeros(0, np.int64)
    val = np.concatenate(list(val_lists)).astype(np.float64) if lens.sum() else np.zeros(0)
    r = np.repeat(np.arange(n), lens)
    xn = np.bincount(r, weights=val * val, minlength=n)
    d2 = np.stack([xn - 2 * np.bincount(r, weights=val * centres[c, idx], minlength=n) + cnorm[c]
                   for c in range(centres.shape[0])])
    cl = np.argmin(np.round(d2, ROUND_DIGITS), axis=0)
    return cl, d2[cl, np.arange(n)], r, idx, val


def _batch_sums(bc, k: int, d: int):
    def run(it):
        c = bc.value
        cnorm = (c * c).sum(axis=1)
        acc = np.zeros(k * d)
        m = np.zeros(k, dtype=np.int64)
        for pdf in it:
            if len(pdf) == 0:
                continue
            cl, _, r, idx, val = assign_arrays(c, cnorm, pdf["idx"].tolist(), pdf["val"].tolist())
            m += np.bincount(cl, minlength=k)
            if len(idx):
                acc += np.bincount(cl[r] * d + idx, weights=val, minlength=k * d)
        nz = np.flatnonzero(acc)
        yield pd.DataFrame({"cluster": np.concatenate([nz // d, np.arange(k)]).astype(np.int32),
                            "idx": np.concatenate([nz % d, np.full(k, -1)]).astype(np.int32),
                            "s": np.concatenate([acc[nz], m.astype(np.float64)])})

    return run


def _run_sums(bc, k: int, d: int):
    """Single task: go through consecutive batches in order, updating local centres; emit each batch's sums."""

    def run(it):
        pdf = pd.concat(list(it), ignore_index=True)
        c, n = bc.value
        c, n = c.copy(), n.copy()
        frames = []
        for b, part in pdf.groupby("batch_no", sort=True):
            cnorm = (c * c).sum(axis=1)
            cl, _, r, idx, val = assign_arrays(c, cnorm, part["idx"].tolist(), part["val"].tolist())
            m = np.bincount(cl, minlength=k)
            sums = np.bincount(cl[r] * d + idx, weights=val, minlength=k * d).reshape(k, d) if len(idx) else np.zeros((k, d))
            c, n = update_centres(c, n, sums, m)
            cc, ii = np.nonzero(sums)
            frames.append(pd.DataFrame({"batch_no": b, "cluster": np.concatenate([cc, np.arange(k)]).astype(np.int32),
                                        "idx": np.concatenate([ii, np.full(k, -1)]).astype(np.int32),
                                        "s": np.concatenate([sums[cc, ii], m.astype(np.float64)])}))
        yield pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(
            {"batch_no": pd.Series([], dtype="int64"), "cluster": pd.Series([], dtype="int32"),
             "idx": pd.Series([], dtype="int32"), "s": pd.Series([], dtype="float64")})

    return run


def update_centres(c: np.ndarray, n: np.ndarray, sums: np.ndarray, m: np.ndarray):
    """c <- (n c + sum) / (n + m) for centres with m > 0; counts add up."""
    c = c.copy()
    for j in range(len(m)):
        if m[j] > 0:
            c[j] = (n[j] * c[j] + sums[j]) / (n[j] + m[j])
    return c, n + m


class MiniBatchKMeans:
    """Centres and counts held as NumPy arrays (k x D); data stays in Spark."""

    def __init__(self, centres: np.ndarray, counts: np.ndarray | None = None):
        if centres.size > MAX_MODEL_VALUES:
            raise ValueError("k x hash width too large to broadcast")
        self.centres = np.array(centres, dtype=np.float64)
        self.counts = np.zeros(len(centres), dtype=np.int64) if counts is None else np.array(counts, dtype=np.int64)

    @property
    def k(self) -> int:
        return self.centres.shape[0]

    def batch_sums(self, vec: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Per-cluster summed vectors and row counts of one batch (``vec`` holds ``vec.idx``/``vec.val``)."""
        spark = vec.sparkSession
        k, d = self.centres.shape
        ship_library(spark)
        bc = spark.sparkContext.broadcast(self.centres)
        rows = vec.selectExpr("vec.idx as idx", "vec.val as val")
        res = rows.mapInPandas(_batch_sums(bc, k, d), "cluster int, idx int, s double")
        if rows.rdd.getNumPartitions() > 1:
            # each task returns up to k x D sums: add them up in Spark so the driver gets one set
            res = res.groupBy("cluster", "idx").agg(F.sum("s").alias("s"))
        res = res.toPandas()
        bc.unpersist()
        cl, ix, s = res["cluster"].to_numpy(), res["idx"].to_numpy(), res["s"].to_numpy()
        cm = ix < 0
        m = np.bincount(cl[cm], weights=s[cm], minlength=k).astype(np.int64)
        sums = np.bincount(cl[~cm] * d + ix[~cm], weights=s[~cm], minlength=k * d).reshape(k, d)
        return sums, m

    def partial_fit(self, vec: DataFrame) -> dict:
        """Update with one batch; returns rows assigned, counts, shift and norm per centre."""
        sums, m = self.batch_sums(vec)
        return self._apply(sums, m)

    def _apply(self, sums: np.ndarray, m: np.ndarray) -> dict:
        old = self.centres
        self.centres, self.counts = update_centres(old, self.counts, sums, m)
        return {"m": m.tolist(), "n": self.counts.tolist(),
                "shift": [float(np.linalg.norm(self.centres[c] - old[c])) for c in range(self.k)],
                "norm": [float(np.linalg.norm(self.centres[c])) for c in range(self.k)]}

    def fit_run(self, vec: DataFrame) -> list[tuple[int, dict, pd.DataFrame]]:
        """Update with several consecutive batches (``batch_no``) in one task.

        Returns per batch its stats and the centres right after it.

        The task walks the batches in order with its own copy of the
        centres and returns each batch's sums and counts; the same update is
        then applied here, batch by batch.
        """
        spark = vec.sparkSession
        k, d = self.centres.shape
        ship_library(spark)
        bc = spark.sparkContext.broadcast((self.centres, self.counts))
        rows = vec.selectExpr("batch_no", "vec.idx as idx", "vec.val as val").coalesce(1)
        res = rows.mapInPandas(_run_sums(bc, k, d), "batch_no long, cluster int, idx int, s double").toPandas()
        bc.unpersist()
        out = []
        for b, part in res.groupby("batch_no", sort=True):
            cl, ix, s = part["cluster"].to_numpy(), part["idx"].to_numpy(), part["s"].to_numpy()
            cm = ix < 0
            m = np.bincount(cl[cm], weights=s[cm], minlength=k).astype(np.int64)
            sums = np.zeros((k, d))
            sums[cl[~cm], ix[~cm]] = s[~cm]
            st = self._apply(sums, m)
            out.append((int(b), st, self.centre_frame()))
        return out

    def centre_frame(self) -> pd.DataFrame:
        cl, idx = np.nonzero(self.centres)
        return pd.DataFrame({"cluster": cl.astype(np.int32), "idx": idx.astype(np.int32), "value": self.centres[cl, idx]})

    def centre_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.centre_frame(), "cluster int, idx int, value double")

    @classmethod
    def from_table(cls, centres: DataFrame, k: int, d: int, counts=None) -> "MiniBatchKMeans":
        pdf = centres.toPandas()
        c = np.zeros((k, d))
        c[pdf["cluster"].to_numpy(), pdf["idx"].to_numpy()] = pdf["value"].to_numpy()
        return cls(c, counts)


class VersionWriter:
    """Commits model versions in order on a background thread, so a stop leaves no gap; ``close`` waits for them."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root, name
        self.pool = ThreadPoolExecutor(max_workers=1)
        self.pending = []

    def submit(self, version: int, parts: dict, meta: dict) -> None:
        self.pending.append(self.pool.submit(model_store.save_frames, self.spark, self.root, self.name, version, parts, meta))

    def close(self) -> None:
        for f in self.pending:
            f.result()
        self.pool.shutdown()


def run_batches(model: MiniBatchKMeans, spark: SparkSession, vec: DataFrame, batch_list: list, root: str, name: str,
                start_version: int = 0, hash_bits: int | None = None, sizes: dict | None = None,
                max_task_rows: int = 100_000) -> list[dict]:
    """Update ``model`` batch by batch (version i after the i-th batch), committing every version.

    Consecutive batches whose rows fit ``max_task_rows`` together are done
    in one single-task job; a larger batch is done alone by a distributed job.
    """
    writer = VersionWriter(spark, root, name)
    history = []
    todo = [(i, b) for i, b in enumerate(batch_list, start=1) if i > start_version]
    sizes = sizes or {}
    runs, cur, cur_rows = [], [], 0
    for i, b in todo:
        n = sizes.get(b, 0)
        if cur and (cur_rows + n > max_task_rows or n > max_task_rows):
            runs.append(cur)
            cur, cur_rows = [], 0
        cur.append((i, b))
        cur_rows += n
    if cur:
        runs.append(cur)
    try:
        for run in runs:
            batches = [b for _, b in run]
            if len(run) == 1 and sizes.get(batches[0], 0) > max_task_rows:
                st = model.partial_fit(vec.filter(vec.batch_no == batches[0]))
                steps = [(batches[0], st, model.centre_frame())]
            else:
                steps = model.fit_run(vec.filter(vec.batch_no.isin(*batches)))
            index = dict((b, i) for i, b in run)
            for b, st, frame in steps:
                st["batch_no"] = int(b)
                history.append(st)
                meta = {"kind": "kmeans", "k": model.k, "hash_bits": hash_bits or int(math.log2(model.centres.shape[1])), **st}
                writer.submit(index[b], {"centres": frame}, meta)
    finally:
        writer.close()
    return history
