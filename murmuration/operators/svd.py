"""Truncated SVD of many sparse matrices at once, by block subspace iteration.

Each group (one batch) is its own matrix ``X`` (rows x D), uncentred. A matrix
of up to ``MOST_ENTRIES`` entries is sent once, as whole rows, and solved where
it arrives.

Larger ones are spread over the cluster and solved together: every key
carries the group id. One iteration
multiplies an orthonormal basis ``Q`` (D x l per group, l = rank +
oversampling) by ``X^T X`` through two joins and two partially-aggregated
sums, then orthonormalises it again. Only per-group l x l Gram matrices
reach the driver; the bases and rows stay distributed. Iteration stops when
the leading Ritz values of every group settle (or at ``max_iter``). A final
Rayleigh-Ritz step gives singular values and coordinates ``X v``; each axis
is signed so that its largest-magnitude loading is positive.

Randomness is a seeded hash of (bucket, column), so results do not depend on
partitioning.
"""

from __future__ import annotations

import warnings

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.session import cut_lineage, ship_library

EPS = 1e-12
#: Entries of a matrix that one task may hold (by their sizes, 1.5 GB with what it computes).
MOST_ENTRIES = 1 << 24


def _cols(prefix: str, l: int) -> list[str]:
    return [f"{prefix}{j}" for j in range(l)]


def _gram_partials(group: str, cols: list[str]):
    l = len(cols)

    def run(it):
        acc: dict = {}
        for pdf in it:
            for g, part in pdf.groupby(group, sort=False):
                m = part[cols].to_numpy()
                acc[g] = acc.get(g, 0) + m.T @ m
        rows = [(g, k, float(v)) for g, mat in acc.items() for k, v in enumerate(np.asarray(mat).reshape(-1))]
        yield pd.DataFrame(rows, columns=[group, "k", "v"]) if rows else pd.DataFrame(
            {group: pd.Series([], dtype="int64"), "k": pd.Series([], dtype="int64"), "v": pd.Series([], dtype="float64")})

    return run


def grams(df: DataFrame, group: str, cols: list[str]) -> dict:
    """Per group, the l x l Gram matrix of the ``cols`` columns (partial sums per task, combined on the driver)."""
    ship_library(df.sparkSession)
    l = len(cols)
    gtype = dict(df.dtypes)[group]
    partials = df.select(group, *cols).mapInPandas(_gram_partials(group, cols), f"{group} {gtype}, k long, v double")
    # one partial Gram per task and group: summed in Spark, so the driver gets l x l numbers per group
    pdf = partials.groupBy(group, "k").agg(F.sum("v").alias("v")).toPandas()
    out: dict = {}
    for g, part in pdf.groupby(group):
        m = np.zeros(l * l)
        np.add.at(m, part["k"].to_numpy(), part["v"].to_numpy())
        out[g] = m.reshape(l, l)
    return out


def whitening(g: np.ndarray) -> np.ndarray:
    """W with (Q W) orthonormal for Gram g = Q^T Q; directions with no weight map to zero columns."""
    lam, u = np.linalg.eigh((g + g.T) / 2)
    keep = lam > EPS * max(lam.max(), EPS)
    w = np.zeros_like(g)
    w[:, keep] = u[:, keep] / np.sqrt(lam[keep])
    return w


def _apply(group: str, in_cols: list[str], out_cols: list[str], mats_bc, keep: list[str]):
    def run(it):
        mats = mats_bc.value
        for pdf in it:
            if len(pdf) == 0:
                continue
            res = np.zeros((len(pdf), len(out_cols)))
            for g, idx in pdf.groupby(group, sort=False).indices.items():
                m = mats.get(g)
                if m is not None:
                    res[idx] = pdf[in_cols].to_numpy()[idx] @ m
            out = pdf[keep].copy()
            for j, c in enumerate(out_cols):
                out[c] = res[:, j]
            yield out

    return run


def times_small(df: DataFrame, group: str, in_cols: list[str], out_cols: list[str], mats: dict, keep: list[str]) -> DataFrame:
    """Multiply each row's ``in_cols`` vector by its group's small matrix (broadcast)."""
    spark = df.sparkSession
    ship_library(spark)
    bc = spark.sparkContext.broadcast(mats)
    schema = ", ".join([f"{c} {t}" for c, t in df.select(*keep).dtypes] + [f"{c} double" for c in out_cols])
    return df.mapInPandas(_apply(group, in_cols, out_cols, bc, keep), schema)


def _seeded_uniform(seed: int, j: int):
    h = F.xxhash64(F.lit(seed), F.lit(j), F.col("idx"))
    return (F.pmod(h, F.lit(2**31)).cast("double") / float(2**30)) - 1.0


def _top_axes(gram: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``rank`` largest singular values of Y and their axes, from Y's Gram matrix; zeros beyond the rank of Y."""
    lam, u = np.linalg.eigh((gram + gram.T) / 2)
    order = np.argsort(lam)[::-1][:rank]
    lam, u = lam[order], u[:, order]
    ok = lam > EPS * max(lam[0], EPS)
    s = np.where(ok, np.sqrt(np.clip(lam, 0, None)), 0.0)
    return np.pad(s, (0, rank - len(s))), np.pad(np.where(ok, u, 0.0), ((0, 0), (0, rank - u.shape[1])))


def _leading(gram: np.ndarray, rank: int) -> np.ndarray:
    return np.sort(np.linalg.eigvalsh((gram + gram.T) / 2))[::-1][:rank]


def _settled(now: np.ndarray, before: np.ndarray | float, tol: float) -> bool:
    return bool(np.all(np.abs(now - before) <= tol * max(now[0], EPS)))


def _solve_matrix(rank: int, l: int, max_iter: int, tol: float, seed: int):
    """Coordinates of a group's rows, with its singular values beside each; they come as (group, row, idx, val), the last two arrays."""

    def times(m: np.ndarray, at: np.ndarray, to: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        return np.column_stack([np.bincount(to, value * column[at], n) for column in np.ascontiguousarray(m.T)])

    def coordinates(row: np.ndarray, idx: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        names, idx = np.unique(idx, return_inverse=True)
        z, before = np.random.default_rng(seed).uniform(-1, 1, (len(names), l)), None
        for _ in range(max_iter):
            y = times(z @ whitening(z.T @ z), idx, row, value, n)
            z = times(y, row, idx, value, len(names))
            now = _leading(z.T @ z, rank)
            if before is not None and _settled(now, before, tol):
                break
            before = now
        else:
            warnings.warn(f"truncated SVD has not settled after {max_iter} iterations", stacklevel=2)
        q = z @ whitening(z.T @ z)
        q = q @ whitening(q.T @ q)
        y = times(q, idx, row, value, n)
        sigmas, u = _top_axes(y.T @ y, rank)
        loads = q @ u
        u = u * np.where(loads[np.abs(loads).argmax(axis=0), np.arange(rank)] >= 0, 1.0, -1.0)
        return y @ u, sigmas

    def solve(rows: pa.Table) -> pa.Table:
        lists, n = rows.column("idx").combine_chunks(), len(rows)
        idx, value = lists.flatten().to_numpy(), rows.column("val").combine_chunks().flatten().to_numpy()
        at, sigmas = np.zeros((n, rank)), np.zeros(rank)
        if len(idx) and rows.column(0)[0].is_valid:
            at, sigmas = coordinates(np.repeat(np.arange(n), lists.value_lengths().to_numpy()), idx, value, n)
        found = {name: rows.column(name) for name in rows.column_names[:2]} | {f"svd{i + 1}": pa.array(column) for i, column in enumerate(at.T)}
        return pa.table(found | {f"sigma{i + 1}": pa.repeat(float(s), n) for i, s in enumerate(sigmas)})

    return solve


def svd_of_rows(rows: DataFrame, group: str, row: str, rank: int = 3, oversample: int = 10, max_iter: int = 60,
                tol: float = 1e-9, seed: int = 7, cut_every: int = 5) -> DataFrame:
    """Each row's coordinates (svd1..svdR) on its group's leading axes, beside the group's singular values (sigma1..sigmaR).

    ``rows`` (group, row, vec) are read twice, so they should be stored. Every row is returned;
    those without entries, and those of no group, lie at the origin.
    """
    ship_library(rows.sparkSession)
    rows = rows.select(group, row, F.col("vec.idx").alias("idx"), F.col("vec.val").alias("val"))
    sizes = rows.where(F.col(group).isNotNull()).groupBy(group).agg(F.sum(F.size("idx")).alias("entries"))
    large = [r[0] for r in sizes.where(F.col("entries") > MOST_ENTRIES).select(group).collect()]
    axes, values = [f"svd{i + 1}" for i in range(rank)], [f"sigma{i + 1}" for i in range(rank)]
    schema = ", ".join([f"{c} {t}" for c, t in rows.dtypes[:2]] + [f"{c} double" for c in axes + values])
    solve = _solve_matrix(rank, rank + oversample, max_iter, tol, seed)
    if not large:
        return rows.groupBy(group).applyInArrow(solve, schema)
    is_large = F.coalesce(F.col(group).isin(large), F.lit(False))
    entries = rows.where(is_large).select(group, row, F.inline(F.arrays_zip("idx", F.col("val").alias("value"))))
    coords, sigmas = _spread_svd(cut_lineage(entries.dropna(subset=[row])), group, row, rank, oversample, max_iter, tol, seed, cut_every)
    sizes = rows.sparkSession.createDataFrame([(g, *map(float, s)) for g, s in sigmas.items()], ", ".join([f"{group} {rows.dtypes[0][1]}"] + [f"{v} double" for v in values]))
    spread = rows.where(is_large).select(group, row).join(coords, [group, row], "left").join(F.broadcast(sizes), group)
    spread = spread.select(group, row, *(F.coalesce(a, F.lit(0.0)).alias(a) for a in axes), *values)
    return rows.where(~is_large).groupBy(group).applyInArrow(solve, schema).unionByName(spread)


def truncated_svd(x: DataFrame, group: str, row: str, rank: int = 3, oversample: int = 10, max_iter: int = 60,
                  tol: float = 1e-9, seed: int = 7, cut_every: int = 5):
    """Top ``rank`` singular values and row coordinates of each group's matrix.

    ``x`` is the long form ``(group, row, idx, value)``. Returns
    ``(coords, sigmas)``: coords ``(group, row, svd1..svdR)`` for rows with
    at least one entry, and sigmas as a dict group -> list of R values.
    """
    entry = F.collect_list(F.struct("idx", "value"))
    packed = x.dropna(subset=[group, row]).groupBy(group, row).agg(entry.alias("e")).select(
        group, row, F.struct(F.col("e.idx").alias("idx"), F.col("e.value").alias("val")).alias("vec"))
    solved = cut_lineage(svd_of_rows(cut_lineage(packed), group, row, rank, oversample, max_iter, tol, seed, cut_every))
    sigmas = solved.groupBy(group).agg(*(F.first(f"sigma{i + 1}") for i in range(rank))).collect()
    return solved.select(group, row, *(f"svd{i + 1}" for i in range(rank))), {r[0]: list(r[1:]) for r in sigmas}


def _spread_svd(x: DataFrame, group: str, row: str, rank: int, oversample: int, max_iter: int, tol: float, seed: int, cut_every: int):
    """``truncated_svd`` of matrices of any size, by joins and sums over the cluster.

    The basis is kept as ``z`` with a per-group l x l matrix ``W`` such that
    ``z W`` is orthonormal, so an iteration costs two jobs: one writes the
    new ``z = X^T X z W``, one sums its Gram matrices.
    """
    l = rank + oversample
    zc, yc, rc = _cols("z", l), _cols("y", l), _cols("r", l)
    z = cut_lineage(x.select(group, "idx").distinct().select(
        group, "idx", *[_seeded_uniform(seed, j).alias(c) for j, c in enumerate(zc)]))
    w = {k: whitening(m) for k, m in grams(z, group, zc).items()}

    def times_x(basis: DataFrame, mats: dict) -> DataFrame:
        raw = x.join(basis, [group, "idx"]).groupBy(group, row).agg(
            *[F.sum(F.col("value") * F.col(c)).alias(o) for c, o in zip(zc, rc)])
        return times_small(raw, group, rc, yc, mats, [group, row])

    prev = None
    iterations = 0
    cached = None
    for _ in range(max_iter):
        iterations += 1
        y = times_x(z, w)
        z = x.join(y, [group, row]).groupBy(group, "idx").agg(
            *[F.sum(F.col("value") * F.col(c)).alias(o) for c, o in zip(yc, zc)])
        if iterations % cut_every == 0:
            z = cut_lineage(z)
        else:
            # kept in memory for the next iteration; a lost block is recomputed from the last written iterate
            z = z.persist()
        g = grams(z, group, zc)
        if cached is not None:
            cached.unpersist()
        cached = z
        w = {k: whitening(m) for k, m in g.items()}
        ritz = {k: _leading(m, rank) for k, m in g.items()}
        if prev is not None and all(_settled(ritz[k], prev.get(k, 0), tol) for k in ritz):
            break
        prev = ritz
    else:
        warnings.warn(f"truncated SVD has not settled after {max_iter} iterations", stacklevel=2)
    z = cut_lineage(z)
    if cached is not None:
        cached.unpersist()
    # orthonormalise once more for accuracy, then Rayleigh-Ritz on y = X z W
    g2 = grams(times_small(z, group, zc, zc, w, [group, "idx"]), group, zc)
    w = {k: w[k] @ whitening(g2[k]) for k in w if k in g2}
    y = cut_lineage(times_x(z, w))
    gy = grams(y, group, yc)
    proj, sig = {}, {}
    for k, m in gy.items():
        values, proj[k] = _top_axes(m, rank)
        sig[k] = values.tolist()
    # sign: make the largest-magnitude loading of v = z W u positive
    loads = times_small(z, group, zc, [f"v{i}" for i in range(rank)], {k: w[k] @ proj[k] for k in proj}, [group, "idx"])
    signs_df = loads.groupBy(group).agg(*[F.max_by(F.col(f"v{i}"), F.abs(F.col(f"v{i}"))).alias(f"m{i}") for i in range(rank)])
    signs = {r[group]: np.array([1.0 if (r[f"m{i}"] or 0) >= 0 else -1.0 for i in range(rank)]) for r in signs_df.collect()}
    mats = {k: proj[k] * signs.get(k, np.ones(rank)) for k in proj}
    coords = times_small(y, group, yc, [f"svd{i + 1}" for i in range(rank)], mats, [group, row])
    return coords, sig
