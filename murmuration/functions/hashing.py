"""MurmurHash3 (x86, 32-bit, seed 0) of UTF-8 terms, vectorised with NumPy.

Spark's built-in ``hash`` uses seed 42 and a non-standard tail rule, so term
buckets compatible with the classic hashing vectoriser need their own hash.
The functions here work on whole Arrow string arrays at once and run inside
Arrow UDFs on the executors; nothing loops over terms in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# MurmurHash3 x86_32 constants.
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_N = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def murmur3_buffers(data: np.ndarray, offsets: np.ndarray, seed: int = 0) -> np.ndarray:
    """Signed 32-bit hashes of the byte strings ``data[offsets[i]:offsets[i+1]]``."""
    starts = offsets[:-1].astype(np.int64)
    lengths = (offsets[1:] - offsets[:-1]).astype(np.int64)
    n = len(lengths)
    h = np.full(n, seed, dtype=np.uint32)
    if n == 0:
        return h.view(np.int32)
    nblocks = lengths // 4
    # Visit strings by decreasing block count so that the strings still
    # consuming blocks at step j are always a prefix of the order.
    order = np.argsort(-nblocks, kind="stable")
    nb_sorted = nblocks[order]
    st_sorted = starts[order]
    hs = h[order]
    d32 = data.astype(np.uint32)
    max_blocks = int(nb_sorted[0]) if n else 0
    # active[j] = number of strings with more than j blocks
    active = np.searchsorted(-nb_sorted, -np.arange(max_blocks), side="left") if max_blocks else []
    for j in range(max_blocks):
        cnt = int(active[j]) if j < len(active) else 0
        if cnt == 0:
            break
        p = st_sorted[:cnt] + 4 * j
        k = d32[p] | (d32[p + 1] << np.uint32(8)) | (d32[p + 2] << np.uint32(16)) | (d32[p + 3] << np.uint32(24))
        x = hs[:cnt] ^ _mix_k(k)
        x = _rotl(x, 13)
        hs[:cnt] = x * np.uint32(5) + _N
    h[order] = hs
    tail = lengths % 4
    tail_start = starts + nblocks * 4
    k1 = np.zeros(n, dtype=np.uint32)
    for t in (3, 2, 1):
        sel = tail >= t
        if sel.any():
            k1[sel] ^= d32[tail_start[sel] + (t - 1)] << np.uint32(8 * (t - 1))
    sel = tail > 0
    if sel.any():
        h[sel] ^= _mix_k(k1[sel])
    h ^= lengths.astype(np.uint32)
    h ^= h >> np.uint32(16)
    h *= _F1
    h ^= h >> np.uint32(13)
    h *= _F2
    h ^= h >> np.uint32(16)
    return h.view(np.int32)


def murmur3_strings(arr: pa.Array, seed: int = 0) -> np.ndarray:
    """Signed 32-bit MurmurHash3 of each UTF-8 string in an Arrow array (no nulls)."""
    arr = arr.cast(pa.large_string()) if not pa.types.is_large_string(arr.type) else arr
    if len(arr) == 0:
        return np.zeros(0, dtype=np.int32)
    arr = pc.fill_null(arr, "") if arr.null_count else arr
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64, count=len(arr) + 1, offset=arr.offset * 8)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    # pad so that block reads past the last string never leave the buffer
    data = np.concatenate([data, np.zeros(4, np.uint8)])
    return murmur3_buffers(data, offsets, seed)


def bucket_of(hashes: np.ndarray, n_features: int) -> np.ndarray:
    """Bucket index ``abs(h) mod n_features``, with abs taken in 64 bits."""
    return (np.abs(hashes.astype(np.int64)) % n_features).astype(np.int32)


def term_buckets(terms: pa.Array, n_features: int) -> np.ndarray:
    """Bucket of every term; each distinct term is hashed once."""
    if len(terms) == 0:
        return np.zeros(0, dtype=np.int32)
    enc = pc.dictionary_encode(terms)
    uniq = enc.dictionary
    codes = enc.indices.to_numpy(zero_copy_only=False)
    return bucket_of(murmur3_strings(uniq), n_features)[codes]


def sparse_counts(term_lists: pa.Array, n_features: int):
    """Per list of terms: sorted bucket ids and L2-normalised bucket counts.

    Returns ``(idx_offsets, idx, val)`` where row ``i`` owns
    ``idx[idx_offsets[i]:idx_offsets[i+1]]``; colliding terms add up before
    normalisation and rows without terms own nothing.
    """
    if isinstance(term_lists, pa.ChunkedArray):
        term_lists = term_lists.combine_chunks()
    n = len(term_lists)
    lens = pc.fill_null(pc.list_value_length(term_lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(term_lists)
    if len(flat) == 0:
        return np.zeros(n + 1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float64)
    b = term_buckets(flat, n_features).astype(np.int64)
    row = np.repeat(np.arange(n, dtype=np.int64), lens)
    keys, counts = np.unique(row * n_features + b, return_counts=True)
    r = keys // n_features
    idx = (keys % n_features).astype(np.int32)
    c = counts.astype(np.float64)
    sq = np.bincount(r, weights=c * c, minlength=n)
    val = c / np.sqrt(sq[r])
    per_row = np.bincount(r, minlength=n)
    offs = np.zeros(n + 1, np.int64)
    np.cumsum(per_row, out=offs[1:])
    return offs, idx, val
