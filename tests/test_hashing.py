import numpy as np
import pyarrow as pa

from murmuration.functions.hashing import murmur3_strings, sparse_counts, term_buckets


def test_murmur3_published_vectors():
    got = murmur3_strings(pa.array(["", "a", "abcd", "hello", "The quick brown fox jumps over the lazy dog"]))
    assert got.tolist() == [0, 1009084850, 1139631978, 613153351, 776992547]


def test_bucket_examples_at_2_18():
    got = term_buckets(pa.array(["ab", "cat", "good", "happy", "café"]), 2**18)
    assert got.tolist() == [10401, 38695, 98369, 258474, 3848]


def test_abs_is_taken_in_64_bits():
    h = murmur3_strings(pa.array([f"t{i}" for i in range(5000)]))
    b = term_buckets(pa.array([f"t{i}" for i in range(5000)]), 2**18)
    assert np.array_equal(b, np.abs(h.astype(np.int64)) % 2**18)


def test_long_and_unicode_terms_match_a_scalar_reference():
    def scalar(data: bytes, seed=0):
        c1, c2, m = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
        h = seed
        n = len(data) // 4
        for i in range(n):
            k = int.from_bytes(data[4 * i:4 * i + 4], "little")
            k = (k * c1) & m
            k = ((k << 15) | (k >> 17)) & m
            k = (k * c2) & m
            h ^= k
            h = ((h << 13) | (h >> 19)) & m
            h = (h * 5 + 0xE6546B64) & m
        k = int.from_bytes(data[4 * n:], "little") if len(data) % 4 else 0
        if len(data) % 4:
            k = (k * c1) & m
            k = ((k << 15) | (k >> 17)) & m
            h ^= (k * c2) & m
        h ^= len(data)
        h ^= h >> 16
        h = (h * 0x85EBCA6B) & m
        h ^= h >> 13
        h = (h * 0xC2B2AE35) & m
        h ^= h >> 16
        return h - (1 << 32) if h >= 1 << 31 else h

    words = ["x" * n for n in range(0, 40)] + ["niño", "über", "日本語テキスト", "ab" * 300, "z"]
    got = murmur3_strings(pa.array(words)).tolist()
    assert got == [scalar(w.encode("utf-8")) for w in words]


def test_sparse_counts_add_collisions_then_normalise():
    offs, idx, val = sparse_counts(pa.array([["good", "good", "bad", "day"], [], None, ["cat"]]), 2**18)
    assert offs.tolist() == [0, 3, 3, 3, 4]
    first = dict(zip(idx[:3].tolist(), val[:3].tolist()))
    assert abs(first[98369] - 0.816497) < 1e-6
    assert sorted(round(v, 6) for v in first.values()) == [0.408248, 0.408248, 0.816497]
    # width 1: every term collides into bucket 0
    offs, idx, val = sparse_counts(pa.array([["a1", "b2", "c3"]]), 1)
    assert idx.tolist() == [0] and val.tolist() == [1.0]
