"""Plain-Python versions of the text and vector rules, for brute-force checks."""

import math

import duckdb
import numpy as np
import pyarrow as pa

from murmuration.functions.hashing import term_buckets
from murmuration.functions.text import STOP_WORDS

_STOP = set(STOP_WORDS)


def clean_tokens(text):
    if text is None:
        return []
    out = []
    for w in text.split():
        w = w.replace("!", "").replace("?", "").replace("'", "").lower()
        if w and w.isalnum() and "." not in w and w not in _STOP:
            out.append(w)
    return out


def vector(text, d=2**18):
    terms = [t for t in clean_tokens(text) if len(t) >= 2]
    if not terms:
        return {}
    b = term_buckets(pa.array(terms), d)
    counts = {}
    for x in b.tolist():
        counts[x] = counts.get(x, 0) + 1
    norm = math.sqrt(sum(c * c for c in counts.values()))
    return {k: c / norm for k, c in counts.items()}


def distinct_posts(data_dir, files="posts.parquet"):
    return duckdb.sql(f"SELECT DISTINCT ON (post_id) * FROM '{data_dir}/{files}'").df()


def nb_scores(train_vecs, train_labels, test_vecs, d=2**18, alpha=1.0):
    f = {c: np.zeros(d) for c in (0, 4)}
    n = {c: 0 for c in (0, 4)}
    for v, y in zip(train_vecs, train_labels):
        n[y] += 1
        for k, x in v.items():
            f[y][k] += x
    tot = n[0] + n[4]
    lw = {c: np.log(f[c] + alpha) - np.log(f[c].sum() + alpha * d) for c in (0, 4)}
    out = []
    for v in test_vecs:
        s = {c: math.log(n[c] / tot) + sum(x * lw[c][k] for k, x in v.items()) for c in (0, 4)}
        out.append((s[0], s[4], 4 if round(s[4], 9) > round(s[0], 9) else 0))
    return out
