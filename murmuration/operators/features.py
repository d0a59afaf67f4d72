"""Hashed term-count vectors.

Terms come from native cleaning expressions; one Arrow UDF per batch of rows
hashes every distinct term once (MurmurHash3, seed 0), adds colliding counts
and L2-normalises each row. The vector stays in the row that produced it, so
building features needs no shuffle. ``feature_rows`` explodes the vectors into
the long ``(keys..., idx, value)`` form used by joins and aggregations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.functions import hashing
from murmuration.functions.text import STOP_WORDS, terms
from murmuration.session import ship_library

DEFAULT_BITS = 18
VECTOR_TYPE = T.StructType(
    [T.StructField("idx", T.ArrayType(T.IntegerType(), False)), T.StructField("val", T.ArrayType(T.DoubleType(), False))]
)

_udf_cache: dict[int, object] = {}


def _vector_udf(n_features: int):
    if n_features not in _udf_cache:

        def to_vectors(term_lists: pa.Array) -> pa.Array:
            offs, idx, val = hashing.sparse_counts(term_lists, n_features)
            o32 = pa.array(offs.astype(np.int32))
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(o32, pa.array(idx, pa.int32())),
                 pa.ListArray.from_arrays(o32, pa.array(val, pa.float64()))],
                names=["idx", "val"],
            )

        _udf_cache[n_features] = F.arrow_udf(to_vectors, VECTOR_TYPE)
    return _udf_cache[n_features]


def vector_of_terms(term_array: Column, n_features: int = 2**DEFAULT_BITS) -> Column:
    """Sparse L2-normalised vector ``struct<idx, val>`` of a term array column."""
    ship_library(SparkSession.getActiveSession())
    return _vector_udf(n_features)(term_array)


def vector_of_text(text: Column, n_features: int = 2**DEFAULT_BITS, stop_words=STOP_WORDS) -> Column:
    """Sparse vector of a raw text column (null text gives the empty vector)."""
    return vector_of_terms(terms(text, stop_words), n_features)


def with_vectors(df: DataFrame, text_col: str = "text", n_features: int = 2**DEFAULT_BITS, out: str = "vec") -> DataFrame:
    """Add a sparse vector column computed from ``text_col``."""
    return df.withColumn(out, vector_of_text(F.col(text_col), n_features))


def feature_rows(df: DataFrame, keys: list[str], vec_col: str = "vec") -> DataFrame:
    """Long form ``(keys..., idx, value)``: one row per non-zero bucket."""
    z = F.arrays_zip(F.col(f"{vec_col}.idx").alias("idx"), F.col(f"{vec_col}.val").alias("value"))
    return df.select(*keys, F.inline(z))


def hashed_features(posts: DataFrame, n_features: int = 2**DEFAULT_BITS, keys=("post_id", "batch_no")) -> DataFrame:
    """``(keys..., idx, value)`` for every post with at least one term."""
    return feature_rows(with_vectors(posts.select(*keys, "text"), "text", n_features), list(keys))
