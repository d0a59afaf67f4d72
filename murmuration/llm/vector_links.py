"""All pairs of vectors within an angle of each other, found exactly.

Vectors are dealt to blocks, and each pair of blocks is compared in its own place by
matrix products. Blocks are as large as a task can hold: a vector is sent once per
block, so larger blocks mean fewer copies of the table on their way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.llm.components import components, join_groups
from murmuration.session import cut_lineage, ship_library
from murmuration.sources.tables import read_table

#: Numbers in the vectors of one block; two blocks are held at a time.
BLOCK = 1 << 22
#: With fewer blocks a small table would leave cores idle.
FEWEST_BLOCKS = 4
#: Vectors of either block that are multiplied at once.
TILE = (256, 2048)
#: What 32-bit products may be off; 64-bit products decide on what lies closer to the limit.
ROUGH = 1e-4


def _unit_vectors(batches: list[pa.RecordBatch]) -> np.ndarray:
    """The vectors of the batches, all of one length, scaled to length 1 in 64-bit floats."""
    x = np.concatenate([b.column("vector").flatten().to_numpy(zero_copy_only=False) for b in batches]).astype(float)
    x = x.reshape(sum(b.num_rows for b in batches), -1)
    x /= np.maximum(x.max(axis=1), -x.min(axis=1))[:, None]  # so that no square overflows
    x /= np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
    return x


def _links_of_blocks(least: float):
    """Links between the vectors of two blocks: how many each has, and one to the first vector of its group."""

    def linked(x: np.ndarray, rough: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        products = rough[a] @ rough[b].T
        links = products >= least + ROUGH
        close = np.flatnonzero((products >= least - ROUGH) & ~links)
        for some in np.array_split(close, len(close) // 50_000 + 1):
            i, j = np.divmod(some, len(b))
            links[i, j] = np.einsum("ij,ij->i", x[a[i]], x[b[j]]) >= least
        return links

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        same = key[1] == key[2]
        x, own = _unit_vectors(held), np.concatenate([b.column("own").to_numpy() for b in held])
        rough = x.astype(np.float32)
        left, right = (np.flatnonzero(own == k.as_py()) for k in key[1:])
        counts, root = np.zeros(len(x), np.int64), np.arange(len(x))
        for i in range(0, len(left), TILE[0]):
            for j in range(0, len(right), TILE[1]):
                a, b = left[i : i + TILE[0]], right[j : j + TILE[1]]
                links = linked(x, rough, a, b)
                if same:
                    links &= a[:, None] != b
                if not links.any():
                    continue
                counts[a] += links.sum(axis=1)
                if not same:
                    counts[b] += links.sum(axis=0)
                apart, to = np.nonzero(links & (root[a][:, None] != root[b]))
                root = join_groups(root, a[apart], b[to])
        found = np.flatnonzero(counts)
        ids = pa.chunked_array([b.column("id") for b in held]).combine_chunks()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(found)), ids.take(pa.array(root[found])), pa.array(counts[found])], ["id", "first", "n"])

    return compare


def vector_links(vectors: DataFrame, least_cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links between vectors whose cosine is ``least_cosine`` (above 0) or more, and the classes they form.

    Returns a row per input row: the id, n_links (other vectors linked
    directly), component_id (the smallest id reachable over links) and kept
    (whether it is that vector). Vectors that are null, empty or zero, or hold
    null or infinite parts, link with nothing; nor do vectors of different
    lengths, or those without id, which are kept. Rows that share an id count as
    separate vectors, whose links are summed.
    """
    ship_library(vectors.sparkSession)
    narrow = vectors.schema[vector_column].dataType == T.ArrayType(T.FloatType(), vectors.schema[vector_column].dataType.containsNull)
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast(f"array<{'float' if narrow else 'double'}>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))  # NaN is the largest number here
    usable = given.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0)).withColumn("width", F.size("vector"))

    blocks = F.greatest(F.lit(FEWEST_BLOCKS), F.ceil(F.count("*") * F.col("width") / BLOCK)).cast("int")
    sizes = usable.groupBy("width").agg(blocks.alias("blocks"))  # a row per length of vectors
    spread = usable.join(F.broadcast(sizes), "width").withColumn("own", F.pmod(F.hash("id", "vector"), "blocks"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = spread.select("width", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "vector", "own")
    kind = dict(given.dtypes)["id"]
    found = cut_lineage(paired.groupBy("width", "i", "j").applyInArrow(_links_of_blocks(least_cosine), f"id {kind}, first {kind}, n long"))

    counts = found.groupBy("id").agg(F.sum("n").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    component = F.coalesce("component", "id")
    return given.select("id").join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of the embeddings table at a cosine of 0.95."""
    return vector_links(read_table(spark, data_dir, "embeddings"))
