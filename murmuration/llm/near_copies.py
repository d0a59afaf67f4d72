"""Near copies of documents: a Hamming join of minhash signatures, confirmed on full shingle sets.

A signature is 24 minhash values in six chunks of four. If at most eleven values
of two signatures differ, some chunk has one difference at most. So every
document is filed under its chunks with each value left out in turn, and such
pairs share a key. Two documents of similarity 0.85 differ in more than eleven
values about once in twenty thousand pairs, and most of those still share a key.

Documents with equal sets count as one. Under each key, short sketches rule out
most pairs, then the full sets of the others are compared. A key with many
documents is split into blocks, and each pair of blocks is compared in its own
place. Only the links that hold a block together leave it, so no step writes a
row per pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest as checksum

from murmuration.llm.components import components, join_groups
from murmuration.llm.words import hash_words, mix, shingle_hashes, slices, split_words
from murmuration.session import cut_lineage, ship_library
from murmuration.sources.tables import read_table

CHUNKS, CHUNK = 6, 4
SEEDS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)
#: Positions of the values in each key: a chunk without one of its values.
KEYS = np.array([[CHUNK * c + k for k in range(CHUNK) if k != out] for c in range(CHUNKS) for out in range(CHUNK)])
#: A sketch keeps the lowest hash in each of so many equal ranges (one byte each, 0 where there is none).
BINS = 192
EDGES = np.arange(BINS, dtype=np.uint64) * np.uint64((1 << 64) // BINS)
#: Standard deviations of a sketch's estimate by which a pair may fall short before it is ruled out.
MARGIN = 4.5
BLOCK = 1024


def shingle_sets(rows: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, A-Z in lower case."""
    codes, offsets, distinct = split_words(rows.column("text"), lower=True)
    hashes, ends = shingle_hashes(hash_words(distinct)[codes], offsets, words)
    return [np.unique(hashes[a:b]) for a, b in itertools.pairwise(ends.tolist())]


def signature_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys under which a document is filed, in the order of ``KEYS``."""
    values = np.array([(shingles * seed).min() for seed in SEEDS])
    keys = np.arange(len(KEYS), dtype=np.uint64)
    for column in KEYS.T:
        keys = mix(keys + values[column])
    return keys


def sketch(shingles: np.ndarray) -> bytes:
    """The lowest hash of each range, cut to a byte; 0 for an empty range."""
    at = np.searchsorted(shingles, EDGES)
    ends = np.append(at[1:], len(shingles))
    lowest = shingles[np.minimum(at, len(shingles) - 1)]
    return np.where(at < ends, lowest % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8).tobytes()


def describe(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a checksum of the set (null if empty), keys and sketch of each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            sets = shingle_sets(piece, words)
            keys = [signature_keys(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                pa.array([checksum(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(keys, pa.list_(pa.int64())), pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "content", "keys", "sketch"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_shingles long, content binary, keys array<long>, sketch binary")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Rows of ``members`` (key, id, n: members of the key, ...) once for each pair of blocks (``i`` <= ``j``) of their key that they belong to."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = members.withColumns({"blocks": blocks, "own": F.pmod(F.hash("id"), blocks)})
    return own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"i": F.least("own", "other"), "j": F.greatest("own", "other")}
    ).drop("blocks", "other", "n")


def _compare(rows: DataFrame, schema: str, compare: Callable[[pa.Table], pa.RecordBatch]) -> DataFrame:
    """Apply ``compare`` to the rows of each key and pair of blocks."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            place = np.stack([batch.column(c).to_numpy() for c in ("key", "i", "j")])
            cuts = [0, *(np.flatnonzero((np.diff(place) != 0).any(axis=0)) + 1), batch.num_rows]
            for a, b in itertools.pairwise(cuts):
                if b > a:
                    if held and last != tuple(place[:, a]):
                        yield compare(pa.Table.from_batches(held).combine_chunks())
                        held = []
                    last = tuple(place[:, a])
                    held.append(batch.slice(a, b - a))
        if held:
            yield compare(pa.Table.from_batches(held).combine_chunks())

    return rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "id").mapInArrow(lambda b: (x for x in groups(b) if x.num_rows), schema)


def _plausible(similarity: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """Members of a block pair whose sketches leave a link possible that no earlier key has found."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
        keys = np.array(rows.column("keys").to_pylist(), np.int64).reshape(len(sketches), -1)
        position = int(np.flatnonzero(keys[0] == rows.column("key")[0].as_py())[0])
        sizes, own = rows.column("n_shingles").to_numpy(), rows.column("own").to_numpy()
        apart = rows.column("i")[0].as_py() != rows.column("j")[0].as_py()
        found = np.zeros(len(sketches), bool)
        for at in range(len(sketches) - 1):
            others = slice(at + 1, None)
            possible = np.minimum(sizes[others], sizes[at]) >= similarity * np.maximum(sizes[others], sizes[at])
            if apart:
                possible &= own[others] != own[at]
            near = np.flatnonzero(possible) + at + 1
            if position:
                near = near[(keys[near, :position] != keys[at, :position]).all(axis=1)]
            if len(near):
                filled = ((sketches[near] | sketches[at]) > 0).sum(axis=1)
                equal = ((sketches[near] == sketches[at]) & (sketches[at] > 0)).sum(axis=1)
                near = near[equal >= similarity * filled - MARGIN * np.sqrt(similarity * (1 - similarity) * filled)]
                found[near] = True
                found[at] |= len(near) > 0
        return rows.to_batches()[0].select(["key", "i", "j", "own", "id"]).filter(pa.array(found))

    return compare


def _linked(percent: int) -> Callable[[pa.Table], pa.RecordBatch]:
    """Links that join all members of a block pair whose full sets are similar enough."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
        counts = np.bincount(codes)
        starts = np.cumsum(counts) - counts
        first, second = [], []
        for at, end in enumerate(np.cumsum(sizes)):
            own = codes[end - sizes[at] : end]
            own = own[counts[own] > 1]
            each = counts[own]
            places = np.repeat(starts[own] - np.cumsum(each) + each, each) + np.arange(each.sum())
            common = np.bincount(owners[places], minlength=len(sets))
            near = np.flatnonzero(100 * common[:at] >= percent * (sizes[:at] + sizes[at] - common[:at]))
            first.append(np.full(len(near), at))
            second.append(near)
        root = join_groups(np.arange(len(sets)), np.concatenate(first), np.concatenate(second))
        later = np.flatnonzero(root != np.arange(len(sets)))
        ids = rows.column("id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(later)), ids.take(pa.array(root[later]))], ["a", "b"])

    return compare


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Class of near copies of every row of ``docs`` (doc_id, text; other columns are ignored).

    Two documents are linked when 100 x shared shingles of ``words`` words >=
    ``percent`` x all their distinct shingles. Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept (whether it
    is that document). A text with fewer words is one shingle. Null, empty and
    blank texts have no shingle and link with nothing. Rows that share a doc_id
    count as linked. A row without doc_id links with nothing, has no
    component_id and is kept.
    """
    ship_library(docs.sparkSession)
    described = cut_lineage(describe(docs, words))
    filled = described.where("doc_id IS NOT NULL AND content IS NOT NULL")
    one_each = cut_lineage(filled.groupBy("content").agg(F.min(F.struct("doc_id", "n_shingles", "keys", "sketch")).alias("d")).select(F.col("content").alias("id"), "d.*"))

    filed = one_each.select("id", F.explode("keys").alias("key"))
    sizes = cut_lineage(filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    shared = cut_lineage(filed.join(sizes, "key"))  # few keys have two members, so the sketches travel only for these
    members = _in_blocks(shared.join(one_each.drop("doc_id"), "id"))
    hopeful = cut_lineage(_compare(members, "key long, i int, j int, own int, id binary", _plausible(percent / 100)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            found = [s.tobytes() for s in shingle_sets(piece, words)]
            yield pa.RecordBatch.from_arrays([pa.array(map(checksum, found), pa.binary()), pa.array(found, pa.binary())], ["id", "shingles"])

    wanted = one_each.join(hopeful.select("id").distinct(), "id", "left_semi").select("doc_id")
    full = cut_lineage(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(sets, "id binary, shingles binary").dropDuplicates(["id"]))
    alike = cut_lineage(_compare(hopeful.join(full, "id"), "a binary, b binary", _linked(percent)).distinct())
    first, second = (one_each.select(F.col("id").alias(end), F.col("doc_id").alias(f"{end}_doc")) for end in "ab")
    links = alike.join(first, "a").join(second, "b").select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b"))

    copies = filled.join(one_each.select(F.col("id").alias("content"), F.col("doc_id").alias("first")), "content").where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = components(links.unionByName(copies))
    component = F.coalesce("component", "doc_id")
    return described.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of three-word shingles are 85 % alike or more."""
    return near_copies(read_table(spark, data_dir, "documents"), words=3, percent=85)
