"""Token ids of a corpus as binary files, in ascending document order.

A file is a row of segments, each ended by a newline byte. A segment holds whole
documents (little-endian):

    header   6 x uint32: format mark, documents, ids, words, blocks, length of the segment
    doc_id   int64 per document
    known    uint8 per document: 0 where the document had no id
    n_ids    uint32 per document
    blocks   uint32 per block of ``BLOCK`` ids: the block's first word
    words    uint64: Simple-8b words, every block starting a new one

Any block can be decoded alone, and a reader knows from ``n_ids`` which blocks a
document lies in. Files sort by name as their documents do.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm import simple8b
from murmuration.llm.token_ids import TEXT_BYTES, encoder, tokenizer_text
from murmuration.llm.words import slices
from murmuration.session import cut_lineage, fresh_path, ship_library
from murmuration.sources.tables import read_table

MARK = 0x31423853  # "S8B1"
HEADER = struct.Struct("<6I")
BLOCK = 1 << 16
SEGMENTS_PER_FILE = 64


def pack_segment(doc_ids: list[int | None], ids: np.ndarray, offsets: np.ndarray) -> bytes:
    """One segment of documents; ``ids[offsets[i]:offsets[i + 1]]`` are those of document ``i``."""
    blocks = [simple8b.encode(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    firsts = np.cumsum([0, *map(len, blocks)])
    body = b"".join([
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([d is not None for d in doc_ids], "u1").tobytes(),
        np.diff(offsets).astype("<u4").tobytes(),
        firsts[:-1].astype("<u4").tobytes(),
        *(b.astype("<u8").tobytes() for b in blocks),
    ])
    return HEADER.pack(MARK, len(doc_ids), len(ids), firsts[-1], len(blocks), HEADER.size + len(body)) + body


def unpack_segments(content: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, token ids and offsets of each segment of a file."""
    at = 0
    while at < len(content):
        mark, docs, n_ids, n_words, n_blocks, length = HEADER.unpack_from(content, at)
        if mark != MARK or content[at + length : at + length + 1] != b"\n":
            raise ValueError(f"no segment at byte {at}: the file is damaged or cut short")
        place = at + HEADER.size
        fields = []
        for kind, count in (("<i8", docs), ("u1", docs), ("<u4", docs), ("<u4", n_blocks), ("<u8", n_words)):
            fields.append(np.frombuffer(content, kind, count, place))
            place += fields[-1].nbytes
        doc_ids, known, sizes, firsts, words = fields
        ends = [*firsts[1:].tolist(), n_words]
        blocks = [simple8b.decode(words[a:b]) for a, b in zip(firsts.tolist(), ends, strict=True)] if n_blocks else []
        ids = np.concatenate([*blocks, np.empty(0, np.uint64)])
        if len(ids) != n_ids:
            raise ValueError(f"segment at byte {at} holds {len(ids)} ids, not {n_ids}")
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        yield [d if k else None for d, k in zip(doc_ids.tolist(), known.tolist(), strict=True)], ids, offsets
        at += length + 1


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) and write them to the new folder ``path``.

    ``end_id`` follows each document. Null and empty texts hold only that id.
    Documents without an id come first; those that share an id stand side by
    side, ordered by their texts' hash. ``tokenizer`` is the path of a tokenizer
    that drops white space.
    """
    spark = docs.sparkSession
    ship_library(spark)
    model = tokenizer_text(tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, TEXT_BYTES):
            ids, offsets = encoder(model).encode(rows.column("text"))
            sizes = np.diff(offsets)
            ended = np.insert(ids, offsets[1:], end_id)
            offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
            yield pa.RecordBatch.from_arrays([pa.array([pack_segment(rows.column("doc_id").to_pylist(), ended, offsets)], pa.binary())], ["segment"])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    )
    (
        ordered.mapInArrow(segments, "segment binary").select(F.col("segment").cast("string"))
        .write.option("lineSep", "\n").option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)
    )


def _read(spark: SparkSession, path: str, columns: dict, make) -> DataFrame:
    """A row per document of the files: file, place in the file's ids, and what ``make`` gives for a segment."""
    ship_library(spark)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                before = 0
                for doc_ids, ids, offsets in unpack_segments(content.as_buffer().to_pybytes()):
                    fixed = [pa.array([name] * len(doc_ids), pa.string()), pa.array(doc_ids, pa.int64()), pa.array(before + offsets[:-1], pa.int64()), pa.array(np.diff(offsets), pa.int64())]
                    yield pa.RecordBatch.from_arrays([*fixed, *make(ids, offsets)], ["path", "doc_id", "start", "n_tokens", *columns])
                    before += len(ids)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    schema = "path string, doc_id long, start long, n_tokens long" + "".join(f", {c} {t}" for c, t in columns.items())
    return files.mapInArrow(rows, schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids: path, doc_id, start (in its file), n_tokens, ids."""
    return _read(spark, path, {"ids": "array<long>"}, lambda ids, offsets: [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int64)))])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole corpus, and their checksum, read from the files.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """

    def checksums(ids: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        raw = memoryview(ids.astype("<u4")).cast("B")
        return [pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], pa.int64())]

    found = cut_lineage(_read(spark, path, {"ids_crc32": "long"}, checksums))
    number = [F.regexp_extract("path", pattern, 1).cast("int") for pattern in (r"part-(\d+)[^/]*$", r"-c(\d+)[^\d/]*$")]
    earlier = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = found.groupBy("path").agg(F.sum("n_tokens").alias("n")).select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return found.join(files, "path").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as token files, each text ended by id 2, and index what the files hold."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, end_id=2)
    return token_file_index(spark, path)
