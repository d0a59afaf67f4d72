"""Documents packed into sequences of a fixed number of tokens, by the best-two-fit rule.

A sequence is filled greedily, always with the longest piece that still fits. If room
is left, its shortest piece gives way to two unpacked pieces that together fill the
freed room more tightly. Only lengths matter to this rule, so it runs on the number of
pieces of each length, and a filling that repeats is stated once with how often it
occurs. That plan has a size bounded by the capacity, whatever the corpus; pieces find
their place in it by their length and their number among pieces of equal length.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmuration.llm.words import slices
from murmuration.operators.ranking import row_number_within
from murmuration.session import cut_lineage, ship_library
from murmuration.sources.tables import read_table

#: How byte-level BPE cuts a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits that hold a piece's number among those of its length; the length takes the bits above.
NUMBER_BITS = 44


class ByteEncoder:
    """Ids of whole texts under a byte-level BPE tokenizer file whose ids follow its merge order."""

    def __init__(self, tokenizer_json: str) -> None:
        self.exact = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        # vocabulary files write bytes without a printable Latin-1 character as the characters from 256 on
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space too long for its pattern matcher
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=1)
def byte_encoder(tokenizer_json: str) -> ByteEncoder:
    """One encoder per Python worker, kept between tasks."""
    return ByteEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """The ids of each document of ``docs`` (doc_id, text; other columns are ignored), cut where they exceed ``capacity``.

    ``end_id`` follows each document; null and empty texts hold only that id. Of
    a longer document the first piece takes what the full ones leave. Returns
    doc_id, piece (from 0), start (the document's ids before the piece), length and
    ids (little-endian unsigned 32-bit integers). ``tokenizer`` is the path of a
    byte-level BPE file, by default the one in the folder that TOKENIZER_DIR names.
    """
    ship_library(docs.sparkSession)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(model).encode
        for rows in slices(batches):
            owner, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(rows.column("text").to_pylist()):
                own = np.append(encode(text or ""), end_id).astype("<u4")
                ends = np.arange(len(own), 0, -capacity)[::-1]
                starts = [0, *ends[:-1].tolist()]
                owner += [row] * len(ends)
                piece += range(len(ends))
                start += starts
                length += np.diff(ends, prepend=0).tolist()
                ids += [own[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
            ], ["doc_id", "piece", "start", "length", "ids"])

    given = docs.select("doc_id", "text")
    return given.mapInArrow(cut, f"doc_id {dict(given.dtypes)['doc_id']}, piece int, start long, length long, ids binary")


def _fill(left: np.ndarray, capacity: int) -> tuple[dict[int, int], int]:
    """One sequence's filling (length: how many) from the pieces ``left`` by length, and how often it repeats in a row."""
    filling: dict[int, int] = {}
    room = longest = capacity
    while len(fits := np.flatnonzero(left[: min(room, longest) + 1])):
        n = int(fits[-1])
        filling[n] = min(int(left[n]), room // n)
        room -= n * filling[n]
        longest = n - 1  # no more of length n, or none that fits
    needed = dict(filling)
    shortest = min(filling)
    if room:
        spare = left.copy()
        for n, times in filling.items():
            spare[n] -= times
        freed = room + shortest
        sizes = np.flatnonzero(spare[: freed + 1])
        if len(sizes):
            partner = np.searchsorted(sizes, np.minimum(sizes, freed - sizes), "right") - 1
            partner -= (partner == np.arange(len(sizes))) & (spare[sizes] < 2)
            both = np.where(partner >= 0, sizes + sizes[partner], 0)
            best = int(np.argmax(both))
            if both[best] > shortest:
                filling[shortest] -= 1
                for n in (int(sizes[best]), int(sizes[partner[best]])):
                    filling[n] = filling.get(n, 0) + 1
    filling = {n: times for n, times in filling.items() if times}
    repeats = min((int(left[n]) - max(times, needed.get(n, 0))) // times + 1 for n, times in filling.items())
    return filling, repeats


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, from how many there are of each.

    A row (length, first number, how many per sequence, first sequence, offset)
    holds from that number on, counting pieces of equal length from 0, up to the
    length's next row. Equal pieces of a sequence stand side by side.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    given, rows, sequence = left.copy(), [], 0
    while left.any():
        filling, repeats = _fill(left, capacity)
        offset = 0
        for n, times in sorted(filling.items(), reverse=True):
            rows.append((n, given[n] - left[n], times, sequence, offset))
            left[n] -= times * repeats
            offset += n * times
        sequence += repeats
    plan = np.array(rows, np.int64).reshape(-1, 5)
    return plan[np.lexsort((plan[:, 1], plan[:, 0]))]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, rows with a ``length`` from 1 to ``capacity``.

    Further columns stay as they are; columns of the two names are replaced. Rows
    may repeat and every row gets its own place. Pieces that share a sequence fill
    it from offset 0 on without gaps. Other lengths raise an error.
    """
    ship_library(pieces.sparkSession)
    stored = cut_lineage(pieces.drop("sequence_id", "offset"))
    counts = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count("*").alias("n")).limit(capacity + 2).collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    if capacity >= 1 << (63 - NUMBER_BITS):
        raise ValueError(f"sequences of {capacity} tokens are too long")
    plan = packing_plan(counts, capacity)
    firsts = (plan[:, 0] << NUMBER_BITS) + plan[:, 1]

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (length, number))
        row = np.searchsorted(firsts, (length << NUMBER_BITS) + number - 1, "right") - 1
        _, first, times, sequence, offset = plan[row].T
        nth = number - 1 - first
        return pa.StructArray.from_arrays([pa.array(sequence + nth // times), pa.array(offset + nth % times * length)], ["sequence_id", "offset"])

    numbered = row_number_within(stored.withColumn("_row", F.monotonically_increasing_id()), ["length"], ["_row"], "_number")
    placed = numbered.withColumn("_place", F.arrow_udf(place, "sequence_id long, offset long")("length", "_number"))
    return placed.select(*stored.columns, "_place.sequence_id", "_place.offset")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves (sequence_id, ids) from packed pieces with their ``ids``; each holds at most its capacity."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 2048 tokens, each text ended by id 0; ids appear as their checksum."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), 2048, end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)
