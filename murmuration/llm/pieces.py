"""SentencePiece encoding with the n best segmentations, and decoding.

No piece of the vocabulary goes on into the next word, so a text's lattice of pieces
falls apart into units (spaces and the word after them). The best way through every
distinct unit is found for many units at once; the same pass tells how much the
second-best way loses. The n best segmentations of a text can only differ in the
n - 1 units that lose least. For these, A* search walks the lattice backwards, and
the forward Viterbi scores tell it exactly what the rest of each way will cost.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from murmuration.llm.words import mix, slices
from murmuration.session import ship_library
from murmuration.sources.tables import read_table

SPACE = "▁"  # how pieces write a space
#: A text's own U+2581 is kept apart, so that decoding gives it back.
OWN_MARK = 0x110000
UNITS_AT_ONCE = 10_000
#: A text's lattice takes many times its size, so fewer texts are held at once.
TEXT_BYTES = 2 << 20
SLOTS = 20
STEP = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.float32(-1e30)
UNITS_OF_SCORE = 1 << 20

Way = tuple[float, tuple[int, ...]]


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Scores of pieces as log probabilities.

    A merge vocabulary lists its pieces by rank, not by probability; then the
    law of Zipf and Mandelbrot turns the place in the list into one.
    """
    if scores.min(initial=0) > -100:
        return scores
    weights = 1 / (np.arange(len(scores)) + 2.7)
    return np.log(weights / weights.sum())


class PieceModel:
    """Segments text by one SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.byte_ids = [i for i in range(size) if processor.is_byte(i)]
        normal = [i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
        names = [processor.id_to_piece(i) for i in normal]
        scores = log_probabilities(np.array([processor.get_score(i) for i in normal]))
        self.byte_score = float(scores.min()) - 1
        self.known = dict(zip(names, zip(normal, scores.tolist(), strict=True), strict=True))
        self.longest = max(map(len, names))
        self.parts = [b""] * size
        for i, name in zip(normal, names, strict=True):
            self.parts[i] = name.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids):
            self.parts[i] = bytes([value])
        self.scores = np.zeros(size, np.float32)
        self.scores[normal] = scores
        self._index_prefixes()
        self.best_ways = functools.lru_cache(20_000)(self._best_ways)

    def _index_prefixes(self) -> None:
        """Hash tables of all beginnings of pieces; each next table holds what found its slot taken."""
        found: dict[int, int] = {}
        for name, (i, _) in self.known.items():
            value = np.zeros(1, np.uint64)
            for k, char in enumerate(name, 1):
                value = mix(value * STEP + np.uint64(ord(char)))
                key = int(value[0])
                found[key] = i if k == len(name) else found.get(key, -1)
        self.hashes = np.array([0, *found], np.uint64)
        self.piece = np.array([-1, *found.values()], np.int32)
        self.tables, left = [], np.arange(1, len(self.hashes), dtype=np.int32)
        while len(left):
            table = np.zeros(1 << SLOTS, np.int32)
            slots = self._slot(self.hashes[left], len(self.tables))
            table[slots] = left
            left = left[table[slots] != left]
            self.tables.append(table)

    @staticmethod
    def _slot(hashes: np.ndarray, table: int) -> np.ndarray:
        return ((hashes >> np.uint64(SLOTS * table)) & np.uint64((1 << SLOTS) - 1)).astype(np.int64)

    def _edges(self, chars: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, first character and id of all pieces in ``chars``; ``room``: characters up to the unit's end."""
        at, value = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        for length in range(1, self.longest + 1):
            inside = room[at] >= length
            at, value = at[inside], value[inside]
            value = mix(value * STEP + chars[at + length - 1])
            entry = np.zeros(len(at), np.int32)
            for k, table in enumerate(self.tables):
                seen = table[self._slot(value, k)]
                entry = np.where(self.hashes[seen] == value, seen, entry)
            ids = self.piece[entry]
            yield length, at[ids >= 0], ids[ids >= 0]
            at, value = at[entry > 0], value[entry > 0]

    def _segment_some(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, ids per unit, best score and loss of the second-best way of units in order of falling length."""
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        n, starts = len(chars), np.cumsum(sizes) - sizes
        room = np.repeat(starts + sizes, sizes) - np.arange(n)
        bytes_of = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000).astype(np.int64)
        plain = np.where(chars == ord(SPACE), np.uint32(OWN_MARK), chars)
        plain = np.where(plain == ord(" "), np.uint32(ord(SPACE)), plain).astype(np.uint64)
        score = np.full((self.longest, n), NEVER, np.float32)
        piece = np.full((self.longest, n), -1, np.int32)
        for length, at, ids in self._edges(plain, room):
            score[length - 1, at], piece[length - 1, at] = self.scores[ids], ids
        spelt = piece[0] < 0
        score[0, spelt] = self.byte_score * bytes_of[spelt]

        # node starts[u] + u + k lies before character k of unit u
        nodes = starts + np.arange(len(units))
        forward, backward = np.full(n + len(units), NEVER, np.float32), np.full(n + len(units), NEVER, np.float32)
        length_to = np.zeros(n + len(units), np.int8)
        forward[nodes] = backward[nodes + sizes] = 0
        longer = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0) + 1), "right")  # units of this length or more
        for k in range(1, len(longer)):
            own = slice(0, longer[k])
            for length in range(1, min(k, self.longest) + 1):
                total = forward[nodes[own] + k - length] + score[length - 1, starts[own] + k - length]
                better = total > forward[nodes[own] + k]
                forward[nodes[own][better] + k], length_to[nodes[own][better] + k] = total[better], length
                node = nodes[own] + sizes[own] - k
                backward[node] = np.maximum(backward[node], backward[node + length] + score[length - 1, starts[own] + sizes[own] - k])

        on_path = np.zeros(n, np.int8)  # length of the best way's piece that starts here
        unit, at = np.arange(len(units)), sizes.copy()
        while len(unit):
            step = length_to[nodes[unit] + at]
            at = at - step
            on_path[starts[unit] + at] = step
            unit, at = unit[at > 0], at[at > 0]
        best = forward[nodes + sizes]
        owner = np.repeat(np.arange(len(units)), sizes)
        loss = np.full(n, -NEVER, np.float32)
        for length in range(1, self.longest + 1):
            at = np.flatnonzero((score[length - 1] > NEVER) & (on_path != length))
            loss[at] = np.minimum(loss[at], best[owner[at]] - forward[at + owner[at]] - score[length - 1, at] - backward[at + owner[at] + length])
        second = np.minimum.reduceat(loss, starts) if n else loss

        at = np.flatnonzero(on_path)
        ids = piece[on_path[at] - 1, at]
        counts = np.where(ids < 0, bytes_of[at], 1)
        out = np.repeat(ids, counts)
        if (out < 0).any():
            text = "".join(map(chr, chars[at[ids < 0]].tolist())).encode("utf-8", "surrogatepass")
            out[out < 0] = np.array(self.byte_ids, np.int32)[np.frombuffer(text, np.uint8)]
        return out, np.bincount(owner[at], counts, minlength=len(units)).astype(np.int64), best, second

    def segment(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the best way through each distinct unit, where each unit's ids start, its score, and what the second-best way loses."""
        order = sorted(range(len(units)), key=lambda i: -len(units[i]))
        found = [self._segment_some([units[i] for i in order[a : a + UNITS_AT_ONCE]]) for a in range(0, len(order), UNITS_AT_ONCE)]
        ids, sizes, best, second = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, t) for k, t in enumerate((np.int32, np.int64, np.float32, np.float32)))
        place = np.argsort(np.array(order, np.int64))
        return ids, np.stack([np.cumsum(sizes) - sizes, sizes])[:, place], best[place], second[place]

    def _best_ways(self, unit: str, n: int) -> list[Way]:
        """The ``n`` best ways through one unit, best first, by A* from its end.

        Scores are whole numbers here, so that equal ways are equal however they add up.
        """
        text = unit.replace(SPACE, chr(0x10FFFF)).replace(" ", SPACE)
        into: list[list[tuple[int, int, tuple[int, ...]]]] = [[] for _ in range(len(text) + 1)]
        forward = [0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                if text[start:end] in self.known:
                    i, score = self.known[text[start:end]]
                    into[end].append((start, round(score * UNITS_OF_SCORE), (i,)))
            if text[end - 1] not in self.known:
                spelt = tuple(self.byte_ids[b] for b in unit[end - 1].encode("utf-8", "surrogatepass"))
                into[end].append((end - 1, round(self.byte_score * len(spelt) * UNITS_OF_SCORE), spelt))
            forward[end] = max(forward[start] + score for start, score, _ in into[end])
        found: list[Way] = []
        turns = itertools.count(0, -1)  # among equal ways, go on with the latest
        waiting: list[tuple] = [(-forward[-1], next(turns), len(text), 0, None)]
        while waiting and len(found) < n:
            total, _, at, behind, rest = heapq.heappop(waiting)
            if at == 0:
                ids = []
                while rest:
                    own, rest = rest
                    ids += own
                found.append((-total / UNITS_OF_SCORE, tuple(ids)))
            for start, score, own in into[at]:
                heapq.heappush(waiting, (-(forward[start] + score + behind), next(turns), start, score + behind, (own, rest)))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.parts.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@functools.lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """One model per Python worker, kept between tasks."""
    return PieceModel(model)


def split_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Units of each text, after the space that SentencePiece puts first: unit numbers, row offsets, distinct units."""
    texts = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "")
    held = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")[0].as_py()
    cut = next(c for c in map(chr, itertools.chain(range(1, 9), range(0xE000, 0xF8FF))) if c not in held)
    marked = pc.replace_substring(pc.replace_substring_regex(texts, "([^ ]) ", f"\\1{cut} "), "\n", f"{cut}\n{cut}")
    lists = pc.split_pattern(marked, cut)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    coded = flat.filter(filled).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), before[lists.offsets.to_numpy()], coded.dictionary.to_pylist()


def combine_ways(options: list[list[Way]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` least losses over one choice per unit, each with the choices (0: the unit's best way)."""
    combined: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for ways in options:
        combined = heapq.nsmallest(n, ((loss + ways[0][0] - w[0], (*choice, k)) for loss, choice in combined for k, w in enumerate(ways)))
    return combined


def _encode_rows(model: PieceModel, texts: pa.Array, n_best: int) -> Iterator[dict]:
    codes, offsets, units = split_units(texts)
    ids, (starts, sizes), best, second = model.segment(units)
    unit_ends = np.concatenate([[0], np.cumsum(sizes[codes])])
    flat = ids[np.repeat(starts[codes] - unit_ends[:-1], sizes[codes]) + np.arange(unit_ends[-1])]
    totals = np.concatenate([[0], np.cumsum(best[codes], dtype=np.float64)])
    for text, (a, b) in zip(texts, itertools.pairwise(offsets.tolist()), strict=True):
        own, losses = codes[a:b], second[codes[a:b]]
        near = np.sort(np.argsort(losses, kind="stable")[: n_best - 1])
        ways = []
        for k in near:
            taken = tuple(ids[starts[own[k]] : starts[own[k]] + sizes[own[k]]].tolist())
            ways.append(sorted(model.best_ways(units[own[k]], n_best), key=lambda way: way[1] != taken))  # the one taken first
        score = totals[b] - totals[a]
        first = unit_ends[a]
        others = [
            {"score": score - loss, "changes": [
                {"start": int(unit_ends[a + k] - first), "length": int(sizes[own[k]]), "ids": ways[j][c][1]} for j, (k, c) in enumerate(zip(near, choice, strict=True)) if c
            ]} for loss, choice in combine_ways(ways, n_best)[1:]
        ]
        found = flat[first : unit_ends[b]]
        yield {"ids": found, "score": score, "others": others, "restored": model.decode(found.tolist()) == (text.as_py() or "")}


ENCODED = "ids array<int>, score double, others array<struct<score: double, changes: array<struct<start: int, length: int, ids: array<int>>>>>, restored boolean"


def encode_pieces(docs: DataFrame, model_path: str | None = None, n_best: int = 4) -> DataFrame:
    """Encode ``docs`` (doc_id, text; other columns are dropped), one row per document.

    * ``ids``, ``score``: the best segmentation and its log probability;
    * ``others``: the next ``n_best`` - 1, best first, as what they change: ``length`` ids from ``start`` on become
      ``ids``. There are fewer where the text has fewer segmentations;
    * ``restored``: whether decoding ``ids`` gives the text.

    Null and empty texts hold one space, which SentencePiece puts before every text. ``model_path`` defaults to
    the merge model in the folder that TOKENIZER_DIR names.
    """
    ship_library(docs.sparkSession)
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())})
        other = pa.struct({"score": pa.float64(), "changes": pa.list_(change)})
        for piece in slices(batches, TEXT_BYTES):
            rows = list(_encode_rows(piece_model(model), piece.column("text"), n_best))
            ends = np.cumsum([0, *(len(r["ids"]) for r in rows)])
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([r["ids"] for r in rows]), pa.int32())),
                pa.array([r["score"] for r in rows]), pa.array([r["others"] for r in rows], pa.list_(other)), pa.array([r["restored"] for r in rows]),
            ], ["doc_id", "ids", "score", "others", "restored"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, {ENCODED}")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of every document."""
    return encode_pieces(read_table(spark, data_dir, "documents"))
