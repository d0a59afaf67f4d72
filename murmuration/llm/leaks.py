"""Passages of benchmark items in training documents, even when edited.

Three-word runs of the items that chance hardly brings together are seeds. Where a
document holds one, the item and the words around that place are aligned by the
Smith-Waterman algorithm, many places at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.words import mix, plain_words, slices
from murmuration.session import ship_library
from murmuration.sources.tables import read_table

SEED = 3
#: Runs that the frequencies of their words let expect so often in a million words are no seeds,
#: but the rarest quarter of an item's runs always are.
EXPECTED = 0.05
#: Bytes of benchmark text that are searched for in one pass over the documents.
PASS_BYTES = 32 << 20
MATCH, EDIT = 2, -1
#: Cost of a missing, added or changed word within a quote: at least two thirds of its words match.
QUOTE_EDIT = -4
#: Words that must match in any case: fewer in a row also meet by chance. Shorter items must occur whole.
EVIDENCE = 8
CELLS_AT_ONCE = 1 << 20
FILTER = np.uint64((1 << 22) - 1)


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SEED`` words; a run that crosses rows is found out by alignment."""
    n = len(words) - SEED + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(SEED):
        out = mix(out + words[k : k + n]) if n > 0 else out
    return out


@dataclass(frozen=True)
class Items:
    """Words of benchmark items and the seeds that lead to them, sorted by hash."""

    ids: list
    words: np.ndarray
    offsets: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray
    possible: np.ndarray


def _rarest_quarter(chance: np.ndarray, quote: int) -> np.ndarray:
    """For each run of an item, the chance up to which it is among the rarest quarter.

    In items of which a quote can be less than half, that is the rarest quarter of each
    stretch so short that every quote of ``quote`` words holds a whole one.
    """
    stretch = max(1, (quote - SEED + 2) // 2)
    parts = -(-len(chance) // stretch) if len(chance) + SEED - 1 > 2 * quote else 1
    return np.concatenate([np.full(len(p), np.quantile(p, 0.25)) for p in np.array_split(chance, parts)])


def choose_seeds(ids: list, words: np.ndarray, offsets: np.ndarray, frequency: dict[int, float], quote: int) -> Items:
    """Items with their rare runs; ``frequency`` is each word's share of all words of the documents."""
    shares = np.array([frequency.get(int(w), 0.0) for w in words])
    hashes, item, place, expected = [], [], [], []
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if b - a < SEED:
            continue
        chance = 1e6 * np.prod([shares[a + k : b - SEED + 1 + k] for k in range(SEED)], axis=0)
        rare = chance <= np.maximum(max(EXPECTED, np.quantile(chance, 0.25)), _rarest_quarter(chance, quote))
        hashes.append(_runs(words[a:b])[rare])
        place.append(np.flatnonzero(rare))
        item.append(np.full(rare.sum(), i))
    hashes, item, place = (np.concatenate(x) if x else np.empty(0, t) for x, t in ((hashes, np.uint64), (item, np.int64), (place, np.int64)))
    order = np.argsort(hashes, kind="stable")
    possible = np.zeros(int(FILTER) + 1, bool)
    possible[(hashes & FILTER).astype(np.int64)] = True
    return Items(ids, words, offsets, hashes[order], item[order], place[order], possible)


def align(texts: np.ndarray, items: np.ndarray, edit: int = EDIT) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row of ``texts`` with the same row of ``items``, and where in the text it ends.

    Rows are word hashes; 0 fills a text's row up and 1 an item's. ``edit`` is the score of each
    missing, added or changed word.
    """
    slope = (np.arange(texts.shape[1]) * edit).astype(np.int32)
    before = np.zeros((len(texts), texts.shape[1] + 1), np.int32)
    best, end = np.zeros(len(texts), np.int32), np.zeros(len(texts), np.int64)
    for k in range(items.shape[1]):
        here = np.where(texts == items[:, k : k + 1], np.int32(MATCH), np.int32(edit)) + before[:, :-1]
        np.maximum(here, before[:, 1:] + np.int32(edit), out=here)
        np.maximum(here, 0, out=here)
        here = np.maximum.accumulate(here - slope, axis=1) + slope  # gaps along the text
        at = here.argmax(axis=1)
        top = here[np.arange(len(here)), at]
        better = top > best
        best[better], end[better] = top[better], at[better]
        before[:, 1:] = here
    return best, end


def _fill(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, filler: int) -> np.ndarray:
    """Rows ``words[starts[i]:ends[i]]``, filled up to the longest."""
    place = starts[:, None] + np.arange((ends - starts).max(initial=1))
    return np.where(place < ends[:, None], words[np.minimum(place, len(words) - 1)], np.uint64(filler))


def find_items(words: np.ndarray, offsets: np.ndarray, items: Items, least: float, quote: int) -> list[tuple[int, int, float, int, int]]:
    """Row, item, similarity, first word and end word of each item that a row of texts holds or quotes."""
    runs = _runs(words)
    hits = np.flatnonzero(items.possible[(runs & FILTER).astype(np.int64)])
    first = np.searchsorted(items.seeds, runs[hits])
    each = np.searchsorted(items.seeds, runs[hits], "right") - first
    seed = np.repeat(first - np.cumsum(each) + each, each) + np.arange(each.sum())
    place, item = np.repeat(hits, each), items.seed_item[seed]
    row = np.searchsorted(offsets, place, "right") - 1
    sizes = np.diff(items.offsets)[item]
    margin = sizes // 4 + 4
    band = (place - items.seed_place[seed]) // margin  # hits of one copy share a band or two
    _, one_each = np.unique(np.stack([row, item, band]), axis=1, return_index=True)
    row, item, sizes, margin, band = (x[one_each] for x in (row, item, sizes, margin, band))
    starts = np.maximum((band - 1) * margin, offsets[row])
    ends = np.minimum((band + 2) * margin + sizes, offsets[row + 1])
    found: dict[tuple[int, int], tuple[float, int, int]] = {}
    order = np.argsort(sizes, kind="stable")
    at = 0
    while at < len(order):
        widest = 3 * sizes[order[at:]].max(initial=0) + 16 if at == 0 else widest
        some = order[at : at + max(1, CELLS_AT_ONCE // int(widest))]
        at += len(some)
        own = item[some]
        texts, wanted = _fill(words, starts[some], ends[some], 0), _fill(items.words, items.offsets[own], items.offsets[own + 1], 1)
        score, end = align(texts, wanted)
        near = score >= MATCH * np.maximum(least * sizes[some], np.minimum(sizes[some], EVIDENCE))
        quoted = ~near & (score >= MATCH * quote)
        if quoted.any():
            own_score, end[quoted] = align(texts[quoted], wanted[quoted], QUOTE_EDIT)
            quoted[quoted] = own_score >= MATCH * quote
        for kept, edit in ((near, EDIT), (quoted, QUOTE_EDIT)):
            if not kept.any():
                continue
            which, upto = some[kept], end[kept] + 1
            backward = _fill(words, starts[which], starts[which] + upto, 0)[:, ::-1]
            _, length = align(backward, _fill(items.words, items.offsets[item[which]], items.offsets[item[which] + 1], 1)[:, ::-1], edit)
            begin = starts[which] + backward.shape[1] - 1 - length
            for i, s, a, b in zip(which.tolist(), (score[kept] / (MATCH * sizes[which])).tolist(), begin.tolist(), (starts[which] + upto).tolist(), strict=True):
                key, shift = (int(row[i]), int(item[i])), int(offsets[row[i]])
                found[key] = max(found.get(key, (0.0, 0, 0)), (s, a - shift, b - shift))
    return [(*key, *value) for key, value in sorted(found.items())]


def _word_shares(docs: DataFrame, wanted: np.ndarray) -> dict[int, float]:
    """Share that each wanted word has of all words of ``docs``."""
    wanted = np.unique(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = 0, np.zeros(len(wanted) + 1, np.int64)
        for piece in slices(batches):
            words, _ = plain_words(piece.column("text"))
            total += len(words)
            at = np.searchsorted(wanted, words)
            counts += np.bincount(np.where(wanted[np.minimum(at, len(wanted) - 1)] == words, at, len(wanted)), minlength=len(wanted) + 1)
        if total:
            counts[-1] = total
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["word", "n"])

    if not len(wanted):
        return {}
    sums = {r["word"]: r["n"] for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = sums.pop(len(wanted), 1)
    return {int(wanted[w]): n / total for w, n in sums.items()}


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, quote: int = 30) -> DataFrame:
    """Items of ``benchmark`` (item_id, text) that ``docs`` (doc_id, text) hold or quote, one row per document and item.

    ``similarity`` is the alignment's score as a share of the item's own: each
    missing, added or changed word costs. Pairs of ``least`` or more are returned if at least eight
    words match or the item, when shorter, occurs whole; and those
    where the document quotes ``quote`` words of an item of any length; in an edited quote two
    more words must match for each edit. The passage is given by its ``first_word`` and
    ``end_word`` in the document, counting words that hold more than punctuation, and by
    their number, ``n_words``. Null and empty texts match nothing, nor do items of
    fewer than three words. Repeated rows of ``docs`` give repeated results;
    other columns are ignored. A benchmark of any size is searched in passes.
    """
    spark = docs.sparkSession
    ship_library(spark)
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(items.dtypes)['item_id']}, similarity double, first_word int, end_word int, n_words int"
    found = spark.createDataFrame([], schema)
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct().collect()
        words, offsets = plain_words(pa.array([r["text"] for r in some], pa.string()))
        wanted = choose_seeds([r["item_id"] for r in some], words, offsets, _word_shares(docs, words), quote)
        found = found.unionByName(_search(docs.select("doc_id", "text"), wanted, least, quote, schema))
    return found


def _search(docs: DataFrame, items: Items, least: float, quote: int, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            words, offsets = plain_words(piece.column("text"))
            if len(shared.value.seeds) and len(words) >= SEED:
                ids = piece.column("doc_id").to_pylist()
                found = find_items(words, offsets, shared.value, least, quote)
                rows = [(ids[row], shared.value.ids[item], similarity, first, end, end - first) for row, item, similarity, first, end in found]
                if rows:
                    columns = zip(*rows, strict=True)
                    kinds = (piece.schema.field("doc_id").type, None, pa.float64(), pa.int32(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "similarity", "first_word", "end_word", "n_words"])

    return docs.mapInArrow(search, schema)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the benchmark table that the documents table holds."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
