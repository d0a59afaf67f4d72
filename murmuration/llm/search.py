"""The documents that match each query best, of all documents.

Terms are divided among owners, rare terms first. For every block of documents the
queries travel together as one bundle that carries the scores gathered so far. It meets
the postings of one owner after another, each adding its terms' contributions, so scores
stay sparse until the common terms come last. Then the best documents are selected.
All scores are whole numbers, so no order of adding can change them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm.words import byte_words, hash_words, slices, text_bytes
from murmuration.operators.ranking import row_number_within
from murmuration.session import cut_lineage, ship_library
from murmuration.sources.tables import read_table

#: ASCII letters and digits, and all characters beyond ASCII.
IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: Queries that share a bundle.
GROUP = 256
#: Bits of the filter that tells which terms occur in queries.
FILTER_BITS = 1 << 22
#: Least weight of the terms of each owner but the last (5000: found in under 0.7 % of documents; 2000: in under 14 %).
OWNER_WEIGHTS = (5000, 2000)


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Terms in order: numbers, rows, and the distinct terms."""
    codes, rows, _, words = byte_words(*text_bytes(texts), IN_TERM)
    return codes, rows, words


def _filter_places(words: pa.Array) -> np.ndarray:
    return (hash_words(words) % np.uint64(FILTER_BITS)).astype(np.int64)


def _query_terms(queries: DataFrame) -> DataFrame:
    """team, slot, term, times (in the query) and place (its bit in the filter)."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            codes, rows, words = text_terms(piece.column("text"))
            both, times = np.unique(rows * max(1, len(words)) + codes, return_counts=True)
            row, code = both // max(1, len(words)), both % max(1, len(words))
            yield pa.RecordBatch.from_arrays([
                piece.column("team").take(pa.array(row)), piece.column("slot").take(pa.array(row)), words.take(pa.array(code)),
                pa.array(times, pa.int64()), pa.array(_filter_places(words)[code]),
            ], ["team", "slot", "term", "times", "place"])

    return queries.select("team", "slot", "text").mapInArrow(terms, "team long, slot int, term string, times long, place long")


def _postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The documents of each block, and where in it the wanted terms occur.

    A row without a term lists a block's documents by ascending id: ``docs``,
    ``at`` (empty), ``times`` (terms in each), ``found`` (documents with a term)
    and ``total`` (all their terms). A row with a term: ``at`` (places in that
    list), ``times`` (how often it occurs there) and ``found`` (how many they are).
    """
    kind = dict(docs.dtypes)["doc_id"]
    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_bits, block = np.unpackbits(bits.value), TaskContext.get().partitionId() << 32
        for piece in slices(batches):
            piece = piece.sort_by([("doc_id", "ascending")])  # nulls last
            codes, rows, words = text_terms(piece.column("text"))
            sizes = np.bincount(rows, minlength=piece.num_rows).astype(np.int32)
            asked = np.flatnonzero(held_bits[_filter_places(words)])
            number = np.full(len(words), -1)
            number[asked] = np.arange(len(asked))
            held = number[codes] >= 0
            both, times = np.unique(number[codes[held]] * piece.num_rows + rows[held], return_counts=True)
            at, times = (both % max(1, piece.num_rows)).astype(np.int32), times.astype(np.int32)
            ends = np.searchsorted(both, np.arange(len(asked) + 1) * piece.num_rows)
            spans = list(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
            n = 1 + len(asked)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, block)),
                pa.concat_arrays([pa.nulls(1, pa.string()), words.take(pa.array(asked))]),
                pa.array([piece.column("doc_id").to_pylist(), *[None] * len(asked)], pa.list_(piece.column("doc_id").type)),
                pa.array([b"", *(at[a:b].tobytes() for a, b in spans)], pa.binary()),
                pa.array([sizes.tobytes(), *(times[a:b].tobytes() for a, b in spans)], pa.binary()),
                pa.array([np.count_nonzero(sizes), *np.diff(ends)], pa.int64()),
                pa.array([len(codes), *[0] * len(asked)], pa.int64()),
            ], ["block", "term", "docs", "at", "times", "found", "total"])
            block += 1

    return docs.select("doc_id", "text").mapInArrow(index, f"block long, term string, docs array<{kind}>, at binary, times binary, found long, total long")


def search(queries: DataFrame, docs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each query (item_id, text), by how well they match.

    A term's weight is ``w = floor(1000 ln((2 N + 2) / (2 df + 1)))`` for N documents
    with a term and df with this one. A document of n terms, in which it occurs tf
    times, gains ``w (1000000000 tf div (1000 tf + 12 m))`` for each time it occurs
    in the query; m is 75 plus 25 times n over the mean, rounded down.

    Returns item_id, rank (from 1), doc_id and score. Documents without a common
    term score 0 and are left out. Ties go to the lower doc_id. Null and empty
    texts have no terms. Equal queries count once; queries that share an id but
    not a text are ranked one by one. Equal documents each have their rank.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    asked = row_number_within(queries.select("item_id", "text").distinct(), [], ["item_id", "text"], "number")
    asked = cut_lineage(asked.withColumns({"team": F.expr(f"(number - 1) DIV {GROUP}"), "slot": F.expr(f"CAST((number - 1) % {GROUP} AS INT)")}))
    terms = cut_lineage(_query_terms(asked))
    wanted = np.zeros((FILTER_BITS // 64, 64), np.uint8)
    for row in terms.groupBy(F.expr("place DIV 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")).alias("bits")).collect():
        wanted[row["word"]] = [row["bits"] >> k & 1 for k in range(64)]
    index = cut_lineage(_postings(docs, wanted.reshape(-1)))

    blocks = index.where("term IS NULL")
    n_docs, n_terms = blocks.agg(F.coalesce(F.sum("found"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (2 * F.sum("found") + 1)))
    owner = sum((F.col("weight") < w).cast("int") for w in OWNER_WEIGHTS)
    weights = index.where("term IS NOT NULL").groupBy("term").agg(weight.alias("weight")).where("weight > 0")
    teams = terms.groupBy("team", "term").agg(F.collect_list(F.struct("slot", "times")).alias("askers"))
    owned = cut_lineage(teams.join(weights, "term").withColumn("owner", owner))
    n_teams = (terms.agg(F.max("team")).first()[0] or 0) + 1

    kind = dict(docs.dtypes)["doc_id"]
    bundle = f"block long, team long, docs array<{kind}>, sizes binary, slot binary, at binary, score binary"
    travelling = blocks.select(
        "block", F.explode(F.expr(f"sequence(0L, {n_teams - 1}L)")).alias("team"), "docs", F.col("times").alias("sizes"),
        *(F.lit(b"").alias(c) for c in ("slot", "at", "score")),
    )

    def gather(bundles: pa.Table, postings: pa.Table) -> np.ndarray:
        """Scores of the block's documents (columns) for the team's queries (rows), the owner's terms added."""
        own = {c: bundles.column(c)[0].as_buffer() for c in ("sizes", "slot", "at", "score")}
        sizes = np.frombuffer(own["sizes"], np.int32).astype(np.int64)
        scores = np.zeros((GROUP, len(sizes)), np.int64)
        scores[np.frombuffer(own["slot"], np.int32), np.frombuffer(own["at"], np.int32)] = np.frombuffer(own["score"], np.int64)
        m = 75 + 25 * sizes * n_docs // max(1, n_terms)
        columns = (postings.column(c) for c in ("at", "times", "weight", "askers"))
        for at, times, w, askers in zip(*columns, strict=True):
            at, times = np.frombuffer(at.as_buffer(), np.int32), np.frombuffer(times.as_buffer(), np.int32).astype(np.int64)
            gain = w.as_py() * (1_000_000_000 * times // (1000 * times + 12 * m[at]))
            slots, repeats = (askers.values.field(k).to_numpy() for k in (0, 1))
            scores[np.ix_(slots, at)] += repeats[:, None] * gain
        return scores

    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        """Send the bundle on with the owner's contributions."""
        if not bundles.num_rows:
            return bundles
        scores = gather(bundles, postings)
        slot, at = np.nonzero(scores)
        for name, values in (("slot", slot.astype(np.int32)), ("at", at.astype(np.int32)), ("score", scores[slot, at])):
            bundles = bundles.set_column(bundles.schema.get_field_index(name), name, pa.array([values.tobytes()], pa.binary()))
        return bundles

    def select(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        """The last owner's contributions, then the block's best documents for each query."""
        names = ["team", "slot", "doc_id", "score"]
        if not bundles.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), bundles.column("docs").type.value_type, pa.int64())], names)
        scores = gather(bundles, postings)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
        slot = np.repeat(np.arange(GROUP, dtype=np.int32), best.shape[1])
        score = np.take_along_axis(scores, best, 1).reshape(-1)
        held = score > 0
        listed = bundles.column("docs")[0].values.take(pa.array(best.reshape(-1)[held]))
        team = bundles.column("team")[0].as_py()
        return pa.table([pa.array(np.full(len(listed), team)), pa.array(slot[held]), listed, pa.array(score[held])], names)

    key = ["block", "team"]
    for k in range(len(OWNER_WEIGHTS) + 1):
        postings = index.where("term IS NOT NULL").select(F.col("block").alias("block"), "term", "at", "times").join(owned.where(F.col("owner") == k).drop("owner"), "term")
        last = k == len(OWNER_WEIGHTS)
        travelling = travelling.groupBy(*key).cogroup(postings.drop("term").groupBy(*key)).applyInArrow(select if last else visit, f"team long, slot int, doc_id {kind}, score long" if last else bundle)

    order = Window.partitionBy("team", "slot").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = travelling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked, ["team", "slot"]).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
