"""Runs of lines that occurred before, found with a suffix array over line ids.

All documents' lines that are not blank form one long sequence, in document order.
Prefix doubling ranks every place of it by the lines that follow: the rank for 2k
lines comes from the ranks for k lines here and k lines further on. A rank names a
class of places that begin alike (in a sorted suffix array, an interval with a
common prefix of that length) by the first place in the class. Any shorter run is
covered by two overlapping ranked runs, so these classes show for a run of any
length where it occurred first. Places whose next lines are unique drop out at once,
and runs never cross the end of a document.

A run is deleted where it repeats an earlier one and has enough words. Testing, from
every line on and up to every line, the shortest run with enough words covers every
longest repeated run exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.words import SPACES, count_words, slices, text_spans
from murmuration.session import cut_lineage, ship_library
from murmuration.sources.tables import read_table


def _line_sequence(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines with a word, numbered (``place``) in document order.

    ``left``: lines from here to the end of the document. ``ahead`` and ``behind``:
    lines of the shortest run with ``min_words`` words that starts or ends here
    (0 if there is none).
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            texts = [(t or "").split("\n") for t in piece.column("text").to_pylist()]
            flat = list(itertools.chain(*texts))
            words = count_words(pa.array(flat, pa.string()))
            ends = np.cumsum([0, *map(len, texts)])
            columns: list[list] = [[], [], [], [], [], []]
            for row, (a, b) in enumerate(itertools.pairwise(ends.tolist())):
                own = np.flatnonzero(words[a:b])
                n = len(own)
                sums = np.concatenate([[0], np.cumsum(words[a:b][own])])
                ahead = np.searchsorted(sums, sums[:-1] + min_words) - np.arange(n)
                behind = np.arange(n) + 2 - np.searchsorted(sums, sums[1:] - min_words, "right")
                ahead[sums[-1] - sums[:-1] < min_words] = 0
                behind[sums[1:] < min_words] = 0
                for column, values in zip(columns, ([row] * n, range(n), n - np.arange(n), ahead, behind, [xxhash.xxh3_128_digest(flat[a + k]) for k in own.tolist()]), strict=True):
                    column.extend(values)
            at, *rest, digests = columns
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(at, pa.int64())), piece.column("text_hash").take(pa.array(at, pa.int64())), *(pa.array(c, pa.int32()) for c in rest), pa.array(digests, pa.binary())],
                ["doc_id", "text_hash", "line", "left", "ahead", "behind", "digest"],
            )

    given = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = given.mapInArrow(lines, f"doc_id {dict(given.dtypes)['doc_id']}, text_hash long, line int, left int, ahead int, behind int, digest binary").distinct()
    # documents stay whole, so the numbers of a document's lines follow each other
    ordered = found.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash", "line")
    return cut_lineage(ordered.withColumn("place", F.monotonically_increasing_id()))


def _ranked(places: DataFrame, *content: str) -> DataFrame:
    """Places whose ``content`` occurs more than once, with the first such place as ``rank``."""
    classes = cut_lineage(places.groupBy(*content).agg(F.min("place").alias("rank"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return places.join(classes, list(content)).drop(*content)


def _rank_table(sequence: DataFrame, longest: int) -> DataFrame:
    """``rank`` of each ``place`` for runs of ``width`` lines, for widths 1, 2, 4 and so on up to ``longest``."""
    level, width = cut_lineage(_ranked(sequence.select("place", "left", "digest"), "digest")), 1
    table = level.withColumn("width", F.lit(width))
    while 2 * width <= longest:
        further = level.select((F.col("place") - width).alias("place"), F.col("rank").alias("second"))
        both = level.where(F.col("left") >= 2 * width).withColumnRenamed("rank", "first").join(further, "place")
        level, width = cut_lineage(_ranked(cut_lineage(both), "first", "second")), 2 * width
        table = table.unionByName(level.withColumn("width", F.lit(width)))
    return table.drop("left")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines of ``docs`` (doc_id, text) with ``min_words`` words or more that occurred before.

    Returns doc_id, text_hash, line (the run's first, counting from 0 the lines
    that hold a word) and lines (how many). Runs overlap where a longer stretch
    is repeated; together they cover it exactly.
    """
    ship_library(docs.sparkSession)
    sequence = _line_sequence(docs, min_words)
    longest = sequence.agg(F.greatest(F.max("ahead"), F.max("behind"))).first()[0] or 0
    ranks = cut_lineage(_rank_table(sequence, longest))

    ahead = sequence.where("ahead > 0").select("place", F.col("ahead").alias("lines"), "doc_id", "text_hash", "line")
    behind = sequence.where("behind > 0").select(
        (F.col("place") - F.col("behind") + 1).alias("place"), F.col("behind").alias("lines"), "doc_id", "text_hash", (F.col("line") - F.col("behind") + 1).alias("line"),
    )
    width = F.expr("CAST(POW(2, LENGTH(BIN(lines)) - 1) AS INT)")  # the widest rank that fits
    runs = ahead.unionByName(behind).withColumn("width", width).join(ranks.withColumnRenamed("rank", "first"), ["place", "width"])
    ends = ranks.select((F.col("place") + F.col("width")).alias("end"), "width", F.col("rank").alias("second"))
    runs = cut_lineage(runs.withColumn("end", F.col("place") + F.col("lines")).join(ends, ["end", "width"]))
    content = ["lines", "first", "second"]
    origins = cut_lineage(runs.groupBy(*content).agg(F.min("place").alias("origin"), F.max("place").alias("latest")).where("latest > origin"))
    return runs.join(origins, content).where("place > origin").select("doc_id", "text_hash", "line", "lines")


def without_runs(text: str | None, runs: list[tuple[int, int]]) -> tuple[str | None, int]:
    """The text without the runs (first line and number of lines, counting lines with a word), and the lines removed.

    Blank lines inside a run go with it.
    """
    if not runs:
        return text, 0
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line.strip(SPACES)]
    gone = set(itertools.chain.from_iterable(range(filled[a], filled[a + n - 1] + 1) for a, n in runs))
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with every run of lines deleted that repeats an earlier one and has ``min_words`` words or more.

    Earlier means in a document of smaller doc_id or further up in the same one.
    Adds ``lines_removed`` (replacing a column of that name); other columns and
    all rows stay. A text that is a later copy as a whole becomes empty. Null and
    blank texts stay as they are. Rows without doc_id come first. Rows equal in
    doc_id and text count as one document and are cut alike.
    """
    found = repeated_runs(docs, min_words).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("line", "lines")).alias("runs"))
    cuts = found.select(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), "runs")
    kept = [c for c in docs.columns if c != "lines_removed"]
    packed = docs.select(F.struct(*kept).alias("row"), F.xxhash64("text").alias("text_hash"))
    joined = packed.join(cuts, F.col("row.doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash")), "left")

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        left, removed = [pa.array([], pa.string())], [pa.array([], pa.int32())]
        for span in text_spans(texts):
            some = zip(texts.slice(*span).to_pylist(), runs.slice(*span).to_pylist(), strict=True)
            done = [without_runs(t, [(r["line"], r["lines"]) for r in own or []]) for t, own in some]
            left.append(pa.array([t for t, _ in done], pa.string()))
            removed.append(pa.array([n for _, n in done], pa.int32()))
        return pa.StructArray.from_arrays([pa.concat_arrays(left), pa.concat_arrays(removed)], ["text", "removed"])

    done = joined.withColumn("cut", F.arrow_udf(cut, "text string, removed int")("row.text", "runs"))
    return done.select(*(F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in kept), F.col("cut.removed").alias("lines_removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without runs of 50 words or more that occurred before."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
