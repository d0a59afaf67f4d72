"""Phrases whose words occur together far more often than apart.

Most runs of words occur once or twice, so counting them all by their text would move
several times the corpus. A first pass deals hashed runs out to hash partitions, and each
keeps one mergeable Misra-Gries summary. Its capacity exceeds the partition's occurrences
divided by the threshold, so whatever it drops is too rare to count. The second pass counts
the survivors exactly, by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm.words import byte_words, hash_words, mix, slices, text_bytes
from murmuration.session import cut_lineage, ship_library
from murmuration.sources.tables import read_table

IS_STOP = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
IN_WORD = ~IS_STOP & ~np.isin(np.arange(256), list(b" \t"))

#: Capacity of a summary over the least that loses nothing: the more, the fewer rare runs survive.
SLACK = 4
#: Bits of the filter that carries the survivors to the second pass (16 MB, whatever the corpus).
FILTER_BITS = 1 << 27
#: Parts over which joins on single words are spread, as one word may begin a large share of all phrases.
SALTS = 8


def phrase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Words in lower case (A-Z only), in order: their numbers, rows and pieces, and the distinct words.

    Words stand between blanks; pieces end at punctuation, line breaks and the text's end.
    """
    data, at = text_bytes(texts)
    codes, rows, places, words = byte_words(data, at, IN_WORD)
    return codes, rows, rows + np.cumsum(IS_STOP[data])[places], words


def phrase_hashes(codes: np.ndarray, rows: np.ndarray, pieces: np.ndarray, words: pa.Array, langs: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: where phrases of so many words begin, and their hashes, which differ by language."""
    own = hash_words(words)[codes]
    hashes, starts = mix(own + hash_words(langs)[rows]), np.arange(len(codes))
    yield starts, hashes
    for n in range(1, longest):
        within = starts[: np.searchsorted(starts, len(codes) - n)]
        on = pieces[within + n] == pieces[within]
        starts, hashes = within[on], hashes[: len(within)][on]
        hashes = mix(hashes + own[starts + n])
        yield starts, hashes


class Summary:
    """A Misra-Gries summary: keys with counts that are short of the truth by at most ``lost``."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.lost, self.added = capacity, 0, 0
        self.keys, self.counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in another summary or exact counts."""
        self.keys.append(keys)
        self.counts.append(counts)
        self.added += len(keys)
        if self.added > self.capacity:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Bring it down to its capacity; returns keys and counts."""
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1)) if len(keys) else np.empty(0, np.int64)
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(keys) else counts
        if len(keys) > self.capacity:
            cut = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.lost += int(cut)
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts, self.added = [keys], [counts], 0
        return keys, counts


def filter_places(keys: np.ndarray, region: int) -> list[np.ndarray]:
    """The two bits that stand for each 32-bit key among the ``region`` bits of its partition."""
    keys = keys.astype(np.uint64)
    scrambled = keys * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)
    return [(k * np.uint64(region) >> np.uint64(32)).astype(np.int64) for k in (keys, scrambled)]


def survivors(docs: DataFrame, min_count: int, longest: int) -> np.ndarray:
    """A filter that lets every phrase pass that occurs ``min_count`` times or more in a language, and few others.

    One row of bytes per hash partition; there are as many as shuffle partitions.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    region = max(8, FILTER_BITS // parts // 8 * 8)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs of each slice by partition (those that repeat come first), then how many each partition got."""
        mass = np.zeros(parts, np.int64)
        for piece in slices(batches):
            given = phrase_words(piece.column("text"))
            found = np.concatenate([h for _, h in phrase_hashes(*given, piece.column("lang"), longest)])
            hashes, counts = np.unique(found, return_counts=True)
            part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            ends = np.searchsorted(part, np.arange(parts + 1))
            mass += np.add.reduceat(np.append(counts, 0), ends[:-1]) * (np.diff(ends) > 0)
            keys = hashes.astype(np.uint32)
            rows = []
            for k in np.flatnonzero(np.diff(ends)):
                own, n = keys[ends[k] : ends[k + 1]], counts[ends[k] : ends[k + 1]]
                rows.append((k, None, np.concatenate([own[n > 1], own[n == 1]]).tobytes(), n[n > 1].astype(np.int64).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), KINDS, strict=True)] if rows else [pa.array([], t) for t in KINDS], NAMES)
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(mass), pa.nulls(parts, pa.binary()), pa.nulls(parts, pa.binary())], NAMES)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the summaries of each partition; its occurrences come first and set the capacity."""
        part, mass, summary = None, 0, None

        def finish() -> pa.RecordBatch:
            bits = np.zeros(region, bool)
            if summary:
                keys, counts = summary.settle()
                for place in filter_places(keys[counts + summary.lost >= min_count], region):
                    bits[place] = True
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["part", "bits"])

        for batch in batches:
            for row in range(batch.num_rows):
                k, n, keys, counts = (batch.column(c)[row] for c in NAMES)
                if k.as_py() != part:
                    if part is not None:
                        yield finish()
                    part, mass, summary = k.as_py(), 0, None
                if n.is_valid:
                    mass += n.as_py()
                    continue
                summary = summary or Summary(SLACK * (mass // min_count + 1))
                own, repeated = np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.int64)
                summary.add(own, np.concatenate([repeated, np.ones(len(own) - len(repeated), np.int64)]))
        if part is not None:
            yield finish()

    dealt = docs.mapInArrow(summaries, "part int, mass long, keys binary, counts binary").repartitionById(parts, F.col("part"))
    merged = dealt.sortWithinPartitions("part", F.col("mass").isNull()).mapInArrow(merge, "part int, bits binary")
    bits = np.zeros((parts, region // 8), np.uint8)
    for row in merged.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


NAMES = ["part", "mass", "keys", "counts"]
KINDS = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]


def frequent_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4) -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words that occur ``min_count`` times or more in a language.

    ``docs`` has the columns text and lang; a null lang counts as ``und``, null
    texts have no words. Overlapping occurrences count, and none crosses
    punctuation or a line's end. Returns lang, words (how many), phrase (joined by
    spaces) and n. The row with 0 words and a null phrase counts all words.
    """
    spark = docs.sparkSession
    ship_library(spark)
    given = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bits = spark.sparkContext.broadcast(survivors(given, min_count, longest))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing = bits.value
        parts, region = len(passing), passing.shape[1] * 8
        flat = passing.reshape(-1)
        for piece in slices(batches):
            langs = piece.column("lang")
            codes, rows, pieces, words = phrase_words(piece.column("text"))
            coded = langs.dictionary_encode()
            total = np.bincount(coded.indices.to_numpy(zero_copy_only=False)[rows], minlength=len(coded.dictionary))
            yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(np.zeros(len(total), np.int32)), pa.nulls(len(total), pa.string()), pa.array(total, pa.int64())], OUT)
            for n, (starts, hashes) in enumerate(phrase_hashes(codes, rows, pieces, words, langs, longest), 1):
                base = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64) * region
                held = np.ones(len(hashes), bool)
                for place in filter_places(hashes.astype(np.uint32), region):
                    place += base
                    held &= (flat[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
                _, first, times = np.unique(hashes[held], return_index=True, return_counts=True)
                at = starts[held][first]
                phrase = pc.binary_join_element_wise(*(words.take(pa.array(codes[at + k])) for k in range(n)), " ")
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(rows[at])), pa.array(np.full(len(at), n, np.int32)), phrase, pa.array(times, pa.int64())], OUT)

    counted = given.mapInArrow(count, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= min_count) | (F.col("words") == 0))


OUT = ["lang", "words", "phrase", "n"]


def _part(first: str, count: str) -> F.Column:
    return F.expr(f"array_join(slice(w, {first}, {count}), ' ')")


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language of ``docs`` (lang, text) that belong together most.

    A phrase that occurs ``a`` times is cut in two where that speaks least for it:
    with ``l`` and ``r`` occurrences of its parts, its score is 2000000 a / (l + r),
    rounded down. Of equal cuts the first counts. Phrases that mostly (80 %)
    occur inside one longer phrase are left out. Returns lang, rank, phrase, a, l,
    r, n (the language's words) and score. Ties go to the more frequent phrase,
    then by the phrase's bytes.
    """
    found = cut_lineage(frequent_phrases(docs, min_count, longest))
    candidates = found.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumns({"first": _part("1", "k"), "rest": _part("k + 1", "words - k")}).drop("w")
    known = found.where(F.col("words").between(1, longest - 1)).withColumn("salt", F.explode(F.expr(f"IF(words = 1, sequence(0, {SALTS - 1}), array(0))")))
    for part, count in (("first", "l"), ("rest", "r")):
        own = known.select("lang", F.col("phrase").alias(part), "salt", F.col("n").alias(count))
        salt = F.when(F.instr(part, " ") > 0, 0).otherwise(F.expr(f"pmod(hash(phrase), {SALTS})"))
        cuts = cuts.withColumn("salt", salt).join(own, ["lang", part, "salt"]).drop("salt", part)
    score = F.expr("(CAST(a AS DECIMAL(19)) * 2000000) DIV (CAST(l AS DECIMAL(19)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(w, i, m), ' '))))")
    inside = candidates.where("words > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = scored.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR CAST(longer AS DECIMAL(19)) * 100 < CAST(a AS DECIMAL(19)) * 80")

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = apart.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.expr(f"pmod(hash(phrase), {parts})").alias("part"))
    for group in (["lang", "part"], ["lang"]):  # a language's phrases are first thinned out in parts
        best = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        listed = listed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = found.where("words = 0").select("lang", "n")
    return listed.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents table."""
    return collocations(read_table(spark, data_dir, "documents"))
