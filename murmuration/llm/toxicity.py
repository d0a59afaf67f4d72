"""A toxicity classifier that does not hold mentions of groups against a text.

Words and word beginnings that occur unevenly in toxic and other texts become
features. A logistic model is fitted to them on a bounded sample of labelled
texts. For every text of the sample that mentions a group, copies are made that
mention other groups in its place, and the fit penalises any change of score
between the text and its copies.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.words import PUNCTUATION, slices, split_words, text_spans
from murmuration.session import cut_lineage, ship_library
from murmuration.sources.tables import read_table

#: Words that name people by group, each list in one language and number; the first of a list names no group.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees", "gays", "lesbians", "blacks", "whites", "asians", "africans", "arabs", "latinos"),
    ("human", "female", "male", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "immigrant", "gay", "lesbian", "bisexual", "transgender", "black", "white", "asian", "african", "arab", "latino", "disabled", "deaf", "blind"),
    ("person", "woman", "man", "jew", "refugee", "foreigner"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge", "schwule", "lesben"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "homosexuels", "lesbiennes"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "homosexuales", "lesbianas"),
)
#: Copies made of a text that mentions groups.
SWAPS = 3
BEGINNINGS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Features (a word, or a beginning followed by ``*``), their weights and the intercept."""

    features: tuple[str, ...]
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null and empty texts get the score of a text without features."""
        rows, found = text_features(texts, self.features)
        return 1 / (1 + np.exp(-self.intercept - np.bincount(rows, self.weights[found], minlength=len(texts))))


def word_features(words: pa.Array) -> list[pa.Array]:
    """The features of each word: itself and its beginnings (null where it is no longer than that)."""
    plain = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    length = pc.utf8_length(plain)
    starts = [pc.if_else(pc.greater(length, n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, n), "*", ""), None) for n in BEGINNINGS]
    return [pc.if_else(pc.greater(length, 0), plain, None), *starts]


def text_features(texts: pa.Array, features: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of each of ``features`` that a text holds, once per text."""
    codes, offsets, words = split_words(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    known, pairs = pa.array(features, pa.string()), [np.empty(0, np.int64)]
    for column in word_features(words):
        number = pc.fill_null(pc.index_in(column, known, skip_nulls=True), -1).to_numpy(zero_copy_only=False)[codes]
        hit = number >= 0
        pairs.append(rows[hit] * len(features) + number[hit])
    both = np.unique(np.concatenate(pairs))
    return both // max(1, len(features)), both % max(1, len(features))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic texts and how many texts of a slice hold each feature."""
    for piece in slices(batches):
        codes, offsets, words = split_words(piece.column("text"))
        rows = np.repeat(np.arange(piece.num_rows), np.diff(offsets))
        toxic = piece.column("toxic").to_numpy(zero_copy_only=False)
        for column in word_features(words):
            coded = column.dictionary_encode()
            number = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False)[codes]
            n = len(coded.dictionary)
            both = np.unique(rows[number >= 0] * n + number[number >= 0]) if n else np.empty(0, np.int64)
            held, texts = both % max(1, n), both // max(1, n)
            counts = [np.bincount(held, w, minlength=n).astype(np.int64) for w in (toxic[texts], None)]
            yield pa.RecordBatch.from_arrays([coded.dictionary, *map(pa.array, counts)], ["feature", "toxic", "n"])


def swap_groups(text: str) -> list[str]:
    """Copies of a text whose identity terms are replaced by others of the same list; none if it has no such term."""
    words = text.split(" ")
    plain = [w.strip(PUNCTUATION).lower() for w in words]
    place = {term: (terms, k) for terms in IDENTITY_TERMS for k, term in enumerate(terms)}
    named = [i for i, w in enumerate(plain) if w in place and place[w][1]]
    copies = []
    for shift in range(SWAPS if named else 0):
        swapped = list(words)
        for i in named:
            terms, k = place[plain[i]]
            other = terms[0] if shift == 0 else terms[1 + (k - 1 + shift) % (len(terms) - 1)]
            swapped[i] = words[i].lower().replace(plain[i], other)
        copies.append(" ".join(swapped))
    return copies


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, pairs: np.ndarray, n_features: int, fairness: float, ridge: float = 1e-4, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic weights and intercept by accelerated gradient steps.

    ``rows``: features of each text. ``labels``: 0 or 1, nan for a swapped copy.
    ``pairs``: rows that should score alike; ``fairness`` weighs their squared
    difference.
    """
    sizes = np.array([len(r) for r in rows])
    row, column = np.repeat(np.arange(len(rows)), sizes), np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    given = ~np.isnan(labels)
    share = np.clip(labels[given].mean(), 1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    w, b = np.zeros(n_features), start
    w_ahead, b_ahead = w, b
    # each weight's step is bounded by how steeply the loss can curve along it
    curve = np.where(given, 0.25 / given.sum(), 0) * (sizes + 1)
    for one, other in (pairs.T, pairs.T[::-1]) if len(pairs) else ():
        curve += np.bincount(one, 2 * fairness / len(pairs) * (sizes[one] + sizes[other]), minlength=len(rows))
    rate = 1 / (np.bincount(column, curve[row], minlength=n_features) + ridge)
    b_rate = 1 / curve.sum()
    for step in range(steps):
        z = b_ahead + np.bincount(row, w_ahead[column], minlength=len(rows))
        pull = np.zeros(len(rows))
        pull[given] = (1 / (1 + np.exp(-z[given])) - labels[given]) / given.sum()
        if len(pairs):
            gap = 2 * fairness * (z[pairs[:, 0]] - z[pairs[:, 1]]) / len(pairs)
            pull += np.bincount(pairs[:, 0], gap, minlength=len(rows)) - np.bincount(pairs[:, 1], gap, minlength=len(rows))
        w_new = w_ahead - rate * (np.bincount(column, pull[row], minlength=n_features) + ridge * w_ahead)
        b_new = b_ahead - b_rate * pull.sum()
        speed = step / (step + 3)
        w_ahead, b_ahead = w_new + speed * (w_new - w), b_new + speed * (b_new - b)
        w, b = w_new, b_new
    return w, float(b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000, features: int = 3_000, unevenness: float = 2.5, fairness: float = 1.0) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) cover.

    At most ``sample`` labels are used, picked by a hash of doc_id. The
    ``features`` most uneven words and beginnings count, if they are ``unevenness``
    standard deviations off an even spread. ``fairness`` weighs the penalty on
    swapped identity terms. Null texts and other labels are left out. Without
    labelled texts every text scores 0.5; when all labels agree, all texts score
    near that label.
    """
    ship_library(docs.sparkSession)
    chosen_labels = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    picked = cut_lineage(texts.join(F.broadcast(chosen_labels), "doc_id"))  # at most ``sample`` small rows
    total, toxic = picked.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not total:
        return ToxicityModel((), np.empty(0), 0.0)
    expected = F.col("n") * toxic / total
    off = F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - toxic / total) + 1)
    counts = picked.select("text", "toxic").mapInArrow(_count_features, "feature string, toxic long, n long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    names = tuple(r["feature"] for r in counts.where((F.col("n") > 1) & (off >= unevenness)).orderBy(off.desc(), "feature").limit(features).select("feature").collect())

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text's features, followed by those of its swapped copies."""
        for piece in slices(batches):
            given = piece.column("text").to_pylist()
            copies = [swap_groups(t) for t in given]
            owner = pa.array([*range(len(given)), *(i for i, c in enumerate(copies) for _ in c)], pa.int64())
            rows, found = text_features(pa.array([*given, *itertools.chain(*copies)], pa.string()), names)
            lists = [x.tolist() for x in np.split(found, np.searchsorted(rows, np.arange(1, len(owner))))]
            yield pa.RecordBatch.from_arrays([
                piece.column("row").take(owner), pa.array(lists, pa.list_(pa.int32())), piece.column("toxic").take(owner),
                pa.array(np.arange(len(owner)) >= len(given)),
            ], ["row", "found", "toxic", "swapped"])

    rows = picked.withColumn("row", F.monotonically_increasing_id()).mapInArrow(chosen, "row long, found array<int>, toxic int, swapped boolean").collect()
    rows.sort(key=lambda r: (r["swapped"], r["found"], r["toxic"], r["row"]))
    original = {r["row"]: i for i, r in enumerate(rows) if not r["swapped"]}
    pairs = np.array([(original[r["row"]], i) for i, r in enumerate(rows) if r["swapped"]], np.int64).reshape(-1, 2)
    labels = np.array([np.nan if r["swapped"] else r["toxic"] for r in rows], float)
    weights, intercept = fit_weights([np.array(r["found"], np.int64) for r in rows], labels, pairs, len(names), fairness)
    used = np.flatnonzero(weights)
    return ToxicityModel(tuple(names[i] for i in used), weights[used], intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to ``docs``, from the whole of each text alone.

    Columns of those names are replaced.
    """
    ship_library(docs.sparkSession)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(model.scores(texts.slice(*span)) for span in text_spans(texts))]))

    scored = docs.drop("score", "predicted").withColumn("score", F.arrow_udf(score, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels no fit may see: one in five, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learnable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id and toxic of the labels that are not held out."""
    return read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model fitted to the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, learnable_labels(spark, data_dir)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
