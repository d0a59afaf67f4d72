"""From raw documents to encoded training texts, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before it left, and returns them with the columns of the documents table; the last
one returns token ids. ``run`` writes every stage's result as Parquet and reads it
again, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.leaks import find_leaks
from murmuration.llm.near_copies import near_copies
from murmuration.llm.pieces import encode_pieces
from murmuration.llm.repeated_lines import drop_repeated_lines
from murmuration.llm.toxicity import fit_toxicity, learnable_labels, score_toxicity
from murmuration.session import cut_lineage
from murmuration.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is not among ``ids``; documents without one stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier calls toxic; it learns from the labels table."""
    scored = score_toxicity(docs, fit_toxicity(docs, learnable_labels(spark, data_dir)))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that occurred before, and documents of which nothing is left."""
    cut = drop_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim("text") == "")
    counted = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cut.where(~F.coalesce(emptied, F.lit(False))).withColumns(counted).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near copies."""
    return _without(docs, near_copies(docs).where("NOT kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return _without(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the next best segmentations."""
    return encode_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeats),
    ("near-copy dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
