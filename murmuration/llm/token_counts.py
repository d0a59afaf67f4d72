"""Exact histogram of encoded lengths, and what it answers about context limits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm.token_ids import TEXT_BYTES, encoder, tokenizer_text
from murmuration.llm.words import slices
from murmuration.session import cut_lineage, ship_library
from murmuration.sources.tables import read_table

#: Lengths of one band are summed in one task; whole bands are summed from their totals.
BAND = 4096


def token_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each text of ``docs``, one row (n_tokens) per document; null and empty texts have none.

    ``tokenizer`` is the path of a tokenizer that drops white space.
    """
    ship_library(docs.sparkSession)
    model = tokenizer_text(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(encoder(model).encode(rows.column("text"))[1]))], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_table(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs in the column ``n_tokens``; rows of unknown length are left out.

    ================== =====================================================================
    documents          documents of this length
    documents_from     documents of this length or longer (a suffix sum)
    tokens_from        their tokens
    tokens_total       tokens of all documents
    tokens_kept        tokens left when every text is cut at this length
    documents_within   share of documents not longer than this: the length is that quantile
    ================== =====================================================================
    """
    # stored, as both sides of the join below read it
    counts = cut_lineage(lengths.where("n_tokens IS NOT NULL").groupBy("n_tokens").agg(F.count("*").alias("documents")))
    counts = counts.withColumns({"band": F.expr(f"n_tokens DIV {BAND}"), "tokens": F.col("n_tokens") * F.col("documents")})
    later_bands = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = counts.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "band",
        F.coalesce(F.sum("d").over(later_bands), F.lit(0)).alias("documents_later"),
        F.coalesce(F.sum("t").over(later_bands), F.lit(0)).alias("tokens_later"),
        F.sum("d").over(everything).alias("documents_total"),
        F.sum("t").over(everything).alias("tokens_total"),
    )
    longer = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    summed = counts.join(bands, "band").select(
        "n_tokens", "documents", "tokens_total", "documents_total",
        (F.sum("documents").over(longer) + F.col("documents_later")).alias("documents_from"),
        (F.sum("tokens").over(longer) + F.col("tokens_later")).alias("tokens_from"),
    )
    return summed.select(
        "n_tokens", "documents", "documents_from", "tokens_from", "tokens_total",
        F.expr("tokens_total - tokens_from + n_tokens * documents_from").alias("tokens_kept"),
        F.expr("1 - (documents_from - documents) / documents_total").alias("documents_within"),
    )


def tokens_kept_at(table: DataFrame, limit: int) -> DataFrame:
    """One row: documents cut and tokens kept when every text is cut at ``limit``, from a ``length_table``.

    ``limit`` need not be a length that occurs. Without documents both are 0.
    """
    within, cut = F.col("n_tokens") <= limit, F.col("n_tokens") > limit
    return table.agg(
        F.coalesce(F.sum(F.when(cut, F.col("documents"))), F.lit(0)).alias("documents_cut"),
        F.coalesce(F.sum(F.when(within, F.col("n_tokens") * F.col("documents")).otherwise(limit * F.col("documents"))), F.lit(0)).alias("tokens_kept"),
    )


def length_quantiles(table: DataFrame, shares: list[float]) -> DataFrame:
    """For each share, the least length that at least this share of documents stay within."""
    return table.agg(*(F.min(F.when(F.col("documents_within") >= s, F.col("n_tokens"))).alias(f"q{s:g}") for s in shares))


def corpus_length_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length table of the documents table under the word-end BPE tokenizer."""
    return length_table(token_lengths(read_table(spark, data_dir, "documents")))
