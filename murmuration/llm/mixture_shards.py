"""Shards that all hold the same mixture of sources, in DataFrame operations only.

Each source's rows are shuffled by a seeded hash and ranked. The rank as a share
of the source's size says how far through the corpus a row belongs; sorting by it
interleaves the sources in proportion, and cutting the sorted rows into equal
pieces gives shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.session import cut_lineage
from murmuration.sources.tables import read_table


def _sorted_places(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` sorted across partitions and written, with the partition (``part``) and place in it (``at``).

    The sorted rows are stored, so every later step sees the same partitions. A
    hot value spreads over as many partitions as its rows need.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    placed = ordered.withColumns({"part": F.shiftright("number", 33), "at": F.col("number").bitwiseAND((1 << 33) - 1)})
    return cut_lineage(placed.drop("number"))


def mixture_shards(rows: DataFrame, shards: int, by: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``by`` names the column whose mixture is kept; rows without a value form a
    source of their own. The shuffle depends on ``seed`` and ``key`` alone;
    rows with the same key are told apart by their place in the input. Columns of ``rows`` called shard or slot
    are replaced. An empty input gives an empty result.
    """
    packed = rows.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.col(by).alias("source"), F.xxhash64(F.lit(seed), F.col(key)).alias("shuffle"), F.monotonically_increasing_id().alias("copy"),
    )
    by_source = _sorted_places(cut_lineage(packed), "source", "shuffle", "copy")
    sizes = by_source.groupBy("source", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    own = Window.partitionBy("source")
    offsets = sizes.select(
        F.col("source").alias("s"), F.col("part").alias("p"), "first", F.sum("n").over(own).alias("source_rows"),
        (F.sum("n").over(own.orderBy("part")) - F.col("n")).alias("before"),
    )
    ranked = by_source.join(offsets, F.col("part").eqNullSafe(F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
    through = (F.col("before") + F.col("at") - F.col("first") + 0.5) / F.col("source_rows")
    mixed = _sorted_places(ranked.select("row", through.alias("through"), "shuffle", "copy"), "through", "shuffle", "copy")
    parts = mixed.groupBy("part").agg(F.count("*").alias("n"))  # a row per partition
    everything = Window.orderBy("part")
    starts = parts.select(
        "part", (F.sum("n").over(everything) - F.col("n")).alias("before"),
        F.sum("n").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    placed = mixed.join(starts, "part").withColumn("place", F.col("before") + F.col("at")).withColumn("shard", F.expr(f"place * {shards} DIV total"))
    first = F.expr(f"(shard * total + {shards - 1}) DIV {shards}")
    return placed.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight shards of equal row counts and equal source mixture.

    ``size`` counts a text's UTF-8 bytes and one more, ``text_crc32`` is its
    checksum (null texts count as empty). Rows hold law "rows"; a shard added
    later would move rows between all shards, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return mixture_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source",
    )
