"""Stored posts as lines of the feed, so that streaming jobs can run over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators.ranking import row_number_within
from murmuration.plans.common import posts
from murmuration.session import cut_lineage, fresh_path

LINE_RECORDS = 10_000


def pack_lines(rows: DataFrame, records: int = LINE_RECORDS) -> DataFrame:
    """Posts (post_id, batch_no, arrived_at, label, text) as JSON lines of at most ``records`` members.

    Within a batch posts are in order of arrival. Returns batch_no, line_no (from
    1), n_records and value. Null labels and texts are left out of their member.
    """
    placed = row_number_within(rows, ["batch_no"], ["arrived_at", "post_id"], "place").withColumn("place", F.col("place") - 1)
    key = F.col("place") % records
    record = F.to_json(F.struct(F.col("label").alias("feature0"), F.col("text").alias("feature1")))
    members = placed.select("batch_no", F.expr(f"CAST(place DIV {records} + 1 AS INT)").alias("line_no"), F.struct(key.alias("key"), F.format_string('"%d": %s', key, record).alias("member")).alias("m"))
    lines = members.groupBy("batch_no", "line_no").agg(F.count("*").alias("n_records"), F.sort_array(F.collect_list("m")).alias("m"))
    return lines.select("batch_no", "line_no", "n_records", F.concat(F.lit("{"), F.array_join("m.member", ", "), F.lit("}")).alias("value"))


def pack_feed_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All posts as feed lines, also written as text files to the new folder ``path``, in order."""
    lines = cut_lineage(pack_lines(posts(spark, data_dir, ["batch_no", "arrived_at", "label", "text"])))
    ordered = lines.repartitionByRange("batch_no", "line_no").sortWithinPartitions("batch_no", "line_no")
    ordered.select("value").write.text(path or fresh_path(spark, "feed-lines"))
    return lines
