"""Jobs over the raw line stream as landed in a table: decoding, quarantine
of bad lines, detection of resent lines and per-line profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.text import char_length
from murmuration.operators.ranking import row_number_within
from murmuration.session import work_path
from murmuration.sources.envelopes import decode_records, is_blank, line_status
from murmuration.sources.tables import read_table


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every line, in written order, with typed label and text."""
    return decode_records(read_table(spark, data_dir, "feed_lines").select("line_id", "value"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no record, with the reason and their size."""
    st = line_status(lines)
    return st.filter(F.col("reason").isNotNull()).select(
        "line_id", "arrived_at", "reason", char_length(F.col("value")).alias("n_chars"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines yielding no records, written to a quarantine table."""
    q = quarantine_lines(read_table(spark, data_dir, "feed_lines").select("line_id", "arrived_at", "value"))
    out = out or work_path(spark, "tables", "feed_quarantine")
    q.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def resent_lines(lines: DataFrame) -> DataFrame:
    """Lines whose non-empty value repeats an earlier line's (by arrived_at, then line_id).

    Values are compared through their SHA-256 digest, so only digests cross
    the shuffle; copies are numbered with a skew-safe row number.
    """
    v = lines.filter(F.col("value") != "").select("line_id", "arrived_at", F.sha2("value", 256).alias("_d"))
    first = v.groupBy("_d").agg(F.min(F.struct("arrived_at", "line_id")).alias("_f"))
    ranked = row_number_within(v, ["_d"], ["arrived_at", "line_id"], "copy_no")
    return (ranked.filter(F.col("copy_no") > 1).join(first, "_d")
            .select("line_id", F.col("_f.line_id").alias("first_line_id"), F.col("copy_no").cast("int"),
                    (F.unix_micros("arrived_at") - F.unix_micros(F.col("_f.arrived_at"))).alias("delay_us")))


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line exactly, with the first copy and the delay."""
    return resent_lines(read_table(spark, data_dir, "feed_lines").select("line_id", "arrived_at", "value"))


def line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: validity, record count, label quality and text sizes."""
    lines = read_table(spark, data_dir, "feed_lines").select("line_id", "value")
    rec = decode_records(lines)
    lab = F.col("label")
    agg = rec.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(lab.isin(0, 4)).alias("n_labelled"),
        F.count_if(lab.isNull()).alias("n_null_label"),
        F.count_if(lab.isNotNull() & ~lab.isin(0, 4)).alias("n_other_label"),
        F.count_if(is_blank(F.col("text"))).alias("n_empty_text"),
        F.max(char_length(F.col("text"))).alias("max_text_chars"),
    )
    cols = ["n_records", "n_labelled", "n_null_label", "n_other_label", "n_empty_text", "max_text_chars"]
    out = lines.select("line_id").join(agg, "line_id", "left")
    return out.select("line_id", F.col("n_records").isNotNull().alias("valid"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# Reference SQL (DuckDB) of the resent-line report, over a view named feed_lines.
REDELIVERED_LINES_SQL = """
WITH l AS (
  SELECT line_id, arrived_at,
         row_number() OVER w AS copy_no, first_value(line_id) OVER w AS first_line_id, first_value(arrived_at) OVER w AS first_at
  FROM feed_lines WHERE value <> ''
  WINDOW w AS (PARTITION BY value ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT line_id, first_line_id, CAST(copy_no AS INTEGER) AS copy_no, epoch_us(arrived_at) - epoch_us(first_at) AS delay_us
FROM l WHERE copy_no > 1
"""
