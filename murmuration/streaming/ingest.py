"""Streaming ingestion of the raw line stream: typed records exactly once,
quarantine of bad lines, scoring of every record and running label counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import naive_bayes as nb
from murmuration.operators.features import feature_rows, with_vectors
from murmuration.plans.feed import quarantine_lines
from murmuration.session import fresh_path
from murmuration.sources.envelopes import decode_records, is_blank, member_records
from murmuration.streaming.common import (table_stream_path, LINE_SCHEMA, file_stream, first_seen_lines, read_epochs, run_stream,
                                          window_no, write_epoch)

RECORD_SCHEMA = "line_id bigint, pos int, batch_no bigint, label int, text string, epoch int"
QUARANTINE_SCHEMA = "line_id bigint, arrived_at timestamp, reason string, n_chars bigint, epoch int"


def ingest_records(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True, horizon_s: int | None = None):
    """Decode a line stream into ``{out}/records`` once per line, skipping resent lines and
    quarantining lines that yield no records to ``{out}/quarantine``.

    ``horizon_s`` limits how far back resent lines are looked for (default: the whole stream).
    """
    spark = lines.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh, _ = first_seen_lines(spark, batch, f"{out}/seen", epoch, horizon_s)
        fresh = fresh.persist()
        rec = decode_records(fresh.withColumn("batch_no", window_no(F.col("arrived_at"))), ["batch_no"])
        write_epoch(rec.select("line_id", "pos", "batch_no", "label", "text"), f"{out}/records", epoch)
        write_epoch(quarantine_lines(fresh), f"{out}/quarantine", epoch)
        fresh.unpersist()

    return run_stream(lines, handle, checkpoint, available_now)


def stream_ingest_records(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Decode the landed line stream exactly once into an appended, typed record table."""
    out = out or fresh_path(spark, "stream-records")
    checkpoint = checkpoint or fresh_path(spark, "stream-records-ckpt")
    ingest_records(file_stream(spark, table_stream_path(data_dir, "feed_lines"), LINE_SCHEMA), out, checkpoint)
    return read_epochs(spark, f"{out}/records", RECORD_SCHEMA).drop("epoch")


def score_records(lines: DataFrame, model: nb.NaiveBayesModel, out: str, checkpoint: str, available_now: bool = True):
    """Score every record of the line stream with a frozen Naive Bayes model, once per record."""
    spark = lines.sparkSession
    version = int(model.meta.get("version", 0) or 0)

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh, _ = first_seen_lines(spark, batch, f"{out}/seen", epoch)
        rec = decode_records(fresh)
        vec = with_vectors(rec, "text", model.n_features).drop("text")
        scored = nb.score(model, feature_rows(vec, ["line_id", "pos"]), vec.select("line_id", "pos"), ["line_id", "pos"])
        write_epoch(scored.select("line_id", "pos", "score_0", "score_4", "prediction",
                                  F.lit(version).cast("bigint").alias("model_version")), f"{out}/scores", epoch)

    return run_stream(lines, handle, checkpoint, available_now)


def stream_score(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Predictions for every streamed record from Naive Bayes trained on posts of batches 1-120."""
    from murmuration.plans.classify import trained_model
    from murmuration.plans.common import TRAIN_BATCHES, batches

    model = trained_model(spark, data_dir, batches(*TRAIN_BATCHES), "nb_train")
    out = out or fresh_path(spark, "stream-scores")
    checkpoint = checkpoint or fresh_path(spark, "stream-scores-ckpt")
    score_records(file_stream(spark, table_stream_path(data_dir, "feed_lines"), LINE_SCHEMA), model, out, checkpoint)
    return read_epochs(spark, f"{out}/scores", "line_id bigint, pos int, score_0 double, score_4 double, prediction int, "
                                               "model_version bigint, epoch int").drop("epoch", "model_version")


def label_counts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Count the records of a line stream per raw label value under ``{out}/counts``, skipping resent lines.

    Each micro-batch adds the counts of the lines that it brings first, however late a copy or
    a line arrives; ``label_totals`` sums them.
    """
    spark = lines.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh, _ = first_seen_lines(spark, batch, f"{out}/seen", epoch)
        counts = member_records(fresh.select("line_id", "value")).groupBy("label").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(is_blank(F.col("text"))).alias("n_empty"))
        write_epoch(counts, f"{out}/counts", epoch)

    return run_stream(lines, handle, checkpoint, available_now)


def label_totals(spark: SparkSession, out: str) -> DataFrame:
    """Records per raw label value after the micro-batches that ``label_counts`` has finished."""
    counts = read_epochs(spark, f"{out}/counts", "label int, n bigint, n_empty bigint, epoch int")
    return counts.groupBy("label").agg(F.sum("n").alias("n"), F.sum("n_empty").alias("n_empty"))


def stream_label_counts(spark: SparkSession, data_dir: str, checkpoint: str | None = None, out: str | None = None) -> DataFrame:
    """Counts of streamed records per raw label value over all micro-batches."""
    checkpoint = checkpoint or fresh_path(spark, "stream-label-counts-ckpt")
    out = out or fresh_path(spark, "stream-label-counts")
    label_counts(file_stream(spark, table_stream_path(data_dir, "feed_lines"), LINE_SCHEMA), out, checkpoint)
    return label_totals(spark, out)
