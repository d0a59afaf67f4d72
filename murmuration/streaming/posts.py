"""Streams over the posts table: de-duplication with bounded state and
event-time windowed counts with a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.session import fresh_path
from murmuration.streaming.common import POST_SCHEMA, file_stream, table_stream_path

POST_COLUMNS = ["post_id", "batch_no", "arrived_at", "posted_at", "author", "label", "text"]


def dedupe_stream(posts: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Posts passing once per post_id; a redelivered row repeats the whole row, arrival time
    included, so state is kept only until the watermark on arrival passes it."""
    return posts.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["post_id"])


def stream_dedupe_posts(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every post once, streamed from the posts table into an appended table."""
    out = out or fresh_path(spark, "stream-posts")
    checkpoint = checkpoint or fresh_path(spark, "stream-posts-ckpt")
    src = file_stream(spark, table_stream_path(data_dir, "posts"), POST_SCHEMA)
    q = (dedupe_stream(src).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(POST_SCHEMA).parquet(out).select(*POST_COLUMNS)


def windowed_counts_stream(posts: DataFrame, out: str, checkpoint: str, delay_minutes: int = 10, width: str = "1 minute",
                           available_now: bool = True):
    """Posts per event-time window and label class, dropping rows later than the watermark.

    The watermark of batch b is the largest ``posted_at`` of all earlier
    batches minus ``delay_minutes``; rows with a null ``posted_at`` or below
    their batch's watermark are dropped and counted per batch in
    ``{out}/late``. Kept rows add to per-window counts written per
    micro-batch under ``{out}/counts``. The running maximum is kept per
    micro-batch under ``{out}/max``, so a replayed micro-batch reads only the
    state of earlier ones.
    """
    import json

    from murmuration.sources import fs
    from murmuration.streaming.common import run_stream, write_epoch

    spark = posts.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        done = sorted(int(n.split("=")[1]) for n in fs.list_names(spark, f"{out}/max") if n.startswith("epoch="))
        earlier = [e for e in done if e < epoch]
        running = None
        if earlier:
            running = json.loads(fs.read_text(spark, f"{out}/max/epoch={earlier[-1]}"))["max_us"]
        per_batch = batch.groupBy("batch_no").agg(F.max(F.unix_micros("posted_at")).alias("m")).orderBy("batch_no").collect()
        marks = []
        for r in per_batch:  # one row per batch in this micro-batch
            marks.append((int(r.batch_no), None if running is None else running - delay_minutes * 60_000_000))
            if r.m is not None:
                running = r.m if running is None else max(running, r.m)
        wm = spark.createDataFrame(marks, "batch_no bigint, wm_us bigint")
        rows = batch.join(F.broadcast(wm), "batch_no")
        kept = F.col("posted_at").isNotNull() & (F.col("wm_us").isNull() | (F.unix_micros("posted_at") >= F.col("wm_us")))
        rows = rows.withColumn("_kept", kept).persist()
        lab = F.col("label")
        counts = (rows.filter("_kept").groupBy(F.window("posted_at", width).start.alias("window_start"))
                  .agg(F.count_if(lab == 4).alias("n_pos"), F.count_if(lab == 0).alias("n_neg"),
                       F.count_if(lab.isNull() | ~lab.isin(0, 4)).alias("n_other")))
        write_epoch(counts, f"{out}/counts", epoch)
        late = rows.filter(F.col("posted_at").isNotNull() & ~F.col("_kept")).groupBy("batch_no").agg(
            F.count(F.lit(1)).alias("dropped_late"))
        write_epoch(late, f"{out}/late", epoch)
        rows.unpersist()
        fs.write_text(spark, f"{out}/max/epoch={epoch}", json.dumps({"max_us": running}))

    return run_stream(posts, handle, checkpoint, available_now)


def window_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """Current counts per window: the sum of every micro-batch's additions."""
    from murmuration.streaming.common import read_epochs

    d = read_epochs(spark, f"{out}/counts", "window_start timestamp, n_pos bigint, n_neg bigint, n_other bigint, epoch int")
    return d.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in ("n_pos", "n_neg", "n_other")])


def stream_windowed_counts(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Distinct posts streamed in batch order, counted per one-minute event-time window and label class."""
    out = out or fresh_path(spark, "stream-windowed")
    checkpoint = checkpoint or fresh_path(spark, "stream-windowed-ckpt")
    src = dedupe_stream(file_stream(spark, table_stream_path(data_dir, "posts"), POST_SCHEMA))
    windowed_counts_stream(src, out, checkpoint)
    return window_counts_table(spark, out)
