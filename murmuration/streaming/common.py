"""Shared pieces of the streaming jobs.

Streams are processed with ``foreachBatch``. Every output of micro-batch
(epoch) ``e`` is written to its own ``epoch=e`` folder with overwrite, so a
micro-batch that Spark replays after a failure replaces its earlier output
instead of adding to it, and the checkpoint makes a restart resume after the
last finished micro-batch. Logical batches are the 5 s arrival windows of the
lines, numbered from 1 at the stream's start; a micro-batch may hold several.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.session import cut_lineage
from murmuration.sources import fs

STREAM_START = "2026-03-02 10:00:00"
WINDOW_SECONDS = 5
LINE_SCHEMA = "line_id bigint, arrived_at timestamp, value string"
POST_SCHEMA = ("post_id bigint, batch_no bigint, arrived_at timestamp, posted_at timestamp, author string, "
               "label int, text string")


def window_no(arrived_at: Column, start: str = STREAM_START, seconds: int = WINDOW_SECONDS) -> Column:
    """Arrival window number, 1 for the first ``seconds`` after ``start``."""
    us = F.unix_micros(arrived_at) - F.unix_micros(F.to_timestamp(F.lit(start)))
    return (F.floor(us / F.lit(seconds * 1_000_000)) + 1).cast("bigint")


def table_stream_path(data_dir: str, name: str) -> str:
    """Path pattern that streams the single Parquet file ``{data_dir}/{name}.parquet``."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def file_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``path`` (declared schema, no inference)."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def run_stream(df: DataFrame, handler, checkpoint: str, available_now: bool = True, interval: str = "5 seconds"):
    """Run ``handler(batch_df, epoch_id)`` on every micro-batch.

    With ``available_now`` the query processes what has landed and stops.
    Otherwise it triggers every ``interval``, keeps running and is returned.
    """
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


@dataclass(frozen=True)
class TimeLimit:
    """How long a run lasts, how often it looks for input, and whether it ends early once none is left."""

    seconds: float = 820
    interval: str = "1 second"
    until_idle: bool = False


def run_for(df: DataFrame, handler, checkpoint: str, limit: TimeLimit) -> bool:
    """Run ``handler(batch_df, epoch_id)`` on every micro-batch until the time limit; return whether no input was left.

    The micro-batch in hand at the limit is finished and committed. A later one is
    turned away before it does anything, and the next run on the same checkpoint
    begins with it. Every run lets one micro-batch through, however short the limit.
    """
    ends = time.monotonic() + limit.seconds
    let_through, turned_away = Event(), Event()

    def in_time(batch: DataFrame, epoch: int) -> None:
        if let_through.is_set() and time.monotonic() >= ends:
            turned_away.set()
            raise TimeoutError("the run has reached its time limit")
        let_through.set()
        handler(batch, epoch)

    query = run_stream(df, in_time, checkpoint, available_now=False, interval=limit.interval)
    try:
        while not query.awaitTermination(0.1):
            status = query.status
            resting = status["message"].startswith("Waiting") and not status["isTriggerActive"]
            idle = resting and not status["isDataAvailable"]
            if (resting and time.monotonic() >= ends) or (idle and limit.until_idle):
                query.stop()
                return idle
    except StreamingQueryException:
        if not turned_away.is_set():
            raise
    finally:
        query.stop()
    return False


def write_epoch(df: DataFrame, base: str, epoch: int, fmt: str = "parquet") -> None:
    """Replace the output of one micro-batch."""
    df.write.mode("overwrite").format(fmt).save(f"{base.rstrip('/')}/epoch={epoch}")


def read_epochs(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """All micro-batch outputs written so far (an empty frame before the first)."""
    if not fs.list_names(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(base)


def first_seen_lines(spark: SparkSession, lines: DataFrame, seen_base: str, epoch: int,
                     horizon_s: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch of lines into first deliveries and resent copies.

    A line is resent when a line with the same non-empty value arrived
    earlier (by arrival time, then line id), in this micro-batch or an
    earlier one. The digests of first deliveries are kept per micro-batch
    under ``seen_base`` with their arrival time; a replayed micro-batch reads
    only the state of earlier ones, so replays give the same split. With
    ``horizon_s`` only digests first seen within that many seconds before
    the micro-batch's earliest line are compared, which bounds the state a
    long stream has to read (the filter reaches the Parquet row-group
    statistics); without it every earlier line counts.
    """
    d = lines.withColumn("_d", F.when(F.col("value") != "", F.sha2("value", 256)))
    firsts = d.filter(F.col("_d").isNotNull()).groupBy("_d").agg(F.min(F.struct("arrived_at", "line_id")).alias("_f"))
    seen = None
    if fs.list_names(spark, seen_base):
        seen = spark.read.schema("_d string, first_at timestamp, epoch bigint").parquet(seen_base).filter(F.col("epoch") < epoch)
        if horizon_s is not None:
            start = lines.agg(F.min("arrived_at")).first()[0]
            if start is not None:
                seen = seen.filter(F.col("first_at") >= F.lit(start) - F.expr(f"INTERVAL {int(horizon_s)} SECONDS"))
        seen = seen.select("_d").distinct()
    new_firsts = firsts if seen is None else firsts.join(seen, "_d", "left_anti")
    keep_ids = new_firsts.select(F.col("_f.line_id").alias("line_id"))
    fresh = d.join(keep_ids, "line_id", "left_semi").unionByName(d.filter(F.col("_d").isNull()))
    resent = d.filter(F.col("_d").isNotNull()).join(keep_ids, "line_id", "left_anti")
    new_firsts.select("_d", F.col("_f.arrived_at").alias("first_at")).write.mode("overwrite").parquet(
        f"{seen_base.rstrip('/')}/epoch={epoch}")
    return fresh.drop("_d"), resent.drop("_d")


#: Micro-batch number under which the last window of a closed stream is written.
CLOSING = 2**31 - 1


def _held_before(spark: SparkSession, state: str, epoch: int) -> DataFrame | None:
    """Records that were waiting after the last micro-batch before ``epoch``."""
    epochs = [int(n.removeprefix("epoch=")) for n in fs.list_names(spark, f"{state}/waiting") if n.startswith("epoch=")]
    earlier = [e for e in epochs if e < epoch]
    return spark.read.parquet(f"{state}/waiting/epoch={max(earlier)}") if earlier else None


def run_whole_windows(lines: DataFrame, read, process, state: str, checkpoint: str, available_now: bool = True, close: bool = False,
                      limit: TimeLimit | None = None):
    """Run a stream so that ``process(records, epoch)`` sees every arrival window (``batch_no``) once and whole.

    A window may arrive in several micro-batches, so the newest one waits under
    ``{state}/waiting`` until a later one begins. ``read(batch, epoch)`` gives a
    micro-batch's records. Where ``process`` returns False, its records wait on.
    With ``close`` the last window is processed too when an ``available_now`` run
    ends; if input goes on later, closing again replaces what this wrote.
    With ``limit`` the run ends by itself and returns whether no input was left;
    only then is it closed.
    """
    spark = lines.sparkSession

    def advance(new: DataFrame | None, epoch: int) -> None:
        parts = [p for p in (_held_before(spark, state, epoch), new) if p is not None]
        if not parts:
            return
        records = cut_lineage(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))
        newest = records.agg(F.max("batch_no")).first()[0]
        whole = F.lit(True) if epoch == CLOSING else F.col("batch_no") < F.lit(newest)
        if process(records.filter(whole), epoch) is False:
            whole = F.lit(False)
        write_epoch(records.filter(~whole), f"{state}/waiting", epoch)

    handle = lambda batch, epoch: advance(read(batch, epoch), epoch)
    if limit is not None:
        result = ended = run_for(lines, handle, checkpoint, limit)
    else:
        result, ended = run_stream(lines, handle, checkpoint, available_now), available_now
    if close and ended:
        advance(None, CLOSING)
    return result
