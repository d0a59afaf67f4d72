"""Streaming jobs: stream equals replay, restarts resume without loss or repeats, replays change nothing."""

import os
import tempfile

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from murmuration.plans import feed
from murmuration.streaming import ingest, posts
from murmuration.streaming.common import LINE_SCHEMA, POST_SCHEMA, file_stream


def land(pdf: pd.DataFrame, folder: str, name: str) -> None:
    """Drop one Parquet file into the landing folder, as a producer would."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(pdf, preserve_index=False).cast(
        pa.schema([("line_id", pa.int64()), ("arrived_at", pa.timestamp("us")), ("value", pa.string())]))
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_ingest_restart_is_exactly_once(spark, sf001):
    lines = duckdb.sql(f"SELECT line_id, arrived_at, value FROM '{sf001}/feed_lines.parquet' ORDER BY arrived_at, line_id").df()
    lines["arrived_at"] = pd.to_datetime(lines["arrived_at"]).dt.tz_convert("UTC").dt.tz_localize(None)
    root = tempfile.mkdtemp(prefix="ingest-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    cut = 2 * len(lines) // 3
    land(lines.iloc[:cut], landing, "part1")
    ingest.ingest_records(file_stream(spark, landing, LINE_SCHEMA, max_files=1), out, ckpt)
    first = spark.read.parquet(os.path.join(out, "records")).count()
    land(lines.iloc[cut:], landing, "part2")
    # a restart on the same checkpoint picks up only the new file
    ingest.ingest_records(file_stream(spark, landing, LINE_SCHEMA, max_files=1), out, ckpt)
    got = spark.read.parquet(os.path.join(out, "records")).drop("epoch")
    raw = spark.read.parquet(f"{sf001}/feed_lines.parquet").select("line_id", "arrived_at", "value")
    resent = feed.resent_lines(raw).select("line_id")
    expect = feed.decode_envelopes(spark, sf001).join(resent, "line_id", "left_anti")
    assert got.count() > first
    assert got.count() == expect.count()
    assert got.select("line_id", "pos").distinct().count() == got.count()
    assert got.select("line_id", "pos", "label", "text").exceptAll(expect.select("line_id", "pos", "label", "text")).count() == 0


def test_replayed_micro_batch_changes_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="windowed-")
    out = os.path.join(root, "out")
    posts.windowed_counts_stream(file_stream(spark, f"{sf001}/[p]osts.parquet", POST_SCHEMA), out, os.path.join(root, "c1"))
    a = posts.window_counts_table(spark, out).orderBy("window_start").collect()
    # the same input through a new checkpoint but the same output folder replays epoch 0 over itself
    posts.windowed_counts_stream(file_stream(spark, f"{sf001}/[p]osts.parquet", POST_SCHEMA), out, os.path.join(root, "c2"))
    b = posts.window_counts_table(spark, out).orderBy("window_start").collect()
    assert a == b


def test_label_counts_match_records(spark, sf001):
    counts = {r.label: (r.n, r.n_empty) for r in ingest.stream_label_counts(spark, sf001).collect()}
    rec = ingest.stream_ingest_records(spark, sf001)
    exp = {r.label: r.n for r in rec.groupBy("label").count().withColumnRenamed("count", "n").collect()}
    assert {k: v[0] for k, v in counts.items()} == exp


def test_label_counts_know_late_lines_and_late_copies(spark):
    """Made-up lines in three files: a copy an hour after its line, then a new line from before both."""
    root = tempfile.mkdtemp(prefix="label-counts-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    first, late = ('{"0": {"feature0": %d, "feature1": "%s"}}' % r for r in ((4, "made up"), (0, " ")))
    for k, (at, value) in enumerate([("10:00", first), ("11:00", first), ("09:00", late)]):
        land(pd.DataFrame({"line_id": [k], "arrived_at": [pd.Timestamp(f"2026-03-02 {at}")], "value": [value]}), landing, f"part{k}")
        ingest.label_counts(file_stream(spark, landing, LINE_SCHEMA, max_files=1), out, ckpt)
    assert sorted(map(tuple, ingest.label_totals(spark, out).collect())) == [(0, 1, 1), (4, 1, 0)]


def test_dedupe_stream_equals_batch(spark, odd):
    s = posts.stream_dedupe_posts(spark, odd)
    b = spark.read.parquet(f"{odd}/posts.parquet").dropDuplicates(["post_id"])
    assert s.count() == b.count() == s.select("post_id").distinct().count()


def landed_lines(sf, n):
    lines = duckdb.sql(f"SELECT line_id, arrived_at, value FROM '{sf}/feed_lines.parquet' ORDER BY arrived_at, line_id LIMIT {n}").df()
    lines["arrived_at"] = pd.to_datetime(lines["arrived_at"]).dt.tz_convert("UTC").dt.tz_localize(None)
    return lines
