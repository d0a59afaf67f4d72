"""Training runs that end by themselves: nothing is lost or learned twice, whatever their limits."""

import os
import tempfile
import threading
import time

import pandas as pd
import pytest
from murmuration.streaming import timed
from murmuration.streaming.common import LINE_SCHEMA, TimeLimit, file_stream, run_for
from tests.test_streaming import land


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="timed-")


def made_up(k):
    return pd.DataFrame({"line_id": [k], "arrived_at": [pd.Timestamp("2026-03-02 10:00")], "value": ["made up"]})


def test_a_run_takes_what_lands_meanwhile_and_ends_at_its_limit(spark, root):
    seen = []
    land(made_up(1), f"{root}/in", "a")
    later = threading.Timer(4, lambda: (land(made_up(2), f"{root}/new", "b"), os.rename(f"{root}/new/b.parquet", f"{root}/in/b.parquet")))
    later.start()
    start = time.monotonic()
    assert run_for(file_stream(spark, f"{root}/in", LINE_SCHEMA), lambda b, _: seen.extend(r.line_id for r in b.collect()), f"{root}/c", TimeLimit(12))
    assert seen == [1, 2] and 12 <= time.monotonic() - start < 30


def test_the_micro_batch_in_hand_is_committed_and_the_next_left_to_the_next_run(spark, root):
    for k in range(3):
        land(made_up(k), f"{root}/in", f"part{k}")
    seen, ends = [], []
    def slow(batch, epoch):
        seen.append((epoch, batch.first().line_id))
        time.sleep(1.5)
    while not ends or not ends[-1]:
        ends.append(run_for(file_stream(spark, f"{root}/in", LINE_SCHEMA, max_files=1), slow, f"{root}/c", TimeLimit(0, until_idle=True)))
    assert [e for e, _ in seen] == [0, 1, 2] and sorted(i for _, i in seen) == [0, 1, 2] and len(ends) >= 3


def test_errors_of_the_job_are_not_taken_for_the_limit(spark, root):
    land(made_up(1), f"{root}/in", "a")
    with pytest.raises(Exception, match="broken on purpose"):
        run_for(file_stream(spark, f"{root}/in", LINE_SCHEMA), lambda b, e: (_ for _ in ()).throw(ValueError("broken on purpose")), f"{root}/c", TimeLimit(30))


def test_no_result_before_both_labels_are_learned(spark, sf0001, root):
    assert timed.score_stream_models(spark, sf0001, root).count() == 0
