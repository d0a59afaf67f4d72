"""Model creation from requests and resumable batch-by-batch versions."""

import math
import tempfile

import duckdb

from murmuration.plans import classify
from murmuration.sources import fs


def test_nb_versions_resume_and_sum_up(spark, sf0001):
    root = tempfile.mkdtemp(prefix="versions-")
    first = sorted(tuple(r) for r in classify.nb_model_versions(spark, sf0001, root).collect())
    (run,) = fs.list_names(spark, root)
    commits = fs.list_names(spark, f"{root}/{run}/_commits")
    again = sorted(tuple(r) for r in classify.nb_model_versions(spark, sf0001, root).collect())
    assert len(commits) == len(first) and [r[0] for r in first] == sorted(r[0] for r in first)
    assert [r[:5] for r in first] == [r[:5] for r in again]
    p = duckdb.sql(f"SELECT DISTINCT ON (post_id) post_id, label FROM '{sf0001}/posts.parquet' WHERE label IN (0, 4)").df()
    last = first[-1]
    assert (last[1], last[2]) == (int((p.label == 0).sum()), int((p.label == 4).sum()))


def test_other_input_gets_a_run_of_its_own(spark, sf0001, sf001):
    root = tempfile.mkdtemp(prefix="two-inputs-")
    small, large = (max(tuple(r) for r in classify.nb_model_versions(spark, d, root).collect()) for d in (sf0001, sf001))
    assert large[1] > 5 * small[1] and len(fs.list_names(spark, root)) == 2
