"""Physical plans: JVM-only jobs stay free of Python, filters reach the Parquet scan."""

import pytest

from murmuration.plans import classify, logs, quality, vocabulary

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [vocabulary.clean_text, vocabulary.term_counts, vocabulary.distinct_terms_per_batch,
                                 quality.label_balance, quality.batch_profile, quality.late_posts, logs.log_runs,
                                 logs.confusion_rollup, vocabulary.approx_distinct_terms])
def test_no_python_in_jvm_jobs(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_batch_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(classify.nb_predict(spark, sf0001))
    assert "GreaterThanOrEqual(batch_no,121)" in plan and "LessThanOrEqual(batch_no,152)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(quality.label_balance(spark, sf0001))
    assert "ReadSchema: struct<post_id:bigint,batch_no:bigint,label:int>" in plan
