"""Queries whose result SQL can state exactly, compared with DuckDB on the same tables."""

import pytest

from murmuration.plans import feed, logs, quality, vocabulary
from tests.compare import assert_same, duck

CASES = [
    (quality.dedupe_posts, quality.DEDUPE_POSTS_SQL),
    (quality.label_balance, quality.LABEL_BALANCE_SQL),
    (quality.batch_classes, quality.BATCH_CLASSES_SQL),
    (quality.late_posts, quality.LATE_POSTS_SQL),
    (quality.validate_posts, quality.VALIDATE_POSTS_SQL),
    (quality.batch_profile, quality.BATCH_PROFILE_SQL),
    (quality.author_concentration, quality.AUTHOR_CONCENTRATION_SQL),
    (vocabulary.clean_text, vocabulary.CLEAN_TEXT_SQL),
    (vocabulary.term_counts, vocabulary.TERM_COUNTS_SQL),
    (vocabulary.top_terms_by_label, vocabulary.TOP_TERMS_BY_LABEL_SQL),
    (vocabulary.distinct_terms_per_batch, vocabulary.DISTINCT_TERMS_PER_BATCH_SQL),
    (feed.redelivered_lines, feed.REDELIVERED_LINES_SQL),
    (logs.log_runs, logs.LOG_RUNS_SQL),
    (logs.learning_curve, logs.LEARNING_CURVE_SQL),
    (logs.best_classifier_per_batch, logs.BEST_CLASSIFIER_PER_BATCH_SQL),
    (logs.log_consistency, logs.LOG_CONSISTENCY_SQL),
    (logs.confusion_rollup, logs.CONFUSION_ROLLUP_SQL),
    (logs.run_summary, logs.RUN_SUMMARY_SQL),
    (logs.hash_width_report, logs.HASH_WIDTH_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    d = f"{data_root}/{scale}"
    assert_same(job(spark, d), duck(d, sql))
