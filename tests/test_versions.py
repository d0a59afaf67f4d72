"""Stored versions: scoring all at once, going on after a stop, and versions that belong to one input."""

import tempfile

import numpy as np
import pytest

from murmuration.functions.metrics import COUNT_COLUMNS
from murmuration.plans import versions
from tests import brute


@pytest.fixture(scope="module")
def tables(spark, sf001):
    """The posts of a few batches, and the model requests."""
    path = tempfile.mkdtemp(prefix="few-batches-")
    spark.read.parquet(f"{sf001}/posts.parquet").where("batch_no <= 6 OR batch_no IN (121, 122)").coalesce(1).write.parquet(f"{path}/posts.parquet")
    spark.read.parquet(f"{sf001}/model_specs.parquet").write.parquet(f"{path}/model_specs.parquet")
    return path


@pytest.fixture(scope="module")
def root():
    return tempfile.mkdtemp(prefix="all-versions-")


@pytest.fixture(scope="module")
def evaluated(spark, tables, root):
    versions.commit_linear_batches(spark, tables, root, upto=3)  # an application that stopped early
    return {(r.classifier, r.version): r for r in versions.evaluate_stored_models(spark, tables, root).collect()}


def distinct_posts(path):
    return brute.distinct_posts(path, "posts.parquet/*.parquet")


def test_naive_bayes_versions_equal_training_anew(tables, evaluated):
    p = distinct_posts(tables)
    p = p[p.label.isin([0, 4])]
    test = p[p.batch_no.between(121, 152)]
    vectors = {i: brute.vector(t) for i, t in zip(p.post_id, p.text)}
    for v in (1, 2, 4, 6):
        train = p[p.batch_no <= v]
        scores = brute.nb_scores([vectors[i] for i in train.post_id], list(train.label.astype(int)), [vectors[i] for i in test.post_id])
        pairs = list(zip(test.label.astype(int), [s[2] for s in scores]))
        assert [evaluated["NB", v][c] for c in COUNT_COLUMNS] == [pairs.count(k) for k in ((0, 0), (0, 4), (4, 0), (4, 4))]


def test_linear_versions_equal_the_models_behind_them(spark, tables, root, evaluated):
    base, states = versions.commit_linear_batches(spark, tables, root)
    p = distinct_posts(tables)
    test = p[p.label.isin([0, 4]) & p.batch_no.between(121, 152)]
    for v in (2, 6):
        for m in versions._last_models(spark, base, {k: s for k, s in states.items() if k <= v}):
            margins = [m.b + sum(x * m.w[k] for k, x in brute.vector(t).items()) for t in test.text]
            pairs = list(zip(test.label.astype(int), np.where(np.array(margins) > 0, 4, 0).tolist()))
            assert [evaluated[m.kind.upper(), v][c] for c in COUNT_COLUMNS] == [pairs.count(k) for k in ((0, 0), (0, 4), (4, 0), (4, 4))]
    assert len({v for _, v in evaluated}) * 3 == len(evaluated) and evaluated["SGD", 6].accuracy > 0.5


def test_versions_sent_in_several_parts_count_alike(spark, tables, root, evaluated, monkeypatch):
    monkeypatch.setattr(versions, "VERSIONS_AT_ONCE", 4)
    assert {(r.classifier, r.version): r for r in versions.evaluate_stored_models(spark, tables, root).collect()} == evaluated
