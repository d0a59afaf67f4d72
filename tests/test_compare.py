"""Classifiers side by side, against plain-Python versions."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from murmuration.functions.hashing import term_buckets
from murmuration.plans import compare
from tests import brute


@pytest.fixture(scope="module")
def truth(sf0001):
    """Posts with words, and the Naive Bayes scores of the later ones."""
    p = brute.distinct_posts(sf0001)
    p["words"] = [brute.clean_tokens(t) for t in p.text]
    labelled = p.label.isin([0, 4])
    train, test = p[labelled & (p.batch_no <= 120)], p[p.batch_no > 120].copy()
    test["scores"] = brute.nb_scores([brute.vector(t) for t in train.text], list(train.label), [brute.vector(t) for t in test.text])
    return train, test


def test_vote_follows_from_three_predictions(spark, sf0001, truth, tmp_path):
    rows = {r.post_id: r for r in compare.majority_vote(spark, sf0001, str(tmp_path / "log")).collect()}
    test = truth[1]
    assert {i: r.nb for i, r in rows.items()} == {i: s[2] for i, s in zip(test.post_id, test.scores)}
    for r in rows.values():
        votes = [r.pa, r.nb, r.sgd]
        assert r.vote == max((0, 4), key=votes.count) and r.unanimous == (len(set(votes)) == 1)
    same = defaultdict(set)
    for i, words in zip(test.post_id, test.words):
        same[" ".join(words)].add(rows[i][2:])
    assert all(len(s) == 1 for s in same.values())
    log = {(r.batch_no, r.classifier): r for r in spark.read.parquet(str(tmp_path / "log")).collect()}
    labelled = test[test.label.isin([0, 4])]
    for b, own in labelled.groupby("batch_no"):
        right = sum(rows[i].vote == y for i, y in zip(own.post_id, own.label))
        assert (log[b, "VOTE"].n_rows, log[b, "VOTE"].accuracy) == (len(own), right / len(own))
    assert len(log) == 4 * labelled.batch_no.nunique()


def test_posts_are_seen_if_training_held_their_words(spark, sf0001, truth):
    train, test = truth
    known = {" ".join(w) for w in train.words}
    test = test[test.label.isin([0, 4])]
    expected = defaultdict(lambda: [0, 0])
    for words, s, y in zip(test.words, test.scores, test.label):
        expected[" ".join(words) in known][int(s[2] == y)] += 1
    rows = compare.seen_text_accuracy(spark, sf0001).collect()
    assert {r.seen: [r.cm04 + r.cm40, r.cm00 + r.cm44] for r in rows if r.classifier == "NB"} == dict(expected)
    for name in ("PA", "SGD"):
        assert {r.seen: r.n_rows for r in rows if r.classifier == name} == {k: sum(v) for k, v in expected.items()}


def test_pulls_add_up_to_the_difference_of_scores(spark, sf0001, truth):
    train, test = truth
    test = test[test.label.isin([0, 4])]
    wrong = {i: (s, y, w) for i, s, y, w in zip(test.post_id, test.scores, test.label, test.words) if s[2] != y}
    got = defaultdict(list)
    for r in compare.explain_mistakes(spark, sf0001).collect():
        got[r.post_id].append(r)
    assert set(got) == set(wrong) and wrong
    sums = {c: np.zeros(2**18) for c in (0, 4)}
    for text, y in zip(train.text, train.label):
        for k, x in brute.vector(text).items():
            sums[y][k] += x
    n = train.label.value_counts()
    vectors = dict(zip(test.post_id, map(brute.vector, test.text)))
    for i, rows in got.items():
        (s0, s4, p), y, words = wrong[i]
        assert math.isclose(sum(r.pull for r in rows), (s4 - s0) if p == 4 else (s0 - s4), abs_tol=1e-8)
        by_idx = {r.idx: r for r in rows}
        assert math.isclose(by_idx[None].pull, math.log(n[p] / n[y]), abs_tol=1e-12) and by_idx[None].terms is None
        assert set(by_idx) - {None} == set(vectors[i])
        share = lambda c, k: math.log(sums[c][k] + 1) - math.log(sums[c].sum() + 2**18)
        expected = defaultdict(set)
        long_words = [w for w in words if len(w) >= 2]
        for w, k in zip(long_words, term_buckets(pa.array(long_words, pa.string()), 2**18).tolist()):
            expected[k].add(w)
        for k, x in vectors[i].items():
            assert math.isclose(by_idx[k].pull, x * (share(p, k) - share(y, k)), abs_tol=1e-9)
            assert by_idx[k].terms == sorted(expected[k])
