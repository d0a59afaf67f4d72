"""Settings chosen by cross-validation, and decisions on which version is served."""

import math
import tempfile

import pytest

from murmuration.plans import promotion, tuning
from tests import brute


@pytest.fixture(scope="module")
def labelled(sf0001):
    p = brute.distinct_posts(sf0001)
    p = p[p.label.isin([0, 4])].assign(label=lambda x: x.label.astype(int))
    return p.assign(vec=[brute.vector(t) for t in p.text])


def bayes_right(train, test, alpha=1.0):
    scores = brute.nb_scores(list(train.vec), list(train.label), list(test.vec), alpha=alpha)
    return sum(s[2] == y for s, y in zip(scores, test.label))


def test_ties_go_to_the_default_then_to_the_smaller_setting():
    assert tuning.choose("NB", {0.01: 5, 0.1: 7, 1.0: 7, 10.0: 7}) == 1.0
    assert tuning.choose("SGD", {1e-5: 7, 1e-4: 6, 1e-3: 7}) == 1e-5


def test_a_fold_whose_others_lack_a_label_is_skipped(spark, tmp_path):
    # posts made up for the test: only fold 2 holds positive ones
    rows = [(i, 1, 4 if i % 5 == 2 else 0, f"word{i % 3} plain") for i in range(40)]
    posts = spark.createDataFrame(rows, "post_id long, batch_no long, label int, text string")
    posts.write.parquet(f"{tmp_path}/posts.parquet")
    got = tuning.tune_classifiers(spark, str(tmp_path), f"{tmp_path}/store").collect()
    assert {r.n_rows for r in got} == {32} and all(r.test_accuracy is None for r in got)
    one_label = tmp_path / "one-label"
    posts.where("label = 0").write.parquet(f"{one_label}/posts.parquet")
    assert tuning.tune_classifiers(spark, str(one_label), f"{tmp_path}/store").count() == 0
    assert promotion.promote_models(spark, str(one_label), f"{tmp_path}/store").count() == 0


def test_the_better_model_is_served(spark, sf0001, labelled, monkeypatch):
    root = tempfile.mkdtemp(prefix="served-")
    monkeypatch.setattr(promotion, "ROUNDS_AT_ONCE", 6)
    early = promotion.promote_models(spark, sf0001, root, upto=5).collect()  # an application that stopped here
    got = promotion.promote_models(spark, sf0001, root).collect()
    assert [r for r in got if r.round_no <= 5] == early
    served = {}
    for r in got:
        assert r.served == served.get(r.classifier, r.served) and r.promoted == (r.candidate_right > r.served_right)
        served[r.classifier] = r.round_no if r.promoted else r.served
    assert promotion.served_models(spark, sf0001, root) == served

    rounds = (labelled.batch_no + 9) // 10
    learned = lambda r: labelled[rounds < r]
    ready = min(r for r in range(1, 17) if learned(r).label.nunique() == 2)
    assert {(r.classifier, r.round_no) for r in got} == {(k, r) for k in promotion.CLASSIFIERS for r in set(rounds) if r >= ready}
    for r in (r for r in got if r.classifier == "NB"):
        posts = labelled[rounds == r.round_no]
        assert (r.n_rows, r.served_right, r.candidate_right) == (len(posts), bayes_right(learned(r.served), posts), bayes_right(learned(r.round_no), posts))
