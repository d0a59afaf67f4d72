"""Doubtful labels, hashtags and packed feed lines. Texts written here are made up for the tests."""

import glob
import json
import math
import os
import tempfile

import pandas as pd

from pyspark.sql import functions as F

from murmuration.operators.features import with_vectors
from murmuration.plans import classify, feed_lines, labels
from murmuration.sources.envelopes import decode_records
from tests import brute

SMALL = [
    (1, 0, "awful slow train again"), (2, 0, "awful coffee"), (3, 4, "lovely slow morning"), (4, 4, "lovely coffee lovely day"),
    (5, 0, "lovely day"), (6, 4, "awful"), (7, 4, None), (8, 0, ""), (9, 0, "awful coffee"),
]


def retrained(rows: list[tuple], d: int) -> dict[int, tuple]:
    """Scores of each row by a model that is trained anew without it."""
    out = {}
    for i, (post, _, text) in enumerate(rows):
        others = rows[:i] + rows[i + 1 :]
        if {y for _, y, _ in others} == {0, 4}:
            out[post] = brute.nb_scores([brute.vector(t, d) for _, _, t in others], [y for _, y, _ in others], [brute.vector(text, d)], d)[0]
    return out


def test_scores_equal_training_without_the_row(spark):
    for rows in (SMALL, [r for r in SMALL if r[1] == 0 or r[0] == 3]):  # in the second, one class has a single post
        frame = with_vectors(spark.createDataFrame(rows, "post_id long, label int, text string"), "text", 1024).drop("text")
        got = {r.post_id: (r.score_0, r.score_4, r.prediction) for r in labels.leave_one_out_scores(frame, 1024).collect()}
        expected = retrained(rows, 1024)
        assert set(got) == set(expected)
        for post, (a, b, prediction) in expected.items():
            assert math.isclose(got[post][0], a, abs_tol=1e-9) and math.isclose(got[post][1], b, abs_tol=1e-9) and got[post][2] == prediction


def test_contradicted_labels_of_the_posts_table(spark, sf0001):
    p = brute.distinct_posts(sf0001)
    p = p[p.label.isin([0, 4])]
    vectors = {i: brute.vector(t) for i, t in zip(p.post_id, p.text)}
    f, n = {0: {}, 4: {}}, {c: int((p.label == c).sum()) for c in (0, 4)}
    for i, y in zip(p.post_id, p.label):
        for k, x in vectors[i].items():
            f[y][k] = f[y].get(k, 0) + x
    total, expected = {c: sum(f[c].values()) for c in f}, set()
    for i, y in zip(p.post_id, p.label):
        own, score = vectors[i], {}
        for c in (0, 4):
            mine = c == y
            weight = total[c] - mine * sum(own.values()) + 2**18
            score[c] = math.log((n[c] - mine) / (sum(n.values()) - 1)) + sum(x * math.log((f[c].get(k, 0) - mine * x + 1) / weight) for k, x in own.items())
        if (4 if round(score[4], 9) > round(score[0], 9) else 0) != y:
            expected.add(i)
    got = labels.contradicted_labels(spark, sf0001)
    assert got.columns == ["post_id", "batch_no", "label", "score_0", "score_4"]
    assert {r.post_id for r in got.collect()} == expected and expected


def test_hashtags_of_a_text(spark):
    texts = ["#Fun! and #fun", "#a#b", "(#fun x#fun # #!", None, "\t#Straße_1's #日本 go"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(labels.hashtags(F.col("t")).alias("h")).collect()
    assert [r.h for r in got] == [["fun"], ["a"], [], [], ["straße_1", "日本"]]


def test_hashtag_sentiment_of_the_posts_table(spark, sf0001):
    predicted = {r.post_id: r.prediction for r in classify.score_unlabelled(spark, sf0001).collect()}
    tags: dict[str, list] = {}
    for r in brute.distinct_posts(sf0001).itertuples():
        words = r.text.split() if isinstance(r.text, str) else []
        named = set()
        for w in words:
            length = next((k for k, c in enumerate(w[1:]) if not (c.isalnum() or c == "_")), len(w) - 1)
            if w[0] == "#" and length:
                named.add(w[1 : length + 1].lower())
        for tag in named:
            tags.setdefault(tag, []).append(((predicted[r.post_id] if r.post_id in predicted else r.label) == 4, r.author))
    expected = {(t, len(p), sum(x for x, _ in p), sum(x for x, _ in p) / len(p), len({a for _, a in p if isinstance(a, str)})) for t, p in tags.items()}
    assert {tuple(r) for r in labels.hashtag_sentiment(spark, sf0001).collect()} == expected and expected


def test_packed_lines_give_the_posts_back(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="packed-"), "lines")
    got = sorted(feed_lines.pack_feed_lines(spark, sf0001, path).collect())
    p = brute.distinct_posts(sf0001).sort_values(["batch_no", "arrived_at", "post_id"])
    clean = lambda x: None if pd.isna(x) else x
    for batch, rows in p.groupby("batch_no"):
        lines = [r for r in got if r.batch_no == batch]
        assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
        members = [m for r in lines for m in json.loads(r.value).items()]
        assert [k for k, _ in members] == [str(k) for r in lines for k in range(r.n_records)]
        assert [(m.get("feature0"), m.get("feature1")) for _, m in members] == [(clean(y), clean(t)) for y, t in zip(rows.label, rows.text)]
    written = [line for f in sorted(glob.glob(f"{path}/part-*")) for line in open(f, encoding="utf-8", newline="\n").read().split("\n")[:-1]]
    assert written == [r.value for r in got]


def test_lines_are_cut_and_decoded(spark):
    texts = ['a "quoted"\r\nline', None, "", " \t", "\\u0041 é 🎉 ", "last"]
    rows = [(i, 1, 100 - i // 2, [4, None, 0][i % 3], t) for i, t in enumerate(texts)]
    lines = feed_lines.pack_lines(spark.createDataFrame(rows, "post_id long, batch_no long, arrived_at long, label int, text string"), records=4)
    assert [(r.line_no, r.n_records) for r in lines.orderBy("line_no").collect()] == [(1, 4), (2, 2)]
    decoded = decode_records(lines.select(F.col("line_no").cast("long").alias("line_id"), "value"))
    got = [(r.label, r.text) for r in decoded.orderBy("line_id", "pos").collect()]
    assert got == [(y, t or "") for _, _, _, y, t in sorted(rows, key=lambda r: (r[2], r[0]))]
