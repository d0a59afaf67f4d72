"""Jobs over the test tables checked against brute-force Python versions."""

import json
import math
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from murmuration.functions.hashing import term_buckets
from murmuration.plans import classify, feed, quality, vocabulary
from murmuration.operators.ranking import row_number_within
from murmuration.sources.envelopes import decode_records, line_status
from tests import brute


class Obj(list):
    """A JSON object as its list of (key, value) pairs, in written order."""


def python_decode(rows):
    out = set()
    for lid, v in rows:
        try:
            pairs = json.loads(v, object_pairs_hook=Obj)
        except Exception:
            continue
        if not isinstance(pairs, Obj):
            continue
        order, last = [], {}
        for k, x in pairs:
            if k not in last:
                order.append(k)
            last[k] = x
        pos = 0
        for k in order:
            x = last[k]
            if not isinstance(x, Obj):
                continue
            rec = dict(x)
            f0, lab = rec.get("feature0"), None
            if isinstance(f0, int) and not isinstance(f0, bool):
                lab = f0 if -2**31 <= f0 < 2**31 else None
            elif isinstance(f0, str):
                m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", f0)
                if m and -2**31 <= int(m.group(1)) < 2**31:
                    lab = int(m.group(1))
            f1 = rec.get("feature1")
            out.add((lid, pos, k, lab, f1 if isinstance(f1, str) else ""))
            pos += 1
    return out


# Lines made up for the test: odd keys, repeated keys, quoted and broken labels, bad JSON.
ODD_LINES = [
    (1, '{"10": {"feature0": 4, "feature1": "a"}, "2": {"feature0": "0", "feature1": "b"}, "3": {"feature0": " 4 "}}'),
    (2, '{"0": {"feature0": 0, "feature1": "x"}, "1": "not a record", "0": {"feature0": 4, "feature1": "y"}}'),
    (3, '{"0": {"feature0": 2.0, "feature1": 5}, "1": {"feature0": null, "feature1": null}, "2": {"feature0": true}}'),
    (4, '{"0": {"feature0": 99999999999, "feature1": "\\u00e9t\\u00e9"}}'),
    (5, '{"0": {"feature0": 4, "feature1": "cut'),
    (6, '{}'),
    (7, ''),
    (8, '   '),
    (9, '{"0": {"feature0": 4}} trailing'),
    (10, '[{"feature0": 4}]'),
    (11, '{"a": 1, "b": [1, 2]}'),
    (12, "{'0': {'feature0': 4, 'feature1': 'single quotes'}}"),
    (13, '{"0": {"feature0": 4, "feature1": "a", "feature0": 0}, "1": {"feature0": 4}}'),
    (14, '{"0": {"feature0": 4}, "0": 5}'),
]


def test_decode_matches_python_on_made_up_lines(spark):
    df = spark.createDataFrame(ODD_LINES, "line_id bigint, value string")
    got = {tuple(r) for r in decode_records(df).collect()}
    assert got == python_decode(ODD_LINES)


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(i, None, v) for i, v in ODD_LINES], "line_id bigint, arrived_at timestamp, value string")
    got = {r.line_id: r.reason for r in line_status(df).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: "invalid_json", 6: "no_records", 7: "empty", 8: "empty",
                   9: "invalid_json", 10: "invalid_json", 11: "no_records",
                   12: "invalid_json", 13: None, 14: "no_records"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_envelopes_matches_python(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    rows = duckdb.sql(f"SELECT line_id, value FROM '{d}/feed_lines.parquet'").fetchall()
    got = {tuple(r) for r in feed.decode_envelopes(spark, d).collect()}
    assert got == python_decode(rows)


def test_line_profile_counts_every_line(spark, odd):
    prof = feed.line_profile(spark, odd)
    lines = duckdb.sql(f"SELECT count(*) FROM '{odd}/feed_lines.parquet'").fetchall()[0][0]
    assert prof.count() == lines
    total = feed.decode_envelopes(spark, odd).count()
    assert prof.agg(F.sum("n_records")).first()[0] == total


@pytest.mark.parametrize("partitions", [1, 7])
def test_holdout_split_sizes_and_repeatability(spark, sf001, partitions):
    s = quality.holdout_split(spark, sf001).repartition(partitions)
    per = s.groupBy("batch_no").agg(F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()
    assert all(r.t == math.ceil(0.2 * r.n) for r in per)
    assert s.select("post_id").distinct().count() == s.count()
    again = {r.post_id for r in quality.holdout_split(spark, sf001).filter("is_test").collect()}
    assert again == {r.post_id for r in s.filter("is_test").collect()}


def test_hashed_features_match_python(spark, sf0001):
    got = {}
    for r in vocabulary.hashed_features(spark, sf0001).collect():
        got.setdefault(r.post_id, {})[r.idx] = r.value
    exp = {}
    for _, r in brute.distinct_posts(sf0001).iterrows():
        v = brute.vector(r.text)
        if v:
            exp[r.post_id] = v
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k].keys() == exp[k].keys()
        assert all(abs(got[k][i] - exp[k][i]) < 1e-12 for i in exp[k])


def test_nb_predict_matches_brute_force(spark, sf0001):
    p = brute.distinct_posts(sf0001)
    train = p[p.label.isin([0, 4]) & p.batch_no.between(1, 120)]
    test = p[p.batch_no.between(121, 152)]
    exp = brute.nb_scores([brute.vector(t) for t in train.text], list(train.label.astype(int)),
                          [brute.vector(t) for t in test.text])
    exp = dict(zip(test.post_id, exp))
    got = {r.post_id: (r.score_0, r.score_4, r.prediction) for r in classify.nb_predict(spark, sf0001).collect()}
    assert got.keys() == exp.keys()
    for k, (s0, s4, pred) in exp.items():
        assert abs(got[k][0] - s0) < 1e-9 and abs(got[k][1] - s4) < 1e-9 and got[k][2] == pred


def test_prequential_matches_brute_force(spark, sf0001):
    p = brute.distinct_posts(sf0001)
    p = p[p.label.isin([0, 4])]
    got = {r.batch_no: (r.cm00, r.cm04, r.cm40, r.cm44) for r in classify.nb_prequential_metrics(spark, sf0001).collect()}
    for b in sorted(p.batch_no.unique())[:40]:
        tr, te = p[p.batch_no < b], p[p.batch_no == b]
        if set(tr.label) != {0, 4}:
            assert b not in got
            continue
        preds = brute.nb_scores([brute.vector(t) for t in tr.text], list(tr.label.astype(int)), [brute.vector(t) for t in te.text])
        cm = [0, 0, 0, 0]
        for y, (_, _, yhat) in zip(te.label, preds):
            cm[(0 if y == 0 else 2) + (0 if yhat == 0 else 1)] += 1
        assert got[b] == tuple(cm)


def test_documents_slice_confusion(spark, sf001):
    r = classify.documents_nb_slice(spark, sf001).first()
    assert (r.cm00, r.cm04, r.cm40, r.cm44) == (80, 4, 0, 116)
    n = vocabulary.documents_clean(spark, sf001).agg(F.sum("n_tokens")).first()[0]
    assert n == 261065


def test_calibration_bins_partition_the_scored_posts(spark, sf0001):
    rows = classify.nb_calibration(spark, sf0001).collect()
    p = brute.distinct_posts(sf0001)
    n_test = int((p.label.isin([0, 4]) & p.batch_no.between(121, 152)).sum())
    assert sum(r.n for r in rows) == n_test
    for r in rows:
        assert r.lower - 1e-12 <= r.mean_predicted <= r.upper + 1e-12 and 0 <= r.observed_positive <= 1


def test_top_buckets_match_brute_force(spark, sf0001):
    p = brute.distinct_posts(sf0001)
    train = p[p.label.isin([0, 4]) & p.batch_no.between(1, 120)]
    d = 2**18
    f = {0: {}, 4: {}}
    terms_of = {}
    for t, y in zip(train.text, train.label.astype(int)):
        for k, x in brute.vector(t).items():
            f[y][k] = f[y].get(k, 0) + x
        for term in brute.clean_tokens(t):
            if len(term) >= 2:
                terms_of.setdefault(int(term_buckets(pa.array([term]), d)[0]), set()).add(term)
    tot = {c: sum(f[c].values()) for c in (0, 4)}
    seen = set(f[0]) | set(f[4])
    lw = lambda c, j: math.log(f[c].get(j, 0) + 1) - math.log(tot[c] + d)
    got = {(r.label, r.rank): (r.idx, r.log_ratio, r.terms) for r in classify.nb_top_buckets(spark, sf0001).collect()}
    for c, o in ((0, 4), (4, 0)):
        ranked = sorted(seen, key=lambda j: (-(lw(c, j) - lw(o, j)), j))[:20]
        for i, j in enumerate(ranked, start=1):
            idx, ratio, terms = got[(c, i)]
            assert idx == j and abs(ratio - (lw(c, j) - lw(o, j))) < 1e-9 and terms == sorted(terms_of[j])


def test_row_numbers_of_a_hot_group_are_gapless(spark):
    n = 300_000
    rows = spark.range(n, numPartitions=7).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), F.col("id").cast("string").alias("extra"))
    got = row_number_within(rows, ["g"], ["o"]).groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("rn").alias("d"), F.min("rn").alias("lo"), F.max("rn").alias("hi")).collect()
    assert sum(r["n"] for r in got) == n and all(r["n"] == r["d"] == r["hi"] and r["lo"] == 1 for r in got)
    assert {r["g"] for r in got} == {None, 0, 1, 2}
