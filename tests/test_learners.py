"""Worked examples at hash width 4: four rows in a fixed order, one shard."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmuration.functions.metrics import quality
from murmuration.operators import linear as lin
from murmuration.operators import naive_bayes as nb
from murmuration.operators import svd
from murmuration.operators.features import feature_rows
from murmuration.operators.minibatch import MiniBatchKMeans
from murmuration.operators.svd import truncated_svd

ROWS = [
    (1, 4, [0], [1.0]),
    (2, 0, [1], [1.0]),
    (3, 4, [0, 2], [0.6, 0.8]),
    (4, 0, [], []),
]


@pytest.fixture(scope="module")
def vec(spark):
    return spark.createDataFrame(
        [(r, lab, {"idx": i, "val": v}) for r, lab, i, v in ROWS],
        "row_id int, label int, vec struct<idx: array<int>, val: array<double>>")


def test_naive_bayes_state_and_predictions(vec):
    model = nb.fit(feature_rows(vec, ["row_id", "label"]), vec.select("row_id", "label"), 4)
    stats = model.class_stats()
    assert stats[0][0] == 2 and stats[4][0] == 2
    assert abs(stats[0][1] - 1.0) < 1e-12 and abs(stats[4][1] - 2.4) < 1e-12
    w = {(r.label, r.idx): r.weight for r in model.weights.collect()}
    theta4 = np.array([w.get((4, j), 0) + 1 for j in range(4)]) / (2.4 + 4)
    assert np.allclose(theta4, np.array([2.6, 1, 1.8, 1]) / 6.4)
    scored = nb.score(model, feature_rows(vec, ["row_id"]), vec.select("row_id"), ["row_id"])
    assert [r.prediction for r in scored.orderBy("row_id").collect()] == [4, 0, 4, 0]


def test_naive_bayes_merge_equals_one_shot(vec):
    one = nb.fit(feature_rows(vec, ["row_id", "label"]), vec.select("row_id", "label"), 4)
    a = vec.filter("row_id <= 2")
    b = vec.filter("row_id > 2")
    merged = nb.fit(feature_rows(a, ["row_id", "label"]), a.select("row_id", "label"), 4).merge(
        nb.fit(feature_rows(b, ["row_id", "label"]), b.select("row_id", "label"), 4))
    key = lambda m: sorted((r.label, r.idx, round(r.weight, 12), r.class_rows) for r in m.table().collect())
    assert key(one) == key(merged)


def test_passive_aggressive_one_pass(vec):
    m = lin.fit_pass(lin.LinearModel.blank("pa", 4), vec, "row_id", shards=1, order="row_id")
    assert np.allclose(m.w, [1.24, -1, 0.32, 0]) and abs(m.b - 0.004) < 1e-12
    p = lin.predict(m, feature_rows(vec, ["row_id"]), vec.select("row_id"), ["row_id"])
    assert [r.prediction for r in p.orderBy("row_id").collect()] == [4, 0, 4, 4]


def test_sgd_one_pass(vec):
    m = lin.fit_pass(lin.LinearModel.blank("sgd", 4), vec, "row_id", shards=1, order="row_id")
    assert np.allclose(m.w, [9.970090, -9.970090, 0, 0], atol=1e-6)
    assert abs(m.b - (-0.099601)) < 1e-6 and m.t == 5
    p = lin.predict(m, feature_rows(vec, ["row_id"]), vec.select("row_id"), ["row_id"])
    assert [r.prediction for r in p.orderBy("row_id").collect()] == [4, 0, 4, 0]


def test_sharded_pass_is_the_average_of_shard_passes(vec, spark):
    rows = vec.withColumn("shard_hint", F.col("row_id"))
    two = lin.fit_pass(lin.LinearModel.blank("pa", 4), rows, "row_id", shards=2, order="row_id")
    # reproduce: each shard passes from zero over its own rows, then the results are averaged
    shard = {r.row_id: r.s for r in rows.select("row_id", F.pmod(F.xxhash64(F.lit(42), "row_id"), F.lit(2)).alias("s")).collect()}
    ws, bs = [], []
    for s in sorted(set(shard.values())):
        part = rows.filter(F.col("row_id").isin([k for k, v in shard.items() if v == s]))
        m = lin.fit_pass(lin.LinearModel.blank("pa", 4), part, "row_id", shards=1, order="row_id")
        ws.append(m.w)
        bs.append(m.b)
    assert np.allclose(two.w, np.mean(ws, axis=0)) and abs(two.b - np.mean(bs)) < 1e-12


def test_minibatch_kmeans_update(vec):
    km = MiniBatchKMeans(np.array([[1.0, 0, 0, 0], [0, 1.0, 0, 0]]), np.array([1, 1]))
    st = km.partial_fit(vec)
    assert np.allclose(km.centres, [[0.65, 0, 0.2, 0], [0, 1, 0, 0]]) and km.counts.tolist() == [4, 2]
    assert st["m"] == [3, 1]


def test_svd_values_and_projection(vec):
    x = feature_rows(vec.withColumn("g", F.lit(1)), ["g", "row_id"])
    coords, sig = truncated_svd(x, "g", "row_id", 3, oversample=1)
    assert np.allclose(sig[1], [1.264911, 1.0, 0.632456], atol=1e-6)
    got = {r.row_id: (r.svd1, r.svd2, r.svd3) for r in coords.collect()}
    assert np.allclose(got[1], (0.894427, 0, -0.447214), atol=1e-6)
    assert np.allclose(got[2], (0, 1, 0), atol=1e-6)
    assert np.allclose(got[3], (0.894427, 0, 0.447214), atol=1e-6)
    assert 4 not in got  # a row without terms projects to the origin


def test_svd_of_rows_shuffles_each_row_once(vec, capsys):
    found = svd.svd_of_rows(vec.withColumn("g", F.lit(1)), "g", "row_id")
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") <= 1 and "Join" not in plan
    got = {r.row_id: r for r in found.collect()}
    assert np.allclose(got[1][2:], (0.894427, 0, -0.447214, 1.264911, 1.0, 0.632456), atol=1e-6)
    assert got[4][2:5] == (0, 0, 0)  # a row without terms


def test_svd_sends_small_matrices_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    dense = {g: rng.normal(size=(30, 12)) * (rng.random((30, 12)) < 0.4) * 2.0 ** -np.arange(12) for g in (1, 2)}
    entries = [(g, 100 * g + int(i), int(j), float(m[i, j])) for g, m in dense.items() for i, j in zip(*np.nonzero(m))]
    x = spark.createDataFrame(entries, "g long, row_id long, idx int, value double")

    def check(result):
        coords, sigmas = result
        got = {r.row_id: r for r in coords.collect()}
        for g, m in dense.items():
            u, s, v = np.linalg.svd(m)
            assert np.allclose(sigmas[g], s[:3], atol=1e-6)
            signs = np.where(v[np.arange(3), np.abs(v[:3]).argmax(axis=1)] >= 0, 1, -1)
            for i in np.flatnonzero(m.any(axis=1)):
                r = got[100 * g + i]
                assert r.g == g and np.allclose(r[2:], m[i] @ v[:3].T * signs, atol=1e-5)

    with monkeypatch.context() as patch:
        patch.setattr(svd, "grams", lambda *_: pytest.fail("a small matrix was spread over the cluster"))
        check(truncated_svd(x, "g", "row_id"))
    monkeypatch.setattr(svd, "MOST_ENTRIES", sum(e[0] == 1 for e in entries) - 1)  # now at least one is large
    check(truncated_svd(x, "g", "row_id"))


@pytest.mark.parametrize("truth,pred,counts,metrics", [
    ([0, 0, 0, 0, 4, 4, 4, 4], [0, 0, 0, 4, 0, 0, 4, 4], (3, 1, 2, 2),
     (0.625, 0.75, 0.5, 0.6, 0.666667, 0.666667, 0.571429)),
    ([0, 4], [4, 4], (0, 1, 0, 1), (0.5, 0, 1, 0, 0.5, None, 0.666667)),
    ([4, 4], [4, 4], (0, 0, 0, 2), (1, 0, 1, 0, 1, None, 1)),
])
def test_metrics(spark, truth, pred, counts, metrics):
    df = spark.createDataFrame(list(zip(truth, pred)), "label int, prediction int").withColumn("g", F.lit(1))
    r = quality(df, ["g"]).first()
    assert (r.cm00, r.cm04, r.cm40, r.cm44) == counts
    got = (r.accuracy, r.recall_0, r.recall_4, r.precision_0, r.precision_4, r.f1_0, r.f1_4)
    for g, e in zip(got, metrics):
        assert (g is None and e is None) or abs(g - e) < 1e-6


def labelled_vectors(spark, rows):
    return spark.createDataFrame(
        [(i, y, (idx, val)) for i, (y, idx, val) in enumerate(rows)], "row_id long, label int, vec struct<idx: array<int>, val: array<double>>")


def test_repeated_sgd_passes_match_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    passes = [[(int(rng.choice([0, 4])), sorted(rng.choice(16, 3, replace=False).tolist()), rng.normal(size=3).tolist()) for _ in range(40)] for _ in range(3)]
    w, b, t, alpha = np.zeros(16), 0.0, 1, 0.01
    model = lin.LinearModel.blank("sgd", 16, alpha=alpha)
    for rows in passes:
        for label, idx, val in rows:
            y, eta = (1 if label == 4 else -1), 1 / (alpha * (1000 + t - 1))
            p = w[idx] @ np.array(val) + b
            w *= 1 - eta * alpha
            if y * p <= 1:
                w[idx] += eta * y * np.array(val)
                b += 0.01 * eta * y
            t += 1
        model = lin.fit_pass(model, labelled_vectors(spark, rows), "row_id", order="row_id")
        assert np.allclose(model.w, w) and abs(model.b - b) < 1e-12 and model.t == t


def test_models_do_not_depend_on_how_many_rows_fit_a_task(spark):
    rng = np.random.default_rng(4)
    rows = [(int(rng.choice([0, 4])), sorted(rng.choice(16, 3, replace=False).tolist()), rng.random(3).tolist()) for _ in range(90)]
    split = labelled_vectors(spark, rows).selectExpr("*", "row_id div 30 AS batch_no", "row_id % 5 = 0 AS is_test")
    models = [lin.LinearModel.blank("sgd", 16), lin.LinearModel.blank("pa", 16)]
    one, steps = lin.sequential_learn(models, split, "row_id")
    other, other_steps = lin.sequential_learn(models, split, "row_id", max_task_rows=10)
    assert all(np.allclose(a.w, c.w) and abs(a.b - c.b) < 1e-12 and a.t == c.t for a, c in zip(one, other))
    assert [s[2] for s in steps] == [s[2] for s in other_steps]


@pytest.mark.parametrize("score_first", [False, True])
def test_a_pass_in_rounds_is_the_sequential_pass(spark, score_first):
    rng = np.random.default_rng(6)
    rows = labelled_vectors(spark, [(int(rng.choice([0, 4])), sorted(rng.choice(16, 3, replace=False).tolist()), rng.random(3).tolist()) for _ in range(90)])
    models = [lin.LinearModel("sgd", 16, rng.random(16)), lin.LinearModel("pa", 16, rng.random(16))]
    whole, counts = lin.multi_pass(models, rows, "row_id", 1, score_first=score_first)
    parts, same = lin.multi_pass(models, rows, "row_id", 1, score_first=score_first, round_rows=20)
    assert counts == same and sum(counts[0]) == (90 if score_first else 0)
    for a, b in zip(whole, parts, strict=True):
        assert np.allclose(a.w, b.w) and abs(a.b - b.b) < 1e-12 and a.t == b.t and abs(a.meta["shrink"] - b.meta["shrink"]) < 1e-12


def test_naive_bayes_counts_are_those_of_its_scores(spark):
    rng = np.random.default_rng(7)
    rows = labelled_vectors(spark, [(int(rng.choice([0, 4])), sorted(rng.choice(16, n, replace=False).tolist()), rng.random(n).tolist()) for n in rng.integers(0, 4, 80)])
    feats = feature_rows(rows, ["row_id", "label"])
    model = nb.fit(feats.where("row_id < 40"), rows.where("row_id < 40"), 16, alpha=0.5)
    scored = nb.score(model, feats.drop("label"), rows.select("row_id", "label"), ["row_id"]).collect()
    assert nb.confusion(model, rows) == [sum((r.label, r.prediction) == pair for r in scored) for pair in ((0, 0), (0, 4), (4, 0), (4, 4))]


@pytest.mark.parametrize("shards", [2, 4, 8])
def test_every_shard_has_a_task_of_its_own(spark, shards):
    dealt = lin.one_task_per_shard(spark.range(100).selectExpr(f"CAST(id % {shards} AS int) AS _shard"), shards)
    tasks = dealt.select("_shard", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r.task for r in tasks}) == shards
