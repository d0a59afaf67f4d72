"""Segmentation, leaks, toxicity, shards and the pipeline."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from murmuration.llm.leaks import align, find_leaks
from murmuration.llm.mixture_shards import mixture_shards
from murmuration.llm.pieces import PieceModel, encode_pieces
from murmuration.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity, swap_groups
from murmuration.llm.words import plain_words
from tests.llm.rows import WORDS, documents, odd_rows, sentence


def test_segmentations_match_trying_all(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = PieceModel(f.read())
    texts = ["", "a", "hello you", "to the end", "  is\nit", "né 🎉", "▁x"]

    def every(text, spelt):
        """All ways through a text as (score, ids)."""
        if not text:
            return [(0.0, ())]
        found = []
        for n in range(1, len(text) + 1):
            if text[:n] in model.known and "￿" not in text[:n]:
                i, score = model.known[text[:n]]
                found += [(score + s, (i, *ids)) for s, ids in every(text[n:], spelt[n:])]
        if text[0] not in model.known:
            own = tuple(model.byte_ids[b] for b in spelt[0].encode())
            found += [(len(own) * model.byte_score + s, own + ids) for s, ids in every(text[1:], spelt[1:])]
        return found

    got = {r["doc_id"]: r for r in encode_pieces(documents(spark, list(enumerate(texts))), n_best=5).collect()}
    for i, text in enumerate(texts):
        spelt = " " + text
        ways = sorted(every(spelt.replace("▁", "￿").replace(" ", "▁"), spelt), reverse=True)[:5]
        own = got[i]
        assert own["restored"] and model.decode(own["ids"]) == text
        assert [own["score"], *(o["score"] for o in own["others"])] == pytest.approx([s for s, _ in ways], abs=1e-3)
        scores = {ids: s for s, ids in every(spelt.replace("▁", "￿").replace(" ", "▁"), spelt)}
        for other in own["others"]:
            ids = list(own["ids"])
            for change in sorted(other["changes"], key=lambda c: -c["start"]):
                ids[change["start"] : change["start"] + change["length"]] = change["ids"]
            assert scores[tuple(ids)] == pytest.approx(other["score"], abs=1e-3)


def test_decoding_gives_odd_texts_back(spark):
    got = encode_pieces(documents(spark, odd_rows())).collect()
    assert len(got) == len(odd_rows()) and all(r["restored"] for r in got)
    assert encode_pieces(documents(spark, [])).count() == 0


def test_leaks_are_found_when_edited(spark):
    rng = random.Random(1)
    items = [(i, sentence(rng, 30 + i)) for i in range(8)] + [(90, None), (91, "too short"), (92, "")]
    rows = odd_rows() + [(i, sentence(rng, 300)) for i in range(20, 60)]
    planted = set()
    for i in range(100, 140):
        item, text = items[i % 8]
        words = text.split()
        if i % 3 == 0:
            words = ["edit" if k % 9 == 4 else w for k, w in enumerate(words) if k % 11 != 7]
        rows.append((i, f"{sentence(rng, rng.randint(0, 200))}\n{' '.join(words).upper()}, {sentence(rng, rng.randint(0, 200))}"))
        planted.add((i, item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(documents(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == planted
    for r in got:
        size = len(items[r["item_id"]][1].split())
        assert r["similarity"] == 1 if r["doc_id"] % 3 else 0.5 <= r["similarity"] < 1
        assert abs(r["end_word"] - r["first_word"] - size) <= (0 if r["doc_id"] % 3 else 8)
    assert find_leaks(documents(spark, []), benchmark).count() == 0
    assert find_leaks(documents(spark, rows), benchmark.where("false")).count() == 0


def test_short_items_must_occur_whole(spark):
    docs = documents(spark, [(1, "A note on the capital of France and its parks."), (2, "They ask: what is the capital of France?")])
    benchmark = spark.createDataFrame([(1, "What is the capital of France")], "item_id long, text string")
    assert [r["doc_id"] for r in find_leaks(docs, benchmark).collect()] == [2]


def test_seeds_miss_few_of_all_alignments(spark):
    """Copies with up to every third word changed, against aligning every item with every text."""
    rng = random.Random(12)
    items = [sentence(rng, rng.randint(15, 50)) for _ in range(30)]
    rows = []
    for i in range(150):
        share = rng.choice([0, 0.05, 0.1, 0.2, 0.3])
        copy = [w if rng.random() >= share else rng.choice(WORDS) for w in items[i % 30].split()]
        rows.append((i, " ".join([sentence(rng, 40), *copy, sentence(rng, 40)])))
    texts, wanted = ([plain_words(pa.array([t]))[0] for t in some] for some in ([t for _, t in rows], items))
    held = set()
    for i, own in enumerate(texts):
        filled = np.ones((len(items), max(map(len, wanted))), np.uint64)
        for k, words in enumerate(wanted):
            filled[k, : len(words)] = words
        score, _ = align(np.repeat(own[None], len(items), axis=0), filled)
        held |= {(i, k) for k, words in enumerate(wanted) if score[k] >= len(words)}
    found = find_leaks(documents(spark, rows), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert len(held) > 100 and got <= held and len(got) >= 0.95 * len(held)


def test_quotes_of_long_items_are_leaks(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, 400)) for i in range(4)]
    rows, planted = [(i, sentence(rng, 500)) for i in range(20)], {}
    for i, (start, n) in enumerate([(0, 150), (130, 150), (250, 150), (77, 40), (360, 40), (200, 20), (10, 12)]):
        words = items[i % 4][1].split()[start : start + n]
        if i == 1:
            words[50:100:10] = ["edit"] * 5
        before = rng.randint(0, 90)
        rows.append((100 + i, f"{sentence(rng, before)} {' '.join(words)} {sentence(rng, 90)}"))
        if n >= 30:
            planted[100 + i, i % 4] = (before, n)
    # two quotes with other words between them: the passage is one of them, not the words between
    apart = items[0][1].split()
    rows.append((200, " ".join(apart[:40] + sentence(rng, 60).split() + apart[100:150])))
    planted[200, 0] = (100, 50)
    got = {(r["doc_id"], r["item_id"]): r for r in find_leaks(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert set(got) == set(planted)
    for key, (first, n) in planted.items():
        r = got[key]
        assert r["similarity"] < 0.5 and r["n_words"] == r["end_word"] - r["first_word"]
        assert abs(r["first_word"] - first) <= 3 and abs(r["n_words"] - n) <= 4


def test_toxicity_ignores_groups_and_learns_insults(spark):
    """Insults are made-up words; groups are mentioned more often in toxic texts, which must not count."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        words = sentence(rng, 30).split()
        if toxic and i % 4:
            words.insert(rng.randrange(30), "grumpf" + rng.choice(["", "er", "est!"]))
        if rng.random() < (0.7 if toxic else 0.05):
            words.insert(rng.randrange(30), rng.choice(["muslims", "Jews", "women,"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame(labels[:700], "doc_id long, toxic int")
    docs = documents(spark, rows)
    scores = {f: {r["doc_id"]: r["score"] for r in score_toxicity(docs, fit_toxicity(docs, table, fairness=f)).collect()} for f in (0.0, 1.0)}
    fair = scores[1.0]
    assert all((fair[i] >= 0.5) == (i % 3 == 0 and i % 4 > 0) for i, _ in labels[700:])
    neutral = [i for i, t in rows if i % 3 and swap_groups(t)]
    assert len(neutral) > 10 and np.mean([fair[i] for i in neutral]) < 0.7 * np.mean([scores[0.0][i] for i in neutral])
    odd = score_toxicity(documents(spark, odd_rows()), fit_toxicity(docs, table)).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r["score"] <= 1 and r["predicted"] == 0 for r in odd)
    empty = fit_toxicity(docs, table.where("false"))
    assert {r["score"] for r in score_toxicity(docs, empty).collect()} == {0.5}
    agreed = score_toxicity(docs, fit_toxicity(docs, table.where("toxic = 0")))
    assert agreed.agg({"score": "max"}).first()[0] < 0.1


def test_toxicity_of_documents_that_share_an_id(spark):
    """They count like documents of their own, each swapped copy held against its own text. The insult is a made-up word."""
    rng = random.Random(4)
    texts = [f"{sentence(rng, 10)} {'muslims' if i % 3 else 'people'} {'grumpf' if i % 2 else 'fine'}" for i in range(200)]
    models = []
    for shared in (True, False):
        ids = [i % 2 if shared else i for i in range(200)]
        labels = spark.createDataFrame(sorted({(k, k % 2) for k in ids}), "doc_id long, toxic int")
        docs = documents(spark, list(zip(ids, texts, strict=True)))
        models.append(fit_toxicity(docs, labels))
    scores = [m.scores(pa.array(texts)) for m in models]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_large_batches_are_scored_in_pieces(spark):
    """Scores are those of each text alone, however many a batch holds."""
    model = ToxicityModel(("bad", "ba*"), np.array([1.0, 0.5]), -1.0)
    texts = ["bad " * 300_000, "good", None, "", *["so bad"] * 5] * 4
    got = {r["doc_id"]: r["score"] for r in score_toxicity(documents(spark, list(enumerate(texts))), model).collect()}
    assert [got[i] for i in range(len(texts))] == [model.scores(pa.array([t], pa.string()))[0] for t in texts]


def test_groups_are_swapped_within_their_list():
    assert swap_groups("no group") == []
    copies = swap_groups("Some Women, and jews.")
    assert copies[0] == "Some people, and people." and len(set(copies)) == 3 and all(c.startswith("Some ") and c.endswith(".") for c in copies)


@pytest.mark.parametrize("shards", [1, 4, 7])
def test_shards_hold_the_same_mixture(spark, shards):
    rows = [(i, "t", "hot" if i % 3 else ["a", "b", None][i % 9 // 3]) for i in range(500)] + [(7, "t", "hot")] * 40
    got = mixture_shards(documents(spark, rows), shards).collect()
    assert Counter((r["doc_id"], r["source"]) for r in got) == Counter((r[0], r[2]) for r in rows)
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(shards)}
    assert all(own == list(range(len(own))) for own in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in Counter(r[2] for r in rows).items():
        for s in range(shards):
            assert abs(sum(r["shard"] == s and r["source"] == source for r in got) - n / shards) <= 2
    assert mixture_shards(documents(spark, []), shards).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").cache()
    columns = docs.columns
    extra = spark.createDataFrame([(10**6 + i, t, None, None, None) for i, t in odd_rows() if i], docs.schema)
    docs = docs.unionByName(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.cut_lineage(stage(spark, docs, sf0001))
        assert left.columns == columns and left.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        assert 0.7 * docs.count() < left.count() <= docs.count(), name
        docs = left
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).where("restored").count() == docs.count()
