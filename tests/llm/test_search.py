"""Ranked search: against scoring every document for every query in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from murmuration.llm.search import benchmark_matches, search
from tests.llm.rows import WORDS, documents, odd_rows, sentence


def terms(text: str | None) -> Counter:
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded))


def expected(queries: list[tuple], docs: list[tuple], top: int = 20) -> list[tuple]:
    held = [(d, terms(t)) for d, t in docs]
    N, L = sum(bool(t) for _, t in held), sum(t.total() for _, t in held)
    df = Counter(word for _, t in held for word in t)
    out = []
    for item, text in dict.fromkeys(queries):
        scored = []
        for doc, found in held:
            if not found:
                continue
            m, score = 100 - 25 + 25 * found.total() * N // L, 0
            for word, times in terms(text).items():
                if tf := found[word]:
                    score += times * math.floor(1000 * math.log((2 * N + 2) / (2 * df[word] + 1))) * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def found(result) -> list[tuple]:
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, result.collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_equals_scoring_all_pairs(spark, seed):
    rng = random.Random(seed)
    common = WORDS[:6]
    text = lambda n: " ".join(rng.choice([*common, *rng.sample(WORDS, 2)]) for _ in range(n)).replace("b", "B", 2)
    docs = [*((r[0], r[1]) for r in odd_rows()), *((100 + k, text(rng.choice([1, 5, 40, 400]))) for k in range(300)), *((1000 + k, "same words here") for k in range(50))]
    queries = [(1, text(12)), (2, common[0] + " " + common[0].upper()), (3, "same here"), (3, "same here"), (4, None), (5, "!?"), (6, "nowhere"), (None, text(3)), (7, "日本語 naïve x-y")]
    got = search(spark.createDataFrame(queries, "item_id long, text string"), documents(spark, docs))
    assert found(got) == expected(queries, docs)


def test_more_queries_than_a_bundle_holds(spark):
    rng = random.Random(9)
    docs, queries = [(k, sentence(rng, 20)) for k in range(60)], [(k, sentence(rng, 3)) for k in range(600)]
    got = search(spark.createDataFrame(queries, "item_id long, text string"), documents(spark, docs), top=3)
    assert found(got) == expected(queries, docs, 3)


def test_empty_tables(spark):
    none, some = documents(spark, []), documents(spark, [(1, "a text")])
    for queries, docs in ((none, some), (some, none)):
        assert search(queries.withColumnRenamed("doc_id", "item_id"), docs).count() == 0


def test_benchmark_table(spark, sf0001):
    rows = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(key, "text").collect()]
    assert found(benchmark_matches(spark, sf0001)) == expected(rows("benchmark", "item_id"), rows("documents", "doc_id"))
