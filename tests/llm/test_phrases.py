"""Phrases: against counting every run of words in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from murmuration.llm.phrases import Summary, collocations, document_collocations, frequent_phrases
from tests.llm.rows import WORDS, documents, odd_rows


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def counted(rows: list[tuple]) -> dict[str, Counter]:
    """All phrases of 1 to 4 words by language."""
    out = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                out[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return out


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    out = set()
    for lang, f in counted(rows).items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = defaultdict(int)
        for p, a in held.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    covered[p[i : i + m]] = max(covered[p[i : i + m]], a)
        scored = []
        for p, a in held.items():
            if 100 * covered[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


def made_up(seed: int) -> list[tuple]:
    """Texts in which some words like to stand together."""
    rng = random.Random(seed)
    pairs = [(rng.choice(WORDS), rng.choice(WORDS).title(), rng.choice(WORDS)) for _ in range(30)]
    rows = []
    for _ in range(400):
        words = []
        while len(words) < 60:
            words += rng.choice(pairs)[: rng.choice([2, 3])] if rng.random() < 0.4 else [rng.choice(WORDS[:60])]
        gaps = rng.choices([" ", "  ", "\t", ", ", ".", "\n"], [70, 5, 5, 10, 5, 5], k=len(words))
        rows.append((rng.choice(["en", "en", "en", "de", None]), "".join(w + g for w, g in zip(words, gaps, strict=True))))
    return rows


@pytest.mark.parametrize("least", [3, 30])
def test_equals_counting_everything(spark, least):
    rows = [*made_up(1), *(("en", t) for _, t, *_ in odd_rows()), *[("fr", "encore et encore et encore")] * 40]
    got = collocations(spark.createDataFrame(rows, "lang string, text string").repartition(5), least, top=50)
    assert {tuple(r) for r in got.collect()} == expected(rows, least, 50)


def test_counts_of_single_words_and_totals(spark):
    rows = made_up(2)
    got = {(r["lang"], r["phrase"]): r["n"] for r in frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), 20).collect()}
    want = {}
    for lang, f in counted(rows).items():
        want |= {(lang, " ".join(p)): n for p, n in f.items() if n >= 20}
        want[lang, None] = sum(n for p, n in f.items() if len(p) == 1)
    assert got == want


@pytest.mark.parametrize("seed", range(5))
def test_summary_keeps_every_frequent_key(seed):
    rng = np.random.default_rng(seed)
    stream = np.minimum(rng.zipf(1.3, 200_000), 1 << 30).astype(np.uint32)
    summary = Summary(len(stream) // 50 + 1)
    for part in np.array_split(stream, 40):
        summary.add(*np.unique(part, return_counts=True))
    keys, counts = summary.settle()
    true = dict(zip(*np.unique(stream, return_counts=True), strict=True))
    assert summary.lost < 50 and len(keys) <= summary.capacity
    assert {k for k, n in true.items() if n >= 50} <= set(keys[counts + summary.lost >= 50])
    assert all(n <= true[k] <= n + summary.lost for k, n in zip(keys, counts, strict=True))


def test_empty_table_and_clashing_columns(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    rows = [("en", "good day to you")] * 5
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "lang string, text string, phrase string, n int, words int")
    assert {tuple(r) for r in collocations(docs, 5).collect()} == expected(rows, 5, 2000)


def test_documents_table(spark, sf0001):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "text").collect()]
    assert {tuple(r) for r in document_collocations(spark, sf0001).collect()} == expected(rows, 30, 2000)
