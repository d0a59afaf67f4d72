"""Near copies, repeated lines, linked vectors and their components against brute force."""

import math
import random
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pytest

from murmuration.llm import vector_links as links_module
from murmuration.llm.components import components
from murmuration.llm.near_copies import near_copies
from murmuration.llm.repeated_lines import drop_repeated_lines
from murmuration.llm.vector_links import vector_links
from tests.llm.rows import WORDS, documents, odd_rows, sentence


def groups(nodes, links):
    """Smallest reachable node of each node."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


@pytest.mark.parametrize("links", [
    [], [(3, 3)], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 90)], [(50 - i, 50 - 2 * i) for i in range(1, 25)],
    [(random.Random(i).randrange(200), random.Random(-i - 1).randrange(200)) for i in range(150)],
])
def test_components(spark, links):
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == groups(linked, [(a, b) for a, b in links if a != b])


@pytest.mark.parametrize("name", [lambda i: 2**62 + i, lambda i: f"page-{i:03}"])
def test_components_of_ids_of_any_kind(spark, name):
    links = [(name(i), name(i + k)) for i in range(0, 60, 3) for k in (1, 2)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, ["a", "b"])).collect()}
    assert got == {name(i + k): name(i) for i in range(0, 60, 3) for k in range(3)}


def edited(rng, text, share):
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split())


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_copies_match_comparing_all_pairs(spark, words, percent):
    rng = random.Random(words)
    rows = odd_rows() + [(i, sentence(rng, rng.randint(1, 6))) for i in range(20, 60)]
    for base in range(6):
        text = sentence(rng, rng.randint(80, 200))
        rows += [(1000 - 40 * base - k, edited(rng, text, rng.choice([0, 0.005, 0.01, 0.02, 0.05]))) for k in range(40)]
    rows += [(2000 + i, rows[30][1].upper()) for i in range(50)]
    sets = {}
    for i, text in rows:
        found = [w for w in (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).replace("\n", " ").replace("\t", " ").split(" ") if w]
        sets[i] = set(zip(*(found[k:] for k in range(words)))) or ({tuple(found)} if found else set())
    known = [i for i in sets if i is not None]
    links = [(a, b) for a in known for b in known if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = groups(known, links)
    got = near_copies(documents(spark, rows), words, percent).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), expected.get(i), i is None or expected[i] == i)


def test_repeated_lines_match_comparing_all_runs(spark):
    rng = random.Random(3)
    pool = [sentence(rng, rng.randint(1, 12)) for _ in range(12)] + ["", " "]
    rows = odd_rows() + [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14)))) for i in range(20, 90)]
    rows += [(500 + i, rows[40][1]) for i in range(20)]
    least, seen, expected = 15, set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = (text or "").split("\n")
        filled = [k for k, line in enumerate(lines) if line.encode().split()]
        runs = [(filled[a], filled[b], tuple(lines[k] for k in filled[a : b + 1])) for a in range(len(filled)) for b in range(a, len(filled))]
        gone = set()
        for a, b, run in runs:
            if sum(len(line.encode().split()) for line in run) >= least:
                if run in seen:
                    gone |= set(range(a, b + 1))
                seen.add(run)
        expected[i] = (None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    got = drop_repeated_lines(documents(spark, rows), least)
    assert got.columns == [*documents(spark, []).columns, "lines_removed"]
    rows_got = got.collect()
    assert len(rows_got) == len(rows)
    assert {r["doc_id"]: (r["text"], r["lines_removed"]) for r in rows_got} == expected


def test_linked_vectors_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, [x * (1 + i % 3) + rng.gauss(0, 0.12) for x in rng.choice(centres)]) for i in range(400, 0, -1)]
    odd = [(500, None), (501, []), (502, [0.0] * 6), (503, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (504, [math.nan] * 6), (505, [math.inf] * 6), (506, [1e200] * 6), (507, [1e-200] * 6), (508, [1.0]), (None, rows[0][1])]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<double>, cell string, home int")

    def cosine(a, b):
        a, b = ([x / max(map(abs, v)) for x in v] for v in (a, b))
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    usable = {**dict(rows), 506: [1.0] * 6, 507: [1.0] * 6}
    links = [(a, b) for a in usable for b in usable if a < b and cosine(usable[a], usable[b]) >= 0.95]
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    lowest = groups([i for i, _ in rows + odd if i is not None], links)
    got = vector_links(frame).collect()
    assert len(got) == len(rows) + len(odd) and len(links) > 1000
    for r in got:
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"], r["kept"]) == (count[i], lowest.get(i), i is None or lowest[i] == i)


def test_vectors_are_sent_once_per_block(spark, monkeypatch):
    rng = random.Random(6)
    frame = spark.createDataFrame([(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(3000)], "vec_id long, embedding array<float>")
    plain = sorted(vector_links(frame).collect())
    sent = spark.sparkContext.accumulator(0)
    compare = links_module._links_of_blocks(0.95)

    def counted(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        sent.add(sum(b.num_rows for b in held))
        yield from compare(key, iter(held))

    monkeypatch.setattr(links_module, "BLOCK", 8 * 500)
    monkeypatch.setattr(links_module, "_links_of_blocks", lambda least: counted)
    assert sorted(vector_links(frame).collect()) == plain
    assert sent.value == 3000 * 6


def test_empty_tables(spark):
    assert near_copies(documents(spark, [])).count() == 0
    assert drop_repeated_lines(documents(spark, [])).count() == 0
    assert vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
