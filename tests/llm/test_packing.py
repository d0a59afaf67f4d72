"""Packing: against the rule applied one sequence after another, and an exact round trip of ids."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmuration.llm.packing import join_sequences, pack_pieces, packed_documents, packing_plan, token_pieces
from tests.llm.rows import documents, odd_rows


def one_by_one(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-two-fit on plain lists."""
    left, done = sorted(lengths, reverse=True), []
    while left:
        own, room = [], capacity
        for n in list(left):
            if n <= room:
                own.append(n)
                left.remove(n)
                room -= n
        shortest = min(own)
        pairs = [(a + b) for i, a in enumerate(left) for b in left[i + 1 :] if a + b <= room + shortest]
        if room and pairs and max(pairs) > shortest:
            a, b = max(((a, b) for i, a in enumerate(left) for b in left[i + 1 :] if a + b == max(pairs)), key=lambda p: p[1])
            own.remove(shortest)
            left += [shortest]
            left.remove(a)
            left.remove(b)
            left.sort(reverse=True)
            own += [a, b]
        done.append(sorted(own))
    return done


def filled(plan: np.ndarray, counts: dict[int, int]) -> dict[int, list[tuple[int, int]]]:
    """Offset and length of every piece by sequence."""
    out = defaultdict(list)
    for k, (n, first, times, sequence, offset) in enumerate(plan.tolist()):
        end = plan[k + 1, 1] if k + 1 < len(plan) and plan[k + 1, 0] == n else counts[n]
        for nth in range(int(end) - first):
            out[sequence + nth // times].append((offset + nth % times * n, n))
    return out


@pytest.mark.parametrize("seed", range(40))
def test_plan_is_the_rule_applied_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 20, 50])
    kinds = rng.sample(range(1, capacity + 1), min(capacity, rng.choice([2, 5, 12])))
    lengths = [rng.choice(kinds) for _ in range(rng.choice([1, 30, 150]))]
    counts = dict(Counter(lengths))
    got = filled(packing_plan(counts, capacity), counts)
    for own in got.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= capacity
    expected = one_by_one(lengths, capacity)
    assert sorted(sorted(n for _, n in own) for own in got.values()) == sorted(expected)


def test_plan_does_not_grow_with_the_corpus():
    rng = random.Random(1)
    few = Counter(rng.randint(1, 256) for _ in range(20_000))
    plans = [packing_plan({n: c * times for n, c in few.items()}, 256) for times in (1, 100_000)]
    assert len(plans[1]) < 3 * len(plans[0])


def test_sequences_give_the_documents_back(spark):
    docs = documents(spark, [*odd_rows(), (9, "ends <|endoftext|>  here"), *((100 + k, "the same text") for k in range(300))])
    pieces = token_pieces(docs, 64, end_id=0)
    packed = pack_pieces(pieces, 64)
    rows = packed.collect()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in join_sequences(packed).collect()}
    texts = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"] or 0, r["piece"])):
        own = sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert own.tobytes() == r["ids"]
        texts[r["doc_id"]].append((r["start"], own))
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in docs.where("doc_id IS NULL OR doc_id <> 6").collect():
        expected = [*exact.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        assert np.concatenate([ids for _, ids in texts[row["doc_id"]]]).tolist() == expected
        assert [at for at, _ in texts[row["doc_id"]]] == np.cumsum([0, *(len(ids) for _, ids in texts[row["doc_id"]])])[:-1].tolist()
    assert len(texts[6]) == 2  # repeated rows each have their place
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in rows)


def test_empty_table_and_wrong_lengths(spark):
    assert pack_pieces(token_pieces(documents(spark, []), 8, end_id=0), 8).count() == 0
    for wrong in (None, 0, 9):
        with pytest.raises(ValueError, match="1 to 8"):
            pack_pieces(spark.createDataFrame([(wrong,)], "length long"), 8)


def test_documents_table(spark, sf0001):
    got = packed_documents(spark, sf0001)
    assert got.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    full = got.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n"), F.count("*"), F.sum("n")).first()
    assert full[0] <= 2048 and full[1] <= full[2] / 2048 * 1.02 + 1
