"""Token ids, their binary files and the length table."""

import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from murmuration.llm import simple8b, token_counts, token_files
from murmuration.llm.words import count_words, plain_words, split_words
from murmuration.session import fresh_path
from tests.llm.rows import documents, odd_rows, sentence


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_words_of_a_slice_are_those_of_its_rows():
    texts = ["a b", None, "", " C  d\te\n", "é É a", " x"]
    for start in range(len(texts)):
        part = pa.array(texts).slice(start)
        codes, offsets, words = split_words(part, lower=True)
        got = [[words[c].as_py() for c in codes[a:b]] for a, b in zip(offsets, offsets[1:])]
        assert got == [[w.replace("C", "c") for w in (t or "").split()] for t in texts[start:]]
        assert count_words(part).tolist() == [len((t or "").split()) for t in texts[start:]]
    hashes, offsets = plain_words(pa.array(["Hello, world -- !", "HELLO world"]))
    assert offsets.tolist() == [0, 2, 4] and hashes[:2].tolist() == hashes[2:].tolist()


@pytest.mark.parametrize("top", [1, 2, 50, 1 << 15, 1 << 31, (1 << 64) - 1])
def test_packed_words_give_the_values_back(top):
    rng = random.Random(top)
    values = np.array([rng.choice([0, 1, rng.randint(0, top), top]) for _ in range(3000)], np.uint64)
    assert (simple8b.decode(simple8b.encode(values)) == values).all()
    assert len(simple8b.encode(np.ones(600, np.uint64))) == 10
    assert len(simple8b.decode(simple8b.encode(np.empty(0, np.uint64)))) == 0


def test_files_hold_every_document_in_order(spark, tokenizer):
    rng = random.Random(1)
    rows = odd_rows() + [(i, sentence(rng, rng.randint(1, 90)) + " <|endoftext|> don't") for i in range(10, 60)]
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(documents(spark, rows), path, end_id=2)
    got = sorted(token_files.token_file_index(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows}
    start = 0
    for r in got:
        own = ids[r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(own), zlib.crc32(struct.pack(f"<{len(own)}I", *own)))
        start += len(own)
    assert {r["doc_id"]: r["ids"] for r in token_files.read_token_files(spark, path).collect()} == ids


def test_files_keep_their_order_in_a_numbered_folder(spark, tokenizer):
    path = f"{fresh_path(spark, 'run')}/part-7-c9"
    token_files.write_token_files(documents(spark, [(i, "a few words " * i) for i in range(300)]), path, end_id=2)
    got = {r["doc_id"]: r["start"] for r in token_files.token_file_index(spark, path).collect()}
    assert sorted(got, key=got.get) == list(range(300))


def test_no_documents_give_empty_results(spark):
    none = documents(spark, [])
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(none, path, end_id=2)
    assert token_files.token_file_index(spark, path).count() == 0
    table = token_counts.length_table(token_counts.token_lengths(none))
    assert table.count() == 0 and tuple(token_counts.tokens_kept_at(table, 5).first()) == (0, 0)


def test_damaged_files_are_noticed():
    whole = token_files.pack_segment([1], np.arange(9), np.array([0, 9])) + b"\n"
    assert [ids.tolist() for _, ids, _ in token_files.unpack_segments(whole)] == [list(range(9))]
    with pytest.raises(ValueError):
        list(token_files.unpack_segments(whole[:-1]))


def test_lengths_answer_every_limit(spark, tokenizer):
    rng = random.Random(2)
    rows = odd_rows() + [(i, sentence(rng, rng.randint(1, 40))) for i in range(10, 80)]
    lengths = [len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    table = token_counts.length_table(token_counts.token_lengths(documents(spark, rows))).cache()
    for r in table.collect():
        n = r["n_tokens"]
        assert r["documents"] == lengths.count(n)
        assert r["documents_from"] == sum(x >= n for x in lengths)
        assert r["tokens_from"] == sum(x for x in lengths if x >= n)
        assert r["tokens_total"] == sum(lengths)
        assert r["tokens_kept"] == sum(min(x, n) for x in lengths)
        assert r["documents_within"] == pytest.approx(sum(x <= n for x in lengths) / len(lengths))
    for limit in (0, 17, 10**6):
        assert tuple(token_counts.tokens_kept_at(table, limit).first()) == (sum(x > limit for x in lengths), sum(min(x, limit) for x in lengths))
    median = sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    assert token_counts.length_quantiles(table, [0.5]).first()[0] == median
