from pyspark.sql import functions as F

from murmuration.functions.text import STOP_WORDS, cleaned, terms


def test_stop_list():
    assert len(STOP_WORDS) == 153 and len(set(STOP_WORDS)) == 153
    assert not any("'" in w for w in STOP_WORDS)
    assert {"won", "not", "were"} <= set(STOP_WORDS) and not {"could", "would", "well"} & set(STOP_WORDS)


CASES = [
    ("I LOVE this movie!!!", "love movie"),
    ("Great movie.", "great"),
    ("Don't stop, it's not over", "dont"),
    ("@bob #win http://x.co well-known a_b ok", "ok"),
    ("what?!really wait...what", "whatreally"),
    ("We're sure we'll win", "sure well win"),
    ("x 2 b4 2009", "x 2 b4 2009"),
    ("Café ÜBER niño", "café über niño"),
    ("don’t go", "go"),
    ("good\tgood\nbad day", "good good bad day"),
    ("a b\u0085c\x1ce", "b c e"),
    ("could would won", "could would"),
    ("?! ...", ""),
    ("", ""),
    (None, ""),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", cleaned(F.col("t")).alias("c")).collect()}
    assert [got[i] for i in range(len(CASES))] == [c for _, c in CASES]


def test_terms_drop_single_characters(spark):
    df = spark.createDataFrame([("x 2 b4 2009 ab",)], "t string")
    assert df.select(terms(F.col("t")).alias("t")).first().t == ["b4", "2009", "ab"]


def test_blank_texts_are_those_without_words(spark):
    from murmuration.sources.envelopes import is_blank

    texts = [None, "", " \t\r\n", "\x1c\x1d\x1e\x1f\x85", "\u2028\u3000\xa0", "a", " . ", "\u200b"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(is_blank(F.col("t")).alias("b")).collect()
    assert [r.b for r in got] == [not (t or "").split() for t in texts]
