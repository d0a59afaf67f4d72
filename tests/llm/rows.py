"""Small tables for the tests of the training-data operators. All texts are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, row string, key string, id long, n int, path string"
WORDS = [a + b + c for a in "bdfgklp" for b in "aeiou" for c in ("n", "r", "st", "l")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text) or (doc_id, text, source) rows, with further columns whose names operators might use themselves."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "s", "r", "k", 7, 1, "p") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def odd_rows() -> list[tuple]:
    """Null, empty, blank and very long texts, a null id and repeated rows."""
    rng = random.Random(5)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, sentence(rng, 30_000)), (5, "x" * 5_000), (None, "no id here at all"),
        (6, "Two equal rows\nwith a second line"), (6, "Two equal rows\nwith a second line"), (7, "naïve 日本語 🎉\x00 ▁ \x1c end"), (8, "one"),
    ]
