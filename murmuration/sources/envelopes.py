"""Decoding of raw stream lines.

A line is one JSON object whose members are records (``feature0`` the label,
``feature1`` the text). Decoding uses a declared schema, ``map<string,
variant>``: the map keeps members in written order (repeated keys included)
and the variant values keep their JSON types, so a quoted label, a numeric
text or a member that is not an object are told apart without guessing.

A line counts as one JSON object only when nothing follows the object: the
line is parsed again as the first element of a two-element array whose second
element is the line's own digest, which only a complete single value can be
followed by.

Repeated keys are rare. Lines without them are decoded inside their own row
(no shuffle); only lines with repeated keys are grouped by (line, key) so that
the last value wins and the first position is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.functions.text import WHITESPACE

ENVELOPE_SCHEMA = "map<string, variant>"
RECORD_COLUMNS = ["line_id", "pos", "key", "label", "text"]

#: Single quotes are no JSON.
_STRICT = {"allowSingleQuotes": "false"}
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def is_blank(value: Column) -> Column:
    """Empty or only white space (null counts as empty)."""
    return F.coalesce(value, F.lit("")).rlike(f"^{WHITESPACE}*$")


def parsed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_m`` (the member map, or null) and ``_obj`` (the line is exactly one JSON object)."""
    v = F.col(value)
    digest = F.md5(F.coalesce(v, F.lit("")))
    check = F.from_json(F.concat(F.lit("["), v, F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT)
    single = F.coalesce((F.size(check) == 2) & (check[1] == digest), F.lit(False))
    # within a record, the last value of a repeated key wins
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    m = F.from_json(v, ENVELOPE_SCHEMA, _STRICT)
    return lines.withColumn("_m", m).withColumn("_obj", m.isNotNull() & single & ~is_blank(v))


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def record_fields(v: Column) -> list[Column]:
    """``label`` and ``text`` of one record variant.

    label: a JSON integer, or a string holding only an integer (white space
    around it allowed), that fits an int; otherwise null. text: a JSON string,
    otherwise ''.
    """
    t0 = F.schema_of_variant(F.variant_get(v, "$.feature0", "variant"))
    t1 = F.schema_of_variant(F.variant_get(v, "$.feature1", "variant"))
    digits = F.regexp_extract(F.variant_get(v, "$.feature0", "string"), r"^\s*([+-]?[0-9]+)\s*$", 1)
    label = F.when(t0.isin(*_INT_TYPES), F.try_variant_get(v, "$.feature0", "int")).when(
        (t0 == "STRING") & (digits != ""), digits.try_cast("int"))
    text = F.when(t1 == "STRING", F.variant_get(v, "$.feature1", "string")).otherwise(F.lit(""))
    return [label.cast("int").alias("label"), text.alias("text")]


def decode_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record: ``line_id, pos, key, label, text`` plus the ``keep`` columns of its line."""
    keep = [c for c in (keep or []) if c != "line_id"]
    p = parsed_lines(lines).filter(F.col("_obj"))
    keys = F.map_keys("_m")
    has_dup = F.size(F.array_distinct(keys)) < F.size(keys)

    objs = F.filter(F.map_entries("_m"), lambda e: is_object(e["value"]))
    fast = p.filter(~has_dup).select("line_id", *keep, F.posexplode(objs).alias("pos", "_e"))
    fast = fast.select("line_id", F.col("pos").cast("int").alias("pos"), F.col("_e.key").alias("key"),
                       *record_fields(F.col("_e.value")), *keep)

    slow = p.filter(has_dup).select("line_id", *keep, F.posexplode("_m").alias("_src", "key", "_rec"))
    slow = slow.select("line_id", *keep, "_src", "key",
                       F.struct(is_object(F.col("_rec")).alias("is_obj"), *record_fields(F.col("_rec"))).alias("_v"))
    slow = (slow.groupBy("line_id", *keep, "key")
            .agg(F.min("_src").alias("_first"), F.max_by("_v", "_src").alias("_v"))
            .filter(F.col("_v.is_obj")))
    slow = slow.withColumn("pos", (F.row_number().over(Window.partitionBy("line_id").orderBy("_first")) - 1).cast("int"))
    slow = slow.select("line_id", "pos", "key", F.col("_v.label").alias("label"), F.col("_v.text").alias("text"), *keep)
    return fast.unionByName(slow)


def last_members() -> Column:
    """Members of ``_m``; a repeated key counts with its last value."""
    keys, entries = F.map_keys("_m"), F.map_entries("_m")
    n = F.size(keys)
    last_only = F.filter(entries, lambda e, i: ~F.exists(F.slice(keys, i + 2, F.greatest(n - i - 1, F.lit(1))),
                                                          lambda k: (k == e["key"]) & (i + 1 < n)))
    return F.when(F.size(F.array_distinct(keys)) < n, last_only).otherwise(entries)


def member_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records of each line without positions, using only per-row expressions (usable in streaming
    aggregations). A repeated key keeps its last value."""
    keep = [c for c in (keep or []) if c != "line_id"]
    p = parsed_lines(lines).filter(F.col("_obj"))
    objs = F.filter(last_members(), lambda e: is_object(e["value"]))
    return p.select("line_id", *keep, F.explode(objs).alias("_e")).select(
        "line_id", F.col("_e.key").alias("key"), *record_fields(F.col("_e.value")), *keep)


def line_status(lines: DataFrame) -> DataFrame:
    """Per line: ``reason`` it yields no records ('empty', 'invalid_json', 'no_records') or null."""
    p = parsed_lines(lines)
    n_obj = F.size(F.filter(last_members(), lambda e: is_object(e["value"])))
    reason = (F.when(is_blank(F.col("value")), F.lit("empty"))
              .when(~F.col("_obj"), F.lit("invalid_json"))
              .when(n_obj == 0, F.lit("no_records")))
    return p.withColumn("reason", reason).drop("_m", "_obj")
