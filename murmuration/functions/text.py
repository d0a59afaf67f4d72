"""Text cleaning as column expressions.

A text is split on Unicode white space; '!', '?' and the ASCII apostrophe are
deleted; the pieces are lower-cased; pieces that are not made only of Unicode
letters and numbers are dropped whole (so a word touching '.', ',', '#', '@'
or a curly apostrophe disappears); English stop words are removed, keeping
order and repeats. Terms are the surviving tokens of two or more characters.
Everything here is a native Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words (the NLTK list, in its own order), without the entries that
# contain an apostrophe: apostrophes are deleted before this list is applied, so
# those entries could never match. 153 words.
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are was "
    "were be been being have has had having do does did doing a an the and but "
    "if or because as until while of at by for with about against between into "
    "through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both "
    "each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now d ll m o re ve y ain aren couldn "
    "didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn "
    "weren won wouldn"
).split()

# Unicode white space as Python's str.split() sees it: separators (Zs, Zl, Zp),
# TAB..CR, the information separators U+001C..U+001F and NEL (U+0085).
WHITESPACE = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"
WHITESPACE_SPLIT = WHITESPACE + "+"

# A token survives only when it consists of letters and numbers.
ALNUM_TOKEN = r"^[\p{L}\p{N}]+$"


def tokens(text: Column, stop_words=STOP_WORDS) -> Column:
    """Cleaned tokens of a text column, as ``array<string>``; null text gives []."""
    raw = F.split(F.lower(F.translate(F.coalesce(text, F.lit("")), "!?'", "")), WHITESPACE_SPLIT)
    stop = list(stop_words) if stop_words else None

    def keep(w: Column) -> Column:
        ok = w.rlike(ALNUM_TOKEN)
        if stop is not None:
            ok = ok & ~w.isin(stop)
        return ok

    return F.filter(raw, keep)


def cleaned(text: Column, stop_words=STOP_WORDS) -> Column:
    """The cleaned text: tokens joined by single spaces, '' when none survive."""
    return F.array_join(tokens(text, stop_words), " ")


def terms_of(token_array: Column, min_chars: int = 2) -> Column:
    """Terms of a token array: tokens of at least ``min_chars`` code points."""
    return F.filter(token_array, lambda w: F.length(w) >= min_chars)


def terms(text: Column, stop_words=STOP_WORDS, min_chars: int = 2) -> Column:
    """Terms of a raw text column."""
    return terms_of(tokens(text, stop_words), min_chars)


def char_length(text: Column) -> Column:
    """Length in Unicode code points, 0 for null."""
    return F.coalesce(F.length(text), F.lit(0)).cast("bigint")
