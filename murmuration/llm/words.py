"""Texts of an Arrow batch as arrays of word numbers.

Most words of a corpus repeat, so work per word (hashing, tokenising) is done
once per distinct word of a slice of rows and then spread by array indexing.
Batches are cut into slices of bounded size, whatever the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
SPACES = " \t\n\v\f\r"
PUNCTUATION = " !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’„…"
IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_spans(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """First row and number of rows of pieces of about ``size`` bytes (one row at least) that make up a column."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(texts)]):
        if b > a:
            yield a, b - a


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``size`` bytes of text (one row at least)."""
    for batch in batches:
        for span in text_spans(batch.column("text"), size):
            yield batch.slice(*span)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, in order: word numbers, row offsets and the distinct words.

    Row ``i`` owns ``codes[offsets[i]:offsets[i + 1]]``; ``words[code]`` is the
    word. Null texts have no words. ``lower`` folds A-Z only.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = flat.filter(filled).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), before[starts], coded.dictionary


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each begins; null texts have none."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    return data, (offsets - offsets[0])[:-1]


def byte_words(data: np.ndarray, at: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Words made of the bytes that ``inside`` (256 booleans) marks, with A-Z in lower case.

    Takes what ``text_bytes`` gives. Returns the words in order, as numbers, the
    rows and bytes where they begin, and the distinct words. ``words[number]`` is the word.
    """
    held = inside[data]
    starts = held.copy()
    starts[1:] &= ~held[:-1]
    first = at[at < len(data)]
    starts[first] = held[first]
    places = np.flatnonzero(starts)
    offsets = np.append(np.flatnonzero(starts[held]), np.count_nonzero(held)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[held]])]).dictionary_encode()
    return words.indices.to_numpy(zero_copy_only=False), np.searchsorted(at, places, "right") - 1, places, words.dictionary


def count_words(texts: pa.Array) -> np.ndarray:
    """Words between ASCII white space in each text; null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    space = np.ones(offsets[-1] - offsets[0] + 1, bool)  # one before the first byte
    if len(space) > 1:
        space[1:] = IS_SPACE[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    starts = ~space[1:] & space[:-1]
    at = offsets - offsets[0]
    first = at[:-1][np.diff(at) > 0]
    starts[first] = ~space[1:][first]
    return np.diff(np.concatenate([[0], np.cumsum(starts)])[at])


def hash_words(words: pa.Array) -> np.ndarray:
    """Unsigned 64-bit hash of each word's UTF-8 bytes."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter(map(digest, words.cast(pa.binary()).to_pylist()), np.uint64, len(words))


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words in lower case, without the punctuation around them, and row offsets.

    Words of punctuation alone don't count.
    """
    codes, offsets, words = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    filled = pc.greater(pc.utf8_length(plain), 0).to_numpy(zero_copy_only=False)[codes]
    before = np.concatenate([[0], np.cumsum(filled)])
    return hash_words(plain)[codes[filled]], before[offsets]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one (two multiply-and-shift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` words inside a row; a shorter row counts as one run.

    Returns the hashes in order and the row offsets. A row without words has none.
    """
    sizes = np.diff(offsets)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    out_offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    starts = np.repeat(offsets[:-1] - out_offsets[:-1], counts) + np.arange(out_offsets[-1])
    ends = np.repeat(offsets[1:], counts)
    out = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    short = bool((sizes < n).any())
    for k in range(n):
        word = padded[starts + k]
        if short:
            word = np.where(starts + k < ends, word, np.uint64(0))
        out = mix(out + word)
    return out, out_offsets
