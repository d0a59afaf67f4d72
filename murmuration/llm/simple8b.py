"""Simple-8b: small integers packed into 64-bit words.

The top four bits of a word select how many values it holds and how wide they
are; the other sixty bits hold the values, the first one lowest. A value of
more than sixty bits follows its escape word as it is.
"""

from __future__ import annotations

import numpy as np

#: Values in a word and bits of each, by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15
SELECTOR_SHIFT = np.uint64(60)


def encode(values: np.ndarray) -> np.ndarray:
    """Pack unsigned integers, each word taking as many of the next values as fit."""
    values = values.astype(np.uint64)
    n = len(values)
    chosen = np.full(n, ESCAPE, np.uint8)
    for selector in reversed(range(len(LAYOUTS))):
        count, bits = LAYOUTS[selector]
        fits = np.flatnonzero(values < np.uint64(1 << bits))
        if len(fits) >= count:
            runs = fits[count - 1 :] - fits[: len(fits) - count + 1] == count - 1
            chosen[fits[: len(runs)][runs]] = selector
    counts = np.array([c for c, _ in LAYOUTS] + [1, 1], np.int64)
    step = counts[chosen].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    selectors = chosen[starts]
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(selectors == ESCAPE)[:-1]]) if n else starts
    out = np.zeros(len(starts) + int((selectors == ESCAPE).sum()), np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = selectors == selector
        if own.any():
            shifts = (np.arange(count) * bits).astype(np.uint64)
            packed = np.bitwise_or.reduce(values[starts[own][:, None] + np.arange(count)] << shifts, axis=1)
            out[place[own]] = packed | (np.uint64(selector) << SELECTOR_SHIFT)
    own = selectors == ESCAPE
    out[place[own]] = np.uint64(ESCAPE) << SELECTOR_SHIFT
    out[place[own] + 1] = values[starts[own]]
    return out


def decode(words: np.ndarray) -> np.ndarray:
    """The values of a run of whole words, one pass per selector."""
    words = words.astype(np.uint64, copy=False)
    selectors = (words >> SELECTOR_SHIFT).astype(np.uint8)
    raw = np.zeros(len(words), bool)
    last = -1
    for at in np.flatnonzero(selectors == ESCAPE).tolist():
        if at != last:  # a value after an escape may look like one
            last = at + 1
            raw[last] = True
    counts = np.array([c for c, _ in LAYOUTS] + [0, 0], np.int64)[selectors]
    counts[raw] = 1
    ends = np.cumsum(counts)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    starts = ends - counts
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero((selectors == selector) & ~raw)
        if len(own):
            shifts = (np.arange(count) * bits).astype(np.uint64)
            out[starts[own][:, None] + np.arange(count)] = (words[own][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    out[starts[raw]] = words[raw]
    return out
