"""Token ids of whole texts, exactly as the tokenizer gives them.

The tokenizer must drop white space, as word-end BPE does. A text's ids are then
the ids of its words one after another, so each distinct word is encoded once
and remembered. Where the tokenizer folds case and parts letters from
punctuation, words that differ only in these are encoded once as well.
"""

from __future__ import annotations

import functools
import os
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from murmuration.llm.words import split_words

#: Words remembered per Python worker; beyond that the memory starts afresh.
REMEMBERED = 700_000
JOINED = 500
#: Texts encoded at once: the more there are, the more of their words repeat.
TEXT_BYTES = 8 << 20
#: Marks that may end a word; they are words of their own to most tokenizers.
END_MARKS = ".,;:!?"


class WordEncoder:
    """Encodes columns of texts with one tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds_case = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.parts_marks = splitter is not None and all(len(splitter.pre_tokenize_str(f"a{c}")) == 2 for c in END_MARKS)
        self.whole = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode many words in one call; each id's place in the joined text tells its word."""
        ids, sizes = [self.ids], [np.diff(self.starts)]
        for at in range(0, len(words), JOINED):
            some = words[at : at + JOINED]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)) + 1)
            places = np.fromiter(chain.from_iterable(found.offsets), np.int64)[::2]
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.searchsorted(ends, places, "right"), minlength=len(some)))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words)), strict=True))
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Texts with the same ids and fewer distinct words; as they are where they may name one of the tokenizer's added tokens."""
        lower = pc.ascii_lower(texts)
        if any(pc.any(pc.match_substring(lower, token)).as_py() for token in self.whole):
            return texts
        texts = lower if self.folds_case else texts
        return pc.replace_substring_regex(texts, f"([A-Za-z])([{END_MARKS}])([ \\n])", r"\1 \2\3") if self.parts_marks else texts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in order, and row offsets; null texts have no ids."""
        codes, offsets, words = split_words(self._simplified(texts))
        names = words.to_pylist()
        if len(self.number) > REMEMBERED:
            self._forget()
        if new := [w for w in names if w not in self.number]:
            self._learn(new)
        words_at = np.fromiter(map(self.number.__getitem__, names), np.int64, len(names))[codes]
        sizes = np.diff(self.starts)[words_at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[words_at] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[at], ends[offsets]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(tokenizer_json)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's contents; by default the word-end BPE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
