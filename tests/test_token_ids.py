"""Ids of whole texts against the tokenizers library."""

import pytest

pa = pytest.importorskip("pyarrow")
token_ids = pytest.importorskip("murmuration.llm.token_ids")

# made up for the test
TEXTS = ["The cat, the Cat. THE cat! ", 'It\'S "so", x3, 3. A.. B., C!? \n', "a <|STARTOFTEXT|> b, <|endoftext|>, c", None, "", "É, İX, don'T. 'RE,\tb,"]


def test_words_that_differ_in_case_or_end_mark_are_encoded_once():
    encoder = token_ids.WordEncoder(token_ids.tokenizer_text())
    encoder.encode(pa.array(TEXTS[:1]))
    assert set(encoder.number) == {"the", "cat", ",", ".", "!"}


@pytest.mark.parametrize("texts", [TEXTS, *([t] for t in TEXTS)])
def test_ids_are_those_of_whole_texts(texts):
    encoder = token_ids.WordEncoder(token_ids.tokenizer_text())
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == whole
