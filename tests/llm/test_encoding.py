"""Ids equal those of the tokenizers library, also when the encoder forgets stretches all the time."""

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from haulage.llm.encoding import StretchEncoder, tokenizer_encode
from tests.llm.texts import odd_texts


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
@pytest.mark.parametrize("most", [50, 1_000_000])
def test_ids(name, most):
    definition = Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    encoder = StretchEncoder(tokenizer_encode(definition), most)
    texts = [text or "" for text in odd_texts(8, 400)] + ["Größe, déjà vu!! costs$$$ (word). don't' end<|", "word,\nnext.\n\nÉté... a"]
    for at in range(0, len(texts), 20):
        some = texts[at : at + 20]
        for text, ids in zip(some, encoder(some), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_with_the_separator():
    """Control characters, made up for this test, that the encoder also uses while it cuts texts."""
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(definition)
    texts = ["one\x1etwo three", "\x1e", "", "one two", "\x1e\x1e one\n\x1e two ", "two\x1f\n\n one"]
    want = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in StretchEncoder(tokenizer_encode(definition))(texts)] == want
    assert list(StretchEncoder(tokenizer_encode(definition))([])) == []


def test_repeated_words_are_looked_up_once():
    """The table of known stretches is asked for each different word of a block, not for each word."""
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    asked = []

    class Known(dict):
        def get(self, key):
            asked.append(key)
            return super().get(key)

    encoder = StretchEncoder(tokenizer_encode(definition))
    encoder.known = Known()
    list(encoder(["one two three two one"] * 100))
    assert len(set(asked)) < 10 and len(asked) < 200
