"""Token ids don't depend on how many words a worker remembers."""

from __future__ import annotations

import os

import numpy as np
import pytest

from fieldlake.llm import packing


def test_forgotten_words_are_encoded_again(monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    monkeypatch.setattr(packing, "_known", {})
    texts = ["the bird sings", "a bird, a tree", "", "nest and\nriver " + "x" * 100, "the bird flies home", "river the nest", "a \x7f sign between", "in\x7fside"] * 3
    tokenizer = Tokenizer.from_file(path)
    for text in texts:
        ids, = packing.token_bytes([text], path)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    known = packing._known[path]
    assert len(known) + len(known.older) < 16
