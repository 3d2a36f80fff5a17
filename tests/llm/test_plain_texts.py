"""Token ids of texts that are split into parts before they are looked up. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from fieldlake.llm import packing


@pytest.fixture
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_those_of_the_tokenizer(monkeypatch, path):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "_known", {})
    tokenizer, draw = Tokenizer.from_file(path), random.Random(5)
    plain = [chr(c) for c in range(0x3000) if packing.PLAIN.fullmatch(chr(c))]
    odd = [*"'<|\x7f\x0b\x85ªµ²¼ŸİςДж日本́​"]
    texts = ["", "'s", "it's we'll 'Tis ''re", "a<|endoftext|>b", "Été, ÉTÉ. été"]
    for signs in (plain, [*"'strevmld .A1"], plain + odd):
        texts += ["".join(draw.choices(signs, k=draw.randint(1, 15))) for _ in range(2000)]
    for text, ids in zip(texts, packing.token_bytes(texts, path)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_that_differ_in_case_and_signs_are_encoded_once(monkeypatch, path):
    monkeypatch.setattr(packing, "_known", {})
    packing.token_bytes(["Nest nest, nest. NEST; nest! (nest) nest"], path)
    assert sum("nest" in word.lower() for word in packing._known[path]) == 1
