"""The encoder's word memory changes its speed, never its ids."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tagtide.llm import encoder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("bounds", [(40, 10_000), (10_000, 60), (1, 1)])
def test_ids_stay_right_when_words_are_forgotten(monkeypatch, name, bounds):
    monkeypatch.setattr(encoder, "MAX_WORDS", bounds[0])
    monkeypatch.setattr(encoder, "MAX_TOKENS", bounds[1])
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokens, library, pick = encoder.TextEncoder(path), Tokenizer.from_file(path), random.Random(3)
    for _ in range(30):
        texts = [" ".join(pick.choice("ab") * pick.randrange(1, 30) + pick.choice("xyz|é ") for _ in range(pick.randrange(12)))
                 for _ in range(5)] + [None, "the the the"]
        ids, sizes = tokens.encode(texts, 0)
        expected = [library.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
        assert sizes.tolist() == [len(e) for e in expected]
        assert ids.tolist() == sum(expected, [])
        assert len(tokens._slots) <= bounds[0] + 84  # one call brings at most so many words
