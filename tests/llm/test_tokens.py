"""Encoding texts by their parts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from huddle.llm import tokens


def test_new_parts_are_encoded_in_small_groups(monkeypatch):
    """The words are made up for the test."""
    texts = pa.array([f"harbour{i} cargo{i * 7} deck, tide" for i in range(50)] + [None, ""])
    whole = tokens.PartEncoder(tokens.tokenizer_path())
    expected = whole.encode(texts)
    monkeypatch.setattr(tokens, "ENCODED_AT_ONCE", 3)
    grouped, sizes = tokens.PartEncoder(tokens.tokenizer_path()), []
    fromiter = np.fromiter
    monkeypatch.setattr(tokens.np, "fromiter", lambda x, kind, count: sizes.append(count) or fromiter(x, kind, count))
    for _ in range(2):  # the second time from memory
        for a, b in zip(grouped.encode(texts), expected, strict=True):
            assert a.tolist() == b.tolist()
    assert len(sizes) > 20 and max(sizes[::2]) == 3
