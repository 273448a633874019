"""Packing of whole documents against plain token ids and the least number of sequences."""

from __future__ import annotations

import zlib
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from huddle.llm import best_fit
from huddle.llm.tokens import tokenizer_path


def fewest_pairs(lengths, capacity):
    """The fewest bins of at most two items, by trying every order."""
    best = len(lengths)
    for order in permutations(lengths):
        bins, at = 0, 0
        while at < len(order):
            at += 2 if at + 1 < len(order) and order[at] + order[at + 1] <= capacity else 1
            bins += 1
        best = min(best, bins)
    return best


def test_matching_of_large_items_is_best():
    random = np.random.default_rng(2)
    for _ in range(60):
        lengths = random.integers(11, 31, random.integers(1, 7))
        bins = best_fit.match_large(lengths, 30)
        assert sorted(x for own in bins for x in own) == list(range(len(lengths)))
        assert all(lengths[list(own)].sum() <= 30 for own in bins)
        assert len(bins) == fewest_pairs(lengths.tolist(), 30)


@pytest.mark.parametrize("most", [10, 300, 1000])
def test_bins_hold_what_they_should(most):
    lengths = np.random.default_rng(most).integers(1, most + 1, 5000)
    bins, offset = best_fit.pack_lengths(lengths, 1000)
    used = np.bincount(bins, lengths)
    assert used.max() <= 1000
    order = np.lexsort((offset, bins))
    first = np.append(True, np.diff(bins[order]) != 0)
    assert (offset[order] == np.where(first, 0, np.roll(offset[order] + lengths[order], 1))).all()
    large = 3 * lengths > 1000
    least = max(-(-lengths.sum() // 1000), len(best_fit.match_large(lengths[large], 1000)))
    assert len(used) <= 1.01 * least + 1


def test_documents_are_whole(spark, monkeypatch):
    monkeypatch.setattr(best_fit, "GROUP_PIECES", 40)
    random = np.random.default_rng(0)
    texts = {i: " ".join(random.choice(["ship", "harbour", "é!", "x  y"], random.integers(0, 400))) for i in range(120)} | {200: None, 201: "", None: "no id", 202: "word " * 9000}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()] + [(7, texts[7], 1)], "doc_id long, text string, length int").repartition(3)
    pieces = best_fit.pack_whole(docs, tokenizer_path(), 256).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        ends = range(len(ids), 0, -256)
        want = [(i, max(0, end - 256), end - max(0, end - 256), zlib.crc32(ids[max(0, end - 256) : end])) for i, end in enumerate(reversed(ends))]
        own = pieces[pieces.doc_id.isna() if doc is None else pieces.doc_id == doc]
        got = sorted(own[["piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None))
        assert got == sorted(want * (2 if doc == 7 else 1))
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["length"].sum() <= 256 and own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]


def test_no_documents(spark):
    assert best_fit.pack_whole(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).count() == 0
