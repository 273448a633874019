"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from huddle.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrases_by_counting_all(docs, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for length in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {p for q, a in frequent.items() for p in (q[1:], q[:-1]) if count[p] == a}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def mined(docs, least, most):
    return sorted(map(tuple, collocations.collocations(docs, least, most).collect()))


@pytest.mark.parametrize(("first_words", "most"), [(8, 1000), (1, 6), (1, 1)])
def test_phrases_against_counting_all(spark, monkeypatch, first_words, most):
    """Few first words grow before there is a bar, so later ones must be grown or rightly left out."""
    monkeypatch.setattr(collocations, "FIRST_WORDS", first_words)
    random = np.random.default_rng(7)
    vocabulary = [*"abcdefg", "É", "é", "x\0y", *(f"rare{i}" for i in range(12)), "new york city", "rare1 rare2", "a. b", "c\n", "D,"]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    docs = [(" ".join(random.choice(vocabulary, 60, p=weights / weights.sum())), ("en", "fr", None)[i % 3]) for i in range(90)]
    docs += [(None, "en"), ("", "fr"), (" .,\t ", "de"), ("one", "en")] + [docs[0]] * 5
    frame = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    assert mined(frame, 5, most) == phrases_by_counting_all(docs, 5, most)


def test_phrases_whose_keys_share_bits(spark, monkeypatch):
    """With many words, keys share bits, so that phrases are counted that were not asked for."""
    full = np.full(1 << collocations.TABLE_BITS, np.iinfo(np.uint64).max)
    monkeypatch.setattr(collocations.KeyTable, "__init__", lambda table, marked: setattr(table, "bits", full))
    monkeypatch.setattr(collocations, "FIRST_WORDS", 1)
    random = np.random.default_rng(3)
    vocabulary = list("abcdefghijkl")
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    docs = [(" ".join(random.choice(vocabulary, 60, p=weights / weights.sum())), "en") for _ in range(90)]
    assert mined(spark.createDataFrame(docs, "text string, lang string"), 5, 6) == phrases_by_counting_all(docs, 5, 6)


def test_texts_are_read_four_times_to_grow_phrases(spark, monkeypatch):
    """Once each for two words, three words, all longer phrases, and what explains them."""
    read, count_runs = [], collocations.count_runs
    monkeypatch.setattr(collocations, "count_runs", lambda docs, lengths, *args: read.append(lengths) or count_runs(docs, lengths, *args))
    docs = [("a b c d e f", "en")] * 9
    assert mined(spark.createDataFrame(docs, "text string, lang string"), 5, 10) == phrases_by_counting_all(docs, 5, 10)
    assert read == [[1], [2], [3], [4, 5], [2, 3, 4, 5]]


def test_no_documents(spark):
    assert mined(spark.createDataFrame([], "text string, lang string, n long, phrase string"), 5, 10) == []
