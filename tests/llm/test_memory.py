"""Text operators hold little at once, however large the batches that they are given."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from huddle.llm import fm_index, secret_scan, toxicity

MB = 1 << 20


def score(docs):
    return toxicity.score_toxicity(docs, toxicity.ToxicityModel(np.arange(0, toxicity.BUCKETS, 500), np.ones(2098), 0.0), ["doc_id"])


def scan(docs):
    nothing = secret_scan.fit(np.zeros((0, secret_scan.WINDOW, secret_scan.FEATURES)), np.zeros((0, secret_scan.WINDOW), np.int64))
    return secret_scan.find_secrets(docs, nothing, ["doc_id"])


def search(docs):
    benchmark = docs.sparkSession.createDataFrame([("a", "w1 w2")], "item_id string, text string")
    return fm_index.find_benchmark(docs, benchmark, ["doc_id"])


@pytest.mark.parametrize(("operator", "most"), [(score, 22 * MB), (scan, 36 * MB), (search, 42 * MB)])
def test_memory_of_a_large_batch(spark, monkeypatch, operator, most):
    docs, tasks = spark.createDataFrame([], "doc_id long, text string"), []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda rows, task, schema: tasks.append(task) or rows)
    operator(docs)
    random = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in random.integers(0, 50_000, 1500)) for _ in range(900)]  # 9 MB
    ids = pa.array([{"doc_id": i} for i in range(len(texts))])
    batch = pa.RecordBatch.from_arrays([ids, pa.array(texts), pa.nulls(len(texts), fm_index.FOUND_ARROW)], names=["row", "text", "found"])
    tracemalloc.start()
    try:
        assert sum(x.num_rows for x in tasks[0](iter([batch]))) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < most
