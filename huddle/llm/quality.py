"""Text quality by histogram gradient-boosted trees over document statistics.

Each text is described by statistics of its characters and words. Trees are grown
on binned statistics by numpy histograms, from a bounded sample of labelled texts.
The fitted trees are flattened into arrays, through which numpy moves all texts of
a batch and all trees at once.

Null and empty texts have statistics of 0 and get a score like any other. Without
labelled rows every score is 0.5; with one class only, near that class. Rows that
repeat are scored alike, and columns other than id, text and label are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.samples import in_fold, labelled_texts
from huddle.llm.words import LETTERS, PLAIN_WORDS, chunks, split_words, sums_by_text, text_buffer
from huddle.sources import table_path

#: Most labelled texts that a model is fitted on.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, SMOOTHING = 60, 4, 32, 0.2, 1.0

CHARACTER_KINDS = {
    "upper": LETTERS[:26],
    "digit": "0123456789",
    "sentence": ".,;:?'\"()-",
    "exclamation": "!",
    "bar": "|",
    "symbol": "#$%&*+/<=>@[\\]^_`{}~",
    "line": "\n",
}


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text."""
    data, offsets = text_buffer(texts)
    size = np.diff(offsets)
    shares = []
    for characters in CHARACTER_KINDS.values():
        table = np.zeros(256, np.int64)
        table[[ord(x) for x in characters]] = 1
        shares.append(sums_by_text(table[data], offsets) / np.maximum(size, 1))
    words = split_words(texts, PLAIN_WORDS)
    count = np.diff(words.bounds)
    some = np.maximum(count, 1)
    text = words.text_of_word()
    distinct, uses = np.unique(text * len(words.vocabulary) + words.codes, return_counts=True)
    first = np.searchsorted(distinct, np.arange(len(count) + 1) * len(words.vocabulary))
    most = np.zeros(len(count))
    full = np.flatnonzero(count)
    if len(full):
        most[full] = np.maximum.reduceat(uses, first[:-1][full])
    again = np.append(False, (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])) if len(text) else np.zeros(0, bool)
    length = sums_by_text(words.ends - words.starts, words.bounds)
    return np.column_stack([np.log1p(count), length / some, np.diff(first) / some, most / some, sums_by_text(again.astype(np.int64), words.bounds) / some, *shares])


@dataclass
class Trees:
    """Boosted trees as arrays, a row for each tree.

    The children of node i are 2i + 1 and 2i + 2; a text goes to the second if its
    statistic is over the threshold. The last level holds the values.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        tree, row = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.threshold[tree, node])
        total = self.base + self.value[tree, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Grow trees level by level on histograms of gradients."""
    nodes, leaves, width = 2**DEPTH - 1, 2**DEPTH, rows.shape[1]
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    trees = Trees(float(np.log(rate / (1 - rate))), np.zeros((TREES, nodes), np.int64), np.full((TREES, nodes), np.inf), np.zeros((TREES, leaves)))
    if not len(rows):
        return trees
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0).T  # upper edge of each bin but the last
    binned = np.stack([np.searchsorted(e, x, "left") for e, x in zip(edges, rows.T, strict=True)], axis=1)
    margin = np.full(len(rows), trees.base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            at = ((node - (2**level - 1))[:, None] * width + np.arange(width)) * BINS + binned
            sums = [np.bincount(at.ravel(), np.repeat(x, width), 2**level * width * BINS).reshape(2**level, width, BINS).cumsum(axis=2) for x in (gradient, weight)]
            (left_g, left_w), (all_g, all_w) = sums, [x[:, :, -1:] for x in sums]
            gain = left_g**2 / (left_w + SMOOTHING) + (all_g - left_g) ** 2 / (all_w - left_w + SMOOTHING) - all_g**2 / (all_w + SMOOTHING)
            best = gain[:, :, :-1].reshape(2**level, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            own = slice(2**level - 1, 2 ** (level + 1) - 1)
            trees.feature[tree, own], trees.threshold[tree, own] = feature, edges[feature, cut]
            split = node - (2**level - 1)
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[split]] > cut[split])
        leaf = node - nodes
        value = RATE * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + SMOOTHING)
        trees.value[tree] = value
        margin += value[leaf]
    return trees


def fit_quality(docs: DataFrame, labels: DataFrame) -> Trees:
    """Fit trees on labelled texts. docs: doc_id, text; labels: doc_id, label (0 or 1)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows.tolist(), pa.list_(pa.float64()))], names=["label", "row"])

    sample = labelled_texts(docs, labels.select("doc_id", F.col("label").cast("double").alias("label")), TRAINING_ROWS)
    rows = sample.mapInArrow(measure, "label double, row array<double>").toPandas()
    width = 5 + len(CHARACTER_KINDS)
    return fit(np.stack(rows["row"]) if len(rows) else np.zeros((0, width)), rows["label"].to_numpy())


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """Score every text: doc_id, score."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(statistics(batch.column("text"))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; held_out marks the rest."""
    docs, labels = (spark.read.parquet(table_path(data_dir, x)) for x in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 3, 1)
    trees = fit_quality(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, trees).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
