"""Language identification by averaged hashed subword embeddings and a linear softmax.

A word's subwords are its runs of 1 to 4 bytes between word marks. Each hashes to a
row of an embedding table, a text is the mean of its subwords' embeddings, and a
linear softmax over that gives the languages. Both are trained in numpy by
stochastic gradient descent on a bounded sample. Probabilities are calibrated by a
temperature on texts kept out of training, and a prediction below the confidence
that these texts call for is marked as rejected.

Null texts and texts without a letter are ``und`` with score 0 and rejected. If no
text has a language to learn from, all are. Rows that repeat are treated alike, and
columns other than id, text and lang are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.bag_minhash import MIX, mixed
from huddle.llm.samples import in_fold, labelled_texts
from huddle.llm.words import LETTERS, byte_table, chunks, split_words, sums_by_text
from huddle.sources import table_path

#: Most texts that a model is fitted on.
TRAINING_ROWS = 3_000
BUCKETS, WIDTH, LONGEST = 1 << 13, 16, 4
EPOCHS, BATCH, RATE = 12, 32, 0.5
#: Share of right predictions that an accepted one should have at its confidence.
PRECISION = 0.95
UNKNOWN = "und"
LETTER_WORDS = byte_table(LETTERS)


def subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of each distinct word, and the bounds of each word's."""
    mark, empty = (pa.scalar(x, pa.large_binary()) for x in (b" ", b""))
    marked = pc.binary_join_element_wise(empty, vocabulary.cast(pa.large_binary()), empty, mark)
    offsets = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset : marked.offset + len(marked) + 1]
    data = np.frombuffer(marked.buffers()[2] or b"", np.uint8)[: offsets[-1]].astype(np.uint64)
    word = np.repeat(np.arange(len(marked)), np.diff(offsets))
    data = np.append(data, np.zeros(LONGEST, np.uint64))
    start, value, found = np.arange(len(word)), np.zeros(len(word), np.uint64), []
    for length in range(1, LONGEST + 1):
        inside = start + length <= offsets[word + 1]
        value = mixed(value + MIX + data[start + length - 1])
        found.append((word[inside], value[inside]))
    word, value = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(word, kind="stable")
    return (value[order] % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(word[order], np.arange(len(marked) + 1))


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    softmax: np.ndarray
    base: np.ndarray
    temperature: float = 1.0
    accepted_from: float = 0.0

    def probabilities(self, mean: np.ndarray) -> np.ndarray:
        """Calibrated chances of the languages from the linear layer's output."""
        logits = (mean + self.base) / self.temperature
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language (its place in languages, or -1) and its probability."""
        words = split_words(texts, LETTER_WORDS)
        if not len(words.codes) or not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        buckets, bounds = subwords(words.vocabulary)
        # The mean of embeddings times the softmax layer is the mean of their products.
        products = self.embeddings @ self.softmax
        by_word = sums_by_text(np.column_stack([products[buckets], np.ones(len(buckets))]), bounds)
        total = sums_by_text(by_word[words.codes], words.bounds)
        letters = pc.match_substring_regex(texts.cast(pa.large_string()).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        known = letters & (total[:, -1] > 0)
        chance = self.probabilities(total[:, :-1] / np.maximum(total[:, -1:], 1))
        best = chance.argmax(axis=1)
        return np.where(known, best, -1), np.where(known, chance[np.arange(len(best)), best], 0.0)


def fit(counts: np.ndarray, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Train on rows of subword counts; every fifth row is kept for the calibration."""
    random = np.random.default_rng(0)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    model = LanguageModel(languages, random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32), np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32))
    if not len(counts):
        return model
    apart = np.arange(len(labels)) % 5 == 4
    rows = np.flatnonzero(~apart)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for at in np.array_split(random.permutation(rows), max(1, len(rows) // BATCH)):
            hidden = shares[at] @ model.embeddings
            error = model.probabilities(hidden @ model.softmax)
            error[np.arange(len(at)), labels[at]] -= 1
            error /= len(at)
            back = error @ model.softmax.T
            model.softmax -= rate * 20 * hidden.T @ error
            model.base -= rate * error.sum(axis=0)
            model.embeddings -= rate * 20 * shares[at].T @ back
    if apart.any():
        mean, own = shares[apart] @ model.embeddings @ model.softmax, labels[apart]
        loss = {}
        for model.temperature in np.geomspace(0.1, 10, 41):
            loss[model.temperature] = -np.log(model.probabilities(mean)[np.arange(len(own)), own] + 1e-9).mean()
        model.temperature = float(min(loss, key=loss.get))
        chance = model.probabilities(mean)
        order = np.argsort(-chance.max(axis=1))
        right = np.cumsum(chance.argmax(axis=1)[order] == own[order]) / np.arange(1, len(own) + 1)
        enough = np.flatnonzero(right >= PRECISION)
        model.accepted_from = float(chance.max(axis=1)[order][enough[-1]]) if len(enough) else PRECISION
        model.accepted_from = min(model.accepted_from, PRECISION)
    return model


def fit_languages(docs: DataFrame, labels: DataFrame) -> LanguageModel:
    """Fit a model on texts of known language. docs: doc_id, text; labels: doc_id, label."""
    sample = labelled_texts(docs, labels, TRAINING_ROWS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", 1 << 20):
            words = split_words(batch.column("text"), LETTER_WORDS)
            buckets, bounds = subwords(words.vocabulary)
            rows = []
            for a, b in zip(words.bounds, words.bounds[1:], strict=False):
                codes = words.codes[a:b]
                size = np.diff(bounds)[codes]
                at = np.repeat(bounds[codes] - np.cumsum(size) + size, size) + np.arange(size.sum())
                rows.append([x.astype("<i4").tobytes() for x in np.unique(buckets[at], return_counts=True)])
            columns = [pa.array([x[i] for x in rows], pa.binary()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *columns], names=["label", "buckets", "counts"])

    rows = sample.mapInArrow(count, "label string, buckets binary, counts binary").toPandas()
    languages = sorted(set(rows["label"]))
    counts = np.zeros((len(rows), BUCKETS), np.float32)
    for own, at, number in zip(counts, rows["buckets"], rows["counts"], strict=True):
        own[np.frombuffer(at, "<i4")] = np.frombuffer(number, "<i4")
    return fit(counts, np.array([languages.index(x) for x in rows["label"]], np.int64), languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score, rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in chunks(batches, "text"):
            best, score = shared.value.predict(batch.column("text"))
            rejected = (best < 0) | (score < shared.value.accepted_from)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)], names=["doc_id", "lang_pred", "score", "rejected"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; held_out marks the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_languages(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
