"""Toxicity by a counterfactually regularised linear classifier.

A text's features are its distinct words and word beginnings, hashed; beginnings
let inflected forms count as one. Those most tied to a label are chosen from a
bounded sample of labelled texts, and a logistic model is fitted on them. In each
sentence of the sample that names a group of people, the name is swapped for each
other name of its kind, and the model pays for every change that this makes to the
score. So a neutral mention of a group does not make a text toxic.

Null and wordless texts get the score of a text without features. Without labelled
rows every score is 0.5. Rows that repeat are scored alike, and columns other than
id, text and label are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.bag_minhash import MIX, mixed
from huddle.llm.samples import in_fold, labelled_texts
from huddle.llm.words import PLAIN_WORDS, Words, byte_table, chunks, split_words
from huddle.sources import table_path

#: Most labelled texts that a model is fitted on.
TRAINING_ROWS = 20_000
#: Text bytes whose features are held at once; they take many times the room of the text.
TEXT_BYTES = 1 << 20
BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6, 8)
CHOSEN, LEAST_TEXTS = 2048, 4
STEPS, RATE, SHRINKING, FAIRNESS = 400, 0.3, 1e-4, 4.0
PREDICTED_FROM = 0.3

#: Names of groups that can stand for one another in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "blind", "deaf"),
    ("old", "young"),
)
#: The words of a sentence in lower case, as the features see them.
SENTENCE_WORDS = re.compile(r"[a-z0-9\x80-\U0010ffff]+")
SENTENCES = byte_table("".join(chr(x) for x in range(1, 128) if chr(x) not in ".!?\n"), lower=False)


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of each distinct word: its place in the vocabulary, and the feature's bucket."""
    vocabulary = words.vocabulary
    offsets = np.frombuffer(vocabulary.buffers()[1], np.int64)[vocabulary.offset : vocabulary.offset + len(vocabulary) + 1]
    data = np.append(np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8), np.zeros(max(BEGINNINGS), np.uint8)).astype(np.uint64)
    length = np.diff(offsets)
    place, bucket = [np.arange(len(vocabulary))], [words.hashes()]
    value = np.zeros(len(vocabulary), np.uint64)
    for at in range(max(BEGINNINGS)):
        value = mixed(value + MIX + data[offsets[:-1] + at])
        if at + 1 in BEGINNINGS:
            long = np.flatnonzero(length > at)
            place.append(long)
            bucket.append(mixed(value[long]))
    return np.concatenate(place), (np.concatenate(bucket) % np.uint64(BUCKETS)).astype(np.int64)


def text_features(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: text, and bucket; or, of the chosen buckets, the place among them."""
    words = split_words(texts, PLAIN_WORDS)
    place, feature = word_features(words)
    if chosen is not None:
        at = np.minimum(np.searchsorted(chosen, feature), len(chosen) - 1) if len(chosen) else feature
        known = chosen[at] == feature if len(chosen) else np.zeros(len(feature), bool)
        place, feature = place[known], at[known]
    order = np.argsort(place, kind="stable")
    place, feature = place[order], feature[order]
    first = np.searchsorted(place, np.arange(len(words.vocabulary) + 1))
    count = np.diff(first)[words.codes]
    text = np.repeat(words.text_of_word(), count)
    at = np.repeat(first[words.codes] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.divmod(np.unique(text * BUCKETS + feature[at]), BUCKETS)


@dataclass
class ToxicityModel:
    chosen: np.ndarray  # buckets in order
    weights: np.ndarray
    base: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, feature = text_features(texts, self.chosen)
        return 1 / (1 + np.exp(-self.base - np.bincount(text, self.weights[feature], len(texts))))


def swapped(text: str) -> Iterator[tuple[str, str]]:
    """Each sentence that names a group, with each sentence in which another name stands there."""
    split = split_words(pa.array([text]), SENTENCES)
    for sentence in split.vocabulary.to_pylist():
        words = SENTENCE_WORDS.findall(sentence.decode().lower())
        for terms in IDENTITY_TERMS:
            for term in set(terms) & set(words):
                for other in terms:
                    if other != term:
                        yield " ".join(words), " ".join(other if x == term else x for x in words)


def fit(text: np.ndarray, feature: np.ndarray, labels: np.ndarray, width: int, pairs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic model, by gradient steps with momentum.

    pairs: pair, feature and sign (1 if only the sentence has it, -1 if only its
    counterfactual has). The squared change of a pair's score is part of the loss.
    """
    weights, base = np.zeros(width), 0.0
    pace, base_pace = np.zeros(width), 0.0
    pair, pair_feature, sign = pairs
    count = int(pair.max()) + 1 if len(pair) else 1
    spread = 1 + np.sqrt(np.bincount(feature, minlength=width) / max(1, len(labels)) * 100)
    for _ in range(STEPS if len(labels) else 0):
        error = 1 / (1 + np.exp(-base - np.bincount(text, weights[feature], len(labels)))) - labels
        slope = 10 * np.bincount(feature, error[text], width) / len(labels) + SHRINKING * weights
        change = np.bincount(pair, sign * weights[pair_feature], count)
        slope += FAIRNESS * np.bincount(pair_feature, sign * change[pair], width) / count
        pace = 0.9 * pace - RATE * slope / spread
        base_pace = 0.9 * base_pace - RATE * error.mean()
        weights, base = weights + pace, base + base_pace
    return weights, base


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier on labelled texts. docs: doc_id, text; labels: doc_id, label (0 or 1)."""
    sample = labelled_texts(docs, labels.select("doc_id", F.col("label").cast("int").alias("label")), TRAINING_ROWS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int32)
        for batch in chunks(batches, "text", TEXT_BYTES):
            text, feature = text_features(batch.column("text"))
            label = batch.column("label").to_numpy()[text]
            counts += np.bincount(label * BUCKETS + feature, minlength=2 * BUCKETS).reshape(2, BUCKETS)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(x[seen].astype(np.int64)) for x in counts)], names=["feature", "clean", "toxic"])

    # Bounded by the number of buckets.
    counts = sample.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    chance = [(F.col(x) + 0.5) / (sizes.get(i, 0) + 1) for i, x in enumerate(("clean", "toxic"))]
    tie = F.abs(F.log(chance[1] / chance[0])) * F.sqrt(F.col("clean") + F.col("toxic"))
    best = counts.where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS).orderBy(F.desc(tie), "feature").limit(CHOSEN).toPandas()
    terms = word_features(split_words(pa.array([" ".join(x) for x in IDENTITY_TERMS])))[1]
    chosen = np.union1d(best["feature"].to_numpy(dtype=np.int64), terms)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", TEXT_BYTES):
            texts = batch.column("text")
            text, feature = text_features(texts, chosen)
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            named = np.isin(chosen[feature], terms)
            changes = [[] for _ in range(batch.num_rows)]
            for i in np.unique(text[named]):
                for pair in swapped(texts[int(i)].as_py()):
                    side, own = text_features(pa.array(pair), chosen)
                    one, other = own[side == 0], own[side == 1]
                    changes[i].append([*(np.setdiff1d(one, other) + 1).tolist(), *(-np.setdiff1d(other, one) - 1).tolist()])
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(bounds.astype(np.int32), feature), pa.array(changes, pa.list_(pa.list_(pa.int64())))], names=["label", "features", "changes"])

    rows = sample.mapInArrow(choose, "label int, features array<long>, changes array<array<long>>").toPandas()
    features = [np.asarray(x, np.int64) for x in rows["features"]]
    changes = [np.asarray(x, np.int64) for own in rows["changes"] for x in own]
    flat = np.concatenate([np.zeros(0, np.int64), *changes])
    pairs = np.repeat(np.arange(len(changes)), [len(x) for x in changes]), np.abs(flat) - 1, np.sign(flat)
    text = np.repeat(np.arange(len(rows)), [len(x) for x in features])
    weights, base = fit(text, np.concatenate([np.zeros(0, np.int64), *features]), rows["label"].to_numpy(), len(chosen), pairs)
    return ToxicityModel(chosen, weights, base)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Score every text: row (struct of the kept columns), score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(shared.value.scores(batch.column("text")))], names=["row", "score"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def fit_on_folder(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The classifier learnt from three quarters of a data folder's labels."""
    docs, labels = (spark.read.parquet(table_path(data_dir, x)) for x in ("documents", "labels"))
    return fit_toxicity(docs, labels.where(~in_fold(F.col("doc_id"), 4, 2)).select("doc_id", F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; held_out marks those whose labels were not learnt from."""
    scored = score_toxicity(spark.read.parquet(table_path(data_dir, "documents")), fit_on_folder(spark, data_dir), ["doc_id"])
    return scored.select("row.doc_id", in_fold(F.col("row.doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
