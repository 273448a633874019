"""Held-out folds and bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.bag_minhash import written

#: About so many texts of every label are chosen before others.
LEAST_PER_LABEL = 50


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents of one fold, dealt by the CRC-32 of the id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds == fold


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of at most so many labelled documents, chosen by a hash of the id: text, label.

    labels: doc_id, label. The hash times a label's rows is about a text's place among
    them, so that the first places of each label come before all others: a rare label
    is learnt too. The choice does not depend on how the rows lie in files.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    sized = known.join(known.groupBy("label").agg(F.count("*").alias("size")), "label")
    share = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    chosen = sized.orderBy(share * F.col("size") >= LEAST_PER_LABEL, F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return written(texts.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("text", "label"), "training_texts")
