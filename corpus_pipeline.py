"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as written to Parquet,
and all but the last return documents with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.bag_minhash import near_duplicate_classes
from huddle.llm.fm_index import cut_benchmark, find_benchmark
from huddle.llm.packing import pack_examples
from huddle.llm.secret_scan import find_secrets, fit_secrets, masked
from huddle.llm.tokens import tokenizer_path
from huddle.llm.toxicity import PREDICTED_FROM, fit_on_folder, score_toxicity
from huddle.session import fresh_path
from huddle.sources import table_path

CHANGED = ("text", "n_chars")


def with_text(rows: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of docs from rows (row, text), with the new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return rows.select(*(new[x].alias(x) if x in CHANGED else F.col("row")[x].alias(x) for x in docs.columns))


def carried(docs: DataFrame) -> list[str]:
    """The columns that a change of the text leaves as they are; at least the id."""
    return [x for x in docs.columns if x not in CHANGED]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier rejects."""
    scored = score_toxicity(docs, fit_on_folder(spark, sf_dir), docs.columns)
    return scored.where(F.col("score") < PREDICTED_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and those without an id."""
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    single = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(docs.where("doc_id IS NULL"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; a document that is nothing else goes."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return with_text(cut_benchmark(find_benchmark(docs, benchmark, carried(docs))), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mask."""
    found = find_secrets(docs, fit_secrets(docs), carried(docs))
    return with_text(found.withColumn("text", masked()), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_examples(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
