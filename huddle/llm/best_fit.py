"""Packing of whole documents into as few training sequences as possible.

Documents keep together: only those longer than a sequence are cut, into pieces of
full length behind a first piece with what is left over.

1. Each task encodes its documents and keeps a small row for each piece.
2. The pieces are dealt at random into groups of about GROUP_PIECES, so that every
   group has the same mix of lengths, whatever the order of the documents.
3. In each group, pieces above a third of a sequence come first. At most two of them
   fit into one sequence, so they are matched: the longest takes the longest partner
   that fits. Then every smaller piece, longest first, takes the tightest gap left,
   or a new sequence if there is none.

A group wastes little more than its last sequence, so the number of sequences stays
close to the least possible at every size, and no group grows with the data.

Null texts count as empty, so every document has at least its end id. Null and
repeated ids are kept, each row for itself. An empty table gives no pieces, and
columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.tokens import encoder, tokenizer_path
from huddle.llm.words import chunks
from huddle.session import fresh_path
from huddle.sources import table_path

GROUP_PIECES = 1 << 15


def match_large(lengths: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Pair items above a third of the capacity: the longest with the longest that fits beside it.

    Returns the places of the items of each bin. No other pairing needs fewer bins, as
    an item leaves the shorter, more easily placed ones to those after it.
    """
    waiting: dict[int, list[int]] = {}
    for at in np.argsort(lengths, kind="stable")[::-1].tolist():
        waiting.setdefault(int(lengths[at]), []).append(at)
    there = sum(1 << length for length in waiting)  # a bit for each length that waits

    def take(length: int) -> int:
        nonlocal there
        if len(waiting[length]) == 1:
            there ^= 1 << length
        return waiting[length].pop()

    bins = []
    while there:
        longest = there.bit_length() - 1
        first = take(longest)
        fitting = there & (1 << capacity - longest + 1) - 1
        bins.append((first, take(fitting.bit_length() - 1)) if fitting else (first,))
    return bins


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there; no item may be longer than the capacity."""
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    large = np.flatnonzero(3 * lengths > capacity)
    gaps: dict[int, list[int]] = {}
    there, bins = 0, 0  # a bit for each gap that some bin has
    for chosen in match_large(lengths[large], capacity):
        used = 0
        for at in large[list(chosen)]:
            bin_of[at], offset[at] = bins, used
            used += int(lengths[at])
        gaps.setdefault(capacity - used, []).append(bins)
        there |= 1 << capacity - used
        bins += 1
    small = np.flatnonzero(3 * lengths <= capacity)
    small = small[np.argsort(-lengths[small], kind="stable")]
    for at, length in zip(small.tolist(), lengths[small].tolist(), strict=True):
        fitting = there >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = gaps[gap].pop()
            if not gaps[gap]:
                there ^= 1 << gap
        else:
            gap, chosen = capacity, bins
            bins += 1
        bin_of[at], offset[at] = chosen, capacity - gap
        gaps.setdefault(gap - length, []).append(chosen)
        there |= 1 << gap - length
    return bin_of, offset


PIECES = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """A row for each piece of each document, with its number in the table."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, number = encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in chunks(batches, "text"):
            ids, bounds = code.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            lengths = np.diff(bounds)
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = lengths[doc] - capacity * (pieces[doc] - 1 - piece)
            start = np.maximum(end - capacity, 0)
            spans = zip((bounds[doc] + start).tolist(), (bounds[doc] + end).tolist(), strict=True)
            crc = np.fromiter((zlib.crc32(ids[a:b]) for a, b in spans), np.int64, len(doc))
            columns = [batch.column("doc_id").take(pa.array(doc)), piece.astype(np.int32), start, end - start, crc, number + np.arange(len(doc))]
            number += len(doc)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[*PIECES, "number"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, ", ".join(f"{k} {v}" for k, v in PIECES.items()) + ", number long")


def pack_whole(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most capacity tokens.

    Returns a row for each piece: the ids start to start + length of a document, end_id
    included, lie at offset of sequence_id.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    path = fresh_path(docs.sparkSession, "pieces")
    cut_documents(docs, tokenizer, capacity, end_id).write.parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack(group: pa.Table) -> pa.Table:
        bin_of, offset = pack_lengths(group.column("length").to_numpy(), capacity)
        sequence = (group.column("group")[0].as_py() << 32) + bin_of
        return group.select([*PIECES]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, ", ".join(f"{k} {v}" for k, v in PIECES.items()) + ", sequence_id long, offset long")


def pack_whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into as few sequences of at most 2048 tokens as possible."""
    return pack_whole(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_path())
