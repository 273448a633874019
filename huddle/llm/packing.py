"""Packing of examples into training sequences under several limits at once.

A sequence holds at most so many tokens, segments (pieces of examples) and
loss-bearing tokens. Packing is vector bin packing with the dot-product
heuristic: an open sequence takes the example whose demand points most in the
direction of what the sequence has left. When nothing fits whole, an example is
cut to fill the gap.

Each task packs its own partition, reading it once and holding a bounded pool of
pieces; nothing is shuffled. A sequence that cannot be filled is cut to a power
of two, a length that batches take without padding, and the rest is packed on.

Null texts and prompts count as empty, so every example has at least its end id.
Null and repeated ids are kept, an empty table gives no pieces, and columns not
named are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.tokens import encoder, tokenizer_path
from huddle.llm.words import chunks
from huddle.sources import table_path

#: Pieces among which the next one is chosen.
POOL = 512
#: Text bytes encoded at once.
ENCODED_BYTES = 1 << 20


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Ids start to start + length of an example; those before loss_from bear no loss."""

    example: int | None
    ids: np.ndarray
    start: int
    length: int
    loss_from: int

    def loss(self) -> int:
        return self.length - min(self.length, max(0, self.loss_from - self.start))

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """Length of the longest beginning within the given limits."""
        return min(self.length, tokens, max(0, self.loss_from - self.start) + loss_tokens)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = Piece(self.example, self.ids, self.start, length, self.loss_from)
        return head, Piece(self.example, self.ids, self.start + length, self.length - length, self.loss_from)


class Pool:
    """The pieces that wait, with their demands as rows of a matrix."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.pieces: list[Piece] = []
        self.demand = np.zeros((2 * POOL, 3))

    def add(self, piece: Piece) -> None:
        if len(self.pieces) == len(self.demand):
            self.demand = np.concatenate([self.demand, np.zeros_like(self.demand)])
        self.demand[len(self.pieces)] = piece.length, 1, piece.loss()
        self.pieces.append(piece)

    def take(self, at: int) -> Piece:
        piece, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at] = last
            self.demand[at] = self.demand[len(self.pieces)]
        return piece

    def next_sequence(self) -> list[Piece]:
        """Fill one sequence from the pool."""
        left, chosen = self.limits.copy(), []
        while self.pieces and left[0] >= 1 and left[1] >= 1:
            demand = self.demand[: len(self.pieces)]
            match = demand @ (left / self.limits**2)
            fits = (demand <= left).all(axis=1)
            if fits.any():
                piece = self.take(int(np.argmax(np.where(fits, match, -1))))
            else:
                lengths = [x.longest(int(left[0]), int(left[2])) for x in self.pieces]
                at = int(np.argmax(lengths))
                if not lengths[at]:
                    break
                piece, rest = self.take(at).cut(lengths[at])
                self.add(rest)
            chosen.append(piece)
            left -= piece.length, 1, piece.loss()
        total = sum(x.length for x in chosen)
        if total < self.limits[0]:
            over = total - (1 << total.bit_length() - 1)
            while over:
                piece = chosen.pop()
                if piece.length > over:
                    piece, rest = piece.cut(piece.length - over)
                    chosen.append(piece)
                    piece = rest
                over -= piece.length
                self.add(piece)
        return chosen


def sequences(examples: Iterator[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Pack a stream of examples; holds a pool of pieces and the longest example."""
    pool = Pool(limits)
    for piece in examples:
        while piece.length:
            head, piece = piece.cut(piece.longest(limits.tokens, limits.loss_tokens))
            pool.add(head)
        while len(pool.pieces) > POOL:
            yield pool.next_sequence()
    while pool.pieces:
        yield pool.next_sequence()


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"


def pack_examples(examples: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1) -> DataFrame:
    """Pack examples (doc_id, text and, if there, prompt) into sequences.

    The ids of an example are those of its prompt, which bear no loss, of its
    text, and end_id. Returns a row for each piece: the ids start to start + length
    of a document lie at offset of sequence_id.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    prompted = "prompt" in examples.columns
    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")] + [F.col("prompt").cast("string")] * prompted

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        code = encoder(tokenizer)
        end = np.array([end_id], np.uint32)
        for batch in chunks(batches, "text", ENCODED_BYTES):
            ids, bounds = code.encode(batch.column("text"))
            first, own = code.encode(batch.column("prompt")) if prompted else (ids, np.zeros_like(bounds))
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                prompt = first[own[i] : own[i + 1]]
                whole = np.concatenate([prompt, ids[bounds[i] : bounds[i + 1]], end]).astype("<u4")
                yield Piece(doc, whole, 0, len(whole), len(prompt))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows = TaskContext.get().partitionId() << 40, []
        for sequence in sequences(read(batches), limits):
            at = 0
            for x in sequence:
                crc = zlib.crc32(x.ids[x.start : x.start + x.length])
                rows.append((x.example, x.start, x.length, crc, len(x.ids), number, at, x.loss()))
                at += x.length
            number += 1
            if len(rows) > 10_000:
                yield as_batch(rows)
                rows = []
        yield as_batch(rows)

    names = [x.split()[0] for x in PIECES.split(", ")]
    as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names=names)
    return examples.select(*columns).mapInArrow(pack, PIECES)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens, all of them loss-bearing."""
    return pack_examples(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_path())
