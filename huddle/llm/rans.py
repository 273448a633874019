"""Compressed token files: static range asymmetric numeral systems (rANS).

All token ids of a corpus are written in ascending document order as blocks
that are coded alone against one shared table of token frequencies. A block
interleaves many coder lanes, so numpy codes a step of all lanes at once. It
keeps checkpoints (all lanes' states and the place in the words), from which its
parts are decoded side by side, and a checksum of its ids.

The file format is a folder of two Parquet tables, so that every store Spark
writes to can hold it and half-written output is never seen:

* ``frequencies``: token, frequency (sum 2^20);
* ``blocks/part=N``: start (ids in all blocks before), doc_ids, lengths, lanes,
  crc32 (of the ids as little-endian unsigned 32-bit integers), states, places,
  words. A block holds whole documents.

Null texts count as empty, a document with a null id is kept (first in order),
repeated ids stay separate documents in the order of their texts, an empty table
gives an empty file, and columns other than id and text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.llm.tokens import encoder, tokenizer_path
from huddle.llm.words import chunks
from huddle.session import fresh_path
from huddle.sources import table_path

SCALE_BITS = 20  # frequencies sum to 2^20
LOWEST_BITS = 31  # a state lies in [2^31, 2^63); 32-bit words leave and enter it
WORD_BITS = 32
BLOCK_TOKENS = 1 << 18
MOST_LANES = 1024
CHECKPOINT_STEPS = 64


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to the sum 2^20, keeping at least 1 for each token that occurs."""
    total, target = counts.sum(), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), np.int64)
    scaled = np.where(counts > 0, np.maximum(1, counts * float(target) / total).astype(np.int64), 0)
    while (over := scaled.sum() - target) != 0:  # the largest give or take what rounding left
        top = np.argsort(-scaled, kind="stable")[: max(1, min(abs(over), np.count_nonzero(scaled > 1)))]
        scaled[top] -= np.sign(over) * max(1, abs(over) // len(top))
        scaled = np.where(counts > 0, np.maximum(scaled, 1), 0)
    return scaled


class BlockCoder:
    """Codes blocks of token ids against one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.below = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
        self.token_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self.filler = int(np.argmax(frequencies)) if len(frequencies) else 0

    def encode(self, ids: np.ndarray) -> dict:
        """Lanes, checkpoint states and places, and coded words of one block."""
        lanes = 1
        while lanes < MOST_LANES and lanes * CHECKPOINT_STEPS < len(ids):
            lanes *= 2
        steps = -(-len(ids) // lanes)
        table = np.full(steps * lanes, self.filler, np.int64)
        table[: len(ids)] = ids
        table = table.reshape(steps, lanes)
        state = np.full(lanes, 1 << LOWEST_BITS, np.uint64)
        words, states, counts = [], [], np.zeros(steps, np.int64)
        for step in range(steps - 1, -1, -1):
            frequency = self.frequency[table[step]]
            full = state >= frequency << np.uint64(LOWEST_BITS + WORD_BITS - SCALE_BITS)
            words.append(state[full].astype(np.uint32))
            counts[step] = len(words[-1])
            state = np.where(full, state >> np.uint64(WORD_BITS), state)
            share, rest = np.divmod(state, frequency)
            state = (share << np.uint64(SCALE_BITS)) + rest + self.below[table[step]]
            if step % CHECKPOINT_STEPS == 0:
                states.append(state)
        before = np.concatenate([[0], np.cumsum(counts)])[:-1]
        return {
            "lanes": lanes,
            "states": np.array(states[::-1], "<u8").tobytes(),
            "places": before[::CHECKPOINT_STEPS].tolist(),
            "words": np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b"",
        }

    def decode(self, count: int, lanes: int, states: bytes, places: list[int], words: bytes) -> np.ndarray:
        """The ids of a block, decoding from all its checkpoints at once."""
        steps = -(-count // lanes)
        state = np.frombuffer(states, "<u8").reshape(-1, lanes)
        place = np.array(places, np.int64)
        stream = np.append(np.frombuffer(words, "<u4"), np.uint32(0)).astype(np.uint64)
        out = np.zeros((len(place), CHECKPOINT_STEPS, lanes), np.uint32)
        for step in range(min(steps, CHECKPOINT_STEPS)):
            if len(state) > 1 and (len(state) - 1) * CHECKPOINT_STEPS + step >= steps:  # the last part is shorter
                state, place = state[:-1], place[:-1]
            slot = state & np.uint64((1 << SCALE_BITS) - 1)
            token = self.token_at[slot.astype(np.int64)]
            out[: len(state), step] = token
            state = self.frequency[token] * (state >> np.uint64(SCALE_BITS)) + slot - self.below[token]
            low = state < np.uint64(1 << LOWEST_BITS)
            reads = np.cumsum(low, axis=1)
            next_words = stream[np.where(low, place[:, None] + reads - 1, -1)]
            state = np.where(low, state << np.uint64(WORD_BITS) | next_words, state)
            place = place + reads[:, -1]
        return out.reshape(-1)[:count]


ID_BLOCKS = "part int, start_in_part long, doc_ids array<long>, lengths array<int>, ids binary"


def id_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of token ids of whole documents, in ascending order within and across partitions.

    docs: doc_id, text. end_id is appended to each document.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        code = encoder(tokenizer)
        for batch in chunks(batches, "text"):
            ids, bounds = code.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_TOKENS, "right")) - 1)
                row = [[part], [start], [batch.column("doc_id")[at:to].to_pylist()], [np.diff(bounds[at : to + 1])], [ids[bounds[at] : bounds[to]].astype("<u4").tobytes()]]
                start += int(bounds[to] - bounds[at])
                at = to
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()), strict=True)], names=["part", "start_in_part", "doc_ids", "lengths", "ids"])

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(blocks, ID_BLOCKS)


def count_tokens(blocks: DataFrame) -> np.ndarray:
    """How often each token occurs in all blocks; as long as the vocabulary in use."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    rows = blocks.select("ids").mapInArrow(counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(rows["token"].max() + 1 if len(rows) else 0, np.int64)
    out[rows["token"]] = rows["n"]
    return out


CODED_BLOCKS = "part int, start long, doc_ids array<long>, lengths array<int>, lanes int, crc32 long, states binary, places array<long>, words binary"


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of all documents (doc_id, text) to a new token file."""
    spark = docs.sparkSession
    kept = fresh_path(spark, "token_ids")
    id_blocks(docs.select("doc_id", "text"), tokenizer, end_id).write.option("compression", "zstd").parquet(kept)
    blocks = spark.read.parquet(kept)
    frequencies = scaled_frequencies(count_tokens(blocks))
    rows = [(int(t), int(frequencies[t])) for t in np.flatnonzero(frequencies)]
    spark.createDataFrame(rows, "token int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)  # bounded by the vocabulary

    # One row for each partition that wrote blocks.
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row.pop("ids"), "<u4")
                yield pa.RecordBatch.from_pylist([row | coder.encode(ids) | {"crc32": zlib.crc32(ids)}], schema=schema)

    binary, longs = pa.binary(), pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", longs), ("lengths", pa.list_(pa.int32())), ("lanes", pa.int32()), ("crc32", pa.int64()), ("states", binary), ("places", longs), ("words", binary)])
    placed = blocks.join(F.broadcast(before), "part").select("part", (F.col("before") + F.col("start_in_part")).alias("start"), "doc_ids", "lengths", "ids")
    placed.mapInArrow(code, CODED_BLOCKS).write.partitionBy("part").option("compression", "none").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start (ids before it in the file), ids.

    ids holds little-endian unsigned 32-bit integers. A block whose ids do not
    match its checksum fails the read.
    """
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()  # bounded by the vocabulary
    frequencies = np.zeros(rows["token"].max() + 1 if len(rows) else 0, np.int64)
    frequencies[rows["token"]] = rows["frequency"]
    shared = spark.sparkContext.broadcast(frequencies)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                bounds = np.concatenate([[0], np.cumsum(row["lengths"])]).astype(np.int64)
                ids = coder.decode(int(bounds[-1]), row["lanes"], row["states"], row["places"], row["words"])
                if zlib.crc32(ids.astype("<u4")) != row["crc32"]:
                    raise ValueError(f"the block at id {row['start']} of {path} is damaged")
                offsets = (4 * bounds).astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(row["lengths"]), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + bounds[:-1]), texts], names=["doc_id", "start", "ids"])

    blocks = spark.read.schema(CODED_BLOCKS).parquet(f"{path}/blocks").drop("part")
    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a token file, read it back and digest each document.

    Shows that the file holds every document whole: doc_id, start, n_tokens with
    the end id 0, and the crc32 of its ids as read.
    """
    path = fresh_path(spark, "token_file")
    write_token_file(spark.read.parquet(table_path(data_dir, "documents")), path, tokenizer_path())
    ids = F.col("ids")
    return read_token_file(spark, path).select("doc_id", "start", (F.length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))
