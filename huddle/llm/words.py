"""Vectorised word splitting of Arrow text batches, shared by the text operators.

A batch is handled as one byte buffer. A table of 256 entries says what each
byte becomes inside a word, with 0 for bytes that separate words. As every byte
of a non-ASCII character is 0x80 or more, such a table splits UTF-8 text exactly.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Text bytes handled at once; bounds a task's memory whatever the batch size.
CHUNK_BYTES = 4 << 20


def byte_table(kept: str, lower: bool = True, beyond_ascii: bool = True) -> np.ndarray:
    """Table that keeps the given ASCII characters (and all others) in words."""
    table = np.zeros(256, np.uint8)
    for character in kept:
        table[ord(character)] = ord(character.lower() if lower else character)
    if beyond_ascii:
        table[128:] = np.arange(128, 256)
    return table


LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"
#: Words of letters and digits, with A-Z in lower case.
PLAIN_WORDS = byte_table(LETTERS + DIGITS)


@dataclass
class Words:
    """The words of a batch of texts, in order.

    vocabulary: the distinct words; codes: each word's place there; bounds: the
    words of text i are codes[bounds[i]:bounds[i + 1]]; starts and ends: byte
    offsets of each word in the batch; text_starts: byte offset of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every process."""
        digest = xxhash.xxh3_64_intdigest
        return np.fromiter(map(digest, self.vocabulary.to_pylist()), np.uint64, len(self.vocabulary))

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text in the batch."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and each text's offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(texts):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, table: np.ndarray = PLAIN_WORDS) -> Words:
    """Split every text of an array into words."""
    data, offsets = text_buffer(texts)
    mapped = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = mapped != 0
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    at = offsets[:-1][offsets[:-1] < offsets[1:]]  # where a text begins, a word that goes on is cut
    first[at] |= inside[1:-1][at]
    before = at[at > 0] - 1
    last[before] |= inside[1:-1][before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])
    packed = mapped[inside[1:-1]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(packed)])
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    return Words(encoded.dictionary, codes, np.searchsorted(starts, offsets), starts, ends, offsets)


def release_memory() -> None:
    """Give free memory back to the system, as Spark keeps idle Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep free memory
    if trim:
        trim(0)


def chunks(batches: Iterator[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about size bytes of text; a row is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    release_memory()


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum values (one row per word) within each text's bounds; texts without words get 0."""
    total = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(bounds[:-1] < bounds[1:])
    if len(full):
        total[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return total
