"""Benchmark decontamination with a full-text index (FM-index) per training shard.

A shard is a run of texts in one task, of bounded size. Its words are numbered,
its suffixes sorted, and the word before each suffix is kept in a wavelet
matrix, whose ranks answer "how many suffixes before this one follow word w".
Each window of benchmark words is searched from its last word to its first, all
windows of the benchmark at once. Occurrences are located by walking back to the
nearest sampled suffix position, and those of a text are merged into spans.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case. A window is 10 words in a row of one benchmark item; a shorter item is one
window. Null, empty or wordless texts and items match nothing. The passages of an item
without an id are found, but it is not among the items named. Repeated rows are
treated alike, each on its own, and all columns of the documents are carried
along in a struct, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.words import Words, chunks, split_words, text_buffer
from huddle.sources import table_path

WINDOW = 10
SAMPLE_RATE = 8
SHARD_BYTES = 3 << 20
#: Text bytes that passages are cut out of at once.
CUT_BYTES = 1 << 20
#: Benchmark text sent to tasks at once; a larger benchmark is searched in several passes.
BENCHMARK_BYTES = 32 << 20


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; only suffixes that still tie are sorted again."""
    bits = max(1, int(symbols.max()).bit_length()) if len(symbols) else 1
    width = max(1, 62 // bits)
    key = np.zeros(len(symbols), np.int64)
    for ahead in range(width):
        key <<= bits
        key[: max(0, len(symbols) - ahead)] |= symbols[ahead:]
    order = np.argsort(key)
    new = np.append(True, np.diff(key[order]) != 0) if len(order) else np.zeros(0, bool)
    rank = np.empty(len(symbols), np.int64)
    groups = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) if len(new) else new
    rank[order] = groups
    tied = np.flatnonzero(~new | np.append(~new[1:], False))
    while len(tied):
        suffixes = order[tied]
        ahead = suffixes + width
        after = np.where(ahead < len(symbols), rank[np.minimum(ahead, len(symbols) - 1)] + 1, 0)
        key = rank[suffixes] * (len(symbols) + 1) + after
        by_key = np.argsort(key)
        key, suffixes = key[by_key], suffixes[by_key]
        order[tied] = suffixes
        new = np.append(True, np.diff(key) != 0)
        rank[suffixes] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~new | np.append(~new[1:], False)]
        width *= 2
    return order


class Bits:
    """A bit vector that counts its ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class FmIndex:
    """Finds and locates patterns in a sequence of symbols whose last one is unique."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        suffixes = sort_suffixes(symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        sampled = suffixes % SAMPLE_RATE == 0
        self.sampled, self.samples = Bits(sampled), suffixes[sampled]
        column = symbols[suffixes - 1]  # the symbol before each suffix
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            ones = (column >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), int(len(ones) - np.count_nonzero(ones))))
            column = np.concatenate([column[~ones], column[ones]])

    def down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow a symbol's bits down the wavelet matrix from the given places."""
        for shift, bits, zeros in self.levels:
            ones = bits.ones_before(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def before(self, symbol: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
        """Rows of the suffixes that put a symbol before those at the given rows."""
        start = self.down(symbol, np.zeros_like(symbol))
        return [self.first[symbol] + self.down(symbol, at) - start for at in places]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of patterns that occur, and their first and last rows.

        patterns: one a row, filled on the left with -1.
        """
        number = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.first[-1])
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[number, column]
            used = np.flatnonzero(symbol >= 0)
            low[used], high[used] = self.before(symbol[used], low[used], high[used])
            found = low < high
            number, low, high = number[found], low[found], high[found]
        return number, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes at the given rows."""
        out, rows, steps, waiting = np.zeros(len(rows), np.int64), rows.copy(), 0, np.arange(len(rows))
        while len(waiting):
            known = self.sampled[rows]
            out[waiting[known]] = self.samples[self.sampled.ones_before(rows[known])] + steps
            waiting, rows = waiting[~known], rows[~known]
            at, symbol = rows, np.zeros_like(rows)
            for shift, bits, zeros in self.levels:
                one, ones = bits[at], bits.ones_before(at)
                symbol |= one.astype(np.int64) << shift
                at = np.where(one, zeros + ones, at - ones)
            rows = self.first[symbol] + at - self.down(symbol, np.zeros_like(symbol))
            steps += 1
        return out


@dataclass
class Windows:
    """The windows of some benchmark items, as places in a vocabulary."""

    vocabulary: pa.Array
    words: np.ndarray  # one window a row, filled on the left with -1
    item: np.ndarray
    items: list[str | None]

    @staticmethod
    def of(items: list[str | None], texts: list[str | None], length: int = WINDOW) -> Windows:
        split = split_words(pa.array(texts, pa.string()))
        codes = np.concatenate([np.full(length, -1), split.codes])
        counts = np.diff(split.bounds)
        windows = np.where(counts > 0, np.maximum(1, counts - length + 1), 0)
        item = np.repeat(np.arange(len(items)), windows)
        nth = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        last = split.bounds[item] + np.minimum(length, counts[item]) + nth  # one past the window's last word
        at = last[:, None] + np.arange(length)
        words = np.where(at - length >= split.bounds[item][:, None], codes[at], -1)
        return Windows(split.vocabulary, words, item, items)


def occurrences(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of a window in a shard: first word, number of words, item."""
    texts, distinct = len(words.bounds) - 1, len(words.vocabulary)
    # Each text ends with a symbol of its own, below all words.
    symbols = np.insert(words.codes.astype(np.int64) + texts, words.bounds[1:], np.arange(texts))
    known = pc.index_in(windows.vocabulary, value_set=words.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
    table = np.append(np.where(known < 0, -2, known + texts), -1)  # -2: a word that the shard lacks
    patterns = table[windows.words]
    there = np.flatnonzero((patterns != -2).all(axis=1))
    if not len(there):
        return (np.zeros(0, np.int64),) * 3
    index = FmIndex(symbols, texts + distinct)
    number, low, high = index.search(patterns[there])
    number, counts = there[number], high - low
    rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    at = index.locate(rows)
    ends = words.bounds[1:] + np.arange(texts)  # of each text, in symbols
    number = np.repeat(number, counts)
    return at - np.searchsorted(ends, at), (windows.words[number] >= 0).sum(axis=1), windows.item[number]


FOUND = "struct<n_words: long, hits: array<struct<first: long, after: long>>, items: array<string>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))), ("items", pa.list_(pa.string()))])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, after in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(after, out[-1][1])
        else:
            out.append((first, after))
    return out


def search_shard(texts: pa.Array, windows: Windows, earlier: list[dict | None]) -> pa.Array:
    """What each text of a shard shares with the benchmark, added to what was found before."""
    words = split_words(texts)
    first, length, item = occurrences(words, windows)
    text = np.searchsorted(words.bounds, first, "right") - 1
    found = [{"n_words": int(n), "hits": old["hits"] if old else [], "items": old["items"] if old else []} for n, old in zip(np.diff(words.bounds), earlier, strict=True)]
    by_text = np.argsort(text, kind="stable")
    text, first, after, item = text[by_text], (first - words.bounds[text])[by_text], (first + length - words.bounds[text])[by_text], item[by_text]
    edges = np.append(np.flatnonzero(np.append(True, np.diff(text) != 0)), len(text)) if len(text) else text
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        own = found[text[a]]
        spans = [*((x["first"], x["after"]) for x in own["hits"]), *zip(first[a:b].tolist(), after[a:b].tolist(), strict=True)]
        own["hits"] = [{"first": x, "after": y} for x, y in merged(spans)]
        own["items"] = sorted({*own["items"], *(windows.items[i] for i in np.unique(item[a:b]))} - {None})
    return pa.array(found, FOUND_ARROW)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """Search all documents for the windows of all benchmark items.

    docs: text; benchmark: item_id, text. Returns a row for each document: row
    (struct of the kept columns), text and found (n_words; hits, the merged spans
    of words inside any window; items, the sorted ids with occurring windows).
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, found {FOUND}"
    rows = rows.withColumn("found", F.lit(None).cast(FOUND))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // BENCHMARK_BYTES
    for number in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).select(F.col("item_id").cast("string"), "text").toArrow()
        windows = docs.sparkSession.sparkContext.broadcast(Windows.of(part["item_id"].to_pylist(), part["text"].to_pylist()))

        def search(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text", SHARD_BYTES):
                found = search_shard(batch.column("text"), windows.value, batch.column("found").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), found], names=["row", "text", "found"])

        rows = rows.mapInArrow(search, schema)
    return rows


def cut_benchmark(found: DataFrame) -> DataFrame:
    """Remove the found spans from the texts, and the texts of which no word is left.

    found: the result of find_benchmark, of which row and the new text are returned.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CUT_BYTES):
            texts = batch.column("text")
            hit = np.flatnonzero(pc.greater(pc.list_value_length(pc.struct_field(batch.column("found"), "hits")), 0).to_numpy(zero_copy_only=False))
            chosen = texts.take(pa.array(hit))
            words, (data, _) = split_words(chosen), text_buffer(chosen)
            data, new = data.tobytes(), {}
            for i, found in enumerate(batch.column("found").take(pa.array(hit)).to_pylist()):
                at, kept = int(words.text_starts[i]), []
                for span in found["hits"]:
                    kept.append(data[at : words.starts[words.bounds[i] + span["first"]]])
                    at = int(words.ends[words.bounds[i] + span["after"] - 1])
                kept.append(data[at : words.text_starts[i + 1]])
                covered = sum(x["after"] - x["first"] for x in found["hits"])
                new[int(hit[i])] = b"".join(kept).decode() if covered < found["n_words"] else None
            if new:
                texts = pa.array([new.get(i, x) for i, x in enumerate(texts.to_pylist())], pa.string())
            left = pa.RecordBatch.from_arrays([batch.column("row"), texts], names=["row", "text"])
            yield left.filter(pa.array([new.get(i, "") is not None for i in range(batch.num_rows)], pa.bool_()))

    return found.mapInArrow(cut, f"row {found.schema['row'].dataType.simpleString()}, text string")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, x)) for x in ("documents", "benchmark"))
    hits, items = F.col("found.hits"), F.col("found.items")
    n_hit = F.aggregate(hits, F.lit(0).cast("long"), lambda n, x: n + x["after"] - x["first"])
    return find_benchmark(docs, benchmark, ["doc_id"]).select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(hits) > 0).alias("contaminated"),
    )
