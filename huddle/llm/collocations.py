"""Phrases whose words occur together far more often than chance, for each language.

A phrase has 2 to 5 words within one piece of text. Its score compares its count with
that of its two halves, at the cut where they explain it best. A phrase is left out if a
longer phrase has it inside at every occurrence.

No phrase scores more than its language's words over the count of its first word, as
neither half is rarer than the phrase. So phrases are grown best first:

1. Count all words.
2. Grow phrases from the first words with the best bounds, a word at a time and at last
   two; only beginnings that are frequent enough grow on.
3. The last phrase that would be returned now sets a bar. Grow the phrases of every
   first word whose bound reaches it, ties included. No other phrase can get in.

Each step reads all texts in tasks that count what a chunk has before anything is
shuffled. Which beginnings grow is sent to the tasks as bits under hashed keys, a table of
fixed size: two keys that share a bit cost needless counting, but change no result.

Null texts count as empty and a null language as ``und``. Repeated rows count as often as
they are there, an empty table gives no phrases, and columns other than text and lang are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.llm.words import chunks, split_words, text_buffer
from huddle.session import fresh_path
from huddle.sources import table_path

LONGEST = 5
#: Lengths whose phrases grow in one reading of the texts. Few beginnings of three words are
#: frequent, so that what follows them is little to count, however long.
TOGETHER = ((2,), (3,), (4, LONGEST))
#: First words that grow before there is a bar, for each phrase to return.
FIRST_WORDS = 8

#: Inside words every byte stands for itself but A-Z; a zero byte takes one that UTF-8 never has.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[0] = 0xFF
WORD_BYTES[ord("A") : ord("Z") + 1] += 32
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[ord(x) for x in ".,;:!?\n\v\f\r"]] = True
WORD_BYTES[PIECE_ENDS] = 0
WORD_BYTES[[ord(x) for x in " \t"]] = 0

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the table of keys are in 2^21 numbers of 64 bits, 16 MB.
TABLE_BITS = 21
#: What a key is marked for; each purpose turns it into another key.
BEGINS, GOES_ON, WANTED, EXTENDED = 0x1B873593CC9E2D51, 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85, 0x4F1BBCDCBFA53E0B


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A hash of each distinct word, from its bytes and their places."""
    _, offsets, data = vocabulary.buffers()
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(offsets, np.int64)[: len(vocabulary) + 1]
    data = np.frombuffer(data, np.uint8)[: offsets[-1]]
    place = (np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))).astype(np.uint64)
    return mixed(np.add.reduceat(mixed((place << np.uint64(8) | data) + MIX), offsets[:-1]))


class KeyTable:
    """Marked keys as bits; it may also say yes to a few keys that were not marked."""

    def __init__(self, marked: DataFrame):
        """marked: key (long). Tasks make the table; the driver gets 2^21 numbers at most."""
        place = F.shiftrightunsigned("key", 64 - TABLE_BITS)
        rows = marked.groupBy(place.alias("place")).agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")).toPandas()
        self.bits = np.zeros(1 << TABLE_BITS, np.uint64)
        self.bits[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)

    def has(self, keys: np.ndarray, purpose: int) -> np.ndarray:
        keys = keys ^ np.uint64(purpose)
        return (self.bits[keys >> np.uint64(64 - TABLE_BITS)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def marked(rows: DataFrame, key: Column, purpose: int) -> DataFrame:
    return rows.select(key.bitwiseXOR(F.lit(purpose)).alias("key"))


class Runs:
    """The runs of words of a batch of texts: which follow each other, and keys for them."""

    def __init__(self, batch: pa.RecordBatch, longest: int):
        words = split_words(batch.column("text"), WORD_BYTES)
        data, _ = text_buffer(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        text = words.text_of_word()
        self.vocabulary, self.codes = words.vocabulary, words.codes.astype(np.int64)
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[text]
        self.piece = text + np.cumsum(PIECE_ENDS[data], dtype=np.int32)[words.starts]
        seeds = np.array([xxhash.xxh3_64_intdigest(x) for x in self.langs.to_pylist()], np.uint64)
        self.keys = [mixed(word_hashes(words.vocabulary)[words.codes] ^ seeds[self.lang])]
        for _ in range(longest - 1):  # of the runs of one more word that begin at each word
            longer = self.keys[-1][:-1] * MIX + self.keys[0][len(self.keys) :]
            self.keys.append(mixed(longer))

    def whole(self, length: int) -> np.ndarray:
        """For each word, whether so many words from there on are in one piece."""
        last = max(0, len(self.piece) - length + 1)
        return self.piece[:last] == self.piece[length - 1 :][:last]

    def counted(self, at: np.ndarray, length: int) -> pa.RecordBatch:
        """The distinct runs of so many words that begin at the given words, counted."""
        number, numbers = self.lang[at].astype(np.int64), len(self.langs)
        for ahead in range(length):  # equal runs get equal numbers
            if numbers * len(self.vocabulary) >= 1 << 62:
                number, distinct = pd.factorize(number)
                numbers = len(distinct)
            number, numbers = number * len(self.vocabulary) + self.codes[at + ahead], numbers * len(self.vocabulary)
        number, distinct = pd.factorize(number)
        some, n = np.zeros(len(distinct), np.int64), np.bincount(number, minlength=len(distinct))
        some[number] = at
        at = some
        words = [self.vocabulary.take(pa.array(self.codes[at + ahead])) for ahead in range(length)]
        phrase = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))
        keys = np.column_stack([self.keys[length - 1 - k][at + k] for k in range(length)]).view(np.int64)
        keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, length, dtype=np.int32), keys.reshape(-1))
        phrase = pc.replace_substring(phrase, b"\xff", b"\0").cast(pa.large_string()).cast(pa.string())
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(self.lang[at])), pa.array(np.full(len(at), length, np.int32)), phrase, keys, pa.array(n)], names=["lang", "words", "phrase", "keys", "n"])


COUNTS = "lang string, words int, phrase string, keys array<long>, n long"


def count_runs(docs: DataFrame, lengths: list[int], table: KeyTable | None, choose, least: int) -> DataFrame:
    """Count the runs of so many words that choose picks, and keep those with at least so many.

    choose(runs, table, length) gives a mask over the words where runs begin. It must
    depend on the run's words alone. Returns also keys: of the phrase, and of what is left
    of it after each of its words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            runs = Runs(batch, max(lengths))
            for length in lengths:
                mask = runs.whole(length)
                if len(mask) and shared.value:
                    mask = mask & choose(runs, shared.value, length)
                yield runs.counted(np.flatnonzero(mask), length)

    path = fresh_path(docs.sparkSession, "phrase_counts")
    counts = docs.mapInArrow(count, COUNTS).groupBy("lang", "words", "phrase", "keys").agg(F.sum("n").alias("n"))
    counts.where(F.col("n") >= least).write.parquet(path)
    return docs.sparkSession.read.schema(COUNTS).parquet(path)


def begins_frequently(runs: Runs, table: KeyTable, length: int) -> np.ndarray:
    """Runs that go on from a beginning that grows, by frequent words."""
    size = len(runs.codes) - length + 1
    begun = next(x[0] for x in TOGETHER if length in x) - 1
    mask = table.has(runs.keys[begun - 1][:size], BEGINS)
    for ahead in range(begun, length):
        mask &= table.has(runs.keys[0][ahead : ahead + size], GOES_ON)
    return mask


def explains_others(runs: Runs, table: KeyTable, length: int) -> np.ndarray:
    """Runs that are the end of a grown phrase, or a grown phrase with one more word before it."""
    size = len(runs.codes) - length + 1
    return table.has(runs.keys[length - 1][:size], WANTED) | table.has(runs.keys[length - 2][1 : size + 1], EXTENDED)


def grow(docs: DataFrame, words: DataFrame, first: DataFrame, least: int) -> DataFrame:
    """All frequent phrases that begin with the given words, scored.

    words: the counts of all words. Returns lang, phrase, a (its count), l and r (those of
    the halves), n (all words of the language) and score, without phrases that a longer one
    has inside every time.
    """
    key, frequent = F.col("keys")[0], words.where(F.col("n") >= least)
    given = first.select("lang", F.col("phrase").alias("begins"))
    grown, ends = [], first
    for lengths in TOGETHER:
        table = KeyTable(marked(ends, key, BEGINS).union(marked(frequent, key, GOES_ON)))
        # Where keys share a bit, phrases of other first words are counted too.
        counted = count_runs(docs, [*lengths], table, begins_frequently, least).withColumn("begins", F.substring_index("phrase", " ", 1))
        ends = counted.join(given, ["lang", "begins"], "left_semi").select(words.columns)
        grown.append(ends)
        if ends.isEmpty():
            break
    phrases = reduce(DataFrame.union, grown)
    rests = phrases.select(F.explode(F.slice("keys", 2, F.greatest(F.col("words") - 2, F.lit(0)))).alias("rest"))
    table = KeyTable(marked(rests, F.col("rest"), WANTED).union(marked(phrases.where(F.col("words") < LONGEST), key, EXTENDED)))
    others = count_runs(docs, [*range(2, LONGEST + 1)], table, explains_others, least)

    counts = words.union(phrases).union(others).select("lang", "phrase", "n").distinct()
    half = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    first_words = phrases.selectExpr("lang", "substring_index(phrase, ' ', words - 1) AS phrase", "n AS a")
    covered = first_words.union(others.selectExpr("lang", "substring_index(phrase, ' ', 1 - words)", "n")).distinct()
    kept = phrases.withColumnRenamed("n", "a").join(covered, ["lang", "phrase", "a"], "left_anti")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    halves = kept.select("lang", "phrase", "words", "a", cut)
    halves = halves.selectExpr("*", "substring_index(phrase, ' ', k) AS left", "substring_index(phrase, ' ', k - words) AS right")
    halves = halves.join(half("left", "l"), ["lang", "left"]).join(half("right", "r"), ["lang", "right"]).join(language_sizes(words), "lang")
    # Decimals of 38 digits hold these products exactly for up to 10^17 words.
    exact = {x: F.col(x).cast("decimal(19,0)") for x in "alrn"}
    halves = halves.withColumns({"above": exact["a"] * exact["n"] * 1000, "below": exact["l"] * exact["r"]}).withColumn("score", F.expr("above div below"))
    best = F.min(F.struct("score", "k", "l", "r")).alias("x")
    return halves.groupBy("lang", "phrase", "a", "n").agg(best).select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score")


def language_sizes(words: DataFrame) -> DataFrame:
    return words.groupBy("lang").agg(F.sum("n").alias("n"))


def ranked(phrases: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The highest-scoring phrases of each language that occur at least so many times.

    docs: text, lang. Returns lang, rank, phrase, a, l, r, n and score.
    """
    docs = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    words = count_runs(docs, [1], None, None, 1)
    # Rare first words have the best bounds. Their counts are put in classes that double.
    first = words.where(F.col("n") >= least).withColumn("size", F.floor(F.log2("n")))
    sizes = first.groupBy("lang", "size").agg(F.count("*").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("lang").orderBy("size")) - F.col("words")
    sizes = sizes.withColumn("early", so_far < FIRST_WORDS * most).select("lang", "size", "early")
    first = written(first.join(sizes, ["lang", "size"]), "first_words")
    found = written(grow(docs, words, first.where("early"), least), "phrases")
    bar = ranked(found, most).where(F.col("rank") == most).select("lang", F.col("score").alias("bar"))
    bound = F.expr("1000 * cast(total as decimal(19,0)) div n")
    later = first.where("NOT early").join(language_sizes(words).withColumnRenamed("n", "total"), "lang").join(bar, "lang", "left")
    later = written(later.where(bound >= F.coalesce("bar", F.lit(0))).select("lang", "phrase", "keys"), "first_words")
    if not later.isEmpty():
        found = found.union(grow(docs, words, later, least))
    return ranked(found, most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
