"""Near-duplicate groups by weighted MinHash (BagMinHash) of word shingles.

A text is the multiset of its runs of five words, and two texts are linked if the
weighted Jaccard similarity of their multisets is at least 0.8. Groups are the
connected components of the links.

1. Texts with equal multisets become one, so copies never meet in pairs.
2. Each text gets 24 band keys from its signature; texts that share a key are in
   one bucket.
3. In each bucket the most central text (the one with most company in all its
   buckets) leads: the others are compared with it exactly. This joins most copies,
   and its work grows with the buckets' rows, not with their squares.
4. Texts that share a bucket but are in different groups by then are compared
   exactly, unless one of them led there. So every two texts of a bucket are
   compared or in one group, and only the bands can miss a link. This work grows
   with a bucket's rows times its texts outside its largest group.

Null, empty and wordless texts are alone in their groups. Rows that share a doc_id
count as one document, whose texts are in one group. Rows with a null doc_id are
never grouped and have a null class_id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.llm.words import Words, chunks, split_words, sums_by_text
from huddle.session import fresh_path
from huddle.sources import table_path

SIMILARITY = 0.8

SHINGLE = 5
BANDS, ROWS = 24, 5
#: Comparisons with one leader that a task makes.
COMPARED_AT_ONCE = 512
#: Bytes of shingles of the texts of a bucket that are compared at once; bounds a task's memory.
PART_BYTES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of the SplitMix64 generator)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order: text, hash, how often it occurs there.

    A text of fewer than five words, but not none, has one shingle of all its words.
    """
    hashes = words.hashes()[words.codes]
    counts = np.diff(words.bounds)
    own = np.where(counts > 0, np.maximum(1, counts - SHINGLE + 1), 0)
    text = np.repeat(np.arange(len(counts)), own)
    first = words.bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(own) - own, own)
    hashes = np.append(hashes, np.zeros(SHINGLE, np.uint64))
    value = np.zeros(len(text), np.uint64)
    for ahead in range(SHINGLE):
        inside = first + ahead < words.bounds[text + 1]
        value = mixed(value + MIX) ^ np.where(inside, hashes[first + ahead], np.uint64(0))
    value = mixed(value)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(value) != 0))) if len(text) else text
    return text[new], value[new], np.diff(np.append(new, len(text)))


def signatures(text: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """Weighted MinHash registers, a row for each text.

    Each shingle is a Poisson process over arrival time and weight level. Levels
    are grouped in ranges that double in width, (0, 1], (1, 2], (2, 4] and so on,
    each with its own points at a rate of its width. A text takes the points at
    levels up to the shingle's count, and each register keeps the earliest point
    dealt to it. Two texts agree in a register with the probability of their
    weighted Jaccard similarity. A process ends once its time is past the latest
    register of its text.
    """
    registers = np.full((texts, size), np.inf)
    ranges = np.ceil(np.log2(weight)).astype(np.int64) + 1
    nth = np.arange(ranges.sum()) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    text, value, weight = (np.repeat(x, ranges) for x in (text, value, weight))
    below = np.where(nth > 0, 1 << np.maximum(nth - 1, 0), 0)
    width = np.maximum(below, 1)
    seed = mixed(value + nth.astype(np.uint64) * MIX)
    time = np.zeros(len(text))
    latest = np.full(texts, np.inf)
    while len(text):
        seed = seed + MIX
        draw = mixed(seed)
        time = time - np.log(((draw >> np.uint64(32)).astype(float) + 0.5) / 2.0**32) / width
        register = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        level = below + 1 + (mixed(draw) % width.astype(np.uint64)).astype(np.int64)
        taken = (level <= weight) & (time < latest[text])
        np.minimum.at(registers.reshape(-1), text[taken] * size + register[taken], time[taken])
        latest = registers.max(axis=1)
        on = time < latest[text]
        text, weight, below, width, seed, time = (x[on] for x in (text, weight, below, width, seed, time))
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of registers; texts that agree in a band share its key."""
    bits = registers.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(registers), BANDS, ROWS)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(registers), 1))
    for row in range(ROWS):
        key = mixed(key + MIX) ^ bits[:, :, row]
    return mixed(key).view(np.int64)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a new table in the shared folder, so that later steps need not make them again."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sign_texts(docs: DataFrame) -> DataFrame:
    """For each text with words: doc_id, two sums that name its multiset, band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", 1 << 20):
            text, value, weight = shingles(split_words(batch.column("text")))
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            counted = mixed(value + weight.astype(np.uint64) * MIX)
            names = [sums_by_text(x, bounds).view(np.int64) for x in (counted, mixed(counted + MIX))]
            some = np.flatnonzero(np.diff(bounds))
            number = np.searchsorted(some, text)  # texts without words have no signature
            keys = band_keys(signatures(number, value, weight, len(some)))
            keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(some)), pa.array(names[0][some]), pa.array(names[1][some]), keys], names=["doc_id", "name_1", "name_2", "keys"])

    return docs.mapInArrow(sign, "doc_id long, name_1 long, name_2 long, keys array<long>")


def multisets(docs: DataFrame) -> DataFrame:
    """For each text: node (its doc_id), its distinct shingles in order, and their counts."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", 1 << 20):
            text, value, weight = shingles(split_words(batch.column("text")))
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            columns = [pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((bounds * x.itemsize).astype(np.int32)), pa.py_buffer(x)]) for x in (value, weight.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["node", "shingles", "counts"])

    return docs.mapInArrow(collect, "node long, shingles binary, counts binary")


def similarity(shingles_a: bytes, counts_a: bytes, shingles_b: bytes, counts_b: bytes) -> float:
    """Weighted Jaccard similarity of two multisets."""
    a, b = np.frombuffer(shingles_a, np.uint64), np.frombuffer(shingles_b, np.uint64)
    weight_a, weight_b = np.frombuffer(counts_a, np.int32), np.frombuffer(counts_b, np.int32)
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = b[at] == a
    shared = np.minimum(weight_a[both], weight_b[at[both]]).sum(dtype=np.int64)
    return float(shared / (weight_a.sum(dtype=np.int64) + weight_b.sum(dtype=np.int64) - shared))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (node, leader) whose multisets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(x).to_pylist() for x in ("shingles", "counts", "leader_shingles", "leader_counts")]
            near = [similarity(*x) >= SIMILARITY for x in zip(*columns, strict=True)]
            yield batch.select(["node", "leader"]).filter(pa.array(near, pa.bool_()))

    leaders = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("leader_shingles"), F.col("counts").alias("leader_counts"))
    # The comparisons with a busy leader are dealt over several tasks, each with its own copy of the leader.
    shares = pairs.groupBy("leader").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).alias("shares"))
    leaders = leaders.join(shares, "leader").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    pairs = pairs.join(shares, "leader").select("node", "leader", F.pmod(F.xxhash64("node"), "shares").alias("share"))
    return pairs.join(sets, "node").join(leaders, ["leader", "share"]).mapInArrow(verify, "node long, leader long")


def near_pairs(group: pa.Table) -> pa.Table:
    """Links between the texts of a group that ask and those that are asked, if their labels differ."""
    value, weight = (np.frombuffer(b"".join(group.column(x).to_pylist()), kind) for x, kind in (("shingles", np.uint64), ("counts", np.int32)))
    node, label, asks, asked = (group.column(x).to_numpy() for x in ("node", "label", "asks", "asked"))
    bounds = np.append(0, np.cumsum(pc.binary_length(group.column("shingles")).to_numpy() // value.itemsize))
    distinct, code = np.unique(value, return_inverse=True)
    total = np.add.reduceat(weight, bounds[:-1], dtype=np.int64)
    own, pairs = np.zeros(len(distinct), np.int32), [np.zeros((0, 2), np.int64)]
    for at in np.flatnonzero(asks):
        mine = slice(bounds[at], bounds[at + 1])
        own[code[mine]] = weight[mine]
        shared = np.add.reduceat(np.minimum(weight, own[code]), bounds[:-1], dtype=np.int64)
        own[code[mine]] = 0
        near = node[asked & (label != label[at]) & (shared / (total + total[at] - shared) >= SIMILARITY)]
        pairs.append(np.column_stack([near, np.full(len(near), node[at])]))
    a, b = np.concatenate(pairs).T
    return pa.table({"a": a, "b": b})


def remaining_links(waiting: DataFrame, led: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between texts that share a bucket (key, node, label) where neither has led (key, node).

    Every text outside its bucket's largest group is compared with all others there.
    The texts of a large bucket are dealt into parts, and each two parts meet on their own.
    """
    rows = waiting.select("key", "node", "label").join(led, ["key", "node"], "left_anti")
    groups = rows.groupBy("key", "label").agg(F.count("*").alias("texts")).groupBy("key")
    largest = groups.agg(F.max_by("label", F.struct("texts", "label")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    before = Window.partitionBy("key").orderBy("node")
    rows = rows.join(largest, "key").join(sets.select("node", F.length("shingles").alias("size")), "node")
    rows = rows.withColumn("part", F.floor((F.sum("size").over(before) - F.col("size")) / PART_BYTES))
    rows = rows.withColumn("parts", F.max("part").over(Window.partitionBy("key")))
    meetings = F.expr("""concat(
        transform(sequence(0, parts), x -> struct(part AS asked_part, x AS asking_part, true AS asked, x = part AND label <> largest AS asks)),
        transform(filter(sequence(0, parts), x -> x <> part AND label <> largest), x -> struct(x AS asked_part, part AS asking_part, false AS asked, true AS asks)))""")
    rows = rows.select("key", "node", "label", F.inline(meetings)).join(sets, "node")
    return rows.groupBy("key", "asked_part", "asking_part").applyInArrow(near_pairs, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): node, label (the smallest node of its component).

    Alternates the large-star and small-star steps, which end with every node
    linked to its component's smallest. Nodes without links have no row.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a <> b").distinct()
        edges = written(small, "component_links")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = state


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Group the documents (doc_id, text): doc_id, class_id (the smallest doc_id of its group)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = written(sign_texts(docs.where("doc_id IS NOT NULL")), "signatures")
    names = ["name_1", "name_2"]
    nodes = signed.groupBy(*names).agg(F.min("doc_id").alias("node"))
    keys = signed.join(nodes, names).where("doc_id = node").select("node", F.explode("keys").alias("key")).distinct()
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(keys.join(sizes, "key"), "buckets")
    centrality = shared.groupBy("node").agg(F.sum("size").alias("centrality"))
    # These ids grow with the documents, so they are never broadcast.
    compared = centrality.select(F.col("node").alias("doc_id")).hint("merge")
    # A document with several texts is compared by its longest here; its texts are linked below.
    longest = docs.join(compared, "doc_id", "left_semi").groupBy("doc_id").agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text"))
    sets = written(multisets(longest), "multisets")
    links = signed.join(nodes, names).select(F.col("doc_id").alias("a"), F.col("node").alias("b")).where("a <> b")
    own = links.join(signed.groupBy("doc_id").agg(F.count_distinct(*names).alias("texts")).where("texts > 1").select(F.col("doc_id").alias("a")), "a", "left_semi")
    links = written(own, "links")
    central = F.max_by("node", F.struct("centrality", -F.col("node"))).alias("leader")
    leaders = written(shared.join(centrality, "node").groupBy("key").agg(central), "leaders")
    pairs = shared.join(leaders, "key").where("node <> leader").select("node", "leader").distinct()
    links = links.union(written(linked(pairs, sets), "links"))
    waiting = shared.join(components(links), "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    remaining = remaining_links(written(waiting, "waiting"), leaders.withColumnRenamed("leader", "node"), sets)
    labels = components(links.union(written(remaining, "links")))
    classes = signed.join(nodes, names).join(labels, "node", "left").groupBy("doc_id").agg(F.min(F.coalesce("label", "node")).alias("class_id"))
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_classes(spark.read.parquet(table_path(data_dir, "documents")))
