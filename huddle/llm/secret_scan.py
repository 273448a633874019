"""Secret scans with a linear-chain conditional random field.

Tokens are tagged as the begin of a secret, inside one, or outside, by their shape,
the words beside them and features of the whole text. Viterbi decoding runs over
all texts of a batch at once: the token sequence is cut into chains of equal length,
each is solved for every state it can be entered in, and the best way through the
chains is then picked, which gives the same tags as decoding token by token.

Patterns of well-known secrets are the base. They are found exactly and label the
training texts, and the field adds secrets with the same look in other company.

Null and empty texts have no spans. Rows that repeat are scanned alike, and columns
other than id and text are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.words import DIGITS, LETTERS, Words, byte_table, chunks, split_words, sums_by_text
from huddle.sources import table_path

#: Texts from which training windows are taken, chosen by a hash of the id.
TRAINING_ROWS = 4_000
#: Text bytes scanned at once.
SCANNED_BYTES = 1 << 19
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "model")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_WORDS = ("passw", "secret", "token", "api")
#: A run of at least so many characters equals a longer run that is then measured.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKENS = byte_table(LETTERS + DIGITS + "+/_.=-", lower=False)
WINDOW, STEPS, RATE, SHRINKING = 16, 120, 2.0, 1e-3
CHAIN = 512

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
NAMING_WORDS = ("password", "passwd", "pass", "secret", "token", "api", "key", "apikey", "api_key", "credential", "auth", "bearer", "private", "access", "pwd")
#: Own shapes, then a naming word before or after, then features of the text.
SHAPES, TEXT_FEATURES = 11, 2


class Offsets:
    """Translates between byte and character offsets of one text."""

    def __init__(self, text: str):
        data = np.frombuffer(b"" if text.isascii() else text.encode(), np.uint8)
        #: Bytes that continue a character, and for each the character that it belongs to.
        self.further = np.flatnonzero((data & 0xC0) == 0x80)
        self.owner = self.further - np.arange(len(self.further)) - 1

    def character(self, byte: int) -> int:
        return byte - int(np.searchsorted(self.further, byte))

    def byte(self, character: int) -> int:
        return character + int(np.searchsorted(self.owner, character))


def apart(found: list[tuple[int, int]], known: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The found spans that overlap none of the known ones, which are in order."""
    starts = [x[0] for x in known]
    reach = np.maximum.accumulate([0, *(x[1] for x in known)])  # furthest end of the first spans
    return [(a, b) for a, b in found if reach[bisect_left(starts, b)] <= a]


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Secrets that match a known pattern: start, end, kind, in order."""
    found = []
    lower = text.lower()
    if any(x in lower for x in ASSIGNED_WORDS) or not text.isascii():
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def token_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Shape features of each distinct token, and in the last column whether it names a secret."""
    offsets = np.frombuffer(vocabulary.buffers()[1], np.int64)[vocabulary.offset : vocabulary.offset + len(vocabulary) + 1]
    data = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    length = np.diff(offsets)
    share = lambda mask: sums_by_text(mask.astype(np.int64), offsets) / np.maximum(length, 1)
    digit, upper, lower = (data >= 48) & (data <= 57), (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digits, uppers, lowers = share(digit), share(upper), share(lower)
    turns = share(np.append(False, digit[1:] != digit[:-1])) if len(data) else digits
    long, mixture = length >= 16, (digits > 0) & (uppers + lowers > 0)
    named = np.fromiter((x.lower().strip(b".=-_/+") in NAMES for x in vocabulary.to_pylist()), bool, len(vocabulary))
    columns = [np.ones(len(length)), length >= 6, length >= 12, long, length >= 24, mixture, mixture & long, (uppers > 0) & (lowers > 0) & (digits > 0) & long, (uppers + digits == 1) & mixture & long, turns > 0.2, share(data >= 128) > 0, named]
    return np.column_stack(columns).astype(float)


NAMES = {x.encode() for x in NAMING_WORDS}


def token_features(words: Words) -> np.ndarray:
    """Features of every token: its shape, whether its neighbours name a secret, and its text's."""
    shapes = token_shapes(words.vocabulary)[words.codes]
    named = np.concatenate([[0, 0], shapes[:, -1], [0]])
    first, second, after = named[1:-2].copy(), named[:-3].copy(), named[3:].copy()
    full = np.flatnonzero(np.diff(words.bounds))  # a text's first and last tokens have no neighbour there
    begin, end = words.bounds[:-1][full], words.bounds[1:][full] - 1
    first[begin], after[end] = 0, 0
    second[begin], second[np.minimum(begin + 1, end)] = 0, 0
    text = np.column_stack([sums_by_text(shapes[:, 6], words.bounds) > 0, sums_by_text(shapes[:, -1], words.bounds) > 0]).astype(float)
    return np.column_stack([shapes[:, :SHAPES], first, second, after, first * shapes[:, 5], text[words.text_of_word()]])


FEATURES = SHAPES + 4 + TEXT_FEATURES


@dataclass
class Field:
    """Weights of features by tag, of tag pairs, and of a text's first tag."""

    emission: np.ndarray
    transition: np.ndarray
    first: np.ndarray

    def decode(self, words: Words) -> np.ndarray:
        """The best tag of every token, by Viterbi over all texts."""
        count = len(words.codes)
        if not count:
            return np.zeros(0, np.int64)
        chains = -(-count // CHAIN)
        emission = np.zeros((chains * CHAIN, 3))
        emission[:count] = token_features(words) @ self.emission
        starts = np.zeros(chains * CHAIN, bool)
        starts[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        starts[count:] = True
        emission = emission.reshape(chains, CHAIN, 3).transpose(1, 0, 2)
        starts = starts.reshape(chains, CHAIN).T
        # best[c, e, b]: the best score of chain c so far, entered after tag e and now at tag b.
        best = np.tile(np.where(np.eye(3, dtype=bool), 0.0, -np.inf), (chains, 1, 1))
        came = np.zeros((CHAIN, chains, 3, 3), np.int8)
        moves = np.stack([self.transition, np.tile(self.first, (3, 1))])
        for step in range(CHAIN):
            ways = best[:, :, :, None] + moves[starts[step].astype(np.int64)][:, None]
            came[step] = ways.argmax(axis=2)
            best = ways.max(axis=2) + emission[step][:, None]
        entered, score = np.zeros((chains, 3), np.int64), np.zeros(3)
        for chain in range(chains):
            ways = score[:, None] + best[chain]
            entered[chain] = ways.argmax(axis=0)
            score = ways.max(axis=0)
            score -= score.max()
        last, entry, tag = np.zeros(chains, np.int64), np.zeros(chains, np.int64), int(score.argmax())
        for chain in range(chains - 1, -1, -1):
            last[chain], entry[chain] = tag, entered[chain, tag]
            tag = entry[chain]
        tags, chain = np.zeros((CHAIN, chains), np.int64), np.arange(chains)
        for step in range(CHAIN - 1, -1, -1):
            tags[step] = last
            last = came[step, chain, entry, last]
        return tags.T.reshape(-1)[:count]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def fit(features: np.ndarray, tags: np.ndarray) -> Field:
    """Maximise the likelihood of tagged windows of equal length by gradient steps.

    features: window, token, feature; tags: window, token. Begin can't be skipped:
    a tag inside a secret never follows one outside.
    """
    field = Field(np.zeros((FEATURES, 3)), np.zeros((3, 3)), np.zeros(3))
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -20.0
    if not len(tags):
        field.emission[0, OUTSIDE] = 1.0
    windows, length = tags.shape
    one = np.eye(3)[tags]
    steps = np.einsum("wti,wtj->ij", one[:, :-1], one[:, 1:])
    pace = [np.zeros_like(x) for x in (field.emission, field.transition, field.first)]
    for _ in range(STEPS if len(tags) else 0):
        emission, transition = features @ field.emission, field.transition + barred
        ahead, back = np.zeros((length, windows, 3)), np.zeros((length, windows, 3))
        ahead[0] = field.first + np.array([0, 0, -20.0]) + emission[:, 0]
        for t in range(1, length):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + transition, 1) + emission[:, t]
        for t in range(length - 2, -1, -1):
            back[t] = log_sum(transition + (emission[:, t + 1] + back[t + 1])[:, None], 2)
        total = log_sum(ahead[-1], 1)
        chance = np.exp(ahead + back - total[:, None]).transpose(1, 0, 2)
        pair = ahead[:-1, :, :, None] + transition + (emission.transpose(1, 0, 2)[1:] + back[1:])[:, :, None] - total[:, None, None]
        slopes = np.einsum("wtf,wtk->fk", features, one - chance), steps - np.exp(pair).sum(axis=(0, 1)), (one - chance)[:, 0].sum(axis=0)
        for i, (weights, slope) in enumerate(zip((field.emission, field.transition, field.first), slopes, strict=True)):
            pace[i] = 0.8 * pace[i] + RATE * (slope / windows / 4 - SHRINKING * weights)
            weights += pace[i]
    field.transition += barred
    field.first[INSIDE] -= 20.0
    return field


def tag_texts(texts: pa.Array, words: Words) -> np.ndarray:
    """Tags of all tokens by the known patterns: the value of an assignment, or the whole match."""
    tags = np.zeros(len(words.codes), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        spans = base_spans(text or "")
        offsets = Offsets(text) if spans else None
        for start, end, kind in spans:
            if kind == "assign":
                start = end - len(ASSIGNED.match(text, start)[2])
            first, last = (words.text_starts[i] + offsets.byte(x) for x in (start, end))
            a, b = np.searchsorted(words.ends, first, "right"), np.searchsorted(words.starts, last)
            tags[a:b] = INSIDE
            tags[a] = BEGIN
    return tags


def fit_secrets(docs: DataFrame) -> Field:
    """Fit the field on windows of a bounded sample of texts (doc_id, text)."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", SCANNED_BYTES):
            words = split_words(batch.column("text"), TOKENS)
            if not len(words.codes):
                continue
            tags, features = tag_texts(batch.column("text"), words), token_features(words)
            # Of each text that fills a window, the windows with a secret and the first one; the last ends with the text.
            size = np.diff(words.bounds)
            count = np.where(size >= WINDOW, -(-size // WINDOW), 0)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            starts = np.minimum(np.repeat(words.bounds[:-1], count) + WINDOW * nth, np.repeat(words.bounds[1:], count) - WINDOW)
            at = starts[:, None] + np.arange(WINDOW)
            at = at[tags[at].any(axis=1) | np.isin(starts, words.bounds[:-1])]
            rows = [pa.array([x.astype("<f4").tobytes() for x in features[at]], pa.binary()), pa.array([x.astype("i1").tobytes() for x in tags[at]], pa.binary())]
            yield pa.RecordBatch.from_arrays(rows, names=["features", "tags"])

    chosen = docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = docs.join(F.broadcast(chosen.distinct()), "doc_id").select(F.col("text").cast("string").alias("text"))
    # Windows with secrets first, so that they are not lost to the bound on rows.
    rows = sample.mapInArrow(windows, "features binary, tags binary").orderBy(F.col("tags") == F.lit(bytes(WINDOW)), F.xxhash64("features")).limit(2 * TRAINING_ROWS).toPandas()
    features = np.frombuffer(b"".join(rows["features"]), "<f4").reshape(-1, WINDOW, FEATURES).astype(float)
    return fit(features, np.frombuffer(b"".join(rows["tags"]), "i1").reshape(-1, WINDOW).astype(np.int64))


def model_spans(words: Words, tags: np.ndarray, texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
    """Spans of tagged secrets by text, in characters."""
    begins = np.flatnonzero(tags == BEGIN)
    inside = np.append(tags == INSIDE, False)
    text = np.searchsorted(words.bounds, begins, "right") - 1
    out: dict[int, list[tuple[int, int]]] = {}
    offsets: dict[int, Offsets] = {}
    for i, begin in zip(text.tolist(), begins.tolist(), strict=True):
        last = begin
        while inside[last + 1] and last + 1 < words.bounds[i + 1]:
            last += 1
        if i not in offsets:
            offsets = {i: Offsets(texts[i].as_py())}  # begins are in order of texts
        start, end = (int(x - words.text_starts[i]) for x in (words.starts[begin], words.ends[last]))
        out.setdefault(i, []).append((offsets[i].character(start), offsets[i].character(end)))
    return out


SPANS = "array<struct<start: long, end: long, kind: string>>"
SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def find_secrets(docs: DataFrame, field: Field, keep: list[str]) -> DataFrame:
    """Secrets of every text: row (struct of the kept columns), text, spans.

    spans are those of the known patterns and, as kind model, those that only the
    field finds. Offsets count characters, and end is exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", SCANNED_BYTES):
            texts = batch.column("text")
            words = split_words(texts, TOKENS)
            added, rows = model_spans(words, shared.value.decode(words), texts), []
            for i, text in enumerate(texts.to_pylist()):
                spans = base_spans(text or "")
                new = [(a, b, "model") for a, b in apart(added.get(i, []), spans)]
                rows.append([{"start": a, "end": b, "kind": k} for a, b, k in sorted(spans + new, key=lambda x: (x[0], KINDS.index(x[2])))])
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts, pa.array(rows, SPANS_ARROW)], names=["row", "text", "spans"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, f"row {rows.schema['row'].dataType.simpleString()}, text string, spans {SPANS}")


def masked(text: str = "text", spans: str = "spans", mask: str = "[secret]"):
    """Column of the text with every secret replaced by a mask; overlapping ones by one mask."""
    first = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    text = F.col(text)

    def step(state, span):
        new = span["start"] >= state["at"]
        kept = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.when(new, F.concat(state["done"], kept, F.lit(mask))).otherwise(state["done"]).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    whole = F.aggregate(spans, first, step, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known kind, a digest of those spans, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_secrets(docs, fit_secrets(docs), ["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda x: x["kind"] == kind)
    counts = [F.size(of_kind(x)).cast("long").alias(f"n_{x}") for x in KINDS[:3]]
    base = F.filter("spans", lambda x: x["kind"] != KINDS[3])
    return found.select("row.doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
