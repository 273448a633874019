"""Token ids of whole texts with a tokenizer file of the tokenizers library.

A byte-level tokenizer first splits a text into letters, digits, punctuation and
white space, and never joins a token across such a split. So a text can be cut
at places that are surely splits, and its ids are those of the parts, one after
another. A worker encodes each distinct part once and remembers its ids. Added
tokens, such as <|endoftext|>, are split off before all else, so each is a part.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from huddle.llm.words import LETTERS, text_buffer

#: Distinct parts that a Python worker remembers before it starts anew.
REMEMBERED = 400_000
#: New parts whose ids are Python lists at the same time, which take far more memory than arrays.
ENCODED_AT_ONCE = 10_000
VOCABULARY_FILE = "byte_bpe_50k.json"

LETTER, SPACE, OTHER, BEYOND_ASCII = 1, 2, 3, 4
KIND = np.full(256, OTHER, np.uint8)
KIND[[ord(x) for x in LETTERS]] = LETTER
KIND[[ord(x) for x in "\t\n\v\f\r "]] = SPACE
KIND[128:] = BEYOND_ASCII
#: First byte of the accented Latin letters (U+00C0 to U+00FF), none of which is white space.
ACCENTED = 0xC3


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def cut_parts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Offsets where a part begins: after a letter's end, before white space, and at each text."""
    kind = KIND[data]
    cut = np.zeros(len(data) + 1, bool)
    before, here = kind[:-1], kind[1:]
    cut[1:-1] = (before == LETTER) & ((here == OTHER) | (here == SPACE)) | (before == OTHER) & (here == SPACE)
    cut[2:-1] |= (data[:-2] == ACCENTED) & (here[1:] == SPACE)
    cut[text_starts] = True
    cut[-1] = True
    return np.flatnonzero(cut)


def literals(pattern: re.Pattern[bytes], data: np.ndarray, text_starts: np.ndarray) -> list[tuple[int, int]]:
    """Where the pattern matches within one text: first byte and the byte after."""
    found, at = [], 0
    while match := pattern.search(data, at):
        first = match.start()
        match = pattern.match(data, first, int(text_starts[np.searchsorted(text_starts, first, "right")]))
        at = match.end() if match else first + 1
        if match:
            found.append(match.span())
    return found


def byte_names() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Bytes that print in Latin-1 stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    return {b: chr(b) for b in printing} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class PartEncoder:
    """Encodes batches of texts, remembering the ids of parts seen before."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: number for number, token in added.items()}
        longest_first = sorted((re.escape(x.encode()) for x in self.added), key=len, reverse=True)
        self.literal = re.compile(b"|".join(longest_first)) if added else None
        #: Tokens that depend on the text around them can only be found in whole texts.
        self.whole_texts = any(x.lstrip or x.rstrip or x.single_word for x in added.values())
        self.model = self.tokenizer.model
        whole_words = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None
        #: None if even single words need the whole tokenizer.
        self.byte_names = byte_names() if whole_words else None
        self.forget()

    def forget(self) -> None:
        self.parts = pa.array([], pa.large_string())
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def cut(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Offsets where a part begins; an added token is a part of its own."""
        cuts = cut_parts(data, text_starts)
        spans = literals(self.literal, data, text_starts) if self.literal else []
        if not spans:
            return cuts
        first, after = np.array(spans).T
        inside = np.searchsorted(first, cuts, "right") > np.searchsorted(after, cuts, "right")
        return np.unique(np.concatenate([cuts[~inside], first, after]))

    def encode_part(self, part: str) -> list[int]:
        """Ids of a part; one plain word goes straight to the vocabulary's merges."""
        if part in self.added and not self.whole_texts:
            return [self.added[part]]
        if self.byte_names and not self.whole_texts and (part.isalpha() or part[0] == " " and part[1:].isalpha()):
            if part.isascii():
                word = part if part[0] != " " else self.byte_names[ord(" ")] + part[1:]
            else:
                word = part.encode().decode("latin-1").translate(self.byte_names)
            return [x.id for x in self.model.tokenize(word)]
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def look_up(self, parts: pa.Array) -> np.ndarray:
        """Places of distinct parts among those remembered, after encoding new ones."""
        # Only the given parts are hashed: a table of all that are remembered would be far larger.
        found = pc.index_in(self.parts, value_set=parts)
        places = np.full(len(parts), -1, np.int64)
        places[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid())
        new = parts.filter(pa.array(places < 0))
        if len(new):
            ids, lengths = [self.ids], []
            for at in range(0, len(new), ENCODED_AT_ONCE):
                some = [self.encode_part(x) for x in new.slice(at, ENCODED_AT_ONCE).to_pylist()]
                lengths.append(np.fromiter(map(len, some), np.int64, len(some)))
                ids.append(np.fromiter(chain.from_iterable(some), np.uint32, lengths[-1].sum()))
            self.ids = np.concatenate(ids)
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(lengths))])
            places[places < 0] = np.arange(len(self.parts), len(self.parts) + len(new))
            self.parts = pa.concat_arrays([self.parts, new])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the bounds of each text's ids; null counts as empty."""
        if len(self.parts) > REMEMBERED:
            self.forget()
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cuts = np.unique(offsets) if self.whole_texts else self.cut(data, offsets)
        parts = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        at = self.look_up(parts.dictionary)[parts.indices.to_numpy()]
        lengths = np.diff(self.bounds)[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.bounds[at] - ends + lengths, lengths) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=1)
def encoder(path: str) -> PartEncoder:
    """This process's encoder for a tokenizer file; Spark reuses its Python workers."""
    return PartEncoder(path)
