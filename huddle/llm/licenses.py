"""Licence scans by canonical digest, in DataFrame functions only.

Two copies of a licence differ in case, punctuation, line breaks, the copyright
line, list markers, the holder's name in the terms and the spelling of some words. The canonical form removes these, so that a
SHA-256 digest of it finds a licence by one hash join. Whole texts are looked up,
and each of their lines too, as a notice in a longer document is a line of its own.

Null texts have a null digest and no licence; an empty canonical form matches
nothing. Repeated rows are scanned alike; every row gives one result. Columns other
than id and text are ignored.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.sources import table_path

#: Spellings that licence matching treats as equal; the first is replaced by the second.
EQUAL_SPELLINGS = (
    ("acknowledgement", "acknowledgment"),
    ("authorisation", "authorization"),
    ("authorised", "authorized"),
    ("copyright holder", "copyright owner"),
    ("favour", "favor"),
    ("licence", "license"),
    ("merchantability", "merchantibility"),
    ("noninfringement", "non infringement"),
    ("organisation", "organization"),
    ("sub license", "sublicense"),
    ("whilst", "while"),
    ("http ", "https "),
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Whole texts of further licences; each file is named after its licence.
TEXTS = Path(__file__).with_name("license_texts")
#: Usual headings of licences whose text has none of its own.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "BSD License", 'BSD 3-Clause "New" or "Revised" License'),
    "Unlicense": ("The Unlicense", "Unlicense"),
}
#: Many copies of a licence leave out what follows this line, which tells how to apply it.
LAST_TERMS = "END OF TERMS AND CONDITIONS"

#: A line that names who holds the copyright: with a sign, a year or a place for one, or alone in its paragraph.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(?:copyright[ \t:,]*(?:\(c\)|©|[\[<{]|\d{4})|©|\(c\)[^\n]*\b(?:19|20)\d\d\b)[^\n]*$"
    r"|(?<![^\n]\n)^[^\p{L}\n]*copyright[^\n]*$(?!\n[^\n])"
    r"|^[^\p{L}\n]*all rights reserved\W*?$"
)

#: Parts of canonical texts that differ between copies, with what stands for them: list
#: markers before the conditions, and the names of those who hold the copyright.
COPY_DETAILS = (
    (r"\b(?:\d|[a-d]|o) (?=redistributions |neither the |the names? of |all advertising )", ""),
    (r"\bneither the names? (?:\S+ ){1,30}?nor the names? of (?:\S+ ){0,12}?contributors may\b", "neither holder nor contributors may"),
    (r"\bsoftware is provided by (?:\S+ ){1,20}?as is\b", "software is provided by holder as is"),
    (r"\bin no event shall (?:\S+ ){1,30}?be liable\b", "in no event shall holder be liable"),
)

#: Licence texts without title and copyright line, and the notices that documents carry.
KNOWN_LICENSES = (
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def known_licenses() -> list[tuple[str, str]]:
    """All known licences (license, text), with each usual heading and with and without the part on how to apply them."""
    whole = [("MIT", MIT), ("ISC", ISC), *((x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in sorted(TEXTS.glob("*.txt")))]
    headed = [(name, f"{heading}\n\n{text}") for name, text in whole for heading in HEADINGS.get(name, ())]
    terms = [(name, text[: text.index(LAST_TERMS)] + end) for name, text in whole if LAST_TERMS in text for end in ("", LAST_TERMS)]
    return [*KNOWN_LICENSES, *whole, *headed, *terms]


def usual_spelling(text: Column) -> Column:
    """The text with one spelling for each of those that count as equal."""
    for other, usual in EQUAL_SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    return text


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form: words with single spaces, without copyright lines."""
    text = F.regexp_replace(F.lower(text), r"[ \t\r]+(?=\n|$)", "")
    text = F.regexp_replace(text, COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.transform(F.split(usual_spelling(text), "\n"), lambda line: F.trim(line))


def digest(lines: Column) -> Column:
    """Digest of a text given as canonical lines; null if they hold no word."""
    # Some spellings are of two words, which a line break may have kept apart.
    text = usual_spelling(F.array_join(F.filter(lines, lambda x: x != ""), " "))
    same = text
    for part, usual in COPY_DETAILS:
        same = F.regexp_replace(same, part, usual)
    text = F.when(F.contains(text, F.lit("be liable")), same).otherwise(text)
    return F.when(text != "", F.sha2(text, 256))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Find known licences (license, text; a fixed list) in documents (doc_id, text).

    Returns a row for each document: doc_id, digest of the whole text, license (that
    of the whole text, or null) and notices (sorted licences of single lines).
    """
    known = known.select("license", digest(canonical_lines(F.col("text"))).alias("known")).where("known IS NOT NULL")
    # One row, whose size is that of the list of licences.
    known = known.groupBy("known").agg(F.min("license").alias("license"))
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines")).select("doc_id", digest(F.col("lines")).alias("digest"), "lines")
    whole = lines.join(F.broadcast(known), F.col("digest") == F.col("known"), "left").drop("known")
    table = known.agg(F.map_from_entries(F.collect_list(F.struct("known", "license"))).alias("by_digest"))
    line_licenses = F.transform("lines", lambda x: F.try_element_at("by_digest", F.sha2(x, 256)))
    return whole.join(F.broadcast(table)).select("doc_id", "digest", "license", F.array_sort(F.array_distinct(F.array_compact(line_licenses))).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences of every document."""
    known = spark.createDataFrame(known_licenses(), "license string, text string")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return scan_licenses(docs, known)
