"""Manifests and proofs against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from huddle.llm import merkle
from huddle.session import fresh_path


def plain_levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha256("".join(levels[-1][i : i + 8]).encode()).hexdigest() for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_proof(levels, at):
    steps = []
    for nodes in levels[:-1]:
        run = at - at % 8
        steps.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 8])))
        at //= 8
    return steps


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {None: 3, "a": 9, "é": 1, "b": 513, "c": 4700}, {f"p{i:02}": 1 + i % 3 for i in range(20)}])
def test_proofs_against_plain_trees(spark, sizes):
    rows = [(part, key, sha256(f"{part}{key}".encode()).hexdigest()) for part, n in sizes.items() for key in [None, *range(1, n)]]
    path = fresh_path(spark, "manifest_test")
    leaves = spark.createDataFrame(rows, "tree string, key long, digest string").repartition(5)
    merkle.write_manifest(leaves.withColumn("row", F.struct("tree", "key", F.lit(7).alias("digest"))), path)
    proofs = merkle.read_proofs(spark, path).withColumn("folded", merkle.folded(F.col("digest"), F.col("steps")))
    got = {(r["row"]["tree"], r["row"]["key"]): r for r in proofs.collect()}
    assert len(got) == len(rows)
    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = [plain_levels([d for part, _, d in rows if part == own]) for own in order]
    top = plain_levels([x[-1][0] for x in trees])
    for number, (part, levels) in enumerate(zip(order, trees, strict=True)):
        for at in range(len(levels[0])):
            found = got[part, at or None]
            assert (found["digest"], found["subroot"], found["root"]) == (levels[0][at], levels[-1][0], top[-1][0])
            assert [tuple(x) for x in found["steps"]] == plain_proof(levels, at) + plain_proof(top, number)
            assert found["folded"] == found["root"]


def test_equal_keys_are_in_order_of_their_digests(spark):
    path = fresh_path(spark, "manifest_test")
    leaves = spark.createDataFrame([("a", 5, x * 64) for x in "cab"], "tree string, key long, digest string")
    merkle.write_manifest(leaves.withColumn("row", F.struct("key")), path)
    assert {r["root"] for r in merkle.read_proofs(spark, path).collect()} == {plain_levels(["a" * 64, "b" * 64, "c" * 64])[-1][0]}


def test_empty_manifest(spark):
    path = fresh_path(spark, "manifest_test")
    merkle.write_manifest(spark.createDataFrame([], "tree string, key long, digest string, row struct<key: long>"), path)
    assert merkle.read_proofs(spark, path).count() == 0


def test_rows_that_read_alike_have_different_digests(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("-", "abc"), ("é", None), ("é", "")]
    digests = spark.createDataFrame(rows, "x string, y string").select(merkle.row_digest(F.col("x"), F.col("y")).alias("d")).collect()
    assert [r["d"] for r in digests][:1] == [sha256(b"1:a2:bc").hexdigest()]
    assert digests[5]["d"] == sha256("2:é-".encode()).hexdigest() and len({r["d"] for r in digests}) == len(rows)
