"""A Merkle manifest of a dataset: one digest that stands for every row, and proofs of rows.

Rows are leaves of one tree for each part of the dataset (such as a language), and the
parts' roots are leaves of a last tree above them. A node is the SHA-256 of its up to
eight children's digests. One changed row changes the root, and a row's proof, the
siblings on its way up, shows that the row belongs to the root without other rows.

A manifest stores only every third level. To extract proofs, each stored node's aligned
subtree of up to 512 stored descendants is rebuilt in memory, the siblings of its
descendants are given out, and the rebuilt nodes are dropped. All work is on such
subtrees, so a part may hold most of the rows.

Files under the manifest's folder, all Parquet: ``parts/0`` has the leaves (tree, nodes,
position, digest, row), ``parts/3``, ``parts/6`` and so on the stored levels above, and
``top/0``, ``top/3`` and so on the last tree.

Rows with a null part form a part of their own, the first. Null keys come first in their
part, and rows with equal keys are in the order of their digests. An empty dataset has no
root and no proofs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.session import fresh_path
from huddle.sources import table_path

CHILDREN = 8
#: Levels from one stored level to the next, and the nodes of a subtree between them.
STORED_EVERY = 3
SUBTREE = CHILDREN**STORED_EVERY
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes, so that no two rows read the same."""
    entry = lambda x: F.coalesce(F.concat(F.octet_length(x.cast("string")), F.lit(":"), x.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(entry, values)), 256)


def digest_of(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def subtree_levels(digests: list[str], whole: bool) -> list[list[str]]:
    """The levels of an aligned subtree, from stored nodes up to the next stored level.

    whole: the subtree is all that its tree has, so it ends where one node is left.
    """
    levels = [digests]
    while len(levels) <= STORED_EVERY and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([digest_of(below[i : i + CHILDREN]) for i in range(0, len(below), CHILDREN)])
    return levels


def place_leaves(leaves: DataFrame, path: str) -> None:
    """Write the leaves (tree, key, digest, row) with their positions in their trees."""
    spark, sorted_path = leaves.sparkSession, fresh_path(leaves.sparkSession, "sorted_leaves")
    order = ["tree", "key", "digest"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("tree", "digest", "row", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")).write.parquet(sorted_path)
    rows = spark.read.parquet(sorted_path)
    runs = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))  # at most tasks + trees
    tree = Window.partitionBy("tree")
    shift = F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")
    runs = runs.select(F.col("tree").alias("of_tree"), F.col("task").alias("of_task"), shift.alias("shift"), F.sum("n").over(tree).alias("nodes"))
    placed = rows.join(runs, rows["tree"].eqNullSafe(runs["of_tree"]) & (rows["task"] == runs["of_task"]))
    placed.select("tree", "nodes", (F.col("at") + F.col("shift")).alias("position"), "digest", "row").write.parquet(path)


def subtrees(level: DataFrame, *columns: str) -> DataFrame:
    """One row for each aligned subtree: its nodes in order, and their common node above."""
    members = F.sort_array(F.collect_list(F.struct("position", *columns)))
    return level.groupBy("tree", "nodes", F.floor(F.col("position") / SUBTREE).alias("above")).agg(members.alias("members"))


def write_levels(spark: SparkSession, folder: str) -> None:
    """Write every third level above the leaves of a folder, up to the roots of all trees."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("nodes").to_pylist()
            tops = [subtree_levels(x, n <= SUBTREE)[-1][0] for x, n in zip(batch.column("digests").to_pylist(), nodes, strict=True)]
            columns = [pa.array([-(-n // SUBTREE) for n in nodes], pa.int64()), batch.column("above"), pa.array(tops, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), *columns], names=["tree", "nodes", "position", "digest"])

    level = 0
    while not level or not spark.read.parquet(f"{folder}/{level}").where("nodes > 1").isEmpty():
        runs = subtrees(spark.read.parquet(f"{folder}/{level}"), "digest").select("tree", "nodes", "above", F.col("members.digest").alias("digests"))
        level += STORED_EVERY
        runs.mapInArrow(climb, "tree string, nodes long, position long, digest string").write.parquet(f"{folder}/{level}")


def stored_levels(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The stored levels of a folder, from the leaves to the roots."""
    levels = [spark.read.parquet(f"{folder}/{level}") for level in (0, STORED_EVERY)]
    while not levels[-1].where("nodes > 1").isEmpty():
        levels.append(spark.read.parquet(f"{folder}/{STORED_EVERY * len(levels)}"))
    return levels


def write_manifest(rows: DataFrame, path: str) -> None:
    """Write the manifest of a dataset to a new folder.

    rows: tree (string, the part), key (the order in the part), digest, and row, a struct
    that is kept beside the leaf and comes back with its proof.
    """
    place_leaves(rows, f"{path}/parts/0")
    write_levels(rows.sparkSession, f"{path}/parts")
    roots = stored_levels(rows.sparkSession, f"{path}/parts")[-1]
    place_leaves(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row")), f"{path}/top/0")
    write_levels(rows.sparkSession, f"{path}/top")


STEPS = "array<struct<left: string, right: string>>"
#: What every node of a stored level hands down to its subtree.
HANDED = f"steps {STEPS}, subroot string, root string"


def give_siblings(level: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of a stored level's nodes (digest, perhaps row) from those of the next stored level's."""
    columns = [x for x in ("digest", "row") if x in level.columns]
    runs = subtrees(level, *columns)
    above = above.select(F.col("tree").alias("of_tree"), F.col("position").alias("of"), "steps", "subroot", "root")
    runs = runs.join(above, runs["tree"].eqNullSafe(above["of_tree"]) & (runs["above"] == above["of"])).select("tree", "nodes", "members", "steps", "subroot", "root")

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            members = batch.column("members").flatten()
            levels = subtree_levels(members.field("digest").to_pylist(), batch.column("nodes")[0].as_py() <= SUBTREE)
            steps, upper = [], batch.column("steps")[0].as_py()
            for at in range(len(members)):
                own = []
                for nodes in levels[:-1]:
                    run = at - at % CHILDREN
                    own.append({"left": "".join(nodes[run:at]), "right": "".join(nodes[at + 1 : run + CHILDREN])})
                    at //= CHILDREN
                steps.append(own + upper)
            repeated = batch.take(pa.array([0] * len(members))).select(["tree", "subroot", "root"]).columns
            yield pa.RecordBatch.from_arrays([repeated[0], members, pa.array(steps, batch.schema.field("steps").type), *repeated[1:]], names=["tree", "node", "steps", "subroot", "root"])

    node = runs.schema["members"].dataType.elementType.simpleString()
    return runs.mapInArrow(give, f"tree string, node {node}, {HANDED}").select("tree", "node.*", "steps", "subroot", "root")


def leaf_proofs(spark: SparkSession, folder: str, roots: DataFrame) -> DataFrame:
    """Proofs of all leaves of a folder from those of its trees' roots (tree, steps, subroot, root)."""
    proofs = roots.withColumn("position", F.lit(0).cast("long"))
    for level in reversed(stored_levels(spark, folder)[:-1]):
        proofs = give_siblings(level, proofs)
    return proofs


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """The proof of every row of a manifest.

    Returns row, digest, subroot (the root of its part), root, and steps: the digests to
    the left and right of the row's node in its run, level by level from the leaf up.
    """
    root = stored_levels(spark, f"{path}/top")[-1]
    top = root.select("tree", F.array().cast(STEPS).alias("steps"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    parts = leaf_proofs(spark, f"{path}/top", top).select("row.tree", "steps", F.col("digest").alias("subroot"), "root")
    return leaf_proofs(spark, f"{path}/parts", parts).select("row", "digest", "subroot", "root", "steps")


def folded(digest: Column, steps: Column) -> Column:
    """The root that a row's digest and its proof lead to; it belongs to the dataset if that is the root."""
    return F.aggregate(steps, digest, lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]), 256))


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of all documents by language, and check every document against it.

    A third of the documents, chosen by id, are checked with a text in lower case, to show
    that a proof fails once a text has changed (and holds where it had no capitals).
    """
    docs, path = spark.read.parquet(table_path(data_dir, "documents")), fresh_path(spark, "manifest")
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", ASCII_UPPER, ASCII_LOWER)
    rows = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), digest(F.col("text")).alias("digest"), F.when(changed, digest(lower)).alias("changed"))
    kept = fresh_path(spark, "leaves")
    rows.write.parquet(kept)
    rows = spark.read.parquet(kept)
    write_manifest(rows.select("tree", "key", "digest", F.struct(F.col("key").alias("doc_id"), F.coalesce("changed", "digest").alias("found")).alias("row")), path)
    siblings = F.array_join(F.transform("steps", lambda x: F.concat(x["left"], x["right"])), "")
    return read_proofs(spark, path).select(
        "row.doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("row.found"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
