"""Streaming ingest of the tracking feed, per-minute frame counts, and a
per-player outcome table kept current by merging new tackle outcomes.

All three read files from a landing folder with a declared schema.  Runs use
the available-now trigger: each run processes what has landed and stops, and
the next run resumes from the checkpoint.  The per-minute counts keep event-time
state for ``LATENESS``, as rows may arrive in the next week's file (eight days
plus margin); the ingest keeps none and takes rows of any age.  Larger state is best served by the RocksDB state store,
which a cluster enables with ``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from huddle.functions import derive_class, parse_number, week_from_file
from huddle.sources.schemas import TACKLES, TRACKING
from huddle.sources.writers import unsorted_partitions

FRAME_KEYS = ["gameId", "playId", "nflId", "frameId"]
#: Rows of a batch that one task of the ingest compares and writes.
TASK_ROWS = 1_000_000
OUTCOME_KEYS = ["gameId", "playId", "nflId", "Class"]

# How late a row may arrive, in event time: a week's file can hold the last
# frames of the previous week's games.
LATENESS = "9 days"

INGEST_COLUMNS = [
    "gameId", "playId", "nflId", "frameId", "displayName", "time", "jerseyNumber", "club",
    "playDirection", "x", "y", "s", "a", "dis", "o", "dir", "event", "week",
]


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz_to_instant(col: str) -> F.Column:
    """A zone-less timestamp read as UTC, as an instant (for watermarks)."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, `{col}`)"))


def instant_to_ntz(col: str) -> F.Column:
    """The inverse of :func:`ntz_to_instant`."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{col}`), {_EPOCH_NTZ})")


def _tracking_stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(TRACKING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).withColumn("_event_time", ntz_to_instant("time"))


def tracking_ingest_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Add newly landed tracking files to a Parquet table partitioned by week.

    Every distinct frame is stored once, in whatever order files arrive and
    however old they are: a batch leaves out the keys that the table already
    holds from other batches.  Rows are written under the batch's id and replace
    those of an earlier attempt at it, so a restart neither loses nor repeats any.
    Files hold ranges of games, so that a batch skips the stored rows of all games
    before its first and after its last one.  A batch's rows are shuffled once, together
    with the stored keys.
    """
    keys = FRAME_KEYS
    schema = StructType([TRACKING[c] for c in keys])
    # An empty write makes the folder, so that the first batch can read it.
    spark.createDataFrame([], schema).write.mode("append").parquet(table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = batch.withColumns(
            {
                "o": parse_number("o", "double"),
                "dir": parse_number("dir", "double"),
                "week": week_from_file("source_file"),
            }
        ).select(*INGEST_COLUMNS)
        stored = batch.sparkSession.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(table)
        first, last, rows = batch.agg(F.min("gameId"), F.max("gameId"), F.count(F.lit(1))).first()
        near = F.col("gameId").between(first, last) | F.col("gameId").isNull()
        stored = stored.where((F.col("batch") != batch_id) & near).select(*keys, F.lit(True).alias("stored"))
        frames = (
            typed.unionByName(stored, allowMissingColumns=True)
            .repartitionByRange(rows // TASK_ROWS + 1, "gameId", "playId")
            .groupBy(*keys)
            .agg(F.first(F.struct(*[c for c in INGEST_COLUMNS if c not in keys])).alias("row"), F.max("stored").alias("stored"))
        )
        new = frames.where(F.col("stored").isNull()).select(*keys, "row.*", F.lit(batch_id).cast("bigint").alias("batch"))
        with unsorted_partitions(batch.sparkSession):
            (
                new.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("week", "batch")
                .parquet(table)
            )

    reader = spark.readStream.schema(TRACKING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_ingested_tracking(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table as committed by the stream."""
    types = {f.name: f for f in TRACKING.fields} | {c: StructField(c, DoubleType()) for c in ("o", "dir")} | {"week": StructField("week", LongType())}
    return spark.read.schema(StructType([types[c] for c in INGEST_COLUMNS])).parquet(table).select(*INGEST_COLUMNS)


def frames_per_minute_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Count tracking rows per game in tumbling one-minute event-time windows.

    Runs in update mode: each micro-batch writes the new totals of the
    windows it changed under its own batch id, replacing any earlier attempt
    of the same batch, so replays are idempotent.  The current count of a
    window is the one from its latest batch (see :func:`read_frames_per_minute`).
    """
    stream = _tracking_stream(spark, landing, files_per_batch)
    counts = (
        stream.withWatermark("_event_time", lateness)
        .groupBy("gameId", F.window("_event_time", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("gameId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(table)
        )

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def read_frames_per_minute(spark: SparkSession, table: str) -> DataFrame:
    """Latest count per (gameId, window) from the per-batch updates."""
    updates = spark.read.parquet(table)
    latest = updates.groupBy("gameId", "window_start", "window_end").agg(
        F.max_by("rows", "batch").alias("rows")
    )
    return latest.select(
        "gameId",
        instant_to_ntz("window_start").alias("window_start"),
        instant_to_ntz("window_end").alias("window_end"),
        F.col("rows").cast("bigint"),
    )


def outcome_upsert_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Merge newly landed tackle outcomes into a per-player table.

    Outcomes are distinct (gameId, playId, nflId, Class); the stream remembers
    every outcome it has counted, so a re-sent outcome never counts twice.
    Each micro-batch merges its new outcomes into the latest version of the
    table (update existing players, insert new ones) and writes the result as
    a new version named by the batch id; a replayed batch rewrites the same
    version, so the merge is idempotent.  The table is small: one row per
    player.
    """
    reader = spark.readStream.schema(TACKLES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    outcomes = (
        reader.parquet(landing)
        .select("gameId", "playId", "nflId", derive_class().alias("Class"))
        .where(F.col("Class").isNotNull())
        .dropDuplicates(OUTCOME_KEYS)
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        delta = batch.groupBy("nflId").agg(
            F.count_if(F.col("Class") == 1).alias("made"), F.count_if(F.col("Class") == 0).alias("missed")
        )
        current = latest_outcome_table(spark_, table, before=batch_id)
        merged = (
            delta.unionByName(current)
            .groupBy("nflId")
            .agg(F.sum("made").cast("bigint").alias("made"), F.sum("missed").cast("bigint").alias("missed"))
        )
        (
            merged.withColumn("version", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(table)
        )

    return (
        outcomes.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge_batch)
        .trigger(availableNow=True)
        .start()
    )


def outcome_table_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed versions of the per-player table, from the file listing
    alone (no data is read); empty before the first merge."""
    try:
        files = spark.read.parquet(table).inputFiles()
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    found = (re.search(r"/version=(\d+)/", f) for f in files)
    return sorted({int(m.group(1)) for m in found if m})


def latest_outcome_table(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest committed version of the per-player table (optionally the
    newest before version ``before``); empty before the first merge.  Only
    that version's files are read."""
    versions = outcome_table_versions(spark, table)
    if before is not None:
        versions = [v for v in versions if v < before]
    if not versions:
        return spark.createDataFrame([], "nflId bigint, made bigint, missed bigint")
    current = spark.read.parquet(f"{table.rstrip('/')}/version={versions[-1]}")
    return current.select("nflId", F.col("made").cast("bigint"), F.col("missed").cast("bigint"))
