"""Structured Streaming jobs over the live timing feed and status polls.

Every job reads its input as a file stream with a declared schema, writes
through a checkpoint under the session's checkpoint directory, and can be
stopped and restarted at any point: each micro-batch is applied idempotently
(a replayed batch rewrites the same folders with the same rows). No row is
dropped for being late.

The functions named after each job run its stream to the end of the
available input (``availableNow``) and return the resulting table as a batch
DataFrame; the ``start_*`` functions return the configured stream writer for
a long-running deployment.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.forecasts import forecast_snapshot_of
from paddock.operators.live import (CAPTURE_COLUMNS, FEED_COLUMNS, captured_rows, gate,
                                    live_polls, shares)
from paddock.operators.overtakes import forecast_distance, race_places
from paddock.session import is_dir, path_exists, work_dir
from paddock.functions.columns import status_clean, strip_ws
from paddock.sources.tables import SCHEMAS, read_table, table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    A table landed as a folder of part files is streamed as that folder; a
    table landed as one file is streamed from its parent folder, filtered to
    that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _fresh(spark: SparkSession, job: str) -> tuple[str, str]:
    base = work_dir(spark, "streams", job, uuid.uuid4().hex)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _run(writer, checkpoint: str) -> None:
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- status gate -----------------------------------------------------------

def start_gate(status_stream: DataFrame, out: str, checkpoint: str):
    """Append every poll with its live flag to ``out``."""
    return (gate(status_stream).writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", checkpoint))


def live_session_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status polls classified live or not, read as a stream."""
    out, ckpt = _fresh(spark, "live_session_gate")
    _run(start_gate(read_stream(spark, tables_dir, "session_status"), out, ckpt), ckpt)
    return spark.read.parquet(out)


# --- capture ---------------------------------------------------------------

def rows_to_try(spark: SparkSession, batch: DataFrame, batch_id: int, status: DataFrame,
                waiting: str) -> DataFrame:
    """A micro-batch's feed rows and those that earlier ones left waiting for
    their poll. Rows whose poll has not landed yet wait on at ``waiting``.

    The missing polls are found first, from the ids alone: they are few, so the
    feed is not shuffled to find the rows that wait."""
    rows = batch.select(*FEED_COLUMNS)
    before = f"{waiting}/batch={batch_id - 1}"
    if path_exists(spark, before):
        rows = rows.unionByName(spark.read.schema(SCHEMAS["live_timing"]).parquet(before))
    missing = (rows.select("poll_id").distinct()
               .join(status.select("poll_id"), "poll_id", "left_anti").persist())
    missing.count()
    (rows.join(missing, rows["poll_id"].eqNullSafe(missing["poll_id"]), "left_semi").distinct()
     .write.mode("overwrite").parquet(f"{waiting}/batch={batch_id}"))
    missing.unpersist()
    return rows


def distinct_captured(rows: DataFrame, status: DataFrame) -> DataFrame:
    """Distinct feed rows of live polls. The rows are dealt by poll, so one
    shuffle serves both to find repeats and to join the polls."""
    return captured_rows(rows.repartition("poll_id").distinct(), status).select(*CAPTURE_COLUMNS)


def capture_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables_dir: str,
                  out: str, waiting: str) -> None:
    """Add a micro-batch's feed rows of live polls to the capture at ``out``.

    The polls are read anew each time. Rows whose poll has not landed yet go
    to ``waiting`` and are tried again with the next batch, however late that
    is. Rows already captured by earlier batches are left out, so repeats are
    found at any distance. A replayed batch rewrites its own folders.
    """
    status = read_table(spark, tables_dir, "session_status")
    rows = rows_to_try(spark, batch, batch_id, status, waiting)
    new = distinct_captured(rows, status)
    if path_exists(spark, out):
        schema = T.StructType([*new.schema.fields, T.StructField("batch", T.LongType())])
        old = spark.read.schema(schema).parquet(out).filter(F.col("batch") < batch_id)
        new = new.subtract(old.select(*CAPTURE_COLUMNS)
                           .join(rows.select("poll_id").distinct(), "poll_id", "left_semi")
                           .select(*CAPTURE_COLUMNS))
    # Rows are dealt by label for few files each; a busy circuit's label is split further.
    (new.withColumn("batch", F.lit(batch_id)).hint("rebalance", "file_label")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_label", "batch").parquet(out))


def start_capture(spark: SparkSession, tables_dir: str, out: str, checkpoint: str,
                  max_files: int | None = None):
    """Capture the feed at ``out``. Landed polls start a micro-batch too, so
    rows that wait for them don't depend on further feed rows."""
    return (_feed_and_polls(spark, tables_dir, max_files)
            .writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: capture_batch(
                spark, df.filter("feed is not null").select("feed.*"), batch_id, tables_dir, out,
                f"{checkpoint}/waiting")))


def live_timing_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live feed captured while sessions are ongoing, one folder per label."""
    out, ckpt = _fresh(spark, "live_timing_capture")
    _run(start_capture(spark, tables_dir, out, ckpt), ckpt)
    return spark.read.parquet(out).select(*CAPTURE_COLUMNS)


# --- position board ----------------------------------------------------------

BOARD_COLUMNS = ["session_key", "driver_number", "as_of", "position", "lap_number",
                 "last_lap_time", "gap_to_leader", "in_pit"]
BOARD_BUCKETS = 32


_BOARD_ORDER = ["as_of", "poll_id", "position", "lap_number", "last_lap_time", "gap_to_leader",
                "in_pit"]


def _latest(rows: DataFrame) -> DataFrame:
    """Latest row per session and car by (as_of, poll_id): the largest
    struct per key, merged map-side, so repeated rows stay cheap."""
    keys = ["session_key", "driver_number"] + (["bucket"] if "bucket" in rows.columns else [])
    pick = F.max(F.struct(*[F.col(c) for c in _BOARD_ORDER])).alias("_row")
    return rows.groupBy(*keys).agg(pick).select(*keys, "_row.*")


def board_updates(feed: DataFrame, status: DataFrame) -> DataFrame:
    """Feed rows of live polls stamped with the poll time (works on streams)."""
    polls = (status.filter(status_clean("status") == "ongoing")
             .select("poll_id", F.col("polled_at").alias("as_of")))
    return feed.join(polls, "poll_id").select(
        "session_key", strip_ws("driver_number").alias("driver_number"), "as_of", "poll_id",
        "position", "lap_number", "last_lap_time", "gap_to_leader", "in_pit")


def merge_board(spark: SparkSession, batch: DataFrame, board: str) -> None:
    """Upsert a micro-batch into the board table at ``board``.

    Only the hash buckets of sessions in the batch are rewritten; a row wins
    only if its poll is newer, so late rows never move the board backwards and
    re-applying a batch changes nothing.
    """
    bucket = F.pmod(F.xxhash64("session_key"), F.lit(BOARD_BUCKETS)).cast("int")
    work_dir(spark)
    news = _latest(batch).withColumn("bucket", bucket).checkpoint(eager=True)
    if news.isEmpty():
        return
    if path_exists(spark, board):
        touched = news.select("bucket").distinct()
        old = spark.read.schema(news.schema).parquet(board).join(touched, "bucket", "left_semi")
        rows = _latest(old.unionByName(news.select(*old.columns)))
    else:
        rows = news
    rows = rows.checkpoint(eager=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(board))


def board_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables_dir: str,
                board: str, waiting: str) -> None:
    """Bring a micro-batch's feed rows of live polls onto the board. The polls
    are read anew each time, and rows whose poll has not landed yet are tried
    again with the next batch."""
    status = read_table(spark, tables_dir, "session_status")
    rows = rows_to_try(spark, batch.filter("feed is not null").select("feed.*"), batch_id, status,
                       waiting)
    merge_board(spark, board_updates(rows, status), board)


def start_board(spark: SparkSession, tables_dir: str, board: str, checkpoint: str,
                max_files: int | None = None):
    """Keep the board up to date. Landed polls start a micro-batch too, so
    rows that wait for them don't depend on further feed rows."""
    return (_feed_and_polls(spark, tables_dir, max_files)
            .writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: board_batch(
                spark, df, batch_id, tables_dir, board, f"{checkpoint}/waiting")))


def live_position_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest live position, lap, last lap and gap of every car."""
    out, ckpt = _fresh(spark, "live_position_board")
    _run(start_board(spark, tables_dir, out, ckpt), ckpt)
    return spark.read.parquet(out).select(*BOARD_COLUMNS)


# --- meeting switches ------------------------------------------------------------

SWITCH_COLUMNS = ["series", "poll_id", "polled_at", "meeting_key", "previous_meeting_key"]
_SWITCH_SCHEMA = ("series string, poll_id long, polled_at timestamp, meeting_key long, "
                  "previous_meeting_key long")
_POLL_SCHEMA = "series string, poll_id long, polled_at timestamp, meeting_key long, batch long"


def series_polls(status: DataFrame, meetings: DataFrame) -> DataFrame:
    """Polls taken while a session was ongoing, with their series."""
    return (gate(status).filter("is_live").join(meetings.select("meeting_key", "series"),
                                                "meeting_key")
            .select("series", "poll_id", "polled_at", "meeting_key"))


def switches(polls: DataFrame) -> DataFrame:
    """Polls at which a series' feed shows another meeting than at the poll
    before, by poll time."""
    w = Window.partitionBy("series").orderBy("polled_at", "poll_id")
    return (polls.withColumn("previous_meeting_key", F.lag("meeting_key").over(w))
            .filter(F.col("previous_meeting_key").isNull()
                    | (F.col("previous_meeting_key") != F.col("meeting_key")))
            .select(*SWITCH_COLUMNS))


def switches_batch(status: DataFrame, meetings: DataFrame) -> DataFrame:
    """Meeting switches of landed polls (batch form)."""
    return switches(series_polls(status, meetings))


def switch_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables_dir: str,
                 out: str) -> None:
    """Land a micro-batch's live polls and find the switches of their series
    anew from all polls landed so far. A poll may so arrive at any time and
    still takes its place. A series has one poll a minute, so its history
    stays small; a replayed batch rewrites its own folders."""
    landed = f"{out}/polls"
    polls = series_polls(batch, read_table(spark, tables_dir, "meetings"))
    (polls.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("series", "batch").parquet(landed))
    every = spark.read.schema(_POLL_SCHEMA).parquet(landed)
    touched = every.filter(F.col("batch") == batch_id).select("series").distinct()
    found = switches(every.filter(F.col("batch") <= batch_id).drop("batch").distinct()
                     .join(touched, "series", "left_semi"))
    (found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("series").parquet(f"{out}/switches"))


def read_switches(spark: SparkSession, out: str) -> DataFrame:
    """The switches found so far."""
    if not path_exists(spark, f"{out}/switches"):
        return spark.createDataFrame([], _SWITCH_SCHEMA)
    return (spark.read.schema(_SWITCH_SCHEMA).parquet(f"{out}/switches")
            .select(*SWITCH_COLUMNS))


def start_switches(spark: SparkSession, tables_dir: str, out: str, checkpoint: str,
                   max_files: int | None = None):
    return (read_stream(spark, tables_dir, "session_status", max_files)
            .writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: switch_batch(spark, df, batch_id, tables_dir, out)))


def new_session_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each switch of a series' live feed to another meeting."""
    out, ckpt = _fresh(spark, "new_session_detection")
    _run(start_switches(spark, tables_dir, out, ckpt), ckpt)
    return read_switches(spark, out)


# --- forecasts against the running order ------------------------------------------

TRACKING_COLUMNS = ["session_key", "poll_id", "model_name", "model_version", "polled_at", "cars",
                    "mae", "leader_hit"]
_TRACKING_SCHEMA = ("session_key long, poll_id long, model_name string, model_version int, "
                    "polled_at timestamp, cars long, mae double, leader_hit boolean, batch long")
# Landed rows lie in folders of this many polls, so a batch reads back only the
# folders of its own polls.
POLLS_PER_BLOCK = 10_000
# What the comparison needs of the feed's rows and of the polls.
_TRACKED = {"feed": ["session_key", "poll_id", "driver_number", "position", "in_pit", "received_at"],
            "poll": ["poll_id", "polled_at", "circuit_short_name", "session_name", "year", "status"]}


def _feed_and_polls(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    """Feed rows and status polls as one stream, each in its own column."""
    feed = read_stream(spark, tables_dir, "live_timing", max_files)
    polls = read_stream(spark, tables_dir, "session_status", max_files)
    return (feed.select(F.struct(*feed.columns).alias("feed"))
            .unionByName(polls.select(F.struct(*polls.columns).alias("poll")),
                         allowMissingColumns=True))


def tracking_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables_dir: str,
                   out: str) -> None:
    """Land a micro-batch's feed rows and polls, then compare the forecasts with
    the running order anew at every poll that it touches, from all rows landed
    so far. So the order of arrival doesn't matter, and a replayed batch
    rewrites its own folders."""
    block = F.floor(F.col("poll_id") / POLLS_PER_BLOCK).cast("long")
    tasks = shares(batch)
    new, earlier = {}, {}
    for name, columns in _TRACKED.items():
        path = f"{out}/{name}"
        (batch.filter(F.col(name).isNotNull()).select(*[f"{name}.{c}" for c in columns])
         .withColumn("block", block).repartition(tasks, "block").withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("block", "batch").parquet(path))
        table = SCHEMAS["live_timing" if name == "feed" else "session_status"]
        schema = T.StructType([*[table[c] for c in columns], T.StructField("block", T.LongType()),
                               T.StructField("batch", T.LongType())])
        landed = spark.read.schema(schema).parquet(path)
        new[name] = landed.filter(F.col("batch") == batch_id)
        earlier[name] = landed.filter(F.col("batch") < batch_id)
    touched = (new["feed"].select("block", "poll_id")
               .union(new["poll"].select("block", "poll_id")).distinct())
    feed, polls = (new[k].union(earlier[k].join(touched, ["block", "poll_id"], "left_semi")
                                .select(*new[k].columns)) for k in _TRACKED)
    sessions = read_table(spark, tables_dir, "sessions")
    snapshot = forecast_snapshot_of(read_table(spark, tables_dir, "forecasts"), sessions)
    (forecast_distance(race_places(feed, sessions),
                       live_polls(polls).select("poll_id", "polled_at").distinct(), snapshot)
     .select(*TRACKING_COLUMNS).withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(f"{out}/tracking"))


def read_tracking(spark: SparkSession, out: str) -> DataFrame:
    """The comparison at each poll, as the last batch that touched it left it."""
    if not path_exists(spark, f"{out}/tracking"):
        return spark.createDataFrame([], _TRACKING_SCHEMA).select(*TRACKING_COLUMNS)
    key = TRACKING_COLUMNS[:4]
    newest = F.max(F.struct("batch", *TRACKING_COLUMNS[4:])).alias("_row")
    return (spark.read.schema(_TRACKING_SCHEMA).parquet(f"{out}/tracking")
            .groupBy(*key).agg(newest).select(*key, "_row.*").select(*TRACKING_COLUMNS))


def start_tracking(spark: SparkSession, tables_dir: str, out: str, checkpoint: str,
                   max_files: int | None = None):
    return (_feed_and_polls(spark, tables_dir, max_files)
            .writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: tracking_batch(spark, df, batch_id, tables_dir,
                                                              out)))


def live_forecast_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each forecast is from the live order, at every poll of a race."""
    out, ckpt = _fresh(spark, "live_forecast_tracking")
    _run(start_tracking(spark, tables_dir, out, ckpt), ckpt)
    return read_tracking(spark, out)
