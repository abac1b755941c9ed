"""Live timing taken from the feed's own snapshots.

The feed answers each poll with one JSON document: the state of the session
and a list with one entry per car. A collector lands the answers as they are,
one document per line, in text files. This stream turns new files into typed
rows while a session is ongoing.

Each document is read on its own, without a join, a shuffle or state. So the
order of arrival changes nothing, rows are written as they come, and a restarted stream goes on after the last
files that it wrote completely. A document that cannot be read is reported in
the same table and does not stop the stream. One that was landed twice counts
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import lap_text_ms, status_clean
from paddock.session import path_exists
from paddock.sources.tables import SCHEMAS

SNAPSHOT_COLUMNS = ["poll_id", "polled_at", "meeting_key", "session_key", "driver_number",
                    "position", "lap_number", "last_lap_ms", "gap_ms", "laps_down", "in_pit",
                    "received_at"]
TABLE_SCHEMA = ("poll_id long, polled_at timestamp, meeting_key long, session_key long, "
                "driver_number string, position int, lap_number int, last_lap_ms long, "
                "gap_ms long, laps_down int, in_pit boolean, received_at timestamp, "
                "document string, readable boolean")


def _as_served(table: str) -> list[T.StructField]:
    """Fields of a landed table as JSON holds them, with times as text."""
    return [T.StructField(f.name, T.StringType() if f.dataType == T.TimestampType()
                          else f.dataType) for f in SCHEMAS[table].fields]


ENTRY = T.StructType(_as_served("live_timing"))
DOCUMENT = T.StructType([*_as_served("session_status"), T.StructField("cars", T.ArrayType(ENTRY)),
                         T.StructField("broken", T.StringType())])


def gap_ms(gap: str) -> Column:
    """'+s.fff' in milliseconds; null for any other text."""
    return F.when(F.col(gap).rlike(r"^\+\d+\.\d{3}\z"),
                  F.regexp_replace(gap, r"[+.]", "").try_cast("long"))


def laps_down(gap: str) -> Column:
    """n of '+n LAP' or '+n LAPS'; null for any other text."""
    form = r"^\+(\d+) LAPS?\z"
    return F.when(F.col(gap).rlike(form), F.regexp_extract(gap, form, 1).try_cast("int"))


def snapshot_rows(lines: DataFrame, first_poll: int | None = None) -> DataFrame:
    """Typed rows of the documents in column ``value``, one per distinct entry
    of each snapshot of an ongoing session. Snapshots before ``first_poll``
    give none. An unreadable document (broken JSON, a value of the wrong type,
    or no poll_id) gives one row with its text in ``document``. Blank lines
    are skipped. Works on streams."""
    doc = F.from_json("value", DOCUMENT, {"columnNameOfCorruptRecord": "broken"})
    readable = F.col("doc.broken").isNull() & F.col("doc.poll_id").isNotNull()
    wanted = status_clean("doc.status") == "ongoing"
    if first_poll is not None:
        wanted &= F.col("doc.poll_id") >= first_poll
    cars = (F.when(~F.col("readable"), F.array(F.lit(None).cast(ENTRY)))
            .when(wanted, F.array_distinct(F.filter("doc.cars", lambda car: car.isNotNull()))))
    lap, gap = "car.last_lap_time", "car.gap_to_leader"
    return (lines.filter(F.col("value").rlike(r"\S")).select("value", doc.alias("doc"))
            .withColumn("readable", readable)
            .select("value", "readable", "doc.polled_at", F.explode(cars).alias("car"))
            .select("car.poll_id",
                    F.when(F.col("readable"), F.col("polled_at").try_cast("timestamp"))
                    .alias("polled_at"),
                    "car.meeting_key", "car.session_key", "car.driver_number", "car.position",
                    "car.lap_number",
                    F.when(F.col(lap).rlike(r"^\d{1,6}:\d{2}\.\d{3}\z"), lap_text_ms(lap))
                    .alias("last_lap_ms"),
                    gap_ms(gap).alias("gap_ms"), laps_down(gap).alias("laps_down"), "car.in_pit",
                    F.col("car.received_at").try_cast("timestamp").alias("received_at"),
                    F.when(~F.col("readable"), F.col("value")).alias("document"), "readable"))


def start_snapshots(spark: SparkSession, snapshots: str, out: str, checkpoint: str,
                    first_poll: int | None = None, max_files: int | None = None):
    """Take every snapshot that lands in the folder ``snapshots`` into the
    table at ``out``. To start again from an earlier snapshot, name its poll as
    ``first_poll`` and give a new table and checkpoint."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (snapshot_rows(reader.text(snapshots), first_poll).writeStream.format("parquet")
            .outputMode("append").option("path", out)
            .option("checkpointLocation", checkpoint))


def _read(spark: SparkSession, out: str) -> DataFrame:
    if not path_exists(spark, out):
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(out)


def read_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """The rows taken so far."""
    return _read(spark, out).filter("readable").select(*SNAPSHOT_COLUMNS)


def unreadable_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """The documents that could not be read, as they were served."""
    return _read(spark, out).filter("not readable").select("document")
