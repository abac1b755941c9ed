"""Declared schemas of the landed timing archive, and the scan that uses them.

Every table is read with its schema declared rather than inferred, so a file
with a drifted column fails at the scan instead of deep inside a job, and
Catalyst can prune columns and push filters into the parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (T.StringType(), T.LongType(), T.IntegerType(),
                           T.DoubleType(), T.BooleanType(), T.TimestampType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "circuits": _schema(("circuit_id", _L), ("circuit_name", _S), ("short_name", _S),
                        ("country", _S), ("length_km", _D), ("corners", _I),
                        ("overtaking_difficulty", _D), ("overtake_scale", _I)),
    "drivers": _schema(("driver_id", _L), ("driver_ref", _S), ("code", _S),
                       ("permanent_number", _S), ("given_name", _S), ("family_name", _S),
                       ("nationality", _S), ("date_of_birth", T.DateType()), ("series", _S)),
    "meetings": _schema(("meeting_key", _L), ("series", _S), ("season", _I), ("round", _I),
                        ("event_name", _S), ("official_name", _S), ("circuit_id", _L),
                        ("country", _S), ("event_date", T.DateType())),
    "sessions": _schema(("session_key", _L), ("meeting_key", _L), ("session_type", _S),
                        ("session_name", _S), ("start_time", _TS), ("end_time", _TS)),
    "laps": _schema(("session_key", _L), ("driver_number", _S), ("driver_code", _S),
                    ("lap_number", _I), ("lap_time_ms", _L), ("position", _I), ("stint", _I),
                    ("compound", _S), ("tyre_life", _D), ("pit_in_ms", _L), ("pit_out_ms", _L),
                    ("deleted", _B), ("recorded_at", _TS)),
    "results": _schema(("session_key", _L), ("driver_id", _L), ("driver_number", _S),
                       ("driver_code", _S), ("constructor", _S), ("position", _I),
                       ("classified_position", _S), ("grid", _I), ("q1_ms", _L), ("q2_ms", _L),
                       ("q3_ms", _L), ("points", _D), ("status", _S), ("laps_completed", _I),
                       ("revision", _I), ("published_at", _TS)),
    "standings_raw": _schema(("doc_id", _L), ("series", _S), ("season", _I), ("round", _I),
                             ("fetched_at", _TS), ("payload", _S)),
    "session_status": _schema(("poll_id", _L), ("polled_at", _TS), ("circuit_short_name", _S),
                              ("session_name", _S), ("year", _I), ("meeting_key", _L),
                              ("session_key", _L), ("status", _S)),
    "live_timing": _schema(("poll_id", _L), ("meeting_key", _L), ("session_key", _L),
                           ("circuit_short_name", _S), ("driver_number", _S), ("position", _I),
                           ("lap_number", _I), ("last_lap_time", _S), ("gap_to_leader", _S),
                           ("in_pit", _B), ("received_at", _TS)),
    "forecasts": _schema(("forecast_id", _L), ("model_name", _S), ("model_version", _I),
                         ("session_key", _L), ("driver_number", _S), ("predicted_score", _D),
                         ("made_at", _TS)),
}


def table_path(base: str, name: str) -> str:
    """Location of one landed table under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the landed tables of one archive folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
