"""Per-round race feature export for downstream model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.history import race_calendar
from paddock.operators.laps import CLEAN_LAPS_SQL, clean_laps
from paddock.sources.outputs import output_path, publish
from paddock.sources.tables import Tables

EXPORT_COLUMNS = ["series", "season", "round", "session_key", "driver_number", "avg_lap_time",
                  "pit_stops", "stints", "laps"]


def round_features(laps: DataFrame, sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Per race and car with a clean lap: pace, pit-ins, highest stint, laps."""
    clean = clean_laps(laps, sessions.filter(F.col("session_type") == "R"))
    per = clean.groupBy("session_key", "driver_number").agg(
        F.avg("lap_time_s").alias("avg_lap_time"),
        F.count(F.when(F.col("pit_in"), 1)).alias("pit_stops"),
        F.max("stint").alias("stints"), F.count(F.lit(1)).alias("laps"))
    return per.join(race_calendar(sessions, meetings), "session_key").select(*EXPORT_COLUMNS)


def round_feature_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race features of every round that has race laps."""
    t = Tables(spark, tables_dir)
    return publish(round_features(t.laps, t.sessions, t.meetings), write_rounds,
                   output_path(spark, tables_dir, "round_features"))


def write_rounds(features: DataFrame, path: str) -> None:
    """One folder per series, season and round; rounds without race laps
    have no rows and so get no folder. Only the rounds present are replaced."""
    (features.repartition("series", "season", "round")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("series", "season", "round").parquet(path))


ROUND_FEATURE_EXPORT_SQL = f"""
SELECT m.series, m.season, m.round, c.session_key, c.driver_number,
       avg(c.lap_time_s) AS avg_lap_time, count(*) FILTER (WHERE c.pit_in) AS pit_stops,
       max(c.stint) AS stints, count(*) AS laps
FROM ({CLEAN_LAPS_SQL}) c JOIN meetings m USING (meeting_key)
WHERE c.session_type = 'R'
GROUP BY ALL
"""
