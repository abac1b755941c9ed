"""Tyre degradation: how much slower each lap gets as a set of tyres ages.

Per race stint, the least-squares slope of lap seconds on tyre life is
covariance over variance, two mergeable aggregates, so it needs no per-stint
Python and no gathering of laps. The per-circuit figure is a median sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.laps import CLEAN_LAPS_SQL, clean_laps
from paddock.sources.tables import Tables

MIN_LAPS = 3
QUANTILE_ACCURACY = 10000


def stint_degradation(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per race, car and stint: timed green laps (no pit entry or exit, not
    struck), their mean, and the slope of lap seconds per lap of tyre life.
    The slope needs at least three laps and two tyre ages."""
    clean = clean_laps(laps, sessions.filter(F.col("session_type") == "R"))
    green = clean.filter(
        F.col("lap_time_s").isNotNull() & F.col("tyre_life").isNotNull()
        & F.col("stint").isNotNull() & F.col("compound").isNotNull()
        & ~F.col("pit_in") & ~F.col("pit_out") & ~F.coalesce(F.col("deleted"), F.lit(False)))
    agg = green.groupBy("session_key", "driver_number", "stint", "compound").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("lap_time_s").alias("mean_lap_s"),
        F.covar_pop("tyre_life", "lap_time_s").alias("_cov"),
        F.var_pop("tyre_life").alias("_var"))
    ok = (F.col("laps") >= MIN_LAPS) & (F.col("_var") > 0)
    return agg.select("session_key", "driver_number", "stint", "compound", "laps", "mean_lap_s",
                      F.when(ok, F.col("_cov") / F.col("_var")).alias("slope_s_per_lap"))


def tyre_degradation_by_stint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap-time slope against tyre age for every race stint."""
    t = Tables(spark, tables_dir)
    return stint_degradation(t.laps, t.sessions)


def circuit_degradation(stints: DataFrame, sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Per circuit and compound: stints with a slope and their approximate
    median slope and mean stint length."""
    venue = sessions.select("session_key", "meeting_key").join(
        meetings.select("meeting_key", "circuit_id"), "meeting_key")
    rows = stints.filter(F.col("slope_s_per_lap").isNotNull()).join(venue, "session_key")
    return rows.groupBy("circuit_id", "compound").agg(
        F.count(F.lit(1)).alias("stints"),
        F.percentile_approx("slope_s_per_lap", 0.5, QUANTILE_ACCURACY).alias("median_slope_s_per_lap"),
        F.avg("laps").alias("mean_stint_laps"))


def tyre_degradation_by_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical tyre degradation per circuit and compound."""
    t = Tables(spark, tables_dir)
    return circuit_degradation(stint_degradation(t.laps, t.sessions), t.sessions, t.meetings)


TYRE_DEGRADATION_BY_STINT_SQL = f"""
WITH g AS (
  SELECT * FROM ({CLEAN_LAPS_SQL})
  WHERE session_type = 'R' AND lap_time_s IS NOT NULL AND tyre_life IS NOT NULL
    AND stint IS NOT NULL AND compound IS NOT NULL AND NOT pit_in AND NOT pit_out
    AND NOT coalesce(deleted, false)
)
SELECT session_key, driver_number, stint, compound, count(*) AS laps, avg(lap_time_s) AS mean_lap_s,
       CASE WHEN count(*) >= 3 AND var_pop(tyre_life) > 0
            THEN covar_pop(tyre_life, lap_time_s) / var_pop(tyre_life) END AS slope_s_per_lap
FROM g GROUP BY 1, 2, 3, 4
"""
