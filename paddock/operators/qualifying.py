"""Qualifying: best laps, grid order, and best of Q1-Q3 from the classification.

All windows here are per qualifying session, which holds one car per entrant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import best_of, ms_to_seconds
from paddock.operators.laps import CLEAN_LAPS_SQL, clean_laps
from paddock.sources.results import current_results
from paddock.sources.tables import Tables


def best_laps(clean: DataFrame) -> DataFrame:
    """Per session and car: best lap seconds (null without a timed lap) and
    number of clean laps."""
    return clean.groupBy("session_key", "driver_number").agg(
        F.min("lap_time_s").alias("best_lap"), F.count(F.lit(1)).alias("laps_run"))


def grid_rank(best: DataFrame) -> DataFrame:
    """Rank cars by best lap, ties by car number; cars without a time get
    no rank."""
    w = Window.partitionBy("session_key").orderBy(F.col("best_lap").asc_nulls_last(),
                                                  "driver_number")
    return best.withColumn("grid_rank",
                           F.when(F.col("best_lap").isNotNull(), F.row_number().over(w)))


def quali_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    return clean_laps(laps, sessions.filter(F.col("session_type") == "Q"))


def q_best_times(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Best of Q1, Q2 and Q3 in seconds from the current Q classification,
    with the qualifying position."""
    q = sessions.filter(F.col("session_type") == "Q").select("session_key")
    cur = current_results(results.join(q, "session_key", "left_semi"))
    return cur.groupBy("session_key", "driver_number").agg(
        F.min(ms_to_seconds(best_of("q1_ms", "q2_ms", "q3_ms"))).alias("q_best"),
        F.min("position").alias("quali_position"))


def summary(laps: DataFrame, results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per Q session and car with a clean lap: best lap, grid rank, best of
    Q1-Q3 and laps run."""
    ranked = grid_rank(best_laps(quali_laps(laps, sessions)))
    return (ranked.join(q_best_times(results, sessions).drop("quali_position"),
                        ["session_key", "driver_number"], "left")
            .select("session_key", "driver_number", "best_lap", "grid_rank", "q_best",
                    "laps_run"))


def qualifying_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best lap, grid rank and best of Q1-Q3 per qualifying session and car."""
    t = Tables(spark, tables_dir)
    return summary(t.laps, t.results, t.sessions)


def lap_row_grid(clean: DataFrame) -> DataFrame:
    """Grid numbers as they come out when the lap rows, not the cars, are
    ranked: each car's best time is copied to all its lap rows, the rows are
    numbered in best-time order, and a car starts at its first row's number.

    Computed per car (a running sum of earlier cars' lap counts), so it needs
    no per-lap window.
    """
    best = best_laps(clean).withColumnRenamed("laps_run", "laps_in_session")
    order = Window.partitionBy("session_key").orderBy(F.col("best_lap").asc_nulls_last(),
                                                      "driver_number")
    before = F.sum("laps_in_session").over(order.rowsBetween(Window.unboundedPreceding, -1))
    timed = F.col("best_lap").isNotNull()
    return best.select(
        "session_key", "driver_number", "best_lap", "laps_in_session",
        F.when(timed, (1 + F.coalesce(before, F.lit(0))).cast("int")).alias("grid_lap_rows"),
        F.when(timed, F.row_number().over(order)).alias("grid_driver"))


def qualifying_grid_lap_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap-row grid ranking next to the per-car ranking, per Q session."""
    t = Tables(spark, tables_dir)
    return lap_row_grid(quali_laps(t.laps, t.sessions))


# DuckDB references.
QUALIFYING_SUMMARY_SQL = rf"""
WITH b AS (
  SELECT session_key, driver_number, min(lap_time_s) AS best_lap, count(*) AS laps_run
  FROM ({CLEAN_LAPS_SQL}) WHERE session_type = 'Q' GROUP BY 1, 2
), q AS (
  SELECT DISTINCT ON (r.session_key, r.driver_id) r.session_key,
         regexp_replace(r.driver_number, '^\s+|\s+$', '', 'g') AS driver_number,
         least(q1_ms, q2_ms, q3_ms) / 1000.0 AS qb
  FROM results r JOIN sessions s USING (session_key)
  WHERE s.session_type = 'Q'
    AND r.revision = (SELECT max(revision) FROM results r2 WHERE r2.session_key = r.session_key)
), qm AS (SELECT session_key, driver_number, min(qb) AS q_best FROM q GROUP BY 1, 2)
SELECT b.session_key, b.driver_number, best_lap,
       CASE WHEN best_lap IS NOT NULL THEN row_number() OVER (
         PARTITION BY b.session_key ORDER BY best_lap ASC NULLS LAST, b.driver_number) END
         AS grid_rank,
       q_best, laps_run
FROM b LEFT JOIN qm ON b.session_key = qm.session_key AND b.driver_number = qm.driver_number
"""

QUALIFYING_GRID_LAP_ROWS_SQL = f"""
WITH b AS (
  SELECT session_key, driver_number, min(lap_time_s) AS best_lap, count(*) AS laps_in_session
  FROM ({CLEAN_LAPS_SQL}) WHERE session_type = 'Q' GROUP BY 1, 2
)
SELECT session_key, driver_number, best_lap, laps_in_session,
       CASE WHEN best_lap IS NOT NULL THEN (1 + coalesce(sum(laps_in_session) OVER (
         PARTITION BY session_key ORDER BY best_lap ASC NULLS LAST, driver_number
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::INTEGER END AS grid_lap_rows,
       CASE WHEN best_lap IS NOT NULL THEN row_number() OVER (
         PARTITION BY session_key ORDER BY best_lap ASC NULLS LAST, driver_number) END
         AS grid_driver
FROM b
"""
