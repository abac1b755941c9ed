"""Training tables: the proxy label, trainability flags and the labelled
race table with true finishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import best_of, ms_to_seconds
from paddock.operators.history import (PREVIOUS_SEASON_FEATURES_SQL, previous_season,
                                       race_calendar)
from paddock.operators.laps import CLEAN_LAPS_SQL, clean_laps, summarize_circuit
from paddock.operators.lookups import overtaking_scale
from paddock.operators.qualifying import best_laps, grid_rank
from paddock.sources.results import current_results
from paddock.sources.tables import Tables


def race_to_quali(sessions: DataFrame) -> DataFrame:
    """Race session key to the qualifying session key of the same meeting."""
    r = sessions.filter(F.col("session_type") == "R").select("session_key", "meeting_key")
    q = sessions.filter(F.col("session_type") == "Q").select(
        F.col("session_key").alias("quali_session_key"), "meeting_key")
    return r.join(q, "meeting_key").select("session_key", "quali_session_key")


def race_grid(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Grid rank from qualifying laps, keyed by the race session."""
    q = clean_laps(laps, sessions.filter(F.col("session_type") == "Q"))
    ranked = grid_rank(best_laps(q)).withColumnRenamed("session_key", "quali_session_key")
    return (ranked.join(race_to_quali(sessions), "quali_session_key")
            .select("session_key", "driver_number", "best_lap", "grid_rank"))


def proxy_labels(features: DataFrame, grid: DataFrame) -> DataFrame:
    """Rank of filled history pace plus half the grid rank, per race; missing
    labels take the race's mean label in ``label_filled``."""
    race = Window.partitionBy("session_key")
    rows = features.join(grid.select("session_key", "driver_number", "grid_rank"),
                         ["session_key", "driver_number"], "left")
    pace = F.when(F.col("hist_lap_time_filled").isNotNull(), F.row_number().over(
        race.orderBy(F.col("hist_lap_time_filled").asc_nulls_last(), "driver_number")))
    rows = rows.withColumn("pace_rank", pace)
    rows = rows.withColumn("label", F.col("pace_rank") + 0.5 * F.col("grid_rank"))
    return rows.select("session_key", "driver_number", "grid_rank", "pace_rank", "label",
                       F.coalesce(F.col("label"), F.avg("label").over(race)).alias("label_filled"))


def proxy_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training label for races without a result: pace rank + half the grid."""
    t = Tables(spark, tables_dir)
    return proxy_labels(previous_season(t.laps, t.sessions, t.meetings),
                        race_grid(t.laps, t.sessions))


def trainability(labels: DataFrame) -> DataFrame:
    """Per race: can its rows train the trees (two distinct labels) and the
    network (rows and no missing label)?"""
    agg = labels.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("label_filled").alias("distinct_labels"),
        F.count(F.when(F.col("label_filled").isNull(), 1)).alias("missing_labels"))
    return agg.select("session_key", "rows", "distinct_labels", "missing_labels",
                      (F.col("distinct_labels") >= 2).alias("trees_ok"),
                      ((F.col("rows") > 0) & (F.col("missing_labels") == 0)).alias("network_ok"))


def race_trainability_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trainability flags for each race's proxy-labelled feature table."""
    return trainability(proxy_label(spark, tables_dir))


LABELLED_COLUMNS = ["session_key", "series", "season", "round", "event_name", "circuit_id",
                    "driver_number", "grid_position", "best_quali_time", "avg_lap_time",
                    "pit_stops", "stints", "final_position", "overtake_scale"]


def _labelled_candidates(laps, results, sessions, meetings, circuits) -> DataFrame:
    races = race_calendar(sessions, meetings)
    q_ids = sessions.filter(F.col("session_type") == "Q").select("session_key")
    quali = (current_results(results.join(q_ids, "session_key", "left_semi"))
             .groupBy(F.col("session_key").alias("quali_session_key"), "driver_number")
             .agg(F.min("position").alias("grid_position"),
                  F.min(ms_to_seconds(best_of("q1_ms", "q2_ms", "q3_ms"))).alias("best_quali_time"))
             .join(race_to_quali(sessions), "quali_session_key"))
    race_ids = sessions.filter(F.col("session_type") == "R").select("session_key")
    pace = summarize_circuit(clean_laps(laps, sessions.filter(F.col("session_type") == "R")))
    finish = (current_results(results.join(race_ids, "session_key", "left_semi"))
              .groupBy("session_key", "driver_number")
              .agg(F.min("position").alias("final_position"))
              .withColumn("_has_result", F.lit(True)))
    scale = overtaking_scale(meetings, circuits).select("meeting_key", "overtake_scale")
    rows = (quali.join(pace, ["session_key", "driver_number"])
            .join(finish, ["session_key", "driver_number"], "left")
            .join(races, "session_key")
            .join(scale, "meeting_key"))
    complete = F.min(F.coalesce("_has_result", F.lit(False)).cast("int")).over(
        Window.partitionBy("session_key"))
    return rows.withColumn("_complete", complete == 1)


def labelled_races(laps, results, sessions, meetings, circuits) -> DataFrame:
    """Every race's qualifiers that also lapped the race, with qualifying,
    race pace, true finish and venue overtaking scale. A race in which any
    such car lacks a result row is left out (see ``races_left_out``)."""
    rows = _labelled_candidates(laps, results, sessions, meetings, circuits)
    return (rows.filter("_complete")
            .withColumnRenamed("max_stint", "stints")
            .select(*LABELLED_COLUMNS))


def races_left_out(laps, results, sessions, meetings, circuits) -> DataFrame:
    """Races left out of the labelled table because a car lacks a result."""
    rows = _labelled_candidates(laps, results, sessions, meetings, circuits)
    return (rows.filter(~F.col("_complete"))
            .groupBy("session_key", "series", "season", "round", "event_name")
            .agg(F.count(F.when(F.col("_has_result").isNull(), 1)).alias("cars_without_result")))


def labelled_race_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled table of every race with true finishes."""
    t = Tables(spark, tables_dir)
    return labelled_races(t.laps, t.results, t.sessions, t.meetings, t.circuits)


# DuckDB references.

PROXY_LABEL_SQL = f"""
WITH f AS ({PREVIOUS_SEASON_FEATURES_SQL}),
rq AS (
  SELECT r.session_key, q.session_key AS qk FROM sessions r JOIN sessions q
    ON r.meeting_key = q.meeting_key AND r.session_type = 'R' AND q.session_type = 'Q'
),
b AS (
  SELECT session_key, driver_number, min(lap_time_s) AS best_lap
  FROM ({CLEAN_LAPS_SQL}) WHERE session_type = 'Q' GROUP BY 1, 2
),
g AS (
  SELECT rq.session_key, b.driver_number,
         CASE WHEN best_lap IS NOT NULL THEN row_number() OVER (
           PARTITION BY b.session_key ORDER BY best_lap ASC NULLS LAST, b.driver_number) END
           AS grid_rank
  FROM b JOIN rq ON rq.qk = b.session_key
),
p AS (
  SELECT f.session_key, f.driver_number, g.grid_rank,
         CASE WHEN hist_lap_time_filled IS NOT NULL THEN row_number() OVER (
           PARTITION BY f.session_key ORDER BY hist_lap_time_filled ASC NULLS LAST,
           f.driver_number) END AS pace_rank
  FROM f LEFT JOIN g ON f.session_key = g.session_key AND f.driver_number = g.driver_number
)
SELECT session_key, driver_number, grid_rank, pace_rank, pace_rank + 0.5 * grid_rank AS label,
       coalesce(pace_rank + 0.5 * grid_rank,
                avg(pace_rank + 0.5 * grid_rank) OVER (PARTITION BY session_key)) AS label_filled
FROM p
"""

RACE_TRAINABILITY_CHECK_SQL = f"""
SELECT session_key, count(*) AS rows, count(DISTINCT label_filled) AS distinct_labels,
       count(*) FILTER (WHERE label_filled IS NULL) AS missing_labels,
       count(DISTINCT label_filled) >= 2 AS trees_ok,
       count(*) > 0 AND count(*) FILTER (WHERE label_filled IS NULL) = 0 AS network_ok
FROM ({PROXY_LABEL_SQL}) GROUP BY 1
"""

LABELLED_RACE_TABLE_SQL = rf"""
WITH cur AS (
  SELECT DISTINCT ON (r.session_key, r.driver_id) r.*,
         regexp_replace(r.driver_number, '^\s+|\s+$', '', 'g') AS dn, s.session_type, s.meeting_key
  FROM results r JOIN sessions s USING (session_key)
  WHERE r.revision = (SELECT max(revision) FROM results r2 WHERE r2.session_key = r.session_key)
),
q AS (
  SELECT meeting_key, dn AS driver_number, min(position) AS grid_position,
         min(least(q1_ms, q2_ms, q3_ms) / 1000.0) AS best_quali_time
  FROM cur WHERE session_type = 'Q' GROUP BY 1, 2
),
fin AS (
  SELECT session_key, dn AS driver_number, min(position) AS final_position, true AS has
  FROM cur WHERE session_type = 'R' GROUP BY 1, 2
),
pace AS (
  SELECT session_key, meeting_key, driver_number, avg(lap_time_s) AS avg_lap_time,
         count(*) FILTER (WHERE pit_in) AS pit_stops, max(stint) AS stints
  FROM ({CLEAN_LAPS_SQL}) WHERE session_type = 'R' GROUP BY 1, 2, 3
),
sc AS (
  SELECT lower(short_name) AS fw, arg_min(overtake_scale, circuit_id) AS scale FROM circuits GROUP BY 1
),
rows AS (
  SELECT pace.session_key, m.series, m.season, m.round, m.event_name, m.circuit_id,
         pace.driver_number, q.grid_position, q.best_quali_time, pace.avg_lap_time,
         pace.pit_stops, pace.stints, fin.final_position,
         coalesce(sc.scale, 3) AS overtake_scale, fin.has
  FROM pace JOIN q ON q.meeting_key = pace.meeting_key AND q.driver_number = pace.driver_number
  JOIN meetings m ON m.meeting_key = pace.meeting_key
  LEFT JOIN fin ON fin.session_key = pace.session_key AND fin.driver_number = pace.driver_number
  LEFT JOIN sc ON sc.fw = lower(split_part(regexp_replace(regexp_replace(m.event_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' ', 1))
)
SELECT * EXCLUDE (has) FROM rows
WHERE session_key NOT IN (SELECT session_key FROM rows WHERE has IS NULL)
"""


def labelled_races_left_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races left out of the labelled table because a car lacks a result."""
    t = Tables(spark, tables_dir)
    return races_left_out(t.laps, t.results, t.sessions, t.meetings, t.circuits)
