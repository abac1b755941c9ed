"""Per-venue driver history features.

All history is computed from per-race, per-car lap summaries (one row per
car and race), so the heavy lap scan happens once and everything here works
on a table about a hundred times smaller. Season offsets are expressed as
equi-joins on shifted seasons or as season-ordered window frames; there is
no range or cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.laps import (CLEAN_LAPS_SQL, clean_laps, summarize_circuit,
                                    summarize_core)
from paddock.sources.results import session_calendar
from paddock.sources.tables import Tables

# Weights of the three seasons before a race, oldest first (y-3, y-2, y-1).
SEASON_WEIGHTS = {3: 0.6, 2: 0.3, 1: 0.1}


def race_calendar(sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Race sessions with their series, season, round, venue and meeting."""
    return (session_calendar(sessions, meetings).filter(F.col("session_type") == "R")
            .select("session_key", "meeting_key", "series", "season", "round", "circuit_id",
                    "event_name"))


def previous_races(races: DataFrame) -> DataFrame:
    """For each race, the previous season's race of the same series at the
    same venue with the nearest round (ties: the lower round)."""
    prev = races.select("series", "circuit_id",
                        (F.col("season") + 1).alias("season"),
                        F.col("session_key").alias("previous_session_key"),
                        F.col("round").alias("_prev_round"))
    pairs = races.select("session_key", "series", "circuit_id", "season", "round").join(
        prev, ["series", "circuit_id", "season"])
    nearest = Window.partitionBy("session_key").orderBy(
        F.abs(F.col("round") - F.col("_prev_round")), "_prev_round")
    return (pairs.withColumn("_pick", F.row_number().over(nearest)).filter("_pick = 1")
            .select("session_key", "previous_session_key"))


def race_qualifiers(clean_all: DataFrame, sessions: DataFrame) -> DataFrame:
    """Race session and car for every car with a clean qualifying lap at
    the same meeting."""
    races = sessions.filter(F.col("session_type") == "R").select("session_key", "meeting_key")
    quali = (clean_all.filter(F.col("session_type") == "Q")
             .select("meeting_key", "driver_number").distinct())
    return quali.join(races, "meeting_key").select("session_key", "driver_number")


def previous_season(laps: DataFrame, sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Qualifiers of each race with pace, pit stops and stints from last
    season's race at the same venue."""
    clean_all = clean_laps(laps, sessions.filter(F.col("session_type").isin("Q", "R")))
    races = race_calendar(sessions, meetings)
    summary = (summarize_core(clean_all.filter(F.col("session_type") == "R"))
               .withColumnRenamed("session_key", "previous_session_key")
               .withColumn("_seen", F.lit(True)))
    rows = (race_qualifiers(clean_all, sessions)
            .join(previous_races(races), "session_key", "left")
            .join(summary, ["previous_session_key", "driver_number"], "left"))
    has_prev = F.col("previous_session_key").isNotNull()
    seen = F.col("_seen").isNotNull()
    rows = rows.select(
        "session_key", "driver_number", "previous_session_key", has_prev.alias("has_previous"),
        F.col("avg_lap_time").alias("hist_avg_lap_time"),
        F.when(has_prev, F.when(seen, F.col("pit_stops").cast("double")).otherwise(1.0))
        .alias("hist_pit_stops"),
        F.when(has_prev, F.when(seen, F.col("mean_stint")).otherwise(1.0)).alias("hist_stints"))
    race_mean = F.avg("hist_avg_lap_time").over(Window.partitionBy("session_key"))
    return rows.withColumn("hist_lap_time_filled",
                           F.coalesce(F.col("hist_avg_lap_time"), race_mean)).select(
        "session_key", "driver_number", "previous_session_key", "has_previous",
        "hist_avg_lap_time", "hist_lap_time_filled", "hist_pit_stops", "hist_stints")


def previous_season_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last season's same-venue race features for each race's qualifiers."""
    t = Tables(spark, tables_dir)
    return previous_season(t.laps, t.sessions, t.meetings)


def race_summaries(laps: DataFrame, sessions: DataFrame, meetings: DataFrame,
                   form: str = "circuit") -> DataFrame:
    """Per race and car lap summary joined to the race's calendar keys."""
    clean = clean_laps(laps, sessions.filter(F.col("session_type") == "R"))
    summ = summarize_circuit(clean) if form == "circuit" else summarize_core(clean)
    return summ.join(race_calendar(sessions, meetings), "session_key")


def plain_history(summaries: DataFrame) -> DataFrame:
    """Per series, venue and car: plain means over every race held there."""
    return summaries.groupBy("series", "circuit_id", "driver_number").agg(
        F.avg("avg_lap_time").alias("hist_avg_lap_time"),
        F.avg("pit_stops").alias("hist_pit_stops"),
        F.avg("max_stint").alias("hist_stints"),
        F.count(F.lit(1)).alias("races"))


def driver_history_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain per-venue driver averages over all seasons."""
    t = Tables(spark, tables_dir)
    return plain_history(race_summaries(t.laps, t.sessions, t.meetings))


def prior_history(summaries: DataFrame) -> DataFrame:
    """Per race and car: means over the car's races at the same venue in
    strictly earlier seasons (a season-ordered window frame)."""
    earlier = (Window.partitionBy("series", "circuit_id", "driver_number").orderBy("season")
               .rangeBetween(Window.unboundedPreceding, -1))
    mean = lambda c: F.try_divide(F.sum(c).over(earlier), F.count(c).over(earlier))
    return summaries.select(
        "session_key", "driver_number",
        mean("avg_lap_time").alias("hist_avg_lap_time"),
        mean("pit_stops").alias("hist_pit_stops"),
        mean("max_stint").alias("hist_stints"),
        F.count(F.lit(1)).over(earlier).alias("prior_races"))


def history_before(entries: DataFrame, summaries: DataFrame) -> DataFrame:
    """Means over earlier seasons' races at the same venue for any race
    entries (session_key, driver_number, series, circuit_id, season).

    Entries need no laps of their own, so cars that never started and races
    still to come have a history too. Entries and summaries share one shuffle.
    """
    keys = ["session_key", "driver_number", "series", "circuit_id", "season"]
    values = ["avg_lap_time", "pit_stops", "max_stint"]
    asked = entries.select(*keys, *[F.lit(None).cast("double").alias(c) for c in values],
                           F.lit(True).alias("asked"))
    raced = summaries.select(*keys, *[F.col(c).cast("double").alias(c) for c in values],
                             F.lit(False).alias("asked"))
    earlier = (Window.partitionBy("series", "circuit_id", "driver_number").orderBy("season")
               .rangeBetween(Window.unboundedPreceding, -1))
    return asked.union(raced).select(
        "session_key", "driver_number", "asked",
        F.avg("avg_lap_time").over(earlier).alias("hist_avg_lap_time"),
        F.avg("pit_stops").over(earlier).alias("hist_pit_stops"),
        F.avg("max_stint").over(earlier).alias("hist_stints")).filter("asked").drop("asked")


def driver_history_prior_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free per-race driver history from earlier seasons only."""
    t = Tables(spark, tables_dir)
    return prior_history(race_summaries(t.laps, t.sessions, t.meetings))


def weighted_history(summaries: DataFrame, races: DataFrame,
                     weights: dict[int, float] = SEASON_WEIGHTS,
                     normalize: bool = False) -> DataFrame:
    """Per race and car: weight x value summed over the same venue's races of
    the seasons ``weights`` names (offsets back from the race's season).

    Each summary row is sent forward to the (at most three) seasons it
    weighs into and equi-joined there, instead of joining seasons by range.
    Weights are not rescaled when seasons are missing, unless ``normalize``
    divides each sum by the weight of the car's terms that have a value.
    """
    offsets = F.array(*[F.struct(F.lit(k).alias("off"), F.lit(float(w)).alias("w"))
                        for k, w in sorted(weights.items())])
    forward = (summaries.select("series", "circuit_id", "driver_number", "avg_lap_time",
                                "mean_stint", "pit_stops",
                                F.col("season").alias("_src_season"),
                                F.explode(offsets).alias("_o"))
               .withColumn("season", F.col("_src_season") + F.col("_o.off")))
    targets = races.select("session_key", "series", "circuit_id", "season")
    joined = forward.join(targets, ["series", "circuit_id", "season"])
    def wsum(c):
        total = F.coalesce(F.sum(F.col("_o.w") * F.col(c)), F.lit(0.0))
        if normalize:
            seen = F.sum(F.when(F.col(c).isNotNull(), F.col("_o.w")))
            total = F.coalesce(F.try_divide(total, seen), F.lit(0.0))
        return total

    return joined.groupBy("session_key", "driver_number").agg(
        wsum("avg_lap_time").alias("hist_avg_lap_time"),
        wsum("mean_stint").alias("hist_stints"),
        wsum("pit_stops").alias("hist_pit_stops"),
        F.countDistinct("_src_season").cast("int").alias("seasons_seen"))


def driver_history_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted three-season same-venue history per race and car."""
    t = Tables(spark, tables_dir)
    return weighted_history(race_summaries(t.laps, t.sessions, t.meetings, form="core"),
                            race_calendar(t.sessions, t.meetings))


# DuckDB references.
RACE_SUMMARIES_SQL = f"""
SELECT c.session_key, c.driver_number, avg(c.lap_time_s) AS avg_lap_time,
       avg(c.stint) AS mean_stint, count(*) FILTER (WHERE c.pit_in) AS pit_stops,
       max(c.stint) AS max_stint, m.series, m.season, m.round, m.circuit_id
FROM ({CLEAN_LAPS_SQL}) c JOIN meetings m USING (meeting_key)
WHERE c.session_type = 'R'
GROUP BY c.session_key, c.driver_number, m.series, m.season, m.round, m.circuit_id
"""

PREVIOUS_SEASON_FEATURES_SQL = f"""
WITH cl AS ({CLEAN_LAPS_SQL}),
races AS (
  SELECT s.session_key, s.meeting_key, m.series, m.season, m.round, m.circuit_id
  FROM sessions s JOIN meetings m USING (meeting_key) WHERE s.session_type = 'R'
),
prev AS (
  SELECT session_key, previous_session_key FROM (
    SELECT a.session_key, b.session_key AS previous_session_key,
           row_number() OVER (PARTITION BY a.session_key
                              ORDER BY abs(a.round - b.round), b.round) AS rn
    FROM races a JOIN races b ON a.series = b.series AND a.circuit_id = b.circuit_id
                             AND b.season = a.season - 1) WHERE rn = 1
),
q AS (
  SELECT DISTINCT r.session_key, cl.driver_number
  FROM cl JOIN races r ON cl.meeting_key = r.meeting_key WHERE cl.session_type = 'Q'
),
summ AS (
  SELECT session_key, driver_number, avg(lap_time_s) AS a, avg(stint) AS st,
         count(*) FILTER (WHERE pit_in) AS p
  FROM cl WHERE session_type = 'R' GROUP BY 1, 2
),
j AS (
  SELECT q.session_key, q.driver_number, prev.previous_session_key,
         prev.previous_session_key IS NOT NULL AS has_previous,
         summ.a AS hist_avg_lap_time,
         CASE WHEN prev.previous_session_key IS NOT NULL THEN
           CASE WHEN summ.session_key IS NOT NULL THEN summ.p::DOUBLE ELSE 1.0 END END AS hist_pit_stops,
         CASE WHEN prev.previous_session_key IS NOT NULL THEN
           CASE WHEN summ.session_key IS NOT NULL THEN summ.st ELSE 1.0 END END AS hist_stints
  FROM q LEFT JOIN prev USING (session_key)
  LEFT JOIN summ ON summ.session_key = prev.previous_session_key
                AND summ.driver_number = q.driver_number
)
SELECT session_key, driver_number, previous_session_key, has_previous, hist_avg_lap_time,
       coalesce(hist_avg_lap_time, avg(hist_avg_lap_time) OVER (PARTITION BY session_key))
         AS hist_lap_time_filled,
       hist_pit_stops, hist_stints
FROM j
"""

DRIVER_HISTORY_PLAIN_SQL = f"""
SELECT series, circuit_id, driver_number, avg(avg_lap_time) AS hist_avg_lap_time,
       avg(pit_stops) AS hist_pit_stops, avg(max_stint) AS hist_stints, count(*) AS races
FROM ({RACE_SUMMARIES_SQL}) GROUP BY 1, 2, 3
"""

DRIVER_HISTORY_PRIOR_SEASONS_SQL = f"""
WITH s AS ({RACE_SUMMARIES_SQL})
SELECT a.session_key, a.driver_number, avg(b.avg_lap_time) AS hist_avg_lap_time,
       avg(b.pit_stops) AS hist_pit_stops, avg(b.max_stint) AS hist_stints,
       count(b.session_key) AS prior_races
FROM s a LEFT JOIN s b ON a.series = b.series AND a.circuit_id = b.circuit_id
                      AND a.driver_number = b.driver_number AND b.season < a.season
GROUP BY a.session_key, a.driver_number
"""

DRIVER_HISTORY_WEIGHTED_SQL = f"""
WITH s AS ({RACE_SUMMARIES_SQL}),
races AS (
  SELECT s.session_key, m.series, m.season, m.circuit_id
  FROM sessions s JOIN meetings m USING (meeting_key) WHERE s.session_type = 'R'
),
w AS (SELECT * FROM (VALUES (3, 0.6::DOUBLE), (2, 0.3::DOUBLE), (1, 0.1::DOUBLE)) t(off, w))
SELECT r.session_key, s.driver_number,
       coalesce(sum(w.w * s.avg_lap_time), 0) AS hist_avg_lap_time,
       coalesce(sum(w.w * s.mean_stint), 0) AS hist_stints,
       coalesce(sum(w.w * s.pit_stops), 0) AS hist_pit_stops,
       count(DISTINCT s.season)::INTEGER AS seasons_seen
FROM races r JOIN w ON true
JOIN s ON s.series = r.series AND s.circuit_id = r.circuit_id AND s.season = r.season - w.off
GROUP BY r.session_key, s.driver_number
"""
