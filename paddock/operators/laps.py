"""Lap table cleaning and per-driver lap summaries.

Raw lap rows arrive repeated, late, with padded car numbers and mixed-case
tyre compounds. ``clean_laps`` turns them into one row per session, car and
lap. The row kept per lap key is chosen by one aggregate (the maximum of a
struct ordered by the choice rule), so copies and superseded rows are merged
map-side by partial aggregation before the only shuffle; neither a row copied
millions of times nor a session holding a large share of all laps lands whole
in one task. The per-car aggregates after it also combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import ms_to_seconds, strip_ws
from paddock.sources.outputs import output_path, publish
from paddock.sources.tables import Tables

LAP_KEY = ["session_key", "driver_number", "lap_number"]
# Among rows of one lap key: latest recorded_at, then larger lap time, then the
# remaining columns, each larger first (only to make the choice deterministic).
_CHOICE_ORDER = ["recorded_at", "lap_time_ms", "driver_code", "position", "stint", "compound",
                 "tyre_life", "pit_in_ms", "pit_out_ms", "deleted"]

CLEAN_LAP_COLUMNS = ["session_key", "driver_number", "driver_code", "lap_number", "lap_time_s",
                     "position", "stint", "compound", "tyre_life", "pit_in", "pit_out",
                     "deleted", "late"]


def late_after(end_time="end_time") -> "F.Column":
    """Landed more than 24 hours after the session ended (false without an end)."""
    return F.coalesce(F.col("recorded_at") > F.col(end_time) + F.expr("INTERVAL 24 HOURS"),
                      F.lit(False))


def _trimmed(laps: DataFrame) -> DataFrame:
    return laps.withColumn("driver_number", strip_ws("driver_number"))


def clean_laps(laps: DataFrame, sessions: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One row per session, trimmed car number and lap number.

    Among rows sharing that key the latest ``recorded_at`` wins, then the larger
    lap time; the remaining columns only make the choice deterministic. Rows of
    unknown sessions or with a lap number below 1 are left out (see
    ``lap_quarantine``). Extra columns ``session_type``, ``meeting_key`` and, with
    ``keep_raw``, ``lap_time_ms`` and ``pit_in_ms`` ride along for callers.
    """
    sess = sessions.select("session_key", "meeting_key", "session_type", "end_time")
    # The largest struct per lap key is the row to keep: fields compare in
    # order, and a missing value sorts below any present one.
    pick = F.max(F.struct(*[F.col(c) for c in _CHOICE_ORDER])).alias("_row")
    session_cols = ["meeting_key", "session_type", "end_time"]
    chosen = (_trimmed(laps.filter(F.col("lap_number") >= 1))
              .join(sess, "session_key")
              .groupBy(*LAP_KEY, *session_cols).agg(pick)
              .select(*LAP_KEY, *session_cols, "_row.*"))
    compound = F.upper(strip_ws("compound"))
    out = chosen.select(
        "session_key", "driver_number", "driver_code", "lap_number",
        ms_to_seconds("lap_time_ms").alias("lap_time_s"),
        "position", "stint",
        F.when(compound != "UNKNOWN", compound).alias("compound"),
        "tyre_life",
        F.col("pit_in_ms").isNotNull().alias("pit_in"),
        F.col("pit_out_ms").isNotNull().alias("pit_out"),
        "deleted",
        late_after().alias("late"),
        "session_type", "meeting_key",
        *(["lap_time_ms", "pit_in_ms", "recorded_at"] if keep_raw else []))
    return out


def lap_quarantine(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Raw lap rows kept out of the clean table, with the reason."""
    unknown = (laps.join(sessions.select("session_key"), "session_key", "left_anti")
               .withColumn("reason", F.lit("unknown_session")))
    bad_lap = (laps.join(sessions.select("session_key"), "session_key", "left_semi")
               .filter(~(F.col("lap_number") >= 1))
               .withColumn("reason", F.lit("bad_lap_number")))
    return unknown.unionByName(bad_lap)


def write_clean_laps(clean: DataFrame, meetings: DataFrame, path: str) -> None:
    """Write clean laps partitioned by session type and season, replacing only
    the partitions present in ``clean``. Rows are first gathered by partition,
    large ones split, so the table has neither tiny files nor a slow task."""
    seasons = meetings.select("meeting_key", "season").distinct()
    (clean.join(seasons, "meeting_key")
     .select(*CLEAN_LAP_COLUMNS, "session_type", "season")
     .hint("rebalance", F.col("session_type"), F.col("season"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("session_type", "season").parquet(path))


def laps_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lap table of the archive in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return publish(clean_laps(t.laps, t.sessions), write_clean_laps, t.meetings,
                   output_path(spark, tables_dir, "laps")).select(*CLEAN_LAP_COLUMNS)


def race_laps(laps: DataFrame, sessions: DataFrame, session_type: str = "R") -> DataFrame:
    """Clean laps of one session type."""
    return clean_laps(laps, sessions.filter(F.col("session_type") == session_type))


def summarize_core(clean: DataFrame) -> DataFrame:
    """Mean lap seconds, mean stint number and pit-in count per session and car."""
    return clean.groupBy("session_key", "driver_number").agg(
        F.avg("lap_time_s").alias("avg_lap_time"),
        F.avg("stint").alias("mean_stint"),
        F.count(F.when(F.col("pit_in"), 1)).alias("pit_stops"))


def summarize_circuit(clean: DataFrame) -> DataFrame:
    """Mean lap seconds, pit-in count and highest stint per session and car."""
    return clean.groupBy("session_key", "driver_number").agg(
        F.avg("lap_time_s").alias("avg_lap_time"),
        F.count(F.when(F.col("pit_in"), 1)).alias("pit_stops"),
        F.max("stint").alias("max_stint"))


def race_lap_summary_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race pace summary in the form the core forecast uses (mean stint number)."""
    t = Tables(spark, tables_dir)
    return summarize_core(race_laps(t.laps, t.sessions))


def race_lap_summary_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race pace summary in the form the circuit and post-race jobs use (max stint)."""
    t = Tables(spark, tables_dir)
    return summarize_circuit(race_laps(t.laps, t.sessions))


def lap_row_report(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session: raw rows, exact repeats, late rows, rows without a time, cars.

    Repeats are counted by grouping identical rows (merged map-side, so a
    heavily copied row stays cheap), then per session.
    """
    sess = sessions.select("session_key", "end_time")
    rows = laps.join(sess, "session_key", "left")
    distinct = rows.groupBy(*laps.columns, "end_time").agg(F.count(F.lit(1)).alias("_copies"))
    late = late_after()
    return distinct.groupBy("session_key").agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("exact_repeats"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("lap_time_ms").isNull(), 1)).alias("missing_times"),
        F.countDistinct(strip_ws("driver_number")).alias("drivers"))


def late_lap_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report of late and repeated lap rows per session."""
    t = Tables(spark, tables_dir)
    return lap_row_report(t.laps, t.sessions)


# DuckDB reference for the clean lap table; other queries build on it.
CLEAN_LAPS_SQL = r"""
WITH j AS (
  SELECT l.*, regexp_replace(l.driver_number, '^\s+|\s+$', '', 'g') AS dn,
         s.end_time, s.session_type, s.meeting_key
  FROM laps l JOIN sessions s USING (session_key)
  WHERE l.lap_number >= 1
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY session_key, dn, lap_number
    ORDER BY recorded_at DESC, lap_time_ms DESC NULLS LAST, driver_code DESC NULLS LAST,
             position DESC NULLS LAST, stint DESC NULLS LAST, compound DESC NULLS LAST,
             tyre_life DESC NULLS LAST, pit_in_ms DESC NULLS LAST, pit_out_ms DESC NULLS LAST,
             deleted DESC NULLS LAST) AS rn
  FROM j
)
SELECT session_key, dn AS driver_number, driver_code, lap_number,
       lap_time_ms / 1000.0 AS lap_time_s, position, stint,
       CASE WHEN upper(regexp_replace(compound, '^\s+|\s+$', '', 'g')) = 'UNKNOWN' THEN NULL
            ELSE upper(regexp_replace(compound, '^\s+|\s+$', '', 'g')) END AS compound,
       tyre_life, pit_in_ms IS NOT NULL AS pit_in, pit_out_ms IS NOT NULL AS pit_out, deleted,
       coalesce(recorded_at > end_time + INTERVAL 24 HOURS, false) AS late,
       session_type, meeting_key, lap_time_ms, pit_in_ms
FROM r WHERE rn = 1
"""

LAPS_CLEAN_SQL = f"""
SELECT session_key, driver_number, driver_code, lap_number, lap_time_s, position, stint,
       compound, tyre_life, pit_in, pit_out, deleted, late
FROM ({CLEAN_LAPS_SQL})
"""

RACE_LAP_SUMMARY_CORE_SQL = f"""
SELECT session_key, driver_number, avg(lap_time_s) AS avg_lap_time, avg(stint) AS mean_stint,
       count(*) FILTER (WHERE pit_in) AS pit_stops
FROM ({CLEAN_LAPS_SQL}) WHERE session_type = 'R'
GROUP BY session_key, driver_number
"""

RACE_LAP_SUMMARY_CIRCUIT_SQL = f"""
SELECT session_key, driver_number, avg(lap_time_s) AS avg_lap_time,
       count(*) FILTER (WHERE pit_in) AS pit_stops, max(stint) AS max_stint
FROM ({CLEAN_LAPS_SQL}) WHERE session_type = 'R'
GROUP BY session_key, driver_number
"""

LATE_LAP_ROWS_SQL = r"""
WITH d AS (
  SELECT l.*, s.end_time, count(*) AS copies
  FROM laps l LEFT JOIN sessions s USING (session_key)
  GROUP BY ALL
)
SELECT session_key, sum(copies)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS exact_repeats,
       count(*) FILTER (WHERE recorded_at > end_time + INTERVAL 24 HOURS) AS late_rows,
       count(*) FILTER (WHERE lap_time_ms IS NULL) AS missing_times,
       count(DISTINCT regexp_replace(driver_number, '^\s+|\s+$', '', 'g')) AS drivers
FROM d GROUP BY session_key
"""


def lap_rows_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lap rows kept out of the clean table (unknown session or lap
    number below 1), with the reason."""
    t = Tables(spark, tables_dir)
    return lap_quarantine(t.laps, t.sessions)

LAP_ROWS_QUARANTINED_SQL = r"""
SELECT l.*, 'unknown_session' AS reason FROM laps l
WHERE l.session_key NOT IN (SELECT session_key FROM sessions)
UNION ALL
SELECT l.*, 'bad_lap_number' AS reason FROM laps l
WHERE l.session_key IN (SELECT session_key FROM sessions) AND NOT (l.lap_number >= 1)
"""
