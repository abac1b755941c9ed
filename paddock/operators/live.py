"""Live timing feed analytics (batch forms).

The feed is the largest table, and one venue carries about a tenth of it, so
nothing here groups the feed by circuit before a map-side partial
aggregate: counts, quantile sketches and distinct-count sketches are all
mergeable, so the busiest circuit never lands whole in one task. Status polls
(one row per poll) join the feed on ``poll_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import file_label, lap_text_ms, status_clean, strip_ws
from paddock.operators.laps import CLEAN_LAPS_SQL, clean_laps
from paddock.sources.tables import SCHEMAS, Tables

FEED_COLUMNS = [f.name for f in SCHEMAS["live_timing"].fields]
CAPTURE_COLUMNS = ["poll_id", "meeting_key", "session_key", "circuit_short_name", "session_name",
                   "year", "driver_number", "position", "lap_number", "last_lap_time",
                   "gap_to_leader", "in_pit", "received_at", "file_label"]
QUANTILE_ACCURACY = 10000
# Feed rows that one task compares with each other, in less than 1 GB.
COUNTED_ROWS = 1_000_000
# Feed rows that one task gathers by poll.
GATHERED_ROWS = 250_000


def gate(status: DataFrame) -> DataFrame:
    """Every status poll with its cleaned status and whether it is live."""
    clean = status_clean("status")
    return status.select("poll_id", "polled_at", "meeting_key", "session_key",
                         clean.alias("status_clean"), (clean == "ongoing").alias("is_live"))


def live_polls(status: DataFrame) -> DataFrame:
    """Polls taken while a session was ongoing, with the poll's labels."""
    return (status.filter(status_clean("status") == "ongoing")
            .select("poll_id", "polled_at", F.col("circuit_short_name").alias("_poll_circuit"),
                    "session_name", "year"))


def captured_rows(feed: DataFrame, status: DataFrame) -> DataFrame:
    """Feed rows of live polls with session name, year and folder label.

    Works on batch and streaming feeds alike (a stream-static join on
    ``poll_id``); exact repeats are removed by the caller.
    """
    rows = feed.join(live_polls(status), "poll_id")
    return rows.withColumn("file_label", file_label("_poll_circuit", "session_name", "year"))


def live_timing_rows(feed: DataFrame, status: DataFrame) -> DataFrame:
    """Distinct feed rows of live polls (batch form of the capture)."""
    return captured_rows(feed.dropDuplicates(), status).select(*CAPTURE_COLUMNS)


def feed_copies(feed: DataFrame) -> DataFrame:
    """Distinct feed rows with their number of copies.

    Hardly any row repeats, so counting before the shuffle would only hold a
    whole file split in memory. The rows are dealt by poll first, to as many
    tasks as keep the share of each small; the join with the polls uses the
    same shuffle."""
    tasks = feed.count() // COUNTED_ROWS + 1
    return (feed.repartition(tasks, "poll_id").groupBy(*FEED_COLUMNS)
            .agg(F.count(F.lit(1)).alias("_copies")))


def shares(feed: DataFrame) -> int:
    """Number of tasks among which to deal feed rows that are gathered by poll.

    Hardly any row merges with others before the shuffle, and a file split can
    hold many millions of rows, which an aggregate there would sort on disk.
    Dealt by poll first, each share fits in memory, however large the feed is."""
    return feed.count() // GATHERED_ROWS + 1


def session_window(status: DataFrame, feed: DataFrame) -> DataFrame:
    """Per session: when it was live, suspended polls, captured and repeated rows."""
    g = gate(status)
    polls = g.groupBy("session_key").agg(
        F.min(F.when(F.col("is_live"), F.col("polled_at"))).alias("first_live"),
        F.max(F.when(F.col("is_live"), F.col("polled_at"))).alias("last_live"),
        F.count(F.when(F.col("is_live"), 1)).alias("live_polls"),
        F.count(F.when(F.col("status_clean") == "suspended", 1)).alias("suspended_polls"))
    distinct = feed_copies(feed)
    live_ids = g.filter("is_live").select("poll_id", F.lit(True).alias("_live"))
    rows = (distinct.join(live_ids, "poll_id", "left")
            .groupBy("session_key").agg(
                F.count(F.when(F.col("_live"), 1)).alias("live_rows"),
                (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows")))
    return (polls.join(rows, "session_key", "left")
            .select("session_key", "first_live", "last_live", "live_polls", "suspended_polls",
                    F.coalesce("live_rows", F.lit(0)).alias("live_rows"),
                    F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows")))


def session_live_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live window, suspensions and captured rows per session."""
    t = Tables(spark, tables_dir)
    return session_window(t.session_status, t.live_timing)


def feed_volume(feed: DataFrame, status: DataFrame) -> DataFrame:
    """Feed rows, distinct rows and polls per circuit and poll year, with
    each group's share of all rows."""
    years = status.select("poll_id", "year")
    distinct = feed_copies(feed)
    per = (distinct.join(years, "poll_id", "left")
           .groupBy("circuit_short_name", "year").agg(
               F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
               F.countDistinct("poll_id").alias("polls")))
    # The total is a scalar subquery, computed once.
    total = feed.agg(F.count(F.lit(1))).scalar()
    return per.select("circuit_short_name", "year", "rows", "distinct_rows", "polls",
                      (F.col("rows") / total).alias("share"))


def feed_volume_by_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load of the live feed per circuit and season."""
    t = Tables(spark, tables_dir)
    return feed_volume(t.live_timing, t.session_status)


def latency_quantiles(feed: DataFrame, status: DataFrame) -> DataFrame:
    """Approximate p50/p95/p99 of poll-to-arrival delay per circuit."""
    delay = (F.unix_micros("received_at") - F.unix_micros("polled_at")) / 1000
    rows = (feed.dropDuplicates().join(status.select("poll_id", "polled_at"), "poll_id")
            .select("circuit_short_name", delay.alias("delay_ms")))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy("circuit_short_name")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("circuit_short_name", "rows",
                    *[F.floor(F.col("_q")[i]).cast("long").alias(n)
                      for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])]))


def feed_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay percentiles of the live feed per circuit."""
    t = Tables(spark, tables_dir)
    return latency_quantiles(t.live_timing, t.session_status)


def distinct_cars(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (session, car) pairs per circuit with a
    HyperLogLog++ sketch; ``rsd`` 0.01 keeps the error under 5% at 99%
    confidence."""
    car = F.concat_ws("|", F.col("session_key").cast("string"), strip_ws("driver_number"))
    return feed.groupBy("circuit_short_name").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(car, rsd).alias("approx_cars"))


def distinct_cars_by_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct cars seen at each circuit."""
    return distinct_cars(Tables(spark, tables_dir).live_timing)


def lap_time_quantiles(laps: DataFrame, sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Approximate p10/p50/p90 race lap seconds per circuit and compound."""
    clean = clean_laps(laps, sessions.filter(F.col("session_type") == "R"))
    venue = meetings.select("meeting_key", "circuit_id")
    q = F.percentile_approx("lap_time_s", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (clean.filter(F.col("lap_time_s").isNotNull()).join(venue, "meeting_key")
            .groupBy("circuit_id", "compound")
            .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select("circuit_id", "compound", "laps",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])]))


def lap_time_quantiles_by_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race lap time distribution per circuit and tyre compound."""
    t = Tables(spark, tables_dir)
    return lap_time_quantiles(t.laps, t.sessions, t.meetings)


def feed_laps(feed: DataFrame) -> DataFrame:
    """Lap table from the feed's last-lap text: one row per session, car and
    lap; the earliest poll's value wins."""
    rows = (feed.filter((F.col("lap_number") >= 1) & F.col("last_lap_time").isNotNull())
            .select("session_key", strip_ws("driver_number").alias("driver_number"),
                    "lap_number", "poll_id", "received_at",
                    lap_text_ms("last_lap_time").alias("lap_ms"))
            .filter(F.col("lap_ms").isNotNull()))
    return rows.groupBy("session_key", "driver_number", "lap_number").agg(
        F.min_by("lap_ms", "poll_id").alias("lap_ms"),
        F.min("received_at").alias("first_seen"))


def live_laps_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap times as seen by the live feed."""
    return feed_laps(Tables(spark, tables_dir).live_timing)


def reconcile(feed: DataFrame, laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session: feed and official lap times that agree, differ, or exist
    on one side only."""
    key = ["session_key", "driver_number", "lap_number"]
    fl = feed_laps(feed).select(*key, "lap_ms")
    off = (clean_laps(laps, sessions, keep_raw=True)
           .filter(F.col("lap_time_ms").isNotNull()).select(*key, "lap_time_ms"))
    both = fl.join(off, key, "full")
    has_f, has_o = F.col("lap_ms").isNotNull(), F.col("lap_time_ms").isNotNull()
    diff = F.abs(F.col("lap_ms") - F.col("lap_time_ms"))
    return both.groupBy("session_key").agg(
        F.count(F.when(has_f & has_o & (diff == 0), 1)).alias("matched"),
        F.count(F.when(has_f & has_o & (diff != 0), 1)).alias("differing"),
        F.count(F.when(has_f & ~has_o, 1)).alias("feed_only"),
        F.count(F.when(~has_f & has_o, 1)).alias("official_only"),
        F.max(F.when(has_f & has_o & (diff != 0), diff)).alias("max_abs_diff_ms"))


def live_vs_timing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lap times reconciled with the official lap table per session."""
    t = Tables(spark, tables_dir)
    return reconcile(t.live_timing, t.laps, t.sessions)


# DuckDB references (the quantile queries are approximate and have none).
LIVE_ROWS_SQL = r"""
SELECT DISTINCT l.poll_id, l.meeting_key, l.session_key, l.circuit_short_name, s.session_name,
       s.year, l.driver_number, l.position, l.lap_number, l.last_lap_time, l.gap_to_leader,
       l.in_pit, l.received_at,
       regexp_replace(concat_ws('_', s.circuit_short_name, s.session_name, s.year::VARCHAR),
                      '[^A-Za-z0-9_\-]', '', 'g') AS file_label
FROM live_timing l JOIN session_status s USING (poll_id)
WHERE lower(regexp_replace(s.status, '^\s+|\s+$', '', 'g')) = 'ongoing'
"""

LIVE_SESSION_GATE_SQL = r"""
SELECT poll_id, polled_at, meeting_key, session_key,
       lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status_clean,
       lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'ongoing' AS is_live
FROM session_status
"""

SESSION_LIVE_WINDOW_SQL = rf"""
WITH g AS ({LIVE_SESSION_GATE_SQL}),
p AS (
  SELECT session_key, min(polled_at) FILTER (WHERE is_live) AS first_live,
         max(polled_at) FILTER (WHERE is_live) AS last_live,
         count(*) FILTER (WHERE is_live) AS live_polls,
         count(*) FILTER (WHERE status_clean = 'suspended') AS suspended_polls
  FROM g GROUP BY 1
),
d AS (SELECT *, count(*) AS copies FROM live_timing GROUP BY ALL),
r AS (
  SELECT d.session_key, count(*) FILTER (WHERE g.is_live) AS live_rows,
         sum(copies) - count(*) AS repeated_rows
  FROM d LEFT JOIN (SELECT poll_id, is_live FROM g WHERE is_live) g USING (poll_id)
  GROUP BY 1
)
SELECT p.session_key, first_live, last_live, live_polls, suspended_polls,
       coalesce(live_rows, 0) AS live_rows, coalesce(repeated_rows, 0)::BIGINT AS repeated_rows
FROM p LEFT JOIN r USING (session_key)
"""

FEED_VOLUME_BY_CIRCUIT_SQL = r"""
WITH d AS (SELECT *, count(*) AS copies FROM live_timing GROUP BY ALL)
SELECT d.circuit_short_name, s.year, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       count(DISTINCT d.poll_id) AS polls,
       sum(copies) / (SELECT count(*) FROM live_timing) AS share
FROM d LEFT JOIN session_status s USING (poll_id)
GROUP BY 1, 2
"""

LIVE_LAPS_FROM_FEED_SQL = r"""
WITH r AS (
  SELECT session_key, regexp_replace(driver_number, '^\s+|\s+$', '', 'g') AS driver_number,
         lap_number, poll_id, received_at,
         CASE WHEN regexp_matches(last_lap_time, '^(\d+):(\d{1,2})\.(\d{1,3})$') THEN
           CAST(regexp_extract(last_lap_time, '^(\d+):(\d{1,2})\.(\d{1,3})$', 1) AS BIGINT) * 60000
           + CAST(regexp_extract(last_lap_time, '^(\d+):(\d{1,2})\.(\d{1,3})$', 2) AS BIGINT) * 1000
           + CAST(rpad(regexp_extract(last_lap_time, '^(\d+):(\d{1,2})\.(\d{1,3})$', 3), 3, '0') AS BIGINT)
         END AS lap_ms
  FROM live_timing WHERE lap_number >= 1 AND last_lap_time IS NOT NULL
)
SELECT session_key, driver_number, lap_number, arg_min(lap_ms, poll_id) AS lap_ms,
       min(received_at) AS first_seen
FROM r WHERE lap_ms IS NOT NULL GROUP BY 1, 2, 3
"""

LIVE_VS_TIMING_RECONCILIATION_SQL = f"""
WITH f AS ({LIVE_LAPS_FROM_FEED_SQL}),
o AS (SELECT session_key, driver_number, lap_number, lap_time_ms
      FROM ({CLEAN_LAPS_SQL}) WHERE lap_time_ms IS NOT NULL),
b AS (
  SELECT coalesce(f.session_key, o.session_key) AS session_key, f.lap_ms, o.lap_time_ms
  FROM f FULL JOIN o ON f.session_key = o.session_key AND f.driver_number = o.driver_number
                    AND f.lap_number = o.lap_number
)
SELECT session_key,
       count(*) FILTER (WHERE lap_ms IS NOT NULL AND lap_time_ms IS NOT NULL
                        AND lap_ms = lap_time_ms) AS matched,
       count(*) FILTER (WHERE lap_ms IS NOT NULL AND lap_time_ms IS NOT NULL
                        AND lap_ms <> lap_time_ms) AS differing,
       count(*) FILTER (WHERE lap_ms IS NOT NULL AND lap_time_ms IS NULL) AS feed_only,
       count(*) FILTER (WHERE lap_ms IS NULL AND lap_time_ms IS NOT NULL) AS official_only,
       max(abs(lap_ms - lap_time_ms)) FILTER (WHERE lap_ms <> lap_time_ms) AS max_abs_diff_ms
FROM b GROUP BY 1
"""

LIVE_POSITION_BOARD_SQL = r"""
WITH u AS (
  SELECT DISTINCT l.session_key, regexp_replace(l.driver_number, '^\s+|\s+$', '', 'g') AS driver_number,
         s.polled_at AS as_of, l.poll_id, l.position, l.lap_number, l.last_lap_time,
         l.gap_to_leader, l.in_pit
  FROM live_timing l JOIN session_status s USING (poll_id)
  WHERE lower(regexp_replace(s.status, '^\s+|\s+$', '', 'g')) = 'ongoing'
)
SELECT session_key, driver_number, as_of, position, lap_number, last_lap_time, gap_to_leader,
       in_pit
FROM (SELECT *, row_number() OVER (
        PARTITION BY session_key, driver_number
        ORDER BY as_of DESC, poll_id DESC, position DESC NULLS LAST, lap_number DESC NULLS LAST,
                 last_lap_time DESC NULLS LAST, gap_to_leader DESC NULLS LAST,
                 in_pit DESC NULLS LAST) AS rn FROM u)
WHERE rn = 1
"""

NEW_SESSION_DETECTION_SQL = r"""
WITH l AS (
  SELECT m.series, s.poll_id, s.polled_at, s.meeting_key
  FROM session_status s JOIN meetings m USING (meeting_key)
  WHERE lower(regexp_replace(s.status, '^\s+|\s+$', '', 'g')) = 'ongoing'
), p AS (
  SELECT *, lag(meeting_key) OVER (PARTITION BY series ORDER BY polled_at, poll_id)
              AS previous_meeting_key
  FROM l
)
SELECT series, poll_id, polled_at, meeting_key, previous_meeting_key FROM p
WHERE previous_meeting_key IS NULL OR previous_meeting_key <> meeting_key
"""
