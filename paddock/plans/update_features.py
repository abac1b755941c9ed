"""The feature table that post-race updates learn from.

It holds the hybrid forecast's features, the attributes of the circuit named
by the event, and the driver's recent form, with the true finish beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.lookups import attribute_match
from paddock.plans.hybrid import HYBRID_FEATURES, hybrid_features
from paddock.sources.results import CURRENT_RESULTS_SQL, race_results
from paddock.sources.tables import Tables

VENUE = ["length_km", "corners", "overtaking_difficulty"]
UPDATE_FEATURES = [*HYBRID_FEATURES, "driver_form_boost"]
FORM_RACES = 3


def race_finishes(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Current finishing position per race and car number. Where two drivers
    share a number, the one with the smaller id counts."""
    row = F.min(F.struct("driver_id", "position")).alias("_row")
    return (race_results(results, sessions).filter(F.col("position").isNotNull())
            .groupBy("session_key", "driver_number").agg(row)
            .select("session_key", "driver_number", "_row.driver_id", "_row.position"))


def driver_form(results: DataFrame, sessions: DataFrame, meetings: DataFrame,
                last: int = FORM_RACES) -> DataFrame:
    """Per race and driver, how much better than usual the driver finished
    lately: the mean position over all earlier races of the series minus the
    mean over the ``last`` of them, 0 without an earlier race.

    A race never counts towards its own form, nor does one that starts at the
    same time. A window holds one driver's career in one series.
    """
    rows = (race_results(results, sessions).filter(F.col("position").isNotNull())
            .select("session_key", "driver_id", "position")
            .join(sessions.select("session_key", "meeting_key", "start_time"), "session_key")
            .join(meetings.select("meeting_key", "series"), "meeting_key")
            .withColumn("_at", F.unix_micros("start_time")))
    career = Window.partitionBy("series", "driver_id")
    lately = career.orderBy("_at", "session_key").rowsBetween(1 - last, 0)
    before = career.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    # Each race carries the mean of the races up to it; the newest earlier race gives the form.
    rows = rows.withColumn("_lately", F.avg("position").over(lately))
    newest = F.max(F.struct("_at", "session_key", "_lately")).over(before)["_lately"]
    return rows.select("session_key", "driver_id", F.coalesce(
        F.avg("position").over(before) - newest, F.lit(0.0)).alias("driver_form_boost"))


def venue_features(t: Tables) -> DataFrame:
    """Hybrid feature rows, with the attributes of the circuit that the event
    is named after."""
    venue = (t.sessions.select("session_key", "meeting_key")
             .join(attribute_match(t.meetings, t.circuits), "meeting_key")
             .select("session_key", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                      for c in VENUE]))
    return hybrid_features(t).drop(*VENUE).join(venue, "session_key")


def update_features(t: Tables) -> DataFrame:
    """One row per forecast car with a current finishing position."""
    finish = race_finishes(t.results, t.sessions).join(
        driver_form(t.results, t.sessions, t.meetings), ["session_key", "driver_id"])
    return (venue_features(t)
            .join(finish, ["session_key", "driver_number"])
            .select("session_key", "driver_number", *UPDATE_FEATURES, "position"))


def update_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten features and the true finish of every forecast car."""
    return update_features(Tables(spark, tables_dir))


DRIVER_FORM_SQL = f"""
WITH p AS (
  SELECT c.session_key, c.driver_id, c.position, s.start_time, m.series
  FROM ({CURRENT_RESULTS_SQL}) c JOIN sessions s USING (session_key)
  JOIN meetings m USING (meeting_key)
  WHERE s.session_type = 'R' AND c.position IS NOT NULL
), e AS (
  SELECT a.session_key, a.driver_id, b.position,
         row_number() OVER (PARTITION BY a.session_key, a.driver_id
                            ORDER BY b.start_time DESC, b.session_key DESC) AS age
  FROM p a LEFT JOIN p b ON a.series = b.series AND a.driver_id = b.driver_id
                        AND b.start_time < a.start_time
)
SELECT session_key, driver_id,
       coalesce(avg(position) - avg(position) FILTER (WHERE age <= {FORM_RACES}), 0)
         AS driver_form_boost
FROM e GROUP BY 1, 2
"""
