"""What the live feed shows during a race: places changed between polls, and
how far each forecast is from the running order.

Both start from one place per car and poll. The feed is dealt by poll once, and
repeated rows, a car's place and a poll's field are all found within these
shares. Later windows hold a single car's race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import strip_ws
from paddock.operators.forecasts import MODEL_RACE
from paddock.operators.live import live_polls, shares
from paddock.sources.tables import Tables

CAR_POLL = ["session_key", "poll_id", "driver_number"]


def race_places(feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """The place of each car at each poll of a race: the row received last,
    then the better place, then the one in the pits."""
    races = sessions.filter(F.col("session_type") == "R").select("session_key")
    pick = F.max(F.struct("received_at", (-F.col("position")).alias("_minus"),
                          F.coalesce("in_pit", F.lit(False)).alias("in_pit"))).alias("_row")
    return (feed.filter(F.col("position").isNotNull()).join(races, "session_key", "left_semi")
            .select("session_key", "poll_id", strip_ws("driver_number").alias("driver_number"),
                    "received_at", "position", "in_pit")
            .repartition(shares(feed), "poll_id").groupBy(*CAR_POLL).agg(pick)
            .select(*CAR_POLL, (-F.col("_row._minus")).alias("position"), "_row.in_pit"))


def position_changes(feed: DataFrame, status: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per race, places gained and lost between each car's consecutive live
    polls. Pairs with a row in the pits don't count."""
    polls = live_polls(status).select("poll_id", "polled_at")
    car = Window.partitionBy("session_key", "driver_number").orderBy("polled_at", "poll_id")
    moved = F.when(~F.col("in_pit") & ~F.lag("in_pit").over(car),
                   F.lag("position").over(car) - F.col("position"))
    return (race_places(feed, sessions).join(polls, "poll_id").withColumn("_gain", moved)
            .groupBy("session_key", "driver_number")
            .agg(F.sum(F.greatest("_gain", F.lit(0))).alias("_up"),
                 F.sum(F.greatest(-F.col("_gain"), F.lit(0))).alias("_down"))
            .groupBy("session_key")
            .agg(F.count(F.lit(1)).alias("cars"), F.sum("_up").alias("overtakes"),
                 F.sum("_down").alias("places_lost")))


def position_changes_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overtakes per race, counted from the live feed."""
    t = Tables(spark, tables_dir)
    return position_changes(t.live_timing, t.session_status, t.sessions)


def forecast_distance(places: DataFrame, polls: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per poll and model version, the mean distance between forecast and live
    place, and whether both have the same leader. ``polls`` holds live polls.

    A poll's field and a forecast of a race are one row each, so the join makes
    just the rows of the result."""
    fields = (places.filter(F.col("driver_number").isNotNull())
              .join(polls.select("poll_id", "polled_at"), "poll_id")
              .groupBy("session_key", "poll_id")
              .agg(F.max("polled_at").alias("polled_at"),
                   F.collect_list(F.struct("driver_number", "position")).alias("_field")))
    scores = (snapshot.filter(F.col("score").isNotNull() & F.col("driver_number").isNotNull())
              .groupBy(*MODEL_RACE)
              .agg(F.map_from_entries(F.collect_list(F.struct("driver_number", "score")))
                   .alias("_scores")))
    matched = F.filter(F.transform("_field", lambda car: F.struct(
        F.col("_scores")[car["driver_number"]].alias("score"), car["position"].alias("position"),
        car["driver_number"].alias("driver"))), lambda car: car["score"].isNotNull())
    first = lambda c: F.array_min(F.transform("_cars", lambda car: F.struct(
        car[c].alias("place"), car["driver"].alias("driver"))))["driver"]
    distance = F.aggregate("_cars", F.lit(0.0), lambda total, car: total + F.abs(
        car["score"] - car["position"]))
    return (fields.join(scores, "session_key").withColumn("_cars", matched)
            .filter(F.size("_cars") > 0)
            .select("session_key", "poll_id", "model_name", "model_version", "polled_at",
                    F.size("_cars").cast("long").alias("cars"),
                    (distance / F.size("_cars")).alias("mae"),
                    (first("score") == first("position")).alias("leader_hit")))


_RACE_PLACES_SQL = r"""
SELECT DISTINCT ON (l.session_key, l.poll_id, driver) l.session_key, l.poll_id, s.polled_at,
       regexp_replace(l.driver_number, '^\s+|\s+$', '', 'g') AS driver, l.position,
       coalesce(l.in_pit, false) AS in_pit
FROM live_timing l JOIN session_status s USING (poll_id)
JOIN sessions r ON r.session_key = l.session_key AND r.session_type = 'R'
WHERE lower(regexp_replace(s.status, '^\s+|\s+$', '', 'g')) = 'ongoing' AND l.position IS NOT NULL
ORDER BY l.session_key, l.poll_id, driver, l.received_at DESC NULLS LAST, l.position,
         coalesce(l.in_pit, false) DESC
"""

POSITION_CHANGES_SQL = f"""
WITH c AS (
  SELECT session_key, driver,
         CASE WHEN NOT in_pit AND NOT lag(in_pit) OVER w
              THEN lag(position) OVER w - position END AS gain
  FROM ({_RACE_PLACES_SQL})
  WINDOW w AS (PARTITION BY session_key, driver ORDER BY polled_at, poll_id)
)
SELECT session_key, count(DISTINCT driver) AS cars,
       coalesce(sum(gain) FILTER (WHERE gain > 0), 0)::BIGINT AS overtakes,
       coalesce(-sum(gain) FILTER (WHERE gain < 0), 0)::BIGINT AS places_lost
FROM c GROUP BY 1
"""

LIVE_FORECAST_TRACKING_SQL = rf"""
WITH f AS (
  SELECT DISTINCT ON (f.model_name, f.model_version, f.session_key, driver)
         f.model_name, f.model_version, f.session_key,
         regexp_replace(f.driver_number, '^\s+|\s+$', '', 'g') AS driver, f.predicted_score AS score
  FROM forecasts f JOIN sessions s USING (session_key) WHERE f.made_at <= s.start_time
  ORDER BY f.model_name, f.model_version, f.session_key, driver, f.made_at DESC, f.forecast_id DESC
)
SELECT p.session_key, p.poll_id, f.model_name, f.model_version, max(p.polled_at) AS polled_at,
       count(*) AS cars, avg(abs(f.score - p.position)) AS mae,
       first(p.driver ORDER BY f.score, p.driver) = first(p.driver ORDER BY p.position, p.driver)
         AS leader_hit
FROM ({_RACE_PLACES_SQL}) p JOIN f ON p.session_key = f.session_key AND p.driver = f.driver
WHERE isfinite(f.score)
GROUP BY 1, 2, 3, 4
"""
