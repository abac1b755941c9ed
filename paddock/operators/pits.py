"""Time lost in pit stops, per car and per team of a race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.laps import CLEAN_LAPS_SQL, race_laps
from paddock.sources.results import CURRENT_RESULTS_SQL, race_results
from paddock.sources.tables import Tables

CAR = ["session_key", "driver_number"]


def pit_losses(laps: DataFrame, results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per race and car, the seconds its stops cost against its median lap.

    A stop is a lap that ends in the pits followed by the lap that leaves
    them. It costs both laps' time minus twice the car's median free lap, and
    can't be measured when one of the three is missing. Windows hold one
    car's laps or one race's field.
    """
    clean = race_laps(laps, sessions)
    car = Window.partitionBy(*CAR).orderBy("lap_number")
    follows = F.lead("lap_number").over(car) == F.col("lap_number") + 1
    rows = clean.select(
        *CAR, "lap_time_s", (F.col("pit_in") | F.col("pit_out")).alias("_pit"),
        (F.col("pit_in") & follows & F.lead("pit_out").over(car)).alias("_stop"),
        (F.col("lap_time_s") + F.lead("lap_time_s").over(car)).alias("_both"))
    per_car = rows.groupBy(*CAR).agg(
        F.count(F.when(F.col("_stop"), 1)).alias("stops"),
        F.count(F.when(F.col("_stop"), F.col("_both"))).alias("_timed"),
        F.sum(F.when(F.col("_stop"), F.col("_both"))).alias("_sum"),
        F.median(F.when(~F.col("_pit"), F.col("lap_time_s"))).alias("median_lap_s"))
    measured = F.when(F.col("median_lap_s").isNotNull(), F.col("_timed")).otherwise(F.lit(0))
    lost = (F.when(F.col("stops") == 0, F.lit(0.0))
            .when(measured > 0, F.col("_sum") - 2 * F.col("median_lap_s") * F.col("_timed")))
    teams = (race_results(results, sessions).groupBy(*CAR)
             .agg(F.min_by("constructor", "driver_id").alias("constructor")))
    team = Window.partitionBy("session_key", "constructor")
    return (per_car.withColumn("measured_stops", measured).withColumn("lost_s", lost)
            .join(teams, CAR, "left")
            .select(*CAR, "constructor", "stops", "measured_stops", "median_lap_s", "lost_s",
                    F.when(F.col("constructor").isNotNull(), F.sum("lost_s").over(team))
                    .alias("team_lost_s")))


def pit_stop_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each car and each team lost in the pits, per race."""
    t = Tables(spark, tables_dir)
    return pit_losses(t.laps, t.results, t.sessions)


PIT_STOP_LOSS_SQL = f"""
WITH l AS (
  SELECT c.session_key, c.driver_number, c.lap_number, c.lap_time_s, c.pit_in, c.pit_out
  FROM ({CLEAN_LAPS_SQL}) c JOIN sessions s USING (session_key) WHERE s.session_type = 'R'
), m AS (
  SELECT session_key, driver_number,
         median(lap_time_s) FILTER (WHERE NOT pit_in AND NOT pit_out) AS median_lap_s
  FROM l GROUP BY 1, 2
), p AS (
  SELECT a.session_key, a.driver_number, count(*) AS stops,
         count(a.lap_time_s + b.lap_time_s - 2 * m.median_lap_s) AS measured_stops,
         sum(a.lap_time_s + b.lap_time_s - 2 * m.median_lap_s) AS loss
  FROM l a JOIN l b ON a.session_key = b.session_key AND a.driver_number = b.driver_number
                   AND b.lap_number = a.lap_number + 1 AND a.pit_in AND b.pit_out
  JOIN m ON m.session_key = a.session_key AND m.driver_number = a.driver_number
  GROUP BY 1, 2
), t AS (
  SELECT session_key, driver_number, arg_min(constructor, driver_id) AS constructor
  FROM ({CURRENT_RESULTS_SQL}) GROUP BY 1, 2
), c AS (
  SELECT session_key, driver_number, constructor, coalesce(stops, 0) AS stops,
         coalesce(measured_stops, 0) AS measured_stops, median_lap_s,
         CASE WHEN stops IS NULL THEN 0.0 ELSE loss END AS lost_s
  FROM m LEFT JOIN p USING (session_key, driver_number)
  LEFT JOIN t USING (session_key, driver_number)
)
SELECT *, CASE WHEN constructor IS NOT NULL
               THEN sum(lost_s) OVER (PARTITION BY session_key, constructor) END AS team_lost_s
FROM c
"""
