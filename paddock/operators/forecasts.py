"""Stored race forecasts: freezing, ranking, scoring against results.

The snapshot is one aggregate per model, version, race and car (merged
map-side), so no single race or model concentrates in one task; the ranking
windows after it work on one row per car and model version of a race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import finite_or_null, strip_ws
from paddock.sources.outputs import output_path, publish
from paddock.sources.results import race_results, session_calendar
from paddock.sources.tables import Tables

MODEL_RACE = ["model_name", "model_version", "session_key"]
SNAPSHOT_COLUMNS = MODEL_RACE + ["driver_number", "forecast_id", "score", "made_at"]
REPORT_COLUMNS = MODEL_RACE + ["season", "round", "event_name", "n_drivers", "mae",
                               "accuracy_pct", "overall_accuracy_pct", "winner_pct",
                               "top3_pct", "top10_pct"]


def _with_start(forecasts: DataFrame, sessions: DataFrame) -> DataFrame:
    return (forecasts.join(sessions.select("session_key", "start_time"), "session_key")
            .withColumn("driver_number", strip_ws("driver_number")))


def forecast_snapshot_of(forecasts: DataFrame, sessions: DataFrame) -> DataFrame:
    """The score each model version held for each car at race start.

    Among submissions made at or before the session start the latest wins,
    then the larger ``forecast_id``. NaN and infinite scores become null.
    """
    rows = _with_start(forecasts, sessions).filter(F.col("made_at") <= F.col("start_time"))
    # The largest (made_at, forecast_id) per car is the submission kept.
    pick = F.max(F.struct("made_at", "forecast_id", "predicted_score")).alias("_row")
    return (rows.groupBy(*MODEL_RACE, "driver_number").agg(pick)
            .select(*MODEL_RACE, "driver_number", "_row.*")
            .withColumn("score", finite_or_null("predicted_score"))
            .select(*SNAPSHOT_COLUMNS))


def late_forecasts(forecasts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Submissions made after their race started (kept apart, never scored)."""
    return (_with_start(forecasts, sessions)
            .filter(F.col("made_at") > F.col("start_time")))


def forecast_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast per model version, race and car as held at race start."""
    t = Tables(spark, tables_dir)
    return forecast_snapshot_of(t.forecasts, t.sessions)


def rank_forecasts(snapshot: DataFrame) -> DataFrame:
    """Predicted positions 1..n by ascending score; cars without a score last,
    with a null rank."""
    w = Window.partitionBy(*MODEL_RACE).orderBy(F.col("score").asc_nulls_last(), "driver_number")
    return snapshot.select(
        *MODEL_RACE, "driver_number", "score",
        F.when(F.col("score").isNotNull(), F.row_number().over(w)).alias("predicted_rank"))


def forecast_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's race scores turned into predicted finishing positions."""
    return rank_forecasts(forecast_snapshot(spark, tables_dir))


def matched_rows(snapshot: DataFrame, results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Scored forecast rows joined to the current race classification, with
    predicted and actual rank within each model version's race."""
    actual = (race_results(results, sessions).filter(F.col("position").isNotNull())
              .select("session_key", "driver_number", "position"))
    return ranked(snapshot.filter(F.col("score").isNotNull())
                  .join(actual, ["session_key", "driver_number"]))


def ranked(rows: DataFrame, race_cols: list[str] = MODEL_RACE) -> DataFrame:
    """Add each car's predicted and actual rank within its race."""
    race = Window.partitionBy(*race_cols)
    return (rows
            .withColumn("pred_rank", F.row_number().over(race.orderBy("score", "driver_number")))
            .withColumn("act_rank", F.row_number().over(race.orderBy("position", "driver_number"))))


def race_metrics(matched: DataFrame, race_cols: list[str] = MODEL_RACE) -> DataFrame:
    """Per race: cars, MAE, accuracy, winner, top-3 and top-10 hits."""
    both = lambda k: F.count(F.when((F.col("pred_rank") <= k) & (F.col("act_rank") <= k), 1))
    agg = matched.groupBy(*race_cols).agg(
        F.count(F.lit(1)).alias("n_drivers"),
        F.avg(F.abs(F.col("score") - F.col("position"))).alias("mae"),
        F.max(F.when((F.col("pred_rank") == 1) & (F.col("act_rank") == 1), 100.0)
              .otherwise(0.0)).alias("winner_pct"),
        both(3).alias("_top3"), both(10).alias("_top10"))
    n = F.col("n_drivers")
    acc = (1 - F.col("mae") / 20) * 100
    return (agg.withColumn("accuracy_pct", acc)
            .withColumn("overall_accuracy_pct", F.greatest(F.lit(0.0), acc))
            .withColumn("top3_pct", 100.0 * F.col("_top3") / F.least(F.lit(3), n))
            .withColumn("top10_pct", 100.0 * F.col("_top10") / F.least(F.lit(10), n))
            .drop("_top3", "_top10"))


def race_report(matched: DataFrame, calendar: DataFrame) -> DataFrame:
    """The metrics of each model version's race, with season, round and event."""
    return (race_metrics(matched)
            .join(calendar.select("session_key", "season", "round", "event_name"), "session_key")
            .select(*REPORT_COLUMNS))


def forecast_report_of(t: Tables) -> DataFrame:
    snap = forecast_snapshot_of(t.forecasts, t.sessions)
    return race_report(matched_rows(snap, t.results, t.sessions),
                       session_calendar(t.sessions, t.meetings))


def forecast_race_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submitted race forecast scored against the official result."""
    return publish(forecast_report_of(Tables(spark, tables_dir)), write_report,
                   output_path(spark, tables_dir, "race_report"))


def write_report(report: DataFrame, path: str) -> None:
    """Per-race report, partitioned by season."""
    report.write.mode("overwrite").partitionBy("season").parquet(path)


SUMMARY_METRICS = [("MAE", "mae"), ("Accuracy(%)", "accuracy_pct"), ("Top3(%)", "top3_pct"),
                   ("Top10(%)", "top10_pct"), ("Winner(%)", "winner_pct")]


def season_summary(report: DataFrame, calendar: DataFrame) -> DataFrame:
    """Unweighted season means of the report metrics, one row per metric."""
    rows = report.join(calendar.select("session_key", "series"), "session_key")
    long = rows.unpivot([*MODEL_RACE, "series", "season"],
                        [c for _, c in SUMMARY_METRICS], "metric", "value")
    names = F.create_map(*[x for name, c in SUMMARY_METRICS for x in (F.lit(c), F.lit(name))])
    return (long.withColumn("metric", names[F.col("metric")])
            .groupBy("model_name", "model_version", "series", "season", "metric")
            .agg(F.avg("value").alias("average"), F.count(F.lit(1)).alias("races")))


def forecast_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season averages of the per-race forecast report, in long form."""
    t = Tables(spark, tables_dir)
    summary = season_summary(forecast_report_of(t), session_calendar(t.sessions, t.meetings))
    return publish(summary, write_summary, output_path(spark, tables_dir, "race_report"))


def write_summary(summary: DataFrame, report_path: str) -> None:
    """Write the summary beside the per-race report."""
    summary.write.mode("overwrite").parquet(report_path.rstrip("/") + "_season_summary")


def top_k(matched: DataFrame, k: int = 3) -> DataFrame:
    """The k best-placed cars of each forecast with their actual finish."""
    return matched.filter(F.col("pred_rank") <= k).select(
        *MODEL_RACE, "driver_number", F.col("pred_rank").alias("predicted_rank"), "score",
        F.col("position").alias("actual_position"),
        (F.col("act_rank") <= k).alias("in_actual_top_k"))


def forecast_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top-k of each model's race forecast with the actual top-k overlap."""
    t = Tables(spark, tables_dir)
    snap = forecast_snapshot_of(t.forecasts, t.sessions)
    return top_k(matched_rows(snap, t.results, t.sessions), k)


def coverage(snapshot: DataFrame, results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Whether each model version's race forecast can be scored."""
    cur = (race_results(results, sessions).select("session_key", "driver_number").distinct())
    per_race = cur.groupBy("session_key").agg(F.count(F.lit(1)).alias("_result_drivers"))
    flagged = snapshot.join(cur.withColumn("_hit", F.lit(True)),
                            ["session_key", "driver_number"], "left")
    agg = flagged.groupBy(*MODEL_RACE).agg(
        F.countDistinct("driver_number").alias("forecast_drivers"),
        F.countDistinct(F.when(F.col("_hit"), F.col("driver_number"))).alias("matched"))
    out = agg.join(per_race, "session_key", "left")
    has = F.col("_result_drivers").isNotNull()
    return out.select(
        *MODEL_RACE, has.alias("has_result"), "forecast_drivers", "matched",
        (F.col("forecast_drivers") - F.col("matched")).alias("forecast_only"),
        (F.coalesce(F.col("_result_drivers"), F.lit(0)) - F.col("matched")).alias("result_only"),
        F.when(~has, "no_result").when(F.col("matched") == 0, "no_shared_driver")
        .otherwise("ok").alias("status"))


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version and race: can the forecast be scored?"""
    t = Tables(spark, tables_dir)
    return coverage(forecast_snapshot_of(t.forecasts, t.sessions), t.results, t.sessions)


def accuracy_by_circuit(report: DataFrame, calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    """Forecast quality per model version and venue, with the venue's
    overtaking scale. ``circuits`` is a fixed dimension and is broadcast."""
    venue = F.broadcast(circuits.select("circuit_id", "overtake_scale"))
    return (report.join(calendar.select("session_key", "circuit_id"), "session_key")
            .groupBy("model_name", "model_version", "circuit_id")
            .agg(F.count(F.lit(1)).alias("races"), F.avg("mae").alias("mean_mae"),
                 F.avg("winner_pct").alias("mean_winner_pct"),
                 F.avg("top3_pct").alias("mean_top3_pct"))
            .join(venue, "circuit_id", "left")
            .select("model_name", "model_version", "circuit_id", "overtake_scale", "races",
                    "mean_mae", "mean_winner_pct", "mean_top3_pct"))


def forecast_accuracy_by_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean race error and winner rate per model version and circuit."""
    t = Tables(spark, tables_dir)
    return accuracy_by_circuit(forecast_report_of(t), session_calendar(t.sessions, t.meetings),
                               t.circuits)


def latest_version(snapshot: DataFrame, model_name: str) -> DataFrame:
    """Rows of the newest version of one model per race."""
    rows = snapshot.filter(F.col("model_name") == model_name)
    newest = F.max("model_version").over(Window.partitionBy("session_key"))
    return rows.withColumn("_v", newest).filter(F.col("model_version") == F.col("_v")).drop("_v")


def blend(snapshot: DataFrame, network_model: str = "hybrid_net",
          tree_model: str = "circuit_ensemble", alpha: float = 0.5) -> DataFrame:
    """alpha x network + (1 - alpha) x trees; a model without a score for a
    car leaves the other's score as the blend."""
    net = latest_version(snapshot, network_model).select(
        "session_key", "driver_number", F.col("score").alias("network_score"))
    tree = latest_version(snapshot, tree_model).select(
        "session_key", "driver_number", F.col("score").alias("tree_score"))
    rows = net.join(tree, ["session_key", "driver_number"], "full")
    n, t = F.col("network_score"), F.col("tree_score")
    blended = (F.when(n.isNotNull() & t.isNotNull(), F.lit(alpha) * n + F.lit(1 - alpha) * t)
               .otherwise(F.coalesce(n, t)))
    rows = rows.withColumn("blended", blended)
    w = Window.partitionBy("session_key").orderBy(F.col("blended").asc_nulls_last(),
                                                  "driver_number")
    return rows.withColumn("blended_rank",
                           F.when(F.col("blended").isNotNull(), F.row_number().over(w)))


def forecast_blend(spark: SparkSession, tables_dir: str, network_model: str = "hybrid_net",
                   tree_model: str = "circuit_ensemble", alpha: float = 0.5) -> DataFrame:
    """Network and tree forecasts of each race blended into one score."""
    t = Tables(spark, tables_dir)
    return blend(forecast_snapshot_of(t.forecasts, t.sessions), network_model, tree_model, alpha)


def soft_targets(snapshot: DataFrame, results: DataFrame, sessions: DataFrame,
                 model_name: str = "hybrid_net", model_version: int | None = None,
                 alpha: float = 1.0) -> DataFrame:
    """(1 - alpha) x stored score + alpha x true finish, per race and car.

    Without ``model_version`` the newest version of the model per race is used.
    """
    rows = (latest_version(snapshot, model_name) if model_version is None else
            snapshot.filter((F.col("model_name") == model_name)
                            & (F.col("model_version") == model_version)))
    actual = (race_results(results, sessions).filter(F.col("position").isNotNull())
              .select("session_key", "driver_number", "position"))
    return (rows.filter(F.col("score").isNotNull())
            .join(actual, ["session_key", "driver_number"])
            .select("session_key", "driver_number", "score", "position",
                    F.lit(float(alpha)).alias("alpha"),
                    ((1 - F.lit(float(alpha))) * F.col("score")
                     + F.lit(float(alpha)) * F.col("position")).alias("target")))


def soft_update_targets(spark: SparkSession, tables_dir: str, model_name: str = "hybrid_net",
                        model_version: int | None = None, alpha: float = 1.0) -> DataFrame:
    """Update targets blending stored forecasts with true finishes."""
    t = Tables(spark, tables_dir)
    return soft_targets(forecast_snapshot_of(t.forecasts, t.sessions), t.results, t.sessions,
                        model_name, model_version, alpha)


UPDATE_LOG_SCHEMA = "season int, event_name string, model_type string"


def candidates(snapshot: DataFrame, results: DataFrame, sessions: DataFrame,
               meetings: DataFrame, update_log: DataFrame, model_name: str = "hybrid_net"
               ) -> DataFrame:
    """Races with a current classification and a stored forecast of
    ``model_name`` that the update log does not list under any model type, with
    the cars that have both a finish and a score of any model version."""
    cur = race_results(results, sessions)
    per_race = cur.groupBy("session_key").agg(F.max("revision").alias("latest_revision"))
    fc = snapshot.filter(F.col("model_name") == model_name)
    matched = (fc.filter(F.col("score").isNotNull())
               .join(cur.filter(F.col("position").isNotNull())
                     .select("session_key", "driver_number"), ["session_key", "driver_number"])
               .groupBy("session_key").agg(F.countDistinct("driver_number").alias("matched_drivers")))
    cal = session_calendar(sessions, meetings).select("session_key", "season", "event_name")
    logged = update_log.select("season", "event_name").distinct()
    return (per_race.join(fc.select("session_key").distinct(), "session_key", "left_semi")
            .join(cal, "session_key")
            .join(logged, ["season", "event_name"], "left_anti")
            .join(matched, "session_key", "left")
            .select("session_key", "season", "event_name", "latest_revision",
                    F.coalesce(F.col("matched_drivers"), F.lit(0)).alias("matched_drivers")))


def update_candidates(spark: SparkSession, tables_dir: str, update_log: DataFrame | None = None
                      ) -> DataFrame:
    """Races ready for a post-race model update."""
    t = Tables(spark, tables_dir)
    if update_log is None:
        update_log = spark.createDataFrame([], UPDATE_LOG_SCHEMA)
    return candidates(forecast_snapshot_of(t.forecasts, t.sessions), t.results, t.sessions,
                      t.meetings, update_log)


# DuckDB reference for the forecast snapshot; the evaluation queries build on it.
FORECAST_SNAPSHOT_SQL = r"""
SELECT model_name, model_version, session_key, driver_number, forecast_id,
       CASE WHEN isnan(predicted_score) OR isinf(predicted_score) THEN NULL
            ELSE predicted_score END AS score, made_at
FROM (
  SELECT f.forecast_id, f.model_name, f.model_version, f.session_key,
         regexp_replace(f.driver_number, '^\s+|\s+$', '', 'g') AS driver_number,
         f.predicted_score, f.made_at,
         row_number() OVER (PARTITION BY f.model_name, f.model_version, f.session_key,
                                         regexp_replace(f.driver_number, '^\s+|\s+$', '', 'g')
                            ORDER BY f.made_at DESC, f.forecast_id DESC) AS rn
  FROM forecasts f JOIN sessions s USING (session_key)
  WHERE f.made_at <= s.start_time
)
WHERE rn = 1
"""

RACE_RESULTS_SQL = r"""
SELECT DISTINCT ON (r.session_key, r.driver_id) r.session_key, r.driver_id,
       regexp_replace(r.driver_number, '^\s+|\s+$', '', 'g') AS driver_number,
       r.position, r.revision
FROM results r JOIN sessions s USING (session_key)
WHERE s.session_type = 'R'
  AND r.revision = (SELECT max(revision) FROM results r2 WHERE r2.session_key = r.session_key)
"""

FORECAST_RANKS_SQL = f"""
SELECT model_name, model_version, session_key, driver_number, score,
       CASE WHEN score IS NOT NULL THEN row_number() OVER (
         PARTITION BY model_name, model_version, session_key
         ORDER BY score ASC NULLS LAST, driver_number) END AS predicted_rank
FROM ({FORECAST_SNAPSHOT_SQL})
"""

MATCHED_FORECASTS_SQL = f"""
SELECT f.*, r.position,
       row_number() OVER (PARTITION BY model_name, model_version, f.session_key
                          ORDER BY score, f.driver_number) AS pred_rank,
       row_number() OVER (PARTITION BY model_name, model_version, f.session_key
                          ORDER BY r.position, f.driver_number) AS act_rank
FROM ({FORECAST_SNAPSHOT_SQL}) f
JOIN ({RACE_RESULTS_SQL}) r ON f.session_key = r.session_key AND f.driver_number = r.driver_number
WHERE f.score IS NOT NULL AND r.position IS NOT NULL
"""

FORECAST_RACE_REPORT_SQL = f"""
WITH a AS (
  SELECT model_name, model_version, session_key, count(*) AS n_drivers,
         avg(abs(score - position)) AS mae,
         max(CASE WHEN pred_rank = 1 AND act_rank = 1 THEN 100.0 ELSE 0.0 END) AS winner_pct,
         count(*) FILTER (WHERE pred_rank <= 3 AND act_rank <= 3) AS t3,
         count(*) FILTER (WHERE pred_rank <= 10 AND act_rank <= 10) AS t10
  FROM ({MATCHED_FORECASTS_SQL}) GROUP BY ALL
)
SELECT model_name, model_version, a.session_key, m.season, m.round, m.event_name, n_drivers, mae,
       (1 - mae / 20) * 100 AS accuracy_pct, greatest(0, (1 - mae / 20) * 100) AS overall_accuracy_pct,
       winner_pct, 100.0 * t3 / least(3, n_drivers) AS top3_pct,
       100.0 * t10 / least(10, n_drivers) AS top10_pct
FROM a JOIN sessions s ON a.session_key = s.session_key JOIN meetings m USING (meeting_key)
"""

FORECAST_SEASON_SUMMARY_SQL = f"""
WITH r AS (
  SELECT rep.*, m.series FROM ({FORECAST_RACE_REPORT_SQL}) rep
  JOIN sessions s USING (session_key) JOIN meetings m USING (meeting_key)
), l AS (
  SELECT model_name, model_version, series, season, 'MAE' AS metric, mae AS v FROM r
  UNION ALL SELECT model_name, model_version, series, season, 'Accuracy(%)', accuracy_pct FROM r
  UNION ALL SELECT model_name, model_version, series, season, 'Top3(%)', top3_pct FROM r
  UNION ALL SELECT model_name, model_version, series, season, 'Top10(%)', top10_pct FROM r
  UNION ALL SELECT model_name, model_version, series, season, 'Winner(%)', winner_pct FROM r
)
SELECT model_name, model_version, series, season, metric, avg(v) AS average, count(*) AS races
FROM l GROUP BY ALL
"""

FORECAST_TOP_K_SQL = f"""
SELECT model_name, model_version, session_key, driver_number, pred_rank AS predicted_rank, score,
       position AS actual_position, act_rank <= 3 AS in_actual_top_k
FROM ({MATCHED_FORECASTS_SQL}) WHERE pred_rank <= 3
"""

FORECAST_COVERAGE_SQL = f"""
WITH cur AS (SELECT DISTINCT session_key, driver_number FROM ({RACE_RESULTS_SQL})),
pr AS (SELECT session_key, count(*) AS n FROM cur GROUP BY 1),
a AS (
  SELECT f.model_name, f.model_version, f.session_key,
         count(DISTINCT f.driver_number) AS forecast_drivers,
         count(DISTINCT c.driver_number) AS matched
  FROM ({FORECAST_SNAPSHOT_SQL}) f
  LEFT JOIN cur c ON f.session_key = c.session_key AND f.driver_number = c.driver_number
  GROUP BY ALL
)
SELECT model_name, model_version, a.session_key, pr.n IS NOT NULL AS has_result,
       forecast_drivers, matched, forecast_drivers - matched AS forecast_only,
       coalesce(pr.n, 0) - matched AS result_only,
       CASE WHEN pr.n IS NULL THEN 'no_result' WHEN matched = 0 THEN 'no_shared_driver'
            ELSE 'ok' END AS status
FROM a LEFT JOIN pr USING (session_key)
"""

FORECAST_ACCURACY_BY_CIRCUIT_SQL = f"""
SELECT model_name, model_version, m.circuit_id, c.overtake_scale, count(*) AS races,
       avg(mae) AS mean_mae, avg(winner_pct) AS mean_winner_pct, avg(top3_pct) AS mean_top3_pct
FROM ({FORECAST_RACE_REPORT_SQL}) r JOIN sessions s USING (session_key)
JOIN meetings m USING (meeting_key) LEFT JOIN circuits c ON c.circuit_id = m.circuit_id
GROUP BY ALL
"""

FORECAST_BLEND_SQL = f"""
WITH f AS ({FORECAST_SNAPSHOT_SQL}),
v AS (SELECT *, max(model_version) OVER (PARTITION BY model_name, session_key) AS mv FROM f),
n AS (SELECT session_key, driver_number, score FROM v
      WHERE model_name = 'hybrid_net' AND model_version = mv),
t AS (SELECT session_key, driver_number, score FROM v
      WHERE model_name = 'circuit_ensemble' AND model_version = mv),
b AS (
  SELECT coalesce(n.session_key, t.session_key) AS session_key,
         coalesce(n.driver_number, t.driver_number) AS driver_number,
         n.score AS network_score, t.score AS tree_score,
         CASE WHEN n.score IS NOT NULL AND t.score IS NOT NULL THEN 0.5 * n.score + 0.5 * t.score
              ELSE coalesce(n.score, t.score) END AS blended
  FROM n FULL JOIN t ON n.session_key = t.session_key AND n.driver_number = t.driver_number
)
SELECT *, CASE WHEN blended IS NOT NULL THEN row_number() OVER (
            PARTITION BY session_key ORDER BY blended ASC NULLS LAST, driver_number) END
          AS blended_rank
FROM b
"""

SOFT_UPDATE_TARGETS_SQL = f"""
WITH f AS ({FORECAST_SNAPSHOT_SQL}),
v AS (SELECT *, max(model_version) OVER (PARTITION BY session_key) AS mv FROM f
      WHERE model_name = 'hybrid_net')
SELECT v.session_key, v.driver_number, v.score, r.position, 1.0 AS alpha,
       0.0 * v.score + 1.0 * r.position AS target
FROM v JOIN ({RACE_RESULTS_SQL}) r
  ON v.session_key = r.session_key AND v.driver_number = r.driver_number
WHERE v.model_version = v.mv AND v.score IS NOT NULL AND r.position IS NOT NULL
"""

UPDATE_CANDIDATES_SQL = f"""
WITH f AS ({FORECAST_SNAPSHOT_SQL}),
fc AS (SELECT * FROM f WHERE model_name = 'hybrid_net'),
cur AS ({RACE_RESULTS_SQL}),
pr AS (SELECT session_key, max(revision) AS latest_revision FROM cur GROUP BY 1),
mt AS (SELECT fc.session_key, count(DISTINCT fc.driver_number) AS matched_drivers
       FROM fc JOIN cur ON fc.session_key = cur.session_key AND fc.driver_number = cur.driver_number
       WHERE fc.score IS NOT NULL AND cur.position IS NOT NULL GROUP BY 1)
SELECT pr.session_key, m.season, m.event_name, pr.latest_revision,
       coalesce(mt.matched_drivers, 0) AS matched_drivers
FROM pr JOIN sessions s USING (session_key) JOIN meetings m USING (meeting_key)
LEFT JOIN mt ON mt.session_key = pr.session_key
WHERE pr.session_key IN (SELECT session_key FROM fc)
"""


def late_forecast_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side table of forecast submissions made after their race started."""
    t = Tables(spark, tables_dir)
    return late_forecasts(t.forecasts, t.sessions).select(
        "forecast_id", "model_name", "model_version", "session_key", "driver_number",
        "predicted_score", "made_at", "start_time")

LATE_FORECAST_SUBMISSIONS_SQL = r"""
SELECT f.forecast_id, f.model_name, f.model_version, f.session_key,
       regexp_replace(f.driver_number, '^\s+|\s+$', '', 'g') AS driver_number,
       f.predicted_score, f.made_at, s.start_time
FROM forecasts f JOIN sessions s USING (session_key)
WHERE f.made_at > s.start_time
"""
