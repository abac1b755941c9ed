"""Official classifications: the current revision of every session.

Stewards can re-issue a whole classification; a later revision replaces every
row of its session. Each session's newest revision is found by an aggregate
(combined map-side) and joined back; exact repeats collapse map-side too, so
neither a heavily repeated row nor a large session lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import strip_ws
from paddock.session import path_exists, work_dir
from paddock.sources.outputs import output_path
from paddock.sources.tables import Tables

CLASSIFIED_TYPES = ["Q", "S", "R"]

RESULT_COLUMNS = ["session_key", "driver_id", "series", "season", "round", "session_type",
                  "driver_number", "driver_code", "constructor", "finish_position",
                  "classified_position", "grid", "points", "status", "revision"]


def current_results(results: DataFrame) -> DataFrame:
    """Rows of each session's highest revision, exact repeats once, with
    trimmed car number and upper-cased code."""
    newest = results.groupBy("session_key").agg(F.max("revision").alias("revision"))
    return (results.distinct().join(newest, ["session_key", "revision"], "left_semi")
            .dropDuplicates(["session_key", "driver_id", "revision"])
            .withColumn("driver_number", strip_ws("driver_number"))
            .withColumn("driver_code", F.upper(strip_ws("driver_code"))))


def session_calendar(sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Session key to series, season, round, event and circuit."""
    return sessions.join(
        meetings.select("meeting_key", "series", "season", "round", "event_name", "circuit_id",
                        "event_date"),
        "meeting_key")


def load_results(results: DataFrame, sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Current classification of every Q, S and R session with its calendar keys."""
    cal = session_calendar(sessions, meetings).filter(F.col("session_type").isin(CLASSIFIED_TYPES))
    cur = current_results(results.join(cal.select("session_key"), "session_key", "left_semi"))
    return (cur.join(cal.select("session_key", "series", "season", "round", "session_type"),
                     "session_key")
            .withColumnRenamed("position", "finish_position")
            .select(*RESULT_COLUMNS))


def results_quarantine(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Result rows that cannot be landed, with the reason."""
    sess = sessions.select("session_key", "session_type")
    joined = results.join(sess, "session_key", "left")
    return (joined.filter(F.col("session_type").isNull() |
                          ~F.col("session_type").isin(CLASSIFIED_TYPES))
            .withColumn("reason", F.when(F.col("session_type").isNull(), "unknown_session")
                        .otherwise("not_classified_session"))
            .drop("session_type"))


def results_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current results table of the archive in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    rows = load_results(t.results, t.sessions, t.meetings).persist()
    upsert_results(spark, rows, output_path(spark, tables_dir, "results"))
    return rows


def upsert_results(spark: SparkSession, incoming: DataFrame, target: str) -> None:
    """Merge a landed batch into the results table at ``target``.

    A session's rows are replaced only by a batch holding an equal or newer
    revision of that session; other sessions are untouched. Only the affected
    season/round partitions are rewritten, so a rerun or a restart after a
    failed write converges to the same table.
    """
    if not path_exists(spark, target):
        (incoming.write.mode("overwrite").partitionBy("season", "round").parquet(target))
        return
    # A first load without rows leaves a folder without files.
    existing = spark.read.schema(incoming.select(*RESULT_COLUMNS).schema).parquet(target)
    touched = incoming.select("season", "round").distinct()
    scope = existing.join(touched, ["season", "round"], "left_semi").select(*RESULT_COLUMNS)
    merged = scope.unionByName(incoming.select(*RESULT_COLUMNS))
    newest = merged.groupBy("session_key").agg(F.max("revision").alias("revision"))
    merged = (merged.join(newest, ["session_key", "revision"], "left_semi")
              .dropDuplicates(["session_key", "driver_id"]))
    # Materialise (in the shared checkpoint folder) before overwriting the
    # partitions it was read from.
    work_dir(spark)
    merged = merged.checkpoint(eager=True)
    (merged.select(*RESULT_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("season", "round").parquet(target))


def race_results(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Current classification of race sessions only."""
    races = sessions.filter(F.col("session_type") == "R").select("session_key")
    return current_results(results.join(races, "session_key", "left_semi"))


def grid_delta(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Places gained from grid to finish for classified finishers that started
    from a grid slot."""
    cur = race_results(results, sessions)
    return (cur.filter(F.col("position").isNotNull() & (F.col("grid") > 0))
            .select("session_key", "driver_id", "grid", "position",
                    (F.col("grid") - F.col("position")).alias("gained")))


def grid_to_finish_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained or lost between grid and finish, per race and driver."""
    t = Tables(spark, tables_dir)
    return grid_delta(t.results, t.sessions)


def revision_changes(results: DataFrame) -> DataFrame:
    """Drivers whose classification differs between a session's first and
    latest revision (or who appear in only one of them)."""
    bounds = (results.groupBy("session_key")
              .agg(F.min("revision").alias("_lo"), F.max("revision").alias("_hi"))
              .filter(F.col("_lo") < F.col("_hi")))
    rows = (results.distinct().dropDuplicates(["session_key", "driver_id", "revision"])
            .join(bounds, "session_key"))
    old = rows.filter(F.col("revision") == F.col("_lo")).select(
        "session_key", "driver_id", F.col("revision").alias("old_revision"),
        F.col("position").alias("old_position"), F.col("points").alias("old_points"),
        F.col("classified_position").alias("old_classified"))
    new = rows.filter(F.col("revision") == F.col("_hi")).select(
        "session_key", "driver_id", F.col("revision").alias("new_revision"),
        F.col("position").alias("new_position"), F.col("points").alias("new_points"),
        F.col("classified_position").alias("new_classified"))
    both = old.join(new, ["session_key", "driver_id"], "full")
    changed = (F.col("old_revision").isNull() | F.col("new_revision").isNull()
               | ~F.col("old_position").eqNullSafe(F.col("new_position"))
               | ~F.col("old_points").eqNullSafe(F.col("new_points"))
               | ~F.col("old_classified").eqNullSafe(F.col("new_classified")))
    return both.filter(changed).select(
        "session_key", "driver_id", "old_revision", "new_revision", "old_position",
        "new_position", "old_points", "new_points", "old_classified", "new_classified")


def results_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers whose official classification was amended."""
    return revision_changes(Tables(spark, tables_dir).results)


# DuckDB reference: current classification of every session.
CURRENT_RESULTS_SQL = r"""
SELECT DISTINCT ON (session_key, driver_id) r.* REPLACE (
         regexp_replace(driver_number, '^\s+|\s+$', '', 'g') AS driver_number,
         upper(regexp_replace(driver_code, '^\s+|\s+$', '', 'g')) AS driver_code)
FROM results r
WHERE revision = (SELECT max(revision) FROM results r2 WHERE r2.session_key = r.session_key)
"""

RESULTS_LOAD_SQL = f"""
SELECT c.session_key, c.driver_id, m.series, m.season, m.round, s.session_type,
       c.driver_number, c.driver_code, c.constructor, c.position AS finish_position,
       c.classified_position, c.grid, c.points, c.status, c.revision
FROM ({CURRENT_RESULTS_SQL}) c JOIN sessions s USING (session_key)
JOIN meetings m USING (meeting_key)
WHERE s.session_type IN ('Q', 'S', 'R')
"""

GRID_TO_FINISH_DELTA_SQL = f"""
SELECT c.session_key, c.driver_id, c.grid, c.position, c.grid - c.position AS gained
FROM ({CURRENT_RESULTS_SQL}) c JOIN sessions s USING (session_key)
WHERE s.session_type = 'R' AND c.position IS NOT NULL AND c.grid > 0
"""

RESULTS_REVISION_CHANGES_SQL = r"""
WITH d AS (SELECT DISTINCT ON (session_key, driver_id, revision) * FROM results),
b AS (SELECT session_key, min(revision) lo, max(revision) hi FROM d GROUP BY 1 HAVING lo < hi),
o AS (SELECT d.* FROM d JOIN b ON d.session_key = b.session_key AND d.revision = b.lo),
n AS (SELECT d.* FROM d JOIN b ON d.session_key = b.session_key AND d.revision = b.hi)
SELECT coalesce(o.session_key, n.session_key) AS session_key,
       coalesce(o.driver_id, n.driver_id) AS driver_id,
       o.revision AS old_revision, n.revision AS new_revision,
       o.position AS old_position, n.position AS new_position,
       o.points AS old_points, n.points AS new_points,
       o.classified_position AS old_classified, n.classified_position AS new_classified
FROM o FULL JOIN n ON o.session_key = n.session_key AND o.driver_id = n.driver_id
WHERE o.revision IS NULL OR n.revision IS NULL
   OR o.position IS DISTINCT FROM n.position OR o.points IS DISTINCT FROM n.points
   OR o.classified_position IS DISTINCT FROM n.classified_position
"""


def results_rows_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows that cannot be landed (unknown or unclassified session)."""
    t = Tables(spark, tables_dir)
    return results_quarantine(t.results, t.sessions)

RESULTS_ROWS_QUARANTINED_SQL = r"""
SELECT r.*, CASE WHEN s.session_type IS NULL THEN 'unknown_session'
                 ELSE 'not_classified_session' END AS reason
FROM results r LEFT JOIN sessions s USING (session_key)
WHERE s.session_type IS NULL OR s.session_type NOT IN ('Q', 'S', 'R')
"""
