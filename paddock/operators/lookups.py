"""Event-name resolution: schedule, circuit attributes, overtaking scale.

Event names are free text ("Monza Grand Prix", " monza  grand prix ",
"Grand Prix of Monza"), so lookups match circuit short names inside them.
``circuits`` is a fixed, hand-curated dimension (a few dozen venues), which is
what makes broadcasting it, and the substring joins against it, safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import collapse_ws, first_word, similarity, slug, strip_ws
from paddock.sources.tables import Tables

DEFAULT_OVERTAKE_SCALE = 3


def events(meetings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each meeting with its cleaned name, file slug, race session and
    session counts."""
    per = sessions.groupBy("meeting_key").agg(
        F.max(F.when(F.col("session_type") == "R", F.col("session_key"))).alias("race_session_key"),
        F.max(F.col("session_type") == "S").alias("has_sprint"),
        F.count(F.lit(1)).alias("sessions"))
    clean = collapse_ws("event_name")
    return (meetings.join(per, "meeting_key", "left")
            .select("meeting_key", "series", "season", "round",
                    clean.alias("event_name_clean"), slug(clean).alias("slug"), "circuit_id",
                    "race_session_key", F.coalesce("has_sprint", F.lit(False)).alias("has_sprint"),
                    F.coalesce("sessions", F.lit(0)).alias("sessions")))


def schedule_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every round to its event with cleaned name and slug."""
    t = Tables(spark, tables_dir)
    return events(t.meetings, t.sessions)


def _name_hits(meetings: DataFrame, circuits: DataFrame, regex: bool = False) -> DataFrame:
    """Meeting / circuit pairs where the circuit's short name occurs in the
    event name, ignoring case: as literal text, or with ``regex`` as a
    regular expression."""
    venues = F.broadcast(circuits.select(F.col("circuit_id").alias("_cid"),
                                         F.lower("short_name").alias("_short")))
    name = F.lower(F.col("event_name"))
    hit = F.expr("lower(event_name) RLIKE _short") if regex else name.contains(F.col("_short"))
    return meetings.join(venues, hit)


def attribute_match(meetings: DataFrame, circuits: DataFrame) -> DataFrame:
    """Attributes of the first circuit named in each event name; the
    meeting's own circuit when none is."""
    hits = (_name_hits(meetings.select("meeting_key", "event_name"), circuits)
            .groupBy("meeting_key").agg(F.min("_cid").alias("_hit")))
    attrs = F.broadcast(circuits.select(F.col("circuit_id").alias("matched_circuit_id"),
                                        "length_km", "corners", "overtaking_difficulty"))
    chosen = (meetings.join(hits, "meeting_key", "left")
              .withColumn("matched", F.col("_hit").isNotNull())
              .withColumn("matched_circuit_id", F.coalesce("_hit", "circuit_id")))
    return chosen.join(attrs, "matched_circuit_id", "left").select(
        "meeting_key", "event_name", "matched", "matched_circuit_id", "length_km", "corners",
        "overtaking_difficulty")


def circuit_attribute_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuit attributes per meeting from the event name."""
    t = Tables(spark, tables_dir)
    return attribute_match(t.meetings, t.circuits)


def overtaking_scale(meetings: DataFrame, circuits: DataFrame) -> DataFrame:
    """1-5 overtaking scale of the circuit named by the event's first word."""
    venues = F.broadcast(
        circuits.groupBy(F.lower("short_name").alias("first_word"))
        .agg(F.min_by("overtake_scale", "circuit_id").alias("_scale"),
             F.lit(True).alias("matched")))
    return (meetings.select("meeting_key", first_word("event_name").alias("first_word"))
            .join(venues, "first_word", "left")
            .select("meeting_key", "first_word",
                    F.coalesce("matched", F.lit(False)).alias("matched"),
                    F.coalesce("_scale", F.lit(DEFAULT_OVERTAKE_SCALE)).alias("overtake_scale")))


def overtaking_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overtaking scale per meeting, default 3."""
    t = Tables(spark, tables_dir)
    return overtaking_scale(t.meetings, t.circuits)


def round_lookup(meetings: DataFrame, circuits: DataFrame, regex: bool = False) -> DataFrame:
    """For every circuit name and series season, the first round whose event
    name contains it (as literal text, or as a pattern with ``regex``)."""
    hits = _name_hits(meetings.select("series", "season", "round", "event_name"), circuits, regex)
    names = F.broadcast(circuits.select(F.col("circuit_id").alias("_cid"), "short_name"))
    return (hits.join(names, "_cid")
            .groupBy("short_name", "series", "season")
            .agg(F.min("round").alias("round"),
                 F.min_by("event_name", "round").alias("event_name"),
                 F.count(F.lit(1)).alias("answers")))


def event_round_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-name queries resolved to rounds."""
    t = Tables(spark, tables_dir)
    return round_lookup(t.meetings, t.circuits)


def fuzzy_match(queries: DataFrame, meetings: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Resolve each query (``meeting_key``, ``series``, ``season``, ``query``)
    to a round of the same season: a literal match first, else the most
    similar event name (1 - edit distance / longer length) at or above the
    threshold, ties to the smaller round.

    Candidates are one season's calendar, so each query is compared with at
    most a season's rounds.
    """
    cand = meetings.select("series", "season", F.col("round").alias("_round"),
                           F.lower("event_name").alias("_lname"),
                           F.lower(strip_ws("event_name")).alias("_tname"))
    pairs = queries.join(cand, ["series", "season"])
    scored = (pairs.withColumn("_literal", F.col("_lname").contains(F.col("query")))
              .withColumn("_sim", similarity("query", "_tname")))
    best = scored.groupBy("meeting_key").agg(
        F.min(F.when(F.col("_literal"), F.col("_round"))).alias("_lit_round"),
        F.max("_sim").alias("_best"),
        F.min_by("_round", F.struct(-F.col("_sim"), F.col("_round"))).alias("_fuzzy_round"))
    out = queries.join(best, "meeting_key", "left")
    literal = F.col("_lit_round").isNotNull()
    fuzzy = ~literal & (F.col("_best") >= threshold)
    return out.select(
        "meeting_key", "query",
        F.when(literal, F.col("_lit_round")).when(fuzzy, F.col("_fuzzy_round"))
        .alias("resolved_round"),
        F.when(literal, "literal").when(fuzzy, "fuzzy").otherwise("none").alias("method"),
        F.when(~literal, F.col("_best")).alias("similarity"))


def misspelt_queries(meetings: DataFrame) -> DataFrame:
    """Each event name trimmed, lower-cased, with its second character removed."""
    name = F.lower(strip_ws("event_name"))
    return meetings.select("meeting_key", "series", "season",
                           F.concat(F.substr(name, F.lit(1), F.lit(1)),
                                    F.substr(name, F.lit(3))).alias("query"))


def fuzzy_event_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt event names resolved to the closest event of their season."""
    meetings = Tables(spark, tables_dir).meetings
    return fuzzy_match(misspelt_queries(meetings), meetings)


# DuckDB references.
SCHEDULE_EVENTS_SQL = r"""
WITH per AS (
  SELECT meeting_key, max(CASE WHEN session_type = 'R' THEN session_key END) AS race_session_key,
         bool_or(session_type = 'S') AS has_sprint, count(*) AS sessions
  FROM sessions GROUP BY 1
)
SELECT m.meeting_key, series, season, round,
       regexp_replace(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS event_name_clean,
       replace(regexp_replace(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' ', '_') AS slug,
       circuit_id, race_session_key, coalesce(has_sprint, false) AS has_sprint,
       coalesce(sessions, 0) AS sessions
FROM meetings m LEFT JOIN per USING (meeting_key)
"""

CIRCUIT_ATTRIBUTE_MATCH_SQL = r"""
WITH h AS (
  SELECT m.meeting_key, min(c.circuit_id) AS hit
  FROM meetings m JOIN circuits c ON contains(lower(m.event_name), lower(c.short_name))
  GROUP BY 1
)
SELECT m.meeting_key, m.event_name, h.hit IS NOT NULL AS matched,
       coalesce(h.hit, m.circuit_id) AS matched_circuit_id, c.length_km, c.corners,
       c.overtaking_difficulty
FROM meetings m LEFT JOIN h USING (meeting_key)
LEFT JOIN circuits c ON c.circuit_id = coalesce(h.hit, m.circuit_id)
"""

OVERTAKING_LOOKUP_SQL = r"""
WITH q AS (
  SELECT meeting_key,
         lower(split_part(regexp_replace(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' ', 1)) AS first_word
  FROM meetings
), v AS (
  SELECT lower(short_name) AS first_word, arg_min(overtake_scale, circuit_id) AS scale
  FROM circuits GROUP BY 1
)
SELECT meeting_key, q.first_word, v.first_word IS NOT NULL AS matched,
       coalesce(v.scale, 3) AS overtake_scale
FROM q LEFT JOIN v USING (first_word)
"""

EVENT_ROUND_LOOKUP_SQL = r"""
SELECT c.short_name, m.series, m.season, min(m.round) AS round,
       arg_min(m.event_name, m.round) AS event_name, count(*) AS answers
FROM meetings m JOIN circuits c ON contains(lower(m.event_name), lower(c.short_name))
GROUP BY ALL
"""

# DuckDB's levenshtein counts bytes; mapping the Latin-1 letters U+00C0..U+00FF
# to single-byte control characters makes it count characters, as Spark does.
_LATIN1_LETTERS = "".join(chr(c) for c in range(0xC0, 0x100))
_ONE_BYTE = " || ".join(f"chr({i})" for i in range(1, 65))


def _as_chars(expr: str) -> str:
    return f"translate({expr}, '{_LATIN1_LETTERS}', {_ONE_BYTE})"


FUZZY_EVENT_MATCH_SQL = rf"""
WITH q AS (
  SELECT meeting_key, series, season,
         substr(lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')), 1, 1)
         || substr(lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')), 3) AS query
  FROM meetings
), p AS (
  SELECT q.meeting_key, q.query, m.round,
         contains(lower(m.event_name), q.query) AS lit,
         1 - levenshtein({_as_chars("q.query")},
                         {_as_chars(r"lower(regexp_replace(m.event_name, '^\s+|\s+$', '', 'g'))")})
             / greatest(length(q.query), length(regexp_replace(m.event_name, '^\s+|\s+$', '', 'g')))::DOUBLE AS sim
  FROM q JOIN meetings m ON q.series = m.series AND q.season = m.season
), b AS (
  SELECT meeting_key, query, min(round) FILTER (WHERE lit) AS lit_round, max(sim) AS best,
         arg_min(round, (-sim, round)) AS fuzzy_round
  FROM p GROUP BY 1, 2
)
SELECT meeting_key, query,
       CASE WHEN lit_round IS NOT NULL THEN lit_round WHEN best >= 0.3 THEN fuzzy_round END
         AS resolved_round,
       CASE WHEN lit_round IS NOT NULL THEN 'literal' WHEN best >= 0.3 THEN 'fuzzy'
            ELSE 'none' END AS method,
       CASE WHEN lit_round IS NULL THEN best END AS similarity
FROM b
"""
