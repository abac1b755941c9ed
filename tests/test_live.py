import datetime
import re

import pytest
from pyspark.sql import functions as F

from paddock.operators import live
from paddock.operators.overtakes import forecast_distance, race_places
from paddock.sources.tables import Tables
from tests.conftest import assert_frames_match

CASES = [
    (live.session_live_window, live.SESSION_LIVE_WINDOW_SQL),
    (live.feed_volume_by_circuit, live.FEED_VOLUME_BY_CIRCUIT_SQL),
    (live.live_laps_from_feed, live.LIVE_LAPS_FROM_FEED_SQL),
    (live.live_vs_timing_reconciliation, live.LIVE_VS_TIMING_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql)


def test_latency_quantile_ranks_within_one_percent(spark, duck, sf_dir):
    got = {r.circuit_short_name: r for r in live.feed_latency_quantiles(spark, sf_dir).collect()}
    exact = duck.sql("""
        SELECT l.circuit_short_name,
               list(epoch_us(l.received_at) - epoch_us(s.polled_at) ORDER BY 1) AS d
        FROM (SELECT DISTINCT * FROM live_timing) l JOIN session_status s USING (poll_id)
        GROUP BY 1""").fetchall()
    for circuit, delays in exact:
        delays = sorted(x / 1000 for x in delays)
        row = got[circuit]
        n = len(delays)
        assert row.rows == n
        for q, v in [(0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)]:
            lo = sum(1 for x in delays if x < v)
            hi = sum(1 for x in delays if x <= v + 1)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_cars_within_five_percent(spark, duck, sf_dir):
    got = {r.circuit_short_name: r for r in live.distinct_cars_by_circuit(spark, sf_dir).collect()}
    exact = duck.sql("""
        SELECT circuit_short_name, count(*) AS n,
               count(DISTINCT (session_key, regexp_replace(driver_number, '^\\s+|\\s+$', '', 'g'))) AS cars
        FROM live_timing GROUP BY 1""").fetchall()
    for circuit, n, cars in exact:
        assert got[circuit].rows == n
        assert abs(got[circuit].approx_cars - cars) <= 0.05 * cars


def test_lap_time_quantile_ranks_within_one_percent(spark, duck, sf_dir):
    from paddock.operators.laps import CLEAN_LAPS_SQL
    got = {(r.circuit_id, r.compound): r for r in
           live.lap_time_quantiles_by_circuit(spark, sf_dir).collect()}
    exact = duck.sql(f"""
        SELECT m.circuit_id, c.compound, list(c.lap_time_s) AS t
        FROM ({CLEAN_LAPS_SQL}) c JOIN meetings m USING (meeting_key)
        WHERE c.session_type = 'R' AND c.lap_time_s IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for circuit, compound, times in exact:
        times = sorted(times)
        n = len(times)
        row = got[(circuit, compound)]
        assert row.laps == n
        for q, v in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            lo = sum(1 for x in times if x < v)
            hi = sum(1 for x in times if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_reconciliation_counts_every_key(spark, sf_dir):
    rec = live.live_vs_timing_reconciliation(spark, sf_dir)
    tot = rec.agg(F.sum("matched"), F.sum("differing"), F.sum("feed_only")).first()
    feed = live.live_laps_from_feed(spark, sf_dir).count()
    assert tot[0] + tot[1] + tot[2] == feed


def test_lap_text_parsing(spark):
    from paddock.functions.columns import lap_text_ms
    df = spark.createDataFrame([("1:46.864",), ("0:59.5",), ("bad",), ("1:2x.000",)], "t string")
    got = [r[0] for r in df.select(lap_text_ms("t")).collect()]
    assert got == [106864, 59500, None, None]


@pytest.mark.parametrize("job", [live.session_live_window, live.feed_volume_by_circuit])
def test_copies_are_counted_in_small_shares(spark, sf_dir, monkeypatch, job):
    monkeypatch.setattr(live, "COUNTED_ROWS", 10_000, raising=False)
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = re.search(r"hashpartitioning\(poll_id#\d+L?, (\d+)\), REPARTITION_BY_NUM.*?FileScan",
                      plan, re.DOTALL)
    rows = spark.read.parquet(f"{sf_dir}/live_timing.parquet").count()
    assert int(dealt[1]) == rows // 10_000 + 1
    assert "Aggregate" not in dealt[0]


def test_places_are_found_in_small_shares(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(live, "GATHERED_ROWS", 10_000, raising=False)
    tables = Tables(spark, sf_dir)
    places = race_places(tables.live_timing, tables.sessions)
    plan = places._jdf.queryExecution().executedPlan().toString()
    dealt = re.search(r"hashpartitioning\(poll_id#\d+L?, (\d+)\), REPARTITION_BY_NUM.*", plan, re.DOTALL)
    assert int(dealt[1]) == tables.live_timing.count() // 10_000 + 1
    assert "Aggregate" not in dealt[0]


def test_a_poll_meets_each_forecast_once(spark):
    # Polls, places and forecasts made up for the test; car 9 has no forecast.
    now = datetime.datetime(2024, 5, 5, 13)
    places = spark.createDataFrame([(1, 7, "4", 1, False), (1, 7, "5", 2, False), (1, 7, "9", 3, True)],
                                   "session_key long, poll_id long, driver_number string, position int, "
                                   "in_pit boolean")
    polls = spark.createDataFrame([(7, now)], "poll_id long, polled_at timestamp")
    scores = spark.createDataFrame(
        [("a", 1, 1, "4", 1.5), ("a", 1, 1, "5", 1.0), ("b", 1, 1, "4", 1.0), ("c", 1, 1, "8", 1.0)],
        "model_name string, model_version int, session_key long, driver_number string, score double")
    rows = forecast_distance(places, polls, scores)
    assert sorted((r.model_name, r.cars, r.mae, r.leader_hit) for r in rows.collect()) == [
        ("a", 2, 0.75, False), ("b", 1, 0.0, True)]
    # Nothing is gathered after the join, which has a row for each forecast and poll.
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]
