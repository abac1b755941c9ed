"""Pit losses, places changed, driver form and forecasts against the live order."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.operators import overtakes, pits
from paddock.plans import update_features
from paddock.sources.tables import SCHEMAS, Tables
from paddock.streaming import feed
from tests.conftest import assert_frames_match

CASES = [
    (pits.pit_stop_loss, pits.PIT_STOP_LOSS_SQL),
    (overtakes.position_changes_from_feed, overtakes.POSITION_CHANGES_SQL),
    (feed.live_forecast_tracking, overtakes.LIVE_FORECAST_TRACKING_SQL),
]
T0 = dt.datetime(2024, 1, 1, 14, 0)


def _rows(spark, table, rows):
    """Rows of a landed table; columns that a row does not name are null."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def _races(spark, n=1):
    return _rows(spark, "sessions", [
        {"session_key": k, "meeting_key": k, "session_type": "R", "session_name": "Race",
         "start_time": T0 + dt.timedelta(days=k)} for k in range(1, n + 1)])


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql)


def test_pit_loss_hand_case(spark):
    # Made-up race: car 7 stops once (100 + 110 - 2 x 90 = 30 s), car 8 never stops,
    # car 9 stops on its last lap, which has no lap after it.
    def laps(car, times, stop=None):
        return [{"session_key": 1, "driver_number": car, "lap_number": i + 1, "recorded_at": T0,
                 "lap_time_ms": s * 1000, "pit_in_ms": 5 if i == stop else None,
                 "pit_out_ms": 6 if stop is not None and i == stop + 1 else None}
                for i, s in enumerate(times)]
    rows = _rows(spark, "laps", laps("7", [90, 90, 100, 110, 91], 2) + laps("8", [92, 93])
                 + laps("9", [95, 99], 1))
    results = _rows(spark, "results", [
        {"session_key": 1, "driver_id": i, "driver_number": n, "constructor": c, "revision": 1}
        for i, (n, c) in enumerate([("7", "Red"), ("8", "Red")])])
    got = {r.driver_number: r for r in
           pits.pit_losses(rows, results, _races(spark)).collect()}
    assert (got["7"].stops, got["7"].measured_stops, got["7"].lost_s) == (1, 1, 30.0)
    assert got["8"].lost_s == 0.0 and got["8"].team_lost_s == 30.0 and got["8"].median_lap_s == 92.5
    assert got["9"].stops == 0 and got["9"].constructor is None and got["9"].team_lost_s is None


def test_position_changes_hand_case(spark):
    # Made-up feed: places 5, 3, 4, then a stop, which hides the fall to 9.
    places = [(5, False), (3, False), (4, False), (8, True), (9, False)]
    rows = _rows(spark, "live_timing", [
        {"poll_id": i, "session_key": 1, "driver_number": " 7", "position": p, "in_pit": pit,
         "received_at": T0 - dt.timedelta(minutes=i)} for i, (p, pit) in enumerate(places)])
    polls = _rows(spark, "session_status", [
        {"poll_id": i, "polled_at": T0 + dt.timedelta(minutes=i), "session_key": 1,
         "status": "ONGOING "} for i in range(5)])
    got = overtakes.position_changes(rows.union(rows), polls, _races(spark)).collect()
    assert [(r.cars, r.overtakes, r.places_lost) for r in got] == [(1, 2, 1)]


def test_driver_form_matches_sql(spark, duck, sf_dir):
    t = Tables(spark, sf_dir)
    assert_frames_match(update_features.driver_form(t.results, t.sessions, t.meetings), duck,
                        update_features.DRIVER_FORM_SQL)


def test_driver_form_hand_case(spark):
    # Made-up finishes 10, 10, 4, 4, 4 before the sixth race give 6.4 - 4 = 2.4.
    results = _rows(spark, "results", [
        {"session_key": k, "driver_id": 1, "driver_number": "7", "position": p, "revision": 1}
        for k, p in enumerate([10, 10, 4, 4, 4, 20], start=1)])
    meetings = _rows(spark, "meetings", [{"meeting_key": k, "series": "s"} for k in range(1, 7)])
    got = {r.session_key: r.driver_form_boost for r in
           update_features.driver_form(results, _races(spark, 6), meetings).collect()}
    assert got[1] == 0.0 and abs(got[6] - 2.4) < 1e-9


def test_update_features_are_whole(spark, sf_dir):
    rows = update_features.update_feature_table(spark, sf_dir).persist()
    keys = rows.select("session_key", "driver_number").distinct().count()
    gaps = rows.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in rows.columns]) == 1)
    assert rows.count() == keys > 0 and gaps.count() == 0


def test_tracking_ignores_order_of_arrival(spark, duck, sf_dir):
    """Feed rows and polls land in two mixed parts, with a restart between."""
    base = tempfile.mkdtemp(prefix="tracking-")
    t = Tables(spark, sf_dir)
    for name in ("sessions", "forecasts"):
        getattr(t, name).write.parquet(f"{base}/tables/{name}.parquet")
    for part in (1, 0):
        for name, key in (("live_timing", "driver_number"), ("session_status", "poll_id")):
            (getattr(t, name).filter(F.pmod(F.xxhash64(key), F.lit(2)) == part).coalesce(1)
             .write.mode("append").parquet(f"{base}/tables/{name}.parquet"))
        feed._run(feed.start_tracking(spark, f"{base}/tables", f"{base}/out", f"{base}/ckpt"),
                  f"{base}/ckpt")
    assert_frames_match(feed.read_tracking(spark, os.path.join(base, "out")), duck,
                        overtakes.LIVE_FORECAST_TRACKING_SQL)
