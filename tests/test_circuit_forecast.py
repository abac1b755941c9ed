"""The pre-race forecast on a small two-series calendar made up for the test."""

from datetime import datetime, timedelta

import pytest

from paddock.operators.history import history_before

CARS = 6


def test_history_reaches_cars_without_laps_in_the_race(spark):
    summaries = spark.createDataFrame(
        [(1, "7", "a", 5, 2022, 90.0, 1, 2), (2, "7", "a", 5, 2023, 92.0, 3, 4),
         (3, "8", "a", 5, 2024, 70.0, 1, 1), (4, "7", "b", 5, 2023, 10.0, 9, 9)],
        "session_key long, driver_number string, series string, circuit_id long, season int, "
        "avg_lap_time double, pit_stops long, max_stint int")
    entries = spark.createDataFrame(
        [(3, "7", "a", 5, 2024), (3, "8", "a", 5, 2024), (9, "8", "a", 5, 2025)],
        "session_key long, driver_number string, series string, circuit_id long, season int")
    got = {(r.session_key, r.driver_number): (r.hist_avg_lap_time, r.hist_pit_stops, r.hist_stints)
           for r in history_before(entries, summaries).collect()}
    assert got == {(3, "7"): (91.0, 2.0, 3.0), (3, "8"): (None, None, None),
                   (9, "8"): (70.0, 1.0, 1.0)}
