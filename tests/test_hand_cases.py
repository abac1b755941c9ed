"""Small hand-computed cases for the non-standard rules. All rows are made up."""

import pytest

from paddock.functions.columns import best_of
from paddock.operators import forecasts, labels, laps, qualifying


def test_grid_by_lap_rows(spark):
    # Best laps 90, 91, 92 s from 3, 2, 1 laps, and a car with no timed lap.
    rows = ([(1, "A", 90.0 + i) for i in range(3)] + [(1, "B", 91.0 + i) for i in range(2)]
            + [(1, "C", 92.0), (1, "D", None)])
    clean = spark.createDataFrame(rows, "session_key long, driver_number string, lap_time_s double")
    got = {r.driver_number: r for r in qualifying.lap_row_grid(clean).collect()}
    assert [got[d].grid_lap_rows for d in "ABCD"] == [1, 4, 6, None]
    assert [got[d].grid_driver for d in "ABCD"] == [1, 2, 3, None]


def test_lap_summaries(spark):
    # Times 90, null, 92 s; stints 1, 1, 2; one pit-in.
    rows = [(1, "A", 90.0, 1, False), (1, "A", None, 1, True), (1, "A", 92.0, 2, False)]
    clean = spark.createDataFrame(
        rows, "session_key long, driver_number string, lap_time_s double, stint int, pit_in boolean")
    core = laps.summarize_core(clean).first()
    circ = laps.summarize_circuit(clean).first()
    assert core.avg_lap_time == pytest.approx(91.0) and core.pit_stops == 1
    assert core.mean_stint == pytest.approx(4 / 3)
    assert circ.max_stint == 2 and circ.pit_stops == 1


def test_proxy_label(spark):
    # History 90, null, 94 s (filled 92) and grid 2, 1, 3.
    feats = spark.createDataFrame([(1, "A", 90.0), (1, "B", 92.0), (1, "C", 94.0)],
                                  "session_key long, driver_number string, hist_lap_time_filled double")
    grid = spark.createDataFrame([(1, "A", 2), (1, "B", 1), (1, "C", 3)],
                                 "session_key long, driver_number string, grid_rank int")
    got = {r.driver_number: r for r in labels.proxy_labels(feats, grid).collect()}
    assert [got[d].pace_rank for d in "ABC"] == [1, 2, 3]
    assert [got[d].label for d in "ABC"] == [2.0, 2.5, 4.5]


def test_best_of_skips_missing(spark):
    df = spark.createDataFrame([(91.2, 90.8, None)], "q1 double, q2 double, q3 double")
    assert df.select(best_of("q1", "q2", "q3")).first()[0] == pytest.approx(90.8)


def test_blend_and_soft_target(spark):
    snap = spark.createDataFrame(
        [("hybrid_net", 1, 5, "7", 2.0), ("circuit_ensemble", 1, 5, "7", 7.0),
         ("hybrid_net", 1, 5, "8", 3.0)],
        "model_name string, model_version int, session_key long, driver_number string, score double")
    got = {r.driver_number: r for r in forecasts.blend(snap, alpha=0.6).collect()}
    assert got["7"].blended == pytest.approx(4.0)
    assert got["8"].blended == pytest.approx(3.0) and got["8"].tree_score is None
    # Stored score 8, finish 4, alpha 0.25 give the target 7.
    import datetime as dt
    from paddock.sources.tables import SCHEMAS
    t0 = dt.datetime(2025, 3, 1, 14, 0)
    stored = spark.createDataFrame([("hybrid_net", 1, 5, "7", 8.0)],
                                   "model_name string, model_version int, session_key long, "
                                   "driver_number string, score double")
    results = spark.createDataFrame(
        [(5, 70, " 7", "AAA", "X", 4, "4", 3, None, None, None, 12.0, "Finished", 50, 1, t0)],
        SCHEMAS["results"])
    sessions = spark.createDataFrame([(5, 9, "R", "Race", t0, t0)], SCHEMAS["sessions"])
    row = forecasts.soft_targets(stored, results, sessions, alpha=0.25).first()
    assert row.position == 4 and row.target == pytest.approx(7.0)


def test_round_lookup_literal_and_pattern(spark):
    from paddock.operators import lookups
    # Made-up calendar and venues.
    meetings = spark.createDataFrame(
        [("s", 2025, 1, "Monaco Grand Prix"), ("s", 2025, 2, "Grand Prix of Monza"),
         ("s", 2025, 3, "monaco grand prix")],
        "series string, season int, round int, event_name string")
    circuits = spark.createDataFrame([(1, "Monaco"), (2, "Mon.a")],
                                     "circuit_id long, short_name string")
    literal = {r.short_name: r for r in lookups.round_lookup(meetings, circuits).collect()}
    assert literal["Monaco"].round == 1 and literal["Monaco"].answers == 2
    assert "Mon.a" not in literal
    pattern = {r.short_name: r for r in lookups.round_lookup(meetings, circuits, regex=True).collect()}
    assert pattern["Mon.a"].round == 2 and pattern["Mon.a"].answers == 1
    assert pattern["Monaco"].round == 1
