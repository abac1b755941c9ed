import pytest

from paddock.operators import history


def test_weighted_history_hand_case(spark):
    # Made-up summaries at one venue: car A only in y-1 at 94 s; car B at 90, 92, 94 s.
    summ = spark.createDataFrame(
        [("s", 1, "A", 2024, 94.0, 1.0, 1)] +
        [("s", 1, "B", y, t, 1.0, 1) for y, t in [(2022, 90.0), (2023, 92.0), (2024, 94.0)]],
        "series string, circuit_id long, driver_number string, season int, "
        "avg_lap_time double, mean_stint double, pit_stops long")
    races = spark.createDataFrame([(7, "s", 1, 2025)],
                                  "session_key long, series string, circuit_id long, season int")
    plain = {r.driver_number: r for r in history.weighted_history(summ, races).collect()}
    assert plain["A"].hist_avg_lap_time == pytest.approx(9.4)
    assert plain["B"].hist_avg_lap_time == pytest.approx(91.0)
    assert plain["A"].seasons_seen == 1 and plain["B"].seasons_seen == 3
    scaled = {r.driver_number: r for r in
              history.weighted_history(summ, races, normalize=True).collect()}
    assert scaled["A"].hist_avg_lap_time == pytest.approx(94.0)
    assert scaled["B"].hist_avg_lap_time == pytest.approx(91.0)
