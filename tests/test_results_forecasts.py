import pytest

from paddock.operators import forecasts as fc
from paddock.sources import results as rs
from tests.conftest import assert_frames_match

CASES = [
    (rs.results_load, rs.RESULTS_LOAD_SQL),
    (rs.grid_to_finish_delta, rs.GRID_TO_FINISH_DELTA_SQL),
    (rs.results_revision_changes, rs.RESULTS_REVISION_CHANGES_SQL),
    (fc.forecast_snapshot, fc.FORECAST_SNAPSHOT_SQL),
    (fc.forecast_ranks, fc.FORECAST_RANKS_SQL),
    (fc.forecast_race_report, fc.FORECAST_RACE_REPORT_SQL),
    (fc.forecast_season_summary, fc.FORECAST_SEASON_SUMMARY_SQL),
    (fc.forecast_top_k, fc.FORECAST_TOP_K_SQL),
    (fc.forecast_coverage, fc.FORECAST_COVERAGE_SQL),
    (fc.forecast_accuracy_by_circuit, fc.FORECAST_ACCURACY_BY_CIRCUIT_SQL),
    (fc.forecast_blend, fc.FORECAST_BLEND_SQL),
    (fc.soft_update_targets, fc.SOFT_UPDATE_TARGETS_SQL),
    (fc.update_candidates, fc.UPDATE_CANDIDATES_SQL),
    (fc.late_forecast_submissions, fc.LATE_FORECAST_SUBMISSIONS_SQL),
    (rs.results_rows_quarantined, rs.RESULTS_ROWS_QUARANTINED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql)


def test_report_hand_case(spark):
    # Made-up forecast: scores 1.5, 2.5, 3.5, 4.5 against finishes 1, 4, 2, 3.
    rows = [("m", 1, 7, d, s, p) for d, s, p in
            [("1", 1.5, 1), ("2", 2.5, 4), ("3", 3.5, 2), ("4", 4.5, 3)]]
    snap = spark.createDataFrame(
        rows, "model_name string, model_version int, session_key long, driver_number string, "
              "score double, position int")
    from pyspark.sql import Window, functions as F
    race = Window.partitionBy(*fc.MODEL_RACE)
    matched = (snap.withColumn("pred_rank", F.row_number().over(race.orderBy("score", "driver_number")))
               .withColumn("act_rank", F.row_number().over(race.orderBy("position", "driver_number"))))
    cal = spark.createDataFrame([(7, 2025, 1, "Test Grand Prix")],
                                "session_key long, season int, round int, event_name string")
    r = fc.race_report(matched, cal).collect()[0]
    assert r.mae == pytest.approx(1.25)
    assert r.accuracy_pct == pytest.approx(93.75)
    assert r.winner_pct == 100.0
    assert r.top3_pct == pytest.approx(200 / 3)
    assert r.top10_pct == 100.0
