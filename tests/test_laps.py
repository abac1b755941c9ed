import pytest

from paddock.operators import laps
from tests.conftest import assert_frames_match

CASES = [
    (laps.laps_clean, laps.LAPS_CLEAN_SQL),
    (laps.race_lap_summary_core, laps.RACE_LAP_SUMMARY_CORE_SQL),
    (laps.race_lap_summary_circuit, laps.RACE_LAP_SUMMARY_CIRCUIT_SQL),
    (laps.late_lap_rows, laps.LATE_LAP_ROWS_SQL),
    (laps.lap_rows_quarantined, laps.LAP_ROWS_QUARANTINED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql)
