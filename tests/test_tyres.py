import numpy as np
from pyspark.sql import functions as F

from paddock.operators import tyres
from paddock.operators.laps import clean_laps
from paddock.sources.tables import Tables


def test_stint_slopes_match_least_squares(spark, sf_dir):
    got = {(r.session_key, r.driver_number, r.stint): r
           for r in tyres.tyre_degradation_by_stint(spark, sf_dir).collect()}
    t = Tables(spark, sf_dir)
    laps = (clean_laps(t.laps, t.sessions.filter(F.col("session_type") == "R"))
            .filter("lap_time_s IS NOT NULL AND tyre_life IS NOT NULL AND stint IS NOT NULL "
                    "AND compound IS NOT NULL AND NOT pit_in AND NOT pit_out "
                    "AND NOT coalesce(deleted, false)")
            .toPandas())
    checked = 0
    for key, g in laps.groupby(["session_key", "driver_number", "stint"]):
        row = got[key]
        assert row.laps == len(g)
        if len(g) >= 3 and g["tyre_life"].nunique() > 1:
            slope = np.polyfit(g["tyre_life"], g["lap_time_s"], 1)[0]
            assert abs(row.slope_s_per_lap - slope) < 1e-6
            checked += 1
        else:
            assert row.slope_s_per_lap is None
    assert checked > 0 and len(got) == laps.groupby(["session_key", "driver_number", "stint"]).ngroups


def test_slope_hand_case(spark):
    import datetime as dt
    from paddock.sources.tables import SCHEMAS
    t0 = dt.datetime(2024, 1, 1, 14, 0)
    # Made-up race stint: 90.0, 90.1, 90.2, 90.3 s at tyre ages 1..4 (0.1 s per lap),
    # plus an in-lap that must not count.
    laps = [(1, "7", "AAA", n, int(round((90.0 + 0.1 * (n - 1)) * 1000)), 1, 1, "soft",
             float(n), None, None, False, t0) for n in range(1, 5)]
    laps.append((1, "7", "AAA", 5, 120000, 1, 1, "SOFT", 5.0, 5000, None, False, t0))
    sessions = [(1, 10, "R", "Race", t0, t0)]
    out = tyres.stint_degradation(spark.createDataFrame(laps, SCHEMAS["laps"]),
                                  spark.createDataFrame(sessions, SCHEMAS["sessions"])).first()
    assert out.compound == "SOFT" and out.laps == 4
    assert abs(out.slope_s_per_lap - 0.1) < 1e-9


def test_stint_slopes_match_sql(spark, duck, sf_dir):
    from tests.conftest import assert_frames_match
    assert_frames_match(tyres.tyre_degradation_by_stint(spark, sf_dir), duck,
                        tyres.TYRE_DEGRADATION_BY_STINT_SQL)


def test_circuit_median_rank_within_one_percent(spark, sf_dir):
    t = Tables(spark, sf_dir)
    stints = tyres.stint_degradation(t.laps, t.sessions).persist()
    got = {(r.circuit_id, r.compound): r for r in
           tyres.circuit_degradation(stints, t.sessions, t.meetings).collect()}
    venue = t.sessions.select("session_key", "meeting_key").join(
        t.meetings.select("meeting_key", "circuit_id"), "meeting_key")
    exact = (stints.filter(F.col("slope_s_per_lap").isNotNull()).join(venue, "session_key")
             .groupBy("circuit_id", "compound")
             .agg(F.collect_list("slope_s_per_lap").alias("s")).collect())
    assert len(exact) == len(got)
    for r in exact:
        slopes = sorted(r.s)
        n = len(slopes)
        row = got[(r.circuit_id, r.compound)]
        assert row.stints == n
        v = row.median_slope_s_per_lap
        lo = sum(1 for x in slopes if x < v)
        hi = sum(1 for x in slopes if x <= v)
        assert lo - 0.01 * n - 1 <= 0.5 * n <= hi + 0.01 * n + 1
