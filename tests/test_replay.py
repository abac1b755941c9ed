import os
import tempfile

from pyspark.sql import functions as F

from paddock.plans import replay
from paddock.sources.tables import Tables
from tests.conftest import DATA_ROOT


def _versions(df):
    return {r.session_key: (r.model_version, r.mae, r.mae_after) for r in df.collect()}


def test_replay_learns_and_is_resumable(spark):
    """Forecasts beat the mean position, learning a race lowers its error, and a
    replay that stops halfway ends where a whole one does."""
    rows = replay.replay_rows(Tables(spark, os.path.join(DATA_ROOT, "sf0.1"))).persist()
    base = tempfile.mkdtemp(prefix="replay-")
    whole = _versions(replay.replay(spark, rows, base + "/whole"))
    # Half of a calendar year is missing at first.
    early = rows.filter(F.col("start_time") < "2021-07-01")
    part = _versions(replay.replay(spark, early, base + "/parts"))
    assert 0 < len(part) < len(whole)
    again = _versions(replay.replay(spark, rows, base + "/parts"))
    assert again == whole == _versions(replay.replay(spark, rows, base + "/parts"))
    per_race = {r.session_key: r.m for r in rows.withColumn(
        "_m", F.expr("avg(position) OVER (PARTITION BY session_key)"))
        .groupBy("session_key").agg(F.avg(F.abs(F.col("position") - F.col("_m"))).alias("m"))
        .collect()}
    assert whole.keys() == per_race.keys()
    late = [(k, v) for k, v in whole.items() if v[0] >= 10]
    mean = lambda xs: sum(xs) / len(xs)
    assert mean([v[1] for _, v in late]) < mean([per_race[k] for k, _ in late])
    assert mean([v[2] for _, v in late]) < mean([v[1] for _, v in late])


def test_late_race_takes_its_place(spark, sf_dir):
    rows = replay.replay_rows(Tables(spark, sf_dir)).persist()
    base = tempfile.mkdtemp(prefix="replay-")
    whole = _versions(replay.replay(spark, rows, base + "/whole"))
    late = [k for k, v in whole.items() if v[0] == 1]
    replay.replay(spark, rows.filter(~F.col("session_key").isin(late)), base + "/parts")
    assert _versions(replay.replay(spark, rows, base + "/parts")) == whole


def test_forecast_ignores_own_and_later_results(spark, sf_dir):
    rows = replay.replay_rows(Tables(spark, sf_dir)).persist()
    base = tempfile.mkdtemp(prefix="replay-")
    cut = rows.agg(F.percentile_approx("start_time", 0.5)).first()[0]
    # Finishes turned upside down from the middle race on, made up for this test.
    changed = rows.withColumn("position", F.when(F.col("start_time") >= F.lit(cut),
                                                 21 - F.col("position")).otherwise(F.col("position")))
    forecast = [{(r.session_key, r.driver_number): r.forecast for r in replay.driver_forecasts(
        replay.replay(spark, df, f"{base}/{i}")).collect()} for i, df in enumerate([rows, changed])]
    upto = {r[0] for r in rows.filter(F.col("start_time") <= F.lit(cut)).select("session_key")
            .distinct().collect()}
    same = [k for k in forecast[0] if k[0] in upto]
    assert same and all(forecast[0][k] == forecast[1][k] for k in same)
    assert any(forecast[0][k] != forecast[1][k] for k in forecast[0] if k[0] not in upto)
