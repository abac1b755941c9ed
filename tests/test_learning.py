"""Models that learn races as their results are published."""

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paddock.sources.tables import SCHEMAS, Tables
from paddock.streaming import learning
from tests.conftest import SF


def archive():
    """A copy of the small archive, by links, into which a test lands results."""
    folder = tempfile.mkdtemp(prefix="archive-")
    for name in SCHEMAS:
        if name != "results":
            os.symlink(f"{SF}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def scores(df):
    return {(r.session_key, r.driver_number): (r.races_learned, r.last_learned, r.predicted_score)
            for r in df.collect()}


@pytest.fixture(scope="module")
def results(spark):
    return Tables(spark, SF).results.cache()


@pytest.fixture(scope="module")
def whole(spark, results):
    folder = archive()
    results.write.parquet(f"{folder}/results.parquet")
    return folder, scores(learning.updated_forecasts(spark, folder, f"{folder}/models"))


def test_order_of_arrival_and_restarts_change_nothing(spark, results, whole):
    folder, (_, want) = archive(), whole
    # The middle races land last, and every result is torn apart.
    middle = results.stat.approxQuantile("session_key", [0.4, 0.6], 0)
    part = (F.when(F.col("session_key").between(*middle), 2)
            .otherwise(F.col("driver_id") % 2))
    for step in range(3):
        results.filter(part == step).coalesce(1).write.mode("append").parquet(f"{folder}/results.parquet")
        got = scores(learning.updated_forecasts(spark, folder, f"{folder}/models"))
        assert got.keys() == want.keys()
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert all(got[k][2] == pytest.approx(want[k][2]) for k in want if want[k][0])
    stored = learning.read_versions(spark, f"{folder}/models").collect()
    assert scores(learning.updated_forecasts(spark, folder, f"{folder}/models")) == got
    assert learning.read_versions(spark, f"{folder}/models").count() == len(stored)
    # Races before the late ones were not learned again.
    places = [r.place for r in stored if r.batch == max(s.batch for s in stored)]
    assert places and min(places) > 0


def test_counts_of_races_learned(spark, results, whole):
    """Races published before a start, counted with plain SQL."""
    folder, got = whole
    results.createOrReplaceTempView("published_results")
    t = Tables(spark, folder)
    t.sessions.createOrReplaceTempView("all_sessions")
    t.meetings.createOrReplaceTempView("all_meetings")
    spark.createDataFrame(list(got), "session_key long, driver_number string").createOrReplaceTempView("cars")
    want = spark.sql("""
        WITH first AS (SELECT *, rank() OVER (PARTITION BY session_key ORDER BY revision) AS r
                       FROM published_results),
        learned AS (SELECT f.session_key, max(published_at) AS published,
                           max(c.session_key IS NOT NULL AND position IS NOT NULL) AS usable
                    FROM first f LEFT JOIN cars c ON c.session_key = f.session_key
                         AND c.driver_number = trim(f.driver_number)
                    WHERE r = 1 GROUP BY 1),
        races AS (SELECT session_key, start_time, series
                  FROM all_sessions JOIN all_meetings USING (meeting_key) WHERE session_type = 'R')
        SELECT a.session_key, count(l.session_key) AS n,
               max_by(l.session_key, struct(l.published, l.session_key)) AS last
        FROM races a LEFT JOIN (SELECT * FROM learned JOIN races USING (session_key) WHERE usable) l
             ON l.series = a.series AND l.published < a.start_time AND l.session_key <> a.session_key
        GROUP BY 1""").collect()
    counts = {r.session_key: (r.n, r.last) for r in want}
    assert got and all(v[:2] == counts[k[0]] for k, v in got.items())
    assert all((v[2] is None) == (v[0] == 0) for v in got.values())


def test_later_results_have_no_influence(spark, results, whole):
    folder, (_, want) = archive(), whole
    cut = results.agg(F.percentile_approx("published_at", 0.5)).first()[0]
    # Positions turned upside down from the middle on, made up for this test.
    late = F.col("published_at") >= F.lit(cut)
    results.withColumn("position", F.when(late, 21 - F.col("position")).otherwise(
        F.col("position")).cast("int")).write.parquet(f"{folder}/results.parquet")
    got = scores(learning.updated_forecasts(spark, folder, f"{folder}/models"))
    early = {r.session_key for r in Tables(spark, folder).sessions.filter(
        F.col("start_time") <= F.lit(cut)).collect()}
    assert any(k[0] in early and v[0] for k, v in want.items())
    assert all(got[k] == v for k, v in want.items() if k[0] in early)
    assert any(got[k] != v for k, v in want.items())


def test_series_are_learned_side_by_side(spark):
    # Cars of ten series, made up for the test.
    rows = spark.createDataFrame([(f"series {i % 10}",) for i in range(200)], "series string")
    meetings = rows.distinct()
    dealt = learning.side_by_side(rows, SimpleNamespace(meetings=meetings))
    series = dealt.select("series", F.spark_partition_id().alias("task")).distinct().groupBy("task").count()
    assert dealt.count() == 200 and series.count() >= 7
