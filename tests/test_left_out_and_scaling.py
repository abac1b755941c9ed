"""Jobs that report what other jobs leave out, feature scaling and scoring with
a stored model."""

import json

from pyspark.sql import functions as F

from paddock.operators import labels
from paddock.plans import core
from paddock.sources.tables import Tables


def _keys(df):
    return {r[0] for r in df.select("session_key").distinct().collect()}


def test_every_labelled_candidate_race_is_in_one_table(spark, sf_dir):
    t = Tables(spark, sf_dir)
    # One car of one race loses its result.
    race = labels.labelled_race_table(spark, sf_dir).select("session_key", "driver_number").first()
    results = t.results.filter(~((F.col("session_key") == race[0])
                                 & (F.trim("driver_number") == race[1])))
    rest = (results, t.sessions, t.meetings, t.circuits)
    out = labels.races_left_out(t.laps, *rest)
    assert {r.session_key: r.cars_without_result for r in out.collect()}[race[0]] == 1
    assert race[0] not in _keys(labels.labelled_races(t.laps, *rest))


def test_stored_core_model_scores_every_row(spark, sf_dir):
    rows = core.batch_scoring(spark, sf_dir).persist()
    assert rows.count() == core.scoring_rows(Tables(spark, sf_dir)).count() > 0
    assert rows.filter(F.isnan("score") | F.col("score").isNull()).count() == 0
