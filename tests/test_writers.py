import os
import tempfile

from pyspark.sql import functions as F

from paddock.plans import export
from paddock.sources import results
from paddock.sources.tables import Tables


def test_results_upsert_is_idempotent_and_replaces_revisions(spark, sf_dir):
    t = Tables(spark, sf_dir)
    current = results.load_results(t.results, t.sessions, t.meetings).persist()
    target = os.path.join(tempfile.mkdtemp(prefix="results-"), "results")
    results.upsert_results(spark, current, target)
    results.upsert_results(spark, current, target)
    landed = spark.read.parquet(target)
    assert landed.count() == current.count()
    # A made-up later revision of one session: its rows replace the old ones.
    one = current.select("session_key").first()[0]
    amended = (current.filter(F.col("session_key") == one).limit(3)
               .withColumn("revision", F.col("revision") + 5))
    results.upsert_results(spark, amended, target)
    landed = spark.read.parquet(target)
    session = landed.filter(F.col("session_key") == one)
    assert session.count() == 3
    assert session.agg(F.min("revision")).first()[0] == amended.first()["revision"]
    assert landed.filter(F.col("session_key") != one).count() == (
        current.filter(F.col("session_key") != one).count())


def test_round_export_has_one_folder_per_round_with_laps(spark, sf_dir):
    feats = export.round_feature_export(spark, sf_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="rounds-"), "rounds")
    export.write_rounds(feats, path)
    folders = set()
    for root, _, files in os.walk(path):
        if any(f.endswith(".parquet") for f in files):
            folders.add(os.path.relpath(root, path))
    rounds = feats.select("series", "season", "round").distinct().count()
    assert len(folders) == rounds
    assert spark.read.parquet(path).count() == feats.count()


def test_clean_laps_written_by_session_type_and_season(spark, sf_dir):
    from paddock.operators import laps
    t = Tables(spark, sf_dir)
    clean = laps.clean_laps(t.laps, t.sessions)
    path = os.path.join(tempfile.mkdtemp(prefix="laps-"), "laps")
    laps.write_clean_laps(clean, t.meetings, path)
    types = {d.split("=", 1)[1] for d in os.listdir(path) if d.startswith("session_type=")}
    assert types == {r[0] for r in clean.select("session_type").distinct().collect()}
    assert spark.read.parquet(path).count() == clean.count()


def test_results_after_an_empty_first_load(spark, sf_dir):
    t = Tables(spark, sf_dir)
    current = results.load_results(t.results, t.sessions, t.meetings)
    target = os.path.join(tempfile.mkdtemp(prefix="results-"), "results")
    for load in (current.limit(0), current, current):
        results.upsert_results(spark, load, target)
    assert spark.read.parquet(target).count() == current.count()
