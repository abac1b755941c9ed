import os
import tempfile

from paddock.sources import files


def test_race_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="race-files-")
    # Made-up prediction files, named like exported per-race files.
    for name, rows in [("predictions_2024_Monaco_Grand_Prix.csv", "44,1.5\n 1 ,2.5\n"),
                       ("predictions_2025_Italian_Grand_Prix.csv", "16,3.0\n")]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("DriverNumber,PredictedPosition\n" + rows)
    df = files.read_race_files(spark, folder)
    got = sorted((r.season, r.event_name) for r in df.select("season", "event_name").distinct().collect())
    assert got == [(2024, "Monaco Grand Prix"), (2025, "Italian Grand Prix")]
    key, label = files.detect_columns(df)
    assert key == "DriverNumber" and label is None
    std = files.standard_file(df, label="PredictedPosition")
    assert sorted(r.driver_key for r in std.collect()) == ["1", "16", "44"]
    out = os.path.join(tempfile.mkdtemp(prefix="race-out-"), "out")
    files.write_race_files(std.select("season", "event_name", "driver_key", "position"), out)
    back = files.read_csv(spark, out)
    assert back.count() == 3


def test_label_detection_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Driver int, Position int, FinishPosition int")
    assert files.detect_columns(df) == ("Driver", "FinishPosition")


def test_file_names_pair_up(spark):
    folder = tempfile.mkdtemp(prefix="paired-")
    # Made-up prediction and result files of one race.
    for name in ("2025_predicted_Japanese_Grand_Prix.csv", "2025_Japanese_Grand_Prix_results.csv"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("Driver,Position\n1,1\n")
    rows = files.read_race_files(spark, folder).select("season", "event_name").collect()
    assert [tuple(r) for r in rows] == [(2025, "Japanese Grand Prix")] * 2


def test_evaluates_files_with_odd_names_and_columns(spark):
    from pyspark.sql import functions as F

    from paddock.plans import file_evaluation as ev
    path = tempfile.mkdtemp(prefix="evaluated-")
    # Made-up forecasts: race 1 is scored, race 2 has no result, race 3 shares no driver.
    event = "São 50%+ A/B: Prix"
    rows = spark.createDataFrame(
        [("_m/x", 1, k, 2024, event, d, s) for k, d, s in
         [(1, "7", 1.5), (1, "8", 2.5), (2, "7", 1.0), (3, "07", 1.0)]],
        "model_name string, model_version int, session_key long, season int, event string, "
        "DriverNumber string, PredictedPosition double").withColumn("folder", ev.forecast_folder())
    assert files.write_named_files(rows.select(
        "folder", ev.prediction_file("season", "event").alias("file"), "DriverNumber",
        "PredictedPosition"), path) == 3
    files.write_named_files(rows.filter("session_key <> 2 AND DriverNumber <> '8'").select(
        "folder", ev.result_file("season", "event").alias("file"), F.lit("a,b").alias("Team"),
        F.lit(" 7").alias("driver"), F.lit(1).alias("Position_actual")), path)
    got = {r.session_key: r for r in ev.evaluate_files(spark, path).collect()}
    assert {k: r.status for k, r in got.items()} == {1: "ok", 2: "no_result", 3: "no_shared_driver"}
    assert got[1].mae == 0.5 and got[1].n_drivers == 1 and got[2].mae is None
    assert got[1].grand_prix == event and got[1].model_name == "_m/x"
    ev.write_evaluation(ev.evaluate_files(spark, path), path + "-report")
    summary = {r.metric: r.average for r in
               spark.read.parquet(path + "-report/season_summary").collect()}
    assert summary["mae"] == 0.5


def test_tasks_list_the_files_to_evaluate(spark):
    path = tempfile.mkdtemp(prefix="listed-")
    # Made-up files: two to find at different depths, the others hidden or of another kind.
    for name in ("a_results.csv", "x/y=1/b_results.csv", "x/.b_results.csv", "_x/c_results.csv",
                 "x/results.txt"):
        os.makedirs(os.path.dirname(os.path.join(path, name)), exist_ok=True)
        with open(os.path.join(path, name), "w") as fh:
            fh.write("Driver,Position\n1,2\n")
    rows = files.read_named_files(spark, path, "*_results.csv", ["Position"])
    assert sorted((r.folder, r.file, r.driver_key, r.value) for r in rows.collect()) == [
        ([], "a_results.csv", "1", 2.0), (["x", "y=1"], "b_results.csv", "1", 2.0)]
    # Spark's driver knows the files of a scan; here it must not.
    assert rows.inputFiles() == []
