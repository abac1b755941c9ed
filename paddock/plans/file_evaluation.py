"""Scores folders of prediction and result files.

A race's forecast lies in ``<season>_predicted_<event>.csv`` and its official
result beside it in ``<season>_<event>_results.csv``, with the event's spaces
as underscores. Each forecast has a folder of its own,
``model=<name>/version=<n>/race=<session key>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import slug
from paddock.operators.forecasts import MODEL_RACE, race_metrics, ranked
from paddock.sources.files import read_named_files

PREDICTION = r"^(\d+)_predicted_(.*)\.csv$"
RESULT = r"^(\d+)_(.*)_results\.csv$"
FINISH_NAMES = ["FinishPosition", "FinishPosition_actual", "Position", "Position_actual"]
METRICS = ["mae", "accuracy_pct", "top3_pct", "top10_pct", "winner_pct"]
EVALUATION_COLUMNS = [*MODEL_RACE, "season", "grand_prix", "status", "n_drivers", *METRICS]


def forecast_folder() -> Column:
    """Folders of a forecast's files, from its model, version and race."""
    return F.array(*[F.concat(F.lit(f"{name}="), F.col(c).cast("string")) for name, c in
                     zip(("model", "version", "race"), MODEL_RACE)])


def prediction_file(season, event) -> Column:
    return F.concat(F.col(season).cast("string"), F.lit("_predicted_"), slug(event),
                    F.lit(".csv"))


def result_file(season, event) -> Column:
    return F.concat(F.col(season).cast("string"), F.lit("_"), slug(event),
                    F.lit("_results.csv"))


def _with_race(files: DataFrame, pattern: str) -> DataFrame:
    """Model, version, race, season and event of each row, from its file's path."""
    part = lambda back: F.regexp_extract(F.element_at("folder", -back), r"(?s)^\w+=(.*)$", 1)
    return (files.filter(F.col("file").rlike(pattern))
            .select(part(3).alias("model_name"), part(2).cast("int").alias("model_version"),
                    part(1).cast("long").alias("session_key"),
                    F.regexp_extract("file", pattern, 1).cast("int").alias("season"),
                    F.regexp_replace(F.regexp_extract("file", pattern, 2), "_", " ")
                    .alias("grand_prix"),
                    F.col("driver_key").alias("driver_number"), "value"))


def evaluate_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per prediction file: whether it can be scored, and its metrics."""
    race = [*MODEL_RACE, "season", "grand_prix"]
    predicted = _with_race(read_named_files(spark, path, "*_predicted_*.csv",
                                            ["PredictedPosition"]), PREDICTION).persist()
    actual = _with_race(read_named_files(spark, path, "*_results.csv", FINISH_NAMES),
                        RESULT).persist()
    scores = predicted.filter(F.abs("value") < float("inf")).withColumnRenamed("value", "score")
    finish = actual.filter(F.col("value").isNotNull()).withColumnRenamed("value", "position")
    metrics = race_metrics(ranked(scores.join(finish, [*race, "driver_number"]), race), race)
    known = actual.select(*race, F.lit(True).alias("_result")).distinct()
    return (predicted.select(*race).distinct().join(known, race, "left")
            .join(metrics, race, "left")
            .withColumn("status", F.when(F.col("_result").isNull(), "no_result")
                        .when(F.col("n_drivers").isNull(), "no_shared_driver").otherwise("ok"))
            .withColumn("n_drivers", F.coalesce("n_drivers", F.lit(0)))
            .select(*EVALUATION_COLUMNS))


def write_evaluation(rows: DataFrame, path: str) -> None:
    """Write each race's statistics, and beside them the mean of every metric
    over the races that could be scored."""
    rows.write.mode("overwrite").parquet(f"{path}/season_stats")
    (rows.filter(F.col("status") == "ok").agg(*[F.avg(m).alias(m) for m in METRICS])
     .unpivot([], METRICS, "metric", "average")
     .write.mode("overwrite").parquet(f"{path}/season_summary"))
