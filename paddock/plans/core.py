"""Core forecast: last season's race pace at the same venue plus this
weekend's qualifying, scored by a blend of boosted trees and the network;
and batch scoring of feature rows with a stored version of that model.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import stable_hash
from paddock.models import network, store
from paddock.models.trees import TreeModel, fit_regressor, fit_together, impute, tree_scores
from paddock.operators.history import previous_races, previous_season, race_calendar
from paddock.operators.labels import race_grid
from paddock.operators.laps import clean_laps, summarize_core
from paddock.plans.hybrid import fit_scaler, qualifiers, scale
from paddock.sources.outputs import output_path, publish, write_forecast
from paddock.sources.tables import Tables

CORE_FEATURES = ["grid_position", "hist_avg_lap_time", "hist_pit_stops", "hist_stints"]
CORE_COLUMNS = ["session_key", "driver_number", "grid_position", "qual_lap_time",
                "hist_avg_lap_time", "hist_pit_stops", "hist_stints", "predicted_score"]
NETWORK_WEIGHT = 0.5
CORE_EPOCHS = 50


def _with_previous(t: Tables) -> tuple[DataFrame, DataFrame]:
    races = race_calendar(t.sessions, t.meetings)
    quals = qualifiers(t.laps, t.sessions).select(
        "session_key", "driver_number", F.col("best_lap").alias("qual_lap_time"),
        F.col("grid_position").cast("int").alias("grid_position"))
    return quals.join(previous_races(races), "session_key", "left"), races


def core_features(t: Tables) -> DataFrame:
    """Every race's timed qualifiers with last season's same-venue race
    history and the proxy label. Races without a previous race are left out."""
    rows, _ = _with_previous(t)
    rows = rows.filter(F.col("previous_session_key").isNotNull())
    summary = (summarize_core(clean_laps(t.laps, t.sessions.filter(F.col("session_type") == "R")))
               .withColumnRenamed("session_key", "previous_session_key"))
    rows = rows.join(summary, ["previous_session_key", "driver_number"], "left").select(
        "session_key", "driver_number", "grid_position", "qual_lap_time",
        F.col("avg_lap_time").alias("hist_avg_lap_time"),
        F.coalesce(F.col("pit_stops").cast("double"), F.lit(1.0)).alias("hist_pit_stops"),
        F.coalesce(F.col("mean_stint"), F.lit(1.0)).alias("hist_stints"))
    race = Window.partitionBy("session_key")
    filled = F.coalesce(F.col("hist_avg_lap_time"), F.avg("hist_avg_lap_time").over(race),
                        F.lit(0.0))
    rows = rows.withColumn("_hist_filled", filled)
    pace = F.row_number().over(race.orderBy("_hist_filled", "driver_number"))
    return (rows.withColumn("label", pace + 0.5 * F.col("grid_position"))
            .withColumn("row_id", stable_hash(42, "session_key", "driver_number")))


def races_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races left out of the core forecast: no previous-season race at the venue."""
    t = Tables(spark, tables_dir)
    rows, races = _with_previous(t)
    return (rows.filter(F.col("previous_session_key").isNull()).select("session_key").distinct()
            .join(races, "session_key"))


def _model_input(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hist_avg_lap_time", F.col("_hist_filled"))


def fit_core(spark: SparkSession, rows: DataFrame) -> dict:
    """Fit and store the core trees and network with scaler and training means."""
    data = _model_input(rows).persist()
    means = {c: float(v) for c, v in
             data.agg(*[F.avg(c).alias(c) for c in CORE_FEATURES]).first().asDict().items()}
    scaler = fit_scaler(data, CORE_FEATURES)
    scaled = scale(data, scaler).persist()
    tree_model, (params, history) = fit_together(
        lambda: fit_regressor(scaled, CORE_FEATURES, "label"),
        lambda: network.fit_distributed(scaled, CORE_FEATURES, "label", "row_id",
                                        epochs=CORE_EPOCHS, dropout=0.0, loss="mae"))
    payload = {"weights": params.tolist(), "scaler": scaler, "means": means,
               "features": CORE_FEATURES, "loss_per_epoch": history,
               "network_weight": NETWORK_WEIGHT, "trees": tree_model.to_dict()}
    version = store.save(spark, store.default_root(spark), "core", payload)
    scaled.unpersist()
    data.unpersist()
    return {"version": version, "scaler": scaler, "params": params, "trees": tree_model,
            "means": means}


def blended(rows: DataFrame, fit: dict, out: str = "predicted_score") -> DataFrame:
    """0.5 x network + 0.5 x trees on scaled core features."""
    scaled = scale(rows, fit["scaler"])
    scored = network.score(tree_scores(fit["trees"], scaled, "_tree"), fit["params"],
                           CORE_FEATURES, "_net")
    return rows.join(
        scored.select("session_key", "driver_number",
                      (F.lit(NETWORK_WEIGHT) * F.col("_net")
                       + F.lit(1 - NETWORK_WEIGHT) * F.col("_tree")).alias(out)),
        ["session_key", "driver_number"])


def core_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core forecast of every race with last season's race at the venue."""
    t = Tables(spark, tables_dir)
    rows = core_features(t).persist()
    fit = fit_core(spark, rows)
    keys = ["session_key", "driver_number"]
    scored = blended(_model_input(rows), fit).drop("hist_avg_lap_time")
    out = scored.join(rows.select(*keys, "hist_avg_lap_time"), keys).select(*CORE_COLUMNS)
    return publish(out, write_forecast, race_calendar(t.sessions, t.meetings),
                   output_path(spark, tables_dir, "core_forecast"))


def load_core(spark: SparkSession, version: int | None = None) -> dict | None:
    found = store.load(spark, store.default_root(spark), "core", version)
    if found is None:
        return None
    v, payload = found
    return {"version": v, "scaler": {k: tuple(x) for k, x in payload["scaler"].items()},
            "params": np.asarray(payload["weights"], float), "means": payload["means"],
            "trees": TreeModel(**payload["trees"])}


def scoring_rows(t: Tables) -> DataFrame:
    """Core feature rows as previous_season_features and the qualifying grid
    give them (missing values left for the model's training means)."""
    feats = previous_season(t.laps, t.sessions, t.meetings)
    grid = race_grid(t.laps, t.sessions)
    return feats.join(grid.select("session_key", "driver_number",
                                  F.col("grid_rank").cast("double").alias("grid_position")),
                      ["session_key", "driver_number"], "left").select(
        "session_key", "driver_number", "grid_position", "hist_avg_lap_time",
        "hist_pit_stops", "hist_stints")


def score_with(rows: DataFrame, fit: dict) -> DataFrame:
    """Score rows with a stored core version; missing features take the
    training means stored with it."""
    ready = impute(rows, fit["means"])
    return (blended(ready, fit, "score").select(
        "session_key", "driver_number", F.lit(fit["version"]).cast("int").alias("model_version"),
        "score"))


def batch_scoring(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """Score every race's feature rows with a stored core model version
    (fitting and storing one first when the store has none)."""
    t = Tables(spark, tables_dir)
    fit = load_core(spark, version)
    if fit is None:
        fit_core(spark, core_features(t).persist())
        fit = load_core(spark)
    return publish(score_with(scoring_rows(t), fit), write_forecast,
                   race_calendar(t.sessions, t.meetings),
                   output_path(spark, tables_dir, "batch_scoring"))
