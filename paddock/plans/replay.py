"""Replays the archive race by race, as the forecasts would have been made.

Before each race the models of that moment forecast it. After it they learn
its finishes and pass to the series' next race. A series' races depend on each
other, so one task replays one series' year from that series' races so far: a
few thousand cars at most, whatever the archive's size. Series run side by
side. Every year is written when it is done, so a rerun goes on after the last
race written and learns no race twice.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.models import network
from paddock.models.boosting import Booster
from paddock.operators.history import race_calendar
from paddock.plans.core import CORE_FEATURES, core_features
from paddock.plans.update_features import race_finishes
from paddock.session import path_exists, ship_package
from paddock.sources.outputs import output_path
from paddock.sources.tables import Tables

REPLAY_COLUMNS = ["series", "season", "round", "session_key", "model_version", "drivers", "mae",
                  "mae_after"]
_VERSIONS = ("series string, season int, round int, session_key long, model_version int, "
             "drivers long, mae double, mae_after double, driver_numbers array<string>, "
             "forecasts array<double>, new_trees string, network string, scaler string")
TREES_PER_RACE = 4
EPOCHS_PER_RACE = 40
# How often the race just run counts beside each earlier one.
LATEST_WEIGHT = 3
# Split points of the trees, in deviations from the mean.
SPLITS = np.linspace(-3, 3, 31)


class Forecaster:
    """Trees and a network that go on learning; the forecast is their mean.

    The first race learned sets the scale of the features for good."""

    def __init__(self, trees=(), weights=None, scaler=None):
        self.trees, self.weights, self.scaler = list(trees), weights, scaler

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.scaler["mean"]) / self.scaler["deviation"], -5, 5)

    def _booster(self, width: int) -> Booster:
        return Booster(depth=3, rate=0.1, base=self.scaler["finish"], edges=[SPLITS] * width,
                       trees=self.trees)

    def predict(self, x: np.ndarray) -> np.ndarray:
        z = self._scaled(x)
        return (self._booster(x.shape[1]).predict(z) + network.forward(self.weights, z)[0]) / 2

    def learn(self, x: np.ndarray, y: np.ndarray, ids: np.ndarray) -> list:
        """Add trees and go on training the network; returns the trees added."""
        if self.scaler is None:
            spread = x.std(0)
            self.scaler = {"mean": x.mean(0).tolist(), "finish": float(y.mean()),
                           "deviation": np.where(spread > 0, spread, 1.0).tolist()}
            self.weights = network.init_params(x.shape[1], out_bias=float(y.mean()))
        z, before = self._scaled(x), len(self.trees)
        booster = self._booster(x.shape[1])
        booster.fit(z, y, TREES_PER_RACE, base=self.scaler["finish"])
        self.trees = booster.trees
        self.weights = network.train_local(self.weights, z, y, ids, EPOCHS_PER_RACE)
        return self.trees[before:]


def _replay(rows: pd.DataFrame, done: pd.DataFrame) -> pd.DataFrame:
    """Replay a series' races in order of start, from the first one on that
    ``done`` has not got in its place."""
    races = [r for _, r in rows.sort_values(["start_time", "session_key", "driver_number"])
             .groupby(["start_time", "session_key"], sort=True)]
    done = done.sort_values("model_version")
    kept = 0
    for race, session in zip(races, done["session_key"]):
        if race["session_key"].iloc[0] != session:
            break
        kept += 1
    done, model = done.iloc[:kept], Forecaster()
    if len(done):
        last = done.iloc[-1]
        model = Forecaster([t for text in done["new_trees"] for t in json.loads(text)],
                           np.asarray(json.loads(last["network"])), json.loads(last["scaler"]))
    learned, out = races[:kept], []
    for race in races[kept:]:
        x, y = race[CORE_FEATURES].to_numpy(float), race["position"].to_numpy(float)
        forecast = model.predict(x) if learned else np.full(len(y), np.nan)
        rest = pd.concat([*learned, *[race] * LATEST_WEIGHT])
        trees = model.learn(rest[CORE_FEATURES].to_numpy(float), rest["position"].to_numpy(float),
                            rest["row_id"].to_numpy(np.int64))
        first = race.iloc[0]
        out.append({
            **{c: first[c] for c in ("series", "season", "round", "session_key")},
            "model_version": len(learned), "drivers": len(y),
            "mae": float(np.abs(forecast - y).mean()) if learned else None,
            "mae_after": float(np.abs(model.predict(x) - y).mean()),
            "driver_numbers": race["driver_number"].tolist(),
            "forecasts": forecast.tolist() if learned else [None] * len(y),
            "new_trees": json.dumps(trees), "network": json.dumps(model.weights.tolist()),
            "scaler": json.dumps(model.scaler)})
        learned.append(race)
    names = [f.split()[0] for f in _VERSIONS.split(", ")]
    return pd.DataFrame(out, columns=names)


def replay_rows(t: Tables) -> DataFrame:
    """Core features and true finish of every car, with its race's start. Lap
    times are taken against the race's mean, since circuits differ in length."""
    race = Window.partitionBy("session_key")
    return (core_features(t)
            .withColumn("hist_avg_lap_time",
                        F.col("_hist_filled") - F.avg("_hist_filled").over(race))
            .join(race_finishes(t.results, t.sessions), ["session_key", "driver_number"])
            .join(race_calendar(t.sessions, t.meetings)
                  .select("session_key", "series", "season", "round"), "session_key")
            .join(t.sessions.select("session_key", "start_time"), "session_key")
            .select("series", "season", "round", "session_key", "start_time", "driver_number",
                    *CORE_FEATURES, "position", "row_id"))


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The current version after each race: the trees that the race added (a
    version has those of all races up to it), the network's weights, and the
    scale of the features. Versions that a late race replaced stay stored."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], _VERSIONS)
    newest = Window.partitionBy("series", "model_version").orderBy(F.desc("pass"))
    return (spark.read.schema(f"{_VERSIONS}, pass int").parquet(path)
            .withColumn("_newest", F.row_number().over(newest)).filter("_newest = 1")
            .drop("_newest", "pass"))


def replay(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Replay all races of ``rows`` that ``path`` doesn't hold yet, year by year,
    and return all versions. A race that lands after later ones were replayed
    takes its place, and they are replayed again."""
    ship_package(spark)
    rows = rows.withColumn("_year", F.year("start_time")).persist()
    waiting = rows.join(read_versions(spark, path).select("session_key"), "session_key",
                        "left_anti")
    first = waiting.agg(F.min("_year")).first()[0]
    # One number per calendar year of the archive.
    years = sorted(r[0] for r in rows.select("_year").distinct().collect())
    for year in (y for y in years if first is not None and y >= first):
        passes = 0
        if path_exists(spark, path):
            passes = spark.read.schema("pass int").parquet(path).agg(F.max("pass")).first()[0] or 0
        (rows.filter(F.col("_year") <= year).drop("_year").groupBy("series")
         .cogroup(read_versions(spark, path).groupBy("series"))
         .applyInPandas(_replay, _VERSIONS).withColumn("pass", F.lit(passes + 1))
         .write.mode("append").parquet(path))
    rows.unpersist()
    return read_versions(spark, path)


def driver_forecasts(versions: DataFrame) -> DataFrame:
    """Each driver's forecast per race; none for a series' first race."""
    pair = F.explode(F.arrays_zip("driver_numbers", "forecasts")).alias("_p")
    return versions.select("session_key", "model_version", pair).select(
        "session_key", "model_version", F.col("_p.driver_numbers").alias("driver_number"),
        F.col("_p.forecasts").alias("forecast"))


def forecast_update_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error of every race before and after the models learned it."""
    path = output_path(spark, tables_dir, "replay")
    versions = replay(spark, replay_rows(Tables(spark, tables_dir)), f"{path}/versions")
    driver_forecasts(versions).write.mode("overwrite").parquet(f"{path}/driver_forecasts")
    return versions.select(*REPLAY_COLUMNS)
