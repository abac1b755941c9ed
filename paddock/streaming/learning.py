"""Models that learn each race when its result is published.

The results table is read as a stream. Each series has a model of its own, which
learns the series' races in the order in which their results came out, and every
race is forecast by the model as it stood at the start. Nothing published later
has any influence: neither on the model, nor on the drivers' form.

Each race learned is a stored version: the trees it added, and the network. A
result that lands late takes its place in the order, and only the races after it
are learned anew. So the versions don't depend on the order of arrival, and a
restart goes on after the last one. One task updates one series, from a few
thousand cars at most; series run side by side.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import strip_ws
from paddock.operators.history import race_calendar
from paddock.plans.hybrid import qualifiers
from paddock.plans.replay import LATEST_WEIGHT, Forecaster
from paddock.plans.update_features import FORM_RACES, UPDATE_FEATURES, venue_features
from paddock.session import path_exists, ship_package
from paddock.sources.outputs import output_path, write_forecast
from paddock.sources.tables import SCHEMAS, Tables
from paddock.streaming.feed import read_stream

VERSIONS = ("series string, place int, session_key long, published long, finishes string, "
            "new_trees string, network string, scaler string")
FORECASTS = ("series string, session_key long, driver_number string, races_learned long, "
             "last_learned long, predicted_score double")
_KNOWN = UPDATE_FEATURES[:-1]


def series_rows(t: Tables, results: DataFrame) -> DataFrame:
    """What a series' model learns from, one table with two kinds of rows: the
    cars to forecast with their features, and the published results."""
    race = Window.partitionBy("session_key")
    starts = (t.sessions.filter("session_type = 'R'")
              .join(t.meetings.select("meeting_key", "series"), "meeting_key")
              .select("session_key", "series", F.unix_micros("start_time").alias("start")))
    # Lap times are taken against the race's mean, since circuits differ in length. Means
    # differ in their last digits from run to run; rounded, they give the same model.
    cars = (venue_features(t).withColumn("hist_avg_lap_time", F.col("hist_avg_lap_time")
                                         - F.avg("hist_avg_lap_time").over(race))
            .select("session_key", "driver_number", "row_id",
                    *[F.round(F.col(c).cast("double"), 6).alias(c) for c in _KNOWN]))
    finishes = results.select(
        "session_key", strip_ws("driver_number").alias("driver_number"), "driver_id", "revision",
        F.col("position").cast("double").alias("position"),
        F.unix_micros("published_at").alias("published")).distinct()
    return (cars.unionByName(finishes, allowMissingColumns=True)
            .join(F.broadcast(starts), "session_key"))


class Series:
    """One series' cars and results, as far as they are published."""

    def __init__(self, rows: pd.DataFrame):
        self.cars = rows[rows["row_id"].notna()].sort_values(["start", "session_key",
                                                              "driver_number"])
        results = rows[rows["revision"].notna()].sort_values(["session_key", "revision", "driver_id"])
        # A revision is out when its last row is.
        results["published"] = results.groupby(["session_key", "revision"])["published"].transform("max")
        self.results = results

    def form(self, start: int) -> pd.Series:
        """By car number, how much better than usual the driver had finished
        lately, as known at ``start``."""
        past = self.results[(self.results["published"] < start) & (self.results["start"] < start)]
        past = past.drop_duplicates(["session_key", "driver_id"], keep="last").sort_values(
            ["start", "session_key"])
        drivers = past.drop_duplicates("driver_number", keep="last").set_index("driver_number")["driver_id"]
        finished = past[past["position"].notna()].groupby("driver_id")["position"]
        lately = finished.apply(lambda p: p.tail(FORM_RACES).mean())
        return drivers.map(finished.mean() - lately)

    def races(self) -> dict[int, pd.DataFrame]:
        """The cars of every race, with all ten features."""
        out = {}
        for (start, session), cars in self.cars.groupby(["start", "session_key"], sort=True):
            form = cars["driver_number"].map(self.form(start)).astype(float).fillna(0.0)
            out[int(session)] = cars.assign(**{UPDATE_FEATURES[-1]: form})
        return out

    def lessons(self, races: dict[int, pd.DataFrame]) -> list[tuple[int, int, pd.DataFrame]]:
        """(published, session, cars with their finish) of every race that can
        be learned, in order of publication. The first revision counts."""
        first = self.results["revision"] == self.results.groupby("session_key")["revision"].transform("min")
        out = []
        for session, rows in self.results[first & self.results["position"].notna()].groupby("session_key"):
            finish = rows.drop_duplicates("driver_number").set_index("driver_number")["position"]
            if session in races:
                cars = races[session].assign(position=races[session]["driver_number"].map(finish))
                cars = cars[cars["position"].notna()]
                if len(cars):
                    out.append((int(rows["published"].iloc[0]), int(session), cars))
        return sorted(out, key=lambda lesson: lesson[:2])


def _current(versions: pd.DataFrame) -> pd.DataFrame:
    """The newest version for each place in the order."""
    return versions.sort_values(["place", "batch"]).drop_duplicates("place", keep="last")


def _model(versions: pd.DataFrame) -> Forecaster:
    """The model after the given versions."""
    if not len(versions):
        return Forecaster()
    last = versions.iloc[-1]
    return Forecaster([t for text in versions["new_trees"] for t in json.loads(text)],
                      np.asarray(json.loads(last["network"])), json.loads(last["scaler"]))


def _learn(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """Learn a series' races that have no version yet, or come after one that
    landed late."""
    names = [f.split()[0] for f in VERSIONS.split(", ")]
    if not len(rows):
        return pd.DataFrame(columns=names)
    series = Series(rows)
    lessons, stored = series.lessons(series.races()), _current(stored)
    marks = [(published, session, " ".join(f"{n}:{p:.0f}" for n, p in zip(
        cars["driver_number"], cars["position"]))) for published, session, cars in lessons]
    known = list(zip(stored["published"], stored["session_key"], stored["finishes"]))
    kept = next((i for i, (a, b) in enumerate(zip(marks, known)) if a != b), min(len(marks), len(known)))
    model, out = _model(stored.iloc[:kept]), []
    for place in range(kept, len(lessons)):
        cars = pd.concat([c for _, _, c in lessons[:place]] + [lessons[place][2]] * LATEST_WEIGHT)
        trees = model.learn(cars[UPDATE_FEATURES].to_numpy(float), cars["position"].to_numpy(float),
                            cars["row_id"].to_numpy(np.int64))
        out.append((rows["series"].iloc[0], place, marks[place][1], marks[place][0], marks[place][2],
                    json.dumps(trees), json.dumps(model.weights.tolist()), json.dumps(model.scaler)))
    return pd.DataFrame(out, columns=names)


def _forecast(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """Forecast a series' races with the stored model of each race's start."""
    names, out = [f.split()[0] for f in FORECASTS.split(", ")], []
    if not len(rows):
        return pd.DataFrame(columns=names)
    stored = _current(stored)
    for session, cars in Series(rows).races().items():
        learned = stored[(stored["published"] < cars["start"].iloc[0]) & (stored["session_key"] != session)]
        # A model that has seen the race itself must not forecast it.
        usable = learned[learned["place"] == np.arange(len(learned))]
        score = (_model(usable).predict(cars[UPDATE_FEATURES].to_numpy(float)) if len(usable)
                 else [None] * len(cars))
        out.append(pd.DataFrame({
            "series": cars["series"], "session_key": session, "driver_number": cars["driver_number"],
            "races_learned": len(learned),
            "last_learned": learned["session_key"].iloc[-1] if len(learned) else None,
            "predicted_score": score}).astype({"last_learned": "Int64", "predicted_score": float}))
    return pd.concat(out) if out else pd.DataFrame(columns=names)


def read_versions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Stored versions, those of earlier micro-batches only if ``before`` is given."""
    schema = f"{VERSIONS}, batch long"
    if not path_exists(spark, f"{path}/versions"):
        return spark.createDataFrame([], schema)
    found = spark.read.schema(schema).parquet(f"{path}/versions")
    return found if before is None else found.filter(F.col("batch") < before)


def side_by_side(rows: DataFrame, t: Tables) -> DataFrame:
    """``rows`` dealt by series to so many tasks that hardly any has two. A series
    has few rows but takes long to learn, so tasks of a usual size would have many
    series and leave most of the cluster idle."""
    return rows.repartition(4 * t.meetings.select("series").distinct().count() + 1, "series")


def forecast_races(spark: SparkSession, t: Tables, rows: DataFrame, path: str) -> None:
    """Forecast all races of the series in ``rows`` and write them race by race."""
    scored = (side_by_side(rows, t).groupBy("series").cogroup(read_versions(spark, path).groupBy("series"))
              .applyInPandas(_forecast, FORECASTS).drop("series"))
    write_forecast(scored, race_calendar(t.sessions, t.meetings), f"{path}/forecasts")


def learn_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables_dir: str,
                path: str) -> None:
    """Add a micro-batch of results, let the models of its series learn what is
    new, and forecast those series' races again. A replayed batch rewrites what
    it wrote."""
    t = Tables(spark, tables_dir)
    batch.write.mode("overwrite").parquet(f"{path}/results/batch={batch_id}")
    landed = spark.read.schema(SCHEMAS["results"]).parquet(f"{path}/results")
    touched = (batch.select("session_key").distinct().join(t.sessions, "session_key")
               .join(t.meetings, "meeting_key").select("series").distinct())
    rows = series_rows(t, landed).join(touched, "series", "left_semi").persist()
    (side_by_side(rows, t).groupBy("series").cogroup(read_versions(spark, path, batch_id).groupBy("series"))
     .applyInPandas(_learn, VERSIONS)
     .write.mode("overwrite").parquet(f"{path}/versions/batch={batch_id}"))
    forecast_races(spark, t, rows, path)
    rows.unpersist()


def start_learning(spark: SparkSession, tables_dir: str, path: str, max_files: int | None = None):
    """Stream writer that keeps the models and forecasts at ``path`` up to date."""
    ship_package(spark)
    return (read_stream(spark, tables_dir, "results", max_files).writeStream
            .option("checkpointLocation", f"{path}/checkpoint")
            .foreachBatch(lambda df, batch_id: learn_batch(spark, df, batch_id, tables_dir, path)))


def updated_forecasts(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Learn all results that have landed since the last run, and return the
    forecast of every race. A series without results has rows without scores."""
    start_learning(spark, tables_dir, path).trigger(availableNow=True).start().awaitTermination()
    t = Tables(spark, tables_dir)
    stored = f"{path}/forecasts"
    if path_exists(spark, stored):
        done = spark.read.parquet(stored).select("session_key", "driver_number")
        new = (qualifiers(t.laps, t.sessions).select("session_key", "driver_number")
               .join(done, ["session_key", "driver_number"], "left_anti")
               .join(race_calendar(t.sessions, t.meetings), "session_key")
               .select("series").distinct().persist())
        # The features of a whole archive take long, so they are only made for new cars.
        if not new.isEmpty():
            landed = spark.read.schema(SCHEMAS["results"]).parquet(f"{path}/results")
            forecast_races(spark, t, series_rows(t, landed).join(new, "series", "left_semi"), path)
        new.unpersist()
    else:
        rows = series_rows(t, spark.createDataFrame([], SCHEMAS["results"]))
        if not rows.isEmpty():
            forecast_races(spark, t, rows, path)
    return spark.read.parquet(stored).select(
        "session_key", "driver_number", "races_learned", "last_learned", "predicted_score")


def live_model_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every race's forecast by its series' model as updated until the start."""
    return updated_forecasts(spark, tables_dir, output_path(spark, tables_dir, "live_updates"))
