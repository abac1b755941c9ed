import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from paddock.plans import  core
from paddock.sources.tables import Tables


def test_core_forecast_beats_race_mean(spark, sf_dir):
    out = core.core_forecast(spark, sf_dir).persist()
    rows = core.core_features(Tables(spark, sf_dir))
    j = out.join(rows.select("session_key", "driver_number", "label"),
                 ["session_key", "driver_number"])
    from pyspark.sql import Window
    j = j.withColumn("m", F.avg("label").over(Window.partitionBy("session_key")))
    r = j.agg(F.avg(F.abs(F.col("predicted_score") - F.col("label"))).alias("mae"),
              F.avg(F.abs(F.col("m") - F.col("label"))).alias("base"),
              F.count(F.when(F.isnan("predicted_score") | F.col("predicted_score").isNull(), 1))
              .alias("bad")).first()
    assert r.bad == 0 and r.mae < r.base
