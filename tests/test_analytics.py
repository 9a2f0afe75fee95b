"""Sketches, samples, ranking and models checked against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tradelens.operators import models

FOLDERS = ["sf0.001", "odd"]


def _folder(name: str) -> str:
    return os.path.join(data_root(), name)


def test_forecast_matches_brute_force(spark):
    hist = pd.DataFrame({"country": ["A"] * 3 + ["B"], "comm_code": ["1"] * 3 + ["2"],
                         "year": [2010, 2011, 2013, 2012], "weight": [10.0, 20.0, 40.0, 5.0]})
    got = {(r.country, r.comm_code): r for r in
           models.forecast_next_year(spark.createDataFrame(hist)).collect()}
    level = np.expm1(np.log1p([10.0, 20.0, 40.0]).mean())
    slope = np.polyfit([2010, 2011, 2013], [10.0, 20.0, 40.0], 1)[0]
    a = got[("A", "1")]
    assert a.forecast_year == 2014 and abs(a.forecast_weight - level) < 1e-9
    assert abs(a.trend_per_year - slope) < 1e-9
    assert got[("B", "2")].forecast_weight == 5.0


def test_history_is_summed_up_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(country: str) -> str:
        read.add(1)
        return country

    rows = [(f"C{i % 4}", f"{i % 7}", 2000 + i, 1.0) for i in range(24) if i % 4 or i % 7 < 5]
    history = spark.createDataFrame(rows, "country string, comm_code string, year int, weight double")
    recs = models.recommend_commodities(history.withColumn("country", F.udf(seen)("country")), k=3)
    assert {r.country for r in recs.collect()} <= {"C0", "C1", "C2", "C3"}
    assert read.value == len(rows)
