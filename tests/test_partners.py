"""Partner jobs against their reference SQL, and the upkeep of the published table."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from tradelens.operators.repair import group_medians, repair_records


RECORDS = "country_or_area string, year string, comm_code string, flow string, weight_kg string, source_file string, " \
          "line_no long, received_at timestamp"


def record(line: int, country: str | None, flow: str, weight: str, code: str = "010410", year: str = "2016", day: int = 1):
    return country, year, code, flow, weight, f"f{day}", line, f"2020-01-0{day} 00:00:00"


def records(spark, rows):
    return spark.createDataFrame(rows, RECORDS.replace("timestamp", "string")).withColumn(
        "received_at", F.to_timestamp("received_at"))


def test_medians_of_groups_of_any_size(spark):
    hot = spark.range(30_001).select(F.lit("a").alias("comm_code"), F.lit(1).alias("year"), (F.col("id") * 7 % 30_001).cast("double").alias("x"))
    rest = spark.createDataFrame([("b", 1, 4.0), ("b", 1, 1.0), ("b", 2, 3.0), ("c", 1, 2.0), ("c", 1, 2.0), ("c", 1, 9.0), ("c", 1, 3.0)],
                                 hot.schema)
    got = {(r[0], r[1]): r[2] for r in group_medians(hot.union(rest), "x", "m").collect()}
    assert got == {("a", 1): 15_000.0, ("b", 1): 2.5, ("b", 2): 3.0, ("c", 1): 2.5}


def test_records_are_restored_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(country: str) -> str:
        read.add(1)
        return country

    rows = records(spark, [record(i, "Jutra", "Export", str(i)) for i in range(40)]).withColumn("trade_usd", F.lit("2"))
    rows = rows.withColumn("country_or_area", F.udf(seen)("country_or_area"))
    assert repair_records(rows).where("country = 'Jutra'").count() == 40
    assert read.value == 40
