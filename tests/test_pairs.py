"""Pair jobs against their reference SQL on generated tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


def test_every_hot_group_is_split(spark):
    """5000 groups of 4 x 2 rows, one of them made of copies."""
    from pyspark.sql import functions as F
    from tradelens.operators.matching import match_partners
    keys = spark.range(5000).select(F.col("id").cast("string").alias("comm_code"), F.lit(2016).alias("year"))
    country = F.when(F.col("comm_code") == "7", "A").otherwise(F.col("n").cast("string"))
    e = keys.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(4)))).select(*keys.columns, country.alias("country"))
    i = keys.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(2)))).select(*keys.columns, country.alias("country"))
    got = match_partners(e, i, "salted", cell_rows=1)
    counts = got.groupBy("comm_code").count().groupBy("count").count().collect()
    assert [tuple(r) for r in counts] == [(8, 5000)]
    assert got.filter("comm_code = '7' and export_country = 'A' and import_country = 'A'").count() == 8
