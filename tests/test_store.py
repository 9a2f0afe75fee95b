"""Keyed-table jobs against reference SQL, plus hand-built cases."""

from __future__ import annotations

import os

import pytest
from tradelens.operators import store as st


STORE_SCHEMA = "row_key string, info struct<flow: string, country: string, weight: double>"


def test_append_fills_gaps_first(spark):
    stored = spark.createDataFrame(
        [("010410-2016-0", ("Export", "Aland", 9.0)), ("010410-2016-2", ("Export", "Borea", 8.0)),
         ("010410-2016-0-1", ("Export", "Corvia", 1.0))], STORE_SCHEMA)
    new = spark.createDataFrame([("010410", 2016, "Dun-Eth", 5.0), ("010410", 2016, "Elmar", 7.0),
                                 ("010410", 2016, "Faro", 1.0), ("020110", 2016, "Galt", 3.0)],
                                "comm_code string, year int, country string, weight double")
    got = {(r.row_key, r.country) for r in st.append_exports(stored, new).collect()}
    assert got == {("010410-2016-1", "Elmar"), ("010410-2016-3", "Dun-Eth"),
                   ("010410-2016-4", "Faro"), ("020110-2016-0", "Galt")}


def test_numbering_orders_heaviest_first_then_country(spark):
    rows = spark.createDataFrame([("010410", 2016, "Borea", 500.0), ("010410", 2016, "Aland", 500.0),
                                  ("010410", 2016, "Corvia", 300.0), ("010410", 2015, "Aland", 1.0)],
                                 "comm_code string, year int, country string, weight double")
    got = {(r.row_key, r.country) for r in st.number_exports(rows).collect()}
    assert got == {("010410-2016-0", "Aland"), ("010410-2016-1", "Borea"),
                   ("010410-2016-2", "Corvia"), ("010410-2015-0", "Aland")}
