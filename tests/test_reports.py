"""Report jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest
from tradelens.operators import summaries


def test_partners_meet_once_per_commodity(spark):
    schema = "comm_code string, year int, country string, weight double"
    exporters = spark.createDataFrame([("a", y, c, 1.0) for c, years in (("X", (2001, 2002, 2003, 2005, 2005)), (None, (2001, 2009)))
                                       for y in years] + [(None, 2001, "X", 1.0)], schema)
    importers = spark.createDataFrame([("a", y, "M", 1.0) for y in (2009, 2005, 2003, 2002, 1990)] + [(None, 2001, "M", 1.0)], schema)
    triples = summaries.pairing_triples(exporters, importers)
    assert sorted((r.export_country or "", r.years) for r in triples.collect()) == [("", [2009]), ("X", [2002, 2003, 2005])]
    assert [tuple(r) for r in summaries.partner_persistence(triples, 3).collect()] == [("a", "X", "M", 3, 2002, 2005, 2)]
    new = summaries.new_partners_by_year(triples, 2002).collect()
    assert sorted((r.year, r.first_seen) for r in new) == [(2005, False), (2009, True)]
