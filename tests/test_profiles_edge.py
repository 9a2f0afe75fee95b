"""The six join profiles on a small hand-made file that separates them.

The rows are made up for the test: ties, re-trade flows, a hyphenated name,
missing weights, a quoted comma, a lost leading zero, an unknown flow and a
weight that a 32-bit float cannot hold exactly.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradelens.operators import sides
from tradelens.operators.matching import match_partners
from tradelens.sources.csv import read_trade_csv

EDGE_LINES = [
    "country_or_area,year,comm_code,commodity,flow,trade_usd,weight_kg,quantity_name,quantity,category",
    'Aland,2016,010410,"Goats, live",Export,900,500,Number of items,5,01_live',
    'Borea,2016,010410,"Goats, live",Export,800,500,Number of items,4,01_live',
    'Corvia,2016,010410,"Goats, live",Re-Export,700,300,Number of items,3,01_live',
    'Dun-Eth,2016,010410,"Goats, live",Export,600,200,Number of items,2,01_live',
    'Elmar,2016,010410,"Goats, live",Export,500,,No Quantity,,01_live',
    '"Faro, North",2016,010410,"Goats, live",Import,400,400,Number of items,4,01_live',
    'Aland,2016,010410,"Goats, live",Re-Import,300,100,Number of items,1,01_live',
    'Galt,2016,010410,"Goats, live",Import,200,50,No Quantity,,01_live',
    'Hesper,2016,010410,"Goats, live",Import,100,,No Quantity,,01_live',
    'Aland,2015,010410,"Goats, live",Export,90,16777217,Number of items,9,01_live',
    'Borea,2015,010410,"Goats, live",Import,80,0,Number of items,8,01_live',
    'Corvia,2015,10410,"Goats, live",Import,70,70,Number of items,7,01_live',
    'Ister,2015,010410,"Goats, live",Transit,60,60,Number of items,6,01_live',
    'Aland,2016,020110,"Beef,chilled",Export,50,40,Weight in kilograms,40,02_meat',
    'Borea,2016,020110,"Beef,chilled",Import,40,30,Weight in kilograms,30,02_meat',
]


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    (folder / "edge.csv").write_text("\n".join(EDGE_LINES) + "\n")
    records = read_trade_csv(spark, str(folder / "edge.csv"))
    records = records.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in records.columns])
    lines = spark.createDataFrame([("edge.csv", i, x) for i, x in enumerate(EDGE_LINES)],
                                  "file_name string, line_no bigint, line string")
    return records, lines


def test_last_exporter_wins(edge):
    _, lines = edge
    rows = sides.last_exporter_per_weight_text(lines).filter("weight_text = '500'").collect()
    assert [(r.country) for r in rows] == ["Borea"]


def test_salting_matches_merge(edge, spark):
    records, _ = edge
    e = sides.retrade_exporters(records)
    i = sides.retrade_importers(records)
    # A threshold of one row makes every group hot, so every salt path runs.
    salted = match_partners(e.unionAll(e), i, "salted", cell_rows=1)
    plain = match_partners(e.unionAll(e), i, "merge")
    assert salted.count() == plain.count() == 28
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
