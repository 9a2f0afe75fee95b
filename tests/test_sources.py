"""CSV reading, line splitting and text sinks."""

from __future__ import annotations
from tradelens.sources.csv import read_trade_csv
from tradelens.sources.lines import parse_trade_lines
from pyspark.sql import functions as F

# Made-up rows with too few fields, too many fields, and bad numbers.
MALFORMED = """country_or_area,year,comm_code,commodity,flow,trade_usd,weight_kg,quantity_name,quantity,category
Jutra,2016,010410,Goats,Export,10,10
Kesh,2016,010410,Goats,Export,10,10,Number of items,1,01_live,extra
Lorn,2016
,2016,010410,Goats,Export,10,10,Number of items,1,01_live
Mora,2016,010410,Goats,Export,10,n/a,Number of items,1,01_live
Nyx,2016,010410,Goats,Export,12.5,10,Number of items,1,01_live
Orin,2016,010410,Goats,Export,10,10,Number of items,1,
"""


def test_malformed_rows_dropped_whatever_is_selected(spark, tmp_path):
    path = tmp_path / "m.csv"
    path.write_text(MALFORMED)
    df = read_trade_csv(spark, str(path))
    assert df.count() == 4
    assert df.select("year").count() == 4
    assert sorted((r.country_or_area or "") for r in df.collect()) == ["", "Mora", "Nyx", "Orin"]
    assert df.filter(F.col("category").isNull()).count() == 1


def test_line_split_rules(spark):
    lines = spark.createDataFrame(
        [("f", 0, ""), ("f", 1, 'a,"b, c",d,,'), ("f", 2, 'a,"b,c",d'), ("f", 3, "x,y\r")],
        "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.field_count, r.f0, r.f1, r.f2, r.f3)
           for r in parse_trade_lines(lines).collect()}
    assert got[0] == (1, "", None, None, None)
    assert got[1] == (3, "a", '"b c"', "d", None)
    assert got[2] == (4, "a", '"b', 'c"', "d")
    assert got[3] == (2, "x", "y\r", None, None)


def test_lines_with_any_ending_across_splits(spark, tmp_path):
    from tradelens.sources.lines import read_trade_text
    texts = {"a.txt": "\ufeffhead,er\r\none\r\n\r\ntwo\rthree\nfour \r\r\nlast\n", "b.txt": "\n\nx\r", "c.txt": "no end",
             "d.txt": "ab\r\n" * 40}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = {}
    for name, text in texts.items():
        lines = text.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n").split("\n")
        want |= {(name, i): x for i, x in enumerate(lines)}
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        # With splits of 3 to 9 bytes every line ending lies on a border once.
        for size in (3, 4, 5, 7, 9, 1000):
            for c in before:
                spark.conf.set(c, f"{size}b")
            assert {(r.file_name, r.line_no): r.line for r in read_trade_text(spark, str(tmp_path)).collect()} == want, size
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
