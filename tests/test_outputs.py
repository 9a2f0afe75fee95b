"""Jobs that deliver files: what they return, what the files hold, and that
they never write into a folder that exists."""

from __future__ import annotations

import csv
import glob
import os
import random
import struct

import pytest
from tradelens.functions import double_text


def test_shortest_text_of_doubles(spark):
    draw = random.Random(7)
    values = [2e23, -2e23, 2.0, 500.0, 1.6777217e7, 0.001, 0.00099, 9999999.0, 1.1e-5, 5.684341886080802e-14, 0.1 + 0.2, 123456.78901234567]
    values += [x for x in (struct.unpack("<d", draw.randbytes(8))[0] for _ in range(3000)) if abs(x) < 1e300 and abs(x) > 1e-300]
    values += [draw.uniform(0.001, 1e7) for _ in range(3000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text("v").alias("t")).collect()
    for r in rows:
        digits, shortest = (x.lower().split("e")[0].replace(".", "").strip("-0") for x in (r.t, repr(r.v)))
        assert float(r.t) == r.v and len(digits) <= len(shortest), r
        assert ("E" in r.t) == (not 1e-3 <= abs(r.v) < 1e7) and "." in r.t, r
