"""Mend delivered trade records so that equal things compare equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens import KEY
from tradelens.functions import parse_decimal
from tradelens.operators.ordering import number_within_groups
from tradelens.operators.records import DELIVERY_KEY
from tradelens.session import saved

CODE_DIGITS = 6
FLOWS = ("Export", "Import", "Re-Export", "Re-Import")
_EDGES = r"^\s+|\s+$"


def _bare(name: str) -> Column:
    """The text without the spaces around it; empty text is null."""
    return F.nullif(F.regexp_replace(name, _EDGES, ""), F.lit(""))


def _restored(records: DataFrame) -> DataFrame:
    # A generator's result is worked out once, however often it is used.
    bare = F.struct(*[_bare(c).alias(c) for c in ("country_or_area", "comm_code", "year", "flow")])
    records = records.select(*DELIVERY_KEY, F.explode(F.array(bare)).alias("bare"), "trade_usd", "weight_kg")
    code, year, flow = F.col("bare.comm_code"), F.col("bare.year"), F.lower("bare.flow")
    label = F.lit(None).cast("string")
    for name in FLOWS:
        label = F.when(flow == name.lower(), F.lit(name)).otherwise(label)
    return records.select(
        *DELIVERY_KEY, F.col("bare.country_or_area").alias("country"),
        F.when(code.rlike(r"^[0-9]+\z") & (F.length(code) < CODE_DIGITS), F.lpad(code, CODE_DIGITS, "0"))
        .otherwise(code).alias("comm_code"),
        F.when(year.rlike(r"^[0-9]+(\.0)?\z"), F.regexp_replace(year, r"\.0\z", "").try_cast("int")).alias("year"),
        label.alias("flow"), parse_decimal("trade_usd").alias("trade_usd"), parse_decimal("weight_kg").alias("weight_kg"))


def group_medians(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per commodity and year.

    Values are numbered in order over all groups at once, and the middle ones
    picked by number, so a group of any size is sorted by many tasks.
    """
    numbered = number_within_groups(rows.select(*KEY, value), KEY, [F.col(value)], "_at", start=0)
    sizes = rows.groupBy(*KEY).agg(F.count("*").alias("_n"))
    middle = F.col("_at").isin(F.expr("(_n - 1) div 2"), F.expr("_n div 2"))
    return numbered.join(sizes, list(KEY)).where(middle).groupBy(*KEY).agg(F.avg(value).alias(name))


def repair_records(records: DataFrame) -> DataFrame:
    """One mended row per delivered line.

    Codes get lost leading zeros back, years lose a final '.0', flows their
    odd case, all texts the spaces around them; numbers that don't parse are null.  A
    weight that is missing or not above 0 is estimated from the trade value and the
    median weight per dollar of the same commodity and year.  Restored rows are
    saved, since the medians read them several times.
    """
    rows = saved(_restored(records.dropDuplicates(list(DELIVERY_KEY))), "restored-records")
    known = (F.col("weight_kg") > 0) & (F.col("trade_usd") > 0)
    ratios = (rows.where(known & F.col("comm_code").isNotNull() & F.col("year").isNotNull())
              .select(*KEY, (F.col("weight_kg") / F.col("trade_usd")).alias("ratio")))
    medians = group_medians(ratios, "ratio", "usual")
    missing = ~F.coalesce(F.col("weight_kg") > 0, F.lit(False))
    joined = rows.join(medians, list(KEY), "left").withColumn(
        "_guess", F.when(missing & (F.col("trade_usd") > 0), F.col("trade_usd") * F.col("usual")))
    return joined.select(
        "source_file", "line_no", "received_at", "country", "comm_code", "year", "flow", "trade_usd",
        F.when(missing, F.col("_guess")).otherwise(F.col("weight_kg")).alias("weight_kg"),
        F.col("_guess").isNotNull().alias("estimated"))
