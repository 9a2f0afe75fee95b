"""Typing and validation of trade records and raw lines.

The validating reader keeps a record when it has a non-empty country, an
integer year and USD value, and decimal weight and quantity.  Instead of
silently dropping rows, every row is tagged with the first failing check so
that rejected rows can go to quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import (
    is_decimal,
    is_int,
    parse_decimal,
    parse_int,
    parse_long,
    side_of_flow,
)
from tradelens.sources.lines import parse_trade_lines

# Reject reasons, in the order the checks run.
REASON_SHORT = "short"
REASON_NO_COUNTRY = "no_country"
REASON_BAD_YEAR = "bad_year"
REASON_BAD_TRADE_USD = "bad_trade_usd"
REASON_BAD_WEIGHT = "bad_weight"
REASON_BAD_QUANTITY = "bad_quantity"


def _reject_reason(country: Column, year: Column, usd: Column, weight: Column,
                   quantity: Column) -> Column:
    return (F.when(country.isNull() | (country == ""), F.lit(REASON_NO_COUNTRY))
            .when(~is_int(year) | year.try_cast("int").isNull(), F.lit(REASON_BAD_YEAR))
            .when(~is_int(usd) | usd.try_cast("bigint").isNull(), F.lit(REASON_BAD_TRADE_USD))
            .when(~is_decimal(weight), F.lit(REASON_BAD_WEIGHT))
            .when(~is_decimal(quantity), F.lit(REASON_BAD_QUANTITY)))


def validate_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the ten record fields and add ``reject_reason`` (NULL if valid).

    Typed columns hold the parsed value or NULL; text columns are unchanged.
    Columns named in ``keep`` are carried through after the reason.
    """
    c = F.col
    return records.select(
        c("country_or_area"),
        parse_int(c("year")).alias("year"),
        c("comm_code"),
        c("commodity"),
        c("flow"),
        parse_long(c("trade_usd")).alias("trade_usd"),
        parse_decimal(c("weight_kg")).alias("weight_kg"),
        c("quantity_name"),
        parse_decimal(c("quantity")).alias("quantity"),
        c("category"),
        _reject_reason(c("country_or_area"), c("year"), c("trade_usd"),
                       c("weight_kg"), c("quantity")).alias("reject_reason"),
        *keep,
    )


def valid_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of ``records`` that pass every check."""
    return validate_records(records, keep).filter(F.col("reject_reason").isNull())


def check_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")
                ) -> DataFrame:
    """Split raw lines and tag each with the first failing check.

    Lines with fewer than ten fields are 'short' (blank lines included);
    header lines fail on their year.
    """
    parsed = parse_trade_lines(lines, keep)
    c = F.col
    reason = (F.when(c("field_count") < 10, F.lit(REASON_SHORT))
              .otherwise(_reject_reason(c("f0"), c("f1"), c("f5"), c("f6"), c("f8"))))
    return parsed.withColumn("reason", reason)


def valid_line_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the valid raw lines.

    Columns: kept columns, comm_code (f2 text), year (int of f1), country
    (f0), flow (f4 text), side ('Export' when the flow contains 'xport',
    else 'Import') and weight (double of f6).
    """
    checked = check_lines(lines, tuple(dict.fromkeys(("file_name", "line_no") + keep)))
    c = F.col
    return (checked
            .filter(c("reason").isNull())
            .select(*keep,
                    c("f2").alias("comm_code"),
                    c("f1").try_cast("int").alias("year"),
                    c("f0").alias("country"),
                    c("f4").alias("flow"),
                    side_of_flow(c("f4")).alias("side"),
                    parse_decimal(c("f6")).alias("weight")))


def flow_sides(records: DataFrame) -> DataFrame:
    """One row per distinct flow text with its folded side and row count."""
    return (records.groupBy("flow").count()
            .select("flow", side_of_flow(F.col("flow")).alias("side"),
                    F.col("count").alias("rows")))
