"""Text checks and conversions for raw trade fields.

Raw records keep every field as text.  The validating readers accept a field
as an integer when it is an optional sign followed by ASCII digits, and as a
decimal number when it is a signed decimal with an optional exponent, with
surrounding white space ignored.  Checks are regular expressions evaluated in
the JVM, followed by ``try_cast`` so that overflow gives NULL instead of an
error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits; no spaces.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# ASCII digits only (no sign); used where a year must be all digits.
DIGITS_PATTERN = r"^[0-9]+\z"
# Signed decimal with optional fraction and exponent, white space around it.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_EDGE_SPACE = r"^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_present(col: Column | str) -> Column:
    """True when the text is neither NULL nor empty."""
    c = _c(col)
    return c.isNotNull() & (c != "")


def is_int(col: Column | str) -> Column:
    c = _c(col)
    return F.coalesce(c.rlike(INT_PATTERN), F.lit(False))


def all_digits(col: Column | str) -> Column:
    c = _c(col)
    return F.coalesce(c.rlike(DIGITS_PATTERN), F.lit(False))


def is_decimal(col: Column | str) -> Column:
    c = _c(col)
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_int(col: Column | str) -> Column:
    """32-bit integer of signed digit text, NULL when invalid or too large."""
    c = _c(col)
    return F.when(is_int(c), c.try_cast("int"))


def parse_long(col: Column | str) -> Column:
    """64-bit integer of signed digit text, NULL when invalid or too large."""
    c = _c(col)
    return F.when(is_int(c), c.try_cast("bigint"))


def parse_digits_int(col: Column | str) -> Column:
    """32-bit integer of all-digit text (a year), NULL otherwise."""
    c = _c(col)
    return F.when(all_digits(c), c.try_cast("int"))


def parse_decimal(col: Column | str) -> Column:
    """Double of decimal-number text, NULL when the text is no number."""
    c = _c(col)
    return F.when(is_decimal(c),
                  F.regexp_replace(c, _EDGE_SPACE, "").try_cast("double"))


def float_weight(col: Column | str) -> Column:
    """Weight text read as a 32-bit float, then widened to double.

    This is how the DataFrame jobs typed weights, so 16777217 becomes
    16777216.0.  Surrounding spaces are ignored; unparsable text is NULL.
    """
    c = _c(col)
    return F.regexp_replace(c, _EDGE_SPACE, "").try_cast("float").cast("double")


def side_of_flow(col: Column | str) -> Column:
    """Fold a flow label: 'Export' if it contains 'xport', else 'Import'."""
    c = _c(col)
    return F.when(F.coalesce(c.contains("xport"), F.lit(False)),
                  F.lit("Export")).otherwise(F.lit("Import"))


def double_text(col: Column | str) -> Column:
    """Shortest decimal text that reads back to the same double.

    Whole numbers keep '.0'; exponent form with 'E' at 1e7 or above and
    below 1e-3 (500.0, 1.6777217E7).  A cast to text gives this format, but
    on some Java versions a few doubles get a digit too many (2E23 becomes
    1.9999999999999998E23), so texts of 17 digits or more are rounded where
    fewer read back to the same number.
    """
    c = _c(col)
    text = c.cast("string")
    shorter = []
    for digits in (15, 16, 17):
        rounded = F.format_string(f"%.{digits - 1}e", c)
        power = F.regexp_extract(rounded, r"e(.*)$", 1).try_cast("int")
        scientific = F.concat(F.regexp_extract(rounded, r"^(-?\d\.\d+?)0*e", 1), F.lit("E"), power.cast("string"))
        plain = F.regexp_replace(rounded.try_cast("decimal(38,20)").cast("string"), r"(\.\d+?)0+$", "$1")
        shorter.append(F.when(rounded.try_cast("double") == c, F.when(power.between(-3, 6), plain).otherwise(scientific)))
    return F.when(F.length(text) >= 18, F.coalesce(*shorter, text)).otherwise(text)


def utc_day(col: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_c(col), F.current_timezone()))
