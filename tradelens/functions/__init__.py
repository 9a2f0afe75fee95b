"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tradelens.functions.text import (
    DECIMAL_PATTERN,
    DIGITS_PATTERN,
    INT_PATTERN,
    all_digits,
    double_text,
    float_weight,
    is_decimal,
    is_int,
    is_present,
    parse_decimal,
    parse_digits_int,
    parse_int,
    parse_long,
    side_of_flow,
    utc_day,
)

__all__ = [
    "DECIMAL_PATTERN", "DIGITS_PATTERN", "INT_PATTERN", "all_digits", "double_text",
    "float_weight", "is_decimal", "is_int", "is_present", "parse_decimal", "parse_digits_int",
    "parse_int", "parse_long", "side_of_flow", "utc_day",
]
