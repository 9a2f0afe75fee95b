"""Exporter and importer sides of each join profile.

A side is a DataFrame with ``comm_code``, ``year`` (int), ``country`` and
``weight``; some profiles carry more columns.  The profiles differ in how they
read flows, weights and malformed input, and those differences decide which
rows pair, so each one is kept exactly:

* retrade: flows 'Export'/'Re-Export' against 'Import'/'Re-Import', weight
  text present, weight read as a 32-bit float.
* direct: flows exactly 'Export' against exactly 'Import'; missing weights kept.
* expanded: the retrade sides, exports also at +2000 and imports at +3000.
* validated: raw lines through the validating reader; 'xport' flows export,
  every other valid row imports.
* deduplicated: raw lines with at least seven fields; one exporter per
  commodity, year and weight text (the last read), importers by 'mport'.
* stored: importers from raw lines against the stored export table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens import KEY
from tradelens.functions import (
    all_digits,
    float_weight,
    is_present,
    parse_digits_int,
)
from tradelens.sources.lines import parse_trade_lines

EXPORT_FLOWS = ("Export", "Re-Export")
IMPORT_FLOWS = ("Import", "Re-Import")


def _record_side(records: DataFrame, flows: tuple[str, ...],
                 require_weight: bool) -> DataFrame:
    c = F.col
    cond = c("flow").isin(*flows) & all_digits(c("year"))
    if require_weight:
        cond = cond & is_present(c("weight_kg"))
    return (records
            .filter(cond)
            .select(c("comm_code"),
                    c("year").try_cast("int").alias("year"),
                    c("country_or_area").alias("country"),
                    float_weight(c("weight_kg")).alias("weight"))
            .filter(c("year").isNotNull()))


def retrade_exporters(records: DataFrame) -> DataFrame:
    return _record_side(records, EXPORT_FLOWS, require_weight=True)


def retrade_importers(records: DataFrame) -> DataFrame:
    return _record_side(records, IMPORT_FLOWS, require_weight=True)


def direct_exporters(records: DataFrame) -> DataFrame:
    return _record_side(records, ("Export",), require_weight=False)


def direct_importers(records: DataFrame) -> DataFrame:
    return _record_side(records, ("Import",), require_weight=False)


def filter_year_range(side: DataFrame, lo: int, hi: int) -> DataFrame:
    """Keep side rows whose year lies in [lo, hi] (pushed below the join)."""
    return side.filter(F.col("year").between(lo, hi))


def split_lines(lines: DataFrame, min_fields: int) -> DataFrame:
    """Split raw lines, keeping lines with at least ``min_fields`` pieces."""
    return parse_trade_lines(lines).filter(F.col("field_count") >= min_fields)


def line_importers(lines: DataFrame) -> DataFrame:
    """Importers of the map-side jobs: f4 contains 'mport', weight raw text.

    Lines need seven fields; the year must be all digits to match anything.
    """
    c = F.col
    return (split_lines(lines, 7)
            .filter(F.coalesce(c("f4").contains("mport"), F.lit(False)))
            .select(c("f2").alias("comm_code"),
                    parse_digits_int(c("f1")).alias("year"),
                    c("f0").alias("country"),
                    c("f6").alias("weight"))
            .filter(c("year").isNotNull()))


def last_exporter_per_weight_text(lines: DataFrame) -> DataFrame:
    """One exporter per (comm_code, year text, weight text), the last read.

    Reading order is file name, then line number.  Weight texts compare
    exactly, so '500' and '500.0' stay apart.  ``max_by`` is a partial
    aggregate, so repeated or hot keys combine before the shuffle.
    """
    c = F.col
    exporters = (split_lines(lines, 7)
                 .filter(F.coalesce(c("f4").contains("xport"), F.lit(False))
                         & is_present(c("f6"))))
    return (exporters
            .groupBy(c("f2").alias("comm_code"), c("f1").alias("year"),
                     c("f6").alias("weight_text"))
            .agg(F.max_by(c("f0"), F.struct(c("file_name"), c("line_no"))).alias("country")))


def deduplicated_exporters(lines: DataFrame) -> DataFrame:
    c = F.col
    return (last_exporter_per_weight_text(lines)
            .select(c("comm_code"), parse_digits_int(c("year")).alias("year"),
                    c("country"), c("weight_text").alias("weight"))
            .filter(c("year").isNotNull()))


def stored_exporters(store: DataFrame) -> DataFrame:
    """Complete 'Export' rows of the export table, keyed from ``row_key``.

    comm_code and year are the first two hyphen-separated parts of the key;
    any suffix counts.  A table written by the load job has these columns
    already, and is taken as it is.
    """
    c = F.col
    if "info" not in store.columns:
        return (store.select(*KEY, "flow", "country", "weight").dropna()
                .filter(c("flow") == "Export").drop("flow"))
    parts = F.split(c("row_key"), "-", -1)
    return (store
            .filter((c("info.flow") == "Export") & c("info.country").isNotNull()
                    & c("info.weight").isNotNull())
            .select(F.get(parts, 0).alias("comm_code"),
                    F.get(parts, 1).try_cast("int").alias("year"),
                    c("info.country").alias("country"),
                    c("info.weight").alias("weight"))
            .filter(c("year").isNotNull()))
