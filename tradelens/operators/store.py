"""Keyed tables on Spark: the export table and the two-family directory.

A keyed table is a Parquet table whose rows carry a text ``row_key``.  Reads
by key are filtered scans (prefix filters reach the Parquet reader), group
reads and joins use the (comm_code, year) bucketing of tables this library
writes, and writes never change a stored version in place: every update
writes a new version beside the old one.

Row keys of the export table have the form ``code-year-n``, where n numbers
the exporters of a commodity and year from 0, heaviest first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens import KEY
from tradelens.operators.ordering import number_within_groups
from tradelens.operators.validation import valid_line_rows

STORE_COLUMNS = ("row_key", "comm_code", "year", "seq", "flow", "country", "weight")
CELLS = ("flow", "country", "weight")
DIRECTORY_FAMILIES = ("personal", "professional")
DIRECTORY_QUALIFIERS = ("name", "city")

# Canonical non-negative integer text (no sign, no leading zeros).
_SUFFIX = r"(0|[1-9][0-9]*)"


def row_key(comm_code: Column, year: Column, seq: Column) -> Column:
    return F.concat_ws("-", comm_code, year.cast("string"), seq.cast("string"))


def key_part(n: int) -> Column:
    """The n-th hyphen-separated part of ``row_key`` (NULL if missing)."""
    return F.get(F.split(F.col("row_key"), "-", -1), n)


def complete(info: str = "info") -> Column:
    """True when the flow, country and weight cells are all present."""
    return (F.col(f"{info}.flow").isNotNull() & F.col(f"{info}.country").isNotNull()
            & F.col(f"{info}.weight").isNotNull())


def line_exports(lines: DataFrame) -> DataFrame:
    """Valid exports of raw lines: comm_code, year, country, weight."""
    return (valid_line_rows(lines)
            .filter(F.col("side") == "Export")
            .select(*KEY, "country", "weight"))


def export_order() -> list[Column]:
    """Numbering order inside a group: heaviest first, then country."""
    return [F.col("weight").desc_nulls_last(), F.col("country").asc_nulls_last()]


def number_exports(exports: DataFrame) -> DataFrame:
    """Store rows: each export numbered from 0 within its group."""
    numbered = number_within_groups(exports, KEY, export_order(), "seq", start=0)
    return numbered.select(
        row_key(F.col("comm_code"), F.col("year"), F.col("seq")).alias("row_key"),
        "comm_code", "year", F.col("seq").cast("int").alias("seq"),
        F.lit("Export").alias("flow"), "country", "weight")


def append_exports(store: DataFrame, exports: DataFrame) -> DataFrame:
    """New exports numbered with the free suffixes of their groups.

    Within each group the new rows, heaviest first, take the smallest
    non-negative n whose key ``code-year-n`` is not stored yet, so gaps fill
    first and no stored key is reused.  Candidates per group are 0..m+u-1
    (m new rows, u used suffixes), which always holds m free values.
    """
    group_text = F.concat_ws("-", F.col("comm_code"), F.col("year").cast("string"))
    used = (store.select(
        F.regexp_extract("row_key", rf"^(.*)-{_SUFFIX}$", 1).alias("_g"),
        F.regexp_extract("row_key", rf"^(.*)-{_SUFFIX}$", 2).alias("_n"))
        .filter(F.col("_n") != "")
        .select("_g", F.col("_n").try_cast("bigint").alias("_n"))
        .filter(F.col("_n").isNotNull())
        .distinct())
    new = number_within_groups(exports.withColumn("_g", group_text), ["_g"], export_order(),
                               "_i", start=0)
    demand = new.groupBy("_g", *KEY).agg(F.count(F.lit(1)).alias("_m"))
    used_count = used.groupBy("_g").agg(F.count(F.lit(1)).alias("_u"))
    candidates = (demand.join(used_count, "_g", "left")
                  .select("_g", F.explode(F.sequence(
                      F.lit(0).cast("bigint"), F.col("_m") + F.coalesce("_u", F.lit(0)) - 1))
                      .alias("_n")))
    free = number_within_groups(candidates.join(used, ["_g", "_n"], "left_anti"), ["_g"],
                                [F.col("_n").asc()], "_i", start=0)
    placed = new.join(free, ["_g", "_i"], "inner")
    return placed.select(
        F.concat_ws("-", F.col("_g"), F.col("_n").cast("string")).alias("row_key"),
        F.col("_n").cast("int").alias("seq"), F.lit("Export").alias("flow"),
        "country", "weight")


def get_group(table: DataFrame, comm_code: str, year: int) -> DataFrame:
    """All stored exports of one commodity and year, in suffix order.

    On a table bucketed by (comm_code, year) the equality filter reads the
    matching rows; the result holds one group, so its order is cheap.
    """
    return (table.filter((F.col("comm_code") == F.lit(comm_code)) & (F.col("year") == F.lit(year)))
            .orderBy("seq"))


def latest_cells(puts: DataFrame, key: str, cells: dict[str, Column], ts: str) -> DataFrame:
    """Per key, each cell's value from the latest put that carries it.

    A NULL cell in a put writes nothing.  ``max_by`` skips rows whose
    ordering is NULL, and it is a partial aggregate, so repeated keys
    combine before the shuffle.
    """
    aggs = [F.max_by(c, F.when(c.isNotNull(), F.col(ts))).alias(name)
            for name, c in cells.items()]
    return puts.groupBy(key).agg(*aggs, F.max(ts).alias("_last_put"))


def upsert_cells(base: DataFrame, puts: DataFrame, key: str,
                 base_cells: dict[str, Column], put_cells: dict[str, Column], ts: str,
                 base_ts: str | None = None) -> DataFrame:
    """Cell-level upsert: put cells replace stored ones, others stay.

    Returns one row per key of either input with the merged cells, plus
    ``_written`` (latest put time, else the stored time) when ``base_ts`` is
    given.
    """
    latest = latest_cells(puts, key, put_cells, ts)
    b = base.select(F.col(key), *[c.alias(f"_b_{n}") for n, c in base_cells.items()],
                    *([F.col(base_ts).alias("_b_ts")] if base_ts else []))
    merged = b.join(latest, key, "full")
    out = [F.col(key)] + [F.coalesce(F.col(n), F.col(f"_b_{n}")).alias(n) for n in base_cells]
    if base_ts:
        out.append(F.coalesce("_last_put", "_b_ts").alias("_written"))
    return merged.select(*out)


def directory_cells() -> list[tuple[str, str]]:
    return [(f, q) for f in DIRECTORY_FAMILIES for q in DIRECTORY_QUALIFIERS]


def read_groups(store: DataFrame) -> DataFrame:
    """Each group's rows in suffix order up to the first absent suffix.

    Only keys of exactly ``code-year-n`` (canonical n) count; a suffix is
    present when all three cells are.
    """
    parsed = (store
              .filter(F.col("row_key").rlike(rf"^[^-]*-[^-]*-{_SUFFIX}$") & complete())
              .select(key_part(0).alias("comm_code"), key_part(1).alias("_year_text"),
                      key_part(2).try_cast("bigint").alias("seq"),
                      F.col("info.flow").alias("flow"), F.col("info.country").alias("country"),
                      F.col("info.weight").alias("weight")))
    return (number_within_groups(parsed, ["comm_code", "_year_text"], [F.col("seq").asc()],
                                 "_pos", start=0)
            .filter(F.col("_pos") == F.col("seq"))
            .select("comm_code", F.col("_year_text").try_cast("int").alias("year"), F.col("seq").cast("int").alias("seq"),
                    "flow", "country", "weight"))


def usable() -> Column:
    """Complete exports whose key begins with a code and a year."""
    flow = F.coalesce(F.col("info.flow") == "Export", F.lit(False))
    keyed = F.col("row_key").rlike(r"^[^-]+-[0-9]+(-|\z)") & key_part(1).try_cast("int").isNotNull()
    return flow & complete() & keyed


def renumber(store: DataFrame) -> DataFrame:
    """The usable rows under new keys ``code-year-n``, n without gaps from 0,
    heaviest first; ``old_key`` is the key before."""
    rows = store.filter(usable()).select(
        F.col("row_key").alias("old_key"), key_part(0).alias("comm_code"), key_part(1).try_cast("int").alias("year"),
        "info", "written_at")
    order = [F.col("info.weight").desc(), F.col("info.country").asc(), F.col("written_at").asc(), F.col("old_key").asc()]
    return (number_within_groups(rows, KEY, order, "seq", start=0)
            .withColumn("row_key", F.concat_ws("-", "comm_code", F.col("year").cast("string"), F.col("seq").cast("string")))
            .select("row_key", "info", "written_at", "old_key", *KEY, F.col("seq").cast("int").alias("seq")))


def audit(store: DataFrame) -> DataFrame:
    """Per (code, year) text pair: rows, incomplete rows, non-export rows,
    malformed keys and suffix gaps, all in one partial aggregate."""
    parts = F.split(F.col("row_key"), "-", -1)
    well_formed = (F.size(parts) == 3) & F.coalesce(F.get(parts, 2).rlike(r"^[0-9]+$"),
                                                     F.lit(False))
    n = F.when(well_formed, F.get(parts, 2).try_cast("bigint"))
    flow = F.col("info.flow")
    return (store
            .select(F.get(parts, 0).alias("comm_code"), F.get(parts, 1).alias("year"),
                    (~complete()).alias("_incomplete"),
                    (flow.isNotNull() & (flow != "Export")).alias("_non_export"),
                    (~well_formed).alias("_odd"), n.alias("_n"))
            .groupBy("comm_code", "year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if("_incomplete").alias("incomplete"),
                 F.count_if("_non_export").alias("non_export"),
                 F.count_if("_odd").alias("odd_keys"),
                 F.max("_n").alias("_max"), F.count_distinct("_n").alias("_used"))
            .select("comm_code", "year", "rows", "incomplete", "non_export", "odd_keys",
                    F.coalesce(F.col("_max") + 1 - F.col("_used"), F.lit(0))
                    .cast("bigint").alias("gaps")))


def stored_export_totals(store: DataFrame) -> DataFrame:
    """Per (comm_code, year, country): complete stored 'Export' rows and
    their weight sum, keyed from the first two parts of ``row_key``."""
    return (store
            .filter((F.col("info.flow") == "Export") & complete())
            .select(key_part(0).alias("comm_code"), key_part(1).try_cast("int").alias("year"),
                    F.col("info.country").alias("country"), F.col("info.weight").alias("weight"))
            .groupBy(*KEY, "country")
            .agg(F.count(F.lit(1)).alias("stored_rows"), F.sum("weight").alias("stored_weight")))


def reconcile(expected: DataFrame, store: DataFrame) -> DataFrame:
    """Expected exports against the stored ones, per group and country."""
    exp = (expected.groupBy(*KEY, "country")
           .agg(F.count(F.lit(1)).alias("expected_rows"), F.sum("weight").alias("expected_weight")))
    both = exp.join(stored_export_totals(store), [*KEY, "country"], "full")
    er, sr = F.col("expected_rows"), F.col("stored_rows")
    ew, sw = F.col("expected_weight"), F.col("stored_weight")
    close = F.abs(ew - sw) <= F.lit(1e-9) * F.greatest(F.abs(ew), F.abs(sw))
    status = (F.when(sr.isNull(), F.lit("missing"))
              .when(er.isNull(), F.lit("extra"))
              .when((er == sr) & (((ew == sw) | close) | (ew.isNull() & sw.isNull())),
                    F.lit("same"))
              .otherwise(F.lit("different")))
    return both.select(*KEY, "country", F.coalesce(er, F.lit(0)).cast("bigint").alias("expected_rows"),
                       F.coalesce(sr, F.lit(0)).cast("bigint").alias("stored_rows"),
                       ew.alias("expected_weight"), sw.alias("stored_weight"),
                       status.alias("status"))


def scan_prefix(store: DataFrame, prefix: str, exports_only: bool = False) -> DataFrame:
    """Rows whose key starts with ``prefix`` (a Parquet-level filter)."""
    rows = store.filter(F.col("row_key").startswith(prefix)) if prefix else store
    if exports_only:
        rows = rows.filter(F.col("info.flow") == "Export")
    return rows.select("row_key", F.col("info.flow").alias("flow"),
                       F.col("info.country").alias("country"), F.col("info.weight").alias("weight"))


def scan_cells(rows: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Chosen 'family.qualifier' cells per row; rows with none left out."""
    cols = [F.col(c).alias(c.replace(".", "_")) for c in cells]
    names = [c.replace(".", "_") for c in cells]
    out = rows.select("row_key", *cols)
    return out.dropna(how="all", subset=names)
