"""Raw trade lines split into positional fields, as the line jobs read them.

Each ', ' becomes one space (so a quoted value whose comma is followed by a
space stays in one field), trailing commas are removed, and the rest is split
at every comma.  Quotes, carriage returns and byte-order marks stay in the
values.  Lines keep their file name and line number so that "last read"
rules have an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_FIELDS = 10
FIELD_NAMES = tuple(f"f{i}" for i in range(N_FIELDS))


def split_line(line: Column) -> Column:
    """The array of pieces of one raw line."""
    joined = F.replace(line, F.lit(", "), F.lit(" "))
    trimmed = F.regexp_replace(joined, ",+$", "")
    return F.split(trimmed, ",", -1)


def parse_trade_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")
                      ) -> DataFrame:
    """One row per line: kept columns, field_count and fields f0..f9.

    Missing fields are NULL and pieces after the tenth are dropped.
    """
    # The fields come out of a one-element generator: filters on them then
    # stay above it, instead of being pushed below and re-splitting the line
    # once for every field they mention.
    fields = F.struct(F.size("_parts").cast("int").alias("field_count"),
                      *[F.get("_parts", i).alias(name) for i, name in enumerate(FIELD_NAMES)])
    return (lines
            .select(*keep, split_line(F.col("line")).alias("_parts"))
            .select(*keep, F.inline(F.array(fields))))


def read_line_files(spark: SparkSession, path: str, any_ending: bool = False) -> DataFrame:
    """Delivered text files as (file_name, line_no, line), lines counted from 0.

    A large file is read in splits.  Lines are counted inside each split, and a
    line's number adds the lines of the splits before its own, so no task has to
    see a whole file.  A byte-order mark that begins a file is dropped.

    Only a line feed ends a line, and carriage returns stay.  With
    ``any_ending`` a carriage return ends a line too, alone or with a line feed.
    """
    split = ["_file", "_start"]
    reader = spark.read if any_ending else spark.read.option("lineSep", "\n")
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"), F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_at"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy(*split).count().select(*split, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*split).orderBy("_at")) - 1
    return (lines.withColumn("_inside", inside).join(before, split)
            .select("file_name", (F.col("_before") + F.col("_inside")).alias("line_no"), "line"))


def read_trade_text(spark: SparkSession, path: str) -> DataFrame:
    """A folder of delivered text files as numbered lines, whatever ends them."""
    return read_line_files(spark, path, any_ending=True)
