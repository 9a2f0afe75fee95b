"""Headed, quoted trade CSV files read as ten text columns.

The schema is declared, never inferred.  Malformed lines (too few or too many
fields) are dropped.  Spark's CSV parser normally prunes unselected columns,
which makes the set of dropped lines depend on the projection (a count sees
every line); the reader therefore switches that pruning off for the session,
so the kept rows are the same whatever a caller later selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradelens.sources.tables import RECORD_FIELDS

TRADE_TEXT_SCHEMA = StructType(
    [StructField(name, StringType(), True) for name in RECORD_FIELDS])

_PRUNING = "spark.sql.csv.parser.columnPruning.enabled"


def read_trade_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read trade CSV files with a header into ten nullable text columns.

    Lines with another field count than ten are dropped; empty fields,
    quoted or not, become NULL.
    """
    # Column pruning would let DROPMALFORMED keep short lines when only some
    # columns are read; the setting is read when a query is planned.
    spark.conf.set(_PRUNING, "false")
    raw = (spark.read
            .schema(TRADE_TEXT_SCHEMA)
            .option("header", "true")
            .option("mode", "DROPMALFORMED")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", "false")
            .option("enforceSchema", "true")
            .csv(path))
    return raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in RECORD_FIELDS])


def write_trade_csv(df: DataFrame, path: str) -> None:
    """Write the ten record fields as headed CSV (quotes doubled)."""
    (df.select(*RECORD_FIELDS).write
       .mode("errorifexists")
       .option("header", "true")
       .option("quote", '"')
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
