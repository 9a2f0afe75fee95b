"""Load the named parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table.  Reads are lazy, so
Catalyst pushes filters and column selections down into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_RECORDS = "trade_records"
TRADE_LINES = "trade_lines"
EXPORT_STORE = "export_store"
STORE_PUTS = "store_puts"
DIRECTORY_ROWS = "directory_rows"
DIRECTORY_PUTS = "directory_puts"

# The ten record fields, in delivery order.
RECORD_FIELDS = (
    "country_or_area", "year", "comm_code", "commodity", "flow",
    "trade_usd", "weight_kg", "quantity_name", "quantity", "category",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADE_RECORDS)


def trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADE_LINES)


def export_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_STORE)


def store_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE_PUTS)


def directory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DIRECTORY_ROWS)


def directory_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DIRECTORY_PUTS)


# Declared schemas, for streaming reads of table files as they arrive.
TRADE_LINES_SCHEMA = "file_name string, line_no bigint, line string"
TRADE_RECORDS_SCHEMA = (", ".join(f"{c} string" for c in RECORD_FIELDS)
                        + ", source_file string, line_no bigint, received_at timestamp")
STORE_INFO_TYPE = "struct<flow: string, country: string, weight: double>"
STORE_PUTS_SCHEMA = f"row_key string, info {STORE_INFO_TYPE}, put_at timestamp"
EXPORT_STORE_SCHEMA = f"row_key string, info {STORE_INFO_TYPE}, written_at timestamp"
