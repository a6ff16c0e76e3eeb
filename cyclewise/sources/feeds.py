"""Readers for the raw feeds, the catalog and the processing marks, with declared schemas.

Every table is read with an explicit schema (no inference), so a drifting file fails loudly
instead of silently changing types, and Catalyst can prune columns and push filters into the
Parquet scan. ``tables_dir`` holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REQUESTS = "conveyor_requests"
SCANS = "product_scans"
EQUIPMENT = "equipment_records"
CATALOG = "product_catalog"
MARKS = "processing_marks"

REQUESTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line_id", T.StringType()),
    T.StructField("code_timestamp", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SCANS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line_id", T.StringType()),
    T.StructField("scanner_timestamp", T.TimestampNTZType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("operator_id", T.StringType()),
    T.StructField("work_order", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

EQUIPMENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line_id", T.StringType()),
    T.StructField("date_field", T.DateType()),
    T.StructField("time_field", T.StringType()),
    T.StructField("status_field", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("code_description", T.StringType()),
])

MARKS_SCHEMA = T.StructType([
    T.StructField("line_id", T.StringType()),
    T.StructField("last_processed_time", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SCHEMAS = {
    REQUESTS: REQUESTS_SCHEMA,
    SCANS: SCANS_SCHEMA,
    EQUIPMENT: EQUIPMENT_SCHEMA,
    CATALOG: CATALOG_SCHEMA,
    MARKS: MARKS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Feeds:
    """The raw inputs of the correlation, as lazily read DataFrames."""

    requests: DataFrame
    scans: DataFrame
    equipment: DataFrame
    catalog: DataFrame
    marks: DataFrame


def load_feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    return Feeds(
        requests=read_table(spark, tables_dir, REQUESTS),
        scans=read_table(spark, tables_dir, SCANS),
        equipment=read_table(spark, tables_dir, EQUIPMENT),
        catalog=read_table(spark, tables_dir, CATALOG),
        marks=read_table(spark, tables_dir, MARKS),
    )
