"""Correlation of requests, scans and readings into the combined per-reading table.

Plan, per line and time bucket (see ``intervals``):

1. cycle windows from the distinct request times;
2. scans assigned to windows, the first scan of each window kept (a partial aggregate);
3. windows that have a scan get their product description (catalog broadcast when small);
4. readings assigned to those windows in one sorted pass that also keeps, per line and second,
   the reading with the smallest seq.

Readings are shuffled once, by (line_id, bucket). Nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.config import (
    COMBINED_MISSING_DESCRIPTION,
    DEFAULT,
    PROCESS_MISSING_DESCRIPTION,
    CycleConfig,
)
from cyclewise.functions.status import current_state, state_history, status_int
from cyclewise.operators.conform import request_events, scan_events, reading_events
from cyclewise.operators.intervals import assign_to_windows, cycle_windows

COMBINED_COLUMNS = [
    "line_id",
    "timestamp_conveyor",
    "timestamp_equipment",
    "code_timestamp",
    "field_24",
    "v24_description",
    "is_completed",
    "product_code",
    "code_description",
    "operator_code",
    "order_id",
]
COMBINED_KEY = ["line_id", "timestamp_conveyor", "timestamp_equipment"]


def describe_products(df: DataFrame, catalog: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """Add ``_catalog_description`` (null on a miss) by exact product_code.

    The catalog is joined to one row per cycle or per code, never to per-reading rows. No
    broadcast is forced: the planner broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (the catalog is a fixed-size dimension) and
    falls back to a shuffled join otherwise; AQE re-checks the size at run time.
    """
    cat = catalog.select(
        F.col("product_code").alias("_cat_code"),
        F.col("code_description").alias("_catalog_description"),
    )
    joined = df.join(cat, df["product_code"] == cat["_cat_code"], "left")
    return joined.drop("_cat_code")


def catalog_lookup(scan_codes: DataFrame, catalog: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """product_code, in_catalog, code_description ('' on a miss), process_description
    ('NO DESCRIPTION' on a miss), one row per distinct non-null scanned code."""
    codes = scan_codes.select("product_code").where(F.col("product_code").isNotNull()).distinct()
    described = describe_products(codes, catalog, config)
    return described.select(
        "product_code",
        F.col("_catalog_description").isNotNull().alias("in_catalog"),
        F.coalesce("_catalog_description", F.lit(COMBINED_MISSING_DESCRIPTION)).alias("code_description"),
        F.coalesce("_catalog_description", F.lit(PROCESS_MISSING_DESCRIPTION)).alias("process_description"),
    )


def first_scan_asof(windows: DataFrame, scans: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """The earliest scan (then smallest seq) of each window, for windows that have one.

    ``scans``: seq, line_id, code_timestamp, product_code, operator_code, order_id.
    Returns line_id, timestamp_conveyor, window_end, code_timestamp, product_code,
    operator_code, order_id.
    """
    w = windows.select("line_id", "timestamp_conveyor", "window_end")
    s = scans.select("seq", "line_id", "code_timestamp", "product_code", "operator_code", "order_id")
    assigned = assign_to_windows(w, s, "code_timestamp", config)
    first = assigned.groupBy("line_id", "timestamp_conveyor").agg(
        F.min(
            F.struct("code_timestamp", "seq", "window_end", "product_code", "operator_code", "order_id")
        ).alias("_f")
    )
    return first.select(
        "line_id",
        "timestamp_conveyor",
        F.col("_f.window_end").alias("window_end"),
        F.col("_f.code_timestamp").alias("code_timestamp"),
        F.col("_f.product_code").alias("product_code"),
        F.col("_f.operator_code").alias("operator_code"),
        F.col("_f.order_id").alias("order_id"),
    )


def equipment_range_join(windows: DataFrame, readings: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """seq, line_id, timestamp_conveyor, timestamp_equipment, field_24: each reading (one row
    per seq) that lies in a window of its line."""
    w = windows.select("line_id", "timestamp_conveyor", "window_end")
    r = readings.select("seq", "line_id", "timestamp_equipment", "field_24")
    assigned = assign_to_windows(w, r, "timestamp_equipment", config)
    return assigned.where("_first_copy").select(
        "seq", "line_id", "timestamp_conveyor", "timestamp_equipment", "field_24"
    )


def scanned_windows(windows: DataFrame, scans: DataFrame, catalog: DataFrame,
                    config: CycleConfig = DEFAULT) -> DataFrame:
    """Windows that have a first scan, with the scan's values and the combined-row description."""
    first = first_scan_asof(windows, scans, config)
    described = describe_products(first, catalog, config)
    return described.select(
        "line_id",
        "timestamp_conveyor",
        "window_end",
        "code_timestamp",
        "product_code",
        "operator_code",
        "order_id",
        F.coalesce("_catalog_description", F.lit(COMBINED_MISSING_DESCRIPTION)).alias("code_description"),
    )


def combine(windows_with_scan: DataFrame, readings: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """Combined rows: one per (line, window, reading second), from the smallest-seq reading."""
    r = readings.select("seq", "line_id", "timestamp_equipment", "status_raw")
    assigned = assign_to_windows(windows_with_scan, r, "timestamp_equipment", config)
    return assigned.where("_first_in_second").select(
        "line_id",
        "timestamp_conveyor",
        "timestamp_equipment",
        "code_timestamp",
        status_int("status_raw").alias("field_24"),
        current_state("status_raw").alias("v24_description"),
        state_history("status_raw").alias("is_completed"),
        "product_code",
        "code_description",
        "operator_code",
        "order_id",
    )


def correlate(requests: DataFrame, scans: DataFrame, equipment: DataFrame, catalog: DataFrame,
              config: CycleConfig = DEFAULT) -> DataFrame:
    """Combined rows from the raw feeds (replayed rows, input order and arrival times do not matter)."""
    windows = cycle_windows(request_events(requests), config)
    scanned = scanned_windows(windows, scan_events(scans), catalog, config)
    return combine(scanned, reading_events(equipment), config)
