"""Bring each raw feed to its declared shape: one event-time column, integer status, exact codes.

``*_events`` functions rename and convert without dropping anything; the correlation reads
those, because its own grouping already makes replayed rows harmless. ``conform_*`` functions
also drop replayed rows (same ``seq``): the feeds guarantee that rows sharing a seq are copies,
so one row per seq is kept without comparing payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.functions.status import status_int
from cyclewise.functions.timefmt import has_no_event_time, to_second, with_event_time


def request_events(requests: DataFrame) -> DataFrame:
    """seq, line_id, timestamp_conveyor (request time, whole second), ingested_at.

    Line and request time are never null in the feed; the explicit filter states it once at the
    source, so every branch of a plan carries the same predicate and Spark can reuse shuffles.
    """
    return requests.where(F.col("line_id").isNotNull() & F.col("code_timestamp").isNotNull()).select(
        "seq",
        "line_id",
        to_second("code_timestamp").alias("timestamp_conveyor"),
        "ingested_at",
    )


def conform_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct seq of the request feed, request time truncated to the second."""
    return request_events(requests).dropDuplicates(["seq"])


def scan_events(scans: DataFrame) -> DataFrame:
    """seq, line_id, code_timestamp (scan time, whole second), exact codes, ingested_at."""
    return scans.where(F.col("line_id").isNotNull() & F.col("scanner_timestamp").isNotNull()).select(
        "seq",
        "line_id",
        to_second("scanner_timestamp").alias("code_timestamp"),
        "product_code",
        F.col("operator_id").alias("operator_code"),
        F.col("work_order").alias("order_id"),
        "ingested_at",
    )


def conform_scans(scans: DataFrame) -> DataFrame:
    """One row per distinct seq of the scan feed; codes are kept exactly as stored."""
    return scan_events(scans).dropDuplicates(["seq"])


def equipment_events(equipment: DataFrame) -> DataFrame:
    """Every equipment row with its event time (null when it cannot be formed) and the reason.

    Columns: seq, line_id, timestamp_equipment, status_raw, field_24, ingested_at,
    date_field, time_field, reject_reason.
    """
    present = equipment.where(F.col("line_id").isNotNull())
    timed = with_event_time(present, "date_field", "time_field", "timestamp_equipment", "reject_reason")
    return timed.select(
        "seq",
        "line_id",
        "timestamp_equipment",
        F.col("status_field").alias("status_raw"),
        status_int("status_field").alias("field_24"),
        "ingested_at",
        "date_field",
        "time_field",
        "reject_reason",
    )


def reading_events(equipment: DataFrame) -> DataFrame:
    """seq, line_id, timestamp_equipment, status_raw, field_24, ingested_at for every row.

    Rows whose time cannot be formed keep a null ``timestamp_equipment``; they fall in no
    cycle window, so the correlation drops them without a filter of its own. (A filter on the
    parsed time placed here would be pushed below the parsing projections and re-evaluate the
    whole parse inside the predicate, several times slower.)
    """
    return equipment_events(equipment).select(
        "seq", "line_id", "timestamp_equipment", "status_raw", "field_24", "ingested_at"
    )


def timed_reading_events(equipment: DataFrame) -> DataFrame:
    """``reading_events`` of the rows whose event time can be formed."""
    return reading_events(equipment.where(~has_no_event_time("date_field", "time_field")))


def conform_equipment(equipment: DataFrame) -> DataFrame:
    """One row per distinct seq whose event time can be formed, with its integer status."""
    return (
        equipment_events(equipment)
        .dropDuplicates(["seq"])
        .where(F.col("reject_reason").isNull())
        .select("seq", "line_id", "timestamp_equipment", "status_raw", "field_24", "ingested_at")
    )


def quarantined_readings(equipment: DataFrame) -> DataFrame:
    """Side output of ``conform_equipment``: rows without an event time, with the reason. Only these
    rows are moved to find replays."""
    return (
        equipment_events(equipment.where(has_no_event_time("date_field", "time_field")))
        .dropDuplicates(["seq"])
        .where(F.col("reject_reason").isNotNull())
        .select(
            "seq", "line_id", "date_field", "time_field", F.col("reject_reason").alias("reason")
        )
    )


def normalize_timestamps(requests: DataFrame, scans: DataFrame, equipment: DataFrame) -> DataFrame:
    """feed, seq, line_id, event_time, is_valid, ingested_at: one row per (feed, seq).

    Equipment rows whose time cannot be formed are kept with a null event time.
    """
    parts = [
        request_events(requests).select(
            F.lit("requests").alias("feed"), "seq", "line_id",
            F.col("timestamp_conveyor").alias("event_time"), "ingested_at",
        ),
        scan_events(scans).select(
            F.lit("scans").alias("feed"), "seq", "line_id",
            F.col("code_timestamp").alias("event_time"), "ingested_at",
        ),
        equipment_events(equipment).select(
            F.lit("equipment").alias("feed"), "seq", "line_id",
            F.col("timestamp_equipment").alias("event_time"), "ingested_at",
        ),
    ]
    unioned = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return unioned.dropDuplicates(["feed", "seq"]).withColumn(
        "is_valid", F.col("event_time").isNotNull()
    )
