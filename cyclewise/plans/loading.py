"""Load request and scan feeds that arrive as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.operators.conform import conform_requests, conform_scans
from cyclewise.operators.declared import REASONS, REQUEST_RULES, SCAN_RULES, conform_declared
from cyclewise.sinks.store import LOADED_REQUESTS, LOADED_SCANS, REJECTED_RECORDS, Store


def load_text_feeds(store: Store, requests: DataFrame, scans: DataFrame) -> None:
    """Store the records that fit their declared schema in conformed shape, and the others with the
    reasons, all at once. Records that were loaded before are ignored."""
    rejected = []
    with store.transaction():
        for feed, records, rules, conform, table, time, event in (
            ("requests", requests, REQUEST_RULES, conform_requests, LOADED_REQUESTS, "code_timestamp", "timestamp_conveyor"),
            ("scans", scans, SCAN_RULES, conform_scans, LOADED_SCANS, "scanner_timestamp", "code_timestamp"),
        ):
            accepted, others = conform_declared(records, rules)
            store.insert_ignore(table, conform(accepted).withColumn("event_date", F.to_date(event)), ["seq"])
            rejected.append(others.dropDuplicates(["seq"]).select(
                F.lit(feed).alias("feed"), F.col("seq").cast("long").alias("seq"), "line_id", F.col(time).alias("event_time"), REASONS,
            ))
        store.insert_ignore(REJECTED_RECORDS, rejected[0].unionByName(rejected[1]), ["feed", "seq"])
