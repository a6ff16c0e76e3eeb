"""Audits of the correlation: what was dropped, why, and how healthy the feeds are.

All of them are set operations (anti and semi joins, grouped counts) over the same windows and
assignments the correlation uses, so they account for exactly the rows it keeps or drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.config import DEFAULT, CycleConfig
from cyclewise.functions.status import current_state, has_mask, status_int
from cyclewise.functions.timefmt import seconds_between
from cyclewise.operators.intervals import assign_to_windows

WINDOW_KEY = ["line_id", "timestamp_conveyor"]


def _readings_per_window(range_joined: DataFrame) -> DataFrame:
    return range_joined.groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("readings"))


def requests_without_scan(windows: DataFrame, first_scans: DataFrame, range_joined: DataFrame) -> DataFrame:
    """Windows with no scan, with the number of readings they hold (dropped from all results)."""
    missing = windows.join(first_scans.select(*WINDOW_KEY), WINDOW_KEY, "left_anti")
    counted = missing.join(_readings_per_window(range_joined), WINDOW_KEY, "left")
    return counted.select(
        "line_id", "timestamp_conveyor", "window_end",
        F.coalesce("readings", F.lit(0).cast("long")).alias("readings"),
    )


def interrupted_cycles(windows: DataFrame, combined: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """Closed windows without a combined row that has any bit of ``interrupted_mask`` set."""
    per_window = combined.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(has_mask("field_24", config.interrupted_mask).cast("int")).alias("_reached"),
    )
    closed = windows.where(~F.col("is_open"))
    joined = closed.join(per_window, WINDOW_KEY, "left")
    return joined.where(F.coalesce(F.col("_reached"), F.lit(0)) == 0).select(
        "line_id", "timestamp_conveyor",
        F.col("window_end").alias("next_request"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
    )


def processing_statistics(combined: DataFrame) -> DataFrame:
    """Per line: combined rows, first and last request, distinct requests and distinct scans."""
    return combined.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("timestamp_conveyor").alias("rows_with_request"),
        F.min("timestamp_conveyor").alias("first_request"),
        F.max("timestamp_conveyor").alias("last_request"),
        F.countDistinct("timestamp_conveyor").alias("distinct_requests"),
        F.countDistinct("code_timestamp").alias("distinct_scans"),
    )


def unknown_product_codes(scans: DataFrame, catalog: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """Scanned codes missing from the catalog, with scan and line counts and a likely cause:
    'padded' (blanks around a catalog code), 'case' (a catalog code in other case),
    'garbled' (longer than 20 characters) or 'unknown'."""
    codes = scans.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.count(F.lit(1)).alias("scans"), F.countDistinct("line_id").alias("lines")
    )
    cat = catalog.select(F.col("product_code"))
    missing = codes.join(cat, "product_code", "left_anti")
    trimmed = cat.select(F.col("product_code").alias("_trim_hit"))
    lowered = cat.select(F.lower("product_code").alias("_lower_hit")).distinct()
    with_trim = missing.join(trimmed, F.trim(missing["product_code"]) == F.col("_trim_hit"), "left")
    with_both = with_trim.join(
        lowered, F.lower(F.trim(with_trim["product_code"])) == F.col("_lower_hit"), "left"
    )
    cause = (
        F.when(F.col("_trim_hit").isNotNull(), F.lit("padded"))
        .when(F.col("_lower_hit").isNotNull(), F.lit("case"))
        .when(F.length("product_code") > 20, F.lit("garbled"))
        .otherwise(F.lit("unknown"))
    )
    return with_both.select("product_code", "scans", "lines", cause.alias("cause"))


def status_value_profile(equipment: DataFrame) -> DataFrame:
    """Distinct raw status values (NaN one group, null another) with decoding and counts.

    ``equipment``: one row per seq with line_id and status_raw.
    """
    raw = F.col("status_raw")
    grouped = equipment.groupBy(raw.alias("status_raw"), F.coalesce(F.isnan(raw), F.lit(False)).alias("is_nan")).agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("line_id").alias("lines")
    )
    return grouped.select(
        "status_raw", "is_nan",
        status_int("status_raw").alias("field_24"),
        current_state("status_raw").alias("v24_description"),
        "readings", "lines",
    )


def duplicate_feed_rows(raw_events: DataFrame, normalized: DataFrame) -> DataFrame:
    """Per feed: stored rows, distinct seq, replays, and seqs sharing their line and second.

    ``raw_events``: feed, seq for every stored row; ``normalized``: one row per (feed, seq)
    with line_id and event_time.
    """
    totals = raw_events.groupBy("feed").agg(
        F.count(F.lit(1)).alias("total_rows"), F.countDistinct("seq").alias("distinct_seq")
    )
    shared = (
        normalized.where(F.col("event_time").isNotNull())
        .groupBy("feed", "line_id", "event_time")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("feed")
        .agg(F.sum("_n").alias("shared_second_rows"))
    )
    joined = totals.join(shared, "feed", "left")
    return joined.select(
        "feed", "total_rows", "distinct_seq",
        (F.col("total_rows") - F.col("distinct_seq")).alias("replayed_rows"),
        F.coalesce("shared_second_rows", F.lit(0).cast("long")).alias("shared_second_rows"),
    )


def orphan_readings(windows: DataFrame, first_scans: DataFrame, readings: DataFrame,
                    quarantined: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """Every reading seq that does not become a combined row, with the first reason that applies:
    'bad_time', 'outside_windows', 'no_scan' or 'same_second'.

    ``readings``: one row per seq with a valid time; ``quarantined``: rejected seqs.
    """
    flagged = windows.select(*WINDOW_KEY, "window_end").join(
        first_scans.select(*WINDOW_KEY, F.lit(True).alias("has_scan")), WINDOW_KEY, "left"
    )
    r = readings.select("seq", "line_id", "timestamp_equipment")
    assigned = assign_to_windows(flagged, r, "timestamp_equipment", config)
    reason = (
        F.when(F.col("has_scan").isNull(), F.lit("no_scan"))
        .when(~F.col("_first_in_second"), F.lit("same_second"))
    )
    inside = assigned.select("seq", "line_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    outside = r.join(assigned.select("seq"), "seq", "left_anti").select(
        "seq", "line_id", F.lit("outside_windows").alias("reason")
    )
    bad = quarantined.select("seq", "line_id", F.lit("bad_time").alias("reason"))
    return bad.unionByName(outside).unionByName(inside)


def orphan_scans(windows: DataFrame, scans: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """Every scan seq that is not the first scan of a window: 'outside_windows' or 'not_first'.

    ``scans``: one row per seq (see ``conform_scans``).
    """
    s = scans.select("seq", "line_id", "code_timestamp")
    assigned = assign_to_windows(windows.select(*WINDOW_KEY, "window_end"), s, "code_timestamp", config)
    firsts = assigned.groupBy(*WINDOW_KEY).agg(F.min(F.struct("code_timestamp", "seq")).alias("_f"))
    chosen = firsts.select(F.col("_f.seq").alias("seq"))
    not_first = assigned.join(chosen, "seq", "left_anti").select(
        "seq", "line_id", "code_timestamp", F.lit("not_first").alias("reason")
    )
    outside = s.join(assigned.select("seq"), "seq", "left_anti").select(
        "seq", "line_id", "code_timestamp", F.lit("outside_windows").alias("reason")
    )
    return outside.unionByName(not_first)


def ingestion_lag_by_feed(normalized: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per feed, line and event date: rows, rows ingested over an hour late, largest lag."""
    lag = seconds_between("event_time", "ingested_at")
    return (
        normalized.where(F.col("event_time").isNotNull())
        .withColumn("_lag", lag)
        .groupBy("feed", "line_id", F.to_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((F.col("_lag") > late_after_seconds).cast("long")).alias("late_rows"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def open_cycles(windows: DataFrame, first_scans: DataFrame, range_joined: DataFrame,
                readings: DataFrame) -> DataFrame:
    """Each line's open (latest) window: scan present, readings inside, readings after its tail.

    ``readings``: one row per valid reading seq. The open window table has one row per line,
    so the after-tail count is an equi-join on line_id against a one-row-per-key table.
    """
    open_w = windows.where("is_open").select(*WINDOW_KEY, "window_end")
    with_scan = open_w.join(first_scans.select(*WINDOW_KEY, F.lit(True).alias("_scan")), WINDOW_KEY, "left")
    inside = with_scan.join(_readings_per_window(range_joined), WINDOW_KEY, "left")
    tails = open_w.select("line_id", F.col("window_end").alias("_end"))
    after = (
        readings.select("line_id", "timestamp_equipment")
        .join(tails, "line_id")
        .where(F.col("timestamp_equipment") > F.col("_end"))
        .groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("readings_after_tail"))
    )
    return inside.join(after, "line_id", "left").select(
        "line_id", "timestamp_conveyor", "window_end",
        F.coalesce("_scan", F.lit(False)).alias("has_scan"),
        F.coalesce("readings", F.lit(0).cast("long")).alias("readings"),
        F.coalesce("readings_after_tail", F.lit(0).cast("long")).alias("readings_after_tail"),
    )
