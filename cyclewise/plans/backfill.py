"""Repair of the stored tables after feed rows arrived late.

A late row changes the cycle whose window holds it, and a late request also splits that window in
two. Those cycles are found by assigning the late rows to the windows of all requests, so only the
(line, date) pairs that hold them are correlated again. What differs from the stored rows is
replaced, the summaries of those dates follow, and a report says what changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.config import DEFAULT, CycleConfig
from cyclewise.functions.timefmt import zoneless
from cyclewise.operators import conform
from cyclewise.operators.correlate import COMBINED_COLUMNS, COMBINED_KEY, combine, scanned_windows
from cyclewise.operators.intervals import assign_to_windows
from cyclewise.plans import stored
from cyclewise.plans.batch import Correlation
from cyclewise.plans.incremental import with_process_date
from cyclewise.sinks.store import COMBINED, REJECTED, Store, new_store
from cyclewise.sources.feeds import Feeds, load_feeds

DAY = ["line_id", "process_date"]


def arrived(feeds: Feeds, condition: Column) -> Feeds:
    """The rows of the three feeds whose arrival meets the condition."""
    return replace(
        feeds,
        requests=feeds.requests.where(condition),
        scans=feeds.scans.where(condition),
        equipment=feeds.equipment.where(condition),
    )


def days_with_late_rows(windows: DataFrame, late: Feeds, config: CycleConfig = DEFAULT) -> DataFrame:
    """(line_id, process_date) of every cycle that the late rows may change. ``windows`` are those of
    all requests, late ones included."""
    requests = conform.request_events(late.requests)
    events = (
        requests.select("seq", "line_id", F.col("timestamp_conveyor").alias("event_time"))
        .unionByName(conform.scan_events(late.scans).select("seq", "line_id", F.col("code_timestamp").alias("event_time")))
        .unionByName(conform.reading_events(late.equipment).select(
            "seq", "line_id", F.col("timestamp_equipment").alias("event_time")))
    )
    held = assign_to_windows(windows.select("line_id", "timestamp_conveyor", "window_end"), events, "event_time", config)
    started = held.select("line_id", "timestamp_conveyor").unionByName(requests.select("line_id", "timestamp_conveyor"))
    return with_process_date(started).select(*DAY).distinct()


def combined_of_days(c: Correlation, days: DataFrame) -> DataFrame:
    """The combined rows of the cycles requested on ``days``; reads only readings of the dates that
    these cycles cover."""
    windows = with_process_date(c.windows).join(days, DAY, "left_semi").drop("process_date")
    covered = windows.select(
        "line_id", F.explode(F.sequence(F.to_date("timestamp_conveyor"), F.to_date("window_end"))).alias("date_field")
    ).distinct()
    first, last = covered.agg(F.min("date_field"), F.max("date_field")).first()
    readings = c.feeds.equipment.where(F.col("date_field").between(F.lit(first), F.lit(last)))
    readings = readings.join(covered, ["line_id", "date_field"], "left_semi")
    scanned = scanned_windows(windows, c.scan_events, c.feeds.catalog, c.config)
    return with_process_date(combine(scanned, conform.reading_events(readings), c.config))


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per line and request date: combined rows added, removed and changed, and cycles before and after.
    Days without a difference are left out."""
    values = F.struct(*[c for c in COMBINED_COLUMNS if c not in COMBINED_KEY])
    rows = before.select(*COMBINED_KEY, values.alias("_old")).join(
        after.select(*COMBINED_KEY, values.alias("_new")), COMBINED_KEY, "full_outer"
    )
    old, new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    per_cycle = rows.groupBy("line_id", "timestamp_conveyor").agg(
        F.count_if(~old).alias("added"),
        F.count_if(~new).alias("removed"),
        F.count_if(old & new & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"),
        F.bool_or(old).alias("was"),
        F.bool_or(new).alias("is"),
    )
    return with_process_date(per_cycle).groupBy(*DAY).agg(
        F.sum("added").alias("rows_added"),
        F.sum("removed").alias("rows_removed"),
        F.sum("changed").alias("rows_changed"),
        F.count_if("was").alias("cycles_before"),
        F.count_if("is").alias("cycles_after"),
    ).where("rows_added + rows_removed + rows_changed > 0")


def backfill(store: Store, feeds: Feeds, since: dt.datetime, config: CycleConfig = DEFAULT) -> DataFrame:
    """Bring ``store`` to what a run over all ``feeds`` gives, where it holds the rows that arrived
    before ``since``. Returns ``compare_days`` of what was stored and what is stored now.

    The order in which late rows arrived does not matter, and a second run changes nothing. All
    changes are published at once, so a run that is stopped leaves the store as it was.
    """
    late = arrived(feeds, F.col("ingested_at") >= zoneless(since))
    c = Correlation(feeds, config)
    days = store._materialize(days_with_late_rows(c.windows, late, config))
    after = store._materialize(combined_of_days(c, days))
    before = store.read(COMBINED).join(days, DAY, "left_semi")
    report = store._materialize(compare_days(before, after))

    with store.transaction():
        store.replace_days(COMBINED, after.join(report, DAY, "left_semi"), report.select(*DAY))
        stored.refresh_all(store, feeds.catalog, report.select(*DAY), config, rebuild=True)
        store.replace_table(REJECTED, conform.quarantined_readings(feeds.equipment))
        store.write_marks(stored.scanned_marks(c))
    return report


def backfill_late_arrivals(spark: SparkSession, tables_dir: str,
                           cutoff: dt.datetime = dt.datetime(2025, 9, 12)) -> DataFrame:
    """Store and summarise what had arrived before ``cutoff``, take in everything that came later, and
    report the changes to request dates before the cutoff's."""
    store = new_store(spark)
    feeds = load_feeds(spark, tables_dir)
    stored.correlate_batch(store, arrived(feeds, F.col("ingested_at") < zoneless(cutoff)))
    stored.refresh_all(store, feeds.catalog)
    return backfill(store, feeds, cutoff).where(F.col("process_date") < F.lit(cutoff.date()))
