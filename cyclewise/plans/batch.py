"""Batch jobs over a folder of tables: each takes (spark, tables_dir, ...) and returns a DataFrame.

``tables_dir`` holds the raw feeds, the catalog and the processing marks as
``<name>.parquet`` (see ``sources.feeds``). Each job builds one lazy plan from the shared
building blocks in ``Correlation``; nothing is collected to the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.config import DEFAULT, CycleConfig
from cyclewise.functions.status import current_state, has_mask, is_complete_status, state_count, state_history
from cyclewise.functions.timefmt import zoneless
from cyclewise.operators import audit, conform, cycles, kpis, losses, reports
from cyclewise.operators.correlate import (
    catalog_lookup as _catalog_lookup,
    combine,
    equipment_range_join as _range_join,
    first_scan_asof as _first_scan,
    scanned_windows,
)
from cyclewise.operators.intervals import cycle_windows as _windows
from cyclewise.operators.intervals import previous_request as _previous_request
from cyclewise.sources.feeds import Feeds, load_feeds


class Correlation:
    """Lazily built, shared intermediate plans of one correlation over a set of feeds."""

    def __init__(self, feeds: Feeds, config: CycleConfig = DEFAULT, last: dt.date | None = None):
        """With ``last``, later requests only end the cycles before them."""
        self.feeds = feeds
        self.config = config
        self.last = last

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str, config: CycleConfig = DEFAULT) -> "Correlation":
        return cls(load_feeds(spark, tables_dir), config)

    @classmethod
    def for_period(cls, feeds: Feeds, first: dt.date, last: dt.date, config: CycleConfig = DEFAULT) -> "Correlation":
        """The cycles requested from ``first`` to ``last``, from the rows that they can need.

        A line's last cycle of the period ends at its next request, however late that comes. Readings
        of later days are read for the lines alone whose cycle runs on.
        """
        begin, end = (zoneless(dt.datetime.combine(d, dt.time())) for d in (first, last + dt.timedelta(days=1)))
        requests = feeds.requests.where(F.col("code_timestamp") >= begin)
        following = requests.where(F.col("code_timestamp") >= end).groupBy("line_id").agg(F.min("code_timestamp").alias("code_timestamp"))
        until = F.to_date("code_timestamp")
        # An open cycle's tail may reach into the next day, too.
        day_after = last + dt.timedelta(days=1)
        longer = following.where(until > F.lit(day_after)).select("line_id", until.alias("_until"))
        (latest,) = longer.agg(F.max("_until")).first()
        readings = feeds.equipment.where(F.col("date_field").between(F.lit(first), F.lit(day_after)))
        if latest is not None:
            later = feeds.equipment.where((F.col("date_field") > F.lit(day_after)) & (F.col("date_field") <= F.lit(latest)))
            readings = readings.unionByName(later.join(longer, "line_id").where("date_field <= _until").drop("_until"))
        needed = requests.where(F.col("code_timestamp") < end).unionByName(following, allowMissingColumns=True)
        scans = feeds.scans.where(F.col("scanner_timestamp") >= begin)
        return cls(replace(feeds, requests=needed, scans=scans, equipment=readings), config, last)

    @cached_property
    def request_events(self) -> DataFrame:
        return conform.request_events(self.feeds.requests)

    @cached_property
    def scan_events(self) -> DataFrame:
        return conform.scan_events(self.feeds.scans)

    @cached_property
    def readings(self) -> DataFrame:
        return conform.reading_events(self.feeds.equipment)

    @cached_property
    def windows(self) -> DataFrame:
        windows = _windows(self.request_events, self.config)
        return windows if self.last is None else windows.where(F.to_date("timestamp_conveyor") <= F.lit(self.last))

    @cached_property
    def first_scans(self) -> DataFrame:
        return _first_scan(self.windows, self.scan_events, self.config)

    @cached_property
    def range_joined(self) -> DataFrame:
        return _range_join(self.windows, self.readings, self.config)

    @cached_property
    def scanned(self) -> DataFrame:
        return scanned_windows(self.windows, self.scan_events, self.feeds.catalog, self.config)

    @cached_property
    def combined(self) -> DataFrame:
        return combine(self.scanned, self.readings, self.config)

    @cached_property
    def facts(self) -> DataFrame:
        return cycles.cycle_facts(self.combined)

    @cached_property
    def summary(self) -> DataFrame:
        return cycles.cycle_summary(self.facts)

    @cached_property
    def process(self) -> DataFrame:
        return cycles.process_statistics(self.facts, self.feeds.catalog, self.config)


def _c(spark: SparkSession, tables_dir: str) -> Correlation:
    return Correlation.from_dir(spark, tables_dir)


# --- conform and decode -------------------------------------------------------------------

def conform_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request feed in its declared shape, one row per seq, request time to the second."""
    return conform.conform_requests(load_feeds(spark, tables_dir).requests)


def conform_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan feed in its declared shape, one row per seq, codes kept as exact text."""
    return conform.conform_scans(load_feeds(spark, tables_dir).scans)


def conform_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equipment readings with an event time and an integer status, one row per seq."""
    return conform.conform_equipment(load_feeds(spark, tables_dir).equipment)


def quarantined_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equipment rows whose event time cannot be formed, with the reason."""
    return conform.quarantined_readings(load_feeds(spark, tables_dir).equipment)


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event-time column for every (feed, seq) of the three feeds."""
    f = load_feeds(spark, tables_dir)
    return conform.normalize_timestamps(f.requests, f.scans, f.equipment).select(
        "feed", "seq", "line_id", "event_time", "is_valid"
    )


def _distinct_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    eq = load_feeds(spark, tables_dir).equipment
    return eq.select("seq", "line_id", F.col("status_field").alias("status_raw")).dropDuplicates(["seq"])


def decode_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current phase label of every reading (replays once)."""
    eq = _distinct_equipment(spark, tables_dir)
    return eq.select("seq", "status_raw", current_state("status_raw").alias("v24_description"))


def decode_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All phase labels of every reading, ascending, and their number."""
    eq = _distinct_equipment(spark, tables_dir)
    return eq.select(
        "seq", "status_raw",
        state_history("status_raw").alias("is_completed"),
        state_count("status_raw").alias("state_count"),
    )


def status_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw status values with their decoding, readings and lines."""
    return audit.status_value_profile(_distinct_equipment(spark, tables_dir))


# --- sources with time ranges --------------------------------------------------------------

def requests_for_day(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2025, 9, 15)) -> DataFrame:
    """Distinct requests of one calendar day (cold start), per line."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    requests = load_feeds(spark, tables_dir).requests.where(
        (F.col("code_timestamp") >= zoneless(start)) & (F.col("code_timestamp") < zoneless(end))
    )
    return conform.request_events(requests).select("line_id", "timestamp_conveyor").distinct()


def requests_since_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests at or after each line's processing mark, with the mark. Rows before the
    earliest mark are dropped in the scan, except those of lines without a mark."""
    f = load_feeds(spark, tables_dir)
    from cyclewise.plans.incremental import requests_since, unread_feeds

    unread, _ = unread_feeds(f, f.marks)
    return requests_since(conform.request_events(unread.requests), f.marks)


def scans_in_range(spark: SparkSession, tables_dir: str, line: str = "L0000001",
                   start: dt.datetime = dt.datetime(2025, 9, 10, 6), end: dt.datetime = dt.datetime(2025, 9, 10, 14)) -> DataFrame:
    """Scans of one line with start < scan time <= end, in whole seconds."""
    first, after = (t.replace(microsecond=0) + dt.timedelta(seconds=1) for t in (start, end))
    time = F.col("scanner_timestamp")
    scans = load_feeds(spark, tables_dir).scans.where(
        (F.col("line_id") == line) & (time >= zoneless(first)) & (time < zoneless(after))
    )
    return conform.conform_scans(scans).select(
        "seq", "code_timestamp", "product_code", "operator_code", "order_id"
    )


def equipment_in_range(spark: SparkSession, tables_dir: str, line: str = "L0000001",
                       start: dt.datetime = dt.datetime(2025, 9, 10, 6), end: dt.datetime = dt.datetime(2025, 9, 10, 14)) -> DataFrame:
    """Readings of one line with start < reading time <= end. The date filter on the raw date
    column comes first so the Parquet scan can skip row groups."""
    eq = load_feeds(spark, tables_dir).equipment.where(
        (F.col("line_id") == line)
        & F.col("date_field").between(F.lit(start.date()), F.lit(end.date()))
    )
    r = conform.conform_equipment(eq)
    return r.where((F.col("timestamp_equipment") > zoneless(start)) & (F.col("timestamp_equipment") <= zoneless(end))).select(
        "seq", "timestamp_equipment", "field_24"
    )


# --- windows and joins ---------------------------------------------------------------------

def cycle_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycle windows of every line."""
    return _c(spark, tables_dir).windows


def previous_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request with the line's request before it."""
    c = _c(spark, tables_dir)
    return _previous_request(c.request_events, c.config)


def first_scan_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First scan of each cycle window."""
    return _c(spark, tables_dir).first_scans


def equipment_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the window that holds it."""
    return _c(spark, tables_dir).range_joined


def catalog_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct scanned code with its catalog description and the two miss values."""
    f = load_feeds(spark, tables_dir)
    return _catalog_lookup(f.scans, f.catalog)


def combined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined per-reading rows, computed without storing them."""
    return _c(spark, tables_dir).combined


def requests_without_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows without a scan and the readings they drop."""
    c = _c(spark, tables_dir)
    return audit.requests_without_scan(c.windows, c.first_scans, c.range_joined)


def interrupted_cycles(spark: SparkSession, tables_dir: str, mask: int = DEFAULT.interrupted_mask) -> DataFrame:
    """Closed windows in which no reading has a bit of ``mask``: by default, that never reached end
    of side B or end of process."""
    c = Correlation.from_dir(spark, tables_dir, replace(DEFAULT, interrupted_mask=mask))
    return audit.interrupted_cycles(c.windows, c.combined, c.config)


def combined_for_period(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 9, 8),
                        last: dt.date = dt.date(2025, 9, 14), operator: str | None = None) -> DataFrame:
    """Combined rows of an inclusive range of request dates, optionally for one operator.
    A cycle past midnight stays whole."""
    df = Correlation.for_period(load_feeds(spark, tables_dir), first, last).combined
    if operator is not None:
        df = df.where(F.col("operator_code") == operator)
    return df


def completion_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined rows flagged 1 when the status is exactly 59 or 63."""
    return _c(spark, tables_dir).combined.select(
        "line_id", "timestamp_conveyor", "timestamp_equipment", "field_24",
        is_complete_status("field_24").alias("is_complete"),
    )


def phase_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six phase bits of every combined row."""
    from cyclewise.config import PHASE_MASKS, PHASE_NAMES

    return _c(spark, tables_dir).combined.select(
        "line_id", "timestamp_conveyor", "timestamp_equipment", "field_24",
        *[has_mask("field_24", m).alias(n) for m, n in zip(PHASE_MASKS, PHASE_NAMES)],
    )


# --- cycles --------------------------------------------------------------------------------

def cycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole minutes, start wait and completion of every cycle."""
    return _c(spark, tables_dir).summary


def cycle_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First time each phase was seen in every cycle."""
    return cycles.cycle_milestones(_c(spark, tables_dir).facts)


def inter_cycle_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End of the preceding cycle on the same line and day, and the wait since."""
    c = _c(spark, tables_dir)
    return cycles.inter_cycle_wait(c.facts, c.config)


def process_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen durations, flags and description of every cycle."""
    return _c(spark, tables_dir).process


def discarded_processes(spark: SparkSession, tables_dir: str,
                        threshold_minutes: int = DEFAULT.overlong_minutes) -> DataFrame:
    """Cycles longer than the threshold, once per line, product and day."""
    config = replace(DEFAULT, overlong_minutes=threshold_minutes)
    return reports.discarded_processes(Correlation.from_dir(spark, tables_dir, config).process)


def incomplete_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycles without end of process, with the last phase reached."""
    return cycles.incomplete_processes(_c(spark, tables_dir).facts)


def open_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's open cycle and the readings that may still join it."""
    c = _c(spark, tables_dir)
    return audit.open_cycles(c.windows, c.first_scans, c.range_joined,
                             conform.conform_equipment(c.feeds.equipment))


def cycles_across_midnight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycles whose readings run past their request date."""
    return cycles.cycles_across_midnight(_c(spark, tables_dir).facts)


def flip_mode_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic, manual and unflipped cycles per line and day."""
    return reports.flip_mode_share(_c(spark, tables_dir).facts)


# --- KPIs ----------------------------------------------------------------------------------

def daily_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs per line."""
    return kpis.daily_statistics(_c(spark, tables_dir).summary)


def daily_statistics_with_empty_days(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 9, 1),
                                     last: dt.date = dt.date(2025, 10, 2)) -> DataFrame:
    """Daily KPIs for every line and every date of a range, zeros on days without cycles."""
    c = _c(spark, tables_dir)
    return kpis.daily_statistics_with_empty_days(c.summary, c.feeds.requests.select("line_id"), first, last)


def plant_daily_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs over all lines pooled."""
    return kpis.plant_daily_statistics(_c(spark, tables_dir).summary)


def operator_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator KPIs per line and day."""
    return kpis.operator_statistics(_c(spark, tables_dir).summary)


def operator_statistics_range(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 9, 8),
                              end: dt.date = dt.date(2025, 9, 14)) -> DataFrame:
    """Operator KPIs over an inclusive date range."""
    c = Correlation.for_period(load_feeds(spark, tables_dir), start, end)
    return kpis.operator_statistics_range(c.summary, start, end)


def product_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product KPIs per line and day."""
    return kpis.product_statistics(_c(spark, tables_dir).process)


def product_statistics_range(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 9, 8),
                             end: dt.date = dt.date(2025, 9, 14)) -> DataFrame:
    """Product KPIs over an inclusive date range."""
    c = Correlation.for_period(load_feeds(spark, tables_dir), start, end)
    return kpis.product_statistics_range(c.process, start, end)


def active_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct operators per line and day."""
    return kpis.active_operators(_c(spark, tables_dir).combined)


def active_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products per line and day."""
    return kpis.active_products(_c(spark, tables_dir).process)


def hourly_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycles started per line and clock hour."""
    return kpis.hourly_throughput(_c(spark, tables_dir).summary)


def shift_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs per line and shift."""
    return kpis.shift_statistics(_c(spark, tables_dir).summary)


def operator_statistics_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators compared on the same product."""
    return kpis.operator_statistics_by_product(_c(spark, tables_dir).summary)


# --- audits and reports --------------------------------------------------------------------

def processing_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up report on the combined data per line."""
    return audit.processing_statistics(_c(spark, tables_dir).combined)


def unknown_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned codes missing from the catalog, with a likely cause."""
    f = load_feeds(spark, tables_dir)
    return audit.unknown_product_codes(conform.conform_scans(f.scans), f.catalog)


def _raw_feed_seqs(f: Feeds) -> DataFrame:
    return (
        f.requests.select(F.lit("requests").alias("feed"), "seq")
        .unionByName(f.scans.select(F.lit("scans").alias("feed"), "seq"))
        .unionByName(f.equipment.select(F.lit("equipment").alias("feed"), "seq"))
    )


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed rows and rows sharing a line and second, per feed."""
    f = load_feeds(spark, tables_dir)
    return audit.duplicate_feed_rows(_raw_feed_seqs(f), conform.normalize_timestamps(f.requests, f.scans, f.equipment))


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading that does not reach the combined table, with the reason."""
    c = _c(spark, tables_dir)
    return audit.orphan_readings(
        c.windows, c.first_scans, conform.conform_equipment(c.feeds.equipment),
        conform.quarantined_readings(c.feeds.equipment), c.config,
    )


def orphan_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scan that is not the first of a window, with the reason."""
    c = _c(spark, tables_dir)
    return audit.orphan_scans(c.windows, conform.conform_scans(c.feeds.scans), c.config)


def ingestion_lag_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion lag per feed, line and event date."""
    f = load_feeds(spark, tables_dir)
    return audit.ingestion_lag_by_feed(conform.normalize_timestamps(f.requests, f.scans, f.equipment))


def work_order_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress of each production order."""
    return reports.work_order_progress(_c(spark, tables_dir).process)


def operator_product_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators crossed with products."""
    return reports.operator_product_matrix(_c(spark, tables_dir).process)


def phase_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration of each phase per line and product."""
    return reports.phase_duration_profile(_c(spark, tables_dir).process)


def line_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time in cycles against the day's length, per line and day."""
    return reports.line_utilisation(_c(spark, tables_dir).facts)


def cycle_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean total time per line and product, and its change."""
    return reports.cycle_time_trend(_c(spark, tables_dir).process)


def product_changeovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each line switches products, and how long it stands in between."""
    c = _c(spark, tables_dir)
    return reports.product_changeovers(c.facts, c.feeds.catalog, c.config)


def line_stoppages(spark: SparkSession, tables_dir: str, threshold_minutes: int = 10) -> DataFrame:
    """When each line stood still, in which phase, and the requests that came meanwhile."""
    c = _c(spark, tables_dir)
    return reports.line_stoppages(conform.timed_reading_events(c.feeds.equipment), c.request_events, threshold_minutes, c.config)


def top_lines_by_readings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k lines with the most combined readings."""
    return reports.top_lines_by_readings(_c(spark, tables_dir).combined, k)


def approx_cycle_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of cycle total time per line and product."""
    return reports.approx_cycle_time_quantiles(_c(spark, tables_dir).process)


def approx_daily_distinct_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct operators and products per day."""
    return reports.approx_daily_distinct_operators(_c(spark, tables_dir).combined)


def approx_wait_seconds_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of the start wait per line and week."""
    return reports.approx_wait_seconds_histogram(_c(spark, tables_dir).summary)


def slow_phases(spark: SparkSession, tables_dir: str, factor: int = 3) -> DataFrame:
    """Phases that took far longer than is usual for the product, with the time lost."""
    return losses.slow_phases(_c(spark, tables_dir).process, factor)


def line_time_account(spark: SparkSession, tables_dir: str, hold_minutes: int = 10) -> DataFrame:
    """Every second of each line's day by state, or as missing data."""
    return losses.line_time_account(conform.reading_events(load_feeds(spark, tables_dir).equipment), hold_minutes)
