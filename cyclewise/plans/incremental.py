"""Incremental correlation from per-line processing marks.

A line's mark is the latest request that got a scan and whose rows were stored. A run reads,
per line, requests at or after the mark (so the mark's own, possibly open, window is rebuilt)
and the scans and readings after it; lines without a mark, or with a null one, start from
scratch. The rows of requests at or after the mark replace what was stored for them, then the
mark advances; the mark is written only after the data, so a failed write leaves it unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.config import DEFAULT, CycleConfig
from cyclewise.functions.timefmt import seconds_between, time_bucket, to_second, with_event_time, zoneless
from cyclewise.operators import conform
from cyclewise.operators.correlate import COMBINED_COLUMNS, combine, scanned_windows
from cyclewise.operators.intervals import cycle_windows
from cyclewise.sinks.store import COMBINED, MARKS, Store
from cyclewise.sources.feeds import Feeds

def line_marks(marks: DataFrame) -> DataFrame:
    """line_id, mark: the stored mark per line (null when the stored value is null)."""
    return marks.select("line_id", F.col("last_processed_time").alias("mark"))


def requests_since(request_events: DataFrame, marks: DataFrame) -> DataFrame:
    """Distinct (line_id, timestamp_conveyor) at or after the line's mark, with the mark.

    A line without a mark row or with a null mark contributes all its requests.
    """
    joined = request_events.select("line_id", "timestamp_conveyor").join(line_marks(marks), "line_id", "left")
    return (
        joined.where(F.col("mark").isNull() | (F.col("timestamp_conveyor") >= F.col("mark")))
        .distinct()
    )


def late_requests(requests: DataFrame, marks: DataFrame, lateness_seconds: int = 0) -> DataFrame:
    """Requests (one per seq) older than their line's mark minus ``lateness_seconds`` that
    arrived after the mark was written: the incremental job never processes them."""
    req = conform.conform_requests(requests)
    m = marks.where(F.col("last_processed_time").isNotNull()).select(
        "line_id", F.col("last_processed_time").alias("mark"), F.col("updated_at").alias("_mark_written")
    )
    joined = req.join(m, "line_id")
    limit = F.timestamp_add("SECOND", F.lit(-lateness_seconds), F.col("mark"))
    return joined.where(
        (F.col("timestamp_conveyor") < limit) & (F.col("ingested_at") > F.col("_mark_written"))
    ).select(
        "seq", "line_id", "timestamp_conveyor", "ingested_at", "mark",
        seconds_between("timestamp_conveyor", "mark").alias("behind_seconds"),
    )


def _after_marks(df: DataFrame, ts: str, marks: DataFrame, inclusive: bool) -> DataFrame:
    joined = df.join(line_marks(marks), "line_id", "left")
    keep = (F.col(ts) >= F.col("mark")) if inclusive else (F.col(ts) > F.col("mark"))
    return joined.where(F.col("mark").isNull() | keep).drop("mark")


def feeds_since(feeds: Feeds, mark: dt.datetime) -> Feeds:
    """The feed rows that can matter from ``mark`` on, by filters that the Parquet scan can use."""
    return replace(
        feeds,
        requests=feeds.requests.where(F.col("code_timestamp") >= zoneless(mark)),
        scans=feeds.scans.where(F.col("scanner_timestamp") >= zoneless(mark)),
        equipment=feeds.equipment.where(F.col("date_field") >= F.lit(mark.date())),
    )


def unread_feeds(feeds: Feeds, marks: DataFrame) -> tuple[Feeds, dt.datetime | None]:
    """The feed rows that a run from the marks can need, and the time that no line starts before.

    Lines without a mark need their whole history. It is read apart, so the other lines' rows are
    still dropped in the scan; the time is then None.
    """
    lines = feeds.requests.where(F.col("line_id").isNotNull()).select("line_id").distinct()
    starts = lines.join(line_marks(marks), "line_id", "left")
    first, fresh = starts.agg(F.min("mark"), F.bool_or(F.col("mark").isNull())).first()
    if first is None:
        return feeds, None
    recent = feeds_since(feeds, first)
    if not fresh:
        return recent, first
    new_lines = starts.where(F.col("mark").isNull()).select("line_id")

    def with_history(new: DataFrame, rows: DataFrame, older) -> DataFrame:
        return new.unionByName(rows.where(older).join(new_lines, "line_id", "left_semi").select(new.columns))

    return replace(
        feeds,
        requests=with_history(recent.requests, feeds.requests, F.col("code_timestamp") < zoneless(first)),
        scans=with_history(recent.scans, feeds.scans, F.col("scanner_timestamp") < zoneless(first)),
        equipment=with_history(recent.equipment, feeds.equipment, F.col("date_field") < F.lit(first.date())),
    ), None


def incremental_rows(feeds: Feeds, marks: DataFrame, config: CycleConfig = DEFAULT,
                     request_limit: DataFrame | None = None,
                     keep: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Combined rows of requests at or after each line's mark, and the new marks.

    ``request_limit`` (line_id, limit) optionally bounds the requests of a round; the window of
    the last request in the round then takes the next request after it as its end. ``keep`` may
    store the scanned windows, from which both results come.
    Returns ``(rows, new_marks)`` where new_marks has line_id and the latest request with a
    scan among the processed ones (null when none).
    """
    req = _after_marks(conform.request_events(feeds.requests), "timestamp_conveyor", marks, True)
    scans = _after_marks(conform.scan_events(feeds.scans), "code_timestamp", marks, False)
    readings = _after_marks(conform.reading_events(feeds.equipment), "timestamp_equipment", marks, False)
    windows = cycle_windows(req, config)
    if request_limit is not None:
        windows = windows.join(request_limit, "line_id", "left").where(
            F.col("limit").isNull() | (F.col("timestamp_conveyor") <= F.col("limit"))
        ).drop("limit")
    scanned = scanned_windows(windows, scans, feeds.catalog, config)
    if keep is not None:
        scanned = keep(scanned)
    rows = combine(scanned, readings, config)
    new_marks = scanned.groupBy("line_id").agg(F.max("timestamp_conveyor").alias("new_mark"))
    return rows, new_marks


def with_process_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("process_date", F.to_date("timestamp_conveyor"))


def run_incremental(store: Store, feeds: Feeds, config: CycleConfig = DEFAULT,
                    start: DataFrame | None = None, request_limit: DataFrame | None = None,
                    only_new: bool = False) -> DataFrame:
    """One incremental run against ``store``: replace each line's rows from its start point and
    move the marks, both at once. Returns the start points used (line_id, mark).

    ``start`` (line_id, mark) defaults to the stored marks (the feed's processing_marks on the
    first run). The new mark of a line is its latest processed request with a scan, or the
    stored mark when the run found none. With ``only_new`` nothing is stored from the start
    points on, so rows are added and none are looked for to replace.
    """
    marks = store.read(MARKS)
    if marks is None:
        marks = feeds.marks
    stored = line_marks(marks)
    begin = stored if start is None else start
    begin_marks = begin.withColumnRenamed("mark", "last_processed_time")
    unread, earliest = unread_feeds(feeds, begin_marks)
    rows, new_marks = incremental_rows(unread, begin_marks, config, request_limit, store._materialize)
    with store.transaction():
        if only_new:
            store.append(COMBINED, with_process_date(rows))
        else:
            lines = conform.request_events(feeds.requests).select("line_id").distinct()
            cut = lines.join(begin, "line_id", "left").select("line_id", F.col("mark").alias("cut"))
            store.replace_from(COMBINED, with_process_date(rows), cut, "timestamp_conveyor",
                               None if earliest is None else earliest.date())
        advanced = stored.join(new_marks, "line_id", "full_outer").select(
            "line_id",
            F.greatest("new_mark", "mark").alias("last_processed_time"),
            F.when(F.col("new_mark").isNotNull(), F.localtimestamp()).alias("_written"),
        )
        prior = marks.select("line_id", F.col("updated_at").alias("_prior"))
        store.write_marks(
            advanced.join(prior, "line_id", "left").select(
                "line_id", "last_processed_time",
                F.coalesce("_written", "_prior", F.localtimestamp()).alias("updated_at"),
            )
        )
    return begin


def stored_combined(store: Store) -> DataFrame:
    return store.read(COMBINED).select(*COMBINED_COLUMNS)


def recover_marks(combined: DataFrame, marks: DataFrame) -> DataFrame:
    """Rebuild each line's mark from the stored combined data, pulling back marks ahead of it.

    line_id, stored_mark, data_mark, recovered_mark, source ('data' or 'stored'), was_ahead.
    """
    data = combined.groupBy("line_id").agg(F.max("timestamp_conveyor").alias("data_mark"))
    stored = marks.select("line_id", F.col("last_processed_time").alias("stored_mark"))
    joined = stored.join(data, "line_id", "full_outer")
    return joined.select(
        "line_id",
        "stored_mark",
        "data_mark",
        F.coalesce("data_mark", "stored_mark").alias("recovered_mark"),
        F.when(F.col("data_mark").isNotNull(), F.lit("data")).otherwise(F.lit("stored")).alias("source"),
        F.coalesce(
            F.col("stored_mark").isNotNull() & F.col("data_mark").isNotNull()
            & (F.col("stored_mark") > F.col("data_mark")),
            F.lit(False),
        ).alias("was_ahead"),
    )


def touched_dates(rows: DataFrame) -> DataFrame:
    """Distinct (line_id, process_date) of a run's rows, with the number of cycles."""
    return rows.groupBy("line_id", F.to_date("timestamp_conveyor").alias("process_date")).agg(
        F.countDistinct("timestamp_conveyor").alias("cycles")
    )


def backlog_rounds(requests: DataFrame, marks: DataFrame, per_round: int, config: CycleConfig = DEFAULT) -> DataFrame:
    """line_id, round, begin, limit, until: the requests from each line's mark on, cut into rounds of
    ``per_round``, with a round's first and last request and the end of its last window.

    The rank is found without sorting a whole line at once: requests are counted per time bucket (a small
    table), and ranked inside their bucket only.
    """
    bucket = time_bucket("timestamp_conveyor", config.bucket_seconds)
    pending = requests_since(conform.request_events(requests), marks).withColumn("_b", bucket)
    counts = pending.groupBy("line_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("line_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("line_id", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("line_id", "_b").orderBy("timestamp_conveyor"))
    ranked = pending.withColumn("_rank", rank).join(before, ["line_id", "_b"])
    rounds = ranked.groupBy(
        "line_id", F.floor((F.col("_before") + F.col("_rank") - 1) / per_round).cast("int").alias("round")
    ).agg(F.min("timestamp_conveyor").alias("begin"), F.max("timestamp_conveyor").alias("limit"))
    following = F.lead("begin").over(Window.partitionBy("line_id").orderBy("round"))
    tail = F.col("limit") + F.make_dt_interval(mins=F.lit(config.tail_minutes))
    return rounds.withColumn("until", F.coalesce(following, tail))


def feeds_by_round(store: Store, feeds: Feeds, rounds: DataFrame) -> Feeds:
    """The feed rows that each round needs, with its number, stored so that a round reads its own only.

    A request that ends a round's last window also begins the next round, and is in both.
    """
    days = rounds.select(
        F.col("line_id").alias("_line"), "round", "begin", "until",
        F.explode(F.sequence(F.to_date("begin"), F.to_date("until"))).alias("_day"),
    )

    def split(name: str, rows: DataFrame, columns: list[str], day, from_begin: bool = False) -> DataFrame:
        after = (F.col("_at") >= F.col("begin")) if from_begin else (F.col("_at") > F.col("begin"))
        # Never null, or Spark would check before the join, too, that there is a time, and parse it twice.
        inside = F.coalesce(after & (F.col("_at") <= F.col("until")), F.lit(False))
        joined = rows.join(days, (F.col("line_id") == F.col("_line")) & (day == F.col("_day"))).where(inside)
        return store.set_aside(f"backlog_{name}", joined.select(*columns, "round"), "round")

    requests = feeds.requests.withColumn("_at", to_second("code_timestamp"))
    scans = feeds.scans.withColumn("_at", to_second("scanner_timestamp"))
    equipment = with_event_time(feeds.equipment, "date_field", "time_field", "_at", "_reason")
    return replace(
        feeds,
        requests=split("requests", requests, feeds.requests.columns, F.to_date("code_timestamp"), from_begin=True),
        scans=split("scans", scans, feeds.scans.columns, F.to_date("scanner_timestamp")),
        equipment=split("equipment", equipment, feeds.equipment.columns, F.col("date_field")),
    )


def catch_up(store: Store, feeds: Feeds, per_round: int = 500, config: CycleConfig = DEFAULT) -> int:
    """Process each line's backlog from its mark in rounds of ``per_round`` requests.

    Each round stores its rows before it moves the marks, so a stop between rounds resumes
    from the stored marks. A round's last window still ends at the true next request, so no
    round leaves a cycle cut short. The backlog is read once and set aside by round; a line whose
    backlog is done takes no part in later rounds. Returns the number of rounds run.
    """
    if per_round < 1:
        raise ValueError("per_round must be at least 1")
    marks = store.read(MARKS)
    marks = feeds.marks if marks is None else marks
    unread, _ = unread_feeds(feeds, marks)
    rounds = store._materialize(backlog_rounds(unread.requests, marks, per_round, config))
    backlog = feeds_by_round(store, unread, rounds)
    (last,) = rounds.agg(F.max("round")).first()
    for n in range((last or 0) + 1):
        own = rounds.where(F.col("round") == n)
        scans, equipment, requests = (
            rows.where(F.col("round") == n).drop("round") for rows in (backlog.scans, backlog.equipment, backlog.requests)
        )
        # The first round replaces what is stored from the marks on, also of lines without new requests.
        run_incremental(
            store, replace(feeds, requests=requests if n else feeds.requests, scans=scans, equipment=equipment), config,
            start=own.select("line_id", F.col("begin").alias("mark")) if n else line_marks(marks),
            request_limit=own.select("line_id", "limit"), only_new=n > 0,
        )
    return (last or 0) + 1
