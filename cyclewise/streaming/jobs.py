"""Structured Streaming jobs over the landing folders of the three feeds.

* ``dedup_feeds``: replayed rows dropped, however late, by an exact record of the rows so far.
* ``decode_readings``: readings decoded as they arrive; rows without an event time quarantined.
* ``quarantine_late_requests``: requests split against the fixed table of processing marks.
* ``request_rate``: requests per line and hour, a tumbling event-time window emitted once the
  watermark passes its end (two chained stateful aggregates: distinct times, then windows).
* ``provisional_cycles``: per-line state (the open request and the readings after it)
  that emits provisional figures when nothing arrives within a processing-time timeout.

Every ``foreachBatch`` writer is idempotent: a micro-batch writes its own ``batch=<id>`` folder
(a replayed batch overwrites it) or merges by key, so a restart from the checkpoint neither
loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cyclewise.functions.status import current_state, state_history
from cyclewise.functions.timefmt import epoch_seconds, from_epoch_seconds, to_second, with_event_time
from cyclewise.sinks.store import Store
from cyclewise.sources.feeds import EQUIPMENT, REQUESTS
from cyclewise.streaming.seen import SeenRows
from cyclewise.streaming.sources import arrival_time, clock_stream, read_feed_stream, tagged_feeds


def _event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` to a tagged feed stream, as in ``conform.normalize_timestamps``."""
    needed = {"code_timestamp": "timestamp_ntz", "scanner_timestamp": "timestamp_ntz",
              "date_field": "date", "time_field": "string"}
    df = df.withColumns({c: F.lit(None).cast(t) for c, t in needed.items() if c not in df.columns})
    timed = with_event_time(df, "date_field", "time_field", "_eq_time", "_eq_reason")
    return timed.withColumn(
        "event_time",
        F.when(F.col("feed") == "requests", to_second("code_timestamp"))
        .when(F.col("feed") == "scans", to_second("scanner_timestamp"))
        .otherwise(F.col("_eq_time")),
    ).drop("_eq_time", "_eq_reason")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def dedup_feeds(spark: SparkSession, folders: dict[str, str], sink: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One row per (feed, seq) with line_id, event_time and the first arrival's ingested_at.

    A replay is dropped however late it comes: ``SeenRows`` keeps one bit for every row so far, in a
    folder beside the checkpoint. Rows without a ``seq`` cannot be told from replays and all stay.
    """
    columns = ["feed", "seq", "line_id", "event_time", "ingested_at"]
    rows = _event_time(tagged_feeds(spark, folders, max_files_per_trigger)).select(columns)
    seen = SeenRows(spark, f"{checkpoint}-seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("ingested_at", "line_id", "event_time")).alias("first")
        numbered = batch.where("seq is not null").groupBy("feed", "seq").agg(first).select("feed", "seq", "first.*")
        arrived = numbered.unionByName(batch.where("seq is null")).select(columns).persist()
        _write_batch(seen.drop_seen(arrived, batch_id), sink, batch_id)
        seen.record(arrived, batch_id)
        arrived.unpersist()

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def decode_readings(spark: SparkSession, folder: str, store: Store, checkpoint: str,
                    horizon: str = "4 days", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decoded readings to ``decoded_readings``; rows without an event time to
    ``quarantined_readings`` (replays dropped within the horizon)."""
    raw = read_feed_stream(spark, folder, EQUIPMENT, max_files_per_trigger)
    timed = with_event_time(raw, "date_field", "time_field", "timestamp_equipment", "reason")
    deduped = (
        timed.withColumn("_arrival", arrival_time())
        .withWatermark("_arrival", horizon)
        .dropDuplicatesWithinWatermark(["seq"])
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("reason").isNull()).select(
            "seq", "line_id", "timestamp_equipment",
            F.when(~F.isnan("status_field"), F.col("status_field").try_cast("long")).alias("field_24"),
            current_state("status_field").alias("v24_description"),
            state_history("status_field").alias("is_completed"),
        )
        bad = batch.where(F.col("reason").isNotNull()).select("seq", "line_id", "date_field", "time_field", "reason")
        _write_batch(good, store.path("decoded_readings"), batch_id)
        _write_batch(bad, store.path("quarantined_readings"), batch_id)

    return (
        deduped.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def quarantine_late_requests(spark: SparkSession, folder: str, marks: DataFrame, store: Store,
                             checkpoint: str, horizon: str = "4 days",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Requests behind their line's mark (written after the mark) to ``quarantined_requests``,
    the rest to ``accepted_requests``; ``marks`` is a fixed table joined to the stream."""
    raw = read_feed_stream(spark, folder, REQUESTS, max_files_per_trigger)
    m = marks.select(
        "line_id", F.col("last_processed_time").alias("_mark"), F.col("updated_at").alias("_mark_written")
    )
    flagged = (
        raw.withColumn("_arrival", arrival_time())
        .withWatermark("_arrival", horizon)
        .dropDuplicatesWithinWatermark(["seq"])
        .join(m, "line_id", "left")
        .select(
            "seq", "line_id", to_second("code_timestamp").alias("timestamp_conveyor"), "ingested_at",
            F.coalesce(
                F.col("_mark").isNotNull()
                & (to_second("code_timestamp") < F.col("_mark"))
                & (F.col("ingested_at") > F.col("_mark_written")),
                F.lit(False),
            ).alias("is_late"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.where("is_late"), store.path("quarantined_requests"), batch_id)
        _write_batch(batch.where(~F.col("is_late")), store.path("accepted_requests"), batch_id)

    return (
        flagged.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def request_rate(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                 lateness: str = "4 days", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Requests per line in tumbling one-hour event-time windows, appended once the watermark
    passes a window's end: ``requests`` distinct request times, ``rows`` distinct seq. The last
    windows follow once ``sources.end_input`` has declared the end of the input."""
    ticks = clock_stream(spark, checkpoint).select(F.col("time").alias("code_timestamp"))
    raw = read_feed_stream(spark, folder, REQUESTS, max_files_per_trigger).unionByName(ticks, allowMissingColumns=True)
    timed = raw.withColumn("_ts", to_second("code_timestamp").cast("timestamp"))
    per_time = (
        timed.withWatermark("_ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy("line_id", "_ts")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_hour = per_time.groupBy("line_id", F.window("_ts", "1 hour").alias("_w")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("_rows").alias("rows")
    )
    out = per_hour.where(F.col("line_id").isNotNull()).select(
        "line_id", F.col("_w.start").cast("timestamp_ntz").alias("hour_start"), "requests", "rows"
    )
    return (
        out.writeStream.format("parquet").outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# --- provisional figures for open cycles --------------------------------------------------

# Times are whole seconds since 1970 while they are summarised; ABSENT stands for no time or status.
ABSENT = -(2**63)
# A request may arrive so many seconds after readings of its cycle. Older readings without one are
# dropped, or a line that never sends a request would be held in full.
REQUEST_DELAY = 4 * 86_400
STATE_SCHEMA = "request long, seconds binary, last_reading long, last_status long, seqs binary"
SUMMARY_SCHEMA = f"line_id string, {STATE_SCHEMA}"
SUMMARY = ["request", "seconds", "last_reading", "last_status", "seqs"]
FIGURES_SCHEMA = "line_id string, request long, readings long, last_reading long, last_status long"


def _counted_since(request: int, last: int) -> int:
    """Readings up to this second are in no open cycle."""
    return request if request > ABSENT or last == ABSENT else last - REQUEST_DELAY


def open_cycle(parts: list[tuple]) -> tuple:
    """Join summaries of one line, each (request, seconds of its readings, last reading, its status),
    into the one of its latest request. Readings at or before that request belong to earlier cycles."""
    request = max(int(part[0]) for part in parts)
    seconds = np.concatenate([np.frombuffer(part[1], np.int64) for part in parts])
    last, status = max(((int(part[2]), int(part[3])) for part in parts), key=lambda reading: reading[0])
    if last <= request:
        last = status = ABSENT
    return request, seconds[seconds > _counted_since(request, last)].tobytes(), last, status


def open_cycle_once(parts: list[tuple]) -> tuple:
    """As ``open_cycle``, for parts that end with the ``seq`` of each reading: readings with the same one
    are copies and count once. Those without one (ABSENT) all count."""
    request, _, last, status = open_cycle([part[:4] for part in parts])
    seconds, seqs = (np.concatenate([np.frombuffer(part[k], np.int64) for part in parts]) for k in (1, 4))
    counts = seqs == ABSENT
    counts[np.unique(seqs, return_index=True)[1]] = True
    counts &= seconds > _counted_since(request, last)
    return request, seconds[counts].tobytes(), last, status, seqs[counts].tobytes()


def summarise_events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per line and batch, so that a busy line's readings are not moved row by row. Events may
    have a ``seq``."""
    for events in batches:
        codes, names = pd.factorize(events["line_id"])
        order = np.argsort(codes, kind="stable")
        is_request = events["is_request"].to_numpy(bool)
        second, status = (events[c].to_numpy(np.int64) for c in ("second", "status"))
        seq = events["seq"].to_numpy(np.int64) if "seq" in events else np.full(len(events), ABSENT)
        rows = []
        for of_line in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1) if len(order) else []:
            requests, readings = of_line[is_request[of_line]], of_line[~is_request[of_line]]
            request = second[requests].max(initial=ABSENT)
            last, last_status = ABSENT, ABSENT
            if len(readings):
                latest = readings[second[readings].argmax()]
                last, last_status = second[latest], status[latest]
            part = (request, second[readings].tobytes(), last, last_status, seq[readings].tobytes())
            rows.append((names[codes[of_line[0]]], *open_cycle_once([part])))
        yield pd.DataFrame(rows, columns=["line_id", *SUMMARY])


def provisional_updater(timeout_ms: int):
    """The state function of a line: hold its open cycle, and emit that cycle's figures when nothing has
    arrived for ``timeout_ms``. The cycle stays open, so later readings add to it. Readings that
    arrive before their request are held and count once it is known."""

    def update(key, batches, state):
        if state.hasTimedOut:
            request, seconds, last, status, _ = state.get
            if request > ABSENT:
                yield pd.DataFrame([(key[0], request, len(seconds) // 8, last, status)],
                                   columns=["line_id", "request", "readings", "last_reading", "last_status"])
            # Stored again without a timeout, so that it reports once until something arrives.
            state.update(state.get)
            return
        held = [state.get] if state.exists else []
        for summaries in batches:
            held = [open_cycle_once([*held, *summaries[SUMMARY].itertuples(index=False, name=None)])]
        state.update(held[0])
        state.setTimeoutDuration(timeout_ms)

    return update


def provisional_cycles(spark: SparkSession, folders: dict[str, str], sink: str, checkpoint: str,
                       timeout_ms: int = 60_000, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Provisional figures of each line's open cycle after ``timeout_ms`` without new input: readings so
    far, the last one with its status, and the minutes up to it. Replays do not count: a line's state
    knows the readings of its open cycle, and older ones are in no open cycle.

    Spark looks for expired timeouts every second, so the query runs until it is stopped.
    """
    tagged = _event_time(tagged_feeds(spark, {k: v for k, v in folders.items() if k in (REQUESTS, EQUIPMENT)},
                                      max_files_per_trigger))
    events = (
        tagged.where(F.col("line_id").isNotNull()).select(
            "line_id",
            F.coalesce("seq", F.lit(ABSENT)).alias("seq"),
            (F.col("feed") == "requests").alias("is_request"),
            F.coalesce(epoch_seconds("event_time"), F.lit(ABSENT)).alias("second"),
            F.coalesce(F.when(~F.isnan("status_field"), F.col("status_field").try_cast("long")), F.lit(ABSENT)).alias("status"),
        )
    )
    figures = events.mapInPandas(summarise_events, SUMMARY_SCHEMA).groupBy("line_id").applyInPandasWithState(
        provisional_updater(timeout_ms), FIGURES_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    present = {c: F.when(F.col(c) > ABSENT, F.col(c)) for c in ("last_reading", "last_status")}
    out = figures.withColumns(present).select(
        "line_id",
        from_epoch_seconds("request").alias("timestamp_conveyor"),
        "readings",
        from_epoch_seconds("last_reading").alias("last_reading"),
        "last_status",
        ((F.col("last_reading") - F.col("request")) / 60).alias("elapsed_minutes"),
        F.localtimestamp().alias("emitted_at"),
    )
    return (
        out.writeStream.format("parquet").outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="1 second")
        .start()
    )
