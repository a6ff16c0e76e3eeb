"""The streaming jobs, fed with slices of the feeds in order of arrival."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conftest import sf_dir
from cyclewise.functions.timefmt import to_second, zoneless
from cyclewise.operators import conform
from cyclewise.operators.intervals import cycle_windows
from cyclewise.plans import batch
from cyclewise.sinks.store import  new_store
from cyclewise.sources.feeds import EQUIPMENT, REQUESTS, SCANS, load_feeds
from cyclewise.streaming import jobs
from cyclewise.streaming.seen import SeenRows

FIRST, LAST = dt.datetime(2025, 9, 1), dt.datetime(2025, 10, 10)


@pytest.fixture(scope="module")
def feeds(spark):
    return load_feeds(spark, sf_dir("sf0.001"))


def arriving(feeds, folder, slices):
    """Land the rows that arrived in each part of the month; yield the folders after each."""
    tables = {REQUESTS: feeds.requests, SCANS: feeds.scans, EQUIPMENT: feeds.equipment}
    folders = {name: f"{folder}/{name}" for name in tables}
    edges = [FIRST + (LAST - FIRST) * k / slices for k in range(slices + 1)]
    for begin, end in zip(edges, edges[1:]):
        for name, rows in tables.items():
            arrived = (F.col("ingested_at") >= zoneless(begin)) & (F.col("ingested_at") < zoneless(end))
            rows.where(arrived).coalesce(1).write.mode("append").parquet(folders[name])
        yield folders


def rows_of(df):
    return sorted(map(str, df.collect()))


def closed_by(feeds, watermark):
    """The cycles whose next request the watermark has passed."""
    windows = cycle_windows(conform.request_events(feeds.requests))
    return windows.where(~F.col("is_open") & (F.col("window_end") <= zoneless(watermark)))


def test_replays_are_dropped_across_runs(spark, feeds, tmp_path):
    for folders in arriving(feeds, tmp_path, 2):
        jobs.dedup_feeds(spark, folders, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "out"))
    whole = conform.normalize_timestamps(feeds.requests, feeds.scans, feeds.equipment)
    assert rows_of(found.select("feed", "seq", "event_time")) == rows_of(whole.select("feed", "seq", "event_time"))


def test_a_replay_is_dropped_at_any_age_and_a_repeated_batch_finds_its_rows_again(spark, tmp_path):
    seen = SeenRows(spark, str(tmp_path / "seen"), join_every=3)
    numbers = [[-40_000, -1, 0, 1, 32_768, 32_769, None], [2, 10**12], [], [7], [8], [9], [10], [11]]
    batches = [spark.createDataFrame([("scans", n) for n in b], "feed string, seq long") for b in numbers]
    for k, batch in enumerate(batches):
        for _ in range(2):
            assert rows_of(seen.drop_seen(batch, k)) == rows_of(batch)
            seen.record(batch, k)
    everything = reduce(DataFrame.unionByName, batches)
    other = spark.createDataFrame([("requests", 1), ("scans", 3), ("scans", -2)], "feed string, seq long")
    left = seen.drop_seen(everything.unionByName(other), len(batches))
    assert rows_of(left) == rows_of(other.unionByName(spark.createDataFrame([("scans", None)], other.schema)))


def test_readings_are_decoded_or_kept_apart(spark, feeds, tmp_path):
    store = new_store(spark, "decode")
    for folders in arriving(feeds, tmp_path, 2):
        jobs.decode_readings(spark, folders[EQUIPMENT], store, store.path("_checkpoint")).awaitTermination()
    columns = ["seq", "line_id", "timestamp_equipment", "field_24"]
    good = conform.conform_equipment(feeds.equipment).select(columns)
    assert rows_of(spark.read.parquet(store.path("decoded_readings")).select(columns)) == rows_of(good)
    bad = conform.quarantined_readings(feeds.equipment)
    assert rows_of(spark.read.parquet(store.path("quarantined_readings")).select(bad.columns)) == rows_of(bad)


def test_requests_behind_their_mark_are_kept_apart(spark, feeds, tmp_path):
    store = new_store(spark, "late")
    middle = dt.datetime(2025, 9, 15)
    marks = feeds.requests.select("line_id", zoneless(middle).alias("last_processed_time"), zoneless(middle).alias("updated_at")).distinct()
    for folders in arriving(feeds, tmp_path, 2):
        jobs.quarantine_late_requests(spark, folders[REQUESTS], marks, store, store.path("_checkpoint")).awaitTermination()
    late = (to_second("code_timestamp") < zoneless(middle)) & (F.col("ingested_at") > zoneless(middle))
    requests = feeds.requests.dropDuplicates(["seq"])
    for table, rows in (("quarantined_requests", requests.where(late)), ("accepted_requests", requests.where(~late))):
        assert rows_of(spark.read.parquet(store.path(table)).select("seq")) == rows_of(rows.select("seq"))


def test_a_line_without_requests_has_bounded_state():
    day = 86_400
    held = (jobs.ABSENT, b"", jobs.ABSENT, jobs.ABSENT)
    for k in range(100):
        held = jobs.open_cycle([held, (jobs.ABSENT, (k * day).to_bytes(8, "little"), k * day, 1)])
    assert len(held[1]) == 4 * 8
    request, seconds, last, _ = jobs.open_cycle([held, (97 * day, b"", jobs.ABSENT, jobs.ABSENT)])
    assert (request, len(seconds) // 8, last) == (97 * day, 2, 99 * day)
