"""Incremental runs, catch-up rounds and summary upserts against one batch run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclewise.operators.correlate import COMBINED_COLUMNS
from cyclewise.plans import incremental, stored
from cyclewise.plans.batch import Correlation
from cyclewise.sinks.store import COMBINED, DAILY, PROCESS, new_store
from cyclewise.sources.feeds import MARKS_SCHEMA, Feeds, load_feeds

from conftest import sf_dir


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COMBINED_COLUMNS).collect())


def _with_marks(spark, feeds, marks):
    m = spark.createDataFrame(marks, MARKS_SCHEMA)
    return Feeds(feeds.requests, feeds.scans, feeds.equipment, feeds.catalog, m)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_runs_equal_one_batch(spark, folder):
    feeds = load_feeds(spark, sf_dir(folder))
    want = _rows(Correlation(feeds).combined)
    # First run only sees requests up to a cut; the second resumes from the marks it wrote.
    cut = dt.datetime(2025, 9, 12)
    early = Feeds(
        feeds.requests.where(F.col("code_timestamp") < F.lit(cut)),
        feeds.scans.where(F.col("scanner_timestamp") < F.lit(cut)),
        feeds.equipment.where(F.col("date_field") < F.lit(cut.date())),
        feeds.catalog,
        spark.createDataFrame([], MARKS_SCHEMA),
    )
    store = new_store(spark, "test-split")
    incremental.run_incremental(store, early)
    incremental.run_incremental(store, _with_marks(spark, feeds, []))
    assert _rows(store.read(COMBINED)) == want


def test_incremental_returns_rows_from_marks(spark):
    folder = sf_dir("sf0.001")
    feeds = load_feeds(spark, folder)
    marks = feeds.marks
    got = _rows(stored.correlate_cycles_incremental(spark, folder))
    batch_rows = Correlation(feeds).combined.join(incremental.line_marks(marks), "line_id", "left").where(
        F.col("mark").isNull() | (F.col("timestamp_conveyor") >= F.col("mark"))
    )
    assert got == _rows(batch_rows)


def test_rerun_changes_nothing(spark):
    folder = sf_dir("sf0.001")
    store = new_store(spark, "test-rerun")
    feeds = load_feeds(spark, folder)
    stored.correlate_batch(store, feeds)
    first = _rows(store.read(COMBINED))
    stored.correlate_batch(store, feeds)
    assert _rows(store.read(COMBINED)) == first
    for _ in range(2):
        stored.refresh_all(store, feeds.catalog)
    daily = store.read(DAILY)
    assert daily.count() == daily.select("line_id", "date").distinct().count()
    process = store.read(PROCESS)
    keyed = process.where(F.col("product_code").isNotNull())
    assert keyed.count() == keyed.select("line_id", "product_code", "process_date", "start_time").distinct().count()


def test_catch_up_does_not_depend_on_round_size(spark):
    folder = sf_dir("sf0.001")
    small = sorted(tuple(r) for r in stored.catch_up_from_marks(spark, folder, per_round=40).collect())
    large = sorted(tuple(r) for r in stored.catch_up_from_marks(spark, folder, per_round=100_000).collect())
    assert small == large
