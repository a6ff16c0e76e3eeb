"""Catch-up, empty results and streamed batches on a few made-up cycles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclewise.functions.timefmt import to_second
from cyclewise.plans import incremental
from cyclewise.plans.incremental import catch_up, run_incremental, stored_combined
from cyclewise.plans.stored import correlate_batch
from cyclewise.sinks.store import MARKS, new_store
from cyclewise.sources.feeds import Feeds

START = dt.datetime(2025, 9, 1, 8)


def _feeds(spark, marks=()):
    times = [(line, START + dt.timedelta(minutes=20 * k)) for line, n in (("A", 7), ("B", 2)) for k in range(n)]
    later = lambda t, s: t + dt.timedelta(seconds=s)
    return Feeds(
        requests=spark.createDataFrame([(k, *t, t[1]) for k, t in enumerate(times)], "seq long, line_id string, code_timestamp timestamp_ntz, ingested_at timestamp_ntz"),
        scans=spark.createDataFrame([(k, t[0], later(t[1], 5), "P", "E", "W", t[1]) for k, t in enumerate(times)], "seq long, line_id string, scanner_timestamp timestamp_ntz, product_code string, operator_id string, work_order string, ingested_at timestamp_ntz"),
        equipment=spark.createDataFrame([(k, t[0], t[1].date(), later(t[1], 60).strftime("%H:%M:%S"), 1.0, t[1]) for k, t in enumerate(times)], "seq long, line_id string, date_field date, time_field string, status_field double, ingested_at timestamp_ntz"),
        catalog=spark.createDataFrame([("P", "part")], "product_code string, code_description string"),
        marks=spark.createDataFrame(list(marks), "line_id string, last_processed_time timestamp_ntz, updated_at timestamp_ntz"),
    )


@pytest.mark.parametrize("per_round", [1, 2, 500])
def test_catch_up_gives_the_same_rows_for_every_round_size(spark, per_round):
    feeds, whole, store = _feeds(spark), new_store(spark), new_store(spark)
    correlate_batch(whole, feeds)
    catch_up(store, feeds, per_round)
    assert sorted(stored_combined(store).collect()) == sorted(stored_combined(whole).collect())
    assert stored_combined(store).count() == 9


def test_each_round_reads_its_own_part_of_the_backlog(spark, monkeypatch):
    read = []

    def counted(store, feeds, *args, **options):
        read.append(feeds.equipment.count())
        return run_incremental(store, feeds, *args, **options)

    monkeypatch.setattr(incremental, "run_incremental", counted)
    assert catch_up(new_store(spark), _feeds(spark), per_round=2) == 4
    assert read == [4, 2, 2, 1]


def test_catch_up_replaces_what_is_stored_from_the_marks_on(spark):
    feeds, store = _feeds(spark), new_store(spark)
    correlate_batch(store, feeds)
    whole = sorted(stored_combined(store).collect())
    mark = START + dt.timedelta(minutes=25)
    store.write_marks(_feeds(spark, [("A", mark, mark), ("B", None, mark)]).marks)
    catch_up(store, feeds, per_round=2)
    assert sorted(stored_combined(store).collect()) == whole
    assert {r.line_id: r.last_processed_time for r in store.read(MARKS).collect()} == {
        "A": START + dt.timedelta(minutes=120), "B": START + dt.timedelta(minutes=20)}


def test_marks_ahead_of_all_data_store_an_empty_table(spark):
    ahead = START + dt.timedelta(days=40)
    feeds, store = _feeds(spark, [("A", ahead, ahead), ("B", ahead, ahead)]), new_store(spark)
    run_incremental(store, feeds)
    assert stored_combined(store).count() == 0
    assert {r.last_processed_time for r in store.read(MARKS).collect()} == {ahead}


def test_failed_mark_write_leaves_the_old_marks(spark):
    store = new_store(spark)
    marks = _feeds(spark, [("A", START, START)]).marks
    store.write_marks(marks)
    with pytest.raises(Exception, match="broken"):
        store.write_marks(marks.withColumn("line_id", F.raise_error(F.lit("broken")).cast("string")))
    assert [r.line_id for r in store.read(MARKS).collect()] == ["A"]


def test_seconds_do_not_depend_on_the_session_time_zone(spark):
    # The clock in Santiago skips this hour.
    times = spark.createDataFrame([(dt.datetime(2025, 9, 7, 0, 30, 10, 500000),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        assert times.select(to_second("t")).first()[0] == dt.datetime(2025, 9, 7, 0, 30, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
