"""What the store keeps beside the results, how many files it writes, and results in other time zones."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cyclewise.functions.timefmt import hour_start, seconds_between, to_second
from cyclewise.plans import incremental, stored
from cyclewise.sinks.store import COMBINED, DAILY, OVERLONG, REJECTED, Store, new_store
from cyclewise.sources.feeds import EQUIPMENT_SCHEMA

import worked_example


@pytest.fixture
def santiago(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_plant_local_times_ignore_the_session_zone(santiago):
    # On 2025-09-07 clocks in Santiago skip the hour after midnight.
    times = santiago.sql("SELECT TIMESTAMP_NTZ '2025-09-06 23:30:00' a, TIMESTAMP_NTZ '2025-09-07 00:30:10.9' b")
    row = times.select(
        seconds_between("a", to_second("b")).alias("seconds"),
        to_second("b").cast("string").alias("second"),
        hour_start(to_second("b")).cast("string").alias("hour"),
    ).first()
    assert tuple(row) == (3610, "2025-09-07 00:30:10", "2025-09-07 00:00:00")


def test_rejected_readings_and_overlong_cycles_are_stored(spark):
    feeds = worked_example.feeds(spark)
    # A made-up reading whose time does not exist.
    odd = spark.createDataFrame(
        [(999, worked_example.LINE, worked_example.DAY, "25:00:00", 1.0, dt.datetime(2024, 1, 2))], EQUIPMENT_SCHEMA
    )
    store = new_store(spark)
    stored.correlate_batch(store, replace(feeds, equipment=feeds.equipment.unionByName(odd)))
    for _ in range(2):
        stored.refresh_processes(store, feeds.catalog)
    assert [(r.seq, r.reason) for r in store.read(REJECTED).collect()] == [(999, "bad_time")]
    overlong = store.read(OVERLONG).select("product_code", "overlong_cycles", "longest_minutes").collect()
    assert [(p, n, float(m)) for p, n, m in overlong] == [("P2", 1, 34.0)]


def test_files_follow_the_amount_of_data(spark):
    rows = spark.range(3000, numPartitions=8).select(
        F.col("id").alias("key"), F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 30).cast("int")).alias("process_date")
    )
    store = new_store(spark)
    store.insert_ignore(COMBINED, rows, ["key"])
    assert len(store.read(COMBINED).inputFiles()) == 30
    store.insert_ignore(COMBINED, rows, ["key"])
    assert store.read(COMBINED).count() == 3000


def test_only_new_lines_have_their_history_read(spark):
    feeds = worked_example.feeds(spark)
    mark = worked_example.at("08:30:00")
    one = spark.createDataFrame([(worked_example.LINE, mark, mark)], feeds.marks.schema)
    unread, earliest = incremental.unread_feeds(feeds, one)
    assert earliest == mark and unread.requests.count() == 2
    assert incremental.unread_feeds(feeds, feeds.marks)[1] is None
    # The same rows again as those of a new line, which has no mark.
    both = replace(feeds, requests=feeds.requests.unionByName(feeds.requests.withColumn("line_id", F.lit("new"))))
    unread, earliest = incremental.unread_feeds(both, one)
    assert earliest is None
    counts = {r.line_id: r["count"] for r in unread.requests.groupBy("line_id").count().collect()}
    assert counts == {worked_example.LINE: 2, "new": feeds.requests.count()}


KEY = ["line_id", "date", "code"]


def figures(spark, rows):
    # Made-up figures per line, day and code.
    return spark.createDataFrame([(line, dt.date(2024, 1, day), code, n) for line, day, code, n in rows], "line_id string, date date, code string, n int")


def content(store):
    return sorted((r.line_id, r.date.day, r.code or "", r.n) for r in store.read(DAILY).collect())


def test_an_upsert_writes_only_the_days_that_it_changes(spark):
    store = new_store(spark)
    store.upsert(DAILY, figures(spark, [("A", 1, "x", 1), ("A", 1, None, 2), ("B", 1, "x", 3), ("B", 2, "x", 4)]), KEY)
    created = {tuple(r)[:3]: r.created_at for r in store.read(DAILY).collect()}
    reader = store.read(DAILY)
    store.upsert(DAILY, figures(spark, [("A", 1, None, 5), ("A", 1, "y", 6)]), KEY)
    assert content(store) == [("A", 1, "", 5), ("A", 1, "x", 1), ("A", 1, "y", 6), ("B", 1, "x", 3), ("B", 2, "x", 4)]
    newest = max(f.split("segment=")[1].split("/")[0] for f in store.read(DAILY).inputFiles() if "/daily/" in f)
    assert {r.line_id for r in spark.read.parquet(store.path(f"daily/segment={newest}")).collect()} == {"A"}
    for row in store.read(DAILY).collect():
        assert row.created_at == created.get(tuple(row)[:3], row.created_at)
        assert (row.updated_at > row.created_at) == (row.n == 5)
    store.upsert(DAILY, figures(spark, [("B", 2, "z", 7)]), KEY, complete=figures(spark, [("B", 2, "", 0), ("B", 1, "", 0)]).select("line_id", "date"))
    after = [("A", 1, "", 5), ("A", 1, "x", 1), ("A", 1, "y", 6), ("B", 2, "z", 7)]
    assert content(store) == after
    store.compact(DAILY)
    assert content(store) == after
    store.insert_ignore(DAILY, store.read(DAILY).withColumn("n", F.lit(0)).withColumn("code", F.lit("x")).dropDuplicates(KEY), KEY)
    assert content(store) == [("A", 1, "", 5), ("A", 1, "x", 1), ("A", 1, "y", 6), ("B", 2, "x", 0), ("B", 2, "z", 7)]
    assert reader.count() == 4  # as it was when it was opened


def test_a_run_that_stops_changes_nothing(spark):
    store = new_store(spark)
    store.upsert(DAILY, figures(spark, [("A", 1, "x", 1)]), KEY)
    with pytest.raises(RuntimeError), store.transaction():
        store.upsert(DAILY, figures(spark, [("A", 1, "x", 2)]), KEY)
        store.replace_table(REJECTED, figures(spark, []))
        assert content(store) == [("A", 1, "x", 2)] and content(Store(spark, store.root)) == [("A", 1, "x", 1)]
        raise RuntimeError("stopped")
    assert content(store) == [("A", 1, "x", 1)] and store.read(REJECTED) is None
