"""Late rows bring the store to what a run over all rows gives. The feed values are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from cyclewise.plans import stored
from cyclewise.plans.backfill import arrived, backfill
from cyclewise.sinks.store import COMBINED, DAILY, MARKS, OPERATOR, OVERLONG, PROCESS, PRODUCT, REJECTED, new_store
from cyclewise.sources.feeds import CATALOG_SCHEMA, EQUIPMENT_SCHEMA, MARKS_SCHEMA, REQUESTS_SCHEMA, SCANS_SCHEMA, Feeds

CUTOFF = dt.datetime(2024, 1, 10)
ON_TIME, LATE = dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 11)


def _at(day: int, clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-{day:02} {clock}")


# Line A: a late request splits a cycle, and a late scan comes before the one that was known.
# Line B: a late request leaves the only cycle of its day without a scan. Line C: nothing is late.
REQUESTS = [
    ("A", _at(1, "08:00:00"), ON_TIME), ("A", _at(1, "08:20:00"), LATE), ("A", _at(1, "09:00:00"), ON_TIME),
    ("B", _at(3, "23:50:00"), ON_TIME), ("B", _at(4, "00:05:00"), LATE), ("B", _at(4, "01:00:00"), ON_TIME),
    ("C", _at(1, "08:00:00"), ON_TIME),
]
SCANS = [
    ("A", _at(1, "08:00:30"), "P1", "E1", ON_TIME), ("A", _at(1, "08:00:10"), "P2", "E2", LATE),
    ("A", _at(1, "08:20:10"), "P1", "E1", ON_TIME), ("B", _at(4, "00:10:00"), "P1", "E1", ON_TIME),
    ("C", _at(1, "08:00:05"), "P1", "E3", ON_TIME),
]
READINGS = [
    ("A", _at(1, "08:01:00"), ON_TIME), ("A", _at(1, "08:21:00"), ON_TIME), ("A", _at(1, "08:22:00"), LATE),
    ("B", _at(4, "00:20:00"), ON_TIME), ("C", _at(1, "08:01:00"), ON_TIME),
]


def _feeds(spark) -> Feeds:
    readings = [(k, line, t.date(), t.strftime("%H:%M:%S"), 1.0, came) for k, (line, t, came) in enumerate(READINGS)]
    readings.append((99, "A", dt.date(2024, 1, 1), "25:00:00", 1.0, LATE))
    return Feeds(
        requests=spark.createDataFrame([(k, *row) for k, row in enumerate(REQUESTS)], REQUESTS_SCHEMA),
        scans=spark.createDataFrame(
            [(k, line, t, code, badge, "W", came) for k, (line, t, code, badge, came) in enumerate(SCANS)], SCANS_SCHEMA),
        equipment=spark.createDataFrame(readings, EQUIPMENT_SCHEMA),
        catalog=spark.createDataFrame([("P1", "Part one")], CATALOG_SCHEMA),
        marks=spark.createDataFrame([], MARKS_SCHEMA),
    )


def _run(spark, feeds):
    store = new_store(spark)
    stored.correlate_batch(store, feeds)
    stored.refresh_all(store, feeds.catalog)
    return store


def _content(store, table):
    rows = store.read(table).drop("created_at", "updated_at")
    return sorted(str(sorted(row.asDict().items())) for row in rows.collect())


def test_late_rows_leave_what_a_run_over_all_rows_leaves(spark):
    feeds = _feeds(spark)
    store = _run(spark, arrived(feeds, F.col("ingested_at") < F.lit(CUTOFF)))
    report = {(r.line_id, r.process_date.day): tuple(r)[2:] for r in backfill(store, feeds, CUTOFF).collect()}
    # line, day: rows added, removed and changed, cycles before and after
    assert report == {("A", 1): (2, 1, 1, 1, 2), ("B", 3): (0, 1, 0, 1, 0), ("B", 4): (1, 0, 0, 0, 1)}
    fresh = _run(spark, feeds)
    for table in (COMBINED, DAILY, OPERATOR, PROCESS, PRODUCT, OVERLONG, MARKS, REJECTED):
        assert _content(store, table) == _content(fresh, table), table
    assert backfill(store, feeds, CUTOFF).count() == 0
    assert _content(store, COMBINED) == _content(fresh, COMBINED)
