"""Text records against their declared schema. The records are made up for the test."""

import datetime as dt

from cyclewise.operators.declared import Rule, conform_declared
from cyclewise.plans.loading import load_text_feeds
from cyclewise.sinks.store import LOADED_REQUESTS, LOADED_SCANS, REJECTED_RECORDS, new_store

REQUESTS = "seq long, line_id string, code_timestamp string, ingested_at string"
SCANS = "seq long, line_id string, scanner_timestamp string, product_code string, operator_id string, work_order string, ingested_at string"
NOW = "2024-01-02 00:00:00"


def test_rules_rename_cast_and_fill_in(spark):
    rules = [Rule("n", "int", source="count", default=7), Rule("code", "string", required=True)]
    records = spark.createDataFrame([("12", "a"), (None, "b"), ("x", None), ("1e99", "c")], "count string, code string")
    accepted, rejected = conform_declared(records, rules)
    assert sorted(map(tuple, accepted.collect())) == [(7, "b"), (12, "a")]
    assert {(r["count"], r.reasons) for r in rejected.collect()} == {("x", "bad_n null_code"), ("1e99", "bad_n")}


def test_records_that_do_not_fit_are_kept_with_their_reasons(spark):
    times = ["2024-01-01 08:00:00", "2024-01-01 08:00:00.9", "2024-02-30 08:00:00", "2024-01-01T08:00:00", "2024-01-01 08:00", None, ""]
    rows = [(k, "A", t, NOW) for k, t in enumerate(times)] + [(90, None, None, NOW), (91, None, "?", NOW), (0, "A", times[0], NOW)]
    scans = [(0, "A", times[1], None, "E", None, NOW), (1, None, times[1], "P", "E", "W", NOW)]
    store = new_store(spark)
    for _ in range(2):  # a second load of the same records changes nothing
        load_text_feeds(store, spark.createDataFrame(rows, REQUESTS), spark.createDataFrame(scans, SCANS))
        loaded = sorted((r.seq, r.timestamp_conveyor) for r in store.read(LOADED_REQUESTS).collect())
        assert loaded == [(0, dt.datetime(2024, 1, 1, 8)), (1, dt.datetime(2024, 1, 1, 8))]
        assert [(r.seq, r.operator_code) for r in store.read(LOADED_SCANS).collect()] == [(0, "E")]
        reasons = {(r.feed, r.seq): r.reasons for r in store.read(REJECTED_RECORDS).collect()}
        assert store.read(REJECTED_RECORDS).count() == len(reasons)
        assert reasons == {
            **{("requests", k): "bad_time" for k in (2, 3, 4, 6)}, ("requests", 5): "null_time",
            ("requests", 90): "null_line null_time", ("requests", 91): "bad_time null_line", ("scans", 1): "null_line",
        }
