"""Plan shape and invariance of the bucketed interval assignment."""

import datetime as dt
import inspect

import pytest

from cyclewise.config import CycleConfig
from cyclewise.operators.correlate import COMBINED_COLUMNS
from cyclewise.operators.cycles import cycle_facts, process_statistics
from cyclewise.plans import batch
from cyclewise.plans.batch import Correlation
from cyclewise.sources.feeds import Feeds, load_feeds

from conftest import sf_dir

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")

BATCH_QUERIES = [
    f for name, f in inspect.getmembers(batch, inspect.isfunction)
    if f.__module__ == batch.__name__ and not name.startswith("_")
    and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[f.__name__ for f in BATCH_QUERIES])
def test_no_pairwise_joins_or_python_in_batch_plans(spark, query):
    df = query(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_window_functions_over_feeds_are_partitioned_by_time_bucket(spark):
    df = batch.combined_rows(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    assert all("_bucket" in line for line in windows)


def test_stoppages_do_not_move_readings_to_find_replays(spark):
    plan = batch.line_stoppages(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(line_id" in plan and "hashpartitioning(seq" not in plan


def test_readings_of_a_cycle_are_hashed_and_its_least_scan_counts(spark):
    rows = [(3, 5, "b"), (1, 4, None), (2, 4, "a"), (4, 4, "a")]
    combined = spark.createDataFrame(rows, "t int, s int, product_code string").selectExpr(
        "'L' AS line_id", "TIMESTAMP_NTZ '2025-09-01 08:00:00' AS timestamp_conveyor", "2 AS field_24", "product_code",
        *[f"TIMESTAMP_NTZ '2025-09-01 08:00:00' + make_dt_interval(0, 0, {c}) AS {name}"
          for c, name in (("t", "timestamp_equipment"), ("s", "code_timestamp"))],
        "'O' AS operator_code", "'W' AS order_id",
    )
    facts = cycle_facts(combined)
    assert "HashAggregate" in facts._jdf.queryExecution().executedPlan().toString()
    (row,) = facts.collect()
    assert (row.product_code, row.code_timestamp.minute, row.records) == (None, 4, 4)
    assert (row.first_reading.minute, row.last_reading.minute) == (1, 4)


def test_previous_cycle_of_the_day_comes_from_one_sorted_pass(spark):
    requests = [dt.datetime(2025, 9, 1, 8), dt.datetime(2025, 9, 1, 8, 10), dt.datetime(2025, 9, 2, 8)]
    combined = spark.createDataFrame(
        [("L", t, t + dt.timedelta(minutes=5), t, 63, "P", "O", "W") for t in requests],
        "line_id string, timestamp_conveyor timestamp_ntz, timestamp_equipment timestamp_ntz, "
        "code_timestamp timestamp_ntz, field_24 long, product_code string, operator_code string, order_id string",
    )
    catalog = spark.createDataFrame([("P", "part")], "product_code string, code_description string")
    process = process_statistics(cycle_facts(combined), catalog)
    plan = process._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("Window ["), plan.count("Join ")) == (1, 1)  # the join is the catalog's
    waits = {r.timestamp_conveyor: float(r.wait_time_minutes) for r in process.collect()}
    assert waits == dict(zip(requests, (0, 5, 0)))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COMBINED_COLUMNS).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_result_does_not_depend_on_bucket_width_or_partitioning(spark, folder):
    feeds = load_feeds(spark, sf_dir(folder))
    want = _rows(Correlation(feeds).combined)
    shuffled = Feeds(
        feeds.requests.repartition(7),
        feeds.scans.repartition(5),
        feeds.equipment.repartition(11),
        feeds.catalog,
        feeds.marks,
    )
    for seconds in (60, 600, 86_400):
        got = _rows(Correlation(shuffled, CycleConfig(bucket_seconds=seconds)).combined)
        assert got == want, seconds


def test_process_rows_do_not_depend_on_bucket_width(spark):
    feeds = load_feeds(spark, sf_dir("sf0.001"))
    want = sorted(tuple(r) for r in Correlation(feeds).process.collect())
    got = sorted(tuple(r) for r in Correlation(feeds, CycleConfig(bucket_seconds=300)).process.collect())
    assert got == want
