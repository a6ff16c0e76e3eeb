"""The table profile and the options of the production report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import worked_example
from cyclewise.operators import kpis
from cyclewise.plans import stored
from cyclewise.plans.batch import Correlation
from cyclewise.sinks.store import COMBINED, DAILY, new_store


@pytest.fixture(scope="module")
def store(spark):
    store = new_store(spark)
    feeds = worked_example.feeds(spark)
    stored.correlate_batch(store, feeds)
    stored.refresh_daily(store)
    return store


def test_profile_counts_rows_columns_and_bytes_of_stored_tables(store):
    found = {r.table_name: r for r in stored.table_profile(store).collect()}
    assert set(found) == {"combined", "process", "daily", "operator", "product"}
    for name, table in (("combined", COMBINED), ("daily", DAILY)):
        rows = store.read(table)
        assert tuple(found[name])[1:4] == (True, rows.count(), len(rows.columns)) and found[name].size_mb >= 0
    assert tuple(found["product"]) == ("product", False, 0, 0, None)


def test_report_of_a_period_for_one_operator_or_product(store):
    day = worked_example.DAY
    whole = {(r.level, r.member): r for r in stored.report_period(store, day, day).collect()}
    assert whole["plant", ""].total_processes == store.read(COMBINED).select("timestamp_conveyor").distinct().count()
    for level, column in (("operator", "operator_code"), ("product", "product_code")):
        member = next(m for l, m in whole if l == level)
        found = {(r.level, r.member): r for r in stored.report_period(store, day, day, **{column: member}).collect()}
        assert found[level, member] == whole[level, member] and found["plant", ""].total_processes == found[level, member].total_processes
        assert {m for l, m in found if l == level} == {member}
    assert stored.report_period(store, day + dt.timedelta(days=1), day + dt.timedelta(days=1)).count() == 0


def test_report_without_overlong_cycles_and_with_loose_codes(spark):
    facts = Correlation(worked_example.feeds(spark)).facts.cache()

    def cycles(rows, **options):
        found = kpis.production_report(rows, **options).where("level = 'plant'").first()
        return found.total_processes if found else 0

    assert cycles(facts, without_overlong=True) == cycles(facts) - 1
    code = facts.where(F.col("operator_code").isNotNull()).first().operator_code
    spelled = facts.withColumn("operator_code", F.concat(F.lower("operator_code"), F.lit(" ")))
    assert cycles(spelled, operator_code=code) == 0
    assert cycles(spelled, operator_code=code, loosely=True) == cycles(facts, operator_code=code) > 0
