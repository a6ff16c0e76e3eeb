"""Periods: what is read for them, and parts that add up to the whole."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from cyclewise.plans.batch import Correlation
from cyclewise.sources.feeds import load_feeds

DAYS = [(dt.date(2025, 9, 8), dt.date(2025, 9, 14)), (dt.date(2025, 9, 3), dt.date(2025, 9, 3)), (dt.date(2025, 9, 28), dt.date(2025, 10, 9))]


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def whole(spark):
    c = Correlation.from_dir(spark, sf_dir("odd"))
    c.facts = c.facts.cache()
    return c


@pytest.mark.parametrize("first, last", DAYS)
def test_a_period_is_correlated_from_its_own_rows(spark, whole, first, last):
    feeds = load_feeds(spark, sf_dir("odd"))
    some = Correlation.for_period(feeds, first, last)
    inside = F.to_date("timestamp_conveyor").between(F.lit(first), F.lit(last))
    assert rows_of(some.combined) == rows_of(whole.combined.where(inside))
    read, near = some.feeds.equipment.count(), feeds.equipment.where(
        F.col("date_field").between(F.lit(first), F.lit(last + dt.timedelta(days=1)))).count()
    assert read <= near * 1.3 + 100
