"""Approximate reports checked by brute force against their stated error bounds."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from cyclewise.operators import reports
from cyclewise.plans.batch import Correlation

from conftest import sf_dir


def _rank_ok(values, q, got):
    n = len(values)
    at_or_below = sum(v <= got for v in values)
    below = sum(v < got for v in values)
    return got in values and at_or_below >= math.floor((q - 0.01) * n) and below <= math.ceil((q + 0.01) * n)


def test_cycle_time_quantiles_within_one_percent_of_rank(spark):
    c = Correlation.from_dir(spark, sf_dir("sf0.01"))
    groups = defaultdict(list)
    for r in c.process.select("line_id", "product_code", "total_time_minutes").collect():
        groups[(r.line_id, r.product_code)].append(float(r.total_time_minutes))
    rows = reports.approx_cycle_time_quantiles(c.process).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.line_id, r.product_code)]
        assert r.cycles == len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got), (r.line_id, r.product_code, q)


def test_wait_deciles_within_one_percent_of_rank(spark):
    c = Correlation.from_dir(spark, sf_dir("sf0.01"))
    summary = c.summary.where(F.col("wait_seconds").isNotNull())
    groups = defaultdict(list)
    for r in summary.select("line_id", F.date_trunc("week", "process_date").cast("date").alias("w"), "wait_seconds").collect():
        groups[(r.line_id, r.w)].append(r.wait_seconds)
    for r in reports.approx_wait_seconds_histogram(c.summary).collect():
        values = groups[(r.line_id, r.week_start)]
        assert r.cycles == len(values)
        deciles = [getattr(r, f"d{k}") for k in range(10, 100, 10)]
        assert deciles == sorted(deciles)
        for k, got in zip(range(1, 10), deciles):
            assert _rank_ok(values, k / 10, got)


def test_daily_distinct_estimates(spark):
    c = Correlation.from_dir(spark, sf_dir("sf0.01"))
    exact = {
        r.d: (r.ops, r.prods, r.cycles)
        for r in c.combined.groupBy(F.to_date("timestamp_conveyor").alias("d")).agg(
            F.countDistinct("operator_code").alias("ops"),
            F.countDistinct("product_code").alias("prods"),
            F.countDistinct("line_id", "timestamp_conveyor").alias("cycles"),
        ).collect()
    }
    for r in reports.approx_daily_distinct_operators(c.combined).collect():
        ops, prods, cycles = exact[r.process_date]
        assert r.cycles == cycles
        for est, true in ((r.operators, ops), (r.products, prods)):
            if true <= 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true
