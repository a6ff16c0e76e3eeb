"""Daily, operator and product KPIs, their date-range forms and small per-day lists.

Every KPI is a grouped aggregate over one row per cycle (``cycle_summary``) or per process row
(``process_statistics``). Aggregates keep integer sums, sums of squares and counts; decimals are
formed once at the end, exactly and rounded half up (see ``functions.rounding``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.config import DEFAULT, CycleConfig
from cyclewise.functions.rounding import as_decimal, round_ratio, round_stddev_pop
from cyclewise.functions.timefmt import epoch_seconds, hour_start, seconds_between
from cyclewise.operators.cycles import cycle_summary

# Compares text regardless of case, accents and trailing blanks.
LOOSE = "UNICODE_CI_AI_RTRIM"
SHIFT_STARTS = (dt.time(0), dt.time(8), dt.time(16))


def _dec(c: Column, precision: int = 10) -> Column:
    return F.coalesce(as_decimal(c, precision), F.lit(0).cast(f"decimal({precision},2)"))


def _time_aggs() -> list[Column]:
    t = F.col("time_minutes")
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("is_complete")).alias("_done"),
        F.sum(t).alias("_s"),
        F.sum(t * t).alias("_q"),
        F.max(t).alias("_max"),
        F.min(t).alias("_min"),
    ]


def _time_columns() -> list[Column]:
    return [
        _dec(round_ratio("_s", "_n")).alias("average_time_minutes"),
        _dec(F.col("_max") * 100).alias("max_time_minutes"),
        _dec(F.col("_min") * 100).alias("min_time_minutes"),
        _dec(round_stddev_pop("_n", "_s", "_q")).alias("standard_deviation"),
        _dec(round_ratio("_done", "_n", 10000), 5).alias("average_efficiency"),
    ]


def _daily_block(summary: DataFrame, keys: list[str], extra: list[Column] = ()) -> tuple[DataFrame, list[Column]]:
    w = F.col("wait_seconds")
    agg = summary.groupBy(*keys).agg(
        *_time_aggs(),
        F.count(w).alias("_wn"),
        F.sum(w).alias("_ws"),
        F.max(w).alias("_wmax"),
        F.min(w).alias("_wmin"),
        *extra,
    )
    cols = [
        F.col("_n").alias("total_processes"),
        F.col("_done").cast("long").alias("completed_processes"),
        (F.col("_n") - F.col("_done")).cast("long").alias("incomplete_processes"),
        *_time_columns(),
        _dec(round_ratio("_ws", "_wn")).alias("average_wait_time_seconds"),
        _dec(F.col("_wmax") * 100).alias("max_wait_time_seconds"),
        _dec(F.col("_wmin") * 100).alias("min_wait_time_seconds"),
    ]
    return agg, cols


DAILY_COLUMNS = [
    "total_processes", "completed_processes", "incomplete_processes", "average_time_minutes",
    "max_time_minutes", "min_time_minutes", "standard_deviation", "average_efficiency",
    "average_wait_time_seconds", "max_wait_time_seconds", "min_wait_time_seconds",
]


def daily_statistics(summary: DataFrame) -> DataFrame:
    """Daily KPIs per line and request date (a cycle past midnight counts on its request date)."""
    dated = summary.withColumn("date", F.col("process_date"))
    agg, cols = _daily_block(dated, ["line_id", "date"])
    return agg.select("line_id", "date", *cols)


def plant_daily_statistics(summary: DataFrame) -> DataFrame:
    """Daily KPIs over all lines pooled, with the number of lines that had a cycle."""
    dated = summary.withColumn("date", F.col("process_date"))
    agg, cols = _daily_block(dated, ["date"], [F.countDistinct("line_id").alias("_lines")])
    return agg.select("date", *cols, F.col("_lines").alias("lines"))


def shift_statistics(summary: DataFrame, starts: Sequence[dt.time] = SHIFT_STARTS) -> DataFrame:
    """Daily KPIs per line and shift. A shift lasts until the next start, so the last one of a day
    runs on past midnight when no shift starts there; a cycle counts where its request falls."""
    offsets = sorted(t.hour * 3600 + t.minute * 60 + t.second for t in starts)
    clock = F.pmod(epoch_seconds("timestamp_conveyor"), F.lit(86_400))
    begun = F.lit(offsets[-1] - 86_400)
    for offset in offsets:
        begun = F.when(clock >= offset, F.lit(offset)).otherwise(begun)
    start = F.col("timestamp_conveyor") - F.make_dt_interval(secs=clock - begun)
    agg, cols = _daily_block(summary.withColumn("shift_start", start), ["line_id", "shift_start"],
                             [F.countDistinct("operator_code").alias("operators")])
    return agg.select("line_id", "shift_start", *cols[:3], "operators", *cols[3:])


def operator_statistics_by_product(summary: DataFrame) -> DataFrame:
    """Operator KPIs per line and product, beside the mean over all cycles of that product."""
    agg = summary.where(F.col("operator_code").isNotNull()).groupBy("line_id", "product_code", "operator_code").agg(
        *_time_aggs()
    )
    product = Window.partitionBy("line_id", "product_code")  # one row per operator
    both = agg.withColumns({"_pn": F.sum("_n").over(product), "_ps": F.sum("_s").over(product)})
    return both.select(
        "line_id", "product_code", "operator_code", F.col("_n").alias("total_processes"), *_time_columns(),
        _dec(round_ratio("_ps", "_pn")).alias("product_average_time_minutes"),
    )


def _same_code(column: str, code: str, loosely: bool) -> Column:
    c = F.col(column)
    return F.collate(c, LOOSE) == F.collate(F.lit(code), LOOSE) if loosely else c == code


def production_report(facts: DataFrame, operator_code: str | None = None, product_code: str | None = None,
                      without_overlong: bool = False, loosely: bool = False,
                      config: CycleConfig = DEFAULT) -> DataFrame:
    """KPIs of the plant and of each line, operator and product, with all lines pooled.

    ``operator_code`` and ``product_code`` narrow the report to one of them. ``without_overlong``
    leaves out cycles longer than ``config.overlong_minutes``. With ``loosely``, the two codes also
    match spellings that differ in case, accents or trailing blanks; each keeps its own row.
    """
    if without_overlong:
        total = seconds_between("first_reading", F.coalesce("ts_ep", "last_reading"))
        facts = facts.where(total <= config.overlong_minutes * 60)
    for column, code in (("operator_code", operator_code), ("product_code", product_code)):
        if code is not None:
            facts = facts.where(_same_code(column, code, loosely))
    levels = {"plant": F.lit(""), "line": F.col("line_id"), "operator": F.col("operator_code"), "product": F.col("product_code")}
    members = cycle_summary(facts).withColumn(
        "_m", F.explode(F.array(*[F.struct(F.lit(k).alias("level"), v.alias("member")) for k, v in levels.items()]))
    ).select("*", "_m.level", "_m.member").where(F.col("member").isNotNull())
    agg, cols = _daily_block(members, ["level", "member"], [F.countDistinct("process_date").alias("active_days")])
    return agg.select("level", "member", "active_days", *cols).select(
        "level", "member", "total_processes", "active_days", "average_time_minutes", "standard_deviation",
        "average_efficiency", "average_wait_time_seconds",
    )


def date_spine(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """line_id x every date from first to last inclusive, generated per line (no join)."""
    return lines.select(
        "line_id",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("date"),
    )


def daily_statistics_with_empty_days(summary: DataFrame, lines: DataFrame, first: dt.date,
                                     last: dt.date) -> DataFrame:
    """Daily KPIs for every line and every date in [first, last]; a day without cycles is all 0."""
    spine = date_spine(lines.select("line_id").distinct(), first, last)
    daily = daily_statistics(summary.where(F.col("process_date").between(F.lit(first), F.lit(last))))
    joined = spine.join(daily, ["line_id", "date"], "left")
    filled = [
        F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
        if c.endswith("processes")
        else F.coalesce(F.col(c), F.lit(0).cast("decimal(5,2)" if c == "average_efficiency" else "decimal(10,2)")).alias(c)
        for c in DAILY_COLUMNS
    ]
    return joined.select("line_id", "date", *filled)


def _operator_block(summary: DataFrame, keys: list[str], start: Column, end: Column) -> DataFrame:
    agg = summary.where(F.col("operator_code").isNotNull()).groupBy(*keys).agg(
        *_time_aggs(),
        F.countDistinct("code_timestamp").alias("_codes"),
        F.countDistinct("product_code").alias("_products"),
    )
    hours = F.datediff(end, start) * 24 + 1
    return agg.select(
        *[c for c in keys if c != "process_date"],
        start.alias("start_date"),
        end.alias("end_date"),
        F.col("_n").alias("total_processes"),
        F.col("_codes").alias("different_products"),
        F.col("_products").alias("distinct_product_codes"),
        *_time_columns()[:4],
        _time_columns()[4],
        _dec(round_ratio("_n", hours), 8).alias("processes_per_hour"),
    )


def operator_statistics(summary: DataFrame) -> DataFrame:
    """Per line, operator and request date. processes_per_hour divides by the whole hours from
    start_date to end_date plus one, so for a single day it equals the cycle count."""
    return _operator_block(summary, ["line_id", "operator_code", "process_date"],
                           F.col("process_date"), F.col("process_date"))


def operator_statistics_range(summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Operator KPIs over the inclusive request-date range [start, end], per line and operator."""
    ranged = summary.where(F.col("process_date").between(F.lit(start), F.lit(end)))
    return _operator_block(ranged, ["line_id", "operator_code"], F.lit(start), F.lit(end))


def _hundredths(c: str) -> Column:
    return (F.col(c) * 100).cast("long")


def _product_block(process: DataFrame, keys: list[str], start: Column, end: Column) -> DataFrame:
    total = _hundredths("total_time_minutes")
    both_sides = (F.col("time_side_a_minutes") > 0) & (F.col("time_side_b_minutes") > 0)
    agg = process.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(total).alias("_s"),
        F.sum(total * total).alias("_q"),
        F.max(total).alias("_max"),
        F.min(total).alias("_min"),
        F.sum(_hundredths("production_time_minutes")).alias("_ps"),
        F.sum(both_sides.cast("long")).alias("_both"),
    )
    return agg.select(
        *[c for c in keys if c != "process_date"],
        start.alias("start_date"),
        end.alias("end_date"),
        F.col("_n").alias("total_processes"),
        _dec(round_ratio("_s", "_n", 1)).alias("average_total_time_minutes"),
        _dec(round_ratio("_ps", "_n", 1)).alias("average_production_time_minutes"),
        _dec(F.col("_max")).alias("max_total_time_minutes"),
        _dec(F.col("_min")).alias("min_total_time_minutes"),
        _dec(round_stddev_pop("_n", "_s", "_q", 1)).alias("standard_deviation"),
        _dec(round_ratio("_both", "_n", 10000), 5).alias("average_efficiency"),
        _dec(round_ratio(F.col("_n") * 6000, "_s", 100), 8).alias("products_per_hour"),
    )


def product_statistics(process: DataFrame) -> DataFrame:
    """Per line, product, description and process date, from the rounded process rows."""
    return _product_block(process, ["line_id", "product_code", "code_description", "process_date"],
                          F.col("process_date"), F.col("process_date"))


def product_statistics_range(process: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Product KPIs over the inclusive process-date range [start, end]."""
    ranged = process.where(F.col("process_date").between(F.lit(start), F.lit(end)))
    return _product_block(ranged, ["line_id", "product_code", "code_description"],
                          F.lit(start), F.lit(end))


def active_operators(combined: DataFrame) -> DataFrame:
    """Distinct operators per line and request date, with their cycle count."""
    return (
        combined.where(F.col("operator_code").isNotNull())
        .groupBy("line_id", F.to_date("timestamp_conveyor").alias("process_date"), "operator_code")
        .agg(F.countDistinct("timestamp_conveyor").alias("cycles"))
    )


def active_products(process: DataFrame) -> DataFrame:
    """Distinct products per line and process date (null code included), with description."""
    return process.groupBy("line_id", "process_date", "product_code").agg(
        F.min("code_description").alias("code_description"),
        F.count(F.lit(1)).alias("cycles"),
    )


def hourly_throughput(summary: DataFrame) -> DataFrame:
    """Cycles started per line and clock hour (tumbling one-hour window on request time)."""
    agg = summary.groupBy("line_id", hour_start("timestamp_conveyor").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.sum("is_complete").cast("long").alias("completed"),
        F.sum("time_minutes").alias("_s"),
    )
    return agg.select(
        "line_id", "hour_start", "cycles", "completed",
        _dec(round_ratio("_s", "cycles")).alias("avg_time_minutes"),
    )
