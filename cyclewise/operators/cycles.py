"""Per-cycle aggregates over the combined rows.

A cycle is the set of combined rows of one (line_id, timestamp_conveyor). One grouped
aggregate (``cycle_facts``) computes everything the daily, operator, process and product
figures need; it runs as a partial aggregate before the shuffle, so a long cycle never has to
fit in one task. The other functions are projections of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.config import DEFAULT, PHASE_MASKS, PHASE_NAMES, PROCESS_MISSING_DESCRIPTION, CycleConfig
from cyclewise.functions.rounding import minutes_between
from cyclewise.functions.status import has_mask, is_complete_status, last_phase_reached, low_bits
from cyclewise.functions.timefmt import seconds_between
from cyclewise.operators.correlate import describe_products

MILESTONES = [f"ts_{name}" for name in PHASE_NAMES]


def cycle_facts(combined: DataFrame) -> DataFrame:
    """One row per cycle: scan values, first and last reading, count, six milestones,
    start of side A (status exactly 1 in the low bits) and the completion flag."""
    te = F.col("timestamp_equipment")
    scan = ["code_timestamp", "product_code", "operator_code", "order_id"]
    earliest = ["first_reading", *MILESTONES, "_side_a_start"]
    # All readings of a cycle carry the same scan. Grouped by it, they are hashed; Spark would sort them
    # to find the least of values that hold text.
    readings = combined.groupBy("line_id", "timestamp_conveyor", *scan).agg(
        F.min(te).alias("first_reading"),
        F.max(te).alias("last_reading"),
        F.count(F.lit(1)).alias("records"),
        *[
            F.min(F.when(has_mask("field_24", mask), te)).alias(name)
            for mask, name in zip(PHASE_MASKS, MILESTONES)
        ],
        F.min(F.when(low_bits("field_24") == 1, te)).alias("_side_a_start"),
        F.max(is_complete_status("field_24")).alias("is_complete"),
    )
    facts = readings.groupBy("line_id", "timestamp_conveyor").agg(
        F.min(F.struct(*scan)).alias("_scan"),
        *[F.min(name).alias(name) for name in earliest],
        F.max("last_reading").alias("last_reading"),
        F.sum("records").alias("records"),
        F.max("is_complete").alias("is_complete"),
    )
    return facts.select(
        "line_id",
        "timestamp_conveyor",
        F.col("_scan.code_timestamp").alias("code_timestamp"),
        F.col("_scan.product_code").alias("product_code"),
        F.col("_scan.operator_code").alias("operator_code"),
        F.col("_scan.order_id").alias("order_id"),
        "first_reading",
        "last_reading",
        "records",
        *MILESTONES,
        "_side_a_start",
        "is_complete",
    )


def cycle_milestones(facts: DataFrame) -> DataFrame:
    """When each phase was first seen, plus first and last reading and reading count."""
    return facts.select(
        "line_id", "timestamp_conveyor", "code_timestamp", "product_code", "operator_code",
        "order_id", "first_reading", "last_reading", "records", *MILESTONES,
    )


def cycle_summary(facts: DataFrame) -> DataFrame:
    """Whole minutes worked, start wait in seconds and completion flag of each cycle."""
    return facts.select(
        "line_id",
        "timestamp_conveyor",
        "code_timestamp",
        "product_code",
        "operator_code",
        F.to_date("timestamp_conveyor").alias("process_date"),
        F.floor(seconds_between("first_reading", "last_reading") / 60).alias("time_minutes"),
        seconds_between("timestamp_conveyor", "_side_a_start").alias("wait_seconds"),
        F.col("is_complete").cast("int").alias("is_complete"),
    )


def _previous_end() -> Column:
    """End of process of the line's cycle before, on the same request date. A line's day has one cycle a
    second at most, so it is sorted as a whole."""
    day = Window.partitionBy("line_id", "process_date").orderBy("timestamp_conveyor")
    return F.lag("ts_ep").over(day)


def inter_cycle_wait(facts: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """End of process of the preceding cycle on the same line and request date, and the wait.

    The preceding cycle's milestone is taken as is: a null one is not skipped.
    """
    dated = facts.select(
        "line_id", "timestamp_conveyor", "ts_ep",
        F.to_date("timestamp_conveyor").alias("process_date"),
    )
    return dated.withColumn("previous_end", _previous_end()).select(
        "line_id",
        "timestamp_conveyor",
        "previous_end",
        minutes_between("previous_end", "timestamp_conveyor").alias("wait_time_minutes"),
    )


def process_statistics(facts: DataFrame, catalog: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """Thirteen phase durations, completion and discard flags and description of every cycle.

    The preceding cycle's end of process (for the wait) comes from the same sorted pass
    that carries every other column, so no self-join of the cycles is needed.
    """
    dated = describe_products(facts, catalog, config).withColumn(
        "process_date", F.to_date("timestamp_conveyor")
    )
    described = dated.withColumn("_previous_end", _previous_end())
    rq, sc = F.col("timestamp_conveyor"), F.col("code_timestamp")
    f, last = F.col("first_reading"), F.col("last_reading")
    sa, ea, fl, sb, eb, ep = (F.col(m) for m in MILESTONES)
    d = minutes_between
    total_seconds = seconds_between(f, F.coalesce(ep, last))
    auto_flip = (
        F.when(fl.isNotNull() & sb.isNotNull(), F.when(ea.isNotNull(), d(ea, sb)))
        .otherwise(F.lit(0).cast("decimal(10,2)"))
    )
    manual_flip = F.when(fl.isNull(), d(ea, sb)).otherwise(F.lit(0).cast("decimal(10,2)"))
    return described.select(
        "line_id",
        "timestamp_conveyor",
        "code_timestamp",
        "process_date",
        F.date_format(f, "HH:mm:ss").alias("start_time"),
        "product_code",
        F.coalesce("_catalog_description", F.lit(PROCESS_MISSING_DESCRIPTION)).alias("code_description"),
        "operator_code",
        "order_id",
        F.col("records").alias("equipment_records_count"),
        d(f, F.coalesce(ep, last)).alias("total_time_minutes"),
        d(sa, F.coalesce(eb, last)).alias("production_time_minutes"),
        d("_previous_end", rq).alias("wait_time_minutes"),
        d(rq, sc).alias("conveyor_to_code_minutes"),
        d(rq, f).alias("conveyor_to_equipment_minutes"),
        d(sc, f).alias("code_to_start_minutes"),
        d(sa, ea).alias("time_side_a_minutes"),
        auto_flip.alias("auto_flip_time_minutes"),
        manual_flip.alias("manual_flip_time_minutes"),
        d(sb, eb).alias("time_side_b_minutes"),
        d(eb, ep).alias("final_time_minutes"),
        d(rq, f).alias("pre_production_time_minutes"),
        F.when(ep.isNotNull(), d(ep, last)).otherwise(d(eb, last)).alias("post_production_time_minutes"),
        ep.isNull().cast("int").alias("is_incomplete"),
        (F.coalesce(total_seconds > config.overlong_minutes * 60, F.lit(False))).cast("int").alias("is_discarded"),
    )


def incomplete_processes(facts: DataFrame) -> DataFrame:
    """Cycles without an end-of-process milestone, with the last phase they reached."""
    return facts.where(F.col("ts_ep").isNull()).select(
        "line_id", "timestamp_conveyor", "code_timestamp", "product_code", "operator_code",
        last_phase_reached([F.col(m) for m in MILESTONES]).alias("last_phase"),
        "last_reading",
    )


def cycles_across_midnight(facts: DataFrame) -> DataFrame:
    """Cycles whose last reading falls on a later date than their request."""
    req_date = F.to_date("timestamp_conveyor")
    return facts.where(F.to_date("last_reading") > req_date).select(
        "line_id",
        "timestamp_conveyor",
        req_date.alias("process_date"),
        "last_reading",
        F.datediff(F.to_date("last_reading"), req_date).cast("int").alias("days_spanned"),
        (F.to_date("first_reading") > req_date).alias("first_after_midnight"),
    )
