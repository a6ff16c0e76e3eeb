"""Reports over cycles and process rows: orders, operator-product pairs, phase profile,
utilisation, flip modes, overlong cycles, skew ranking and approximate distributions.

Approximate reports use mergeable sketches (``percentile_approx`` and HLL sketches), so they
run as partial aggregates and stay cheap over the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.config import DEFAULT, CycleConfig
from cyclewise.functions.rounding import as_decimal, round_ratio
from cyclewise.functions.status import current_state, low_bits
from cyclewise.functions.timefmt import seconds_between, time_bucket
from cyclewise.operators.intervals import BUCKET, assign_to_windows, with_neighbor

# Accuracy of percentile_approx: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# HLL sketch size (log2 of buckets): about 0.8 % standard error, exact for small counts.
HLL_LG_CONFIG_K = 14


def _hundredths(c: str) -> Column:
    return (F.col(c) * 100).cast("long")


def work_order_progress(process: DataFrame) -> DataFrame:
    """Per line and production order: cycles, first and last request, products, finished, time."""
    agg = process.where(F.col("order_id").isNotNull()).groupBy("line_id", "order_id").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.min("timestamp_conveyor").alias("first_request"),
        F.max("timestamp_conveyor").alias("last_request"),
        F.countDistinct("product_code").alias("products"),
        F.sum((F.col("is_incomplete") == 0).cast("long")).alias("finished"),
        F.sum(_hundredths("total_time_minutes")).alias("_t"),
    )
    return agg.select(
        "line_id", "order_id", "cycles", "first_request", "last_request", "products", "finished",
        as_decimal("_t").alias("total_minutes"),
    )


def operator_product_matrix(process: DataFrame) -> DataFrame:
    """Per (operator, product) pair: cycles, lines, mean total time and overlong cycles."""
    agg = process.groupBy("operator_code", "product_code").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.countDistinct("line_id").alias("lines"),
        F.sum(_hundredths("total_time_minutes")).alias("_t"),
        F.sum("is_discarded").cast("long").alias("discarded"),
    )
    return agg.select(
        "operator_code", "product_code", "cycles", "lines",
        as_decimal(round_ratio("_t", "cycles", 1)).alias("avg_total_minutes"),
        "discarded",
    )


PHASE_PROFILE = [
    ("conveyor_to_code_minutes", "avg_conveyor_to_code"),
    ("code_to_start_minutes", "avg_code_to_start"),
    ("time_side_a_minutes", "avg_side_a"),
    ("auto_flip_time_minutes", "avg_auto_flip"),
    ("manual_flip_time_minutes", "avg_manual_flip"),
    ("time_side_b_minutes", "avg_side_b"),
    ("final_time_minutes", "avg_final"),
    ("post_production_time_minutes", "avg_post_production"),
]


def phase_duration_profile(process: DataFrame) -> DataFrame:
    """Per line and product, the mean of each phase duration (nulls left out of a mean)."""
    aggs = [F.count(F.lit(1)).alias("cycles")]
    for src, _ in PHASE_PROFILE:
        aggs += [F.sum(_hundredths(src)).alias(f"_s_{src}"), F.count(src).alias(f"_n_{src}")]
    agg = process.groupBy("line_id", "product_code").agg(*aggs)
    return agg.select(
        "line_id", "product_code", "cycles",
        *[as_decimal(round_ratio(f"_s_{src}", f"_n_{src}", 1)).alias(out) for src, out in PHASE_PROFILE],
    )


def line_utilisation(milestones: DataFrame) -> DataFrame:
    """Per line and request date: cycles, seconds from first to last reading, share of the day."""
    agg = milestones.groupBy("line_id", F.to_date("timestamp_conveyor").alias("process_date")).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.sum(seconds_between("first_reading", "last_reading")).alias("busy_seconds"),
    )
    return agg.select(
        "line_id", "process_date", "cycles", "busy_seconds",
        as_decimal(round_ratio("busy_seconds", F.lit(86_400), 10_000), 6).alias("utilisation"),
    )


def flip_mode_share(milestones: DataFrame) -> DataFrame:
    """Per line and request date: automatic, manual and unflipped cycles, automatic share."""
    mode = (
        F.when(F.col("ts_fl").isNotNull(), F.lit("auto"))
        .when(F.col("ts_ea").isNotNull() & F.col("ts_sb").isNotNull(), F.lit("manual"))
        .otherwise(F.lit("none"))
    )
    agg = milestones.withColumn("_mode", mode).groupBy(
        "line_id", F.to_date("timestamp_conveyor").alias("process_date")
    ).agg(
        F.sum((F.col("_mode") == "auto").cast("long")).alias("auto_cycles"),
        F.sum((F.col("_mode") == "manual").cast("long")).alias("manual_cycles"),
        F.sum((F.col("_mode") == "none").cast("long")).alias("none_cycles"),
    )
    flipped = F.col("auto_cycles") + F.col("manual_cycles")
    return agg.select(
        "line_id", "process_date", "auto_cycles", "manual_cycles", "none_cycles",
        as_decimal(round_ratio("auto_cycles", flipped, 10_000), 5).alias("auto_share"),
    )


def discarded_processes(process: DataFrame) -> DataFrame:
    """Overlong cycles reported once per line, product and date, with count and longest time."""
    return (
        process.where(F.col("is_discarded") == 1)
        .groupBy("line_id", "product_code", "process_date")
        .agg(
            F.count(F.lit(1)).alias("overlong_cycles"),
            F.max("total_time_minutes").alias("longest_minutes"),
        )
    )


def top_lines_by_readings(combined: DataFrame, k: int = 10) -> DataFrame:
    """The k lines with the most combined rows (ties by line_id), ranked 1..k.

    The top-k is taken with a distributed ordered limit before ranking, so only k rows reach
    the single-partition rank.
    """
    per_line = combined.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("timestamp_conveyor").alias("cycles")
    )
    top = per_line.orderBy(F.col("readings").desc(), F.col("line_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("line_id").asc()))
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "line_id", "readings", "cycles")


def cycle_time_trend(process: DataFrame) -> DataFrame:
    """Per line, product and week (its Monday): mean total time and the change from the mean of the
    calendar week just before, which is null when that week has no cycle."""
    week = F.trunc("process_date", "week")
    agg = process.groupBy("line_id", "product_code", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("cycles"), F.sum(_hundredths("total_time_minutes")).alias("_t")
    ).withColumn("_mean", round_ratio("_t", "cycles", 1))
    weeks = Window.partitionBy("line_id", "product_code").orderBy("week_start")  # one row per week
    before = F.lag(F.struct("week_start", "_mean")).over(weeks)
    compared = agg.withColumn("_before", before).withColumn(
        "_previous", F.when(F.col("_before.week_start") == F.date_sub("week_start", 7), F.col("_before._mean"))
    ).withColumn("_change", F.col("_mean") - F.col("_previous"))
    return compared.select(
        "line_id", "product_code", "week_start", "cycles",
        as_decimal("_mean").alias("average_total_time_minutes"),
        as_decimal("_previous").alias("previous_average_minutes"),
        as_decimal("_change").alias("change_minutes"),
        as_decimal(round_ratio("_change", "_previous", 10_000), 12).alias("change_percent"),
    )


LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def product_changeovers(facts: DataFrame, catalog: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """Cycles that start another product than the line's latest known one, and the standstill before.

    Codes compare without regard to case or trailing blanks. Cycles whose code is missing from the
    catalog change nothing, but the standstill is counted from the cycle just before, known or not.
    """
    def plain(code: str) -> Column:
        return F.translate(F.rtrim(code), LOWER, UPPER)

    known_codes = catalog.select(plain("product_code").alias("to_product")).distinct()
    cycles = facts.select(
        "line_id", "timestamp_conveyor", "first_reading", "last_reading", plain("product_code").alias("to_product"),
        time_bucket("timestamp_conveyor", config.bucket_seconds).alias(BUCKET),
    )
    near = with_neighbor(cycles, ["line_id"], "timestamp_conveyor", ["last_reading"], config.bucket_seconds, "prev", "_cycle")
    known = near.join(known_codes, "to_product", "left_semi")
    pairs = with_neighbor(known, ["line_id"], "timestamp_conveyor", ["to_product"], config.bucket_seconds, "prev", "_known")
    return pairs.where(F.col("_known.to_product") != F.col("to_product")).select(
        "line_id", "timestamp_conveyor", F.col("_known.to_product").alias("from_product"), "to_product",
        as_decimal(round_ratio(seconds_between("_cycle.last_reading", "first_reading"), F.lit(60))).alias("gap_minutes"),
    )


def line_stoppages(readings: DataFrame, requests: DataFrame, threshold_minutes: int = 10,
                   config: CycleConfig = DEFAULT) -> DataFrame:
    """Times in which a line stood still: two successive readings that show work lie more than
    ``threshold_minutes`` apart. With the phase it stopped in and the requests that came meanwhile.
    Replayed readings do not matter.
    """
    time, limit = F.col("timestamp_equipment"), threshold_minutes * 60
    working = readings.where(low_bits("field_24") != 0).select(
        "line_id", time_bucket(time, config.bucket_seconds).alias(BUCKET), "timestamp_equipment", "seq", "status_raw"
    )
    # Readings are moved once. Only those beside a gap, or first or last in their bucket, go on to the
    # pass over a whole line.
    local = Window.partitionBy("line_id", BUCKET).orderBy("timestamp_equipment", "seq", "status_raw")
    second = Window.partitionBy("line_id", BUCKET, "timestamp_equipment").orderBy("seq", "status_raw")
    before, after = F.lag(time).over(local), F.lead(time).over(local)
    beside = working.select(
        "line_id", "timestamp_equipment", F.first("status_raw").over(second).alias("status_raw"),
        (before.isNull() | (seconds_between(before, time) > limit)).alias("_begins"),
        (after.isNull() | (seconds_between(time, after) > limit)).alias("_ends"),
    ).where("_begins or _ends")
    following = F.lead(time).over(Window.partitionBy("line_id").orderBy("timestamp_equipment", "_ends"))
    resumed = F.col("resumed_at")
    stops = beside.withColumn("resumed_at", following).where(
        F.col("_ends") & (seconds_between(time, resumed) > limit)
    ).select(
        "line_id", time.alias("stopped_at"), "resumed_at", seconds_between(time, resumed).alias("stopped_seconds"),
        current_state("status_raw").alias("last_phase"),
    )
    # Windows take in their end but not their start; a second later, requests fall the other way.
    windows = stops.select("line_id", F.col("stopped_at").alias("timestamp_conveyor"), F.col("resumed_at").alias("window_end"))
    times = requests.select(
        "line_id", (F.col("timestamp_conveyor") + F.make_dt_interval(secs=F.lit(1))).alias("_later")
    ).distinct()
    counts = assign_to_windows(windows, times, "_later", config, order_col="_later").groupBy(
        "line_id", F.col("timestamp_conveyor").alias("stopped_at")
    ).agg(F.count(F.lit(1)).alias("requests"))
    return stops.join(counts, ["line_id", "stopped_at"], "left").select(
        *stops.columns, F.coalesce("requests", F.lit(0).cast("long")).alias("requests")
    )


def approx_cycle_time_quantiles(process: DataFrame) -> DataFrame:
    """Per line and product: exact cycle count and approximate p50, p90, p99 of total time."""
    t = F.col("total_time_minutes").cast("double")
    agg = process.groupBy("line_id", "product_code").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.percentile_approx(t, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "line_id", "product_code", "cycles",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_daily_distinct_operators(combined: DataFrame) -> DataFrame:
    """Per request date: HLL estimates of distinct operators and products, exact cycle count."""
    agg = combined.groupBy(F.to_date("timestamp_conveyor").alias("process_date")).agg(
        F.hll_sketch_agg("operator_code", HLL_LG_CONFIG_K).alias("_ops"),
        F.hll_sketch_agg("product_code", HLL_LG_CONFIG_K).alias("_prods"),
        F.countDistinct("line_id", "timestamp_conveyor").alias("cycles"),
    )
    return agg.select(
        "process_date",
        F.hll_sketch_estimate("_ops").cast("double").alias("operators"),
        F.hll_sketch_estimate("_prods").cast("double").alias("products"),
        "cycles",
    )


DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_wait_seconds_histogram(summary: DataFrame) -> DataFrame:
    """Per line and ISO week (its Monday): cycles with a start wait and deciles of that wait."""
    week = F.trunc("process_date", "week")
    agg = summary.where(F.col("wait_seconds").isNotNull()).groupBy("line_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.percentile_approx("wait_seconds", DECILES, QUANTILE_ACCURACY).alias("_d"),
    )
    return agg.select(
        "line_id", "week_start", "cycles",
        *[F.col("_d")[i].cast("long").alias(f"d{(i + 1) * 10}") for i in range(len(DECILES))],
    )
