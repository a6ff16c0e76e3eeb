"""Where time is lost: phases that took unusually long, and every second of a line's day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.config import DEFAULT, CycleConfig
from cyclewise.functions.rounding import as_decimal, round_ratio
from cyclewise.functions.status import current_state
from cyclewise.functions.timefmt import epoch_seconds
from cyclewise.operators.intervals import with_neighbor

PHASES = ["conveyor_to_code", "code_to_start", "time_side_a", "auto_flip_time", "manual_flip_time", "time_side_b", "final_time"]
NO_DATA = "no_data"
DAY = 86_400


def usual_durations(phases: DataFrame) -> DataFrame:
    """Exact quartiles ``q1``, ``median`` and ``q3`` of ``minutes`` per product and phase.

    They are found from the number of cycles with each duration, so a product made very often costs
    no more than the durations it has.
    """
    kind = ["product_code", "phase"]
    counts = phases.groupBy(*kind, "minutes").agg(F.count(F.lit(1)).alias("n"))
    of_kind = Window.partitionBy(*kind)
    upto = of_kind.orderBy("minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(*kind, "minutes", F.sum("n").over(upto).alias("rank"), F.sum("n").over(of_kind).alias("total"))

    def at(quarter: int) -> Column:
        # The first duration whose rank reaches ceil(quarter * total / 4).
        return F.min(F.when(F.col("rank") * 4 >= F.col("total") * quarter, F.col("minutes")))

    return ranked.groupBy(*kind).agg(at(1).alias("q1"), at(2).alias("median"), at(3).alias("q3"))


def slow_phases(process: DataFrame, factor: int = 3) -> DataFrame:
    """Phases that took longer than the third quartile of their product by ``factor`` times the
    distance between the first and third, with the time lost against the median."""
    phase = F.explode(F.array(*[F.struct(F.lit(p).alias("phase"), F.col(f"{p}_minutes").alias("minutes")) for p in PHASES]))
    phases = process.select("line_id", "timestamp_conveyor", "product_code", phase.alias("p")).select(
        "line_id", "timestamp_conveyor", "product_code", "p.phase", "p.minutes"
    ).where(F.col("minutes") > 0)
    usual = usual_durations(phases).withColumnsRenamed({"product_code": "_code", "phase": "_phase"})
    same = F.col("product_code").eqNullSafe(F.col("_code")) & (F.col("phase") == F.col("_phase"))
    return phases.join(usual, same).where(F.col("minutes") > F.col("q3") + factor * (F.col("q3") - F.col("q1"))).select(
        "line_id", "timestamp_conveyor", "phase", "product_code", "minutes", F.col("median").alias("usual_minutes"),
        (F.col("minutes") - F.col("median")).cast("decimal(10,2)").alias("lost_minutes"),
    )


def line_time_account(readings: DataFrame, hold_minutes: int = 10, config: CycleConfig = DEFAULT) -> DataFrame:
    """Seconds that each line spent in each state on each date, which add up to whole days.

    A reading's state holds until the line's next reading, but for at most ``hold_minutes``; time
    that no state covers is ``no_data``. Dates run from the line's first reading to its last.
    """
    seconds = readings.groupBy("line_id", "timestamp_equipment").agg(
        F.min(F.struct("seq", "status_raw")).alias("first"), F.max("timestamp_equipment").alias("time")
    )
    # On the aggregate, so that Spark doesn't repeat the parsing of times in a filter before it.
    seconds = seconds.where(F.col("time").isNotNull()).select("line_id", "time", F.col("first.status_raw").alias("status_raw"))
    after = with_neighbor(seconds, ["line_id"], "time", [], config.bucket_seconds, "next", "_after")
    begin = epoch_seconds("time")
    held = after.select(
        "line_id", current_state("status_raw").alias("state"), begin.alias("begin"),
        F.least(begin + hold_minutes * 60, epoch_seconds("_after.time")).alias("end"),
    )
    day = F.explode(F.sequence(F.floor(F.col("begin") / DAY), F.floor((F.col("end") - 1) / DAY)))
    parts = held.withColumn("day", day).select(
        "line_id", "day", "state",
        (F.least("end", (F.col("day") + 1) * DAY) - F.greatest("begin", F.col("day") * DAY)).alias("seconds"),
    )
    spans = seconds.groupBy("line_id").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    days = spans.select("line_id", F.explode(F.sequence(F.floor(epoch_seconds("first") / DAY), F.floor(epoch_seconds("last") / DAY))).alias("day"))
    spent = days.join(parts.groupBy("line_id", "day", "state").agg(F.sum("seconds").alias("seconds")), ["line_id", "day"], "left")
    covered = F.coalesce(F.sum("seconds"), F.lit(0))
    rest = spent.groupBy("line_id", "day").agg((F.lit(DAY) - covered).alias("seconds")).withColumn("state", F.lit(NO_DATA))
    return spent.unionByName(rest).where(F.col("seconds") > 0).select(
        "line_id", F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "state", "seconds",
        as_decimal(round_ratio("seconds", F.lit(DAY), 10_000), 5).alias("share_percent"),
    )
