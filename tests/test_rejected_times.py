"""Readings whose time cannot be formed are found before replays are dropped; all texts are made up."""

from itertools import product

from pyspark.sql import functions as F

from cyclewise.functions.timefmt import has_no_event_time, with_event_time
from cyclewise.operators.conform import quarantined_readings

PARTS = ["0", "7", "07", "23", "24", "59", "60", "007", "", " 5", "-1", "\u0665", "5.", "5.25", "5.2.5"]


def test_the_filter_finds_exactly_the_rows_with_a_reason(spark):
    texts = [":".join(parts) for parts in product(PARTS, repeat=3)]
    texts += [None, "", "1:2", "1:2:3:4", "  1:2:3.5  ", "1:2:3\n", "\t1:2:3", "1:2:3 x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("d", F.expr("DATE '2025-09-01'"))
    rows = rows.unionByName(rows.limit(9).withColumn("d", F.lit(None).cast("date")))
    checked = with_event_time(rows, "d", "t", "time", "reason").withColumn("found", has_no_event_time("d", "t"))
    checked = checked.select("t", "found", F.col("reason").isNotNull().alias("rejected")).collect()
    assert [r.t for r in checked if r.found != r.rejected] == [] and not all(r.rejected for r in checked)


def test_only_rejected_readings_are_shuffled(spark, tmp_path):
    times = spark.range(1000).select(
        F.col("id").alias("seq"), F.lit("L").alias("line_id"), F.expr("DATE '2025-09-01'").alias("date_field"),
        F.when(F.col("id") % 100 == 0, "25:00:00").otherwise("01:00:00").alias("time_field"),
        F.lit(1.0).alias("status_field"), F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )
    times.unionByName(times).write.parquet(str(tmp_path / "readings"))
    found = quarantined_readings(spark.read.parquet(str(tmp_path / "readings")))
    assert sorted((r.seq, r.reason) for r in found.collect()) == [(k * 100, "bad_time") for k in range(10)]
    scanned = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[-1]
    assert "RLIKE" in scanned
