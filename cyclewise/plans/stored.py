"""Jobs that write the output tables: batch and incremental correlation, mark recovery,
catch-up in rounds, and the four summary refreshes with their upserts.

Every job takes a ``Store`` (a root folder on shared storage). The ``*_job`` functions of
(spark, tables_dir) run a job into a fresh store under ``spark.checkpoint.dir`` and return
what was stored, for checks and for one-off runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.config import DEFAULT, CycleConfig
from cyclewise.operators import audit, conform, cycles, kpis, periods, reports
from cyclewise.operators.correlate import COMBINED_COLUMNS, COMBINED_KEY
from cyclewise.plans import incremental
from cyclewise.plans.batch import Correlation
from cyclewise.sinks.store import (
    COMBINED, DAILY, KPI_PARTS, MARKS, OPERATOR, OVERLONG, PROCESS, PRODUCT, REJECTED, Store, new_store,
)
from cyclewise.sources.feeds import Feeds, load_feeds

PROCESS_KEY = ["line_id", "product_code", "process_date", "start_time", "_cycle_key"]
PROCESS_FIRST = ["operator_code", "order_id", "code_timestamp"]


# --- correlation ---------------------------------------------------------------------------

def correlate_batch(store: Store, feeds: Feeds, config: CycleConfig = DEFAULT) -> None:
    """Correlate all feeds into the combined table (existing keys win), then write the marks:
    per line, the latest request that got a scan. Readings without a usable time are kept apart."""
    c = Correlation(feeds, config)
    # The combined rows and the marks both come from the scanned windows.
    c.scanned = store._materialize(c.scanned)
    with store.transaction():
        store.replace_table(REJECTED, conform.quarantined_readings(feeds.equipment))
        store.insert_ignore(COMBINED, incremental.with_process_date(c.combined), COMBINED_KEY)
        store.write_marks(scanned_marks(c))


def scanned_marks(c: Correlation) -> DataFrame:
    """The mark of each line after a run over all feeds."""
    return c.scanned.groupBy("line_id").agg(
        F.max("timestamp_conveyor").alias("last_processed_time"),
        F.localtimestamp().alias("updated_at"),
    )


def _stored_rows(store: Store, table: str, columns: list[str]) -> DataFrame:
    return store.read(table).select(*columns)


def correlate_cycles_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch correlation into a fresh store; return the stored combined rows."""
    store = new_store(spark)
    correlate_batch(store, load_feeds(spark, tables_dir))
    return _stored_rows(store, COMBINED, COMBINED_COLUMNS)


def correlate_cycles_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one incremental correlation from the given processing marks; return what it stored."""
    store = new_store(spark)
    incremental.run_incremental(store, load_feeds(spark, tables_dir))
    return _stored_rows(store, COMBINED, COMBINED_COLUMNS)


def catch_up_from_marks(spark: SparkSession, tables_dir: str, per_round: int = 500) -> DataFrame:
    """Work off each line's backlog in bounded rounds; report start and final marks and rows."""
    store = new_store(spark)
    feeds = load_feeds(spark, tables_dir)
    incremental.catch_up(store, feeds, per_round)
    start = feeds.marks.select("line_id", F.col("last_processed_time").alias("start_mark"))
    final = store.read(MARKS).select("line_id", F.col("last_processed_time").alias("final_mark"))
    rows = store.read(COMBINED).groupBy("line_id").agg(F.count(F.lit(1)).alias("combined_rows"))
    lines = feeds.requests.select("line_id").unionByName(feeds.marks.select("line_id")).distinct()
    out = lines.join(start, "line_id", "left").join(final, "line_id", "left").join(rows, "line_id", "left")
    return out.select(
        "line_id", "start_mark",
        F.coalesce("final_mark", "start_mark").alias("final_mark"),
        F.coalesce("combined_rows", F.lit(0).cast("long")).alias("combined_rows"),
    )


def recover_processing_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the marks from the stored combined data at start-up and write them back.

    The start-up report (``processing_statistics``) is stored beside the marks.
    """
    store = new_store(spark)
    feeds = load_feeds(spark, tables_dir)
    c = Correlation(feeds)
    store.insert_ignore(COMBINED, incremental.with_process_date(c.combined), COMBINED_KEY)
    combined = _stored_rows(store, COMBINED, COMBINED_COLUMNS)
    audit.processing_statistics(combined).write.mode("overwrite").parquet(store.path("startup_report"))
    recovered = store._materialize(incremental.recover_marks(combined, feeds.marks))
    store.write_marks(
        recovered.select(
            "line_id", F.col("recovered_mark").alias("last_processed_time"),
            F.localtimestamp().alias("updated_at"),
        )
    )
    return recovered


# --- summary refreshes ---------------------------------------------------------------------

def _combined_for(store: Store, dates: DataFrame | None) -> DataFrame:
    combined = store.read(COMBINED)
    if dates is not None:
        combined = combined.join(dates.select("line_id", "process_date"), ["line_id", "process_date"], "left_semi")
    return combined.select(*COMBINED_COLUMNS)


def collapse_process_rows(process: DataFrame) -> DataFrame:
    """One row per stored process key: operator, order and scan time of the earliest cycle by
    request time, every other column of the latest. Cycles without a product code never share
    a key (their request time is part of it)."""
    keyed = process.withColumn(
        "_cycle_key", F.when(F.col("product_code").isNull(), F.col("timestamp_conveyor"))
    )
    others = [c for c in keyed.columns if c not in PROCESS_KEY and c not in PROCESS_FIRST and c != "timestamp_conveyor"]
    grouped = keyed.groupBy(*PROCESS_KEY).agg(
        F.min(F.struct("timestamp_conveyor", *PROCESS_FIRST)).alias("_first"),
        F.max(F.struct("timestamp_conveyor", *others)).alias("_last"),
    )
    return grouped.select(
        *PROCESS_KEY,
        F.col("_last.timestamp_conveyor").alias("timestamp_conveyor"),
        *[F.col(f"_first.{c}").alias(c) for c in PROCESS_FIRST],
        *[F.col(f"_last.{c}").alias(c) for c in others],
    )


def _stored_processes(store: Store, dates: DataFrame | None) -> DataFrame:
    process = store.read(PROCESS)
    if dates is None:
        return process
    return process.join(dates.select("line_id", "process_date"), ["line_id", "process_date"], "left_semi")


def _facts(store: Store, dates: DataFrame | None) -> DataFrame:
    return cycles.cycle_facts(_combined_for(store, dates))


def refresh_processes(store: Store, catalog: DataFrame, dates: DataFrame | None = None,
                      config: CycleConfig = DEFAULT, facts: DataFrame | None = None, rebuild: bool = False) -> None:
    """Recompute process rows of the given (line_id, process_date) pairs and upsert them.
    Overlong cycles stay in the table; they are also reported once per line, product and date.

    ``facts`` are the cycles of those dates, if the caller has them. ``rebuild`` replaces whatever is
    stored for the dates, as after a correction of the combined rows; it needs ``dates``.
    """
    # Stored, as each cycle is also compared with the one before it.
    facts = store._materialize(_facts(store, dates)) if facts is None else facts
    complete = dates if rebuild else None
    rows = collapse_process_rows(cycles.process_statistics(facts, catalog, config))
    store.upsert(PROCESS, rows, PROCESS_KEY, () if rebuild else PROCESS_FIRST, complete)
    store.upsert(OVERLONG, reports.discarded_processes(_stored_processes(store, dates)),
                 ["line_id", "product_code", "process_date"], complete=complete)


def refresh_daily(store: Store, dates: DataFrame | None = None, facts: DataFrame | None = None,
                  rebuild: bool = False) -> None:
    summary = cycles.cycle_summary(_facts(store, dates) if facts is None else facts)
    store.upsert(DAILY, kpis.daily_statistics(summary), ["line_id", "date"], complete=dates if rebuild else None)


def refresh_operators(store: Store, dates: DataFrame | None = None, facts: DataFrame | None = None,
                      rebuild: bool = False) -> None:
    summary = cycles.cycle_summary(_facts(store, dates) if facts is None else facts)
    store.upsert(OPERATOR, kpis.operator_statistics(summary),
                 ["line_id", "operator_code", "start_date", "end_date"], complete=dates if rebuild else None)


def refresh_products(store: Store, dates: DataFrame | None = None, rebuild: bool = False) -> None:
    """Product KPIs from the stored process table (not a fresh computation)."""
    store.upsert(PRODUCT, kpis.product_statistics(_stored_processes(store, dates)),
                 ["line_id", "product_code", "start_date", "end_date"], complete=dates if rebuild else None)


def refresh_parts(store: Store, catalog: DataFrame, dates: DataFrame | None = None, config: CycleConfig = DEFAULT,
                  facts: DataFrame | None = None) -> None:
    """Replace the partial aggregates of the given (line_id, process_date) pairs, from which the KPIs
    of any period are added up."""
    facts = _facts(store, dates) if facts is None else facts
    parts = periods.daily_parts(cycles.cycle_summary(facts), cycles.process_statistics(facts, catalog, config))
    days = incremental.with_process_date(facts) if dates is None else dates
    store.replace_days(KPI_PARTS, parts, days.select("line_id", "process_date").distinct())


def refresh_all(store: Store, catalog: DataFrame, dates: DataFrame | None = None,
                config: CycleConfig = DEFAULT, rebuild: bool = False) -> None:
    """Daily, operator, process and then product statistics for the given dates, and the parts of
    period statistics. The combined rows are read once, into one row per cycle."""
    if dates is not None:
        dates = dates.select("line_id", "process_date")
    with store.transaction():
        facts = store._materialize(_facts(store, dates))
        refresh_daily(store, dates, facts, rebuild)
        refresh_operators(store, dates, facts, rebuild)
        refresh_processes(store, catalog, dates, config, facts, rebuild)
        refresh_products(store, dates, rebuild)
        refresh_parts(store, catalog, dates, config, facts)


PROCESS_OUT = [
    "line_id", "product_code", "process_date", "start_time", "timestamp_conveyor", "code_timestamp",
    "code_description", "operator_code", "order_id", "equipment_records_count", "total_time_minutes",
    "production_time_minutes", "wait_time_minutes", "is_incomplete", "is_discarded",
]
DAILY_OUT = ["line_id", "date", "total_processes", "completed_processes", "incomplete_processes",
             "average_time_minutes", "standard_deviation", "average_efficiency", "average_wait_time_seconds"]
OPERATOR_OUT = ["line_id", "operator_code", "start_date", "end_date", "total_processes", "different_products",
                "average_time_minutes", "average_efficiency", "processes_per_hour"]
PRODUCT_OUT = ["line_id", "product_code", "code_description", "start_date", "end_date", "total_processes",
               "average_total_time_minutes", "average_efficiency", "products_per_hour"]


def _prepared_store(spark: SparkSession, tables_dir: str) -> tuple[Store, Feeds]:
    store = new_store(spark)
    feeds = load_feeds(spark, tables_dir)
    correlate_batch(store, feeds)
    return store, feeds


def refresh_process_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the process table over every request date twice; return the stored table."""
    store, feeds = _prepared_store(spark, tables_dir)
    for _ in range(2):
        refresh_processes(store, feeds.catalog)
    return _stored_rows(store, PROCESS, PROCESS_OUT)


def refresh_daily_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the daily table over every request date twice; return the stored table."""
    store, _ = _prepared_store(spark, tables_dir)
    for _ in range(2):
        refresh_daily(store)
    return _stored_rows(store, DAILY, DAILY_OUT)


def refresh_operator_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the operator table over every request date twice; return the stored table."""
    store, _ = _prepared_store(spark, tables_dir)
    for _ in range(2):
        refresh_operators(store)
    return _stored_rows(store, OPERATOR, OPERATOR_OUT)


def refresh_product_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh processes, then products from the stored process rows, twice; return products."""
    store, feeds = _prepared_store(spark, tables_dir)
    for _ in range(2):
        refresh_processes(store, feeds.catalog)
        refresh_products(store)
    return _stored_rows(store, PRODUCT, PRODUCT_OUT)


def refresh_analytics_for_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental run from the processing marks over a store that holds the earlier rows,
    then a refresh of every (line, date) the run touched; rows stored per table, line, date."""
    store, feeds = _prepared_store(spark, tables_dir)
    marks = feeds.marks
    incremental.run_incremental(store, feeds, start=incremental.line_marks(marks))
    begin = incremental.line_marks(marks)
    stored = store.read(COMBINED).join(begin, "line_id", "left").where(
        F.col("mark").isNull() | (F.col("timestamp_conveyor") >= F.col("mark"))
    )
    touched = store._materialize(incremental.touched_dates(stored))
    refresh_all(store, feeds.catalog, touched)
    parts = []
    for name, date_col in ((DAILY, "date"), (OPERATOR, "start_date"), (PROCESS, "process_date"), (PRODUCT, "start_date")):
        counted = store.read(name).groupBy("line_id", F.col(date_col).alias("process_date")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        parts.append(
            touched.select("line_id", "process_date")
            .join(counted, ["line_id", "process_date"], "left")
            .select(F.lit(name).alias("table_name"), "line_id", "process_date",
                    F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_period(store: Store, start: dt.date, end: dt.date, **options) -> DataFrame:
    """KPIs of the request dates from ``start`` to ``end`` from the stored combined rows; only those
    dates are read. ``options`` are those of ``kpis.production_report``."""
    combined = store.read(COMBINED).where(F.col("process_date").between(F.lit(start), F.lit(end)))
    return kpis.production_report(cycles.cycle_facts(combined.select(*COMBINED_COLUMNS)), **options)


def production_report(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 9, 1),
                      end: dt.date = dt.date(2025, 9, 30), **options) -> DataFrame:
    """Correlate all feeds into a fresh store and report a period from it."""
    store, _ = _prepared_store(spark, tables_dir)
    return report_period(store, start, end, **options)


def period_statistics(spark: SparkSession, tables_dir: str, kind: str | None = None, member: str | None = None) -> DataFrame:
    """Operator and product KPIs of every day, week and month over all lines, from the stored parts;
    with ``kind`` and ``member``, of one operator or product only."""
    store, feeds = _prepared_store(spark, tables_dir)
    refresh_parts(store, feeds.catalog)
    return periods.calendar_statistics(periods.only(store.read(KPI_PARTS), kind, member))


def touched_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request dates an incremental run from the processing marks touches, with cycle counts."""
    feeds = load_feeds(spark, tables_dir)
    unread, _ = incremental.unread_feeds(feeds, feeds.marks)
    rows, _ = incremental.incremental_rows(unread, feeds.marks)
    return incremental.touched_dates(rows)


def late_requests_job(spark: SparkSession, tables_dir: str, lateness_seconds: int = 0) -> DataFrame:
    """Requests that arrived behind their line's mark, stored as their own table."""
    store = new_store(spark)
    feeds = load_feeds(spark, tables_dir)
    late = incremental.late_requests(feeds.requests, feeds.marks, lateness_seconds)
    late.write.mode("overwrite").parquet(store.path("late_requests"))
    return spark.read.parquet(store.path("late_requests"))


PROFILED = [("combined", COMBINED), ("process", PROCESS), ("daily", DAILY), ("operator", OPERATOR), ("product", PRODUCT)]

PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("size_mb", T.DecimalType(10, 2)),
])


def table_profile(store: Store) -> DataFrame:
    """Per output table: present, rows, stored columns (audit and partition columns included)
    and data-file size in MB. Row counts and sizes are Spark aggregates over each table."""
    parts = []
    spark = store.spark
    for label, name in PROFILED:
        df = store.read(name)
        if df is None:
            parts.append(spark.createDataFrame([(label, False, 0, 0, None)], PROFILE_SCHEMA))
            continue
        per_file = df.groupBy(F.col("_metadata.file_path").alias("_file")).agg(
            F.count(F.lit(1)).alias("_rows"), F.max("_metadata.file_size").alias("_bytes")
        )
        totals = per_file.agg(F.sum("_rows").alias("row_count"), F.sum("_bytes").alias("_bytes"))
        parts.append(
            totals.select(
                F.lit(label).alias("table_name"),
                F.lit(True).alias("present"),
                F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
                F.round(F.col("_bytes").cast("decimal(20,0)") / F.lit(1_000_000), 2).cast("decimal(10,2)").alias("size_mb"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate and refresh everything once into a fresh store, then profile its tables."""
    store, feeds = _prepared_store(spark, tables_dir)
    refresh_all(store, feeds.catalog)
    return table_profile(store)
