"""Each query against its reference SQL, run by DuckDB over the same Parquet tables.

Run on the smallest tables and on the odd copy (nulls, replayed rows, repeated keys).
"""

import os
import tempfile

import duckdb
import pytest

from cyclewise.operators import sql
from cyclewise.plans import backfill, batch, stored

from conftest import sf_dir

TABLES = ["conveyor_requests", "product_scans", "equipment_records", "product_catalog", "processing_marks"]

CASES = [
    (batch.cycle_windows, sql.CYCLE_WINDOWS_SQL),
    (batch.first_scan_asof, sql.FIRST_SCAN_SQL),
    (batch.equipment_range_join, sql.EQUIPMENT_RANGE_JOIN_SQL),
    (batch.combined_rows, sql.COMBINED_ROWS_SQL),
    (stored.correlate_cycles_batch, sql.COMBINED_ROWS_SQL),
    (batch.conform_requests, sql.CONFORM_REQUESTS_SQL),
    (batch.conform_scans, sql.CONFORM_SCANS_SQL),
    (batch.decode_current_state, sql.DECODE_CURRENT_STATE_SQL),
    (batch.previous_request, sql.PREVIOUS_REQUEST_SQL),
    (batch.requests_since_mark, sql.REQUESTS_SINCE_MARK_SQL),
    (stored.late_requests_job, sql.LATE_REQUESTS_SQL),
    (batch.catalog_lookup, sql.CATALOG_LOOKUP_SQL),
    (batch.requests_without_scan, sql.REQUESTS_WITHOUT_SCAN_SQL),
    (batch.completion_flag, sql.COMPLETION_FLAG_SQL),
    (batch.processing_statistics, sql.PROCESSING_STATISTICS_SQL),
    (batch.cycle_summary, sql.CYCLE_SUMMARY_SQL),
    (batch.daily_statistics, sql.DAILY_STATISTICS_SQL),
    (batch.operator_statistics, sql.OPERATOR_STATISTICS_SQL),
    (batch.cycle_milestones, sql.CYCLE_MILESTONES_SQL),
    (batch.inter_cycle_wait, sql.INTER_CYCLE_WAIT_SQL),
    (batch.process_statistics, sql.PROCESS_STATISTICS_SQL),
    (batch.product_statistics, sql.PRODUCT_STATISTICS_SQL),
    (batch.interrupted_cycles, sql.INTERRUPTED_CYCLES_SQL),
    (batch.hourly_throughput, sql.HOURLY_THROUGHPUT_SQL),
    (batch.flip_mode_share, sql.FLIP_MODE_SHARE_SQL),
    (batch.line_utilisation, sql.LINE_UTILISATION_SQL),
    (batch.active_operators, sql.ACTIVE_OPERATORS_SQL),
    (batch.quarantined_readings, sql.QUARANTINED_READINGS_SQL),
    (batch.conform_equipment, sql.CONFORM_EQUIPMENT_SQL),
    (batch.decode_state_history, sql.DECODE_STATE_HISTORY_SQL),
    (batch.requests_for_day, sql.REQUESTS_FOR_DAY_SQL),
    (batch.scans_in_range, sql.SCANS_IN_RANGE_SQL),
    (batch.equipment_in_range, sql.EQUIPMENT_IN_RANGE_SQL),
    (batch.combined_for_period, sql.COMBINED_FOR_PERIOD_SQL),
    (batch.phase_flags, sql.PHASE_FLAGS_SQL),
    (batch.incomplete_processes, sql.INCOMPLETE_PROCESSES_SQL),
    (batch.cycles_across_midnight, sql.CYCLES_ACROSS_MIDNIGHT_SQL),
    (batch.discarded_processes, sql.DISCARDED_PROCESSES_SQL),
    (batch.active_products, sql.ACTIVE_PRODUCTS_SQL),
    (batch.work_order_progress, sql.WORK_ORDER_PROGRESS_SQL),
    (batch.operator_product_matrix, sql.OPERATOR_PRODUCT_MATRIX_SQL),
    (batch.plant_daily_statistics, sql.PLANT_DAILY_STATISTICS_SQL),
    (batch.unknown_product_codes, sql.UNKNOWN_PRODUCT_CODES_SQL),
    (batch.orphan_scans, sql.ORPHAN_SCANS_SQL),
    (stored.touched_dates_job, sql.TOUCHED_DATES_SQL),
    (stored.correlate_cycles_incremental, sql.INCREMENTAL_ROWS_SQL),
    (stored.refresh_daily_statistics, sql.DAILY_STATISTICS_SQL),
    (stored.refresh_product_statistics, sql.PRODUCT_STATISTICS_SQL),
    (stored.refresh_operator_statistics, sql.OPERATOR_STATISTICS_SQL),
    (stored.recover_processing_marks, sql.RECOVER_PROCESSING_MARKS_SQL),
    (batch.normalize_timestamps, sql.NORMALIZE_TIMESTAMPS_SQL),
    (batch.ingestion_lag_by_feed, sql.INGESTION_LAG_BY_FEED_SQL),
    (batch.duplicate_feed_rows, sql.DUPLICATE_FEED_ROWS_SQL),
    (batch.status_value_profile, sql.STATUS_VALUE_PROFILE_SQL),
    (batch.top_lines_by_readings, sql.TOP_LINES_BY_READINGS_SQL),
    (batch.open_cycles, sql.OPEN_CYCLES_SQL),
    (batch.orphan_readings, sql.ORPHAN_READINGS_SQL),
    (batch.operator_statistics_range, sql.OPERATOR_STATISTICS_RANGE_SQL),
    (batch.phase_duration_profile, sql.PHASE_DURATION_PROFILE_SQL),
    (batch.product_statistics_range, sql.PRODUCT_STATISTICS_RANGE_SQL),
    (batch.daily_statistics_with_empty_days, sql.DAILY_STATISTICS_WITH_EMPTY_DAYS_SQL),
    (stored.refresh_process_statistics, sql.REFRESH_PROCESS_STATISTICS_SQL),
    (stored.catch_up_from_marks, sql.CATCH_UP_FROM_MARKS_SQL),
    (batch.shift_statistics, sql.SHIFT_STATISTICS_SQL),
    (batch.operator_statistics_by_product, sql.OPERATOR_STATISTICS_BY_PRODUCT_SQL),
    (batch.cycle_time_trend, sql.CYCLE_TIME_TREND_SQL),
    (batch.product_changeovers, sql.PRODUCT_CHANGEOVERS_SQL),
    (batch.line_stoppages, sql.LINE_STOPPAGES_SQL),
    (stored.production_report, sql.PRODUCTION_REPORT_SQL),
    (batch.slow_phases, sql.SLOW_PHASES_SQL),
    (batch.line_time_account, sql.LINE_TIME_ACCOUNT_SQL),
    (stored.period_statistics, sql.PERIOD_STATISTICS_SQL),
    (backfill.backfill_late_arrivals, sql.BACKFILL_LATE_ARRIVALS_SQL),
    (stored.refresh_analytics_for_dates, sql.REFRESH_ANALYTICS_FOR_DATES_SQL),
]


def compare(spark, folder, query, reference):
    df = query(spark, folder)
    out = tempfile.mkdtemp(prefix="cyclewise-sql-")
    df.write.mode("overwrite").parquet(os.path.join(out, "got"))
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cols = ", ".join(df.columns)
    con.execute(f"CREATE TABLE want AS {reference}")
    con.execute(f"CREATE TABLE got AS SELECT {cols} FROM '{out}/got/*.parquet'")
    missing = con.execute(f"SELECT count(*) FROM (SELECT {cols} FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    extra = con.execute(f"SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT {cols} FROM want)").fetchall()[0][0]
    total = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    return missing, extra, total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, folder, query, reference):
    missing, extra, total = compare(spark, sf_dir(folder), query, reference)
    assert (missing, extra) == (0, 0), f"{total} rows"
