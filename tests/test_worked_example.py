from decimal import Decimal

from pyspark.sql import functions as F

from cyclewise.operators import audit, cycles, kpis
from cyclewise.plans.batch import Correlation

from worked_example import PROCESS, feeds

COLUMNS = {
    "total": "total_time_minutes", "production": "production_time_minutes", "wait": "wait_time_minutes",
    "c2c": "conveyor_to_code_minutes", "c2e": "conveyor_to_equipment_minutes",
    "code_start": "code_to_start_minutes", "side_a": "time_side_a_minutes", "auto": "auto_flip_time_minutes",
    "manual": "manual_flip_time_minutes", "side_b": "time_side_b_minutes", "final": "final_time_minutes",
    "pre": "pre_production_time_minutes", "post": "post_production_time_minutes",
    "incomplete": "is_incomplete", "discarded": "is_discarded",
}


def _dec(x):
    return Decimal(f"{x:.2f}")


def test_combined_rows(spark):
    c = Correlation(feeds(spark))
    rows = c.combined.collect()
    assert len(rows) == 17
    by_time = {(r.timestamp_conveyor.strftime("%H:%M:%S"), r.timestamp_equipment.strftime("%H:%M:%S")): r for r in rows}
    # The first scan after each request is used; the scan at the request time belongs to no cycle.
    assert by_time[("08:00:00", "08:00:30")].product_code == "P1"
    assert by_time[("08:00:00", "08:00:30")].code_description == "Part one"
    # The reading at the next request's time closes the previous window.
    assert by_time[("08:10:00", "08:20:00")].field_24 == 59
    # Two readings in one second: the smaller seq wins.
    assert by_time[("09:10:00", "09:11:00")].field_24 == 1
    # A code missing from the catalog has an empty description in combined rows.
    assert by_time[("09:10:00", "09:20:00")].code_description == ""
    assert ("09:10:00", "09:20:01") not in by_time
    assert by_time[("08:00:00", "08:05:30")].v24_description == "start_phase_6"
    assert by_time[("08:00:00", "08:02:45")].is_completed == "start_phase_1 start_phase_2 start_phase_3"


def test_process_rows(spark):
    c = Correlation(feeds(spark))
    rows = {r.start_time: r for r in c.process.collect()}
    assert len(rows) == 4
    for name, want in PROCESS.items():
        row = rows[want["start_time"]]
        assert row.equipment_records_count == want["equipment_records_count"], name
        for key, col in COLUMNS.items():
            got = getattr(row, col)
            if key in ("incomplete", "discarded"):
                assert got == want[key], (name, col)
            else:
                assert got == _dec(want[key]), (name, col, got)
    assert rows["09:11:00"].code_description == "NO DESCRIPTION"
    assert rows["08:00:30"].code_description == "Part one"


def test_daily_kpis(spark):
    c = Correlation(feeds(spark))
    (d,) = kpis.daily_statistics(c.summary).collect()
    assert (d.total_processes, d.completed_processes, d.incomplete_processes) == (4, 2, 2)
    assert d.average_time_minutes == Decimal("14.25")
    assert d.max_time_minutes == Decimal("34.00")
    assert d.min_time_minutes == Decimal("5.00")
    assert d.standard_deviation == Decimal("11.52")
    assert d.average_efficiency == Decimal("50.00")
    assert d.average_wait_time_seconds == Decimal("52.50")
    assert d.max_wait_time_seconds == Decimal("60.00")
    assert d.min_wait_time_seconds == Decimal("30.00")


def test_operator_kpis(spark):
    c = Correlation(feeds(spark))
    rows = {r.operator_code: r for r in kpis.operator_statistics(c.summary).collect()}
    op1, op2 = rows["OP1"], rows["OP2"]
    assert (op1.total_processes, op1.average_time_minutes, op1.standard_deviation) == (2, Decimal("7.00"), Decimal("2.00"))
    assert op1.average_efficiency == Decimal("100.00")
    assert op1.processes_per_hour == Decimal("2.00")
    assert op1.different_products == 2 and op1.distinct_product_codes == 1
    assert (op2.average_time_minutes, op2.standard_deviation, op2.average_efficiency) == (
        Decimal("21.50"), Decimal("12.50"), Decimal("0.00"))


def test_product_kpis(spark):
    c = Correlation(feeds(spark))
    rows = {r.product_code: r for r in kpis.product_statistics(c.process).collect()}
    p1, p2, px = rows["P1"], rows["P2"], rows["PX"]
    assert (p1.total_processes, p1.average_total_time_minutes, p1.standard_deviation) == (2, Decimal("7.00"), Decimal("2.00"))
    assert p1.average_production_time_minutes == Decimal("5.25")
    assert p1.average_efficiency == Decimal("100.00")
    assert p1.products_per_hour == Decimal("8.57")
    assert p2.products_per_hour == Decimal("1.76")
    assert px.products_per_hour == Decimal("6.67")
    assert px.code_description == "NO DESCRIPTION"


def test_audits(spark):
    c = Correlation(feeds(spark))
    (stats,) = audit.processing_statistics(c.combined).collect()
    assert (stats.total_rows, stats.distinct_requests, stats.distinct_scans) == (17, 4, 4)
    missing = [r.timestamp_conveyor.strftime("%H:%M") for r in audit.requests_without_scan(c.windows, c.first_scans, c.range_joined).collect()]
    assert missing == ["08:20"]
    interrupted = sorted(r.timestamp_conveyor.strftime("%H:%M") for r in audit.interrupted_cycles(c.windows, c.combined).collect())
    assert interrupted == ["08:20", "08:25", "08:30"]
    mark = c.first_scans.agg(F.max("timestamp_conveyor")).collect()[0][0]
    assert mark.strftime("%H:%M:%S") == "09:10:00"


def test_discard_and_incomplete_reports(spark):
    from cyclewise.operators import reports

    c = Correlation(feeds(spark))
    (d,) = reports.discarded_processes(c.process).collect()
    assert (d.product_code, d.overlong_cycles, d.longest_minutes) == ("P2", 1, Decimal("34.00"))
    inc = {r.timestamp_conveyor.strftime("%H:%M"): r.last_phase for r in cycles.incomplete_processes(c.facts).collect()}
    assert inc == {"08:30": 2, "09:10": 2}
