"""Reference SQL (DuckDB dialect) that states what the correlation operators return.

Each constant is a standalone query over the raw tables, registered as views under their own
names. They use plain range joins and window functions over whole lines, so they share no
technique with the Spark plans they check; the tests compare both on small data.
"""

# Building blocks shared by the queries below: conformed feeds, windows, first scans.
_FEEDS = r"""
req AS (
  SELECT DISTINCT line_id, date_trunc('second', code_timestamp) AS rq FROM conveyor_requests
),
win AS (
  SELECT line_id, rq,
         coalesce(lead(rq) OVER (PARTITION BY line_id ORDER BY rq), rq + INTERVAL 10 MINUTE) AS wend,
         lead(rq) OVER (PARTITION BY line_id ORDER BY rq) IS NULL AS is_open
  FROM req
),
sc AS (
  SELECT DISTINCT seq, line_id, date_trunc('second', scanner_timestamp) AS ts, product_code,
         operator_id AS operator_code, work_order AS order_id
  FROM product_scans
),
first_scan AS (
  SELECT line_id, rq, wend, ts, product_code, operator_code, order_id FROM (
    SELECT w.line_id, w.rq, w.wend, s.ts, s.product_code, s.operator_code, s.order_id,
           row_number() OVER (PARTITION BY w.line_id, w.rq ORDER BY s.ts, s.seq) AS rn
    FROM win w JOIN sc s ON s.line_id = w.line_id AND s.ts > w.rq AND s.ts <= w.wend
  ) WHERE rn = 1
),
eq_parts AS (
  SELECT seq, line_id, date_field, time_field, status_field,
         regexp_matches(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?$') AS shaped,
         TRY_CAST(regexp_extract(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})', 1) AS INTEGER) AS hh,
         TRY_CAST(regexp_extract(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})', 2) AS INTEGER) AS mi,
         TRY_CAST(regexp_extract(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})', 3) AS INTEGER) AS ss
  FROM (SELECT DISTINCT * FROM equipment_records)
),
eq AS (
  SELECT seq, line_id, status_field AS status_raw,
         CAST(date_field AS TIMESTAMP) + to_seconds(hh * 3600 + mi * 60 + ss) AS ts,
         CASE WHEN status_field IS NULL OR isnan(status_field) THEN NULL
              ELSE CAST(trunc(status_field) AS BIGINT) END AS field_24
  FROM eq_parts
  WHERE date_field IS NOT NULL AND time_field IS NOT NULL AND shaped
    AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59
)
"""

_DECODE_CURRENT = """
CASE WHEN isnan(status_raw) THEN 'invalid_value'
     WHEN status_raw IS NULL OR (field_24 & 63) = 0 THEN 'no_status'
     WHEN (field_24 & 32) <> 0 THEN 'start_phase_6'
     WHEN (field_24 & 16) <> 0 THEN 'start_phase_5'
     WHEN (field_24 & 8) <> 0 THEN 'start_phase_4'
     WHEN (field_24 & 4) <> 0 THEN 'start_phase_3'
     WHEN (field_24 & 2) <> 0 THEN 'start_phase_2'
     ELSE 'start_phase_1' END
"""

_DECODE_HISTORY = """
CASE WHEN isnan(status_raw) THEN 'invalid_value'
     WHEN status_raw IS NULL OR (field_24 & 63) = 0 THEN 'no_states'
     ELSE concat_ws(' ',
       CASE WHEN (field_24 & 1) <> 0 THEN 'start_phase_1' END,
       CASE WHEN (field_24 & 2) <> 0 THEN 'start_phase_2' END,
       CASE WHEN (field_24 & 4) <> 0 THEN 'start_phase_3' END,
       CASE WHEN (field_24 & 8) <> 0 THEN 'start_phase_4' END,
       CASE WHEN (field_24 & 16) <> 0 THEN 'start_phase_5' END,
       CASE WHEN (field_24 & 32) <> 0 THEN 'start_phase_6' END) END
"""

COMBINED_ROWS_CTE = (
    "WITH "
    + _FEEDS
    + """,
combined AS (
  SELECT line_id, timestamp_conveyor, timestamp_equipment, code_timestamp, field_24,
         """ + _DECODE_CURRENT + """ AS v24_description,
         """ + _DECODE_HISTORY + """ AS is_completed,
         product_code, coalesce(c.code_description, '') AS code_description, operator_code, order_id
  FROM (
    SELECT f.line_id, f.rq AS timestamp_conveyor, e.ts AS timestamp_equipment, f.ts AS code_timestamp,
           e.field_24, e.status_raw, f.product_code, f.operator_code, f.order_id,
           row_number() OVER (PARTITION BY f.line_id, f.rq, e.ts ORDER BY e.seq) AS rn
    FROM first_scan f JOIN eq e ON e.line_id = f.line_id AND e.ts > f.rq AND e.ts <= f.wend
  ) x LEFT JOIN product_catalog c USING (product_code)
  WHERE rn = 1
)
"""
)

CYCLE_WINDOWS_SQL = (
    "WITH " + _FEEDS + """
SELECT line_id, rq AS timestamp_conveyor, wend AS window_end, is_open FROM win
"""
)

FIRST_SCAN_SQL = (
    "WITH " + _FEEDS + """
SELECT line_id, rq AS timestamp_conveyor, wend AS window_end, ts AS code_timestamp,
       product_code, operator_code, order_id
FROM first_scan
"""
)

EQUIPMENT_RANGE_JOIN_SQL = (
    "WITH " + _FEEDS + """
SELECT e.seq, e.line_id, w.rq AS timestamp_conveyor, e.ts AS timestamp_equipment, e.field_24
FROM win w JOIN eq e ON e.line_id = w.line_id AND e.ts > w.rq AND e.ts <= w.wend
"""
)

COMBINED_ROWS_SQL = COMBINED_ROWS_CTE + "SELECT * FROM combined"

CONFORM_REQUESTS_SQL = """
SELECT DISTINCT seq, line_id, date_trunc('second', code_timestamp) AS timestamp_conveyor, ingested_at
FROM conveyor_requests
"""

CONFORM_SCANS_SQL = """
SELECT DISTINCT seq, line_id, date_trunc('second', scanner_timestamp) AS code_timestamp, product_code,
       operator_id AS operator_code, work_order AS order_id, ingested_at
FROM product_scans
"""

DECODE_CURRENT_STATE_SQL = (
    "WITH e AS (SELECT DISTINCT seq, status_field AS status_raw, "
    "CASE WHEN status_field IS NULL OR isnan(status_field) THEN NULL "
    "ELSE CAST(trunc(status_field) AS BIGINT) END AS field_24 FROM equipment_records) "
    "SELECT seq, status_raw, " + _DECODE_CURRENT + " AS v24_description FROM e"
)

PREVIOUS_REQUEST_SQL = """
WITH req AS (SELECT DISTINCT line_id, date_trunc('second', code_timestamp) AS rq FROM conveyor_requests)
SELECT line_id, rq AS timestamp_conveyor, lag(rq) OVER (PARTITION BY line_id ORDER BY rq) AS previous_request
FROM req
"""

REQUESTS_SINCE_MARK_SQL = """
WITH req AS (SELECT DISTINCT line_id, date_trunc('second', code_timestamp) AS rq FROM conveyor_requests)
SELECT r.line_id, r.rq AS timestamp_conveyor, m.last_processed_time AS mark
FROM req r LEFT JOIN processing_marks m USING (line_id)
WHERE m.last_processed_time IS NULL OR r.rq >= m.last_processed_time
"""

LATE_REQUESTS_SQL = """
WITH req AS (
  SELECT DISTINCT seq, line_id, date_trunc('second', code_timestamp) AS rq, ingested_at FROM conveyor_requests
)
SELECT r.seq, r.line_id, r.rq AS timestamp_conveyor, r.ingested_at, m.last_processed_time AS mark,
       date_sub('second', r.rq, m.last_processed_time) AS behind_seconds
FROM req r JOIN processing_marks m USING (line_id)
WHERE m.last_processed_time IS NOT NULL AND r.rq < m.last_processed_time AND r.ingested_at > m.updated_at
"""

CATALOG_LOOKUP_SQL = """
SELECT s.product_code, c.product_code IS NOT NULL AS in_catalog,
       coalesce(c.code_description, '') AS code_description,
       coalesce(c.code_description, 'NO DESCRIPTION') AS process_description
FROM (SELECT DISTINCT product_code FROM product_scans WHERE product_code IS NOT NULL) s
LEFT JOIN product_catalog c USING (product_code)
"""

REQUESTS_WITHOUT_SCAN_SQL = (
    "WITH " + _FEEDS + """
SELECT w.line_id, w.rq AS timestamp_conveyor, w.wend AS window_end,
       (SELECT count(*) FROM eq e WHERE e.line_id = w.line_id AND e.ts > w.rq AND e.ts <= w.wend) AS readings
FROM win w
WHERE NOT EXISTS (SELECT 1 FROM first_scan f WHERE f.line_id = w.line_id AND f.rq = w.rq)
"""
)

COMPLETION_FLAG_SQL = COMBINED_ROWS_CTE + """
SELECT line_id, timestamp_conveyor, timestamp_equipment, field_24,
       CASE WHEN field_24 IN (59, 63) THEN 1 ELSE 0 END AS is_complete
FROM combined
"""

PROCESSING_STATISTICS_SQL = COMBINED_ROWS_CTE + """
SELECT line_id, count(*) AS total_rows, count(timestamp_conveyor) AS rows_with_request,
       min(timestamp_conveyor) AS first_request, max(timestamp_conveyor) AS last_request,
       count(DISTINCT timestamp_conveyor) AS distinct_requests, count(DISTINCT code_timestamp) AS distinct_scans
FROM combined GROUP BY line_id
"""

# Per-cycle summary over the combined rows; whole minutes truncate like date_sub.
_CYCLES = """,
cyc AS (
  SELECT line_id, timestamp_conveyor, min(code_timestamp) AS code_timestamp,
         min(product_code) AS product_code, min(operator_code) AS operator_code,
         CAST(timestamp_conveyor AS DATE) AS process_date,
         date_sub('minute', min(timestamp_equipment), max(timestamp_equipment)) AS time_minutes,
         date_sub('second', timestamp_conveyor,
                  min(CASE WHEN (field_24 & 63) = 1 THEN timestamp_equipment END)) AS wait_seconds,
         max(CASE WHEN field_24 IN (59, 63) THEN 1 ELSE 0 END) AS is_complete
  FROM combined GROUP BY line_id, timestamp_conveyor
)
"""

CYCLE_SUMMARY_SQL = COMBINED_ROWS_CTE + _CYCLES + "SELECT * FROM cyc"


def _hundredths(num: str, den: str, mult: int = 100) -> str:
    """Exact round-half-up of mult * num / den in integer arithmetic, as DECIMAL(18,2)."""
    return (f"CAST(CAST(((2 * {mult} * CAST({num} AS BIGINT) + {den}) // (2 * {den})) AS DOUBLE) / 100 "
            f"AS DECIMAL(18,2))")


def _sd(n: str, s: str, q: str) -> str:
    return (f"CAST(floor(sqrt(CAST({n} AS DOUBLE) * {q} - CAST({s} AS DOUBLE) * {s}) * 100 / {n} + 0.5) / 100 "
            f"AS DECIMAL(18,2))")


DAILY_STATISTICS_SQL = COMBINED_ROWS_CTE + _CYCLES + f"""
SELECT line_id, process_date AS date, count(*) AS total_processes,
       CAST(sum(is_complete) AS BIGINT) AS completed_processes,
       CAST(count(*) - sum(is_complete) AS BIGINT) AS incomplete_processes,
       CAST({_hundredths('sum(time_minutes)', 'count(*)')} AS DECIMAL(10,2)) AS average_time_minutes,
       CAST(max(time_minutes) AS DECIMAL(10,2)) AS max_time_minutes,
       CAST(min(time_minutes) AS DECIMAL(10,2)) AS min_time_minutes,
       CAST({_sd('count(*)', 'sum(time_minutes)', 'sum(time_minutes * time_minutes)')} AS DECIMAL(10,2)) AS standard_deviation,
       CAST({_hundredths('sum(is_complete)', 'count(*)', 10000)} AS DECIMAL(5,2)) AS average_efficiency,
       CAST(coalesce(CASE WHEN count(wait_seconds) > 0 THEN {_hundredths('sum(wait_seconds)', 'count(wait_seconds)')} END, 0) AS DECIMAL(10,2)) AS average_wait_time_seconds,
       CAST(coalesce(max(wait_seconds), 0) AS DECIMAL(10,2)) AS max_wait_time_seconds,
       CAST(coalesce(min(wait_seconds), 0) AS DECIMAL(10,2)) AS min_wait_time_seconds
FROM cyc GROUP BY line_id, process_date
"""

OPERATOR_STATISTICS_SQL = COMBINED_ROWS_CTE + _CYCLES + f"""
SELECT line_id, operator_code, process_date AS start_date, process_date AS end_date,
       count(*) AS total_processes, count(DISTINCT code_timestamp) AS different_products,
       count(DISTINCT product_code) AS distinct_product_codes,
       CAST({_hundredths('sum(time_minutes)', 'count(*)')} AS DECIMAL(10,2)) AS average_time_minutes,
       CAST(max(time_minutes) AS DECIMAL(10,2)) AS max_time_minutes,
       CAST(min(time_minutes) AS DECIMAL(10,2)) AS min_time_minutes,
       CAST({_sd('count(*)', 'sum(time_minutes)', 'sum(time_minutes * time_minutes)')} AS DECIMAL(10,2)) AS standard_deviation,
       CAST({_hundredths('sum(is_complete)', 'count(*)', 10000)} AS DECIMAL(5,2)) AS average_efficiency,
       CAST(count(*) AS DECIMAL(8,2)) AS processes_per_hour
FROM cyc WHERE operator_code IS NOT NULL
GROUP BY line_id, operator_code, process_date
"""

# Milestones per cycle: first time each phase bit is seen.
_MILESTONES = """,
mil AS (
  SELECT line_id, timestamp_conveyor, min(code_timestamp) AS code_timestamp, min(product_code) AS product_code,
         min(operator_code) AS operator_code, min(order_id) AS order_id,
         min(timestamp_equipment) AS first_reading, max(timestamp_equipment) AS last_reading, count(*) AS records,
         min(CASE WHEN (field_24 & 1) <> 0 THEN timestamp_equipment END) AS ts_sa,
         min(CASE WHEN (field_24 & 2) <> 0 THEN timestamp_equipment END) AS ts_ea,
         min(CASE WHEN (field_24 & 4) <> 0 THEN timestamp_equipment END) AS ts_fl,
         min(CASE WHEN (field_24 & 8) <> 0 THEN timestamp_equipment END) AS ts_sb,
         min(CASE WHEN (field_24 & 16) <> 0 THEN timestamp_equipment END) AS ts_eb,
         min(CASE WHEN (field_24 & 32) <> 0 THEN timestamp_equipment END) AS ts_ep
  FROM combined GROUP BY line_id, timestamp_conveyor
),
waits AS (
  SELECT *, lag(ts_ep) OVER (PARTITION BY line_id, CAST(timestamp_conveyor AS DATE) ORDER BY timestamp_conveyor) AS previous_end
  FROM mil
)
"""


def _d(a: str, b: str) -> str:
    """max(0, whole seconds a to b) / 60 rounded half up to 2 places; 0 when a or b is null."""
    return (f"CAST(CASE WHEN {a} IS NULL OR {b} IS NULL THEN 0 ELSE "
            f"CAST((200 * greatest(date_sub('second', {a}, {b}), 0) + 60) // 120 AS DOUBLE) / 100 END AS DECIMAL(10,2))")


CYCLE_MILESTONES_SQL = COMBINED_ROWS_CTE + _MILESTONES + "SELECT * EXCLUDE (previous_end) FROM waits"

INTER_CYCLE_WAIT_SQL = COMBINED_ROWS_CTE + _MILESTONES + f"""
SELECT line_id, timestamp_conveyor, previous_end, {_d('previous_end', 'timestamp_conveyor')} AS wait_time_minutes
FROM waits
"""

PROCESS_STATISTICS_CTE = COMBINED_ROWS_CTE + _MILESTONES + f""",
process AS (
  SELECT w.line_id, w.timestamp_conveyor, w.code_timestamp, CAST(w.timestamp_conveyor AS DATE) AS process_date,
         strftime(w.first_reading, '%H:%M:%S') AS start_time, w.product_code,
         coalesce(c.code_description, 'NO DESCRIPTION') AS code_description, w.operator_code, w.order_id,
         w.records AS equipment_records_count,
         {_d('w.first_reading', 'coalesce(w.ts_ep, w.last_reading)')} AS total_time_minutes,
         {_d('w.ts_sa', 'coalesce(w.ts_eb, w.last_reading)')} AS production_time_minutes,
         {_d('w.previous_end', 'w.timestamp_conveyor')} AS wait_time_minutes,
         {_d('w.timestamp_conveyor', 'w.code_timestamp')} AS conveyor_to_code_minutes,
         {_d('w.timestamp_conveyor', 'w.first_reading')} AS conveyor_to_equipment_minutes,
         {_d('w.code_timestamp', 'w.first_reading')} AS code_to_start_minutes,
         {_d('w.ts_sa', 'w.ts_ea')} AS time_side_a_minutes,
         CASE WHEN w.ts_fl IS NOT NULL AND w.ts_sb IS NOT NULL
              THEN CASE WHEN w.ts_ea IS NULL THEN NULL ELSE {_d('w.ts_ea', 'w.ts_sb')} END
              ELSE CAST(0 AS DECIMAL(10,2)) END AS auto_flip_time_minutes,
         CASE WHEN w.ts_fl IS NULL THEN {_d('w.ts_ea', 'w.ts_sb')} ELSE CAST(0 AS DECIMAL(10,2)) END AS manual_flip_time_minutes,
         {_d('w.ts_sb', 'w.ts_eb')} AS time_side_b_minutes,
         {_d('w.ts_eb', 'w.ts_ep')} AS final_time_minutes,
         {_d('w.timestamp_conveyor', 'w.first_reading')} AS pre_production_time_minutes,
         CASE WHEN w.ts_ep IS NOT NULL THEN {_d('w.ts_ep', 'w.last_reading')}
              ELSE {_d('w.ts_eb', 'w.last_reading')} END AS post_production_time_minutes,
         CASE WHEN w.ts_ep IS NULL THEN 1 ELSE 0 END AS is_incomplete,
         CASE WHEN date_sub('second', w.first_reading, coalesce(w.ts_ep, w.last_reading)) > 1800 THEN 1 ELSE 0 END AS is_discarded
  FROM waits w LEFT JOIN product_catalog c USING (product_code)
)
"""

PROCESS_STATISTICS_SQL = PROCESS_STATISTICS_CTE + "SELECT * FROM process"

PRODUCT_STATISTICS_SQL = PROCESS_STATISTICS_CTE + f""",
hp AS (
  SELECT *, CAST(total_time_minutes * 100 AS BIGINT) AS t, CAST(production_time_minutes * 100 AS BIGINT) AS p
  FROM process
)
SELECT line_id, product_code, code_description, process_date AS start_date, process_date AS end_date,
       count(*) AS total_processes,
       CAST(CAST(((2 * CAST(sum(t) AS BIGINT) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS average_total_time_minutes,
       CAST(CAST(((2 * CAST(sum(p) AS BIGINT) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS average_production_time_minutes,
       CAST(max(t) / 100 AS DECIMAL(10,2)) AS max_total_time_minutes,
       CAST(min(t) / 100 AS DECIMAL(10,2)) AS min_total_time_minutes,
       CAST(floor(sqrt(CAST(count(*) AS DOUBLE) * sum(t * t) - CAST(sum(t) AS DOUBLE) * sum(t)) / count(*) + 0.5) / 100 AS DECIMAL(10,2)) AS standard_deviation,
       CAST({_hundredths("sum(CASE WHEN time_side_a_minutes > 0 AND time_side_b_minutes > 0 THEN 1 ELSE 0 END)", "count(*)", 10000)} AS DECIMAL(5,2)) AS average_efficiency,
       CAST(CASE WHEN sum(t) = 0 THEN 0 ELSE
            CAST(((2 * 100 * 6000 * count(*) + CAST(sum(t) AS BIGINT)) // (2 * CAST(sum(t) AS BIGINT))) AS DOUBLE) / 100 END
            AS DECIMAL(8,2)) AS products_per_hour
FROM hp GROUP BY line_id, product_code, code_description, process_date
"""

INTERRUPTED_CYCLES_SQL = COMBINED_ROWS_CTE + """
SELECT w.line_id, w.rq AS timestamp_conveyor, w.wend AS next_request,
       (SELECT count(*) FROM combined c WHERE c.line_id = w.line_id AND c.timestamp_conveyor = w.rq) AS rows
FROM win w
WHERE NOT w.is_open AND NOT EXISTS (
  SELECT 1 FROM combined c WHERE c.line_id = w.line_id AND c.timestamp_conveyor = w.rq AND (c.field_24 & 48) <> 0)
"""

HOURLY_THROUGHPUT_SQL = COMBINED_ROWS_CTE + _CYCLES + f"""
SELECT line_id, date_trunc('hour', timestamp_conveyor) AS hour_start, count(*) AS cycles,
       CAST(sum(is_complete) AS BIGINT) AS completed,
       CAST({_hundredths('sum(time_minutes)', 'count(*)')} AS DECIMAL(10,2)) AS avg_time_minutes
FROM cyc GROUP BY line_id, date_trunc('hour', timestamp_conveyor)
"""

FLIP_MODE_SHARE_SQL = COMBINED_ROWS_CTE + _MILESTONES + f"""
SELECT line_id, CAST(timestamp_conveyor AS DATE) AS process_date,
       CAST(sum(CASE WHEN ts_fl IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS auto_cycles,
       CAST(sum(CASE WHEN ts_fl IS NULL AND ts_ea IS NOT NULL AND ts_sb IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS manual_cycles,
       CAST(sum(CASE WHEN ts_fl IS NULL AND (ts_ea IS NULL OR ts_sb IS NULL) THEN 1 ELSE 0 END) AS BIGINT) AS none_cycles,
       CAST(CASE WHEN sum(CASE WHEN ts_fl IS NOT NULL OR (ts_ea IS NOT NULL AND ts_sb IS NOT NULL) THEN 1 ELSE 0 END) = 0 THEN NULL
            ELSE {_hundredths("sum(CASE WHEN ts_fl IS NOT NULL THEN 1 ELSE 0 END)",
                              "sum(CASE WHEN ts_fl IS NOT NULL OR (ts_ea IS NOT NULL AND ts_sb IS NOT NULL) THEN 1 ELSE 0 END)", 10000)} END
            AS DECIMAL(5,2)) AS auto_share
FROM mil GROUP BY line_id, CAST(timestamp_conveyor AS DATE)
"""

LINE_UTILISATION_SQL = COMBINED_ROWS_CTE + _MILESTONES + f"""
SELECT line_id, CAST(timestamp_conveyor AS DATE) AS process_date, count(*) AS cycles,
       CAST(sum(date_sub('second', first_reading, last_reading)) AS BIGINT) AS busy_seconds,
       CAST({_hundredths("sum(date_sub('second', first_reading, last_reading))", "86400", 10000)} AS DECIMAL(6,2)) AS utilisation
FROM mil GROUP BY line_id, CAST(timestamp_conveyor AS DATE)
"""

ACTIVE_OPERATORS_SQL = COMBINED_ROWS_CTE + """
SELECT line_id, CAST(timestamp_conveyor AS DATE) AS process_date, operator_code,
       count(DISTINCT timestamp_conveyor) AS cycles
FROM combined WHERE operator_code IS NOT NULL
GROUP BY line_id, CAST(timestamp_conveyor AS DATE), operator_code
"""

_EQ_ALL = r"""
eq_all AS (
  SELECT seq, line_id, date_field, time_field, status_field,
         CASE WHEN date_field IS NULL THEN 'null_date'
              WHEN time_field IS NULL THEN 'null_time'
              WHEN NOT coalesce(regexp_matches(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?$'), false)
                OR TRY_CAST(regexp_extract(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})', 1) AS INTEGER) > 23
                OR TRY_CAST(regexp_extract(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})', 2) AS INTEGER) > 59
                OR TRY_CAST(regexp_extract(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})', 3) AS INTEGER) > 59
              THEN 'bad_time' END AS reason
  FROM (SELECT DISTINCT * FROM equipment_records)
)
"""

QUARANTINED_READINGS_SQL = "WITH " + _EQ_ALL + """
SELECT seq, line_id, date_field, time_field, reason FROM eq_all WHERE reason IS NOT NULL
"""

CONFORM_EQUIPMENT_SQL = "WITH " + _FEEDS + """
SELECT e.seq, e.line_id, e.ts AS timestamp_equipment, e.status_raw, e.field_24, r.ingested_at
FROM eq e JOIN (SELECT DISTINCT seq, ingested_at FROM equipment_records) r USING (seq)
"""

DECODE_STATE_HISTORY_SQL = (
    "WITH e AS (SELECT DISTINCT seq, status_field AS status_raw, "
    "CASE WHEN status_field IS NULL OR isnan(status_field) THEN NULL "
    "ELSE CAST(trunc(status_field) AS BIGINT) END AS field_24 FROM equipment_records) "
    "SELECT seq, status_raw, " + _DECODE_HISTORY + " AS is_completed, "
    "CAST(CASE WHEN status_raw IS NULL OR isnan(status_raw) THEN 0 ELSE bit_count(field_24 & 63) END AS INTEGER) "
    "AS state_count FROM e"
)

REQUESTS_FOR_DAY_SQL = """
SELECT DISTINCT line_id, date_trunc('second', code_timestamp) AS timestamp_conveyor FROM conveyor_requests
WHERE date_trunc('second', code_timestamp) >= TIMESTAMP '2025-09-15 00:00:00'
  AND date_trunc('second', code_timestamp) < TIMESTAMP '2025-09-16 00:00:00'
"""

SCANS_IN_RANGE_SQL = """
SELECT DISTINCT seq, date_trunc('second', scanner_timestamp) AS code_timestamp, product_code,
       operator_id AS operator_code, work_order AS order_id
FROM product_scans
WHERE line_id = 'L0000001'
  AND date_trunc('second', scanner_timestamp) > TIMESTAMP '2025-09-10 06:00:00'
  AND date_trunc('second', scanner_timestamp) <= TIMESTAMP '2025-09-10 14:00:00'
"""

EQUIPMENT_IN_RANGE_SQL = "WITH " + _FEEDS + """
SELECT seq, ts AS timestamp_equipment, field_24 FROM eq
WHERE line_id = 'L0000001' AND ts > TIMESTAMP '2025-09-10 06:00:00' AND ts <= TIMESTAMP '2025-09-10 14:00:00'
"""

COMBINED_FOR_PERIOD_SQL = COMBINED_ROWS_CTE + """
SELECT * FROM combined
WHERE CAST(timestamp_conveyor AS DATE) BETWEEN DATE '2025-09-08' AND DATE '2025-09-14'
"""

PHASE_FLAGS_SQL = COMBINED_ROWS_CTE + """
SELECT line_id, timestamp_conveyor, timestamp_equipment, field_24,
       coalesce((field_24 & 1) <> 0, false) AS sa, coalesce((field_24 & 2) <> 0, false) AS ea,
       coalesce((field_24 & 4) <> 0, false) AS fl, coalesce((field_24 & 8) <> 0, false) AS sb,
       coalesce((field_24 & 16) <> 0, false) AS eb, coalesce((field_24 & 32) <> 0, false) AS ep
FROM combined
"""

INCOMPLETE_PROCESSES_SQL = COMBINED_ROWS_CTE + _MILESTONES + """
SELECT line_id, timestamp_conveyor, code_timestamp, product_code, operator_code,
       CAST(CASE WHEN ts_ep IS NOT NULL THEN 6 WHEN ts_eb IS NOT NULL THEN 5 WHEN ts_sb IS NOT NULL THEN 4
                 WHEN ts_fl IS NOT NULL THEN 3 WHEN ts_ea IS NOT NULL THEN 2 WHEN ts_sa IS NOT NULL THEN 1
                 ELSE 0 END AS INTEGER) AS last_phase,
       last_reading
FROM mil WHERE ts_ep IS NULL
"""

CYCLES_ACROSS_MIDNIGHT_SQL = COMBINED_ROWS_CTE + _MILESTONES + """
SELECT line_id, timestamp_conveyor, CAST(timestamp_conveyor AS DATE) AS process_date, last_reading,
       CAST(date_diff('day', CAST(timestamp_conveyor AS DATE), CAST(last_reading AS DATE)) AS INTEGER) AS days_spanned,
       CAST(first_reading AS DATE) > CAST(timestamp_conveyor AS DATE) AS first_after_midnight
FROM mil WHERE CAST(last_reading AS DATE) > CAST(timestamp_conveyor AS DATE)
"""

DISCARDED_PROCESSES_SQL = PROCESS_STATISTICS_CTE + """
SELECT line_id, product_code, process_date, count(*) AS overlong_cycles, max(total_time_minutes) AS longest_minutes
FROM process WHERE is_discarded = 1 GROUP BY line_id, product_code, process_date
"""

ACTIVE_PRODUCTS_SQL = PROCESS_STATISTICS_CTE + """
SELECT line_id, process_date, product_code, min(code_description) AS code_description, count(*) AS cycles
FROM process GROUP BY line_id, process_date, product_code
"""

WORK_ORDER_PROGRESS_SQL = PROCESS_STATISTICS_CTE + """
SELECT line_id, order_id, count(*) AS cycles, min(timestamp_conveyor) AS first_request,
       max(timestamp_conveyor) AS last_request, count(DISTINCT product_code) AS products,
       CAST(sum(CASE WHEN is_incomplete = 0 THEN 1 ELSE 0 END) AS BIGINT) AS finished,
       CAST(sum(total_time_minutes) AS DECIMAL(10,2)) AS total_minutes
FROM process WHERE order_id IS NOT NULL GROUP BY line_id, order_id
"""

OPERATOR_PRODUCT_MATRIX_SQL = PROCESS_STATISTICS_CTE + f"""
SELECT operator_code, product_code, count(*) AS cycles, count(DISTINCT line_id) AS lines,
       CAST(CAST(((2 * CAST(sum(total_time_minutes * 100) AS BIGINT) + count(*)) // (2 * count(*))) AS DOUBLE) / 100
            AS DECIMAL(10,2)) AS avg_total_minutes,
       CAST(sum(is_discarded) AS BIGINT) AS discarded
FROM process GROUP BY operator_code, product_code
"""

PLANT_DAILY_STATISTICS_SQL = COMBINED_ROWS_CTE + _CYCLES + f"""
SELECT process_date AS date, count(*) AS total_processes,
       CAST(sum(is_complete) AS BIGINT) AS completed_processes,
       CAST(count(*) - sum(is_complete) AS BIGINT) AS incomplete_processes,
       CAST({_hundredths('sum(time_minutes)', 'count(*)')} AS DECIMAL(10,2)) AS average_time_minutes,
       CAST(max(time_minutes) AS DECIMAL(10,2)) AS max_time_minutes,
       CAST(min(time_minutes) AS DECIMAL(10,2)) AS min_time_minutes,
       CAST({_sd('count(*)', 'sum(time_minutes)', 'sum(time_minutes * time_minutes)')} AS DECIMAL(10,2)) AS standard_deviation,
       CAST({_hundredths('sum(is_complete)', 'count(*)', 10000)} AS DECIMAL(5,2)) AS average_efficiency,
       CAST(coalesce(CASE WHEN count(wait_seconds) > 0 THEN {_hundredths('sum(wait_seconds)', 'count(wait_seconds)')} END, 0) AS DECIMAL(10,2)) AS average_wait_time_seconds,
       CAST(coalesce(max(wait_seconds), 0) AS DECIMAL(10,2)) AS max_wait_time_seconds,
       CAST(coalesce(min(wait_seconds), 0) AS DECIMAL(10,2)) AS min_wait_time_seconds,
       count(DISTINCT line_id) AS lines
FROM cyc GROUP BY process_date
"""

UNKNOWN_PRODUCT_CODES_SQL = """
WITH s AS (SELECT DISTINCT seq, line_id, product_code FROM product_scans WHERE product_code IS NOT NULL),
codes AS (SELECT product_code, count(*) AS scans, count(DISTINCT line_id) AS lines FROM s GROUP BY product_code)
SELECT c.product_code, c.scans, c.lines,
       CASE WHEN EXISTS (SELECT 1 FROM product_catalog k WHERE k.product_code = trim(c.product_code)) THEN 'padded'
            WHEN EXISTS (SELECT 1 FROM product_catalog k WHERE lower(k.product_code) = lower(trim(c.product_code))) THEN 'case'
            WHEN length(c.product_code) > 20 THEN 'garbled'
            ELSE 'unknown' END AS cause
FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM product_catalog k WHERE k.product_code = c.product_code)
"""

ORPHAN_SCANS_SQL = "WITH " + _FEEDS + """,
placed AS (
  SELECT s.seq, s.line_id, s.ts, w.rq,
         row_number() OVER (PARTITION BY w.line_id, w.rq ORDER BY s.ts, s.seq) AS rn
  FROM sc s LEFT JOIN win w ON s.line_id = w.line_id AND s.ts > w.rq AND s.ts <= w.wend
)
SELECT seq, line_id, ts AS code_timestamp,
       CASE WHEN rq IS NULL THEN 'outside_windows' ELSE 'not_first' END AS reason
FROM placed WHERE rq IS NULL OR rn > 1
"""

TOUCHED_DATES_SQL = COMBINED_ROWS_CTE + """
SELECT c.line_id, CAST(c.timestamp_conveyor AS DATE) AS process_date, count(DISTINCT c.timestamp_conveyor) AS cycles
FROM combined c LEFT JOIN processing_marks m USING (line_id)
WHERE m.last_processed_time IS NULL OR c.timestamp_conveyor >= m.last_processed_time
GROUP BY c.line_id, CAST(c.timestamp_conveyor AS DATE)
"""

INCREMENTAL_ROWS_SQL = COMBINED_ROWS_CTE + """
SELECT c.* FROM combined c LEFT JOIN processing_marks m USING (line_id)
WHERE m.last_processed_time IS NULL OR c.timestamp_conveyor >= m.last_processed_time
"""

_NORMALIZED = "WITH " + _EQ_ALL + r""",
eq_time AS (
  SELECT seq, line_id,
         CASE WHEN reason IS NULL THEN CAST(date_field AS TIMESTAMP) + to_seconds(
              TRY_CAST(regexp_extract(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})', 1) AS INTEGER) * 3600
            + TRY_CAST(regexp_extract(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})', 2) AS INTEGER) * 60
            + TRY_CAST(regexp_extract(trim(time_field), '^(\d{1,2}):(\d{1,2}):(\d{1,2})', 3) AS INTEGER)) END AS event_time
  FROM eq_all
),
normalized AS (
  SELECT DISTINCT 'requests' AS feed, seq, line_id, date_trunc('second', code_timestamp) AS event_time, ingested_at
  FROM conveyor_requests
  UNION ALL
  SELECT DISTINCT 'scans', seq, line_id, date_trunc('second', scanner_timestamp), ingested_at FROM product_scans
  UNION ALL
  SELECT DISTINCT 'equipment', e.seq, e.line_id, e.event_time, r.ingested_at
  FROM eq_time e JOIN (SELECT DISTINCT seq, ingested_at FROM equipment_records) r USING (seq)
)
"""

NORMALIZE_TIMESTAMPS_SQL = _NORMALIZED + """
SELECT feed, seq, line_id, event_time, event_time IS NOT NULL AS is_valid FROM normalized
"""

INGESTION_LAG_BY_FEED_SQL = _NORMALIZED + """
SELECT feed, line_id, CAST(event_time AS DATE) AS event_date, count(*) AS rows,
       CAST(sum(CASE WHEN date_sub('second', event_time, ingested_at) > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       max(date_sub('second', event_time, ingested_at)) AS max_lag_seconds
FROM normalized WHERE event_time IS NOT NULL
GROUP BY feed, line_id, CAST(event_time AS DATE)
"""

DUPLICATE_FEED_ROWS_SQL = _NORMALIZED + """,
raw AS (
  SELECT 'requests' AS feed, seq FROM conveyor_requests
  UNION ALL SELECT 'scans', seq FROM product_scans
  UNION ALL SELECT 'equipment', seq FROM equipment_records
),
totals AS (SELECT feed, count(*) AS total_rows, count(DISTINCT seq) AS distinct_seq FROM raw GROUP BY feed),
shared AS (
  SELECT feed, sum(n) AS shared_second_rows FROM (
    SELECT feed, line_id, event_time, count(*) AS n FROM normalized WHERE event_time IS NOT NULL
    GROUP BY feed, line_id, event_time HAVING count(*) > 1) GROUP BY feed
)
SELECT t.feed, t.total_rows, t.distinct_seq, t.total_rows - t.distinct_seq AS replayed_rows,
       CAST(coalesce(s.shared_second_rows, 0) AS BIGINT) AS shared_second_rows
FROM totals t LEFT JOIN shared s USING (feed)
"""

STATUS_VALUE_PROFILE_SQL = (
    "WITH e AS (SELECT DISTINCT seq, line_id, status_field FROM equipment_records), "
    "g AS (SELECT status_field AS status_raw, coalesce(isnan(status_field), false) AS is_nan, "
    "count(*) AS readings, count(DISTINCT line_id) AS lines FROM e "
    "GROUP BY status_field, coalesce(isnan(status_field), false)), "
    "d AS (SELECT *, CASE WHEN status_raw IS NULL OR isnan(status_raw) THEN NULL "
    "ELSE CAST(trunc(status_raw) AS BIGINT) END AS field_24 FROM g) "
    "SELECT status_raw, is_nan, field_24, " + _DECODE_CURRENT + " AS v24_description, readings, lines FROM d"
)

TOP_LINES_BY_READINGS_SQL = COMBINED_ROWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY readings DESC, line_id) AS INTEGER) AS rank, line_id, readings, cycles
FROM (SELECT line_id, count(*) AS readings, count(DISTINCT timestamp_conveyor) AS cycles FROM combined GROUP BY line_id)
QUALIFY rank <= 10
"""

OPEN_CYCLES_SQL = "WITH " + _FEEDS + """
SELECT w.line_id, w.rq AS timestamp_conveyor, w.wend AS window_end,
       EXISTS (SELECT 1 FROM first_scan f WHERE f.line_id = w.line_id AND f.rq = w.rq) AS has_scan,
       (SELECT count(*) FROM eq e WHERE e.line_id = w.line_id AND e.ts > w.rq AND e.ts <= w.wend) AS readings,
       (SELECT count(*) FROM eq e WHERE e.line_id = w.line_id AND e.ts > w.wend) AS readings_after_tail
FROM win w WHERE w.is_open
"""

ORPHAN_READINGS_SQL = "WITH " + _FEEDS + "," + _EQ_ALL + """,
placed AS (
  SELECT e.seq, e.line_id, w.rq,
         EXISTS (SELECT 1 FROM first_scan f WHERE f.line_id = w.line_id AND f.rq = w.rq) AS has_scan,
         row_number() OVER (PARTITION BY e.line_id, w.rq, e.ts ORDER BY e.seq) AS rn
  FROM eq e LEFT JOIN win w ON e.line_id = w.line_id AND e.ts > w.rq AND e.ts <= w.wend
)
SELECT seq, line_id, 'bad_time' AS reason FROM eq_all WHERE reason IS NOT NULL
UNION ALL
SELECT seq, line_id, CASE WHEN rq IS NULL THEN 'outside_windows' WHEN NOT has_scan THEN 'no_scan' ELSE 'same_second' END
FROM placed WHERE rq IS NULL OR NOT has_scan OR rn > 1
"""

OPERATOR_STATISTICS_RANGE_SQL = COMBINED_ROWS_CTE + _CYCLES + f"""
SELECT line_id, operator_code, DATE '2025-09-08' AS start_date, DATE '2025-09-14' AS end_date,
       count(*) AS total_processes, count(DISTINCT code_timestamp) AS different_products,
       count(DISTINCT product_code) AS distinct_product_codes,
       CAST({_hundredths('sum(time_minutes)', 'count(*)')} AS DECIMAL(10,2)) AS average_time_minutes,
       CAST(max(time_minutes) AS DECIMAL(10,2)) AS max_time_minutes,
       CAST(min(time_minutes) AS DECIMAL(10,2)) AS min_time_minutes,
       CAST({_sd('count(*)', 'sum(time_minutes)', 'sum(time_minutes * time_minutes)')} AS DECIMAL(10,2)) AS standard_deviation,
       CAST({_hundredths('sum(is_complete)', 'count(*)', 10000)} AS DECIMAL(5,2)) AS average_efficiency,
       CAST({_hundredths('count(*)', '145')} AS DECIMAL(8,2)) AS processes_per_hour
FROM cyc WHERE operator_code IS NOT NULL AND process_date BETWEEN DATE '2025-09-08' AND DATE '2025-09-14'
GROUP BY line_id, operator_code
"""

PHASE_DURATION_PROFILE_SQL = PROCESS_STATISTICS_CTE + "".join([
    "SELECT line_id, product_code, count(*) AS cycles",
    *[f", CAST(CASE WHEN count({src}) = 0 THEN NULL ELSE CAST(((2 * CAST(sum({src} * 100) AS BIGINT) + count({src})) "
      f"// (2 * count({src}))) AS DOUBLE) / 100 END AS DECIMAL(10,2)) AS {out}"
      for src, out in [
          ("conveyor_to_code_minutes", "avg_conveyor_to_code"), ("code_to_start_minutes", "avg_code_to_start"),
          ("time_side_a_minutes", "avg_side_a"), ("auto_flip_time_minutes", "avg_auto_flip"),
          ("manual_flip_time_minutes", "avg_manual_flip"), ("time_side_b_minutes", "avg_side_b"),
          ("final_time_minutes", "avg_final"), ("post_production_time_minutes", "avg_post_production")]],
    " FROM process GROUP BY line_id, product_code",
])

RECOVER_PROCESSING_MARKS_SQL = COMBINED_ROWS_CTE + """,
data AS (SELECT line_id, max(timestamp_conveyor) AS data_mark FROM combined GROUP BY line_id)
SELECT coalesce(m.line_id, d.line_id) AS line_id, m.last_processed_time AS stored_mark, d.data_mark,
       coalesce(d.data_mark, m.last_processed_time) AS recovered_mark,
       CASE WHEN d.data_mark IS NOT NULL THEN 'data' ELSE 'stored' END AS source,
       coalesce(m.last_processed_time IS NOT NULL AND d.data_mark IS NOT NULL AND m.last_processed_time > d.data_mark, false) AS was_ahead
FROM processing_marks m FULL OUTER JOIN data d USING (line_id)
"""

STREAM_DEDUP_FEEDS_SQL = _NORMALIZED + "SELECT feed, seq, line_id, event_time, ingested_at FROM normalized"

STREAM_LATE_REQUEST_QUARANTINE_SQL = """
WITH req AS (
  SELECT DISTINCT seq, line_id, date_trunc('second', code_timestamp) AS rq, ingested_at FROM conveyor_requests
)
SELECT r.seq, r.line_id, r.rq AS timestamp_conveyor, r.ingested_at,
       coalesce(m.last_processed_time IS NOT NULL AND r.rq < m.last_processed_time AND r.ingested_at > m.updated_at, false) AS is_late
FROM req r LEFT JOIN processing_marks m USING (line_id)
"""

STREAM_REQUEST_RATE_SQL = """
WITH req AS (SELECT DISTINCT seq, line_id, date_trunc('second', code_timestamp) AS rq FROM conveyor_requests)
SELECT line_id, date_trunc('hour', rq) AS hour_start, count(DISTINCT rq) AS requests, count(*) AS rows
FROM req GROUP BY line_id, date_trunc('hour', rq)
"""

STREAM_DECODE_READINGS_SQL = "WITH " + _FEEDS + """
SELECT seq, line_id, ts AS timestamp_equipment, field_24,
       """ + _DECODE_CURRENT + """ AS v24_description,
       """ + _DECODE_HISTORY + """ AS is_completed
FROM eq
"""

PRODUCT_STATISTICS_RANGE_SQL = PROCESS_STATISTICS_CTE + f""",
hp AS (
  SELECT *, CAST(total_time_minutes * 100 AS BIGINT) AS t, CAST(production_time_minutes * 100 AS BIGINT) AS p
  FROM process WHERE process_date BETWEEN DATE '2025-09-08' AND DATE '2025-09-14'
)
SELECT line_id, product_code, code_description, DATE '2025-09-08' AS start_date, DATE '2025-09-14' AS end_date,
       count(*) AS total_processes,
       CAST(CAST(((2 * CAST(sum(t) AS BIGINT) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS average_total_time_minutes,
       CAST(CAST(((2 * CAST(sum(p) AS BIGINT) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS average_production_time_minutes,
       CAST(max(t) / 100 AS DECIMAL(10,2)) AS max_total_time_minutes,
       CAST(min(t) / 100 AS DECIMAL(10,2)) AS min_total_time_minutes,
       CAST(floor(sqrt(CAST(count(*) AS DOUBLE) * sum(t * t) - CAST(sum(t) AS DOUBLE) * sum(t)) / count(*) + 0.5) / 100 AS DECIMAL(10,2)) AS standard_deviation,
       CAST({_hundredths("sum(CASE WHEN time_side_a_minutes > 0 AND time_side_b_minutes > 0 THEN 1 ELSE 0 END)", "count(*)", 10000)} AS DECIMAL(5,2)) AS average_efficiency,
       CAST(CASE WHEN sum(t) = 0 THEN 0 ELSE
            CAST(((2 * 100 * 6000 * count(*) + CAST(sum(t) AS BIGINT)) // (2 * CAST(sum(t) AS BIGINT))) AS DOUBLE) / 100 END
            AS DECIMAL(8,2)) AS products_per_hour
FROM hp GROUP BY line_id, product_code, code_description
"""

DAILY_STATISTICS_WITH_EMPTY_DAYS_SQL = (
    "WITH daily AS (" + DAILY_STATISTICS_SQL + """),
spine AS (
  SELECT l.line_id, CAST(d AS DATE) AS date
  FROM (SELECT DISTINCT line_id FROM conveyor_requests) l,
       range(DATE '2025-09-01', DATE '2025-10-03', INTERVAL 1 DAY) AS r(d)
)
SELECT s.line_id, s.date,
       coalesce(total_processes, 0) AS total_processes, coalesce(completed_processes, 0) AS completed_processes,
       coalesce(incomplete_processes, 0) AS incomplete_processes,
       coalesce(average_time_minutes, 0) AS average_time_minutes, coalesce(max_time_minutes, 0) AS max_time_minutes,
       coalesce(min_time_minutes, 0) AS min_time_minutes, coalesce(standard_deviation, 0) AS standard_deviation,
       coalesce(average_efficiency, 0) AS average_efficiency,
       coalesce(average_wait_time_seconds, 0) AS average_wait_time_seconds,
       coalesce(max_wait_time_seconds, 0) AS max_wait_time_seconds,
       coalesce(min_wait_time_seconds, 0) AS min_wait_time_seconds
FROM spine s LEFT JOIN daily USING (line_id, date)
"""
)

CATCH_UP_FROM_MARKS_SQL = COMBINED_ROWS_CTE + """,
lines AS (SELECT line_id FROM conveyor_requests UNION SELECT line_id FROM processing_marks)
SELECT l.line_id, m.last_processed_time AS start_mark,
       coalesce((SELECT max(f.rq) FROM first_scan f WHERE f.line_id = l.line_id
                 AND (m.last_processed_time IS NULL OR f.rq >= m.last_processed_time)), m.last_processed_time) AS final_mark,
       (SELECT count(*) FROM combined c WHERE c.line_id = l.line_id
          AND (m.last_processed_time IS NULL OR c.timestamp_conveyor >= m.last_processed_time)) AS combined_rows
FROM lines l LEFT JOIN processing_marks m USING (line_id)
"""

REFRESH_PROCESS_STATISTICS_SQL = PROCESS_STATISTICS_CTE + """,
keyed AS (
  SELECT *, CASE WHEN product_code IS NULL THEN timestamp_conveyor END AS cycle_key FROM process
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY line_id, product_code, process_date, start_time, cycle_key ORDER BY timestamp_conveyor) AS first_rank,
         row_number() OVER (PARTITION BY line_id, product_code, process_date, start_time, cycle_key ORDER BY timestamp_conveyor DESC) AS last_rank
  FROM keyed
)
SELECT l.line_id, l.product_code, l.process_date, l.start_time, l.timestamp_conveyor, f.code_timestamp,
       l.code_description, f.operator_code, f.order_id, l.equipment_records_count, l.total_time_minutes,
       l.production_time_minutes, l.wait_time_minutes, l.is_incomplete, l.is_discarded
FROM ranked l JOIN ranked f
  ON l.line_id = f.line_id AND l.product_code IS NOT DISTINCT FROM f.product_code AND l.process_date = f.process_date
 AND l.start_time = f.start_time AND l.cycle_key IS NOT DISTINCT FROM f.cycle_key
WHERE l.last_rank = 1 AND f.first_rank = 1
"""

REFRESH_ANALYTICS_FOR_DATES_SQL = (
    "WITH touched AS (" + TOUCHED_DATES_SQL + "), "
    "daily AS (" + DAILY_STATISTICS_SQL + "), "
    "operator AS (" + OPERATOR_STATISTICS_SQL + "), "
    "process AS (" + REFRESH_PROCESS_STATISTICS_SQL + "), "
    "product AS (" + PRODUCT_STATISTICS_SQL + "), "
    """counts AS (
  SELECT 'daily' AS table_name, line_id, date AS process_date, count(*) AS rows FROM daily GROUP BY ALL
  UNION ALL SELECT 'operator', line_id, start_date, count(*) FROM operator GROUP BY ALL
  UNION ALL SELECT 'process', line_id, process_date, count(*) FROM process GROUP BY ALL
  UNION ALL SELECT 'product', line_id, start_date, count(*) FROM product GROUP BY ALL
)
SELECT n.table_name, t.line_id, t.process_date, coalesce(c.rows, 0) AS rows
FROM touched t
CROSS JOIN (VALUES ('daily'), ('operator'), ('process'), ('product')) AS n(table_name)
LEFT JOIN counts c ON c.table_name = n.table_name AND c.line_id = t.line_id AND c.process_date = t.process_date
"""
)

SHIFT_STATISTICS_SQL = COMBINED_ROWS_CTE + _CYCLES + f"""
SELECT line_id, time_bucket(INTERVAL 8 HOUR, timestamp_conveyor, TIMESTAMP '2000-01-01') AS shift_start,
       count(*) AS total_processes, CAST(sum(is_complete) AS BIGINT) AS completed_processes,
       CAST(count(*) - sum(is_complete) AS BIGINT) AS incomplete_processes,
       count(DISTINCT operator_code) AS operators,
       CAST({_hundredths('sum(time_minutes)', 'count(*)')} AS DECIMAL(10,2)) AS average_time_minutes,
       CAST(max(time_minutes) AS DECIMAL(10,2)) AS max_time_minutes,
       CAST(min(time_minutes) AS DECIMAL(10,2)) AS min_time_minutes,
       CAST({_sd('count(*)', 'sum(time_minutes)', 'sum(time_minutes * time_minutes)')} AS DECIMAL(10,2)) AS standard_deviation,
       CAST({_hundredths('sum(is_complete)', 'count(*)', 10000)} AS DECIMAL(5,2)) AS average_efficiency,
       CAST(coalesce(CASE WHEN count(wait_seconds) > 0 THEN {_hundredths('sum(wait_seconds)', 'count(wait_seconds)')} END, 0) AS DECIMAL(10,2)) AS average_wait_time_seconds,
       CAST(coalesce(max(wait_seconds), 0) AS DECIMAL(10,2)) AS max_wait_time_seconds,
       CAST(coalesce(min(wait_seconds), 0) AS DECIMAL(10,2)) AS min_wait_time_seconds
FROM cyc GROUP BY 1, 2
"""

OPERATOR_STATISTICS_BY_PRODUCT_SQL = COMBINED_ROWS_CTE + _CYCLES + f""",
staffed AS (SELECT * FROM cyc WHERE operator_code IS NOT NULL),
products AS (
  SELECT line_id, product_code, {_hundredths('sum(time_minutes)', 'count(*)')} AS mean
  FROM staffed GROUP BY line_id, product_code
)
SELECT s.line_id, s.product_code, operator_code, count(*) AS total_processes,
       CAST({_hundredths('sum(time_minutes)', 'count(*)')} AS DECIMAL(10,2)) AS average_time_minutes,
       CAST(max(time_minutes) AS DECIMAL(10,2)) AS max_time_minutes,
       CAST(min(time_minutes) AS DECIMAL(10,2)) AS min_time_minutes,
       CAST({_sd('count(*)', 'sum(time_minutes)', 'sum(time_minutes * time_minutes)')} AS DECIMAL(10,2)) AS standard_deviation,
       CAST({_hundredths('sum(is_complete)', 'count(*)', 10000)} AS DECIMAL(5,2)) AS average_efficiency,
       CAST(max(mean) AS DECIMAL(10,2)) AS product_average_time_minutes
FROM staffed s JOIN products p ON p.line_id = s.line_id AND p.product_code IS NOT DISTINCT FROM s.product_code
GROUP BY s.line_id, s.product_code, operator_code
"""

CYCLE_TIME_TREND_SQL = PROCESS_STATISTICS_CTE + f""",
weeks AS (
  SELECT line_id, product_code, CAST(date_trunc('week', process_date) AS DATE) AS week_start, count(*) AS cycles,
         {_hundredths('sum(CAST(total_time_minutes * 100 AS BIGINT))', 'count(*)', 1)} AS mean
  FROM process GROUP BY 1, 2, 3
)
SELECT w.line_id, w.product_code, w.week_start, w.cycles, CAST(w.mean AS DECIMAL(10,2)) AS average_total_time_minutes,
       CAST(b.mean AS DECIMAL(10,2)) AS previous_average_minutes,
       CAST(w.mean - b.mean AS DECIMAL(10,2)) AS change_minutes,
       CAST(CASE WHEN b.mean > 0 THEN sign(w.mean - b.mean)
            * {_hundredths('(abs(w.mean - b.mean) * 100)', 'CAST(b.mean * 100 AS BIGINT)', 10000)} END AS DECIMAL(12,2)) AS change_percent
FROM weeks w LEFT JOIN weeks b ON b.line_id = w.line_id AND b.product_code IS NOT DISTINCT FROM w.product_code
  AND b.week_start = w.week_start - 7
"""

PRODUCT_CHANGEOVERS_SQL = COMBINED_ROWS_CTE + _MILESTONES + f""",
codes AS (
  SELECT line_id, timestamp_conveyor, first_reading, upper(rtrim(product_code, ' ')) AS code,
         lag(last_reading) OVER (PARTITION BY line_id ORDER BY timestamp_conveyor) AS idle_since
  FROM mil
),
known AS (
  SELECT *, lag(code) OVER (PARTITION BY line_id ORDER BY timestamp_conveyor) AS before
  FROM codes WHERE code IN (SELECT upper(rtrim(product_code, ' ')) FROM product_catalog)
)
SELECT line_id, timestamp_conveyor, before AS from_product, code AS to_product,
       CAST({_hundredths("date_sub('second', idle_since, first_reading)", '60')} AS DECIMAL(10,2)) AS gap_minutes
FROM known WHERE before <> code
"""

LINE_STOPPAGES_SQL = "WITH " + _FEEDS + """,
working AS (
  SELECT line_id, ts, arg_min(""" + _DECODE_CURRENT + """, seq) AS last_phase
  FROM eq WHERE (field_24 & 63) <> 0 GROUP BY line_id, ts
),
pairs AS (SELECT *, lead(ts) OVER (PARTITION BY line_id ORDER BY ts) AS resumed FROM working)
SELECT line_id, ts AS stopped_at, resumed AS resumed_at, date_sub('second', ts, resumed) AS stopped_seconds, last_phase,
       (SELECT count(*) FROM req r WHERE r.line_id = p.line_id AND r.rq >= p.ts AND r.rq < p.resumed) AS requests
FROM pairs p WHERE resumed > ts + INTERVAL 10 MINUTE
"""

PRODUCTION_REPORT_SQL = COMBINED_ROWS_CTE + _CYCLES + """,
members AS (
  SELECT 'plant' AS level, '' AS member, * FROM cyc UNION ALL SELECT 'line', line_id, * FROM cyc
  UNION ALL SELECT 'operator', operator_code, * FROM cyc UNION ALL SELECT 'product', product_code, * FROM cyc
)
""" + f"""
SELECT level, member, count(*) AS total_processes, count(DISTINCT process_date) AS active_days,
       CAST({_hundredths('sum(time_minutes)', 'count(*)')} AS DECIMAL(10,2)) AS average_time_minutes,
       CAST({_sd('count(*)', 'sum(time_minutes)', 'sum(time_minutes * time_minutes)')} AS DECIMAL(10,2)) AS standard_deviation,
       CAST({_hundredths('sum(is_complete)', 'count(*)', 10000)} AS DECIMAL(5,2)) AS average_efficiency,
       CAST(coalesce(CASE WHEN count(wait_seconds) > 0 THEN {_hundredths('sum(wait_seconds)', 'count(wait_seconds)')} END, 0) AS DECIMAL(10,2)) AS average_wait_time_seconds
FROM members WHERE member IS NOT NULL AND process_date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
GROUP BY level, member
"""

_EARLY_ROWS_SQL = COMBINED_ROWS_SQL
for _feed in ("conveyor_requests", "product_scans", "equipment_records"):
    _EARLY_ROWS_SQL = _EARLY_ROWS_SQL.replace(
        f"FROM {_feed}", f"FROM (SELECT * FROM {_feed} WHERE ingested_at < TIMESTAMP '2025-09-12 00:00:00')"
    )

BACKFILL_LATE_ARRIVALS_SQL = f"""
WITH was AS ({_EARLY_ROWS_SQL}), now AS ({COMBINED_ROWS_SQL}),
both_rows AS (
  SELECT line_id, timestamp_conveyor AS rq, w.v IS NOT NULL AS old, n.v IS NOT NULL AS new,
         w.v IS DISTINCT FROM n.v AS differs
  FROM (SELECT line_id, timestamp_conveyor, timestamp_equipment, was AS v FROM was) w
  FULL JOIN (SELECT line_id, timestamp_conveyor, timestamp_equipment, now AS v FROM now) n
  USING (line_id, timestamp_conveyor, timestamp_equipment)
)
SELECT line_id, CAST(rq AS DATE) AS process_date,
       count(*) FILTER (NOT old) AS rows_added, count(*) FILTER (NOT new) AS rows_removed,
       count(*) FILTER (old AND new AND differs) AS rows_changed,
       count(DISTINCT rq) FILTER (old) AS cycles_before, count(DISTINCT rq) FILTER (new) AS cycles_after
FROM both_rows WHERE rq < TIMESTAMP '2025-09-12 00:00:00'
GROUP BY ALL HAVING count(*) FILTER (differs) > 0
"""


def _period_kpis(kind: str, source: str, time: str, good: str, production: str, products: str, per_hour: str) -> str:
    """KPIs of each day, week and month; ``time`` is an SQL expression in hundredths of a minute."""
    n, t = "count(*)", f"CAST({time} AS BIGINT)"
    return f"""
SELECT '{kind}' AS kind, member, period, start_date, end_date, count(*) AS total_processes,
       CAST({_hundredths(f'sum({t})', n, 1)} AS DECIMAL(10,2)) AS average_time_minutes,
       {production} AS average_production_time_minutes,
       CAST(max({t}) / 100.0 AS DECIMAL(10,2)) AS max_time_minutes, CAST(min({t}) / 100.0 AS DECIMAL(10,2)) AS min_time_minutes,
       CAST(floor(sqrt(CAST({n} * sum({t} * {t}) - sum({t}) * sum({t}) AS DOUBLE)) / {n} + 0.5) / 100 AS DECIMAL(10,2)) AS standard_deviation,
       CAST({_hundredths(f'sum({good})', n, 10000)} AS DECIMAL(5,2)) AS average_efficiency,
       {products} AS distinct_product_codes, CAST({per_hour} AS DECIMAL(8,2)) AS per_hour
FROM {source} GROUP BY member, period, start_date, end_date"""


PERIOD_STATISTICS_SQL = PROCESS_STATISTICS_CTE + _CYCLES + """,
days AS (SELECT DISTINCT process_date FROM process),
spans AS (
  SELECT process_date, 'day' AS period, process_date AS start_date, process_date AS end_date FROM days
  UNION ALL SELECT process_date, 'week', CAST(date_trunc('week', process_date) AS DATE), CAST(date_trunc('week', process_date) + INTERVAL 6 DAY AS DATE) FROM days
  UNION ALL SELECT process_date, 'month', CAST(date_trunc('month', process_date) AS DATE), last_day(process_date) FROM days
),
by_operator AS (SELECT c.*, operator_code AS member, period, start_date, end_date FROM cyc c JOIN spans USING (process_date) WHERE operator_code IS NOT NULL),
by_product AS (SELECT p.*, product_code AS member, period, start_date, end_date FROM process p JOIN spans USING (process_date))
""" + _period_kpis(
    "operator", "by_operator", "time_minutes * 100", "is_complete", "CAST(NULL AS DECIMAL(10,2))", "count(DISTINCT product_code)",
    _hundredths("count(*)", "(date_diff('day', start_date, end_date) * 24 + 1)"),
) + "\nUNION ALL" + _period_kpis(
    "product", "by_product", "total_time_minutes * 100", "CASE WHEN time_side_a_minutes > 0 AND time_side_b_minutes > 0 THEN 1 ELSE 0 END",
    f"CAST({_hundredths('sum(CAST(production_time_minutes * 100 AS BIGINT))', 'count(*)', 1)} AS DECIMAL(10,2))", "CAST(NULL AS BIGINT)",
    f"CASE WHEN sum(total_time_minutes) = 0 THEN 0 ELSE {_hundredths('count(*) * 6000', 'sum(CAST(total_time_minutes * 100 AS BIGINT))')} END",
)

_PHASES = ["conveyor_to_code", "code_to_start", "time_side_a", "auto_flip_time", "manual_flip_time", "time_side_b", "final_time"]

SLOW_PHASES_SQL = PROCESS_STATISTICS_CTE + ", phases AS (" + " UNION ALL ".join(
    f"SELECT line_id, timestamp_conveyor, '{p}' AS phase, product_code, {p}_minutes AS minutes FROM process WHERE {p}_minutes > 0"
    for p in _PHASES
) + """),
usual AS (
  SELECT product_code, phase, list(minutes ORDER BY minutes) AS v, count(*) AS n FROM phases GROUP BY product_code, phase
),
quartiles AS (SELECT product_code, phase, v[(n + 3) // 4] AS q1, v[(n + 1) // 2] AS median, v[(3 * n + 3) // 4] AS q3 FROM usual)
SELECT p.line_id, p.timestamp_conveyor, p.phase, p.product_code, p.minutes, q.median AS usual_minutes, p.minutes - q.median AS lost_minutes
FROM phases p JOIN quartiles q ON q.phase = p.phase AND q.product_code IS NOT DISTINCT FROM p.product_code
WHERE p.minutes > q.q3 + 3 * (q.q3 - q.q1)
"""

LINE_TIME_ACCOUNT_SQL = "WITH " + _FEEDS + """,
firsts AS (SELECT * FROM eq QUALIFY row_number() OVER (PARTITION BY line_id, ts ORDER BY seq) = 1),
held AS (
  SELECT line_id, ts, """ + _DECODE_CURRENT + """ AS state,
         least(ts + INTERVAL 10 MINUTE, coalesce(lead(ts) OVER (PARTITION BY line_id ORDER BY ts), ts + INTERVAL 10 MINUTE)) AS until
  FROM firsts
),
days AS (SELECT line_id, unnest(generate_series(date_trunc('day', min(ts)), max(ts), INTERVAL 1 DAY)) AS day FROM firsts GROUP BY line_id),
spent AS (
  SELECT d.line_id, d.day, h.state,
         CAST(sum(date_diff('second', greatest(h.ts, d.day), least(h.until, d.day + INTERVAL 1 DAY))) AS BIGINT) AS seconds
  FROM days d JOIN held h ON h.line_id = d.line_id AND h.ts < d.day + INTERVAL 1 DAY AND h.until > d.day
  GROUP BY d.line_id, d.day, h.state
),
whole AS (
  SELECT * FROM spent
  UNION ALL SELECT d.line_id, d.day, 'no_data', 86400 - coalesce(CAST(sum(s.seconds) AS BIGINT), 0)
  FROM days d LEFT JOIN spent s USING (line_id, day) GROUP BY d.line_id, d.day
)
SELECT line_id, CAST(day AS DATE) AS date, state, seconds,
       CAST(""" + _hundredths("seconds", "86400", 10000) + """ AS DECIMAL(5,2)) AS share_percent
FROM whole WHERE seconds > 0
"""
