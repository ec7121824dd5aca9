"""DuckDB reference SQL for the output of `plans.streams` once all input has been processed."""

from tripflow.plans.common_sql import LEDGER, RECORDS, ROUTED_TRIPS, WINDOWED_RECORDS

LOG_MONITOR_JOB = f"""
WITH {WINDOWED_RECORDS}
SELECT 'records' AS report, NULL::TIMESTAMP AS window_start, NULL::VARCHAR AS hostname,
       count(*) AS n
FROM records
UNION ALL
SELECT 'gif', window_start, NULL, count(*) FROM windowed
WHERE contains(resource, 'gif') GROUP BY window_start
UNION ALL
SELECT 'ok_get', NULL, hostname, count(*) FROM records
WHERE method = 'GET' AND responsecode = '200' GROUP BY hostname
"""

LOG_STREAM_RESTART = f"""
WITH {RECORDS}
SELECT hostname, count(*) AS request_count,
       count(*) FILTER (method = 'GET' AND responsecode = '200') AS ok_get_count,
       sum(reply_bytes)::BIGINT AS total_bytes, max(received_at) AS last_received_at
FROM records WHERE hostname IS NOT NULL GROUP BY hostname
"""

LOG_RECORDS_STREAM = f"""
WITH {RECORDS}
SELECT line_id, record_no, received_at, record_text, idx, hostname, request_time, method,
       resource, responsecode, bytes
FROM records
"""

LOG_QUARANTINE_STREAM = f"""
WITH {RECORDS}
SELECT line_id, record_no, record_text,
       CASE WHEN field_count < 7 THEN 'too_few_fields'
            WHEN field_count > 7 THEN 'too_many_fields'
            WHEN hostname = '' THEN 'no_hostname'
            WHEN request_seconds IS NULL THEN 'bad_time'
            WHEN NOT regexp_full_match(responsecode, '[0-9][0-9][0-9]') THEN 'bad_responsecode'
            WHEN bytes <> '-' AND reply_bytes IS NULL THEN 'bad_bytes' END AS reason
FROM records WHERE record_text <> '' AND reason IS NOT NULL
"""

OK_GET_BY_HOST = f"""
WITH {RECORDS}
SELECT hostname, count(*) AS ok_get_count FROM records
WHERE method = 'GET' AND responsecode = '200' GROUP BY hostname
"""

HOST_SESSIONS_STREAM = f"""
WITH {RECORDS},
marked AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER host + INTERVAL 30 MINUTE, true) AS opens
    FROM records WHERE hostname <> '' WINDOW host AS (PARTITION BY hostname ORDER BY received_at)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY hostname ORDER BY received_at) AS visit
    FROM marked
)
SELECT hostname, min(received_at) AS session_start, max(received_at) AS last_seen,
       count(*) AS request_count, sum(reply_bytes)::BIGINT AS total_bytes
FROM numbered GROUP BY hostname, visit
"""

HOST_WINDOW_COUNTS = f"""
WITH {WINDOWED_RECORDS}
SELECT window_start, window_end, hostname, count(*) AS request_count FROM windowed GROUP BY ALL
"""

HOST_WINDOW_BYTES = f"""
WITH {WINDOWED_RECORDS}
SELECT window_start, window_end, hostname, sum(reply_bytes)::BIGINT AS total_bytes
FROM windowed WHERE hostname IS NOT NULL GROUP BY ALL HAVING total_bytes IS NOT NULL
"""

GIF_WINDOW_COUNTS = f"""
WITH {WINDOWED_RECORDS}
SELECT window_start, window_end, count(*) AS gif_count
FROM windowed WHERE contains(resource, 'gif') GROUP BY ALL
"""

TOP_RESOURCES_PER_WINDOW = f"""
WITH {WINDOWED_RECORDS}
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, resource)::INTEGER
           AS top_rank,
       resource, count(*) AS request_count
FROM windowed WHERE resource <> ''
GROUP BY window_start, window_end, resource QUALIFY top_rank <= 3
"""

CLOSED_WINDOW_ERROR_RATES = f"""
WITH {WINDOWED_RECORDS}
SELECT window_start, window_end,
       count(*) FILTER (regexp_full_match(responsecode, '[0-9][0-9][0-9]')) AS response_count,
       count(*) FILTER (regexp_full_match(responsecode, '[45][0-9][0-9]')) AS error_count,
       error_count / nullif(response_count, 0) AS error_rate
FROM windowed WHERE window_end <= (SELECT max(received_at) FROM access_lines) - INTERVAL 3 SECOND
GROUP BY window_start, window_end
"""

ROUTE_DAILY_TIPS_STREAM = f"""
WITH {ROUTED_TRIPS}
SELECT pickup_at::DATE AS pickup_date, route, count(*) AS trip_count,
       sum(tip_amount)::DECIMAL(22,2) AS total_tip, sum(tip_amount)::DOUBLE / count(*) AS avg_tip
FROM routed WHERE fleet = 'yellow' AND pickup_at IS NOT NULL GROUP BY ALL
"""

LEDGER_FEES_STREAM = f"""
WITH {LEDGER}
SELECT make_timestamp(block_timestamp // 3600 * 3600 * 1000000) AS hour_start,
       count(*) AS tx_count, sum(fee)::DECIMAL(38,0) AS total_fee
FROM confirmed WHERE block_timestamp IS NOT NULL GROUP BY ALL
"""
