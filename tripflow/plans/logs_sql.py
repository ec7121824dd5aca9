"""DuckDB reference SQL for the queries in `plans.logs`."""

from tripflow.plans.common_sql import RECORDS

LATE_RECORD_AUDIT = f"""
WITH {RECORDS},
lags AS (
    SELECT received_at,
           greatest(0, max(request_seconds) OVER earlier - request_seconds) AS lag_seconds
    FROM records WHERE request_seconds IS NOT NULL
    WINDOW earlier AS (ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS record_count,
       count(*) FILTER (lag_seconds > 3) AS late_count, max(lag_seconds) AS max_lag_seconds
FROM lags GROUP BY ALL
"""

SERVER_ERROR_SPELLS = f"""
WITH {RECORDS},
failing AS (
    SELECT date_trunc('minute', received_at) AS minute,
           count(*) FILTER (regexp_full_match(responsecode, '[0-9][0-9][0-9]')) AS responses,
           count(*) FILTER (regexp_full_match(responsecode, '5[0-9][0-9]')) AS errors
    FROM records GROUP BY ALL HAVING errors >= 2 AND 4 * errors >= responses
),
starts AS (
    SELECT minute AS spell_start FROM failing later
    WHERE NOT EXISTS (
        FROM failing WHERE minute < later.minute AND minute >= later.minute - INTERVAL 6 MINUTE
    )
)
SELECT spell_start, max(minute) + INTERVAL 1 MINUTE AS spell_end,
       sum(responses)::BIGINT AS response_count, sum(errors)::BIGINT AS error_count,
       max(errors / responses) AS peak_error_rate
FROM failing ASOF JOIN starts ON minute >= spell_start GROUP BY spell_start
"""

PAGE_TRANSITIONS = f"""
WITH {RECORDS},
views AS (
    SELECT *, split_part(resource, '?', 1) AS page FROM records
    WHERE hostname <> '' AND method = 'GET' AND responsecode = '200'
      AND (ends_with(page, '/') OR ends_with(page, '.html'))
),
steps AS (
    SELECT page,
           CASE WHEN received_at <= lag(received_at) OVER visitor + INTERVAL 30 MINUTE
                THEN lag(page) OVER visitor END AS origin,
           lead(received_at) OVER visitor <= received_at + INTERVAL 30 MINUTE AS goes_on
    FROM views WINDOW visitor AS (PARTITION BY hostname ORDER BY received_at, line_id, record_no)
),
moves AS (
    SELECT origin AS from_page, page AS to_page FROM steps
    UNION ALL SELECT page, NULL FROM steps WHERE goes_on IS NOT TRUE
)
SELECT from_page, to_page, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share
FROM moves GROUP BY from_page, to_page
"""
