"""DuckDB reference SQL for the queries in `plans.trips`."""

from tripflow.plans.common_sql import (
    PARSED_LINES,
    RAW_TRIPS,
    ROUTED_TRIPS,
    TIP_TOTALS,
    TRIPS,
    amount_sql,
    timestamp_sql,
    integer_sql,
)

TRIP_COUNT = """
SELECT 'yellow' AS fleet, count(*) AS n_entries FROM yellow_trips
UNION ALL
SELECT 'green', count(*) FROM green_trips
"""

TRIP_FIELD_QUALITY = f"""
WITH {RAW_TRIPS},
cells AS (
    SELECT fleet, source_file,
           unnest(['pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_distance',
                   'payment_type', 'fare_amount', 'tip_amount']) AS field,
           unnest([pickup, dropoff, passenger_count, trip_distance,
                   payment_type, fare_amount, tip_amount]) AS cell
    FROM raw_trips
)
SELECT fleet, source_file, field, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) FILTER (
           CASE WHEN field LIKE '%datetime' THEN {timestamp_sql("cell")} IS NULL
                WHEN field IN ('passenger_count', 'payment_type') THEN {integer_sql("cell", 9)} IS NULL
                ELSE {amount_sql("cell")} IS NULL END
       ) AS unreadable_count
FROM cells GROUP BY ALL
"""

UNMATCHED_ZONE_IDS = f"""
WITH {TRIPS},
ends AS (
    SELECT fleet, 'pickup' AS trip_end, pulocationid AS location_id, fare_amount FROM trips
    UNION ALL
    SELECT fleet, 'dropoff', dolocationid, fare_amount FROM trips
)
SELECT fleet, trip_end, location_id, count(*) AS trip_count,
       sum(fare_amount)::DECIMAL(22,2) AS total_fare
FROM ends WHERE NOT EXISTS (SELECT 1 FROM taxi_zones WHERE locationid = location_id)
GROUP BY ALL
"""

LATE_TRIP_DELIVERIES = f"""
WITH {TRIPS},
dated AS (
    SELECT *, nullif(regexp_extract(source_file, '[12][0-9]{{3}}-(0[1-9]|1[0-2])'), '') AS named
    FROM trips
)
SELECT fleet, source_file,
       date_diff('month', pickup_at::DATE, (named || '-01')::DATE)::INTEGER AS months_late,
       count(*) AS trip_count, sum(fare_amount)::DECIMAL(22,2) AS total_fare
FROM dated GROUP BY ALL
"""

REPEATED_TRIPS = """
SELECT min(row_id) AS kept_row_id, count(*) AS copies, count(DISTINCT source_file) AS file_count
FROM yellow_trips
GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         pulocationid, dolocationid, payment_type, fare_amount, tip_amount
HAVING count(*) > 1
"""

SHORT_EXPENSIVE_BY_DAY = f"""
WITH {TRIPS}
SELECT pickup_at::DATE AS pickup_date, count(*) AS trip_count
FROM trips
WHERE fleet = 'yellow' AND fare_amount > 50 AND trip_distance < 1
  AND pickup_at >= '2023-02-01' AND pickup_at < '2023-02-07'
GROUP BY ALL
"""

DUAL_ZONE_ENRICH = f"""
WITH {ROUTED_TRIPS}
SELECT row_id, pickup_at, dropoff_at, passenger_count, trip_distance, payment_type, fare_amount,
       tip_amount, pickup_borough, pickup_zone, pickup_service_zone,
       dropoff_borough, dropoff_zone, dropoff_service_zone, route, month
FROM routed WHERE fleet = 'yellow'
"""

ENRICHED_TRIPS_CSV_EXPORT = f"""
WITH {ROUTED_TRIPS}
SELECT row_id, pickup_at, trip_distance, fare_amount, tip_amount,
       nullif(pickup_zone, '') AS pickup_zone, nullif(dropoff_zone, '') AS dropoff_zone,
       nullif(route, '') AS route
FROM routed WHERE fleet = 'yellow'
"""

ROUTE_MONTH_TIPS = f"""
WITH {TIP_TOTALS}
SELECT month, route, trip_count, total_tip, avg_tip FROM tip_totals
"""

ZERO_TIP_ROUTES = f"""
WITH {TIP_TOTALS}
SELECT month, route, trip_count FROM tip_totals WHERE total_tip = 0
"""

TOP_ROUTES_BY_AVG_TIP = f"""
WITH {TIP_TOTALS}
SELECT place AS top_rank, month, route, trip_count, avg_tip FROM tip_totals WHERE place <= 10
"""

ROUTE_TIP_MONTH_CHANGE = f"""
WITH {ROUTED_TRIPS},
months AS (
    SELECT route, month, count(*) AS n, sum(tip_amount) AS tips
    FROM routed WHERE fleet = 'yellow' AND year(pickup_at) = 2023 GROUP BY ALL
)
SELECT m.route, m.month, m.tips::DOUBLE / m.n AS avg_tip, p.tips::DOUBLE / p.n AS previous_avg_tip,
       CASE sign(m.tips * p.n - p.tips * m.n)
           WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' END AS trend,
       (SELECT sum(tips) FROM months y WHERE y.route = m.route AND y.month <= m.month)
           ::DECIMAL(22,2) AS year_to_date_tip
FROM months m LEFT JOIN months p ON p.route = m.route AND p.month = m.month - 1
"""

ROUTE_TIPPING_BY_PAYMENT = f"""
WITH {ROUTED_TRIPS}
SELECT route, payment_type, count(*) AS trip_count,
       sum(tip_amount)::DOUBLE / sum(fare_amount)::DOUBLE AS tip_rate,
       avg((tip_amount = 0)::INTEGER) AS zero_tip_share,
       (sum(tip_amount) FILTER (passenger_count > 0))::DOUBLE
           / sum(passenger_count) FILTER (passenger_count > 0) AS tip_per_passenger
FROM routed WHERE fleet = 'yellow' AND fare_amount > 0 AND tip_amount >= 0 GROUP BY ALL
"""

FLEET_ROUTE_COMPARISON = f"""
WITH {ROUTED_TRIPS}
SELECT month, route,
       count(*) FILTER (fleet = 'yellow') AS yellow_count,
       count(*) FILTER (fleet = 'green') AS green_count,
       green_count / count(*) AS green_share,
       (sum(tip_amount) FILTER (fleet = 'yellow'))::DOUBLE / yellow_count AS yellow_avg_tip,
       (sum(tip_amount) FILTER (fleet = 'green'))::DOUBLE / green_count AS green_avg_tip
FROM routed GROUP BY month, route
"""

BOROUGH_REVENUE_SUBTOTALS = f"""
WITH {TRIPS}
SELECT CASE grouping(borough, locationid) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END
           AS level,
       borough, locationid AS location_id, count(*) AS trip_count,
       sum(fare_amount)::DECIMAL(22,2) AS total_fare, sum(tip_amount)::DECIMAL(22,2) AS total_tip
FROM trips JOIN taxi_zones ON locationid = pulocationid
WHERE fleet = 'yellow' GROUP BY ROLLUP (borough, locationid)
"""

FARE_OUTLIER_TRIPS = f"""
WITH {TRIPS},
paid AS (SELECT * FROM trips WHERE fleet = 'yellow' AND fare_amount > 0),
quartiles AS (
    SELECT pulocationid, dolocationid, list_sort(list(fare_amount)) AS fares,
           fares[(count(*) + 3) // 4] AS q1, fares[(3 * count(*) + 3) // 4] AS q3
    FROM paid GROUP BY pulocationid, dolocationid
)
SELECT row_id, pulocationid, dolocationid, fare_amount,
       (q3 + 3 * (q3 - q1))::DECIMAL(14,2) AS fare_limit
FROM paid JOIN quartiles USING (pulocationid, dolocationid) WHERE fare_amount > fare_limit
"""

TRIP_REVERSALS = f"""
WITH {TRIPS},
turns AS (
    SELECT *, row_number() OVER (
               PARTITION BY pickup_at, dropoff_at, pulocationid, dolocationid, fare_amount
               ORDER BY row_id
           ) AS turn
    FROM trips WHERE fleet = 'yellow'
)
SELECT r.row_id, r.pickup_at, -r.fare_amount AS refund, o.row_id AS original_row_id
FROM turns r
LEFT JOIN turns o ON o.fare_amount = -r.fare_amount AND o.turn = r.turn
    AND o.pickup_at IS NOT DISTINCT FROM r.pickup_at
    AND o.dropoff_at IS NOT DISTINCT FROM r.dropoff_at
    AND o.pulocationid IS NOT DISTINCT FROM r.pulocationid
    AND o.dolocationid IS NOT DISTINCT FROM r.dolocationid
WHERE r.fare_amount < 0
"""

TRIP_CLEANING_JOB = f"""
WITH {TRIPS},
repeats AS (
    SELECT fleet, row_id, row_id > min(row_id) OVER (
               PARTITION BY fleet, pickup, dropoff, passenger_count, trip_distance, pulocationid,
                            dolocationid, payment_type, fare_amount, tip_amount
           ) AS is_repeat
    FROM raw_trips
)
SELECT fleet, row_id, pickup_at, fare_amount,
       CASE WHEN is_repeat THEN 'repeat'
            WHEN fare_amount < 0 THEN 'refund'
            WHEN fare_amount > 0 AND count(*) FILTER (fare_amount > 0) OVER (ride ORDER BY row_id)
                 <= count(*) FILTER (fare_amount < 0) OVER ride THEN 'refunded'
            WHEN (year(pickup_at) = 2023 AND dropoff_at > pickup_at) IS NOT TRUE THEN 'bad_time'
            WHEN p.locationid IS NULL OR d.locationid IS NULL THEN 'unknown_zone'
            WHEN fare_amount IS NULL THEN 'no_fare'
            ELSE 'clean' END AS outcome
FROM trips JOIN repeats USING (fleet, row_id)
LEFT JOIN taxi_zones p ON p.locationid = pulocationid
LEFT JOIN taxi_zones d ON d.locationid = dolocationid
WINDOW ride AS (
    PARTITION BY fleet, is_repeat, pickup_at, dropoff_at, pulocationid, dolocationid,
                 abs(fare_amount)
)
"""

_TRIP_VALUES = """
    pickup_at, dropoff_at, passenger_count, trip_distance, pulocationid, dolocationid,
    payment_type, fare_amount, tip_amount"""

TRIP_REVISION_CHANGES = f"""
WITH {PARSED_LINES},
deliveries AS (SELECT DISTINCT file_month, revision FROM trip_csv_lines),
steps AS (
    SELECT file_month, later.revision, max(earlier.revision) AS previous_revision
    FROM deliveries later JOIN deliveries earlier USING (file_month)
    WHERE earlier.revision < later.revision GROUP BY ALL
)
SELECT file_month, s.revision, previous_revision, {_TRIP_VALUES},
       count(*) FILTER (p.revision = previous_revision) AS copies_before,
       count(*) FILTER (p.revision = s.revision) AS copies_after
FROM steps s JOIN parsed p USING (file_month) WHERE status = 'ok'
GROUP BY file_month, s.revision, previous_revision, {_TRIP_VALUES}
HAVING copies_before <> copies_after
"""

ZONE_PAIR_MATRIX = f"""
WITH {ROUTED_TRIPS},
pairs AS (
    SELECT pulocationid AS src, dolocationid AS dst, count(*) AS trip_count,
           sum(fare_amount)::DECIMAL(22,2) AS total_fare,
           list_sort(list(date_diff('second', pickup_at, dropoff_at))
                     FILTER (dropoff_at > pickup_at)) AS times
    FROM routed GROUP BY ALL
)
SELECT src, dst, trip_count, total_fare, times[(len(times) + 1) // 2] AS median_seconds,
       times[(9 * len(times) + 9) // 10] AS p90_seconds
FROM pairs
"""

ZONE_HOURLY_FLOW = f"""
WITH {TRIPS},
ends AS (
    SELECT pulocationid AS location_id, pickup_at AS moment, -1 AS inflow FROM trips
    UNION ALL
    SELECT dolocationid, dropoff_at, 1 FROM trips
)
SELECT location_id, date_trunc('hour', moment) AS hour_start,
       count(*) FILTER (inflow < 0) AS pickups, count(*) FILTER (inflow > 0) AS dropoffs,
       sum(inflow)::BIGINT AS net_inflow
FROM ends JOIN taxi_zones ON locationid = location_id WHERE moment IS NOT NULL GROUP BY ALL
"""

DAILY_PEAK_OCCUPANCY = f"""
WITH {TRIPS},
timed AS (
    SELECT pickup_at, dropoff_at FROM trips
    WHERE dropoff_at > pickup_at AND (fare_amount < 0) IS NOT TRUE
),
changes AS (
    SELECT pickup_at AS moment, 1 AS cabs FROM timed
    UNION ALL SELECT dropoff_at, -1 FROM timed
    UNION ALL
    SELECT unnest(range(min(pickup_at)::DATE::TIMESTAMP, max(dropoff_at), INTERVAL 1 DAY)), 0
    FROM timed
),
moments AS (
    SELECT moment, count(*) FILTER (cabs = 1) AS pickups,
           sum(sum(cabs)) OVER (ORDER BY moment)::BIGINT AS under_way
    FROM changes GROUP BY moment
)
SELECT moment::DATE AS trip_date, sum(pickups)::BIGINT AS trip_count,
       max(under_way) AS peak_trips, first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM moments GROUP BY ALL HAVING peak_trips > 0
"""

TOP_DESTINATIONS_PER_ZONE = f"""
WITH {ROUTED_TRIPS},
pairs AS (
    SELECT month, pulocationid AS src, dolocationid AS dst, dropoff_zone, count(*) AS n
    FROM routed WHERE fleet = 'yellow' GROUP BY ALL
)
SELECT month, src,
       row_number() OVER (PARTITION BY month, src ORDER BY n DESC, dst)::INTEGER AS top_rank,
       dst, dropoff_zone AS dst_zone, n AS trip_count,
       n / sum(n) OVER (PARTITION BY month, src) AS trip_share
FROM pairs QUALIFY top_rank <= 3
"""
