"""DuckDB SQL fragments shared by the reference queries.

The constants are common table expressions over views named after the raw tables.
"""


def _cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *{pattern} *') "
        f"THEN TRY_CAST(trim({expr}) AS {sql_type}) END"
    )


def timestamp_sql(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"CASE WHEN ltrim({expr}) NOT LIKE '0000%' THEN {_cast_if_matches(expr, pattern, 'TIMESTAMP')} END"


def amount_sql(expr: str) -> str:
    return _cast_if_matches(expr, "-?[0-9]{1,10}([.][0-9]{1,2})?", "DECIMAL(12,2)")


def integer_sql(expr: str, max_digits: int) -> str:
    sql_type = (
        "INTEGER" if max_digits <= 9 else "BIGINT" if max_digits <= 18 else "HUGEINT"
    )
    return _cast_if_matches(expr, f"[0-9]{{1,{max_digits}}}", sql_type)


RAW_TRIPS = """
raw_trips AS (
    SELECT 'yellow' AS fleet,
           * RENAME (tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS fleet,
           * RENAME (lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff)
    FROM green_trips
)"""

TRIPS = f"""{RAW_TRIPS},
trips AS NOT MATERIALIZED (
    SELECT fleet, row_id, source_file, pulocationid, dolocationid,
           {timestamp_sql("pickup")} AS pickup_at,
           {timestamp_sql("dropoff")} AS dropoff_at,
           {integer_sql("passenger_count", 9)} AS passenger_count,
           {amount_sql("trip_distance")} AS trip_distance,
           {integer_sql("payment_type", 9)} AS payment_type,
           {amount_sql("fare_amount")} AS fare_amount,
           {amount_sql("tip_amount")} AS tip_amount
    FROM raw_trips
)"""

ROUTED_TRIPS = f"""{TRIPS},
routed AS NOT MATERIALIZED (
    SELECT t.*,
           p.borough AS pickup_borough, p.zone_name AS pickup_zone,
           p.service_zone AS pickup_service_zone,
           d.borough AS dropoff_borough, d.zone_name AS dropoff_zone,
           d.service_zone AS dropoff_service_zone,
           concat_ws(' to ', p.borough, d.borough) AS route,
           month(pickup_at)::INTEGER AS month
    FROM trips t
    JOIN taxi_zones p ON p.locationid = pulocationid
    JOIN taxi_zones d ON d.locationid = dolocationid
)"""

TIP_TOTALS = f"""{ROUTED_TRIPS},
tip_totals AS (
    SELECT month, route, count(*) AS trip_count, sum(tip_amount)::DECIMAL(22,2) AS total_tip,
           sum(tip_amount)::DOUBLE / count(*) AS avg_tip,
           count(DISTINCT source_file) AS file_count,
           row_number() OVER (
               ORDER BY (sum(tip_amount) * 100)::HUGEINT * 1000000000000000000 // count(*)
                        DESC NULLS LAST, month NULLS LAST, route
           )::INTEGER AS place
    FROM routed WHERE fleet = 'yellow' GROUP BY month, route
)"""

PARSED_LINES = f"""
split_lines AS (
    SELECT *, list_transform(
               regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
               lambda field: regexp_replace(field, '^"([^"]*)"$', '\\1')
           ) AS fields
    FROM trip_csv_lines
    WHERE line_text NOT IN ('', 'tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,'
        || 'trip_distance,pulocationid,dolocationid,payment_type,fare_amount,tip_amount')
),
typed_lines AS (
    SELECT file_name, file_month, revision, f,
           {timestamp_sql("f[1]")} AS pickup_at, {timestamp_sql("f[2]")} AS dropoff_at,
           {integer_sql("f[3]", 9)} AS passenger_count, {amount_sql("f[4]")} AS trip_distance,
           {integer_sql("f[5]", 18)} AS pulocationid, {integer_sql("f[6]", 18)} AS dolocationid,
           {integer_sql("f[7]", 9)} AS payment_type,
           {amount_sql("f[8]")} AS fare_amount, {amount_sql("f[9]")} AS tip_amount
    FROM (SELECT *, CASE WHEN len(fields) = 9 THEN fields END AS f FROM split_lines)
),
parsed AS (
    SELECT *,
           CASE WHEN f IS NULL THEN 'bad_shape'
                WHEN len(list_filter(f, lambda field: field <> '')) > list_count([
                    pickup_at::VARCHAR, dropoff_at::VARCHAR, passenger_count::VARCHAR,
                    trip_distance::VARCHAR, pulocationid::VARCHAR, dolocationid::VARCHAR,
                    payment_type::VARCHAR, fare_amount::VARCHAR, tip_amount::VARCHAR
                ]) THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM typed_lines
)"""

LEDGER = f"""
blocks AS (
    SELECT *, DATE '1970-01-01' + (block_timestamp // 86400)::INTEGER AS block_date
    FROM (
        SELECT block_hash, parent_hash, miner,
               {integer_sql("block_size", 18)} AS block_size,
               {integer_sql("block_timestamp", 10)} AS block_timestamp,
               {integer_sql("transaction_count", 9)} AS transaction_count
        FROM ledger_blocks
    )
),
txs AS (
    SELECT *, gas * gas_price AS fee
    FROM (
        SELECT tx_hash, block_hash, block_number, from_address, to_address,
               {integer_sql("transaction_index", 9)} AS transaction_index,
               {integer_sql("tx_value", 28)} AS tx_value,
               {integer_sql("gas", 18)} AS gas,
               {integer_sql("gas_price", 20)} AS gas_price
        FROM ledger_transactions
    )
),
one_block AS (SELECT DISTINCT * FROM blocks),
one_tx AS (SELECT DISTINCT * FROM txs),
confirmed AS (SELECT * FROM one_tx JOIN one_block USING (block_hash))"""

RECORDS = f"""
pieces AS (
    SELECT line_id, received_at, unnest(texts) AS record_text,
           (generate_subscripts(texts, 1) - 1)::INTEGER AS record_no
    FROM (SELECT *, string_split(line_text, ' ') AS texts FROM access_lines)
),
records AS (
    SELECT line_id, record_no, received_at, record_text,
           f[1] AS idx, f[2] AS hostname, f[3] AS request_time, f[4] AS method, f[5] AS resource,
           f[6] AS responsecode, f[7] AS bytes, len(f) AS field_count,
           {integer_sql("f[3]", 10)} AS request_seconds, {integer_sql("f[7]", 18)} AS reply_bytes
    FROM (SELECT *, string_split(record_text, ',') AS f FROM pieces)
)"""

WINDOWED_RECORDS = f"""{RECORDS},
windowed AS (
    SELECT *, window_start + INTERVAL 60 SECOND AS window_end
    FROM (
        SELECT *, unnest([half, half - INTERVAL 30 SECOND]) AS window_start
        FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, received_at) AS half FROM records)
    )
)"""
