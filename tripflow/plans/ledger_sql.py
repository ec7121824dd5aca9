"""DuckDB reference SQL for the queries in `plans.ledger`."""

from tripflow.plans.common_sql import LEDGER

LARGEST_BLOCKS = f"""
WITH {LEDGER}
SELECT row_number() OVER (ORDER BY block_size DESC NULLS LAST, block_hash)::INTEGER AS top_rank,
       block_hash, miner, block_size
FROM blocks QUALIFY top_rank <= 10
"""

BLOCK_DATES = f"""
WITH {LEDGER}
SELECT block_hash, block_timestamp, strftime(block_date, '%Y-%m-%d') AS formatted_date FROM blocks
"""

TOP_MINERS_BY_TOTAL_SIZE = f"""
WITH {LEDGER}
SELECT row_number() OVER (ORDER BY sum(block_size) DESC NULLS LAST, miner)::INTEGER AS top_rank,
       miner, count(*) AS block_count, sum(block_size)::BIGINT AS total_size
FROM one_block WHERE miner IS NOT NULL GROUP BY miner QUALIFY top_rank <= 10
"""

TX_BLOCK_JOIN = f"""
WITH {LEDGER}
SELECT tx_hash, block_hash, block_number, transaction_index, from_address, gas,
       gas_price::DECIMAL(38,0) AS gas_price, miner, block_size, block_date
FROM txs JOIN blocks USING (block_hash)
"""

TX_BLOCK_COUNT = """
SELECT
    (SELECT count(*) FROM ledger_transactions JOIN ledger_blocks USING (block_hash)) AS n_lines,
    (SELECT count(*) FROM ledger_transactions ANTI JOIN ledger_blocks USING (block_hash))
        AS unmatched_transactions,
    (SELECT count(*) FROM ledger_blocks ANTI JOIN ledger_transactions USING (block_hash))
        AS unmatched_blocks
"""

DAILY_BLOCKS_SENDERS = f"""
WITH {LEDGER}
SELECT block_date, count(DISTINCT block_number) AS block_count,
       count(DISTINCT from_address) AS unique_senders
FROM confirmed WHERE block_date BETWEEN '2015-09-01' AND '2015-09-30'
GROUP BY block_date ORDER BY block_date
"""

DAILY_FIRST_TX_FEE = f"""
WITH {LEDGER}
SELECT block_date, sum(fee)::DECIMAL(38,0) AS total_transaction_fee
FROM txs JOIN blocks USING (block_hash)
WHERE transaction_index = 0 AND block_date BETWEEN '2015-10-01' AND '2015-10-31'
GROUP BY block_date ORDER BY block_date
"""

MINER_DAILY_FEES = f"""
WITH {LEDGER}
SELECT block_date, miner, count(DISTINCT block_hash) AS block_count,
       count(*) FILTER (tx_hash IS NULL) AS empty_blocks, count(tx_hash) AS tx_count,
       coalesce(sum(fee), 0)::DECIMAL(38,0) AS total_fee,
       block_count / sum(block_count) OVER (PARTITION BY block_date) AS block_share
FROM one_block LEFT JOIN one_tx USING (block_hash)
WHERE block_date IS NOT NULL GROUP BY block_date, miner
"""

DAILY_MINER_CONCENTRATION = f"""
WITH {LEDGER},
miners AS (
    SELECT block_date, count(*) AS n, sum(n) OVER (PARTITION BY block_date) AS total,
           sum(n) OVER (PARTITION BY block_date ORDER BY n DESC, miner) - n AS ahead
    FROM one_block WHERE block_date IS NOT NULL AND miner IS NOT NULL GROUP BY block_date, miner
)
SELECT block_date, sum(n)::BIGINT AS block_count, count(*) AS miner_count,
       count(*) FILTER (2 * ahead <= total) AS majority_miners, max(n / total) AS top_share,
       sum((n / total) ** 2) AS herfindahl
FROM miners GROUP BY block_date
"""

BLOCK_EXPORT_AUDIT = f"""
WITH {LEDGER},
counted AS (
    SELECT b.*, (SELECT count(*) FROM blocks c WHERE c.block_hash = b.block_hash) AS copies,
           (SELECT count(DISTINCT tx_hash) FROM txs t WHERE t.block_hash = b.block_hash) AS found
    FROM one_block b
)
SELECT b.block_hash, b.copies, b.transaction_count AS declared_count, b.found AS found_count,
       b.transaction_count = b.found AS is_complete, p.block_hash IS NOT NULL AS parent_found,
       b.block_timestamp - p.block_timestamp AS seconds_since_parent
FROM counted b LEFT JOIN one_block p ON p.block_hash = b.parent_hash
"""

DAILY_SENDER_GROWTH = f"""
WITH {LEDGER},
active AS (
    SELECT DISTINCT block_date, from_address,
           min(block_date) OVER (PARTITION BY from_address) AS first_date
    FROM confirmed WHERE block_date IS NOT NULL AND from_address IS NOT NULL
)
SELECT block_date, count(*) AS active_senders,
       count(*) FILTER (first_date = block_date) AS new_senders,
       (SELECT count(DISTINCT from_address) FROM active w
        WHERE w.block_date BETWEEN a.block_date - 6 AND a.block_date) AS active_senders_7d
FROM active a GROUP BY block_date
"""

ADDRESS_DAILY_BALANCE = f"""
WITH {LEDGER},
postings AS (
    SELECT to_address AS address, block_date, tx_value AS got, 0 AS gave, 0 AS fee FROM confirmed
    UNION ALL
    SELECT from_address, block_date, 0, tx_value, fee FROM confirmed
),
days AS (
    SELECT address, block_date, coalesce(sum(got), 0)::DECIMAL(38,0) AS received,
           coalesce(sum(gave), 0)::DECIMAL(38,0) AS sent,
           coalesce(sum(fee), 0)::DECIMAL(38,0) AS fees
    FROM postings WHERE address IS NOT NULL AND block_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(received - sent - fees) OVER (PARTITION BY address ORDER BY block_date) AS balance
FROM days
"""

PAYMENT_HOLDING_TIMES = f"""
WITH {LEDGER},
payments AS (
    SELECT tx_hash, block_hash, from_address, to_address, block_timestamp AS paid_at,
           tx_value::DECIMAL(38,0) AS tx_value
    FROM confirmed WHERE from_address <> to_address AND tx_value > 0 AND block_timestamp IS NOT NULL
),
receipts AS (
    SELECT * FROM payments QUALIFY row_number() OVER (
        PARTITION BY to_address, paid_at ORDER BY tx_value DESC, tx_hash, block_hash
    ) = 1
)
SELECT p.tx_hash, p.block_hash, p.from_address, p.tx_value, r.tx_hash AS receipt_tx_hash,
       r.from_address AS receipt_from, r.tx_value AS receipt_value,
       p.paid_at - r.paid_at AS held_seconds
FROM payments p ASOF LEFT JOIN receipts r ON r.to_address = p.from_address AND p.paid_at > r.paid_at
"""
