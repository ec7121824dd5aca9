"""DataFrame transformations for reporting on a ledger's typed blocks and transactions.

Exports contain duplicate rows. The deduplication key is `block_hash` for blocks and
(`block_hash`, `tx_hash`) for transactions. Each function documents how it handles duplicates.
"""
