"""Streaming jobs that incrementally update fact and aggregate tables from payments and rentals.

Duplicates and corrections can arrive years late, so no watermark could bound the state these jobs need. They store
it in Parquet ledgers in the warehouse rather than in Spark's state store, and commit each micro-batch's ledger rows
and results atomically. Late data is never dropped.
"""
