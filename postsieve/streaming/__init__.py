"""Structured Streaming versions of the jobs.

Late data must never be dropped, so there is no watermark and state never expires. Per-key state is held in Spark's
RocksDB state store (see ``state``), where each micro-batch reads and writes only its own keys. Jobs that query across
keys use tables on shared storage instead.

Every job implements an idempotent ``apply(batch_df, batch_id)``. A micro-batch replayed after a failure sees the state
and tables as they were before its first attempt, and repeated writes have no effect, so no row is lost or duplicated.
"""
