"""Streaming versions of the readings, alert and monitoring jobs.

Each job reads arriving files with Structured Streaming and keeps its
progress in a checkpoint. Results are written by ``foreachBatch`` functions
whose writes are idempotent per micro-batch (a partition overwrite, or a
ledger partition keyed by the batch id), so a batch replayed after a restart
replaces what it wrote before instead of adding to it.
"""
