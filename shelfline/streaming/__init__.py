"""Structured Streaming jobs.

Each job reads a table's files as a stream and hands every micro-batch to a
``foreachBatch`` writer. The writers are idempotent per batch id (a replayed
batch overwrites its own output), so together with the query checkpoint a
restart neither loses nor doubles rows.
"""
