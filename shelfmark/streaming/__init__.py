"""Structured Streaming forms of the ingestion jobs.

Each job reads a landing folder as a file stream, keeps its progress in a
checkpoint, and applies every micro-batch with ``foreachBatch``; the batch
is persisted for the handler so its files are read once. Batch
handlers are idempotent -- newest-wins upserts, history steps that ignore
versions they have seen, appends guarded by key -- so a micro-batch replayed
after a failure or restart changes nothing.
"""
