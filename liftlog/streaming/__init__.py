"""Structured Streaming jobs that keep the published tables current as files land.

Each job reads a source as a stream and merges every micro-batch into its table
with ``foreachBatch``. The merge is idempotent: replaying a batch after a crash
(Structured Streaming re-runs the last uncommitted batch) writes the same
result, so together with the checkpoint every input is applied exactly once.
"""
