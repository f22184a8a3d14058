"""Structured Streaming jobs that keep the raw stores and reports current as calls land.

Each job reads landing files as a stream and applies, per micro-batch, the same
load mode as the batch jobs (``foreachBatch``). State lives in the versioned
tables, not in a state store: a micro-batch with id ``b`` reads versions below
``b + 1`` and writes version ``b + 1``, so a replay after a failure rewrites the
same version with the same rows, and a job never writes the folder it reads.
Order comes from ``(poll_id, seq)``, so batching and late calls do not change
the result.
"""
