"""Incremental jobs on Structured Streaming: run progress, bag votes and image ingest.

Every job takes a streaming DataFrame (the caller chooses the source and
its trigger limits) and a folder on shared storage for its checkpoint and
output tables.  Output tables are versioned by micro-batch id: a batch
whose output is already committed is skipped when Spark replays it after a
restart, so output is exactly-once together with the checkpointed offsets
and state.
"""
