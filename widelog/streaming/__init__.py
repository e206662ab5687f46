"""Structured Streaming jobs over landed log records and a growing log table.

Every job keeps a checkpoint, so a restart resumes where the last committed micro-batch
ended: file sinks are exactly-once through their commit log, and ``foreachBatch`` writers
replace the output of their own batch id, so a replayed batch overwrites rather than adds.
"""
