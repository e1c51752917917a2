"""Structured Streaming jobs.

Every job runs its per-batch work in ``foreachBatch`` and writes each batch's output to a
partition named by its batch id with dynamic partition overwrite, so a batch that Spark
re-runs after a failure replaces its own output instead of adding to it.  Progress lives in
the query checkpoint, so a stopped query resumes where it left off.
"""
