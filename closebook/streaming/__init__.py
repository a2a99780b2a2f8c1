"""Structured Streaming versions of the close: ingest, live reports, late postings and change feeds.

Every stream checkpoints under a folder the caller gives (jobs use the shared
folder named by ``spark.checkpoint.dir``), so a stop and restart resumes where
it left off. Append-only outputs use Spark's file sink, which commits each
micro-batch exactly once; live reports use ``foreachBatch`` to overwrite the
report table with the complete result of each batch, which is idempotent when
a batch is replayed.
"""
