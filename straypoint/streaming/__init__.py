"""Structured Streaming versions of the ingest, monitoring and scoring jobs.

Every job reads landed Parquet files with ``readStream`` and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off.
Outputs are written by ``foreachBatch`` into folders keyed by the micro-batch
id; a micro-batch replayed after a failure overwrites its own folder, so
nothing is lost or counted twice.  Aggregating jobs keep their running state
in Spark's state store and publish the complete aggregate each micro-batch.
"""
