"""Continuous versions of the jobs, as Structured Streaming queries.

Each job reads a topic table as a stream (new Parquet files in offset order) and
writes through ``foreachBatch``. Every batch writes its output under its batch id,
overwriting what an interrupted earlier attempt of the same batch left, so a batch
replayed after a restart writes nothing twice; Spark's checkpoint records which
batches committed. Jobs whose rules depend on message order (grace periods,
first-copy rules) keep their own small state as one Parquet version per batch in
the same shared folder, read back by the next batch.
"""
