"""Starting a streaming job over a topic table and waiting for it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_stream, table_path


def topic_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream over a topic table: a folder of Parquet files, or a single Parquet file
    (read through a one-file glob, since a file stream watches folders)."""
    if os.path.isfile(path):
        path = path[:-1] + f"[{path[-1]}]"
    return read_stream(spark, path, schema, max_files_per_trigger)


def table_stream(spark: SparkSession, base: str, name: str, schema, max_files_per_trigger: int | None = None):
    return topic_stream(spark, table_path(base, name), schema, max_files_per_trigger)


def run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
                processing_time: str | None = None):
    """Run ``handler(batch_df, batch_id)`` for each micro-batch.

    With ``available_now`` the query processes what is there and stops (returned
    after it finished); otherwise it keeps running on ``processing_time`` and the
    running query is returned.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "10 seconds").start()
