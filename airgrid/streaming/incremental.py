"""Incremental reads of the stored readings table as a stream of file batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.sources.tables import READINGS_SCHEMA, conform_measures, read_parquet
from airgrid.streaming.files import FILES_PER_BATCH, stream_parquet


def incremental_readings(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Copy new readings files from ``source`` into ``sink`` in bounded batches.

    Each micro-batch takes at most ``max_files_per_trigger`` files, turns NaN
    measures into NULL and appends to a Parquet file sink.  The checkpoint
    records which files are done and the sink's commit log records which
    output files are complete, so a stopped run restarted on the same
    checkpoint neither loses nor repeats a row.  The run processes what is
    available now and stops; the returned frame reads the committed sink.
    """
    stream = conform_measures(stream_parquet(spark, source, READINGS_SCHEMA, max_files_per_trigger))
    query = (stream.writeStream.format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_parquet(spark, sink, READINGS_SCHEMA)
