"""The raw event log as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.sources.events import RAW_EVENT_SCHEMA


def event_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the raw log, one file or the files of ``folder`` matching ``pattern``, oldest first, as all-string rows."""
    reader = (
        spark.readStream.schema(RAW_EVENT_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("latestFirst", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
