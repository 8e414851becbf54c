"""The change-message stream.

A broker topic would be read with `readStream.format("kafka")`; here the messages arrive
as Parquet files with the broker's columns (topic, partition, offset, key, value,
timestamp) in a folder, read as a file stream. Files are taken oldest first, and a run
with no stored position starts from the earliest file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore import schemas
from lakeshore.sources.lake import is_folder
from lakeshore.sources.tables import SOURCE_NAMES, source_path


def message_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Messages in `folder` (files matching `file_pattern`) as a streaming DataFrame."""
    reader = spark.readStream.format("parquet").schema(schemas.MESSAGES).option("latestFirst", "false")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def source_message_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The change messages of a source folder as a stream, from one file or a folder of files."""
    path = source_path(source_dir, "messages")
    if is_folder(spark, path):
        return message_stream(spark, path, files_per_batch=files_per_batch)
    return message_stream(spark, source_dir, f"{SOURCE_NAMES['messages']}.parquet", files_per_batch)


def messages_of(spark: SparkSession, source_dir: str, messages_dir: str | None,
                files_per_batch: int | None) -> DataFrame:
    """The message stream: every file of `messages_dir` when given, else the source
    folder's change messages."""
    if messages_dir:
        return message_stream(spark, messages_dir, None, files_per_batch)
    return source_message_stream(spark, source_dir, files_per_batch)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
