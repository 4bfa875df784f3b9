"""Streaming readers with the fixed record schemas of the log and the text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.sources import schemas


def file_stream(
    spark: SparkSession,
    folder: str,
    schema,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of ``folder`` matching ``pattern``, as they appear (oldest first)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def ads_log_stream(spark: SparkSession, folder: str, pattern: str = "ads_log*.parquet", **kw) -> DataFrame:
    """The ad-click log delivered as Parquet files: log_partition, log_offset, arrival_ts, value."""
    return file_stream(spark, folder, schemas.ADS_LOG, pattern, **kw)


def text_lines_stream(spark: SparkSession, folder: str, pattern: str = "text_lines*.parquet", **kw) -> DataFrame:
    return file_stream(spark, folder, schemas.TEXT_LINES, pattern, **kw)


def kafka_ads_log_stream(
    spark: SparkSession, brokers: str, topics: str, starting_offsets: str = "latest"
) -> DataFrame:
    """The ad-click log straight from Kafka (needs the Kafka connector on the classpath).

    Starts at the latest offset when the query has no checkpoint yet; keys and
    values are read as text, and partition, offset and broker timestamp map
    to the log's record fields.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def preview_stream(df: DataFrame, n: int = 10, trigger: dict | None = None, checkpoint: str | None = None):
    """Print the first ``n`` records of every micro-batch to the console, for operators."""
    writer = df.writeStream.format("console").option("numRows", n).option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()
