"""Writers: report tables (JDBC, catalog or Parquet), managed tables, date folders, Kafka."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.functions.dates import partition_path, with_date_partitions


class ReportSink(Protocol):
    """Appends the rows of one report run to a named result table."""

    def append(self, df: DataFrame, table: str) -> None: ...


class JdbcSink:
    """Appends through JDBC; a report is written from one partition, so one transaction.

    Columns are matched by name.  Write errors propagate and fail the run.
    """

    def __init__(self, url: str, properties: dict[str, str] | None = None, batchsize: int = 1000):
        self.url = url
        self.properties = dict(properties or {})
        self.batchsize = batchsize

    def append(self, df: DataFrame, table: str) -> None:
        props = {"batchsize": str(self.batchsize), **self.properties}
        df.repartition(1).write.jdbc(self.url, table, mode="append", properties=props)


class TableSink:
    """Appends to managed tables of a catalog database."""

    def __init__(self, database: str):
        self.database = database

    def append(self, df: DataFrame, table: str) -> None:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        df.write.mode("append").saveAsTable(f"`{self.database}`.`{table}`")


class ParquetSink:
    """Appends Parquet files under ``<root>/<table>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(f"{self.root}/{table}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self.root}/{table}")


def replace_table(df: DataFrame, database: str, table: str) -> None:
    """Drop and recreate a managed table with exactly the rows of ``df``."""
    df.write.mode("overwrite").saveAsTable(f"`{database}`.`{table}`")


def write_date_partitioned(df: DataFrame, ts: str, path: str) -> None:
    """Columnar files under ``y=<yyyy>/m=<yyyy-MM>/dt=<yyyy-MM-dd>`` folders of ``ts``.

    Rows are range-partitioned by (folder, ``ts``): the sampled ranges give
    every writer task a similar share, a busy day is split across several
    tasks instead of landing in one, and each task writes a contiguous slice
    of one or two folders, so folders get few files.
    """
    parts = with_date_partitions(df, ts)
    (
        parts.repartitionByRange("y", "m", "dt", ts)
        .write.mode("overwrite")
        .partitionBy("y", "m", "dt")
        .parquet(path)
    )


def date_folder_counts(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows per written folder, read back with an explicit schema (folders stay text)."""
    full = T.StructType(list(schema.fields) + [T.StructField(c, T.StringType()) for c in ("y", "m", "dt")])
    back = spark.read.schema(full).parquet(path)
    return back.groupBy("y", "m", "dt").agg(F.count(F.lit(1)).alias("row_count")).select(
        "y", "m", "dt", partition_path(F.col("y"), F.col("m"), F.col("dt")).alias("path"), "row_count"
    )


def write_kafka_lines(df: DataFrame, brokers: str, topic: str, column: str = "line") -> None:
    """Publish unkeyed text lines to a Kafka topic (needs the Kafka connector on the classpath)."""
    (
        df.select(F.col(column).cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )
