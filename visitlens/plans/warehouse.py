"""Loading the warehouse tables and writing date-partitioned copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.filters import dedupe_actions
from visitlens.sources import schemas
from visitlens.sources.sinks import date_folder_counts, replace_table, write_date_partitioned
from visitlens.sources.tables import read_table, table_path

WAREHOUSE_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")


def load_warehouse(
    spark: SparkSession,
    database: str,
    source_dir: str,
    location: str | None = None,
    tables=WAREHOUSE_TABLES,
) -> DataFrame:
    """Replace the warehouse tables from raw Parquet files, then count each table read back.

    Every file is bound to its declared schema before anything is replaced,
    so a missing or incompatible column fails the job with the old tables
    intact.  Rows are copied as they are: no filtering or deduplication.
    """
    frames = {name: read_table(spark, table_path(source_dir, name), schemas.TABLES[name], name) for name in tables}
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name, df in frames.items():
        replace_table(df, database, name)
    counts = None
    for name in tables:
        c = spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def write_actions_by_date(actions: DataFrame, path: str) -> DataFrame:
    """Write distinct actions under y=/m=/dt= folders of their action time; count each folder read back."""
    distinct = dedupe_actions(actions)
    write_date_partitioned(distinct, "action_time", path)
    return date_folder_counts(actions.sparkSession, path, distinct.schema)
