"""Readers that bind stored columns to the declared schemas by name.

A stored column may be narrower than declared (``int`` where ``bigint`` is
declared) and is widened; anything else that does not fit, or a missing
column, fails the read before any work is done.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.session import checkpointed
from visitlens.sources import schemas

# Widening casts accepted when binding a stored column to a declared type.
_WIDENS_TO = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType),
}


class SchemaMismatch(ValueError):
    """A stored table does not provide a declared column with a usable type."""


def bind_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns by name, widening types where safe."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
            continue
        have = stored[field.name]
        accepted = _WIDENS_TO.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(have, accepted):
            problems.append(f"column {field.name} is {have.simpleString()}, declared {field.dataType.simpleString()}")
            continue
        c = F.col(field.name)
        cols.append(c if have == field.dataType else c.cast(field.dataType).alias(field.name))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str | None = None) -> DataFrame:
    """Read a Parquet table and bind it to ``schema`` by column name."""
    return bind_schema(spark.read.parquet(path), schema, name or path)


def parse_day(c: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; text that does not parse becomes NULL.

    ``try_cast`` alone would also take blanks and shorter forms.
    """
    return F.when(c.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), c.try_cast("date"))


def parse_time(c: Column) -> Column:
    """Zoneless ``yyyy-MM-dd HH:mm:ss`` text to a timestamp (UTC session); else NULL."""
    return F.when(c.rlike(r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), c.try_cast("timestamp"))


def type_visit_actions(raw: DataFrame) -> DataFrame:
    """Parse the stored ``date`` and ``action_time`` text; keep the rest as is."""
    return raw.withColumns(
        {"date": parse_day(F.col("date")), "action_time": parse_time(F.col("action_time"))}
    )


def numbered_table(df: DataFrame) -> DataFrame:
    """All rows in the order of their columns, with their ``position`` from 1.

    Rows are range-partitioned and sorted; each partition then starts where the
    ones before it end, so no task sees the whole table.  Sorted rows and ends
    are stored: reading the first rows of the result reads no others.
    """
    order = [F.col(c) for c in df.columns]
    rows = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = checkpointed(rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    position = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(F.broadcast(offsets), part == F.col("_part")).select(position.alias("position"), *df.columns)


def preview_table(spark: SparkSession, name: str, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a catalog table, by ``order_by`` when given (a top-n, not a full sort)."""
    df = spark.table(name)
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


class Warehouse:
    """The input tables of one data set, stored as ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLES[name], name)

    def visit_actions(self, start_date: str | date | None = None, end_date: str | date | None = None) -> DataFrame:
        """Visit actions with ``date`` and ``action_time`` typed.

        Days are stored as text that sorts like dates, so bounds given here
        reach the scan and skip row groups.  They only narrow what is read:
        text that is no date may remain, and ``filter_dates`` decides.
        """
        raw = self.raw("user_visit_action")
        low, high = (str(d or "").strip() for d in (start_date, end_date))
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", low):
            raw = raw.where(F.col("date") >= low)
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", high):
            raw = raw.where(F.col("date") <= high)
        return type_visit_actions(raw)

    def users(self) -> DataFrame:
        return self.raw("user_info")

    def products(self) -> DataFrame:
        return self.raw("product_info")

    def cities(self) -> DataFrame:
        return self.raw("city_info")

    def ads_log(self) -> DataFrame:
        return self.raw("ads_log")

    def click_totals(self) -> DataFrame:
        return self.raw("ad_click_totals")

    def blacklist(self) -> DataFrame:
        return self.raw("ad_blacklist")

    def text_lines(self) -> DataFrame:
        return self.raw("text_lines")

    def task_conditions(self) -> DataFrame:
        return self.raw("task_conditions")
