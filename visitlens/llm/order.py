"""Positions of rows in a global order, without gathering the rows of a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import new_run_dir


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their 0-based ``place`` among the ``nodes`` rows of their group, in ``order``.

    The first column of ``order`` names the group; null is a group as well.
    Rows are range-partitioned and written in that order once, so a group that
    fills a third of the table is dealt over many tasks.  Only one number for
    each written partition is broadcast.  Nulls come first.  Rows equal in all
    columns of ``order`` take neighbouring places in any order.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "order")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(folder)
    written = spark.read.parquet(folder).withColumn("_part", F.shiftright("_at", 33))
    sizes = written.groupBy("_part").agg(F.count("*").alias("_size"))
    before = F.broadcast(sizes.alias("a").join(F.broadcast(sizes.alias("b")), F.col("b._part") < F.col("a._part"), "left")
                         .groupBy(F.col("a._part").alias("_part")).agg(F.coalesce(F.sum("b._size"), F.lit(0)).alias("_before")))
    numbered = written.join(before, "_part").withColumn("place", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
    groups = numbered.groupBy(F.col(order[0]).alias("_group")).agg(F.min("place").alias("_first"), F.count("*").alias("nodes"))
    return numbered.join(groups, F.col(order[0]).eqNullSafe(F.col("_group"))).select(
        *rows.columns, (F.col("place") - F.col("_first")).alias("place"), "nodes")
