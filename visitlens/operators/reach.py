"""How many different users each category reaches in any period, from stored daily sketches.

A sketch of a day and category takes a few kilobytes, whatever the number of
clicks.  Sketches merge, and a user in several of them counts once, so a
period is answered from its days' sketches without reading an action again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.actions import is_click

PRECISION = 13
"""Base-2 logarithm of a sketch's registers: a standard error of about 1 %."""


def daily_sketches(actions: DataFrame) -> DataFrame:
    """One sketch of the clicking users for each day and category."""
    return actions.where(is_click() & F.col("date").isNotNull()).groupBy(F.col("date").alias("day"), "click_category_id").agg(
        F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("users"))


def store_days(actions: DataFrame, folder: str) -> None:
    """Stores the sketches of the days in ``actions``, which must hold these days whole; other stored days stay."""
    daily_sketches(actions).repartition("day").write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(folder)


def category_reach(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Estimated users per category in the ``days`` days that end with each stored day."""
    stored = spark.read.schema("click_category_id bigint, users binary, day date").parquet(folder)
    counted = stored.select("click_category_id", "users", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"))
    return counted.join(stored.select("day").distinct(), "day").groupBy("day", "click_category_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("approx_users"))
