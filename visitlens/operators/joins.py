"""Joins with the user, city and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.filters import dedupe_actions


def join_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Inner equi-join on ``user_id``: repeated actions and repeated user rows both multiply.

    No broadcast hint: the user dimension grows with the business, so the
    strategy is left to AQE's runtime size check.
    """
    return actions.join(users, "user_id", "inner")


def actions_with_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    return join_users(actions, users).select(
        "action_id", "session_id", "user_id", "date", "age", "professional", "gender"
    )


NO_PRODUCT_PARTS = 1000
"""Parts into which rows without a clicked product are dealt; they can be a third of a table."""


def join_products(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Left lookup on ``click_product_id``, with rows that clicked no product (-1 or NULL) spread over many tasks."""
    none = F.coalesce(F.col("click_product_id") == -1, F.lit(True))
    part = F.when(none, F.coalesce(F.pmod("action_id", F.lit(NO_PRODUCT_PARTS)), F.lit(0))).otherwise(0).cast("int")
    parts = F.when(F.col("click_product_id") == -1, F.sequence(F.lit(0), F.lit(NO_PRODUCT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    spread = products.withColumn("_part", F.explode(parts))
    return actions.withColumn("_part", part).join(spread, ["click_product_id", "_part"], "left").drop("_part")


def lookup_dimensions(actions: DataFrame, cities: DataFrame, products: DataFrame, area: str, seller: str) -> DataFrame:
    """Left lookups whose conditions restrict only the dimension rows, never the actions."""
    acts = dedupe_actions(actions, "city_id", "click_product_id")
    city = cities.where(F.col("area") == F.lit(area)).select("city_id", "city_name", "area")
    prod = (
        products.where(F.col("extend_info") == F.lit(seller))
        .select(F.col("product_id").alias("click_product_id"), "product_name", "extend_info")
    )
    return (
        join_products(acts.join(city, "city_id", "left"), prod)
        .select("action_id", "city_id", "city_name", "area", "click_product_id", "product_name", "extend_info")
    )
