"""Data quality: redelivered rows, dimension mismatches and duplicate users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.actions import is_click
from visitlens.operators.filters import dedupe_actions
from visitlens.operators.joins import join_products
from visitlens.sources.schemas import LIST_COLUMNS

REASONS = ["unknown_user", "unknown_city", "unknown_product", "null_click_id", "bad_list", "date_mismatch"]


def _bad_list(c: str):
    col = F.col(c)
    return col.isNotNull() & ((col == "") | F.array_contains(F.split(col, ",", -1), ""))


def action_problems(actions: DataFrame, users: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct actions with an array of the reasons they fail (empty when valid).

    The dimension checks are left joins against distinct keys; AQE broadcasts
    a key set when it is measured small and shuffles it otherwise.
    """
    acts = dedupe_actions(actions, keep_near=True)
    uk = users.select("user_id").distinct().withColumn("_user_ok", F.lit(True))
    ck = cities.select("city_id").distinct().withColumn("_city_ok", F.lit(True))
    pk = (
        products.select(F.col("product_id").alias("click_product_id")).distinct()
        .withColumn("_product_ok", F.lit(True))
    )
    joined = join_products(acts.join(uk, "user_id", "left").join(ck, "city_id", "left"), pk)
    bad_list = F.lit(False)
    for c in LIST_COLUMNS:
        bad_list = bad_list | _bad_list(c)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_user_ok").isNull(), F.lit("unknown_user")),
            F.when(F.col("_city_ok").isNull(), F.lit("unknown_city")),
            F.when(is_click() & F.col("_product_ok").isNull(), F.lit("unknown_product")),
            F.when(
                F.col("click_category_id").isNull() | F.col("click_product_id").isNull(), F.lit("null_click_id")
            ),
            F.when(bad_list, F.lit("bad_list")),
            F.when(
                ~F.coalesce(F.col("date") == F.to_date(F.col("action_time")), F.lit(False)), F.lit("date_mismatch")
            ),
        )
    )
    return joined.withColumn("reasons", reasons).drop("_user_ok", "_city_ok", "_product_ok")


def validate_visit_actions(actions: DataFrame, users: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (action_id, reason) that applies; valid actions have none."""
    return action_problems(actions, users, cities, products).select(
        "action_id", F.explode("reasons").alias("reason")
    )


def duplicate_user_report(users: DataFrame) -> DataFrame:
    """Users with two or more rows, how many distinct versions, and whether they disagree."""
    row = F.struct(*[F.col(c) for c in users.columns])
    return (
        users.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(row).alias("versions"))
        .where(F.col("row_count") >= 2)
        .select("user_id", "row_count", "versions", (F.col("versions") > 1).alias("conflicting"))
    )


def explode_id_lists(actions: DataFrame) -> DataFrame:
    """One row per non-empty token of each filled list column of each distinct action."""
    acts = dedupe_actions(actions, *LIST_COLUMNS)
    stacked = F.array(
        *[F.struct(F.lit(c).alias("list_column"), F.col(c).alias("ids")) for c in LIST_COLUMNS]
    )
    return (
        acts.select("action_id", F.inline(stacked))
        .where(F.col("ids").isNotNull())
        .select("action_id", "list_column", F.explode(F.split("ids", ",", -1)).alias("token"))
        .where(F.col("token") != "")
    )
