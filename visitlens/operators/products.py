"""Products: rankings per sales area, baskets and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.actions import ORDER, action_kind, id_tokens, is_click
from visitlens.operators.filters import dedupe_actions

LONG_BASKET = 256
"""Baskets with more products are cut into parts of this many before their pairs are formed."""


def regional_product_report(actions: DataFrame, products: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked products of each sales area, with their clicks in each of its cities.

    Clicks are counted per product and city first; only these counts meet the
    dimensions.  An area's total and its city details come from one aggregate,
    so they always add up.  Ties go to the smaller product id.
    """
    clicks = dedupe_actions(actions.where(is_click()), "click_product_id", "city_id")
    counts = clicks.groupBy(F.col("click_product_id").alias("product_id"), "city_id").agg(F.count(F.lit(1)).alias("city_clicks"))
    per_area = (
        counts.join(cities.select("city_id", "city_name", "area"), "city_id")
        .groupBy("area", "product_id")
        .agg(F.sum("city_clicks").alias("area_clicks"), F.collect_list(F.struct("city_id", "city_name", "city_clicks")).alias("cities"))
        .join(products.select("product_id", "product_name"), "product_id")
    )
    order = Window.partitionBy("area").orderBy(F.desc("area_clicks"), "product_id")
    top = per_area.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("area", "rank", "product_id", "product_name", "area_clicks", F.inline("cities")).withColumn(
        "city_share", F.col("city_clicks") / F.col("area_clicks"))


def order_baskets(actions: DataFrame) -> DataFrame:
    """The distinct products (as text, in order) of every order that lists any."""
    orders = dedupe_actions(actions.where(action_kind() == ORDER), "order_product_ids")
    return orders.select("action_id", F.array_sort(F.array_distinct(id_tokens(F.col("order_product_ids")))).alias("products")).where(
        F.size("products") > 0)


def _pairs(baskets: DataFrame) -> DataFrame:
    """Every pair of different ``products`` of a basket once, in their order."""
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    return first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))


def products_ordered_together(actions: DataFrame, long_basket: int = LONG_BASKET) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    Pairs form inside a basket and are counted before the shuffle.  A very long
    basket has too many pairs for one task: it is cut into parts, each pair of
    parts is dealt to a task of its own, and no pair is left out.
    """
    baskets = order_baskets(actions)
    size = F.size("products")
    starts = F.sequence(F.lit(1), size, F.lit(long_basket))
    long = baskets.where(size > long_basket).select("action_id", "products", F.explode(starts).alias("i"))
    parts = long.select("action_id", "i", F.explode(F.filter(starts, lambda s: s >= F.col("i"))).alias("j"),
                        F.slice("products", F.col("i"), F.lit(long_basket)).alias("part"), "products")
    parts = parts.withColumn("products", F.slice("products", F.col("j"), F.lit(long_basket))).repartition("action_id", "i", "j")
    within = _pairs(baskets.where(size <= long_basket).select("products").unionByName(parts.where(F.col("i") == F.col("j")).select("products")))
    across = parts.where(F.col("i") < F.col("j")).select("products", F.explode("part").alias("product_a")).select(
        "product_a", F.explode("products").alias("product_b"))
    together = within.unionByName(across).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))

    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (
        together.join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )
