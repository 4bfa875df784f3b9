"""Product recommendations learned from clicks, orders and payments.

Interactions are summed per (user, product) and factorised as implicit
feedback (alternating least squares).  Scores of all users and products are
formed block by block, and only the best products of a user leave a block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.actions import CLICK, ORDER, PAY, action_kind, id_tokens
from visitlens.operators.filters import dedupe_actions
from visitlens.session import checkpointed, shared_work_dir, shuffle_partitions
from visitlens.sources.tables import numbered_table


@dataclass(frozen=True)
class Training:
    """Weights of the kinds of interaction and the settings of the factorisation."""

    click: float = 1.0
    order: float = 3.0
    pay: float = 5.0
    rank: int = 16
    iterations: int = 8
    regularisation: float = 0.1
    alpha: float = 10.0
    seed: int = 7


def interactions(actions: DataFrame, products: DataFrame, weights: Training = Training()) -> DataFrame:
    """The summed weight of each user's interactions with each product of the product table.

    Redelivered copies count once, and so does a product listed twice in one
    order or payment.
    """
    kind = action_kind()
    acts = dedupe_actions(actions.where(kind.isNotNull()), "user_id", "click_category_id", "click_product_id", "order_category_ids",
                          "order_product_ids", "pay_category_ids", "pay_product_ids")
    listed = F.when(kind == ORDER, F.col("order_product_ids")).when(kind == PAY, F.col("pay_product_ids"))
    ids = F.when(kind == CLICK, F.array("click_product_id")).otherwise(
        F.array_distinct(F.transform(id_tokens(listed), lambda t: t.try_cast("bigint"))))
    weight = F.when(kind == CLICK, weights.click).when(kind == ORDER, weights.order).otherwise(weights.pay)
    touched = acts.select("user_id", weight.alias("weight"), F.explode(ids).alias("product_id"))
    apart = touched.repartition(shuffle_partitions(actions.sparkSession), "user_id", "product_id")  # nearly as many rows as actions
    summed = apart.groupBy("user_id", "product_id").agg(F.sum("weight").alias("weight"))
    return summed.join(products.select("product_id").distinct(), "product_id", "left_semi").select("user_id", "product_id", "weight")


def recommend(users: DataFrame, seen: DataFrame, k: int = 10, training: Training = Training()) -> DataFrame:
    """The ``k`` products that suit each user best: user_id, rank, product_id, score and personal.

    ``seen`` are interactions.  Users without any get the products with the
    highest total weight, all with the same order, and ``personal`` is false; their scores are shares of that weight.
    Without any interactions there is nothing to recommend and the result is empty.
    """
    shared_work_dir(users.sparkSession)  # the factorisation checkpoints there every few iterations
    seen = checkpointed(seen)
    totals = seen.groupBy("product_id").agg(F.sum("weight").alias("weight"))
    popular = [(r.product_id, r.weight) for r in totals.orderBy(F.desc("weight"), "product_id").limit(k).collect()]
    if not popular:
        return users.sparkSession.createDataFrame([], "user_id bigint, rank int, product_id bigint, score double, personal boolean")
    whole = totals.agg(F.sum("weight")).first()[0]

    # The factorisation takes 32-bit ids, so users and products are numbered.
    numbers = {c: checkpointed(numbered_table(seen.select(c).distinct())).withColumn("position", F.col("position").cast("int")) for c in ("user_id", "product_id")}
    rated = seen.join(numbers["user_id"].withColumnRenamed("position", "user"), "user_id").join(
        numbers["product_id"].withColumnRenamed("position", "item"), "product_id")
    als = ALS(userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=training.rank, maxIter=training.iterations,
              regParam=training.regularisation, alpha=training.alpha, seed=training.seed, coldStartStrategy="drop")
    best = als.fit(rated.select("user", "item", F.col("weight").cast("float"))).recommendForAllUsers(k)
    scored = best.select("user", F.inline("recommendations")).join(numbers["product_id"].withColumnRenamed("position", "item"), "item")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    personal = scored.join(numbers["user_id"].withColumnRenamed("position", "user"), "user").select(
        "user_id", F.col("rating").cast("double").alias("score"), "product_id").select(
        "user_id", F.row_number().over(order).alias("rank"), "product_id", "score", F.lit(True).alias("personal"))

    same = F.array(*[F.struct(F.lit(n).alias("rank"), F.lit(p).cast("bigint").alias("product_id"), F.lit(w / whole).alias("score"))
                     for n, (p, w) in enumerate(popular, 1)])
    new = users.select("user_id").distinct().join(numbers["user_id"], "user_id", "left_anti")
    return personal.unionByName(new.select("user_id", F.inline(same), F.lit(False).alias("personal")))


def recommend_products(actions: DataFrame, products: DataFrame, k: int = 10, training: Training = Training()) -> DataFrame:
    """``k`` products for every user of the action table, with their names."""
    found = recommend(actions.select("user_id"), interactions(actions, products, training), k, training)
    names = products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    return found.join(names, "product_id").select("user_id", "rank", "product_id", "product_name", "score", "personal")
