"""Recommendations, on tastes made up for the tests."""

import random

from pyspark.sql import functions as F

from tests.builders import actions
from visitlens.operators import recommend
from visitlens.sources import schemas

DAY = "2025-06-03 10:00:00"


def product_table(spark, n):
    return spark.createDataFrame([(p, f"p{p}", None) for p in range(n)], schemas.PRODUCT_INFO)


def test_held_out_interactions_are_found_more_often_than_by_popularity(spark):
    rng = random.Random(3)
    seen, held_out = [], {}
    for user in range(300):
        taste = user % 6
        liked = rng.sample([p for p in range(120) if p % 6 == taste], 9) + [rng.randrange(120)]
        held_out[user * 10**10] = liked[0]
        seen += [(user * 10**10, p, 1.0 + (p < 12)) for p in liked[1:] if p != liked[0]]
    table = spark.createDataFrame(seen, "user_id bigint, product_id bigint, weight double")
    found = recommend.recommend(table, table, k=20).collect()
    hits = {r.user_id for r in found if held_out[r.user_id] == r.product_id}
    top = [r.product_id for r in table.groupBy("product_id").agg(F.sum("weight").alias("w")).orderBy(F.desc("w")).limit(20).collect()]
    by_popularity = sum(p in top for p in held_out.values())
    assert len(hits) > 1.5 * by_popularity and len(found) == 300 * 20 and all(r.personal for r in found)


def test_interactions_and_new_users(spark):
    rows = [dict(action_id=1, user_id=1, click_category_id=2, click_product_id=3), dict(action_id=2, user_id=1, order_category_ids="1", order_product_ids="3,,3,4x,99"),
            dict(action_id=3, user_id=2, pay_category_ids="1", pay_product_ids="5"), dict(action_id=4, user_id=9, search_keyword="lamp"),
            dict(action_id=5, user_id=2, pay_category_ids="1")]
    table = actions(spark, [dict(r, session_id="s", action_time=DAY) for r in rows + rows[:1]])
    goods = product_table(spark, 10)
    assert sorted(map(tuple, recommend.interactions(table, goods).collect())) == [(1, 3, 4.0), (2, 5, 5.0)]
    found = recommend.recommend_products(table, goods, k=2).collect()
    assert [(r["rank"], r.product_id, r.product_name, r.score) for r in sorted(found) if r.user_id == 9] == [(1, 5, "p5", 5 / 9), (2, 3, "p3", 4 / 9)]
    assert {r.user_id for r in found if r.personal} == {1, 2}
    assert recommend.recommend_products(table.where("user_id = 9"), goods).count() == 0
