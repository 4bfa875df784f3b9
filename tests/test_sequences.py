"""Causes, patterns, baskets and cohorts against plain simulations of small tables made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from tests.builders import actions, ads_log
from visitlens.operators import ads, products


@pytest.fixture
def many_pieces(spark):
    """Cuts range partitions small, so that a busy key lies in several."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_payments_without_an_earlier_click_belong_to_no_ad(spark):
    log = ads_log(spark, [(0, 0, "2025-06-03 09:00:00", "1748941200000 north Harbin 7 b"), (0, 1, "2025-06-09 09:00:00", "1748941200000 north Harbin 7 a"),
                          (0, 2, "2025-06-03 09:00:00", "1748941200001 north Harbin 7 c"), (0, 3, "2025-06-03 09:00:00", "1748941200000 north Harbin 07 d")])
    pays = [dict(action_id=n, user_id=u, session_id="s", action_time=t, pay_category_ids="1")
            for n, u, t in ((1, 7, "2025-06-03 09:00:00"), (2, 7, "2025-06-03 08:59:59"), (3, 7, "2025-06-04 00:00:00"), (4, 8, "2025-06-04 00:00:00"))]
    found = ads.ad_payment_attribution(ads.parse_ad_clicks(log), actions(spark, pays + pays))
    assert sorted(map(tuple, found.collect())) == [("a", 1, 1), ("c", 1, 1)]


@pytest.mark.parametrize("long_basket", [2, 5, 256])
def test_long_baskets_keep_every_pair(spark, long_basket):
    rng = random.Random(long_basket)
    baskets = [[str(rng.randrange(40)) for _ in range(rng.choice([0, 1, 3, 30]))] for _ in range(60)]
    rows = [dict(action_id=n, session_id="s", action_time="2025-06-03 10:00:00", order_category_ids="1", order_product_ids=",".join(b) + ",")
            for n, b in enumerate(baskets)]
    sets = [set(b) for b in baskets if b]
    single, pairs = Counter(p for s in sets for p in s), Counter((a, b) for s in sets for a in s for b in s if a < b)
    found = products.products_ordered_together(actions(spark, rows), long_basket).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in found} == pairs and len(found) == len(pairs)
    assert all(abs(r.lift - r.orders_together * len(sets) / (single[r.product_a] * single[r.product_b])) < 1e-9 for r in found)
