"""Validation, duplicates, session statistics, approximate counts and generated data."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.compare import data_dir
from visitlens.operators import quality
from visitlens.sources import synthetic
from visitlens.sources.tables import Warehouse


def test_validation_reasons(spark):
    # Actions made up for the test, each failing one check.
    acts = builders.actions(spark, [
        dict(action_id=1, user_id=1, session_id="s", page_id=1, action_time="2025-06-02 10:00:00", city_id=1),
        dict(action_id=2, user_id=9, session_id="s", page_id=1, action_time="2025-06-02 10:00:00", city_id=1),
        dict(action_id=3, user_id=1, session_id="s", page_id=1, action_time="2025-06-02 10:00:00", city_id=99),
        dict(action_id=4, user_id=1, session_id="s", page_id=1, action_time="2025-06-02 10:00:00", city_id=1,
             click_category_id=3, click_product_id=777),
        dict(action_id=5, user_id=1, session_id="s", page_id=1, action_time="2025-06-02 10:00:00", city_id=1,
             order_category_ids="1,,2"),
        dict(action_id=6, user_id=1, session_id="s", page_id=1, action_time="2025-06-02 10:00:00", city_id=1,
             date="2025-06-01"),
    ])
    users = builders.users(spark, [(1, 30, "student", "male")])
    cities = spark.createDataFrame([(1, "c", "north")], "city_id bigint, city_name string, area string")
    products = spark.createDataFrame([(5, "p", "first_party")], "product_id bigint, product_name string, extend_info string")
    got = sorted(tuple(r) for r in quality.validate_visit_actions(acts, users, cities, products).collect())
    assert got == [(2, "unknown_user"), (3, "unknown_city"), (4, "unknown_product"), (5, "bad_list"), (6, "date_mismatch")]


def test_validation_of_repeated_rows_and_missing_values(spark):
    # Actions made up for the test: each comes twice, without a user, a time or a city.
    full = dict(user_id=1, session_id="s", page_id=1, action_time="2025-06-02 10:00:00", date="2025-06-02", city_id=1)
    acts = builders.actions(spark, [full | {"action_id": i, missing: None} for i, missing in enumerate(("user_id", "action_time", "city_id", "session_id"), 1)])
    users = builders.users(spark, [(1, 30, "student", "male"), (1, 30, "student", "male")])
    cities = spark.createDataFrame([(1, "c", "north")], "city_id bigint, city_name string, area string")
    products = spark.createDataFrame([(5, "p", "first_party")], "product_id bigint, product_name string, extend_info string")
    got = sorted(tuple(r) for r in quality.validate_visit_actions(acts.unionAll(acts), users, cities, products).collect())
    assert got == [(1, "unknown_user"), (2, "date_mismatch"), (3, "unknown_city")]


def test_validation_shuffles_neighbouring_actions_together(spark):
    """Whole rows are shuffled, and those of one session compress well side by side."""
    wh = Warehouse(spark, data_dir("sf0.001"))
    checked = quality.action_problems(wh.visit_actions(), wh.users(), wh.cities(), wh.products())
    assert re.search(r"hashpartitioning\(user_id#\d+L, _near", checked._jdf.queryExecution().executedPlan().toString())


def test_duplicate_users(spark):
    users = builders.users(spark, [(1, 30, "a", "m"), (1, 30, "a", "m"), (2, 30, "a", "m"), (2, None, "a", "m"), (3, 1, "x", "y")])
    got = sorted(tuple(r) for r in quality.duplicate_user_report(users).collect())
    assert got == [(1, 2, 1, False), (2, 2, 2, True)]


def test_generated_data_is_partition_independent(spark):
    ids = spark.range(1, 400).select(F.col("id").alias("user_id"))
    wh = Warehouse(spark, data_dir("sf0.001"))
    users, actions = wh.users(), wh.visit_actions()
    a = sorted(tuple(r) for r in synthetic.generate_users(ids.repartition(1), users).collect())
    b = sorted(tuple(r) for r in synthetic.generate_users(ids.repartition(7), users).collect())
    assert a == b
    profs = collections.Counter(r[4] for r in a)
    assert profs["student"] > profs["teacher"]
    sess = spark.createDataFrame([(f"s{i}", i) for i in range(50)], "session_id string, user_id bigint")
    x = sorted(tuple(r) for r in synthetic.generate_actions(sess.repartition(1), actions).collect())
    y = sorted(tuple(r) for r in synthetic.generate_actions(sess.repartition(5), actions).collect())
    assert x == y and len(x) > 50


def test_approximate_daily_clickers_within_bounds(spark):
    from visitlens.operators import ads

    clicks = ads.parse_ad_clicks(Warehouse(spark, data_dir("sf0.01")).ads_log())
    exact = {
        r.day: r.n
        for r in ads.with_event_day(clicks).groupBy("day").agg(F.count_distinct("userid").alias("n")).collect()
    }
    approx = {r.day: r.approx_users for r in ads.approx_daily_ad_clickers(clicks).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
