"""Plan shapes: no Python evaluation, no Cartesian or nested-loop joins, pruned scans."""

import itertools
import re
import uuid

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.compare import data_dir
from visitlens import jobs
from visitlens.operators.filters import dedupe_actions
from visitlens.operators.influence import until_payment
from visitlens.operators.recommend import interactions
from visitlens.plans.reports import counts_per_user
from visitlens.sources import schemas

BATCH_JOBS = [
    "top_categories", "category_counts", "daily_top_categories", "top_categories_by_area", "top_category_sessions",
    "clicks_in_top_categories", "product_click_counts", "page_transitions", "page_conversion",
    "page_conversion_arrival_order", "page_conversion_by_day", "flow_funnel", "page_exit_rates", "session_summary",
    "keyword_search_counts", "filter_actions", "filter_segments", "actions_with_dimensions", "daily_ad_clicks",
    "blacklist_users", "drop_blacklisted_clicks", "ad_clicks_by_area_city_day", "top_ads_per_area_day",
    "session_length_quantiles", "parse_task_conditions", "task_flow_pairs",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm_without_pairing_all_rows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.top_categories(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols == {"action_id", "click_category_id", "order_category_ids", "pay_category_ids"}


def test_date_filter_is_applied_before_deduplication(spark):
    plan = _plan(jobs.actions_in_date_range(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["actions_in_date_range", "filter_actions", "clicks_in_top_categories"])
def test_date_bounds_reach_the_scan(spark, name):
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", _plan(getattr(jobs, name)(spark, data_dir("sf0.001"))))
    assert any("GreaterThanOrEqual(date,2025-06-03)" in p and "LessThanOrEqual(date,2025-06-26)" in p for p in pushed)


def _partitions_used(df):
    return df.select(F.spark_partition_id().alias("p"), "user_id").groupBy("p").count().count()


def _clicks_of_many_users(spark):
    return builders.actions(spark, [
        dict(action_id=i, user_id=i % 300, session_id="s", page_id=1, action_time="2025-06-03 10:00:00", click_category_id=i % 7, click_product_id=i % 50)
        for i in range(900)])


def test_counts_per_user_stay_in_all_partitions_of_a_shuffle(spark):
    assert _partitions_used(counts_per_user(_clicks_of_many_users(spark))) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_interactions_stay_in_all_partitions_of_a_shuffle(spark):
    products = spark.createDataFrame([(p, f"p{p}", None) for p in range(50)], schemas.PRODUCT_INFO)
    assert _partitions_used(interactions(_clicks_of_many_users(spark), products)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_busy_session_is_spread_when_its_payment_is_looked_up(spark):
    rows = spark.range(400).select(
        (F.col("id") % 1).cast("string").alias("session_id"), F.col("id").alias("action_id"), F.lit(1).cast("bigint").alias("page_id"),
        F.timestamp_seconds(F.col("id") * 1800).cast("date").alias("date"), F.timestamp_seconds(F.col("id") * 1800).alias("action_time"))
    paid = rows.where("action_id = 300").select("session_id", F.struct("action_time", "action_id").alias("_paid"))
    until = until_payment(rows, paid)
    assert sorted(r.action_id for r in until.collect()) == list(range(301))
    used = until.select(F.spark_partition_id().alias("p"), "action_id").groupBy("p").count().count()
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_what_a_user_does_within_minutes_is_deduplicated_together(spark):
    """Counts per user then shrink before they are shuffled; a busy user still fills many partitions."""
    rows = builders.actions(spark, [
        dict(action_id=u * 100 + i, user_id=u, session_id="s", page_id=1, action_time=f"2025-06-03 {i % 24:02d}:0{i % 5}:00")
        for u in range(4) for i in range(96)])
    once = dedupe_actions(rows.unionAll(rows), "user_id", "action_time", keep_near=True)
    assert once.count() == 4 * 96
    parts = once.select("user_id", F.hour("action_time").alias("hour"), F.spark_partition_id().alias("part")).distinct().collect()
    assert len(parts) == 4 * 24
    assert len({r.part for r in parts if r.user_id == 0}) > 4


def test_visits_read_the_actions_once(spark):
    """Numbering the visits needs only the stored sums per session."""
    assert "FileScan" not in _plan(jobs.visits_by_inactivity(spark, data_dir("sf0.001")))


def test_preview_shows_the_first_rows_of_the_sorted_table(spark, monkeypatch):
    """They are not looked for in the whole table again."""
    shown = []
    monkeypatch.setattr(type(spark.range(1)), "show", lambda df, rows: shown.append(df.limit(rows)))
    numbered = jobs.preview_table(spark, data_dir("sf0.001"), rows=30, database=f"preview_{uuid.uuid4().hex[:8]}")
    assert [("FileScan" in _plan(df), "Aggregate" in _plan(df)) for df in shown] == [(False, False)] + [(True, False)] * 3
    first = numbered.where("position <= 30").orderBy("position").drop("position").collect()
    assert len(first) == 30 and shown[0].collect() == first == sorted(first, key=lambda r: (r.action_id, r.date))
