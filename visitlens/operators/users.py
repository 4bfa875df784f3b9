"""Users over time: retention, visits and their value as customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.actions import CLICK, ORDER, PAY, action_kind, id_tokens
from visitlens.operators.filters import dedupe_actions
from visitlens.session import checkpointed


def user_retention(actions: DataFrame) -> DataFrame:
    """Share of the users first seen on a day who are active again on each later day.

    Actions shrink to distinct (user, day) pairs before the shuffle, so a user
    has as many rows as the calendar has days, however many actions they cause.
    """
    days = actions.where(F.col("date").isNotNull()).select("user_id", "date").distinct()
    cohorts = days.select("date", F.min("date").over(Window.partitionBy("user_id")).alias("cohort_date"))
    active = cohorts.groupBy("cohort_date", F.datediff("date", "cohort_date").alias("days_after")).agg(F.count(F.lit(1)).alias("active_users"))
    everyone = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("retention", F.col("active_users") / everyone)


def visits_by_inactivity(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user, parted by pauses of more than ``gap_minutes``, whatever the session ids say.

    No pause inside a slot of that length can be too long, so a slot is summed
    up by its first and last action, and only slots are put in order.  A user
    has as many of them as the calendar, not as they have actions.  The sums
    are stored, as they are needed twice.  Actions without a user are in no visit.
    """
    gap = gap_minutes * 60
    second = F.unix_seconds("action_time")
    known = actions.where(F.col("action_time").isNotNull() & F.col("user_id").isNotNull())
    acts = dedupe_actions(known, "user_id", "session_id", "action_time", keep_near=True)
    per_session = checkpointed(acts.groupBy("user_id", F.floor(second / gap).alias("slot"), "session_id").agg(
        F.min("action_time").alias("start_time"), F.max("action_time").alias("end_time"), F.count(F.lit(1)).alias("actions")))
    slots = per_session.groupBy("user_id", "slot").agg(F.min("start_time").alias("_start"), F.max("end_time").alias("_end"))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_seconds("_start") - F.unix_seconds(F.lag("_end").over(in_time))
    numbered = slots.withColumn("_new", F.when(pause <= gap, 0).otherwise(1)).select(
        "user_id", "slot", F.sum("_new").over(in_time).alias("visit_no"))
    return (
        per_session.join(numbered, ["user_id", "slot"])
        .groupBy("user_id", "visit_no", "session_id")
        .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("actions").alias("actions"))
        .groupBy("user_id", "visit_no")
        .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("actions").alias("actions"),
             F.count(F.lit(1)).alias("sessions"))
    )


def _scored(buyers: DataFrame, value: str, score: str) -> DataFrame:
    """Adds a score from 1 to 5 by the share of buyers whose ``value`` is at most as high, rounded up in whole numbers.

    Only the distinct values are put in order, such as days or numbers of payments.
    """
    counts = buyers.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy(value)
    up_to, everyone = F.sum("_n").over(ordered), F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    scores = counts.withColumns({"_up_to": up_to, "_all": everyone}).select(value, F.expr("(5 * _up_to + _all - 1) div _all").cast("int").alias(score))
    return buyers.join(scores, value)


def user_value_scores(actions: DataFrame) -> DataFrame:
    """Paying users by how recently, how often and how much they buy; each score runs from 1 to 5."""
    paid = dedupe_actions(actions.where(action_kind() == PAY), "user_id", "date", "pay_product_ids")
    products = F.when(F.col("pay_product_ids").isNotNull(), F.size(id_tokens(F.col("pay_product_ids")))).otherwise(0)
    buyers = paid.groupBy("user_id").agg(
        F.max("date").alias("last_paid"), F.count(F.lit(1)).alias("payments"), F.sum(products).alias("products"))
    for value, score in (("last_paid", "recency_score"), ("payments", "frequency_score"), ("products", "volume_score")):
        buyers = _scored(buyers, value, score)
    return buyers.select("user_id", "last_paid", "payments", "products", "recency_score", "frequency_score", "volume_score")


def _most_frequent(item: str, when: Column) -> Column:
    """The item with the largest ``n`` among rows that satisfy ``when``, ties by the smallest item."""
    return F.min_by(item, F.when(when, F.struct(-F.col("n"), F.col(item))))


def user_profiles(actions: DataFrame, users: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """What is known about each user of the actions or the user table, in one row.

    ``ad_clicks`` has one row per click, with userid and adid as text.  Every
    action counts for its session, its city and, if it is a click, its category;
    these counts are added up before the shuffle, so a crawler costs as many rows
    as it has sessions, cities and categories.  A user with several rows in
    ``users`` gets the attributes of one of them.
    """
    kind = action_kind()
    acts = dedupe_actions(actions.withColumns({"_order": (kind == ORDER).cast("int"), "_pay": (kind == PAY).cast("int"), "_clicked": F.when(kind == CLICK, F.col("click_category_id"))}),
                          "user_id", "session_id", "city_id", "date", "_order", "_pay", "_clicked")
    none = F.lit(None)
    traits = F.array(*(F.struct(F.lit(trait).alias("trait"), session.cast("string").alias("session"), item.cast("bigint").alias("item")) for trait, session, item in (
        ("session", F.col("session_id"), none), ("city", none, F.col("city_id")), ("category", none, F.col("_clicked")))))
    counts = acts.select("user_id", "date", "_order", "_pay", F.inline(traits)).groupBy("user_id", "trait", "session", "item").agg(
        F.count(F.lit(1)).alias("n"), F.max("date").alias("date"), F.sum("_order").alias("orders"), F.sum("_pay").alias("payments"))
    visit, named = F.col("trait") == "session", F.col("item").isNotNull()
    active = counts.groupBy("user_id").agg(
        F.max("date").alias("last_active"), F.count_if(visit).alias("sessions"), F.sum(F.when(visit, F.col("orders"))).alias("orders"),
        F.sum(F.when(visit, F.col("payments"))).alias("payments"), _most_frequent("item", (F.col("trait") == "city") & named).alias("home_city_id"),
        _most_frequent("item", (F.col("trait") == "category") & named).alias("top_category_id"))
    known = users.groupBy("user_id").agg(F.any_value(F.struct("age", "professional", "gender")).alias("_info"))
    clicked = ad_clicks.groupBy("userid", "adid").agg(F.count(F.lit(1)).alias("n")).groupBy("userid").agg(
        F.sum("n").alias("ad_clicks"), _most_frequent("adid", F.lit(True)).alias("top_adid"))
    everyone = known.join(active, "user_id", "full").withColumn("userid", F.col("user_id").cast("string")).join(clicked, "userid", "left")
    zero = {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("sessions", "orders", "payments", "ad_clicks")}
    return everyone.withColumns(zero).select("user_id", "_info.age", "_info.professional", "_info.gender", "last_active", "sessions", "orders", "payments",
                                             "home_city_id", "top_category_id", "ad_clicks", "top_adid")
