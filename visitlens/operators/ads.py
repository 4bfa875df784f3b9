"""Ad-click log: parsing, quarantine, daily counters and the blacklist.

Clicks are raw log records ``log_partition, log_offset, arrival_ts, value``;
every function here also works on one micro-batch of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions import adlog
from visitlens.functions.actions import PAY, action_kind
from visitlens.operators.filters import dedupe_actions
from visitlens.operators.sequences import credit_latest_cause

PARSED_COLUMNS = ["log_partition", "log_offset", "event_ms", "event_time", "area", "city", "userid", "adid"]
KEY = ["day", "userid", "adid"]


def parse_ad_clicks(log: DataFrame, *extra: str) -> DataFrame:
    """Valid records with typed fields; fields after the fifth are ignored.

    Positions are literal: a city name with a space shifts later fields.
    ``extra`` names further log columns to carry along (such as ``arrival_ts``).
    """
    parts = adlog.line_fields(F.col("value"))
    ms = adlog.epoch_ms(F.get(parts, 0))
    fields = {name: F.get(parts, i + 1) for i, name in enumerate(adlog.FIELDS)}
    return log.where(adlog.reject_reason(F.col("value")).isNull()).select(
        "log_partition",
        "log_offset",
        *extra,
        ms.alias("event_ms"),
        adlog.millis_to_time(ms).alias("event_time"),
        *[c.alias(n) for n, c in fields.items()],
    )


def ad_click_rejects(log: DataFrame) -> DataFrame:
    """Records that cannot be parsed, unchanged, with the reason."""
    reason = adlog.reject_reason(F.col("value"))
    return log.select("log_partition", "log_offset", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def recognise_cities(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Adds event_time, city_id, userid and adid to ``lines`` of distinct ``value``; all null where a line is unreadable.

    Area and city are looked up together as the longest name of ``cities`` that
    leaves a user and an ad behind it, so cities with spaces in their names don't
    shift the fields after them.  Of cities with the same name the smallest id counts.
    """
    names = cities.groupBy(F.concat_ws(" ", "area", "city_name").alias("_place")).agg(F.min("city_id").alias("_city"))
    longest = names.agg(F.max(F.size(F.split("_place", " ", -1)))).first()[0] or 1
    parts, n = adlog.line_fields(F.col("value")), F.col("_n")
    ms = adlog.epoch_ms(F.get(parts, 0))
    tried = lines.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(longest)))).withColumns({
        "_place": F.array_join(F.slice(parts, F.lit(2), n), " "), "_user": F.get(parts, n + 1), "_ad": F.get(parts, n + 2)})
    fits = F.col("_city").isNotNull() & ms.isNotNull() & (F.col("_user") != "") & (F.col("_ad") != "")
    click = F.struct(adlog.millis_to_time(ms).alias("event_time"), F.col("_city").alias("city_id"), F.col("_user").alias("userid"), F.col("_ad").alias("adid"))
    kept = [F.any_value(c).alias(c) for c in lines.columns if c != "value"]
    return tried.join(names, "_place", "left").groupBy("value").agg(*kept, F.max_by(click, F.when(fits, n)).alias("_click")).select(
        *lines.columns, "_click.*")


def with_event_day(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``day``: the calendar date of the event instant in ``tz``."""
    return clicks.withColumn("day", adlog.event_day(F.col("event_time"), tz))


def ad_click_days(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    return with_event_day(clicks, tz).select("log_partition", "log_offset", "event_ms", "day")


def format_ad_click_lines(clicks: DataFrame) -> DataFrame:
    """Lines for publishing; records that cannot round-trip get no line."""
    f = [F.col(c) for c in adlog.FIELDS]
    return clicks.where(adlog.round_trips(*f)).select(
        "log_partition", "log_offset", adlog.format_line(F.col("event_ms"), *f).alias("line")
    )


def unformattable_ad_clicks(clicks: DataFrame) -> DataFrame:
    """The records ``format_ad_click_lines`` leaves out, for reporting."""
    f = [F.col(c) for c in adlog.FIELDS]
    return clicks.where(~adlog.round_trips(*f))


def daily_ad_clicks(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clicks per (event day in ``tz``, userid, adid); copies included.

    A hot (user, ad) pair costs one partial count per map task.
    """
    return with_event_day(clicks, tz).groupBy(*KEY).agg(F.count(F.lit(1)).alias("click_count"))


def ad_clicks_by_area_city_day(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    return (
        with_event_day(clicks, tz)
        .groupBy("day", "area", "city", "adid")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_ads_per_area_day(clicks: DataFrame, tz: str = "UTC", k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads of each (event day, area), ties by adid text.

    Counted per (day, area, ad) first; the window then ranks that aggregate
    with ``row_number() <= k``, which Spark limits before the shuffle.
    """
    counts = (
        with_event_day(clicks, tz)
        .groupBy("day", "area", "adid")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    w = Window.partitionBy("day", "area").orderBy(F.desc("click_count"), F.asc("adid"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "area", "rank", "adid", "click_count")
    )


def blacklist_users(counts: DataFrame, threshold: int = 50) -> DataFrame:
    """Users with some (day, ad) count at or above the threshold."""
    return counts.where(F.col("click_count") >= threshold).select("userid").distinct()


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Anti join on exact userid text; the list grows, so AQE picks the strategy."""
    return clicks.join(blacklist.select("userid").distinct(), "userid", "left_anti")


def merge_blacklist(existing: DataFrame, offenders: DataFrame) -> DataFrame:
    """The union of the durable list and new offenders; ``is_new`` marks the additions."""
    old = existing.select("userid").distinct()
    new = offenders.select("userid").distinct().join(old, "userid", "left_anti")
    return old.select("userid", F.lit(False).alias("is_new")).unionByName(
        new.select("userid", F.lit(True).alias("is_new"))
    )


def parse_counter_keys(totals: DataFrame) -> DataFrame:
    """``yyyy-MM-dd:userid:adid`` counters to (day, userid, adid, click_count)."""
    parts = F.split(F.col("hash_field"), ":", -1)
    return totals.select(
        F.to_date(F.try_to_timestamp(F.get(parts, 0), F.lit("yyyy-MM-dd"))).alias("day"),
        F.get(parts, 1).alias("userid"),
        F.get(parts, 2).alias("adid"),
        F.col("click_count"),
    )


def counter_key(day, userid, adid):
    """``yyyy-MM-dd:userid:adid``; a missing part stays an empty field so positions never shift."""
    parts = [F.date_format(day, "yyyy-MM-dd"), userid, adid]
    return F.concat_ws(":", *[F.coalesce(p, F.lit("")) for p in parts])


def merge_daily_counts(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Per key: prior count (0 if absent) + new count (0 if absent); a full outer join."""
    p = prior.select(*KEY, F.col("click_count").alias("_p"))
    n = new.select(*KEY, F.col("click_count").alias("_n"))
    return p.join(n, KEY, "full_outer").select(
        *KEY, (F.coalesce("_p", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("click_count")
    )


def approx_daily_ad_clickers(clicks: DataFrame, tz: str = "UTC", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct userids per event day (relative standard deviation ``rsd``)."""
    return (
        with_event_day(clicks, tz)
        .groupBy("day")
        .agg(F.approx_count_distinct("userid", rsd).cast("double").alias("approx_users"))
    )


def arrival_batch(arrival_ts, origin: str, minutes: int):
    """Logical batch number of a record: whole ``minutes`` since ``origin`` (UTC)."""
    start = F.unix_micros(F.lit(origin).cast("timestamp"))
    return F.floor((F.unix_micros(arrival_ts) - start) / F.lit(minutes * 60_000_000)).cast("bigint")


def listing_batches(
    counted: DataFrame, prior: DataFrame, threshold: int
) -> DataFrame:
    """The batch in which each user is first listed.

    ``counted`` holds (day, userid, adid, batch, n): records per key and
    batch; ``prior`` holds (day, userid, adid, click_count) totals from
    before.  A user's records are all accepted until the batch where one of
    its keys, touched in that batch, reaches the threshold: the running total
    of that key's records on top of its prior count.  The window is per key,
    over its batches only, so hot users cost nothing special.
    """
    w = Window.partitionBy(*KEY).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    p = prior.select(*KEY, F.col("click_count").alias("_prior"))
    running = counted.join(p, KEY, "left").withColumn(
        "_total", F.coalesce("_prior", F.lit(0)) + F.sum("n").over(w)
    )
    return (
        running.where(F.col("_total") >= threshold)
        .groupBy("userid")
        .agg(F.min("batch").alias("listed_batch"))
    )


def accepted_ad_clicks(
    clicks: DataFrame,
    prior_totals: DataFrame,
    listed: DataFrame,
    threshold: int = 50,
    tz: str = "UTC",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filter clicks through the blacklist they feed, for any number of batches at once.

    ``clicks`` are parsed records with a ``batch`` column, processed in batch
    order; ``listed`` holds (userid, listed_batch) known so far (the initial
    list has a very low batch).  A record is accepted when its user was not
    listed before its batch.  Because a user's fate depends only on that
    user's own records, the sequential feedback loop has a closed form: find
    each user's first crossing batch with a running sum per key, then accept
    the user's records up to and including that batch.

    Returns (accepted records, per-key deltas of accepted counts, newly
    listed users with their batch).
    """
    days = with_event_day(clicks, tz)
    known = listed.groupBy("userid").agg(F.min("listed_batch").alias("_listed"))
    live = days.join(known, "userid", "left").where(
        F.col("_listed").isNull() | (F.col("batch") <= F.col("_listed"))
    )
    counted = live.groupBy(*KEY, "batch").agg(F.count(F.lit(1)).alias("n"))
    crossing = listing_batches(counted, prior_totals, threshold)
    accepted = (
        live.join(crossing, "userid", "left")
        .where(F.col("listed_batch").isNull() | (F.col("batch") <= F.col("listed_batch")))
        .drop("listed_batch", "_listed")
    )
    deltas = accepted.groupBy(*KEY).agg(F.count(F.lit(1)).alias("click_count"))
    new_members = crossing.join(known, "userid", "left_anti")
    return accepted, deltas, new_members


def batch_maxima(clicks: DataFrame) -> DataFrame:
    """Largest event time of each logical batch: one row per batch."""
    return clicks.groupBy("batch").agg(F.max("event_time").alias("max_event_time"))


def watermark_marks(maxima: DataFrame, delay_minutes: int) -> DataFrame:
    """Watermark at the start of each batch: max event time of earlier batches minus the delay.

    One row per logical batch, so the global window is bounded by the
    stream's duration divided by the batch length.
    """
    w = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = maxima.groupBy("batch").agg(F.max("max_event_time").alias("_max"))
    return per_batch.select(
        "batch", (F.max("_max").over(w) - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")).alias("watermark")
    )


def day_end(day_col, tz: str):
    """The instant at which ``day`` ends in ``tz``."""
    return F.to_utc_timestamp(F.date_add(day_col, 1).cast("timestamp"), tz)


def watermarked_daily_clicks(
    clicks: DataFrame,
    delay_minutes: int = 120,
    tz: str = "UTC",
    earlier_maxima: DataFrame | None = None,
) -> DataFrame:
    """Daily counts with a lateness limit, over records carrying a logical ``batch``.

    The watermark at the start of batch b is the largest event time of all
    earlier batches minus the delay; a record is dropped when its day in
    ``tz`` ended at or before that watermark.  ``earlier_maxima`` (batch,
    max_event_time) carries batches seen before these records.
    """
    maxima = batch_maxima(clicks)
    if earlier_maxima is not None:
        maxima = maxima.unionByName(earlier_maxima.select("batch", "max_event_time"))
    marks = watermark_marks(maxima, delay_minutes)
    kept = with_event_day(clicks, tz).join(marks, "batch", "left").where(
        F.col("watermark").isNull() | (day_end(F.col("day"), tz) > F.col("watermark"))
    )
    return kept.groupBy(*KEY).agg(F.count(F.lit(1)).alias("click_count"))


def ad_payment_attribution(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Payments and payers per ad; a payment belongs to the ad that its user clicked last before it.

    An as-of join of payments with clicks, by event time; ads of one
    millisecond are told apart by the smallest ad id as text.
    """
    payments = dedupe_actions(actions.where(action_kind() == PAY), "user_id", "action_time").where(F.col("action_time").isNotNull())
    credited = credit_latest_cause(
        clicks.select(F.col("userid").alias("key"), F.col("event_ms").alias("at"), F.col("adid").alias("cause")),
        payments.select(F.col("user_id").cast("string").alias("key"), F.unix_millis("action_time").alias("at"), F.lit(1).alias("n")))
    return credited.where(F.col("cause").isNotNull()).groupBy(F.col("cause").alias("adid")).agg(
        F.sum("n").alias("payments"), F.count(F.lit(1)).alias("payers"))
