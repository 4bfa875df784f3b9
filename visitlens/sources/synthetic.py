"""Seeded stand-in data, generated as Spark jobs.

Every draw is a hash of (seed, row key, field), never ``rand()``, so the
output is the same at any partition count and on any cluster size.  Row keys
come from an input DataFrame (ids of real users, sessions or log records),
so the amount of generated data follows the size of that input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.actions import action_kind

SLOTS = 1000
"""Shares of labels are kept to one in so many."""


def frequencies(df: DataFrame, column: Column) -> list[tuple[object, int]]:
    """The values of a column, null included, with their counts: the ``SLOTS`` most frequent ones."""
    counts = df.groupBy(column.alias("v")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "v")
    return [tuple(r) for r in counts.limit(SLOTS).collect()]


def uniform(seed: int, key: Column, field: str) -> Column:
    """A value in [0, 1) from the hash of (seed, key, field)."""
    h = F.xxhash64(F.lit(seed), key, F.lit(field))
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def between(seed: int, key: Column, field: str, lo: int, hi: int) -> Column:
    """An integer in [lo, hi], uniform."""
    return (F.lit(lo) + F.floor(uniform(seed, key, field) * (hi - lo + 1))).cast("bigint")


def weighted(seed: int, key: Column, field: str, options: Sequence[tuple[object, int]]) -> Column:
    """One value drawn as often as its weight says."""
    total, below, slots = sum(w for _, w in options), 0, []
    for value, weight in options:
        below += weight
        slots += [value] * (round(SLOTS * below / total) - len(slots))
    if not slots:
        return F.lit(None)
    return F.get(F.array(*map(F.lit, slots)), F.floor(uniform(seed, key, field) * SLOTS).cast("int"))


def distinct_ids(seed: int, key: Column, field: str, lo: int, hi: int, max_len: int = 5) -> Column:
    """1 to ``max_len`` distinct ids in [lo, hi], comma-joined."""
    n = between(seed, key, f"{field}:n", 1, max_len)
    draws = F.transform(
        F.sequence(F.lit(1), F.lit(max_len * 3)),
        lambda j: (F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), key, F.lit(field), j), F.lit(hi - lo + 1))).cast("string"),
    )
    return F.array_join(F.slice(F.array_distinct(draws), 1, n), ",")


def generate_users(ids: DataFrame, users: DataFrame, seed: int = 7) -> DataFrame:
    """Users for the given ``user_id`` values, with professions and genders as frequent as in ``users``."""
    k = F.col("user_id")
    return ids.select("user_id").distinct().select(
        "user_id",
        F.concat(F.lit("user_"), k.cast("string")).alias("username"),
        F.concat(F.lit("name_"), k.cast("string")).alias("name"),
        between(seed, k, "age", 10, 59).cast("int").alias("age"),
        weighted(seed, k, "professional", frequencies(users, F.col("professional"))).alias("professional"),
        weighted(seed, k, "gender", frequencies(users, F.col("gender"))).alias("gender"),
    )


def generate_products(products: DataFrame, factor: int = 100, seed: int = 7) -> DataFrame:
    """``factor`` times as many products as given, with seller labels as frequent as there."""
    k = F.col("product_id")
    return products.sparkSession.range(1, factor * products.count() + 1).select(F.col("id").alias("product_id")).select(
        "product_id",
        F.concat(F.lit("product_"), k.cast("string")).alias("product_name"),
        weighted(seed, k, "seller", frequencies(products, F.col("extend_info"))).cast("string").alias("extend_info"),
    )


def generate_actions(
    sessions: DataFrame,
    actions: DataFrame,
    seed: int = 7,
    start: str = "2025-06-02 00:00:00",
    pages: int = 50,
    categories: int = 20,
    products: int = 100,
    cities: int = 26,
) -> DataFrame:
    """Sessions of visit actions for the given (session_id, user_id) rows.

    Action kinds, search keywords and the mean session length follow
    ``actions``.  Lengths are geometric, drawn at once by inverse CDF; times
    rise by 0 to 120 s per step from a per-session start.
    """
    kinds = frequencies(actions, F.coalesce(action_kind(), F.lit("search")))
    keywords = frequencies(actions.where("search_keyword is not null"), F.col("search_keyword"))
    visits = actions.agg(F.approx_count_distinct("session_id")).first()[0]
    quit_p = (visits + 1) / (visits + sum(n for _, n in kinds) + 2)
    s = F.col("session_id")
    u = F.greatest(uniform(seed, s, "length"), F.lit(2.0**-53))
    length = F.floor(F.log(u) / F.log(F.lit(1 - quit_p))).cast("int")
    base = sessions.select("session_id", "user_id").distinct().withColumn("_len", length).where("_len > 0")
    steps = base.select(
        "session_id", "user_id",
        (F.unix_seconds(F.lit(start).cast("timestamp")) + between(seed, s, "start", 0, 27 * 86400)).alias("_t0"),
        F.explode(F.sequence(F.lit(1), F.col("_len"))).alias("_i"),
    )
    key = F.concat_ws("#", s, F.col("_i").cast("string"))
    w = Window.partitionBy("session_id").orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    acts = steps.withColumns(
        {
            "_kind": weighted(seed, key, "kind", kinds),
            "_t": F.col("_t0") + F.sum(between(seed, key, "gap", 0, 120)).over(w),
        }
    )
    kind = F.col("_kind")
    ts = F.timestamp_seconds("_t")
    return acts.select(
        F.xxhash64(F.lit(seed), key).alias("action_id"),
        F.date_format(ts, "yyyy-MM-dd").alias("date"),
        "user_id",
        "session_id",
        between(seed, key, "page", 1, pages).alias("page_id"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("action_time"),
        F.when(kind == "search", weighted(seed, key, "keyword", keywords)).alias("search_keyword"),
        F.when(kind == "click", between(seed, key, "cat", 1, categories)).otherwise(-1).alias("click_category_id"),
        F.when(kind == "click", between(seed, key, "prod", 1, products)).otherwise(-1).alias("click_product_id"),
        F.when(kind == "order", distinct_ids(seed, key, "ocat", 1, categories)).alias("order_category_ids"),
        F.when(kind == "order", distinct_ids(seed, key, "oprod", 1, products)).alias("order_product_ids"),
        F.when(kind == "pay", distinct_ids(seed, key, "pcat", 1, categories)).alias("pay_category_ids"),
        F.when(kind == "pay", distinct_ids(seed, key, "pprod", 1, products)).alias("pay_product_ids"),
        between(seed, key, "city", 1, cities).alias("city_id"),
    )


def generate_ad_clicks(records: DataFrame, cities: DataFrame, users: DataFrame, seed: int = 7, ads: int = 200) -> DataFrame:
    """One stand-in log line per given (log_partition, log_offset) record.

    The city is drawn with weight ``1 + city_id % 5`` through an equi-join on
    weight slots (the city dimension is small and fixed); the user is uniform
    over the range of the given user ids and the ad uniform over 1..``ads``;
    the event time is the record's arrival time.
    """
    key = F.concat_ws("#", F.col("log_partition").cast("string"), F.col("log_offset").cast("string"))
    slots = cities.select(
        "city_id", "city_name", "area", F.explode(F.sequence(F.lit(1), 1 + F.pmod("city_id", F.lit(5)))).alias("_k")
    ).select("city_name", "area", (F.row_number().over(Window.orderBy("city_id", "_k")) - 1).alias("_slot"))
    n_slots = slots.count()
    lo, hi = users.agg(F.min("user_id"), F.max("user_id")).first()
    lo, hi = (lo or 0), (hi or 0)
    drawn = records.select(
        "log_partition", "log_offset", "arrival_ts",
        F.pmod(F.xxhash64(F.lit(seed), key, F.lit("city")), F.lit(max(n_slots, 1))).alias("_slot"),
        (F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), key, F.lit("user")), F.lit(hi - lo + 1))).alias("user_id"),
        between(seed, key, "ad", 1, ads).cast("string").alias("adid"),
    )
    joined = drawn.join(slots, "_slot", "inner")
    line = F.concat_ws(
        " ", F.unix_millis("arrival_ts").cast("string"), F.col("area"), F.col("city_name"),
        F.col("user_id").cast("string"), F.col("adid"),
    )
    return joined.select("log_partition", "log_offset", "arrival_ts", line.alias("value"))
