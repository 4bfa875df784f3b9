"""Row filters: date and age ranges, flow source pages, audience segments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.actions import all_category_tokens, norm_label
from visitlens.session import shuffle_partitions
from visitlens.sources.schemas import VISIT_ACTION_COLUMNS


def _bound(v):
    """``None`` and blank text both mean "no bound"."""
    if v is None:
        return None
    if isinstance(v, str):
        v = v.strip()
        return v or None
    return v


@dataclass(frozen=True)
class Conditions:
    """The conditions of one analysis task; every bound is inclusive and optional."""

    start_date: str | date | None = None
    end_date: str | date | None = None
    start_age: int | str | None = None
    end_age: int | str | None = None
    professionals: Sequence[str] = field(default_factory=tuple)
    cities: Sequence[str] = field(default_factory=tuple)
    genders: Sequence[str] = field(default_factory=tuple)
    keywords: Sequence[str] = field(default_factory=tuple)
    category_ids: Sequence[str] = field(default_factory=tuple)


NEAR_SECONDS = 300
"""Length of the slices of time in which a user's actions are kept together; short, so that a busy user fills many."""


def dedupe_actions(actions: DataFrame, *columns: str, keep_near: bool = False) -> DataFrame:
    """One row per ``action_id``: rows sharing it are identical redeliveries.

    Because copies are identical, ``distinct()`` over the columns a query
    needs (``action_id`` among them) equals keeping one row per id, and it
    runs as a hash aggregate on grouping keys only.  ``dropDuplicates`` on
    the id alone would carry text columns through ``first()``, which forces
    a sort-based aggregate.  The shuffle is keyed by ``action_id`` alone
    (cheaper to hash than every column, and copies are too rare for a
    map-side pass to pay off); that partitioning already clusters every
    copy together, so the aggregate adds no second exchange, and it is even
    however skewed sessions, users or pages are.

    With ``keep_near`` (``user_id`` and ``action_time`` must be kept), what a
    user does within a few minutes stays together.  Session ids, most of a
    row's bytes, then repeat side by side and compress well, and counts per
    user or session shrink before they are shuffled.
    """
    if columns:
        keep = list(dict.fromkeys(["action_id", *columns]))
        actions = actions.select(*keep)
    parts = shuffle_partitions(actions.sparkSession)
    if keep_near:
        near = F.coalesce(F.floor(F.unix_seconds("action_time") / NEAR_SECONDS), F.col("action_id"))
        return actions.withColumn("_near", near).repartition(parts, "user_id", "_near").distinct().drop("_near")
    return actions.repartition(parts, "action_id").distinct()


def filter_dates(actions: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Keep actions whose ``date`` lies in the range; ``action_time`` is not consulted."""
    lo, hi = _bound(start_date), _bound(end_date)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("date") >= F.lit(str(lo)).cast("date"))
    if hi is not None:
        cond = cond & (F.col("date") <= F.lit(str(hi)).cast("date"))
    return actions.where(cond)


def filter_ages(users: DataFrame, start_age=None, end_age=None) -> DataFrame:
    """Keep user rows whose age lies in the range; NULL ages pass only without bounds."""
    lo, hi = _bound(start_age), _bound(end_age)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("age") >= F.lit(int(lo)))
    if hi is not None:
        cond = cond & (F.col("age") <= F.lit(int(hi)))
    return users.where(cond)


def filter_actions(
    actions: DataFrame, users: DataFrame, cond: Conditions, columns: Sequence[str] = tuple(VISIT_ACTION_COLUMNS)
) -> DataFrame:
    """A task's actions: date in range, paired with every user row whose age is in range.

    The user join applies even without age bounds, so actions of unknown users
    vanish and a user listed twice doubles its actions.  Only the action
    ``columns`` asked for are shuffled and returned.  Dates are compared after parsing; the user side is a
    dimension that AQE broadcasts when it is measured small.
    """
    acts = dedupe_actions(filter_dates(actions, cond.start_date, cond.end_date), "user_id", *columns)
    ids = filter_ages(users, cond.start_age, cond.end_age).select("user_id")
    return acts.join(ids, "user_id", "inner").select(*columns)


def flow_sources(flow: Sequence[int]) -> list[int]:
    """Every flow position except the last (a page also seen earlier stays a source)."""
    return [int(p) for p in list(flow)[:-1]]


def filter_flow_pages(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Keep visits to the flow's source pages; a one-page flow keeps nothing."""
    sources = sorted(set(flow_sources(flow)))
    if not sources:
        return actions.where(F.lit(False))
    return actions.where(F.col("page_id").isin(sources))


def _norm_list(values: Sequence[str]) -> list[str]:
    return [v.strip().lower() for v in values if v is not None and v.strip()]


def segment_predicate(cond: Conditions) -> Column:
    """AND across the given lists, OR within one; an empty list is no condition.

    Expects ``professional`` and ``gender`` (user row) next to the action columns.
    """
    pred = F.lit(True)
    profs = _norm_list(cond.professionals)
    if profs:
        pred = pred & norm_label(F.col("professional")).isin(profs)
    genders = _norm_list(cond.genders)
    if genders:
        pred = pred & norm_label(F.col("gender")).isin(genders)
    keywords = _norm_list(cond.keywords)
    if keywords:
        pred = pred & norm_label(F.col("search_keyword")).isin(keywords)
    cities = [c.strip() for c in cond.cities if c is not None and c.strip()]
    if cities:
        pred = pred & F.col("city_id").cast("string").isin(cities)
    cats = [c.strip() for c in cond.category_ids if c is not None and c.strip()]
    if cats:
        pred = pred & F.arrays_overlap(all_category_tokens(), F.array(*[F.lit(c) for c in cats]))
    return F.coalesce(pred, F.lit(False))


def filter_segments(actions: DataFrame, users: DataFrame, cond: Conditions) -> DataFrame:
    """Actions (deduplicated) paired with user rows, kept when they meet every segment list.

    Returns ``action_id, user_id``, one row per (action, matching user row).
    """
    acts = dedupe_actions(
        actions, "user_id", "search_keyword", "city_id", "click_category_id", "order_category_ids", "pay_category_ids"
    )
    u = users.select("user_id", "professional", "gender")
    return acts.join(u, "user_id", "inner").where(segment_predicate(cond)).select("action_id", "user_id")


def filter_by_parameter(df: DataFrame, column: str, value: str, required: str) -> DataFrame:
    """Rows where ``required`` is filled and ``column`` equals ``value`` as exact text.

    Both names are checked against the schema; the value is bound as data and
    never spliced into SQL text.
    """
    for name in (column, required):
        if name not in df.columns:
            raise ValueError(f"unknown column {name!r}")
    return df.where(F.col(required).isNotNull() & (F.col(column).cast("string") == F.lit(value)))
