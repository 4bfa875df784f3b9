"""Category and page-conversion reports, for one task or every task at once.

One run appends ``category_top10`` and ``category_session_top10`` rows under a
shared task id, and ``jump_page_ratio`` rows for a target flow.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.actions import all_category_tokens, norm_label
from visitlens.operators.categories import (
    COUNT_COLUMNS,
    KIND_COLUMNS,
    category_tokens,
    rank_order,
    top_categories_and_sessions,
)
from visitlens.operators.filters import Conditions, dedupe_actions, filter_actions
from visitlens.operators.flows import conversion_from_counts, page_conversion, transition_counts_of
from visitlens.plans.tasks import task_flow_pairs
from visitlens.session import checkpointed, shuffle_partitions
from visitlens.sources.sinks import ReportSink

CATEGORY_TOP10 = "category_top10"
CATEGORY_SESSION_TOP10 = "category_session_top10"
JUMP_PAGE_RATIO = "jump_page_ratio"


def new_task_id() -> str:
    """One id per run, shared by every table the run writes."""
    return str(uuid.uuid4())


def category_report(
    actions: DataFrame,
    users: DataFrame,
    cond: Conditions,
    task_id: str,
    sink: ReportSink | None = None,
    k: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """Top ``k`` categories of a task and the top ``k`` sessions of each.

    The filtered actions are read once: they are aggregated into counts per
    (category, kind, session), which is checkpointed and then feeds both the
    category ranking and the session ranking.  Returns (category rows,
    session rows); with a sink both are appended, categories first, under
    one task id, and a failed write fails the run.
    """
    selected = filter_actions(actions, users, cond, ("session_id", *KIND_COLUMNS))
    ranked, ranked_sessions = top_categories_and_sessions(selected, k)
    top = ranked.select(F.lit(task_id).alias("task_id"), *COUNT_COLUMNS)
    sessions = ranked_sessions.select(F.lit(task_id).alias("task_id"), "category_id", "session_id", "click_count")
    if sink is not None:
        sink.append(top, CATEGORY_TOP10)
        sessions = checkpointed(sessions)
        sink.append(sessions, CATEGORY_SESSION_TOP10)
    return top, sessions


def conversion_report(
    actions: DataFrame, flow: Sequence[int], task_id: str, sink: ReportSink | None = None
) -> DataFrame:
    """``jump_page_ratio`` rows of one flow over every action (no date or age condition)."""
    rows = page_conversion(actions, flow).select(F.lit(task_id).alias("task_id"), "page_jump", "ratio")
    if sink is not None:
        rows = checkpointed(rows)
        sink.append(rows, JUMP_PAGE_RATIO)
    return rows


def conversion_report_per_task(actions: DataFrame, parsed_tasks: DataFrame, sink: ReportSink | None = None) -> DataFrame:
    """Conversion rows for every task's flow in one job.

    The expensive part, pairing each action with its successor, runs once;
    every task's ratios are then read off the small per-transition count table.
    """
    counts = transition_counts_of(actions)
    pairs = task_flow_pairs(parsed_tasks).select("task_id", "from_page", "to_page").distinct()
    # Visits count per source page, so restrict the counts to each task's sources.
    sources = pairs.select("task_id", "from_page").distinct()
    per_task = counts.join(sources, "from_page", "inner")
    out = conversion_from_counts(per_task, pairs, "task_id").select("task_id", "page_jump", "ratio")
    if sink is not None:
        out = checkpointed(out)
        sink.append(out, JUMP_PAGE_RATIO)
    return out


_NO_DATE = "0001-01-01"
_NO_AGE = -(2**31)


def _clamped_range(lo, hi, low_edge, high_edge, empty_type: str):
    """Values from ``lo`` to ``hi`` clamped to the data's edges; empty when the range holds none.

    Open bounds take the edge.  Clamping keeps the expansion no larger than
    the data's own span, whatever bound a task gives.
    """
    a = F.greatest(F.coalesce(lo, low_edge), low_edge)
    b = F.least(F.coalesce(hi, high_edge), high_edge)
    return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast(empty_type))


def _task_keys(parsed_tasks: DataFrame, edges) -> DataFrame:
    """One row per task, date and age that the task covers, with the task's other columns.

    Rows with a NULL date (or age) carry a sentinel key that only tasks
    without any date (or age) bound accept, since a NULL fails any given bound.
    """
    t = parsed_tasks.where("bounds_ok").dropDuplicates(["task_id"])
    min_date, max_date = F.lit(edges["min_date"]).cast("date"), F.lit(edges["max_date"]).cast("date")
    dates = t.select(
        "*",
        F.explode(
            F.concat(
                _clamped_range(F.col("start_date"), F.col("end_date"), min_date, max_date, "array<date>"),
                F.when(
                    F.col("start_date").isNull() & F.col("end_date").isNull(),
                    F.array(F.lit(_NO_DATE).cast("date")),
                ).otherwise(F.array().cast("array<date>")),
            )
        ).alias("date_key"),
    )
    min_age, max_age = F.lit(edges["min_age"]).cast("int"), F.lit(edges["max_age"]).cast("int")
    return dates.select(
        "*",
        F.explode(
            F.concat(
                _clamped_range(F.col("start_age"), F.col("end_age"), min_age, max_age, "array<int>"),
                F.when(
                    F.col("start_age").isNull() & F.col("end_age").isNull(), F.array(F.lit(_NO_AGE))
                ).otherwise(F.array().cast("array<int>")),
            )
        ).alias("age_key"),
    )


def counts_per_user(actions: DataFrame, *keep: str) -> DataFrame:
    """Actions counted per date, user, category, kind and the columns ``keep``.

    These are nearly as many rows as actions, so they stay in all partitions of the shuffle.
    """
    return (
        category_tokens(actions, "date", "user_id", *keep)
        .repartition(shuffle_partitions(actions.sparkSession), "date", "user_id", "category_id")
        .groupBy("date", "user_id", *keep, "category_id", "action")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_report_per_task(
    actions: DataFrame,
    users: DataFrame,
    parsed_tasks: DataFrame,
    with_segments: bool = False,
    sink: ReportSink | None = None,
    k: int = 10,
) -> DataFrame:
    """The category top-k of every task in one job, each under its own task id.

    Actions are aggregated first into per-(date, user, category, kind)
    counts, together with what segment filters need when ``with_segments``.
    Only that aggregate meets the users and the tasks, so the cost of adding
    a task does not grow with the action table.  Tasks join once, on
    expanded (date, age) keys with the segment lists as a further condition,
    so a row only meets the tasks that count it.
    """
    acts = dedupe_actions(
        actions, "date", "user_id", "search_keyword", "city_id", "click_category_id", "order_category_ids", "pay_category_ids"
    )
    seg_cols = []
    if with_segments:
        acts = acts.withColumns(
            {
                "_kw": norm_label(F.col("search_keyword")),
                "_city": F.col("city_id").cast("string"),
                "_cats": F.array_sort(F.array_distinct(all_category_tokens())),
            }
        )
        seg_cols = ["_kw", "_city", "_cats"]
    per_user = counts_per_user(acts, *seg_cols)
    u = users.select(
        "user_id",
        "age",
        norm_label(F.col("professional")).alias("_prof"),
        norm_label(F.col("gender")).alias("_gender"),
    )
    user_cols = ["_prof", "_gender"] if with_segments else []
    per_age = checkpointed(
        per_user.join(u, "user_id", "inner")
        .groupBy("date", "age", *user_cols, *seg_cols, "category_id", "action")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "date_key": F.coalesce("date", F.lit(_NO_DATE).cast("date")),
                "age_key": F.coalesce("age", F.lit(_NO_AGE)),
            }
        )
    )
    edge_row = per_age.agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
    ).first()
    edges = edge_row.asDict() if edge_row is not None else {}
    if edges.get("min_date") is None:
        edges.update(min_date="1970-01-01", max_date="1970-01-01")
    if edges.get("min_age") is None:
        edges.update(min_age=0, max_age=0)
    edges["min_date"], edges["max_date"] = str(edges["min_date"]), str(edges["max_date"])
    keys = _task_keys(parsed_tasks.where("valid") if with_segments else parsed_tasks, edges)
    if with_segments:
        t = keys.select(
            "task_id",
            "date_key",
            "age_key",
            F.transform("professionals", lambda x: F.lower(x)).alias("_t_prof"),
            F.transform("genders", lambda x: F.lower(x)).alias("_t_gender"),
            F.transform("keywords", lambda x: F.lower(x)).alias("_t_kw"),
            F.col("cities").alias("_t_city"),
            F.col("category_ids").alias("_t_cats"),
        )

        def _in(col, lst):
            return (F.size(lst) == 0) | F.coalesce(F.array_contains(lst, F.col(col)), F.lit(False))

        matched = per_age.join(
            t,
            (per_age["date_key"] == t["date_key"])
            & (per_age["age_key"] == t["age_key"])
            & _in("_prof", "_t_prof")
            & _in("_gender", "_t_gender")
            & _in("_kw", "_t_kw")
            & _in("_city", "_t_city")
            & ((F.size("_t_cats") == 0) | F.arrays_overlap("_cats", "_t_cats")),
        )
    else:
        matched = per_age.join(keys.select("task_id", "date_key", "age_key"), ["date_key", "age_key"])

    counts = matched.groupBy("task_id", "category_id").agg(
        F.sum(F.when(F.col("action") == "click", F.col("n")).otherwise(0)).alias("click_count"),
        F.sum(F.when(F.col("action") == "order", F.col("n")).otherwise(0)).alias("order_count"),
        F.sum(F.when(F.col("action") == "pay", F.col("n")).otherwise(0)).alias("pay_count"),
    )
    w = Window.partitionBy("task_id").orderBy(*rank_order())
    out = (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select("task_id", *COUNT_COLUMNS)
    )
    if sink is not None:
        out = checkpointed(out)
        sink.append(out, CATEGORY_TOP10)
    return out


def category_report_from_conditions(actions, users, cond: Conditions, task_id: str | None = None, sink=None, k=10):
    """Convenience entry: a fresh task id per run unless one is given."""
    return category_report(actions, users, cond, task_id or new_task_id(), sink, k)


__all__ = [
    "category_report",
    "category_report_from_conditions",
    "category_report_per_task",
    "conversion_report",
    "conversion_report_per_task",
    "new_task_id",
]
