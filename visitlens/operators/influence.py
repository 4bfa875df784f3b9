"""How much paying sessions depend on each page."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.actions import PAY, action_kind
from visitlens.operators.flows import transition_counts_of
from visitlens.session import shuffle_partitions


def chances_without(starts: np.ndarray, steps: np.ndarray, paid: np.ndarray, left: np.ndarray) -> tuple[float, np.ndarray]:
    """Chance that a random walk over pages ends in a payment, and the same with each page removed.

    ``steps[i, j]`` counts steps from page i to j; ``starts``, ``paid`` and ``left``
    count where paths start and how they end.  Without page k, the walks that
    would have come to k are lost: the chance falls by the chance to ever come
    to k times the chance to pay from there on.
    """
    total = steps.sum(axis=1) + paid + left
    visits = np.linalg.inv(np.eye(len(total)) - steps / total[:, None])  # expected visits to j from i
    start = starts / starts.sum()
    pays = visits @ (paid / total)
    base = float(start @ pays)
    return base, np.clip(base - (start @ visits) / np.diag(visits) * pays, 0, base)


def until_payment(actions: DataFrame, payments: DataFrame) -> DataFrame:
    """Actions up to the moment ``_paid`` (action_time, action_id) of their session in ``payments``; all, if it has none.

    A busy session has many actions but few hours.  Its payment is looked up for
    each of its hours, so that its actions need not meet in one task.
    """
    hour = F.coalesce(F.floor(F.unix_seconds("action_time") / 3600), F.lit(-1))
    timed = actions.select("session_id", "action_id", "page_id", "date", "action_time", hour.alias("_hour"))
    paid = timed.select("session_id", "_hour").distinct().join(payments.select("session_id", "_paid"), "session_id")
    return (
        timed.repartition(shuffle_partitions(actions.sparkSession), "session_id", "_hour")
        .join(paid, ["session_id", "_hour"], "left")
        .where(F.col("_paid").isNull() | (F.struct("action_time", "action_id") <= F.col("_paid")))
        .drop("_paid", "_hour")
    )


def page_payment_influence(actions: DataFrame) -> DataFrame:
    """Per page, the chance that a session ends in a payment, with it (base_chance) and without it (paid_chance).

    A session is followed up to its first payment.  Spark counts the steps between
    pages; only this table, pages by pages whatever the number of actions, comes
    to the driver, which solves the walk.  No actions give no rows.
    """
    spark = actions.sparkSession
    payments = actions.where(action_kind() == PAY).groupBy("session_id").agg(
        F.min(F.struct("action_time", "action_id")).alias("_paid"), F.min_by("page_id", F.struct("action_time", "action_id")).alias("_page"))
    counts = transition_counts_of(until_payment(actions, payments)).toArrow().to_pylist()
    ends = payments.groupBy("_page").agg(F.count(F.lit(1)).alias("n")).collect()
    pages = sorted({r["from_page"] for r in counts})
    at = {page: i for i, page in enumerate(pages)}
    steps, last, paid = np.zeros((len(pages), len(pages))), np.zeros(len(pages)), np.zeros(len(pages))
    for r in counts:
        if r["to_page"] is None:
            last[at[r["from_page"]]] += r["n"]
        else:
            steps[at[r["from_page"]], at[r["to_page"]]] += r["n"]
    for r in ends:
        paid[at[r["_page"]]] = r["n"]
    rows = []
    if pages:
        starts = steps.sum(axis=1) + last - steps.sum(axis=0)  # visits that no step led to
        base, without = chances_without(starts, steps, paid, last - paid)
        rows = [(page, base, chance) for page, chance in zip(pages, without.tolist(), strict=True)]
    return spark.createDataFrame(rows, "page_id bigint, base_chance double, paid_chance double")
