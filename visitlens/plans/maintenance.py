"""Table maintenance jobs: deduplicated copies, quarantine, counters and the blacklist.

Each writer takes its output location as an argument and overwrites only
that location, so rerunning a job with the same input leaves the same tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators import ads, quality
from visitlens.operators.filters import dedupe_actions
from visitlens.session import checkpointed


def write_deduplicated_actions(actions: DataFrame, path: str) -> DataFrame:
    """Write one row per action id to ``path`` and return the table read back."""
    dedupe_actions(actions).write.mode("overwrite").parquet(path)
    return actions.sparkSession.read.schema(actions.schema).parquet(path)


def quarantine_actions(
    actions: DataFrame,
    users: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    clean_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Split distinct actions into a clean table and a quarantine table with reasons.

    The checks run once and are checkpointed, so both tables come from the
    same evaluation.  Returns the (action_id, reason) rows of the quarantine.
    """
    checked = checkpointed(quality.action_problems(actions, users, cities, products))
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    return checked.select("action_id", F.explode("reasons").alias("reason"))


def replace_counter_table(prior_totals: DataFrame, clicks: DataFrame, path: str, tz: str = "UTC") -> DataFrame:
    """Write prior counters plus the clicks' daily counts to ``path`` in the counter format.

    The merged counts are keyed ``yyyy-MM-dd:userid:adid`` as the prior table
    is.  Writing to a new location (not over the input) keeps a rerun with
    the same input exact.  Returns the merged counts by (day, userid, adid),
    checkpointed so that the table and the result come from one evaluation.
    """
    merged = checkpointed(
        ads.merge_daily_counts(ads.parse_counter_keys(prior_totals), ads.daily_ad_clicks(clicks, tz))
    )
    merged.select(
        ads.counter_key(F.col("day"), F.col("userid"), F.col("adid")).alias("hash_field"), "click_count"
    ).write.mode("overwrite").parquet(path)
    return merged


def add_blacklist_members(existing: DataFrame, offenders: DataFrame, path: str) -> DataFrame:
    """Append to ``path`` only offenders not already listed; return the merged list with ``is_new``.

    Members that an earlier run stored at ``path`` count as listed, so a rerun adds nothing.
    """
    try:
        existing = existing.select("userid").union(existing.sparkSession.read.schema("userid string").parquet(path))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    merged = checkpointed(ads.merge_blacklist(existing, offenders))
    merged.where("is_new").select("userid").write.mode("append").parquet(path)
    return merged


def report_unformattable(clicks: DataFrame, path: str) -> DataFrame:
    """Write the records that cannot be rendered as log lines; return the lines that can."""
    ads.unformattable_ad_clicks(clicks).write.mode("overwrite").parquet(path)
    return ads.format_ad_click_lines(clicks)
