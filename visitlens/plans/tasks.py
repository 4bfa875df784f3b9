"""Analysis tasks stored as rows of (task_id, params) with lenient JSON params."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import conditions as C

TASK_COLUMNS = [
    "task_id", "start_date", "end_date", "start_age", "end_age", "professionals", "cities",
    "genders", "keywords", "category_ids", "flow", "valid",
]


def parse_task_conditions(tasks: DataFrame) -> DataFrame:
    """Typed bounds and lists per task, with flags for what can be used.

    ``bounds_ok``: the date and age values parse and no range is reversed.
    ``flow_ok``: every flow token is an integer.  ``valid`` needs both.
    """
    m = C.params_map(F.col("params"))
    raw = {k: C.value_of(m, k) for k in (*C.DATE_KEYS, *C.AGE_KEYS)}
    start_date = F.to_date(F.try_to_timestamp(raw["startDate"], F.lit("yyyy-MM-dd")))
    end_date = F.to_date(F.try_to_timestamp(raw["endDate"], F.lit("yyyy-MM-dd")))
    start_age = raw["startAge"].try_cast("int")
    end_age = raw["endAge"].try_cast("int")
    parsed = tasks.select(
        "task_id",
        m.alias("_m"),
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        start_age.alias("start_age"),
        end_age.alias("end_age"),
        *[raw[k].alias(f"_raw_{k}") for k in raw],
        C.list_of(m, "professionals").alias("professionals"),
        C.list_of(m, "city").alias("cities"),
        C.list_of(m, "gender").alias("genders"),
        C.list_of(m, "keywords").alias("keywords"),
        C.list_of(m, "categoryIds").alias("category_ids"),
        C.flow_of(m).alias("flow"),
    )
    parses = (
        F.col("_m").isNotNull()
        & (F.col("_raw_startDate").isNull() | F.col("start_date").isNotNull())
        & (F.col("_raw_endDate").isNull() | F.col("end_date").isNotNull())
        & (F.col("_raw_startAge").isNull() | F.col("start_age").isNotNull())
        & (F.col("_raw_endAge").isNull() | F.col("end_age").isNotNull())
    )
    ordered = F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(True)) & F.coalesce(
        F.col("start_age") <= F.col("end_age"), F.lit(True)
    )
    flow_ok = F.coalesce(F.forall(F.col("flow"), lambda p: p.isNotNull()), F.lit(False))
    return parsed.select(
        *[c for c in TASK_COLUMNS if c != "valid"],
        (parses & ordered).alias("bounds_ok"),
        flow_ok.alias("flow_ok"),
        (parses & ordered & flow_ok).alias("valid"),
    )


def task_flow_pairs(parsed: DataFrame) -> DataFrame:
    """(task_id, step, from_page, to_page) for each adjacent pair of each usable flow."""
    pairs = F.arrays_zip(
        F.slice(F.col("flow"), 1, F.greatest(F.size("flow") - 1, F.lit(0))).alias("from_page"),
        F.slice(F.col("flow"), 2, F.greatest(F.size("flow") - 1, F.lit(0))).alias("to_page"),
    )
    return (
        parsed.where(F.col("flow_ok") & (F.size("flow") >= 2))
        .select("task_id", F.posexplode(pairs).alias("_i", "_p"))
        .select(
            "task_id",
            (F.col("_i") + 1).cast("int").alias("step"),
            F.col("_p.from_page").alias("from_page"),
            F.col("_p.to_page").alias("to_page"),
        )
    )
