"""Small hand-built tables with the declared schemas."""

from __future__ import annotations

from pyspark.sql import functions as F

from visitlens.sources import schemas
from visitlens.sources.tables import type_visit_actions


def actions(spark, rows):
    """rows: dicts with any subset of the visit-action columns (others NULL)."""
    full = []
    for r in rows:
        d = {c: None for c in schemas.VISIT_ACTION_COLUMNS}
        d.update(r)
        if d["date"] is None and d["action_time"] is not None:
            d["date"] = d["action_time"][:10]
        if d["click_category_id"] is None:
            d["click_category_id"] = -1
        if d["click_product_id"] is None:
            d["click_product_id"] = -1
        full.append(tuple(d[c] for c in schemas.VISIT_ACTION_COLUMNS))
    return type_visit_actions(spark.createDataFrame(full, schemas.VISIT_ACTION_RAW))


def users(spark, rows):
    full = [(u, f"user_{u}", f"name_{u}", age, prof, gender) for u, age, prof, gender in rows]
    return spark.createDataFrame(full, schemas.USER_INFO)


def ads_log(spark, rows):
    """rows: (log_partition, log_offset, arrival_ts string, value)."""
    df = spark.createDataFrame(rows, "log_partition int, log_offset bigint, arrival_ts string, value string")
    return df.withColumn("arrival_ts", F.to_timestamp("arrival_ts"))
