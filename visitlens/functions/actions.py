"""Expressions over one visit action: its kind and its category tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK, ORDER, PAY = "click", "order", "pay"


def is_click(col: str = "click_category_id") -> Column:
    """A click has a click category that is neither NULL nor -1."""
    c = F.col(col)
    return c.isNotNull() & (c != -1)


def action_kind() -> Column:
    """First match wins: click, else order (list not NULL), else pay, else NULL."""
    return (
        F.when(is_click(), F.lit(CLICK))
        .when(F.col("order_category_ids").isNotNull(), F.lit(ORDER))
        .when(F.col("pay_category_ids").isNotNull(), F.lit(PAY))
    )


def id_tokens(c: Column) -> Column:
    """Split a comma list; tokens stay untrimmed text, repeats kept, empty ones dropped."""
    return F.filter(F.split(c, ",", -1), lambda t: t != F.lit(""))


def kind_categories() -> Column:
    """The category texts the action counts for, according to its kind."""
    return (
        F.when(is_click(), F.array(F.col("click_category_id").cast("string")))
        .when(F.col("order_category_ids").isNotNull(), id_tokens(F.col("order_category_ids")))
        .when(F.col("pay_category_ids").isNotNull(), id_tokens(F.col("pay_category_ids")))
        .otherwise(F.array().cast("array<string>"))
    )


def all_category_tokens() -> Column:
    """Every category the row mentions: the click id as text and both lists' tokens."""
    click = F.when(is_click(), F.array(F.col("click_category_id").cast("string"))).otherwise(
        F.array().cast("array<string>")
    )
    orders = F.coalesce(id_tokens(F.col("order_category_ids")), F.array().cast("array<string>"))
    pays = F.coalesce(id_tokens(F.col("pay_category_ids")), F.array().cast("array<string>"))
    return F.concat(click, orders, pays)


def norm_label(c: Column) -> Column:
    """Segment matching form: spaces trimmed, lower case."""
    return F.lower(F.trim(c))
