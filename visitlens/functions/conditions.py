"""Task conditions: lenient JSON (unquoted keys, quoted or bare values)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Condition keys of a task, as stored in its params text.
DATE_KEYS = ("startDate", "endDate")
AGE_KEYS = ("startAge", "endAge")
LIST_KEYS = ("professionals", "city", "gender", "keywords", "categoryIds")
FLOW_KEY = "targetPageFlow"


def params_map(params: Column) -> Column:
    """All condition values as text; bare numbers keep their digits."""
    return F.from_json(params, "map<string,string>", {"allowUnquotedFieldNames": "true"})


def value_of(m: Column, key: str) -> Column:
    """A trimmed value, NULL when the key is missing or the value is blank."""
    v = F.trim(F.element_at(m, F.lit(key)))
    return F.when(v != F.lit(""), v)


def list_of(m: Column, key: str) -> Column:
    """Trimmed, non-empty comma tokens; an empty list when missing."""
    v = F.coalesce(F.element_at(m, F.lit(key)), F.lit(""))
    return F.filter(F.transform(F.split(v, ",", -1), lambda t: F.trim(t)), lambda t: t != F.lit(""))


def flow_of(m: Column) -> Column:
    """Page ids of the target flow in order, repeats kept; NULL items where a token is not an integer."""
    return F.transform(list_of(m, FLOW_KEY), lambda t: t.try_cast("bigint"))
