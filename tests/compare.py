"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tests.conftest import data_root

INPUTS = [
    "user_visit_action", "user_info", "product_info", "city_info", "ads_log",
    "ad_click_totals", "ad_blacklist", "text_lines", "task_conditions",
]


def data_dir(name: str) -> str:
    return f"{data_root().rstrip('/')}/{name}"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, repr([_norm(x) for x in v]))
    return (5, str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, columns=None):
    if columns:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, duck_rows, duck_cols, ignore=()):
    cols = [c for c in spark_df.columns if c not in ignore]
    assert cols == list(duck_cols), (cols, duck_cols)
    idx = [duck_cols.index(c) for c in cols]
    got = normalise(spark_rows(spark_df, cols))
    want = normalise([tuple(r[i] for i in idx) for r in duck_rows])
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"first difference: got {g} want {w}"
