"""Session ordering, transitions, conversion and funnels on hand-made and random sessions."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import builders
from visitlens.operators import filters, flows
from visitlens.operators.filters import Conditions

# A visit log built for the test: two sessions whose time order and arrival order differ.
VISITS = [
    dict(action_id=1, user_id=1, session_id="s1", page_id=1, action_time="2019-11-01 10:00:00", click_category_id=1),
    dict(action_id=2, user_id=1, session_id="s1", page_id=2, action_time="2019-11-01 10:00:01", click_category_id=1),
    dict(action_id=3, user_id=1, session_id="s1", page_id=3, action_time="2019-11-01 10:00:02", order_category_ids="1,2"),
    dict(action_id=4, user_id=1, session_id="s1", page_id=9, action_time="2019-11-01 10:00:03", pay_category_ids="2"),
    dict(action_id=5, user_id=1, session_id="s1", page_id=4, action_time="2019-11-01 10:00:04", click_category_id=2),
    dict(action_id=6, user_id=2, session_id="s2", page_id=2, action_time="2019-12-28 11:00:05", click_category_id=2),
    dict(action_id=7, user_id=2, session_id="s2", page_id=1, action_time="2019-12-28 11:00:00", click_category_id=3,
         order_category_ids="5"),
    dict(action_id=8, user_id=2, session_id="s2", page_id=3, action_time="2019-12-28 11:00:05",
         order_category_ids="4,4,", pay_category_ids="5"),
    dict(action_id=9, user_id=3, session_id="s3", page_id=1, action_time="2019-11-26 12:00:00", click_category_id=3),
    dict(action_id=10, user_id=4, session_id="s4", page_id=1, action_time="2019-11-26 12:00:00", click_category_id=3),
    dict(action_id=11, user_id=9, session_id="s5", page_id=1, action_time="2019-11-26 12:00:00", click_category_id=3),
    dict(action_id=12, user_id=1, session_id="s6", page_id=2, action_time="2019-12-29 00:00:00", click_category_id=3),
    dict(action_id=13, user_id=2, session_id="s7", page_id=1, action_time="2019-11-26 12:00:00"),
]
PEOPLE = [(1, 20, "student", "male"), (2, 50, "teacher", "female"), (3, 19, "student", "male"), (4, 51, "manager", "male")]
COND = Conditions(start_date="2019-11-01", end_date="2019-12-28", start_age=20, end_age=50)
FLOW = [1, 2, 3, 4, 5, 6, 7]


@pytest.fixture
def visits(spark):
    # Every row is delivered twice, as redeliveries do; results must not change.
    rows = VISITS + VISITS[:5]
    return builders.actions(spark, rows)


def _ratios(df):
    return {r.page_jump: (r.jumps, r.visits) for r in df.collect()}


def test_filter_actions_keeps_bounds_and_drops_unknown_users(spark, visits):
    got = filters.filter_actions(visits, builders.users(spark, PEOPLE), COND)
    assert sorted(r.action_id for r in got.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 13]


def test_visits_ignore_conditions(spark, visits):
    got = {r.page_id: r.visit_count for r in flows.page_visit_counts(visits, FLOW).collect()}
    assert got == {1: 6, 2: 3, 3: 2, 4: 1}


@pytest.mark.parametrize("chunk", [1, 2, 3600])
def test_conversion_time_order_is_chunk_independent(spark, visits, chunk):
    seq = flows.sequence_sessions(visits, flows.TIME_ORDER, chunk_seconds=chunk)
    pairs = {(r.action_id): (r.from_page, r.to_page, r.pos) for r in seq.collect()}
    assert pairs[4] == (9, 4, 4)  # page 9 breaks 3 -> 4
    assert pairs[7] == (1, 2, 1) and pairs[6] == (2, 3, 2) and pairs[8] == (3, None, 3)


def test_conversion_orders(spark, visits):
    assert _ratios(flows.page_conversion(visits, FLOW)) == {"1-2": (2, 6), "2-3": (2, 3)}
    assert _ratios(flows.page_conversion(visits, FLOW, order=flows.ARRIVAL_ORDER)) == {"1-2": (1, 6), "2-3": (1, 3)}


def test_one_page_flow_gives_nothing(spark, visits):
    assert flows.page_conversion(visits, [3]).count() == 0
    assert filters.filter_flow_pages(visits, [3]).count() == 0


def _brute_sessions(rows):
    """Plain pandas: order each session by (time, id) and pair with the next action."""
    pdf = pd.DataFrame(rows).drop_duplicates("action_id")
    pdf = pdf.sort_values(["session_id", "action_time", "action_id"])
    pdf["to_page"] = pdf.groupby("session_id")["page_id"].shift(-1)
    pdf["pos"] = pdf.groupby("session_id").cumcount() + 1
    return pdf


def _random_rows(seed, n_sessions=30):
    rng = random.Random(seed)
    rows, aid = [], 0
    for s in range(n_sessions):
        # One session is a crawler with far more rows than the rest.
        length = 300 if s == 0 else rng.randint(1, 12)
        t = rng.randint(0, 86400 * 3)
        for _ in range(length):
            aid += 1
            t += rng.choice([0, 0, 1, 5, 40, 3000])
            rows.append(dict(
                action_id=aid, user_id=s, session_id=f"s{s:03d}", page_id=rng.randint(1, 5),
                action_time=pd.Timestamp(t, unit="s").strftime("%Y-%m-%d %H:%M:%S"),
            ))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_chunked_transitions_equal_plain_window(spark, seed):
    rows = _random_rows(seed)
    df = builders.actions(spark, rows + rows[:20])
    want = _brute_sessions(rows)
    expect = {int(r.action_id): (None if pd.isna(r.to_page) else int(r.to_page), int(r.pos)) for r in want.itertuples()}
    for chunk, hot, target in ((60, None, 1), (3600, None, 1), (3600, 100, 7), (3600, 100, 1)):
        seq = flows.sequence_sessions(df, chunk_seconds=chunk, hot_rows=hot, target_rows=target)
        got = {r.action_id: (r.to_page, r.pos) for r in seq.collect()}
        assert got == expect


def test_hot_sessions_get_finer_chunks(spark):
    rows = _random_rows(5)
    df = builders.actions(spark, rows)
    paired, keys = flows._chunked(df, flows.TIME_ORDER, 3600, 20, hot_rows=100, target_rows=10)
    per_chunk = paired.groupBy(*keys).count()
    crawler = per_chunk.where("session_id = 's000'")
    assert crawler.count() > 10
    assert crawler.agg(F.max("count")).first()[0] < 300


def test_a_busy_session_never_gets_longer_chunks_than_others(spark):
    """Its rate changes: 20 quiet hours with 10 actions each, then 400 actions in one hour."""
    times = [3600 * h + 300 * i for h in range(20) for i in range(10)] + [72000 + 9 * i for i in range(400)]
    rows = [dict(action_id=i, user_id=1, session_id="busy", page_id=i % 5, action_time=pd.Timestamp(t, unit="s").strftime("%Y-%m-%d %H:%M:%S"))
            for i, t in enumerate(times)]
    df = builders.actions(spark, rows)
    paired, keys = flows._chunked(df, flows.TIME_ORDER, 3600, 20, hot_rows=100, target_rows=50)
    assert paired.groupBy(*keys).count().agg(F.max("count")).first()[0] <= 51
    got = {r.pos: (r.from_page, r.to_page) for r in flows.sequence_sessions(df, hot_rows=100, target_rows=50).collect()}
    assert got == {i + 1: (i % 5, (i + 1) % 5 if i < 599 else None) for i in range(600)}


@pytest.mark.parametrize("seed", [3, 4])
def test_funnel_matches_brute_force(spark, seed):
    rows = _random_rows(seed)
    flow = [1, 2, 3]
    pdf = _brute_sessions(rows)
    depth = {}
    for sid, g in pdf.groupby("session_id"):
        pages = list(g["page_id"])
        best = 0
        for i in range(len(pages)):
            d = 0
            while d < len(flow) and i + d < len(pages) and pages[i + d] == flow[d]:
                d += 1
            best = max(best, d)
        depth[sid] = best
    expect = [sum(1 for v in depth.values() if v >= i) for i in range(1, 4)]
    got = flows.flow_funnel(builders.actions(spark, rows), flow).orderBy("step").collect()
    assert [r.sessions for r in got] == expect
    assert got[0].share == 1.0 or expect[0] == 0


def test_plan_has_no_python_and_no_cartesian(spark, visits):
    plan = flows.page_conversion(visits, FLOW)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_funnel_share_is_null_without_first_step(spark, visits):
    got = flows.flow_funnel(visits, [99, 1]).orderBy("step").collect()
    assert [(r.step, r.page_id, r.sessions, r.share) for r in got] == [(1, 99, 0, None), (2, 1, 0, None)]
