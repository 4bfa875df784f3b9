"""Lenient task conditions and per-task reports."""

import datetime as dt

import pytest

from tests.compare import data_dir
from visitlens.operators import flows
from visitlens.operators.filters import Conditions
from visitlens.plans import reports, tasks
from visitlens.sources.tables import Warehouse

# Task rows made up for the test, in the lenient format of the task table.
TASKS = [
    ("t1", '{startDate:"2025-06-02", endDate:"2025-06-29", startAge: "20", endAge: "50", targetPageFlow:"1,2,3"}'),
    ("t2", '{startDate: "2025-06-10" , endDate:"2025-06-10", startAge: 25, endAge: 35, targetPageFlow:"7"}'),
    ("t3", '{startDate:"2025-06-29", endDate:"2025-06-02", startAge: "", endAge: "", targetPageFlow:"1,2,2,3"}'),
    ("t4", '{startDate:"", endDate:"", professionals: "programmer, manager", city: "3,7", gender:"female", targetPageFlow:" 1, 2 ,3"}'),
    ("t5", '{startDate:"2025-06-31", targetPageFlow:"1,x,3"}'),
]


@pytest.fixture
def parsed(spark):
    return tasks.parse_task_conditions(spark.createDataFrame(TASKS, "task_id string, params string"))


def test_parse_task_conditions(parsed):
    rows = {r.task_id: r for r in parsed.collect()}
    assert rows["t1"].start_date == dt.date(2025, 6, 2) and rows["t1"].end_age == 50 and rows["t1"].valid
    assert rows["t2"].start_age == 25 and rows["t2"].flow == [7] and rows["t2"].valid
    assert not rows["t3"].valid and rows["t3"].flow == [1, 2, 2, 3]
    assert rows["t4"].professionals == ["programmer", "manager"] and rows["t4"].cities == ["3", "7"]
    assert rows["t4"].start_date is None and rows["t4"].flow == [1, 2, 3] and rows["t4"].valid
    assert not rows["t5"].valid and not rows["t5"].bounds_ok


def test_task_flow_pairs(parsed):
    pairs = sorted((r.task_id, r.step, r.from_page, r.to_page) for r in tasks.task_flow_pairs(parsed).collect())
    assert [p for p in pairs if p[0] == "t3"] == [("t3", 1, 1, 2), ("t3", 2, 2, 2), ("t3", 3, 2, 3)]
    assert not [p for p in pairs if p[0] in ("t2", "t5")]


def _conditions(r, segments=False):
    extra = {}
    if segments:
        extra = dict(professionals=r.professionals, cities=r.cities, genders=r.genders,
                     keywords=r.keywords, category_ids=r.category_ids)
    return Conditions(r.start_date, r.end_date, r.start_age, r.end_age, **extra)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_per_task_reports_equal_single_runs(spark, dataset):
    wh = Warehouse(spark, data_dir(dataset))
    acts, users = wh.visit_actions(), wh.users()
    parsed = tasks.parse_task_conditions(wh.task_conditions())
    per_task = reports.category_report_per_task(acts, users, parsed)
    got = sorted(tuple(r) for r in per_task.collect())
    want = []
    for r in parsed.where("bounds_ok").collect():
        top, _ = reports.category_report(acts, users, _conditions(r), r.task_id)
        want += [tuple(x) for x in top.collect()]
    assert got == sorted(want)


def test_conversion_per_task_equals_single_flows(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    acts = wh.visit_actions()
    parsed = tasks.parse_task_conditions(wh.task_conditions())
    got = sorted((r.task_id, r.page_jump, round(r.ratio, 12)) for r in reports.conversion_report_per_task(acts, parsed).collect())
    want = []
    for r in parsed.where("flow_ok").collect():
        want += [(r.task_id, x.page_jump, round(x.ratio, 12)) for x in flows.page_conversion(acts, r.flow).collect()]
    assert got == sorted(want)


def test_far_bounds_are_clamped_to_the_data(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    # Task rows made up for the test: very wide bounds, and a range that lies outside the data.
    rows = [
        ("wide", '{startDate:"0001-01-01", endDate:"9999-12-31", startAge:"-5", endAge:"500"}'),
        ("outside", '{startDate:"1990-01-01", endDate:"1990-12-31"}'),
    ]
    parsed = tasks.parse_task_conditions(spark.createDataFrame(rows, "task_id string, params string"))
    got = reports.category_report_per_task(wh.visit_actions(), wh.users(), parsed)
    wide = sorted(tuple(r)[1:] for r in got.where("task_id = 'wide'").collect())
    same = Conditions("0001-01-01", "9999-12-31", -5, 500)
    top, _ = reports.category_report(wh.visit_actions(), wh.users(), same, "wide")
    assert wide == sorted(tuple(r)[1:] for r in top.collect())
    assert got.where("task_id = 'outside'").count() == 0
