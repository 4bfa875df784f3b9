"""Category reach from stored sketches against exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import data_dir
from visitlens.operators import reach
from visitlens.sources.tables import Warehouse


def test_periods_are_answered_from_stored_days(spark, scratch):
    actions = Warehouse(spark, data_dir("sf0.01")).visit_actions().where("date <= '2025-06-14'")
    last = dt.date(2025, 6, 14)
    reach.store_days(actions.where(F.col("date") < last), scratch + "/reach")
    reach.store_days(actions.where(F.col("date") == last), scratch + "/reach")  # a new day reads only its own actions
    users = {}
    for r in actions.where("click_category_id <> -1").select("date", "click_category_id", "user_id").distinct().collect():
        users.setdefault((r.date, r.click_category_id), set()).add(r.user_id)
    days, categories = ({k[n] for k in users} for n in (0, 1))
    want = {}
    for day in days:
        for c in categories:
            period = set().union(*(users.get((day - dt.timedelta(days=n), c), ()) for n in range(7)))
            if period:
                want[day, c] = len(period)
    got = {(r.day, r.click_category_id): r.approx_users for r in reach.category_reach(spark, scratch + "/reach").collect()}
    assert got.keys() == want.keys()
    errors = sorted(abs(got[k] - want[k]) / want[k] for k in want)
    assert errors[int(len(errors) * 0.95)] <= 0.05 and errors[-1] <= 0.1
