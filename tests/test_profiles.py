import collections

from tests import builders
from tests.conftest import data_root
from visitlens import jobs
from visitlens.operators.users import visits_by_inactivity


def most(counts):
    return min(counts, key=lambda k: (-counts[k], k)) if counts else None


def test_profiles_equal_counting_row_by_row(spark):
    folder = f"{data_root()}/odd"
    raw = {n: spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in ("user_visit_action", "user_info", "ads_log")}
    acts, info = {r.action_id: r for r in raw["user_visit_action"]}, collections.defaultdict(set)
    for r in raw["user_info"]:
        info[r.user_id].add((r.age, r.professional, r.gender))
    mine, ads = collections.defaultdict(list), collections.defaultdict(collections.Counter)
    for r in acts.values():
        mine[r.user_id].append(r)
    for value in {r.value for r in raw["ads_log"]}:
        f = value.split(" ")
        if len(f) >= 5 and f[0].removeprefix("-").isdecimal():
            ads[f[3]][f[4]] += 1
    got = jobs.user_profiles(spark, folder).collect()
    assert len(got) == len(info.keys() | mine.keys())
    for r in got:
        rows, ad = mine[r.user_id], ads[str(r.user_id)]
        assert (r.age, r.professional, r.gender) in (info.get(r.user_id) or {(None, None, None)})
        clicks = [a for a in rows if a.click_category_id not in (None, -1)]
        rest = [a for a in rows if a.click_category_id in (None, -1)]
        orders = [a for a in rest if a.order_category_ids is not None]
        paid = [a for a in rest if a.order_category_ids is None and a.pay_category_ids is not None]
        assert (str(r.last_active) if rows else r.last_active) == max((a.date for a in rows), default=None)
        assert tuple(r)[5:] == (len({a.session_id for a in rows}), len(orders), len(paid), most(collections.Counter(a.city_id for a in rows)),
                                most(collections.Counter(a.click_category_id for a in clicks)), sum(ad.values()), most(ad))


def test_visits_leave_out_actions_without_user_or_time(spark):
    # Actions made up for the test: a delivery that comes twice, a missing session, user and time.
    rows = builders.actions(spark, [
        dict(action_id=i, user_id=user, session_id=session, page_id=1, action_time=time, date="2025-06-03")
        for i, user, session, time in (
            (1, 1, "a", "2025-06-03 23:50:00"), (1, 1, "a", "2025-06-03 23:50:00"), (2, 1, None, "2025-06-04 00:20:00"),
            (3, 1, "a", "2025-06-04 00:50:01"), (4, None, "b", "2025-06-03 10:00:00"), (5, 1, "a", None), (6, 2, "c", None))])
    visits = visits_by_inactivity(rows)
    got = sorted(tuple(r) for r in visits.withColumns({c: visits[c].cast("string") for c in ("start_time", "end_time")}).collect())
    assert got == [(1, 1, "2025-06-03 23:50:00", "2025-06-04 00:20:00", 2, 2), (1, 2, "2025-06-04 00:50:01", "2025-06-04 00:50:01", 1, 1)]
    assert visits_by_inactivity(rows.limit(0)).count() == 0
