import collections

import numpy as np

from tests.conftest import data_root
from visitlens import jobs
from visitlens.operators.influence import page_payment_influence
from visitlens.sources.tables import Warehouse


def walk(chance, removed=None):
    """Chance to reach PAID from START, by repeating the steps until nothing changes."""
    value = collections.defaultdict(float, PAID=1.0)
    for _ in range(20_000):
        change = 0.0
        for x, steps in chance.items():
            new = sum(n * value[y] for y, n in steps.items() if y != removed) / sum(steps.values())
            change, value[x] = max(change, abs(new - value[x])), new
        if change < 1e-13:
            break
    return value["START"]


def test_chances_equal_walking_all_paths(spark):
    folder = f"{data_root()}/odd"
    sessions = collections.defaultdict(list)
    for r in {r.action_id: r for r in spark.read.parquet(f"{folder}/user_visit_action.parquet").collect()}.values():
        sessions[r.session_id].append(r)
    steps, paying = collections.defaultdict(collections.Counter), 0
    for rows in sessions.values():
        path, end = ["START"], "LEFT"
        for r in sorted(rows, key=lambda r: (r.action_time, r.action_id)):
            path.append(r.page_id)
            if r.click_category_id in (None, -1) and r.order_category_ids is None and r.pay_category_ids is not None:
                end = "PAID"
                break
        paying += end == "PAID"
        for x, y in zip(path, [*path[1:], end], strict=True):
            steps[x][y] += 1
    got = {r.page_id: r for r in jobs.page_payment_influence(spark, folder).collect()}
    assert got.keys() == steps.keys() - {"START"}
    for page, r in got.items():
        assert np.isclose(r.base_chance, paying / len(sessions)) and 0 <= r.paid_chance <= r.base_chance
        assert np.isclose(r.paid_chance, walk(steps, page), atol=1e-8)
    assert page_payment_influence(Warehouse(spark, folder).visit_actions().limit(0)).count() == 0
