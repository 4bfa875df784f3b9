"""Each batch job equals its expected-result SQL (run in DuckDB) on several table sets."""

import pytest

from tests.compare import assert_same, data_dir, duck
from visitlens import jobs
from visitlens.operators import sql

# category_report carries a run id; it is compared without it.
IGNORED = {"category_report": ("task_id",), "category_session_report": ("task_id",)}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_expected_sql(spark, dataset, name):
    folder = data_dir(dataset)
    con = duck(folder)
    rel = con.execute(sql.expected_sql(name))
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    ignore = IGNORED.get(name, ())
    got = getattr(jobs, name)(spark, folder)
    assert_same(got, rows, cols, ignore=ignore)
