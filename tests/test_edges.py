"""Multi-file tables, extreme timestamps, malformed text, reruns and long flows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import data_dir
from visitlens import jobs
from visitlens.functions import adlog, conditions, dates
from visitlens.operators import flows
from visitlens.plans import maintenance
from visitlens.sources.tables import numbered_table, parse_day, parse_time


def test_streams_read_a_table_of_several_files(spark, scratch):
    one = data_dir("sf0.001")
    for name in ("ads_log", "text_lines", "ad_click_totals", "ad_blacklist"):
        spark.read.parquet(f"{one}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.daily_ad_clicks_stream, jobs.running_word_counts_stream, jobs.stream_record_counts, jobs.ad_click_totals_stream):
        a, b = (sorted(map(str, job(spark, folder).collect())) for folder in (one, scratch))
        assert a == b and len(a) > 0


def test_totals_stream_equals_the_batch_merge(spark):
    one = data_dir("sf0.001")
    cols = ["day", "userid", "adid", "click_count"]
    a, b = (Counter(tuple(r) for r in job(spark, one).select(*cols).collect()) for job in (jobs.ad_click_totals_stream, jobs.merge_daily_ad_counts))
    assert a == b


def test_every_64_bit_time_parses(spark):
    """Log times made up for the test: both ends of the integer and of the timestamp range."""
    edge = 9_223_372_036_854_775
    ms = [-(2**63), 2**63 - 1, edge, -edge, edge + 1, 1_750_694_400_999, -1]
    df = spark.createDataFrame([(m,) for m in ms], "ms bigint").withColumn("t", adlog.millis_to_time(F.col("ms")))
    for tz in ("UTC", "Asia/Shanghai", "America/New_York"):
        rows = dates.format_action_times(df.withColumn("day", adlog.event_day(F.col("t"), tz).cast("string")), "t", tz).select(
            "ms", "day", "date", "action_time").collect()
        got = {r.ms: r for r in rows}
        assert [got[m].day is None for m in ms] == [True, True, False, False, True, False, False]
        assert [got[m].date is None for m in ms] == [True] * 5 + [False] * 2
    assert got[-1].action_time == "1969-12-31 18:59:59"


def test_only_exact_date_and_time_text_parses(spark):
    """Malformed text made up for the test."""
    texts = ["2025-06-03", " 2025-06-3", "2025-6-3", "2025-06-31", "2025-06-03\n", "2025-06-03 10:00:00", "2025-06-03T10:00:00", "2025-06-03 1:00:00Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day(F.col("t")).alias("d"), parse_time(F.col("t")).alias("s")).collect()
    assert [r.d for r in rows] == [dt.date(2025, 6, 3)] + [None] * 7
    assert [r.s is not None for r in rows] == [i == 5 for i in range(8)]


def test_condition_values_may_look_like_keys(spark):
    df = spark.createDataFrame([('{keywords:"phone, brand:x", startAge:20}',)], "p string")
    assert df.select(conditions.params_map(F.col("p"))).first()[0] == {"keywords": "phone, brand:x", "startAge": "20"}


def test_blacklist_rerun_adds_nothing(spark, scratch):
    listed, found = (spark.createDataFrame([(u,) for u in us], "userid string") for us in (["1"], ["1", "2"]))
    for _ in range(2):
        maintenance.add_blacklist_members(listed, found, f"{scratch}/more")
    assert [r.userid for r in spark.read.parquet(f"{scratch}/more").collect()] == ["2"]


def test_funnel_of_a_long_flow(spark):
    rows = [(i, dt.date(2025, 6, 3), 1, "s", i + 1, dt.datetime(2025, 6, 3, 10, i // 60, i % 60)) for i in range(90)]
    acts = spark.createDataFrame(rows, "action_id bigint, date date, user_id bigint, session_id string, page_id bigint, action_time timestamp")
    got = flows.flow_funnel(acts, range(1, 101)).orderBy("step").collect()
    assert [r.sessions for r in got] == [1] * 90 + [0] * 10


def test_positions_have_no_gaps(spark):
    df = spark.createDataFrame([(i % 7, None if i % 3 else "b", i) for i in range(200)] + [(3, None, 4)] * 2, "a int, b string, c int")
    got = [tuple(r) for r in numbered_table(df.repartition(9)).orderBy("position").collect()]
    want = sorted([tuple(r) for r in df.collect()], key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))
    assert got == [(i + 1, *r) for i, r in enumerate(want)]


def test_products_follow_the_measured_labels(spark):
    source = spark.read.parquet(f"{data_dir('sf0.001')}/product_info.parquet")
    made = jobs.generate_product_dimension(spark, data_dir("sf0.001"), factor=30).collect()
    n = source.count()
    want = Counter(r.extend_info for r in source.collect())
    got = Counter(r.extend_info for r in made)
    assert len(made) == 30 * n and set(got) <= set(want)
    assert all(abs(got[k] / len(made) - want[k] / n) < 0.01 for k in want)
