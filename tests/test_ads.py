"""Ad-click parsing, formatting, event days and blacklist thresholds."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import builders
from visitlens.functions.dates import with_date_partitions
from visitlens.operators import ads


def _log(spark, values):
    return builders.ads_log(spark, [(0, i, "2025-06-23 00:00:00", v) for i, v in enumerate(values)])


def test_parse_and_reject_cases(spark):
    # Log lines made up for the test, including damaged ones.
    values = [
        "1 a b 2 3 extra", "x a b 2 3", "1 a b 2", "", "-5 a  2 3", "99999999999999999999 a b c d", "+1 a b c d",
        "7\n a b c d",
    ]
    log = _log(spark, values)
    valid = {r.log_offset: r for r in ads.parse_ad_clicks(log).collect()}
    assert set(valid) == {0, 4}
    assert (valid[0].event_ms, valid[0].area, valid[0].city, valid[0].userid, valid[0].adid) == (1, "a", "b", "2", "3")
    assert (valid[4].event_ms, valid[4].city, valid[4].userid) == (-5, "", "2")
    rejects = {r.log_offset: r.reason for r in ads.ad_click_rejects(log).collect()}
    assert rejects == {
        1: "bad_timestamp", 2: "too_few_fields", 3: "too_few_fields", 5: "bad_timestamp", 6: "bad_timestamp",
        7: "bad_timestamp",
    }


def test_event_day_follows_the_zone(spark):
    log = _log(spark, ["1750694400000 north c 1 1"])
    clicks = ads.parse_ad_clicks(log)
    assert ads.ad_click_days(clicks, "UTC").first().day == dt.date(2025, 6, 23)
    assert ads.ad_click_days(clicks, "Asia/Shanghai").first().day == dt.date(2025, 6, 24)


field = st.text(alphabet=st.characters(blacklist_characters=" ", blacklist_categories=("Cs",)), min_size=1, max_size=8)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**40), 2**40), field, field, field, field), min_size=1, max_size=5))
def test_format_then_parse_gives_the_fields_back(spark, records):
    rows = [(0, i, "2025-06-23 00:00:00", f"{ms} {a} {c} {u} {d}") for i, (ms, a, c, u, d) in enumerate(records)]
    clicks = ads.parse_ad_clicks(builders.ads_log(spark, rows))
    lines = ads.format_ad_click_lines(clicks).withColumnRenamed("line", "value").withColumn(
        "arrival_ts", F.current_timestamp()
    )
    back = sorted(tuple(r)[2:] for r in ads.parse_ad_clicks(lines).select(*ads.PARSED_COLUMNS).collect())
    orig = sorted(tuple(r)[2:] for r in clicks.select(*ads.PARSED_COLUMNS).collect())
    assert back == orig


def test_unformattable_records_are_reported(spark):
    log = _log(spark, ["1 a  2 3", "1 a b 2 3"])
    clicks = ads.parse_ad_clicks(log)
    assert [r.log_offset for r in ads.format_ad_click_lines(clicks).collect()] == [1]
    assert [r.log_offset for r in ads.unformattable_ad_clicks(clicks).collect()] == [0]


def test_threshold_is_inclusive(spark):
    values = ["1750694400000 n c u49 7"] * 49 + ["1750694400000 n c u50 7"] * 50
    counts = ads.daily_ad_clicks(ads.parse_ad_clicks(_log(spark, values)))
    assert [r.userid for r in ads.blacklist_users(counts).collect()] == ["u50"]


def test_merge_blacklist_never_loses_members(spark):
    existing = spark.createDataFrame([("a",), ("b",)], "userid string")
    new = spark.createDataFrame([("b",), ("c",), ("c",)], "userid string")
    merged = {(r.userid, r.is_new) for r in ads.merge_blacklist(existing, new).collect()}
    assert merged == {("a", False), ("b", False), ("c", True)}
    again = existing.unionByName(spark.createDataFrame([("c",)], "userid string"))
    assert not [r for r in ads.merge_blacklist(again, new).collect() if r.is_new]


def test_merge_daily_counts_keeps_both_sides(spark):
    prior = spark.createDataFrame(
        [("2025-06-20:u1:1", 3), ("2025-06-23:u1:2", 4)], "hash_field string, click_count bigint"
    )
    new = ads.daily_ad_clicks(ads.parse_ad_clicks(_log(spark, ["1750694400000 n c u1 2", "1750694400000 n c u2 2"])))
    got = {(str(r.day), r.userid, r.adid): r.click_count for r in ads.merge_daily_counts(ads.parse_counter_keys(prior), new).collect()}
    assert got == {("2025-06-20", "u1", "1"): 3, ("2025-06-23", "u1", "2"): 5, ("2025-06-23", "u2", "2"): 1}


def test_date_partition_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 11, 26, 10, 0),)], "ts timestamp")
    r = with_date_partitions(df, "ts").first()
    assert (r.y, r.m, r.dt) == ("2019", "2019-11", "2019-11-26")
