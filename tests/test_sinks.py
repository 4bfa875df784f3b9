"""Report sinks, warehouse loading and date-partitioned writes, by round trip."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from visitlens.plans import reports, warehouse
from visitlens.operators.filters import Conditions
from visitlens.sources import schemas
from visitlens.sources.sinks import JdbcSink, ParquetSink, TableSink
from visitlens.sources.tables import SchemaMismatch, Warehouse, bind_schema

COND = Conditions("2025-06-03", "2025-06-26", 20, 50)


def test_category_report_appends_to_jdbc(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    url = f"jdbc:derby:memory:reports{uuid.uuid4().hex};create=true"
    sink = JdbcSink(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    top, sess = reports.category_report(wh.visit_actions(), wh.users(), COND, "task-1", sink)
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    back = spark.read.jdbc(url, reports.CATEGORY_TOP10, properties=props)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in top.collect())
    back_s = spark.read.jdbc(url, reports.CATEGORY_SESSION_TOP10, properties=props)
    assert back_s.count() == sess.count() > 0
    assert {r.task_id for r in back_s.collect()} == {"task-1"}


def test_failed_write_fails_the_run(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    sink = JdbcSink("jdbc:derby:memory:nowhere", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    with pytest.raises(Exception):
        reports.category_report(wh.visit_actions(), wh.users(), COND, "task-2", sink)


def test_parquet_and_table_sinks(spark, tmp_path):
    wh = Warehouse(spark, data_dir("sf0.001"))
    sink = ParquetSink(str(tmp_path / "reports"))
    rows = reports.conversion_report(wh.visit_actions(), [1, 2, 3], "task-3", sink)
    assert sorted(tuple(r) for r in sink.read(spark, reports.JUMP_PAGE_RATIO).collect()) == sorted(
        tuple(r) for r in rows.collect()
    )
    db = f"reports_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    TableSink(db).append(rows, reports.JUMP_PAGE_RATIO)
    TableSink(db).append(rows, reports.JUMP_PAGE_RATIO)
    assert spark.table(f"{db}.{reports.JUMP_PAGE_RATIO}").count() == 2 * rows.count()


def test_load_warehouse_replaces_and_counts(spark, tmp_path):
    src = data_dir("odd")
    db = f"mall_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in warehouse.load_warehouse(spark, db, src, str(tmp_path / "wh")).collect()}
    for name in warehouse.WAREHOUSE_TABLES:
        assert counts[name] == spark.read.parquet(f"{src}/{name}.parquet").count()


def test_missing_or_incompatible_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "user_id bigint, username string")
    with pytest.raises(SchemaMismatch):
        bind_schema(df, schemas.USER_INFO)
    bad = spark.createDataFrame([("1", "a", "b", 1, "p", "g")], "user_id string, username string, name string, age int, professional string, gender string")
    with pytest.raises(SchemaMismatch):
        bind_schema(bad, schemas.USER_INFO)
    narrow = spark.createDataFrame([(1, "a", "b", 1, "p", "g")], "user_id int, username string, name string, age int, professional string, gender string")
    assert bind_schema(narrow, schemas.USER_INFO).schema == schemas.USER_INFO


def test_write_actions_by_date_round_trip(spark, tmp_path):
    wh = Warehouse(spark, data_dir("odd"))
    acts = wh.visit_actions()
    folders = warehouse.write_actions_by_date(acts, str(tmp_path / "by_date"))
    distinct = acts.select("action_id").distinct().count()
    assert folders.agg(F.sum("row_count")).first()[0] == distinct
    r = folders.orderBy("dt").first()
    assert r.path == f"y={r.y}/m={r.m}/dt={r.dt}" and r.m.startswith(r.y + "-")


def test_preview_table_orders_by_key(spark, tmp_path):
    from visitlens.sources.tables import preview_table

    db = f"preview_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    spark.range(100).selectExpr("99 - id AS k").write.saveAsTable(f"{db}.t")
    assert [r.k for r in preview_table(spark, f"{db}.t", 3, ["k"]).collect()] == [0, 1, 2]


def test_preview_stream_prints_batches(spark, tmp_path):
    from visitlens.streaming.sources import ads_log_stream, preview_stream

    q = preview_stream(ads_log_stream(spark, data_dir("sf0.001"), pattern="ads_log.parquet"), 2,
                       trigger={"availableNow": True}, checkpoint=str(tmp_path / "ck"))
    q.awaitTermination()
    progress = q.recentProgress
    assert sum(p["numInputRows"] for p in progress) == Warehouse(spark, data_dir("sf0.001")).ads_log().count()
    assert "Console" in progress[-1]["sink"]["description"]


def test_maintenance_writers_round_trip(spark, tmp_path):
    from visitlens.operators import ads
    from visitlens.plans import maintenance

    wh = Warehouse(spark, data_dir("odd"))
    acts = wh.visit_actions()
    dedup = maintenance.write_deduplicated_actions(acts, str(tmp_path / "dedup"))
    assert dedup.count() == acts.select("action_id").distinct().count()

    reasons = maintenance.quarantine_actions(
        acts, wh.users(), wh.cities(), wh.products(), str(tmp_path / "clean"), str(tmp_path / "quarantine")
    )
    clean = spark.read.parquet(str(tmp_path / "clean"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() + quarantined.count() == dedup.count()
    assert quarantined.select("action_id").distinct().count() == reasons.select("action_id").distinct().count()

    clicks = ads.parse_ad_clicks(wh.ads_log())
    first = sorted(map(tuple, maintenance.replace_counter_table(wh.click_totals(), clicks, str(tmp_path / "totals")).collect()))
    again = sorted(map(tuple, maintenance.replace_counter_table(wh.click_totals(), clicks, str(tmp_path / "totals")).collect()))
    want = ads.merge_daily_counts(ads.parse_counter_keys(wh.click_totals()), ads.daily_ad_clicks(clicks))
    assert first == again == sorted(map(tuple, want.collect()))

    offenders = ads.blacklist_users(ads.daily_ad_clicks(clicks), 5)
    path = str(tmp_path / "blacklist")
    maintenance.add_blacklist_members(wh.blacklist(), offenders, path)
    added = spark.read.parquet(path).count()
    grown = wh.blacklist().unionByName(spark.read.parquet(path))
    maintenance.add_blacklist_members(grown, offenders, path)
    assert spark.read.parquet(path).count() == added
