"""Ready-to-run jobs: each takes a Spark session and a folder of input tables.

The folder holds one ``<table>.parquet`` per input table.  Parameters default
to a sample run (the conditions of a typical analysis task); every job is a
thin wrapper over the DataFrame functions of ``visitlens.operators``,
``visitlens.plans`` and ``visitlens.streaming``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions import dates
from visitlens.operators import ads, categories, filters, flows, influence, joins, products, quality, reach, recommend, sessions, users
from visitlens.operators.filters import Conditions
from visitlens.plans import maintenance, reports, tasks, warehouse
from visitlens.session import new_run_dir, pin_utc
from visitlens.sources.sinks import ParquetSink, ReportSink
from visitlens.sources.tables import Warehouse, numbered_table

SAMPLE_CONDITIONS = Conditions(start_date="2025-06-03", end_date="2025-06-26", start_age=20, end_age=50)
SAMPLE_FLOW = (1, 2, 3, 4, 5, 6, 7)


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    pin_utc(spark)
    return Warehouse(spark, data_dir)


def _sample_task_id(name: str) -> str:
    """A stable task id for a sample run, so reruns append under the same id."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"visitlens:{name}"))


# ---- reading and filtering -------------------------------------------------

def read_visit_actions(spark, data_dir) -> DataFrame:
    return _wh(spark, data_dir).visit_actions()


def actions_in_date_range(spark, data_dir, start_date="2025-06-03", end_date="2025-06-26") -> DataFrame:
    return filters.filter_dates(_wh(spark, data_dir).visit_actions(start_date, end_date), start_date, end_date)


def users_in_age_range(spark, data_dir, start_age=20, end_age=50) -> DataFrame:
    return filters.filter_ages(_wh(spark, data_dir).users(), start_age, end_age)


def filter_actions(spark, data_dir, cond: Conditions = SAMPLE_CONDITIONS) -> DataFrame:
    wh = _wh(spark, data_dir)
    return filters.filter_actions(wh.visit_actions(cond.start_date, cond.end_date), wh.users(), cond)


def filter_segments(
    spark, data_dir,
    cond: Conditions = Conditions(professionals=("programmer", "manager"), cities=("3", "7"), genders=("female",)),
) -> DataFrame:
    wh = _wh(spark, data_dir)
    return filters.filter_segments(wh.visit_actions(), wh.users(), cond)


def filter_by_parameter(spark, data_dir, column="search_keyword", value="laptop", required="search_keyword") -> DataFrame:
    return filters.filter_by_parameter(_wh(spark, data_dir).visit_actions(), column, value, required)


def flow_source_actions(spark, data_dir, flow=SAMPLE_FLOW) -> DataFrame:
    return filters.filter_flow_pages(_wh(spark, data_dir).visit_actions(), flow)


def dedupe_visit_actions(spark, data_dir) -> DataFrame:
    out = new_run_dir(spark, "deduplicated_actions")
    return maintenance.write_deduplicated_actions(_wh(spark, data_dir).visit_actions(), out)


def classify_actions(spark, data_dir) -> DataFrame:
    return categories.classify_actions(_wh(spark, data_dir).visit_actions())


def explode_id_lists(spark, data_dir) -> DataFrame:
    return quality.explode_id_lists(_wh(spark, data_dir).visit_actions())


# ---- joins -----------------------------------------------------------------

def actions_with_users(spark, data_dir) -> DataFrame:
    wh = _wh(spark, data_dir)
    return joins.actions_with_users(wh.visit_actions(), wh.users())


def actions_with_dimensions(spark, data_dir, area="north", seller="first_party") -> DataFrame:
    wh = _wh(spark, data_dir)
    return joins.lookup_dimensions(wh.visit_actions(), wh.cities(), wh.products(), area, seller)


# ---- categories --------------------------------------------------------------

def category_action_counts(spark, data_dir) -> DataFrame:
    return categories.category_action_counts(_wh(spark, data_dir).visit_actions())


def category_counts(spark, data_dir) -> DataFrame:
    return categories.category_counts(_wh(spark, data_dir).visit_actions())


def top_categories(spark, data_dir, k=10) -> DataFrame:
    return categories.top_categories(_wh(spark, data_dir).visit_actions(), k)


def category_session_clicks(spark, data_dir) -> DataFrame:
    return categories.category_session_clicks(_wh(spark, data_dir).visit_actions())


def top_category_sessions(spark, data_dir, k=10) -> DataFrame:
    acts = filters.dedupe_actions(
        _wh(spark, data_dir).visit_actions(), "session_id", "click_category_id", "order_category_ids", "pay_category_ids"
    )
    _, sessions = categories.top_categories_and_sessions(acts, k)
    return sessions


def clicks_in_top_categories(spark, data_dir, cond: Conditions = SAMPLE_CONDITIONS) -> DataFrame:
    wh = _wh(spark, data_dir)
    selected = filters.filter_actions(
        wh.visit_actions(cond.start_date, cond.end_date), wh.users(), cond, ("action_id", "session_id", *categories.KIND_COLUMNS)
    )
    top = categories.rank_categories(categories.count_categories(selected), 10)
    return categories.clicks_in_categories(selected, top).select("action_id", "session_id", "click_category_id")


def daily_top_categories(spark, data_dir, k=10) -> DataFrame:
    return categories.daily_top_categories(_wh(spark, data_dir).visit_actions(), k)


def top_categories_by_area(spark, data_dir, k=10) -> DataFrame:
    wh = _wh(spark, data_dir)
    return categories.top_categories_by_area(wh.visit_actions(), wh.cities(), k)


def product_click_counts(spark, data_dir) -> DataFrame:
    wh = _wh(spark, data_dir)
    return categories.product_click_counts(wh.visit_actions(), wh.products())


def approx_category_unique_users(spark, data_dir) -> DataFrame:
    return sessions.approx_category_unique_users(_wh(spark, data_dir).visit_actions())


def category_purchase_funnel(spark, data_dir) -> DataFrame:
    return categories.category_purchase_funnel(_wh(spark, data_dir).visit_actions())


# ---- products and users --------------------------------------------------------

def regional_product_report(spark, data_dir, k=10) -> DataFrame:
    wh = _wh(spark, data_dir)
    return products.regional_product_report(wh.visit_actions(), wh.products(), wh.cities(), k)


def products_ordered_together(spark, data_dir) -> DataFrame:
    return products.products_ordered_together(_wh(spark, data_dir).visit_actions())


def recommend_products(spark, data_dir, k=10) -> DataFrame:
    wh = _wh(spark, data_dir)
    return recommend.recommend_products(wh.visit_actions(), wh.products(), k)


def user_retention(spark, data_dir) -> DataFrame:
    return users.user_retention(_wh(spark, data_dir).visit_actions())


def visits_by_inactivity(spark, data_dir, gap_minutes=30) -> DataFrame:
    return users.visits_by_inactivity(_wh(spark, data_dir).visit_actions(), gap_minutes)


def page_payment_influence(spark, data_dir) -> DataFrame:
    return influence.page_payment_influence(_wh(spark, data_dir).visit_actions())


def user_profiles(spark, data_dir) -> DataFrame:
    wh = _wh(spark, data_dir)
    clicks = ads.parse_ad_clicks(wh.ads_log(), "value").select("value", "userid", "adid").distinct()  # redelivered lines count once
    return users.user_profiles(wh.visit_actions(), wh.users(), clicks)


def user_value_scores(spark, data_dir) -> DataFrame:
    return users.user_value_scores(_wh(spark, data_dir).visit_actions())


def category_weekly_reach(spark, data_dir, days=7) -> DataFrame:
    """Stores the sketches of all days, then answers every period from them."""
    folder = new_run_dir(spark, "category_reach")
    reach.store_days(_wh(spark, data_dir).visit_actions(), folder)
    return reach.category_reach(spark, folder, days)


# ---- page flows ----------------------------------------------------------------

def page_transitions(spark, data_dir) -> DataFrame:
    return flows.page_transitions(_wh(spark, data_dir).visit_actions())


def jumps_in_flow(spark, data_dir, flow=SAMPLE_FLOW) -> DataFrame:
    jumps = flows.jumps_in_flow(flows.page_transitions(_wh(spark, data_dir).visit_actions()), flow)
    return jumps.select("action_id", "session_id", "from_page", "to_page")


def page_visit_counts(spark, data_dir, flow=SAMPLE_FLOW) -> DataFrame:
    return flows.page_visit_counts(_wh(spark, data_dir).visit_actions(), flow)


def page_jump_counts(spark, data_dir, flow=SAMPLE_FLOW) -> DataFrame:
    return flows.page_jump_counts(_wh(spark, data_dir).visit_actions(), flow)


def page_conversion(spark, data_dir, flow=SAMPLE_FLOW) -> DataFrame:
    return flows.page_conversion(_wh(spark, data_dir).visit_actions(), flow)


def page_conversion_arrival_order(spark, data_dir, flow=SAMPLE_FLOW) -> DataFrame:
    return flows.page_conversion(_wh(spark, data_dir).visit_actions(), flow, order=flows.ARRIVAL_ORDER)


def page_exit_rates(spark, data_dir) -> DataFrame:
    return flows.page_exit_rates(_wh(spark, data_dir).visit_actions())


def page_conversion_by_day(spark, data_dir, flow=SAMPLE_FLOW) -> DataFrame:
    return flows.page_conversion_by_day(_wh(spark, data_dir).visit_actions(), flow)


def flow_funnel(spark, data_dir, flow=SAMPLE_FLOW) -> DataFrame:
    return flows.flow_funnel(_wh(spark, data_dir).visit_actions(), flow)


# ---- sessions and quality --------------------------------------------------------

def session_summary(spark, data_dir) -> DataFrame:
    return sessions.session_summary(_wh(spark, data_dir).visit_actions())


def session_length_quantiles(spark, data_dir) -> DataFrame:
    return sessions.session_length_quantiles(_wh(spark, data_dir).visit_actions())


def keyword_search_counts(spark, data_dir) -> DataFrame:
    return sessions.keyword_search_counts(_wh(spark, data_dir).visit_actions())


def search_outcomes(spark, data_dir) -> DataFrame:
    return sessions.search_outcomes(_wh(spark, data_dir).visit_actions())


def validate_visit_actions(spark, data_dir) -> DataFrame:
    wh = _wh(spark, data_dir)
    out = new_run_dir(spark, "validated_actions")
    return maintenance.quarantine_actions(
        wh.visit_actions(), wh.users(), wh.cities(), wh.products(), f"{out}/clean", f"{out}/quarantine"
    )


def duplicate_user_report(spark, data_dir) -> DataFrame:
    return quality.duplicate_user_report(_wh(spark, data_dir).users())


# ---- tasks and reports -------------------------------------------------------------

def parse_task_conditions(spark, data_dir) -> DataFrame:
    return tasks.parse_task_conditions(_wh(spark, data_dir).task_conditions()).select(*tasks.TASK_COLUMNS)


def task_flow_pairs(spark, data_dir) -> DataFrame:
    return tasks.task_flow_pairs(tasks.parse_task_conditions(_wh(spark, data_dir).task_conditions()))


# Reports append to the result tables of ``sink``; without one they go to a folder of their own.

def _report_sink(spark) -> ParquetSink:
    return ParquetSink(new_run_dir(spark, "reports"))


def category_report(spark, data_dir, cond: Conditions = SAMPLE_CONDITIONS, task_id=None, sink: ReportSink | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    top, _ = reports.category_report(
        wh.visit_actions(cond.start_date, cond.end_date), wh.users(), cond,
        task_id or _sample_task_id("category_report"), sink or _report_sink(spark)
    )
    return top


def category_session_report(spark, data_dir, cond: Conditions = SAMPLE_CONDITIONS, task_id=None, sink: ReportSink | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    _, sess = reports.category_report(
        wh.visit_actions(cond.start_date, cond.end_date), wh.users(), cond,
        task_id or _sample_task_id("category_report"), sink or _report_sink(spark)
    )
    return sess


def conversion_report(spark, data_dir, flow=SAMPLE_FLOW, task_id=None, sink: ReportSink | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    return reports.conversion_report(
        wh.visit_actions(), flow, task_id or _sample_task_id("conversion_report"), sink or _report_sink(spark)
    )


def category_report_per_task(spark, data_dir, sink: ReportSink | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    parsed = tasks.parse_task_conditions(wh.task_conditions())
    return reports.category_report_per_task(wh.visit_actions(), wh.users(), parsed, sink=sink or _report_sink(spark))


def category_report_with_segments(spark, data_dir, sink: ReportSink | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    parsed = tasks.parse_task_conditions(wh.task_conditions())
    return reports.category_report_per_task(
        wh.visit_actions(), wh.users(), parsed, with_segments=True, sink=sink or _report_sink(spark)
    )


def conversion_report_per_task(spark, data_dir, sink: ReportSink | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    parsed = tasks.parse_task_conditions(wh.task_conditions())
    return reports.conversion_report_per_task(wh.visit_actions(), parsed, sink=sink or _report_sink(spark))


def load_warehouse(spark, data_dir, database="visitlens_mall") -> DataFrame:
    pin_utc(spark)
    location = new_run_dir(spark, "warehouse")
    return warehouse.load_warehouse(spark, database, data_dir, location=location)


def preview_table(spark, data_dir, table="user_visit_action", rows=100, database="visitlens_preview") -> DataFrame:
    """Loads the warehouse, prints the first rows of each table and returns one table in key order."""
    pin_utc(spark)
    warehouse.load_warehouse(spark, database, data_dir, location=new_run_dir(spark, "preview"))
    numbered = numbered_table(spark.table(f"`{database}`.`{table}`"))
    for name in warehouse.WAREHOUSE_TABLES:
        if name == table:  # its rows are in order by now, so only the first are read
            numbered.drop("position").show(rows)
        else:
            loaded = spark.table(f"`{database}`.`{name}`")
            loaded.orderBy(*loaded.columns).show(rows)
    return numbered


def write_actions_by_date(spark, data_dir) -> DataFrame:
    wh = _wh(spark, data_dir)
    return warehouse.write_actions_by_date(wh.visit_actions(), new_run_dir(spark, "actions_by_date"))


# ---- ad clicks (batch) ------------------------------------------------------------------

def format_action_times(spark, data_dir, tz="UTC") -> DataFrame:
    """The event time of each ad click as the date and time text of the action table."""
    clicks = ads.parse_ad_clicks(_wh(spark, data_dir).ads_log())
    return dates.format_action_times(clicks, "event_time", tz).select("log_partition", "log_offset", "date", "action_time")


def parse_ad_clicks(spark, data_dir) -> DataFrame:
    return ads.parse_ad_clicks(_wh(spark, data_dir).ads_log())


def ad_click_rejects(spark, data_dir) -> DataFrame:
    return ads.ad_click_rejects(_wh(spark, data_dir).ads_log())


def format_ad_click_lines(spark, data_dir) -> DataFrame:
    clicks = ads.parse_ad_clicks(_wh(spark, data_dir).ads_log())
    return maintenance.report_unformattable(clicks, new_run_dir(spark, "unformattable_clicks"))


def ad_click_days_in_zone(spark, data_dir, tz="Asia/Shanghai") -> DataFrame:
    return ads.ad_click_days(ads.parse_ad_clicks(_wh(spark, data_dir).ads_log()), tz)


def daily_ad_clicks(spark, data_dir, tz="UTC") -> DataFrame:
    return ads.daily_ad_clicks(ads.parse_ad_clicks(_wh(spark, data_dir).ads_log()), tz)


def ad_payment_attribution(spark, data_dir) -> DataFrame:
    wh = _wh(spark, data_dir)
    return ads.ad_payment_attribution(ads.parse_ad_clicks(wh.ads_log()), wh.visit_actions())


def ad_clicks_by_area_city_day(spark, data_dir, tz="UTC") -> DataFrame:
    return ads.ad_clicks_by_area_city_day(ads.parse_ad_clicks(_wh(spark, data_dir).ads_log()), tz)


def blacklist_users(spark, data_dir, threshold=50, tz="UTC") -> DataFrame:
    counts = ads.daily_ad_clicks(ads.parse_ad_clicks(_wh(spark, data_dir).ads_log()), tz)
    return ads.blacklist_users(counts, threshold)


def drop_blacklisted_clicks(spark, data_dir) -> DataFrame:
    wh = _wh(spark, data_dir)
    return ads.drop_blacklisted(ads.parse_ad_clicks(wh.ads_log()), wh.blacklist()).select(*ads.PARSED_COLUMNS)


def merge_blacklist(spark, data_dir, threshold=50, tz="UTC") -> DataFrame:
    wh = _wh(spark, data_dir)
    offenders = ads.blacklist_users(ads.daily_ad_clicks(ads.parse_ad_clicks(wh.ads_log()), tz), threshold)
    return maintenance.add_blacklist_members(wh.blacklist(), offenders, new_run_dir(spark, "blacklist_additions"))


def merge_daily_ad_counts(spark, data_dir, tz="UTC") -> DataFrame:
    wh = _wh(spark, data_dir)
    out = new_run_dir(spark, "ad_click_totals")
    return maintenance.replace_counter_table(wh.click_totals(), ads.parse_ad_clicks(wh.ads_log()), out, tz)


def top_ads_per_area_day(spark, data_dir, tz="UTC", k=3) -> DataFrame:
    return ads.top_ads_per_area_day(ads.parse_ad_clicks(_wh(spark, data_dir).ads_log()), tz, k)


def approx_daily_ad_clickers(spark, data_dir, tz="UTC") -> DataFrame:
    return ads.approx_daily_ad_clickers(ads.parse_ad_clicks(_wh(spark, data_dir).ads_log()), tz)


# ---- streams, replayed from the stored log --------------------------------------------------
# Each run keeps its checkpoint and tables under a fresh folder of the shared
# work dir, reads the log as a file stream until it is exhausted, and returns
# the durable result.

STREAM_ORIGIN = "2025-06-23 00:00:00"


def _stream_root(spark, name):
    return new_run_dir(spark, f"streams/{name}")


def _one_table(data_dir, name):
    """A path pattern that a file stream takes for a single file as well as for a folder of part files."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _log_stream(spark, data_dir):
    from visitlens.streaming.sources import ads_log_stream

    pin_utc(spark)
    return ads_log_stream(spark, _one_table(data_dir, "ads_log"), pattern="*.parquet")


def ad_click_ingest_stream(spark, data_dir) -> DataFrame:
    from visitlens.streaming import adclicks

    root = _stream_root(spark, "ingest")
    adclicks.run_until_stopped(adclicks.start_ad_click_ingest(_log_stream(spark, data_dir), root))
    return adclicks.ingested_clicks(spark, root)


def stream_record_counts(spark, data_dir) -> DataFrame:
    from visitlens.streaming import adclicks

    root = _stream_root(spark, "record_counts")
    adclicks.run_until_stopped(adclicks.start_ad_click_ingest(_log_stream(spark, data_dir), root, preview_rows=0))
    return adclicks.stream_record_counts(spark, root)


def daily_ad_clicks_stream(spark, data_dir, tz="UTC") -> DataFrame:
    from visitlens.streaming import adclicks

    root = _stream_root(spark, "daily_counts")
    adclicks.run_until_stopped(adclicks.start_daily_ad_clicks(_log_stream(spark, data_dir), root, tz))
    return adclicks.daily_ad_clicks_result(spark, root)


def ad_blacklist_stream(spark, data_dir, threshold=50, tz="UTC") -> DataFrame:
    from visitlens.streaming import adclicks

    wh = _wh(spark, data_dir)
    root = _stream_root(spark, "blacklist")
    q = adclicks.start_ad_blacklist(
        _log_stream(spark, data_dir), root, wh.click_totals(), wh.blacklist(), threshold, tz
    )
    adclicks.run_until_stopped(q)
    return adclicks.ad_blacklist_result(spark, root, wh.blacklist())


def ad_click_totals_stream(spark, data_dir, tz="UTC") -> DataFrame:
    """The durable click totals per day, user and ad after the whole log, keys that it never touched included."""
    from visitlens.streaming import adclicks

    wh = _wh(spark, data_dir)
    root = _stream_root(spark, "totals")
    adclicks.run_until_stopped(adclicks.start_ad_blacklist(_log_stream(spark, data_dir), root, wh.click_totals(), wh.blacklist(), tz=tz))
    return adclicks.ad_totals_result(spark, root)


def accepted_ad_clicks_stream(spark, data_dir, threshold=50, tz="UTC", batch_minutes=60) -> DataFrame:
    from visitlens.streaming import adclicks

    wh = _wh(spark, data_dir)
    root = _stream_root(spark, "accepted")
    q = adclicks.start_accepted_ad_clicks(
        _log_stream(spark, data_dir), root, wh.click_totals(), wh.blacklist(),
        origin=STREAM_ORIGIN, batch_minutes=batch_minutes, threshold=threshold, tz=tz,
    )
    adclicks.run_until_stopped(q)
    return adclicks.accepted_ad_clicks_result(spark, root)


def daily_ad_clicks_watermarked_stream(spark, data_dir, delay_minutes=120, tz="UTC", batch_minutes=60) -> DataFrame:
    from visitlens.streaming import adclicks

    root = _stream_root(spark, "watermarked")
    q = adclicks.start_watermarked_daily_ad_clicks(
        _log_stream(spark, data_dir), root, origin=STREAM_ORIGIN, batch_minutes=batch_minutes,
        delay_minutes=delay_minutes, tz=tz,
    )
    adclicks.run_until_stopped(q)
    return adclicks.watermarked_daily_ad_clicks_result(spark, root)


def windowed_ad_clicks_by_city_stream(spark, data_dir) -> DataFrame:
    from visitlens.streaming import adclicks

    root = _stream_root(spark, "windowed")
    adclicks.run_until_stopped(adclicks.start_windowed_clicks_by_city(_log_stream(spark, data_dir), root))
    return adclicks.windowed_clicks_by_city_result(spark, root)


def distinct_ad_lines_stream(spark, data_dir) -> DataFrame:
    from visitlens.streaming import adclicks

    root = _stream_root(spark, "distinct_lines")
    adclicks.run_until_stopped(adclicks.start_distinct_ad_lines(_log_stream(spark, data_dir), root))
    return adclicks.distinct_ad_lines_result(spark, root)


def publish_clean_ad_clicks_stream(spark, data_dir, publish=None) -> DataFrame:
    """Clean ad clicks, each once and with its city; ``publish`` takes the new ones of every batch."""
    from visitlens.streaming import publishing

    root = _stream_root(spark, "clean_clicks")
    publishing.start_clean_clicks(_log_stream(spark, data_dir), _wh(spark, data_dir).cities(), root, publish).awaitTermination()
    return publishing.clean_clicks_result(spark, root)


def running_word_counts_stream(spark, data_dir) -> DataFrame:
    from visitlens.streaming import words
    from visitlens.streaming.sources import text_lines_stream

    pin_utc(spark)
    root = _stream_root(spark, "word_counts")
    lines = text_lines_stream(spark, _one_table(data_dir, "text_lines"), pattern="*.parquet")
    words.start_running_word_counts(lines, root).awaitTermination()
    return words.running_word_counts_result(spark, root)


# ---- stand-in data -------------------------------------------------------------------------

def generate_user_dimension(spark, data_dir, seed=7) -> DataFrame:
    """Stand-in users for every user id seen in the actions or the user table."""
    from visitlens.sources import synthetic

    wh = _wh(spark, data_dir)
    ids = wh.visit_actions().select("user_id").unionByName(wh.users().select("user_id"))
    return synthetic.generate_users(ids, wh.users(), seed)


def generate_product_dimension(spark, data_dir, factor=100, seed=7) -> DataFrame:
    """Stand-in products, ``factor`` times as many as the product table has."""
    from visitlens.sources import synthetic

    return synthetic.generate_products(_wh(spark, data_dir).products(), factor, seed)


def generate_visit_actions(spark, data_dir, seed=7) -> DataFrame:
    """Stand-in sessions for every (session, user) of the action table."""
    from visitlens.sources import synthetic

    actions = _wh(spark, data_dir).visit_actions()
    sessions = actions.groupBy("session_id").agg(F.min("user_id").alias("user_id"))
    return synthetic.generate_actions(sessions, actions, seed)


def generate_ad_clicks(spark, data_dir, seed=7) -> DataFrame:
    """A stand-in line for every record of the ad-click log."""
    from visitlens.sources import synthetic

    wh = _wh(spark, data_dir)
    return synthetic.generate_ad_clicks(wh.ads_log(), wh.cities(), wh.users(), seed)
