"""Declared schemas of the warehouse tables and the ad-click log.

Columns are bound by name on read; the order here is the order of every
output that carries these columns.
"""

from pyspark.sql import types as T

VISIT_ACTION_RAW = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

VISIT_ACTION_COLUMNS = [f.name for f in VISIT_ACTION_RAW.fields]

LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

ADS_LOG = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

AD_CLICK_TOTALS = T.StructType(
    [
        T.StructField("hash_field", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)

AD_BLACKLIST = T.StructType([T.StructField("userid", T.StringType())])

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TASK_CONDITIONS = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("params", T.StringType()),
    ]
)

# Table name -> declared schema, for readers that take a folder of tables.
TABLES = {
    "user_visit_action": VISIT_ACTION_RAW,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ads_log": ADS_LOG,
    "ad_click_totals": AD_CLICK_TOTALS,
    "ad_blacklist": AD_BLACKLIST,
    "text_lines": TEXT_LINES,
    "task_conditions": TASK_CONDITIONS,
}
