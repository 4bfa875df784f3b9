"""Publishing clean ad clicks from the live log for other jobs to use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.operators import ads
from visitlens.sources.sinks import write_kafka_lines
from visitlens.streaming.sources import kafka_ads_log_stream
from visitlens.streaming.store import EpochStore

PUBLISHED = ["log_partition", "log_offset", "event_time", "city_id", "userid", "adid"]
DELIVERY = ["arrival_ts", "log_partition", "log_offset"]
KNOWN = "value string, arrival_ts timestamp, log_partition int, log_offset bigint, event_time timestamp, city_id bigint, userid string, adid string, part int"
DAY_PARTS = 64
"""Known lines are laid out by event day modulo this number, so a batch reads few parts of them."""


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per distinct ``value``: the one that arrived first, ties by log position."""
    rest = [c for c in lines.columns if c not in ("value", *DELIVERY)]
    return lines.groupBy("value").agg(F.min(F.struct(*DELIVERY, *rest)).alias("_first")).select("value", "_first.*")


def start_clean_clicks(log: DataFrame, cities: DataFrame, state_root: str, publish: Callable[[DataFrame], None] | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Publish every readable click of the log once, and set unreadable lines aside.

    Lines with the same text are deliveries of one click.  The first batch that
    brings it hands it to ``publish``, as rows of ``PUBLISHED``.  If a later batch
    brings an earlier delivery, the stored click takes its log position, so the
    stored result doesn't depend on how the log is cut into batches.  After a
    crash, the last batch is published again; its log positions tell copies.
    """
    store = EpochStore(state_root, partitions={"clean_clicks": ["part"]})
    schema = log.sparkSession.createDataFrame([], KNOWN).schema

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        clicks = ads.recognise_cities(earliest_deliveries(batch.select("value", *DELIVERY)), cities).persist()
        try:
            store.write(clicks.where("city_id is null").select("log_partition", "log_offset", "value"), "unreadable", epoch)
            day = F.coalesce(F.unix_date(F.to_date("event_time")), F.lit(0))
            clean = clicks.where("city_id is not null").withColumn("part", F.pmod(day, F.lit(DAY_PARTS)))
            parts = [r.part for r in clean.select("part").distinct().collect()]
            known = store.read_state(spark, "clean_clicks", schema, epoch, earliest_deliveries, where=F.col("part").isin(parts))
            before = known.select("value", F.struct(*DELIVERY).alias("_known"))
            new = clean.join(before, "value", "left").where(F.col("_known").isNull() | (F.struct(*DELIVERY) < F.col("_known")))
            store.write(new.select(*schema.fieldNames(), F.col("_known").isNull().alias("fresh")), "clean_clicks", epoch)
            if publish is not None:
                written = spark.read.parquet(store.folder("clean_clicks", epoch))
                publish(written.where("fresh").select(*PUBLISHED))
            store.maybe_snapshot(spark, "clean_clicks", schema, epoch, earliest_deliveries)
        finally:
            clicks.unpersist()

    writer = log.writeStream.foreachBatch(handle).option("checkpointLocation", store.checkpoint_location())
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def clean_clicks_result(spark: SparkSession, state_root: str) -> DataFrame:
    """All clean clicks so far, each with the log position of its earliest delivery."""
    schema = spark.createDataFrame([], KNOWN).schema
    return earliest_deliveries(EpochStore(state_root).read(spark, "clean_clicks", schema).drop("epoch")).select(*PUBLISHED)


def start_live_clean_clicks(spark: SparkSession, brokers: str, cities: DataFrame, state_root: str, topic: str = "ads_log",
                            clean_topic: str = "clean_ad_clicks") -> StreamingQuery:
    """Read ``topic`` every three seconds and publish its clean clicks to ``clean_topic``, as JSON without a key.

    The first start reads from the latest offset on, later ones go on where the
    last one stopped.  Needs Spark's Kafka connector on the classpath.
    """

    def publish(clicks: DataFrame) -> None:
        write_kafka_lines(clicks.select(F.to_json(F.struct(*PUBLISHED)).alias("line")), brokers, clean_topic)

    return start_clean_clicks(kafka_ads_log_stream(spark, brokers, topic), cities, state_root, publish, {"processingTime": "3 seconds"})
