"""Streaming jobs over the ad-click log.

Each ``start_*`` function takes the raw log as a streaming DataFrame
(``log_partition, log_offset, arrival_ts, value``, from Kafka or files), a
state root and a trigger, and returns the running ``StreamingQuery``.  The
matching ``*_result`` function reads the durable output back as a batch
DataFrame.  ``run_*`` entry points start a query and block until it stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions import adlog
from visitlens.operators import ads
from visitlens.streaming.counters import CounterTable, summed
from visitlens.streaming.store import EpochStore

_LOW_BATCH = -(2**62)

PARSED = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("adid", T.StringType()),
    ]
)
INGESTED = ["log_partition", "log_offset", "event_time", "area", "city", "userid", "adid"]
REJECTS = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
DAILY = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("userid", T.StringType()),
        T.StructField("adid", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)
USERS = T.StructType([T.StructField("userid", T.StringType())])
LISTED = T.StructType([T.StructField("userid", T.StringType()), T.StructField("listed_batch", T.LongType())])
MAXIMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("max_event_time", T.TimestampType())])
RECORD_COUNTS = T.StructType(
    [
        T.StructField("records", T.LongType()),
        T.StructField("valid_records", T.LongType()),
        T.StructField("rejected_records", T.LongType()),
    ]
)


def _start(df: DataFrame, store: EpochStore, handler, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", store.checkpoint_location())
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_until_stopped(query: StreamingQuery) -> StreamingQuery:
    """Block until the query stops (or, with an ``availableNow`` trigger, has read everything)."""
    query.awaitTermination()
    return query


# ---- ingest, quarantine, preview and record counts -------------------------------

def start_ad_click_ingest(
    log: DataFrame, state_root: str, trigger: dict | None = None, preview_rows: int = 10
) -> StreamingQuery:
    """Parse each micro-batch; valid clicks and rejected lines go to their own tables.

    The first ``preview_rows`` clicks of each batch are printed for operators.
    Per-batch record counts are reported as the observed metric ``ad_log``.
    """
    store = EpochStore(state_root)
    reason = adlog.reject_reason(F.col("value"))
    observed = log.observe(
        "ad_log",
        F.count(F.lit(1)).alias("records"),
        F.count_if(reason.isNull()).alias("valid_records"),
        F.count_if(reason.isNotNull()).alias("rejected_records"),
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            clicks = ads.parse_ad_clicks(batch).select(*INGESTED)
            store.write(clicks, "clicks", epoch)
            store.write(ads.ad_click_rejects(batch), "rejects", epoch)
            counts = batch.agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(reason.isNull()).alias("valid_records"),
                F.count_if(reason.isNotNull()).alias("rejected_records"),
            )
            store.write(counts, "record_counts", epoch)
            if preview_rows:
                print(f"-- ad clicks, batch {epoch} --")
                clicks.show(preview_rows, truncate=False)
        finally:
            batch.unpersist()

    return _start(observed, store, handle, trigger)


def ingested_clicks(spark: SparkSession, state_root: str) -> DataFrame:
    return EpochStore(state_root).read(spark, "clicks", PARSED).select(*INGESTED)


def ingest_rejects(spark: SparkSession, state_root: str) -> DataFrame:
    return EpochStore(state_root).read(spark, "rejects", REJECTS).drop("epoch")


def stream_record_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Totals over all batches; a replayed batch overwrote its own row, so nothing doubles."""
    per_batch = EpochStore(state_root).read(spark, "record_counts", RECORD_COUNTS)
    return per_batch.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in RECORD_COUNTS.fieldNames()]
    )


# ---- running daily counts ---------------------------------------------------------

def start_daily_ad_clicks(log: DataFrame, state_root: str, tz: str = "UTC", trigger: dict | None = None) -> StreamingQuery:
    """Running counts per (event day, userid, adid) in checkpointed state, never evicted.

    Update mode emits the keys touched by each batch with their new totals.
    """
    store = EpochStore(state_root)
    counts = ads.daily_ad_clicks(ads.parse_ad_clicks(log), tz)

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write(batch, "daily_counts", epoch)

    return _start(counts, store, handle, trigger, mode="update")


def latest_counts(spark: SparkSession, state_root: str, table: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """Per key, the value emitted by the latest batch."""
    rows = EpochStore(state_root).read(spark, table, schema)
    value = [c for c in schema.fieldNames() if c not in key]
    return rows.groupBy(*key).agg(*[F.max_by(c, "epoch").alias(c) for c in value])


def daily_ad_clicks_result(spark: SparkSession, state_root: str) -> DataFrame:
    return latest_counts(spark, state_root, "daily_counts", DAILY, ads.KEY)


# ---- blacklist from running totals ------------------------------------------------------

def start_ad_blacklist(
    log: DataFrame,
    state_root: str,
    prior_totals: DataFrame,
    initial_blacklist: DataFrame,
    threshold: int = 50,
    tz: str = "UTC",
    compact_every: int = 50,
    trigger: dict | None = None,
) -> StreamingQuery:
    """List every user whose streamed plus prior count on one (day, ad) reaches the threshold.

    Totals are durable and bucketed (see ``counters``); each batch adds its
    counts, reads only the buckets it touches and lists only users not listed before.
    """
    store, table = EpochStore(state_root, compact_every), CounterTable(state_root, compact_every=compact_every)
    table.begin(log.sparkSession, ads.parse_counter_keys(prior_totals))
    initial = initial_blacklist.select("userid")

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        counts = ads.daily_ad_clicks(ads.parse_ad_clicks(batch), tz).persist()
        earlier = table.read(spark, epoch, table.touched(counts)).withColumn("new", F.lit(False))
        totals = summed(earlier.unionByName(counts.withColumn("new", F.lit(True))), F.max("new").alias("new")).where("new")
        known = store.read_state(spark, "blacklist_added", USERS, epoch, _distinct_users, initial)
        store.write(ads.blacklist_users(totals, threshold).join(known, "userid", "left_anti"), "blacklist_added", epoch)
        store.maybe_snapshot(spark, "blacklist_added", USERS, epoch, _distinct_users, initial)
        table.add(spark, counts, epoch)
        counts.unpersist()

    return _start(log, store, handle, trigger)


def ad_blacklist_result(spark: SparkSession, state_root: str, initial_blacklist: DataFrame) -> DataFrame:
    added = EpochStore(state_root).read(spark, "blacklist_added", USERS).select("userid")
    return initial_blacklist.select("userid").unionByName(added).distinct()


def ad_totals_result(spark: SparkSession, state_root: str) -> DataFrame:
    """The totals of all keys, also of those that the stream never touched."""
    return CounterTable(state_root).result(spark)


# ---- the self-feeding blacklist ------------------------------------------------------------

def start_accepted_ad_clicks(
    log: DataFrame,
    state_root: str,
    prior_totals: DataFrame,
    initial_blacklist: DataFrame,
    origin: str,
    batch_minutes: int = 60,
    threshold: int = 50,
    tz: str = "UTC",
    compact_every: int = 50,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Drop clicks of users listed before each logical batch, count the rest, list new offenders.

    Logical batches cut ``arrival_ts`` into ``batch_minutes`` from ``origin``,
    independent of how Spark cuts micro-batches (which must deliver records
    in arrival order).  Each micro-batch reads only state written by earlier
    micro-batches, and of the counters only the buckets it touches, then writes
    accepted rows, their counts and newly listed users under its own id.
    """
    store, table = EpochStore(state_root, compact_every), CounterTable(state_root, compact_every=compact_every)
    table.begin(log.sparkSession, ads.parse_counter_keys(prior_totals))
    initial_listed = initial_blacklist.select("userid", F.lit(_LOW_BATCH).cast("bigint").alias("listed_batch"))

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        clicks = ads.parse_ad_clicks(batch, "arrival_ts").withColumn(
            "batch", ads.arrival_batch(F.col("arrival_ts"), origin, batch_minutes)
        ).persist()
        listed = store.read_state(spark, "listed", LISTED, epoch, _first_listing, initial_listed)
        prior = table.read(spark, epoch, table.touched(ads.with_event_day(clicks, tz)))
        accepted, _, new = ads.accepted_ad_clicks(clicks, prior, listed, threshold, tz)
        accepted = accepted.select(
            "batch", "log_partition", "log_offset", "event_time", "area", "city", "userid", "adid", "day"
        ).persist()
        store.write(accepted.drop("day"), "accepted", epoch)
        store.write(new, "listed", epoch)
        table.add(spark, accepted.groupBy(*ads.KEY).agg(F.count(F.lit(1)).alias("click_count")), epoch)
        store.maybe_snapshot(spark, "listed", LISTED, epoch, _first_listing, initial_listed)
        accepted.unpersist()
        clicks.unpersist()

    return _start(log, store, handle, trigger)


def _sum_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*ads.KEY).agg(F.sum("click_count").alias("click_count"))


def _first_listing(df: DataFrame) -> DataFrame:
    return df.groupBy("userid").agg(F.min("listed_batch").alias("listed_batch"))


def _distinct_users(df: DataFrame) -> DataFrame:
    return df.select("userid").distinct()


def _max_per_batch(df: DataFrame) -> DataFrame:
    return df.groupBy("batch").agg(F.max("max_event_time").alias("max_event_time"))


def accepted_ad_clicks_result(spark: SparkSession, state_root: str) -> DataFrame:
    acc = EpochStore(state_root).read(
        spark, "accepted", T.StructType([T.StructField("batch", T.LongType())] + PARSED.fields)
    )
    return acc.drop("epoch")


# ---- daily counts with a lateness limit --------------------------------------------------------

def start_watermarked_daily_ad_clicks(
    log: DataFrame,
    state_root: str,
    origin: str,
    batch_minutes: int = 60,
    delay_minutes: int = 120,
    tz: str = "UTC",
    compact_every: int = 50,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Daily counts that drop records of days already closed by the watermark.

    The watermark follows logical batches of ``arrival_ts`` (see
    ``ads.watermarked_daily_clicks``), so results do not depend on how
    micro-batches are cut.  After each batch, days whose end the watermark
    has passed are closed: their final counts are emitted once to
    ``closed_days`` and their counters are never read again.
    """
    store = EpochStore(state_root, compact_every)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        clicks = ads.parse_ad_clicks(batch, "arrival_ts").withColumn(
            "batch", ads.arrival_batch(F.col("arrival_ts"), origin, batch_minutes)
        ).persist()
        earlier = store.read_state(spark, "batch_max", MAXIMA, epoch, _max_per_batch)
        store.write(ads.watermarked_daily_clicks(clicks, delay_minutes, tz, earlier), "counts", epoch)
        store.write(ads.batch_maxima(clicks), "batch_max", epoch)
        _close_days(spark, store, epoch, earlier, delay_minutes, tz)
        store.maybe_snapshot(spark, "batch_max", MAXIMA, epoch, _max_per_batch)
        store.maybe_snapshot(spark, "counts", DAILY, epoch, _open_day_counts(store, epoch, delay_minutes, tz))
        clicks.unpersist()

    return _start(log, store, handle, trigger)


def _watermark_after(spark, store: EpochStore, epoch: int, delay_minutes: int):
    """The watermark once batch ``epoch`` is done: largest event time so far minus the delay."""
    maxima = store.read_state(spark, "batch_max", MAXIMA, epoch + 1, _max_per_batch)
    return maxima.agg(F.max("max_event_time") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")).first()[0]


def _open_day_counts(store: EpochStore, epoch: int, delay_minutes: int, tz: str):
    """Merge for the counter snapshot: sums per key, keeping only days the watermark has not closed.

    Closed days were emitted to ``closed_days`` when they closed, so their
    counters are released from the state that later batches read.
    """

    def merge(df: DataFrame) -> DataFrame:
        summed = _sum_counts(df)
        wm = _watermark_after(df.sparkSession, store, epoch, delay_minutes)
        if wm is None:
            return summed
        return summed.where(ads.day_end(F.col("day"), tz) > F.lit(wm))

    return merge


def _close_days(spark, store: EpochStore, epoch: int, earlier: DataFrame, delay_minutes: int, tz: str) -> None:
    """Emit the final counts of days closed by this batch's advance of the watermark."""
    delay = F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    wm_now = _watermark_after(spark, store, epoch, delay_minutes)
    wm_before = earlier.agg(F.max("max_event_time") - delay).first()[0]
    # Not the state after this batch: if the batch is replayed, its own snapshot already lacks the days it closed.
    own = store.read_epochs(spark, "counts", DAILY, [epoch]).drop("epoch")
    counts = _sum_counts(store.read_state(spark, "counts", DAILY, epoch, lambda df: df).unionByName(own))
    end = ads.day_end(F.col("day"), tz)
    closing = counts.where(F.lit(False)) if wm_now is None else counts.where(end <= F.lit(wm_now))
    if wm_before is not None:
        closing = closing.where(end > F.lit(wm_before))
    store.write(closing, "closed_days", epoch)


def start_native_watermarked_daily_ad_clicks(
    log: DataFrame,
    state_root: str,
    delay_minutes: int = 120,
    tz: str = "UTC",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Daily counts with Spark's own watermark: one-day event-time windows in ``tz``, append mode.

    Event times are shifted to wall time in ``tz`` so that day windows align
    with local midnight.  Each day is emitted once, when the watermark passes
    its end, and its state is evicted.  Spark filters late records with the
    watermark of the previous micro-batch, so this is one micro-batch more
    lenient than ``start_watermarked_daily_ad_clicks``, whose rule uses the
    watermark at the start of each logical batch and does not depend on how
    micro-batches are cut.
    """
    store = EpochStore(state_root)
    clicks = ads.parse_ad_clicks(log).withColumn("_local", F.from_utc_timestamp("event_time", tz))
    counts = (
        clicks.withWatermark("_local", f"{int(delay_minutes)} minutes")
        .groupBy(F.window("_local", "1 day").alias("w"), "userid", "adid")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(F.to_date(F.col("w.start")).alias("day"), "userid", "adid", "click_count")
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write(batch, "closed_days", epoch)

    return _start(counts, store, handle, trigger, mode="append")


def native_watermarked_daily_ad_clicks_result(spark: SparkSession, state_root: str) -> DataFrame:
    """Days emitted so far (a day appears once its end has passed the watermark)."""
    return EpochStore(state_root).read(spark, "closed_days", DAILY).drop("epoch")


def watermarked_daily_ad_clicks_result(spark: SparkSession, state_root: str) -> DataFrame:
    """Final counts: every accepted record, closed days and days still open alike."""
    counts = EpochStore(state_root).read(spark, "counts", DAILY)
    return (
        counts.groupBy(*ads.KEY)
        .agg(F.sum("click_count").alias("click_count"))
        .where(F.col("click_count") > 0)
    )


# ---- sliding windows per city ---------------------------------------------------------------------

def start_windowed_clicks_by_city(
    log: DataFrame,
    state_root: str,
    length: str = "60 minutes",
    slide: str = "10 minutes",
    watermark: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clicks per city in sliding event-time windows aligned to the epoch.

    Without ``watermark`` nothing is dropped as late and window state is
    kept; with one, Spark drops late rows and releases finished windows.
    """
    store = EpochStore(state_root)
    clicks = ads.parse_ad_clicks(log)
    if watermark:
        clicks = clicks.withWatermark("event_time", watermark)
    counts = clicks.groupBy(F.window("event_time", length, slide).alias("w"), "area", "city").agg(
        F.count(F.lit(1)).alias("click_count")
    )
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "area", "city", "click_count"
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write(batch, "window_counts", epoch)

    return _start(out, store, handle, trigger, mode="update")


WINDOWED = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)


def windowed_clicks_by_city_result(spark: SparkSession, state_root: str) -> DataFrame:
    return latest_counts(spark, state_root, "window_counts", WINDOWED, ["window_start", "window_end", "area", "city"])


# ---- first delivery of each distinct line ------------------------------------------------------------

def start_distinct_ad_lines(log: DataFrame, state_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Drop redelivered copies: keep each distinct line's first delivery, across batches.

    Checkpointed state holds, per line, its earliest delivery by (arrival_ts,
    log_partition, log_offset) and the times of the first and the latest batch
    that brought it.  Only lines whose two times are equal are new.
    """
    store = EpochStore(state_root)
    delivery = ["arrival_ts", "log_partition", "log_offset"]
    lines = (
        log.where(adlog.reject_reason(F.col("value")).isNull())
        .withColumn("_batch", F.current_timestamp())  # one and the same moment for a whole batch
        .groupBy("value")
        .agg(
            F.min(F.struct(*delivery)).alias("_first"),
            F.min("_batch").alias("_new"),
            F.max("_batch").alias("_latest"),
        )
    )
    firsts = ads.parse_ad_clicks(lines.where(F.col("_new") == F.col("_latest")).select("value", "_first.*"))

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write(batch.select(*INGESTED), "first_deliveries", epoch)

    return _start(firsts, store, handle, trigger, mode="update")


def distinct_ad_lines_result(spark: SparkSession, state_root: str) -> DataFrame:
    return EpochStore(state_root).read(spark, "first_deliveries", PARSED).drop("epoch")


__all__ = [n for n in dir() if n.startswith(("start_", "run_")) or n.endswith("_result")]
