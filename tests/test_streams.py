"""Streams: batch-cut independence, restart from the checkpoint, replayed batches, brute-force oracles."""

import collections
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.compare import data_dir
from visitlens.operators import ads
from visitlens.sources.tables import Warehouse
from visitlens.streaming import adclicks, words
from visitlens.streaming.counters import INDEX, TOTALS, CounterTable, summed
from visitlens.streaming.sources import ads_log_stream, text_lines_stream

ORIGIN = "2019-11-26 00:00:00"
# Ad-click lines made up for the test: (batch, epoch ms, userid, adid, copies).
G2 = [
    (0, 1574726400000, "1", "1", 2), (0, 1574726400000, "2", "1", 1), (0, 1574726400000, "2", "2", 2),
    (0, 1574783999999, "3", "1", 2), (1, 1574726400001, "1", "1", 1), (1, 1574784000000, "3", "1", 1),
    (2, 1574899200000, "1", "2", 1), (2, 1574899200000, "2", "2", 1), (2, 1574899200000, "3", "2", 1),
]


def _g2_log(spark):
    rows, off = [], 0
    for batch, ms, user, ad, copies in G2:
        for _ in range(copies):
            arrival = (dt.datetime(2019, 11, 26) + dt.timedelta(minutes=60 * batch + 1 + off % 50)).isoformat(" ")
            rows.append((0, off, arrival, f"{ms} north alpha {user} {ad}"))
            off += 1
    return builders.ads_log(spark, rows)


def _spool(spark, log, folder):
    """Write the log as one file per hour of arrival, oldest first, like a delivered stream."""
    hours = sorted(r[0] for r in log.select(F.date_trunc("hour", "arrival_ts")).distinct().collect())
    for i, h in enumerate(hours):
        part = log.where(F.date_trunc("hour", "arrival_ts") == F.lit(h)).toPandas()
        part["arrival_ts"] = part["arrival_ts"].dt.tz_localize("UTC")
        part.to_parquet(f"{folder}/ads_log-{i:05d}.parquet", index=False, coerce_timestamps="us")
        os.utime(f"{folder}/ads_log-{i:05d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return len(hours)


def _empty_state(spark):
    totals = spark.createDataFrame([], "hash_field string, click_count bigint")
    blacklist = spark.createDataFrame([], "userid string")
    return totals, blacklist


def _accepted_run(spark, src, root, tz, threshold=3):
    totals, blacklist = _empty_state(spark)
    q = adclicks.start_accepted_ad_clicks(
        ads_log_stream(spark, src, max_files_per_trigger=1), root, totals, blacklist,
        origin=ORIGIN, batch_minutes=60, threshold=threshold, tz=tz, compact_every=2,
    )
    adclicks.run_until_stopped(q)


@pytest.mark.parametrize("tz,listed,accepted", [("UTC", {"1", "3"}, [7, 2, 1]), ("Asia/Shanghai", {"1"}, [7, 2, 2])])
def test_feedback_blacklist_over_micro_batches(spark, tmp_path, tz, listed, accepted):
    src, root = str(tmp_path / "src"), str(tmp_path / "state")
    os.makedirs(src)
    _spool(spark, _g2_log(spark), src)
    _accepted_run(spark, src, root, tz)
    got = adclicks.accepted_ad_clicks_result(spark, root)
    per_batch = collections.Counter(r.batch for r in got.collect())
    assert [per_batch[b] for b in range(3)] == accepted
    users = {r.userid for r in adclicks.EpochStore(root).read(spark, "listed", adclicks.LISTED).collect()}
    assert users == listed


def test_feedback_blacklist_survives_restart_and_replay(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "state")
    os.makedirs(src)
    log = _g2_log(spark)
    _spool(spark, log, src)
    files = sorted(glob.glob(f"{src}/*.parquet"))
    held = str(tmp_path / "held")
    os.makedirs(held)
    for f in files[1:]:
        os.rename(f, f"{held}/{os.path.basename(f)}")
    _accepted_run(spark, src, root, "UTC")
    for f in sorted(glob.glob(f"{held}/*.parquet")):
        os.rename(f, f"{src}/{os.path.basename(f)}")
    _accepted_run(spark, src, root, "UTC")
    first = sorted(tuple(r) for r in adclicks.accepted_ad_clicks_result(spark, root).collect())
    # Forget that the last batch was committed: the restart replays it.
    commits = sorted(glob.glob(f"{root}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _accepted_run(spark, src, root, "UTC")
    again = sorted(tuple(r) for r in adclicks.accepted_ad_clicks_result(spark, root).collect())
    assert first == again and len(first) == 10


def _brute_accepted(clicks, prior, initial, threshold, minutes, origin, day_of):
    """Sequential simulation of the feedback loop, one logical batch at a time."""
    listed = set(initial)
    totals = collections.Counter(prior)
    by_batch = collections.defaultdict(list)
    o = dt.datetime.fromisoformat(origin)
    for c in clicks:
        b = int((c["arrival_ts"] - o).total_seconds() // (minutes * 60))
        by_batch[b].append(c)
    accepted = set()
    for b in sorted(by_batch):
        touched = set()
        for c in by_batch[b]:
            if c["userid"] in listed:
                continue
            accepted.add((c["log_partition"], c["log_offset"]))
            k = (day_of(c), c["userid"], c["adid"])
            totals[k] += 1
            touched.add(k)
        for k in touched:
            if totals[k] >= threshold:
                listed.add(k[1])
    return accepted, listed


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_accepted_matches_sequential_simulation(spark, tmp_path, dataset):
    folder = data_dir(dataset)
    wh = Warehouse(spark, folder)
    parsed = ads.parse_ad_clicks(wh.ads_log(), "arrival_ts")
    clicks = [r.asDict() for r in parsed.collect()]
    prior = {(r.day, r.userid, r.adid): r.click_count for r in ads.parse_counter_keys(wh.click_totals()).collect()}
    initial = [r.userid for r in wh.blacklist().collect()]
    want, _ = _brute_accepted(clicks, prior, initial, 5, 60, "2025-06-23 00:00:00", lambda c: c["event_time"].date())
    root = str(tmp_path / "state")
    q = adclicks.start_accepted_ad_clicks(
        ads_log_stream(spark, folder, pattern="ads_log.parquet"), root, wh.click_totals(), wh.blacklist(),
        origin="2025-06-23 00:00:00", threshold=5,
    )
    adclicks.run_until_stopped(q)
    got = {(r.log_partition, r.log_offset) for r in adclicks.accepted_ad_clicks_result(spark, root).collect()}
    assert got == want


def test_daily_stream_equals_batch_and_blacklist(spark, tmp_path):
    folder = data_dir("odd")
    wh = Warehouse(spark, folder)
    root = str(tmp_path / "daily")
    adclicks.run_until_stopped(adclicks.start_daily_ad_clicks(ads_log_stream(spark, folder, pattern="ads_log.parquet"), root))
    stream = sorted(tuple(r) for r in adclicks.daily_ad_clicks_result(spark, root).collect())
    batch = sorted(tuple(r) for r in ads.daily_ad_clicks(ads.parse_ad_clicks(wh.ads_log())).collect())
    assert stream == batch

    root2 = str(tmp_path / "blacklist")
    q = adclicks.start_ad_blacklist(
        ads_log_stream(spark, folder, pattern="ads_log.parquet"), root2, wh.click_totals(), wh.blacklist(), 5
    )
    adclicks.run_until_stopped(q)
    got = {r.userid for r in adclicks.ad_blacklist_result(spark, root2, wh.blacklist()).collect()}
    merged = ads.merge_daily_counts(ads.parse_counter_keys(wh.click_totals()), ads.daily_ad_clicks(ads.parse_ad_clicks(wh.ads_log())))
    touched = ads.daily_ad_clicks(ads.parse_ad_clicks(wh.ads_log())).select(*ads.KEY)
    want = {r.userid for r in merged.join(touched, ads.KEY, "left_semi").where("click_count >= 5").collect()}
    want |= {r.userid for r in wh.blacklist().collect()}
    assert got == want


def test_watermarked_matches_simulation(spark, tmp_path):
    folder = data_dir("odd")
    wh = Warehouse(spark, folder)
    clicks = [r.asDict() for r in ads.parse_ad_clicks(wh.ads_log(), "arrival_ts").collect()]
    o = dt.datetime(2025, 6, 23)
    by_batch = collections.defaultdict(list)
    for c in clicks:
        by_batch[int((c["arrival_ts"] - o).total_seconds() // 3600)].append(c)
    counts, seen_max = collections.Counter(), None
    for b in sorted(by_batch):
        wm = None if seen_max is None else seen_max - dt.timedelta(minutes=120)
        for c in by_batch[b]:
            end = dt.datetime.combine(c["event_time"].date() + dt.timedelta(days=1), dt.time())
            if wm is None or end > wm:
                counts[(c["event_time"].date(), c["userid"], c["adid"])] += 1
        m = max(c["event_time"] for c in by_batch[b])
        seen_max = m if seen_max is None else max(seen_max, m)
    root = str(tmp_path / "wm")
    q = adclicks.start_watermarked_daily_ad_clicks(
        ads_log_stream(spark, folder, pattern="ads_log.parquet"), root, origin="2025-06-23 00:00:00"
    )
    adclicks.run_until_stopped(q)
    got = {(r.day, r.userid, r.adid): r.click_count for r in adclicks.watermarked_daily_ad_clicks_result(spark, root).collect()}
    assert got == dict(counts)


def test_distinct_lines_stay_in_spark_and_are_emitted_once(spark, tmp_path):
    # Ad-click lines made up for the test: a copy within a batch, two in later batches, one of them after a restart.
    line, other = "1574726400000 north alpha 1 1", "1574726400000 north alpha 2 1"
    batches = [[(1, 5, "2019-11-26 00:01:00", line), (0, 9, "2019-11-26 00:01:00", line), (0, 1, "2019-11-26 00:02:00", "damaged")],
               [(0, 2, "2019-11-26 00:00:30", line), (0, 10, "2019-11-26 01:00:00", other)],
               [(0, 11, "2019-11-26 02:00:00", other), (0, 12, "2019-11-26 02:00:00", line)]]
    folder, root, plans = tmp_path / "log", str(tmp_path / "distinct"), []
    for rows in batches:
        builders.ads_log(spark, rows).coalesce(1).write.mode("append").parquet(str(folder))
        query = adclicks.run_until_stopped(adclicks.start_distinct_ad_lines(ads_log_stream(spark, str(folder), pattern="*.parquet"), root))
        plans.append(query._jsq.explainInternal(False))
    got = sorted((r.log_partition, r.log_offset, r.userid) for r in adclicks.distinct_ad_lines_result(spark, root).collect())
    assert got == [(0, 9, "1"), (0, 10, "2")]
    assert not any("Python" in plan or "Pandas" in plan for plan in plans)


def test_distinct_lines_and_windows(spark, tmp_path):
    folder = data_dir("odd")
    wh = Warehouse(spark, folder)
    clicks = [r.asDict() for r in ads.parse_ad_clicks(wh.ads_log(), "arrival_ts", "value").collect()]
    first = {}
    for c in sorted(clicks, key=lambda c: (c["arrival_ts"], c["log_partition"], c["log_offset"])):
        first.setdefault(c["value"], (c["log_partition"], c["log_offset"]))
    root = str(tmp_path / "distinct")
    adclicks.run_until_stopped(adclicks.start_distinct_ad_lines(ads_log_stream(spark, folder, pattern="ads_log.parquet"), root))
    got = {(r.log_partition, r.log_offset) for r in adclicks.distinct_ad_lines_result(spark, root).collect()}
    assert got == set(first.values())

    root = str(tmp_path / "windows")
    adclicks.run_until_stopped(adclicks.start_windowed_clicks_by_city(ads_log_stream(spark, folder, pattern="ads_log.parquet"), root))
    want = collections.Counter()
    for c in clicks:
        if c["event_time"] is None:
            continue
        t = c["event_time"]
        base = t - dt.timedelta(minutes=t.minute % 10, seconds=t.second, microseconds=t.microsecond)
        for i in range(6):
            want[(base - dt.timedelta(minutes=10 * i), c["area"], c["city"])] += 1
    got = {(r.window_start, r.area, r.city): r.click_count for r in adclicks.windowed_clicks_by_city_result(spark, root).collect()}
    assert got == dict(want)


def test_word_counts_survive_restart(spark, tmp_path):
    folder = data_dir("odd")
    lines = [r.value for r in Warehouse(spark, folder).text_lines().orderBy("line_id").collect()]
    want = collections.Counter(w for line in lines for w in line.split(" ") if w)
    src = str(tmp_path / "src")
    os.makedirs(src)
    pdf = Warehouse(spark, folder).text_lines().orderBy("line_id").toPandas()
    pdf["arrival_ts"] = pdf["arrival_ts"].dt.tz_localize("UTC")
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(f"{src}/text_lines-0.parquet", index=False, coerce_timestamps="us")
    root = str(tmp_path / "words")
    words.start_running_word_counts(text_lines_stream(spark, src), root).awaitTermination()
    pdf.iloc[half:].to_parquet(f"{src}/text_lines-1.parquet", index=False, coerce_timestamps="us")
    words.start_running_word_counts(text_lines_stream(spark, src), root).awaitTermination()
    got = {r.word: r.word_count for r in words.running_word_counts_result(spark, root).collect()}
    assert got == dict(want)


def test_record_counts_and_rejects(spark, tmp_path):
    folder = data_dir("odd")
    root = str(tmp_path / "ingest")
    q = adclicks.start_ad_click_ingest(ads_log_stream(spark, folder, pattern="ads_log.parquet"), root, preview_rows=0)
    adclicks.run_until_stopped(q)
    total = Warehouse(spark, folder).ads_log().count()
    counts = adclicks.stream_record_counts(spark, root).first()
    assert counts.records == total == counts.valid_records + counts.rejected_records
    assert adclicks.ingest_rejects(spark, root).count() == counts.rejected_records
    metrics = [p["observedMetrics"]["ad_log"]["records"] for p in q.recentProgress if "ad_log" in p.get("observedMetrics", {})]
    assert sum(metrics) == total


def test_native_watermark_lags_one_micro_batch(spark, tmp_path):
    """Spark filters late rows with the watermark of the previous micro-batch.

    So with one arrival hour per micro-batch, a record of batch b is dropped
    only when its day ended before (largest event time of batches before
    b - 1) minus the delay; the logical-batch job applies the stricter
    watermark of batch b itself.
    """
    folder = data_dir("odd")
    wh = Warehouse(spark, folder)
    src = str(tmp_path / "src")
    os.makedirs(src)
    origin = F.lit("2025-06-23 00:00:00").cast("timestamp")
    hours = ((F.unix_seconds("arrival_ts") - F.unix_seconds(origin)) / 3600).cast("bigint")
    pdf = wh.ads_log().withColumn("_h", F.floor(hours)).toPandas()
    pdf["arrival_ts"] = pdf["arrival_ts"].dt.tz_localize("UTC")
    order = sorted(pdf["_h"].unique())
    for i, h in enumerate(order):
        part = pdf[pdf["_h"] == h].drop(columns=["_h"])
        path = f"{src}/ads_log-{i:05d}.parquet"
        part.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    clicks = [r.asDict() for r in ads.parse_ad_clicks(wh.ads_log(), "arrival_ts").collect()]
    o = dt.datetime(2025, 6, 23)
    by_batch = collections.defaultdict(list)
    for c in clicks:
        by_batch[int((c["arrival_ts"] - o).total_seconds() // 3600)].append(c)
    batches = sorted(by_batch)
    maxima = [max(c["event_time"] for c in by_batch[b]) for b in batches]
    want = collections.Counter()
    for i, b in enumerate(batches):
        wm = max(maxima[: i - 1]) - dt.timedelta(minutes=120) if i >= 2 else None
        for c in by_batch[b]:
            end = dt.datetime.combine(c["event_time"].date() + dt.timedelta(days=1), dt.time())
            if wm is None or end > wm:
                want[(c["event_time"].date(), c["userid"], c["adid"])] += 1
    native = str(tmp_path / "native")
    adclicks.run_until_stopped(adclicks.start_native_watermarked_daily_ad_clicks(
        ads_log_stream(spark, src, max_files_per_trigger=1), native))
    got = {(r.day, r.userid, r.adid): r.click_count for r in adclicks.native_watermarked_daily_ad_clicks_result(spark, native).collect()}
    closed_days = {k[0] for k in got}
    assert len(closed_days) >= 3
    assert got == {k: v for k, v in want.items() if k[0] in closed_days}


def _hourly_spool(spark, log, folder):
    origin = F.lit("2025-06-23 00:00:00").cast("timestamp")
    hours = F.floor((F.unix_seconds("arrival_ts") - F.unix_seconds(origin)) / 3600)
    pdf = log.withColumn("_h", hours).toPandas()
    pdf["arrival_ts"] = pdf["arrival_ts"].dt.tz_localize("UTC")
    for i, h in enumerate(sorted(pdf["_h"].unique())):
        path = f"{folder}/ads_log-{i:05d}.parquet"
        pdf[pdf["_h"] == h].drop(columns=["_h"]).to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_compacted_state_gives_the_same_results(spark, tmp_path):
    """Many micro-batches with snapshots every few batches equal one batch over the whole log."""
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, folder)
    src = str(tmp_path / "src")
    os.makedirs(src)
    _hourly_spool(spark, wh.ads_log(), src)

    def run(start, root, source, **kw):
        adclicks.run_until_stopped(start(source, root, **kw))

    one = ads_log_stream(spark, folder, pattern="ads_log.parquet")
    many = ads_log_stream(spark, src, max_files_per_trigger=6)

    kw = dict(origin="2025-06-23 00:00:00")
    run(adclicks.start_watermarked_daily_ad_clicks, str(tmp_path / "w1"), one, **kw)
    run(adclicks.start_watermarked_daily_ad_clicks, str(tmp_path / "w2"), many, compact_every=3, **kw)
    a = sorted(tuple(r) for r in adclicks.watermarked_daily_ad_clicks_result(spark, str(tmp_path / "w1")).collect())
    b = sorted(tuple(r) for r in adclicks.watermarked_daily_ad_clicks_result(spark, str(tmp_path / "w2")).collect())
    assert a == b
    closed = adclicks.EpochStore(str(tmp_path / "w2")).read(spark, "closed_days", adclicks.DAILY)
    assert closed.select("day").distinct().count() >= 5

    kw = dict(prior_totals=wh.click_totals(), initial_blacklist=wh.blacklist(), threshold=4)
    run(adclicks.start_ad_blacklist, str(tmp_path / "b1"), one, **kw)
    run(adclicks.start_ad_blacklist, str(tmp_path / "b2"), ads_log_stream(spark, src, max_files_per_trigger=6), compact_every=3, **kw)
    a = {r.userid for r in adclicks.ad_blacklist_result(spark, str(tmp_path / "b1"), wh.blacklist()).collect()}
    b = {r.userid for r in adclicks.ad_blacklist_result(spark, str(tmp_path / "b2"), wh.blacklist()).collect()}
    assert a == b and len(a) > 1

    kw = dict(prior_totals=wh.click_totals(), initial_blacklist=wh.blacklist(), origin="2025-06-23 00:00:00", threshold=4)
    run(adclicks.start_accepted_ad_clicks, str(tmp_path / "a1"), one, **kw)
    run(adclicks.start_accepted_ad_clicks, str(tmp_path / "a2"), ads_log_stream(spark, src, max_files_per_trigger=6), compact_every=3, **kw)
    a = sorted(tuple(r) for r in adclicks.accepted_ad_clicks_result(spark, str(tmp_path / "a1")).collect())
    b = sorted(tuple(r) for r in adclicks.accepted_ad_clicks_result(spark, str(tmp_path / "a2")).collect())
    assert a == b
    # The counters kept are those before the stream plus every accepted click.
    kept = CounterTable(str(tmp_path / "a2"), compact_every=3).result(spark)
    accepted = ads.with_event_day(adclicks.accepted_ad_clicks_result(spark, str(tmp_path / "a2"))).groupBy(*ads.KEY).agg(F.count("*").alias("click_count"))
    want = summed(ads.parse_counter_keys(wh.click_totals()).unionByName(accepted))
    assert sorted(map(str, kept.collect())) == sorted(map(str, want.collect()))


def _forget_last_commit(root):
    """The next start replays the last batch."""
    commits = sorted(glob.glob(f"{root}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    os.remove(os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc"))
    return int(os.path.basename(commits[-1]))


def test_replayed_batch_keeps_the_days_it_closed(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "state")
    os.makedirs(src)
    hours = [(0, "2025-06-23 10:30", "2025-06-23 10:00"), (1, "2025-06-24 01:30", "2025-06-24 01:00"), (2, "2025-06-24 12:30", "2025-06-24 12:00")]
    log = builders.ads_log(spark, [(0, n, arrival, f"{int(dt.datetime.fromisoformat(event + '+00:00').timestamp() * 1000)} north alpha 1 1")
                                   for n, arrival, event in hours])
    _hourly_spool(spark, log, src)

    def run():
        adclicks.run_until_stopped(adclicks.start_watermarked_daily_ad_clicks(
            ads_log_stream(spark, src, max_files_per_trigger=1), root, origin="2025-06-23 00:00:00", compact_every=2))
        return [(str(r.day), r.click_count) for r in adclicks.EpochStore(root).read(spark, "closed_days", adclicks.DAILY).collect()]

    assert run() == [("2025-06-23", 1)]
    assert _forget_last_commit(root) == 2
    assert run() == [("2025-06-23", 1)]


def test_totals_table_reads_only_touched_buckets(spark, tmp_path):
    def counts(*rows):
        return spark.createDataFrame([(dt.date(2025, 6, d) if d else None, u, a, n) for d, u, a, n in rows], TOTALS)

    table = CounterTable(str(tmp_path), slots=2, compact_every=2)
    table.begin(spark, counts(*[(day, str(u), "1", 5) for day in range(1, 21) for u in range(30)]))
    batches = [[(20, "1", "1", 1), (None, "1", "1", 1)], [(20, "1", "1", 2), (21, "9", "1", 1)], [(20, "2", "1", 4)], [(21, "9", "1", 1)]]
    for epoch, rows in enumerate(batches):
        touched = table.touched(counts(*rows))
        assert len(touched) <= len(rows)
        files = {f for f in table._parts(spark, epoch, touched).inputFiles() if "/totals/" in f}
        assert len(files) <= len(touched)
        table.add(spark, counts(*rows), epoch)
        if epoch == 2:
            table.add(spark, counts(*rows), epoch)  # a replay
    got = {(r.day and r.day.day, r.userid, r.adid): r.click_count for r in table.result(spark).collect()}
    want = collections.Counter({(day, str(u), "1"): 5 for day in range(1, 21) for u in range(30)})
    for day, user, ad, n in sum(batches, []):
        want[day, user, ad] += n
    assert got == dict(want)
    versions = {r.version: r.n for r in table.store.read_epochs(spark, "index", INDEX, [2]).groupBy("version").agg(F.count("*").alias("n")).collect()}
    assert versions[2] <= 5 and versions[-1] >= 37  # buckets without new clicks keep their first version


def test_ingest_resumes_without_loss_or_duplication(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, folder)
    src, held = str(tmp_path / "src"), str(tmp_path / "held")
    os.makedirs(src)
    os.makedirs(held)
    _hourly_spool(spark, wh.ads_log(), src)
    files = sorted(glob.glob(f"{src}/*.parquet"))
    for f in files[len(files) // 2:]:
        os.rename(f, f"{held}/{os.path.basename(f)}")
    root = str(tmp_path / "ingest")
    adclicks.run_until_stopped(adclicks.start_ad_click_ingest(ads_log_stream(spark, src, max_files_per_trigger=20), root, preview_rows=0))
    for f in sorted(glob.glob(f"{held}/*.parquet")):
        os.rename(f, f"{src}/{os.path.basename(f)}")
    adclicks.run_until_stopped(adclicks.start_ad_click_ingest(ads_log_stream(spark, src, max_files_per_trigger=20), root, preview_rows=0))
    got = sorted(tuple(r) for r in adclicks.ingested_clicks(spark, root).collect())
    want = sorted(tuple(r) for r in ads.parse_ad_clicks(wh.ads_log()).select(*adclicks.INGESTED).collect())
    assert got == want
    assert adclicks.stream_record_counts(spark, root).first().records == wh.ads_log().count()
