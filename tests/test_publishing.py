import datetime as dt
from unittest import mock

from tests.builders import ads_log
from visitlens.sources.sinks import write_kafka_lines
from visitlens.streaming import publishing
from visitlens.streaming.sources import ads_log_stream, kafka_ads_log_stream

CITIES = [(4, "East", "New York"), (2, "East", "New"), (9, "East", "New"), (5, "East New", "York")]


def test_clean_clicks_are_published_once_whatever_the_batches(spark, tmp_path):
    """Log lines made up for the test; the second file holds an earlier delivery of a line in the first."""
    first = [(0, 5, "2025-06-23 10:00:00", "1000 East New York 7 3"), (0, 6, "2025-06-23 10:00:01", "1000 East New York 7 3"),
             (1, 1, "2025-06-23 10:00:02", "1000 East New 8 3 extra"), (1, 2, "2025-06-23 10:00:02", "x East New 8 3"), (1, 3, "2025-06-23 10:00:02", "")]
    second = [(2, 1, "2025-06-23 09:00:00", "1000 East New York 7 3"), (2, 2, "2025-06-23 11:00:00", "1000 East New 8 3 extra"),
              (2, 3, "2025-06-23 11:00:00", "-5 East New York 7"), (2, 4, "2025-06-23 11:00:00", "1000 East New  3"),
              (2, 5, "2025-06-23 11:00:00", "1000 West New 8 3")]
    cities = spark.createDataFrame(CITIES, "city_id bigint, area string, city_name string")
    folder, sent = str(tmp_path / "log"), []

    def run(root):
        log = ads_log_stream(spark, folder, pattern="*.parquet", max_files_per_trigger=1)
        publishing.start_clean_clicks(log, cities, root, lambda df: sent.extend(df.collect())).awaitTermination()
        return {tuple(r) for r in publishing.clean_clicks_result(spark, root).collect()}

    moment, early = dt.datetime(1970, 1, 1, 0, 0, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 995000)
    for rows in (first, second):  # the query stops after the first file and resumes with the second
        ads_log(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        got = run(str(tmp_path / "state"))
    assert got == {(2, 1, moment, 4, "7", "3"), (1, 1, moment, 2, "8", "3"), (2, 3, early, 2, "York", "7")}
    assert sorted((r.log_partition, r.log_offset) for r in sent) == [(0, 5), (1, 1), (2, 3)]
    assert run(str(tmp_path / "fresh")) == got
    bad = spark.read.parquet(str(tmp_path / "state" / "unreadable"))
    assert {(r.log_partition, r.log_offset) for r in bad.collect()} == {(1, 2), (1, 3), (2, 4), (2, 5)}


def test_live_log_options(spark):
    """The options given to the message queue's reader and writer; no broker is needed."""
    session = mock.MagicMock()
    kafka_ads_log_stream(session, "host:9092", "ads_log")
    reader = session.readStream.format
    reader.assert_called_once_with("kafka")
    calls = str(reader.mock_calls)
    assert all(f"call{dots}.option({pair})" in calls for dots, pair in (
        ("()", "'kafka.bootstrap.servers', 'host:9092'"), ("().option()", "'subscribe', 'ads_log'"), ("().option().option()", "'startingOffsets', 'latest'")))
    lines = mock.MagicMock()
    write_kafka_lines(lines, "host:9092", "clean_ad_clicks")
    writer = lines.select().write.format
    writer.assert_called_once_with("kafka")
    assert "'topic', 'clean_ad_clicks'" in str(writer.mock_calls) and "save()" in str(writer.mock_calls)
