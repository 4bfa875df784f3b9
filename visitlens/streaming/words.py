"""All-time word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from visitlens.streaming.store import EpochStore

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("word_count", T.LongType())])


def words(lines: DataFrame) -> DataFrame:
    """Split on the single space character only; empty words dropped, everything else kept."""
    return lines.select(F.explode(F.split(F.col("value"), " ", -1)).alias("word")).where(F.col("word") != "")


def running_word_counts(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def start_running_word_counts(lines: DataFrame, state_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Counts in checkpointed state; every word's total is emitted after each batch (complete mode)."""
    store = EpochStore(state_root)

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write(batch, "word_counts", epoch)

    return (
        running_word_counts(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", store.checkpoint_location())
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def running_word_counts_result(spark: SparkSession, state_root: str) -> DataFrame:
    """The snapshot of the latest batch."""
    snaps = EpochStore(state_root).read(spark, "word_counts", WORD_COUNTS)
    latest = snaps.agg(F.max("epoch").alias("epoch"))
    return snaps.join(latest, "epoch", "left_semi").drop("epoch")
