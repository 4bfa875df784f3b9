"""Durable click totals per (day, userid, adid) of which a micro-batch reads only what it touches.

Keys are dealt into buckets by day and hash.  A batch appends its counts, laid
out by bucket; every ``compact_every`` batches the buckets that changed since
are rewritten as a new version, and a small index names the current version
of each.  So a batch reads a few buckets and a few recent batches, however
long the history, and untouched buckets are never read or written again.
Everything a batch writes lies under its own id and follows from older
ids only: a replayed batch writes the same once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.operators import ads
from visitlens.streaming.store import EpochStore

TOTALS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("userid", T.StringType()), T.StructField("adid", T.StringType()),
    T.StructField("click_count", T.LongType())])
BUCKETED = T.StructType([*TOTALS.fields, T.StructField("bucket", T.StringType())])
INDEX = T.StructType([T.StructField("bucket", T.StringType()), T.StructField("version", T.LongType())])
START = -1


def summed(counts: DataFrame, *more: Column) -> DataFrame:
    return counts.groupBy(*ads.KEY).agg(F.sum("click_count").alias("click_count"), *more)


class CounterTable:
    """The totals under ``root``; ``slots`` is the number of buckets of one day."""

    def __init__(self, root: str, slots: int = 16, compact_every: int = 50):
        self.slots = slots
        self.compact_every = compact_every
        self.store = EpochStore(root, compact_every, {"counts": ["bucket"], "totals": ["bucket"]})

    def _bucket(self) -> Column:
        """Days that a broken clock reports, outside 1970 to 2099, share buckets, so there is a fixed number at most."""
        day = F.when(F.year("day").between(1970, 2099), F.date_format("day", "yyyy-MM-dd")).otherwise("other")
        return F.concat_ws(".", F.coalesce(day, F.lit("other")), F.pmod(F.hash("userid", "adid"), F.lit(self.slots)).cast("string"))

    def _write_versions(self, totals: DataFrame, index: DataFrame, version: int) -> None:
        """The index comes last: a version without one does not count."""
        self.store.write(totals.repartition("bucket"), "totals", version)
        self.store.write(index.coalesce(1), "index", version)

    def begin(self, spark: SparkSession, initial: DataFrame) -> None:
        """Stores the totals kept before the stream, unless an earlier run has done so."""
        if not self.store.exists(spark, "index", START):
            rows = summed(initial).withColumn("bucket", self._bucket())
            self._write_versions(rows, rows.select("bucket", F.lit(START).cast("bigint").alias("version")).distinct(), START)

    def touched(self, counts: DataFrame) -> list[str]:
        """The buckets that ``counts`` fall into."""
        return [r.bucket for r in counts.select(self._bucket().alias("bucket")).distinct().collect()]

    def _compacted(self, spark: SparkSession, before: int) -> int:
        """The latest version below ``before``."""
        version = (before - 1) // self.compact_every * self.compact_every
        while version > 0 and not self.store.exists(spark, "index", version):
            version -= self.compact_every
        return version if version > 0 else START

    def _parts(self, spark: SparkSession, before: int, buckets: list[str] | None) -> DataFrame:
        """Unsummed totals as of the start of batch ``before``, with their buckets."""
        base = self._compacted(spark, before)
        index = self.store.read_epochs(spark, "index", INDEX, [base])
        recent = self.store.read_epochs(spark, "counts", BUCKETED, range(base + 1, before)).drop("epoch")
        if buckets is not None:
            index, recent = index.where(F.col("bucket").isin(buckets)), recent.where(F.col("bucket").isin(buckets))
        paths = [f"{self.store.folder('totals', r.version)}/bucket={r.bucket}" for r in index.collect()]
        if not paths:
            return recent
        old = spark.read.schema(TOTALS).parquet(*paths)
        return old.withColumn("bucket", self._bucket()).unionByName(recent)

    def read(self, spark: SparkSession, before: int, buckets: list[str] | None = None) -> DataFrame:
        """Totals as of the start of batch ``before``, in the given buckets or in all."""
        return summed(self._parts(spark, before, buckets))

    def add(self, spark: SparkSession, counts: DataFrame, epoch: int) -> None:
        """Appends the counts of batch ``epoch`` and compacts the changed buckets when due."""
        self.store.write(counts.select(*ads.KEY, "click_count", self._bucket().alias("bucket")).repartition("bucket"), "counts", epoch)
        if epoch > 0 and epoch % self.compact_every == 0:
            base = self._compacted(spark, epoch)
            changed = self.store.read_epochs(spark, "counts", BUCKETED, range(base + 1, epoch + 1)).select("bucket").distinct()
            names = [r.bucket for r in changed.collect()]
            now = self.store.read_epochs(spark, "counts", BUCKETED, [epoch]).drop("epoch")
            totals = summed(self._parts(spark, epoch, names).unionByName(now)).withColumn("bucket", self._bucket())
            kept = self.store.read_epochs(spark, "index", INDEX, [base]).drop("epoch").where(~F.col("bucket").isin(names))
            renewed = changed.select("bucket", F.lit(epoch).cast("bigint").alias("version"))
            self._write_versions(totals, kept.unionByName(renewed), epoch)

    def result(self, spark: SparkSession) -> DataFrame:
        """Totals after the last batch."""
        last = self.store.last_epoch(spark, "counts")
        return self.read(spark, START + 1 if last is None else last + 1)
