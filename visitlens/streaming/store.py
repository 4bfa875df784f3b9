"""Per-batch folders of durable tables: ``<root>/<table>/epoch=<id>``.

A table written every micro-batch grows by one folder per batch.  Readers of
state never list the table: they compute which folders they need from the
batch id, namely the latest snapshot (written every ``compact_every``
batches) and the few batch folders after it, so a read costs the same after
a day of three-second batches as after the first minute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


class EpochStore:
    """Tables written one folder per micro-batch id, so replays overwrite, never add."""

    def __init__(self, root: str, compact_every: int = 50, partitions: dict[str, list[str]] | None = None):
        """``partitions`` names, per table, columns to lay its folders out by (for pruning on read)."""
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.partitions = dict(partitions or {})

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def folder(self, table: str, epoch: int) -> str:
        return f"{self.path(table)}/epoch={int(epoch)}"

    def write(self, df: DataFrame, table: str, epoch: int) -> None:
        by = self.partitions.get(table.removesuffix("__snapshots"), [])
        writer = df.write.mode("overwrite")
        if by:
            writer = writer.partitionBy(*by)
        writer.parquet(self.folder(table, epoch))

    def exists(self, spark: SparkSession, table: str, epoch: int) -> bool:
        return _exists(spark, self.folder(table, epoch) + "/_SUCCESS")

    def last_epoch(self, spark: SparkSession, table: str) -> int | None:
        """The highest batch id that a table has; this lists its folders."""
        fs, p = _fs(spark, self.path(table))
        ids = [int(f.getPath().getName().removeprefix("epoch=")) for f in fs.listStatus(p)] if fs.exists(p) else []
        return max(ids, default=None)

    def _with_epoch(self, schema: T.StructType) -> T.StructType:
        return T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])

    def read(
        self, spark: SparkSession, table: str, schema: T.StructType, before: int | None = None
    ) -> DataFrame:
        """Every batch folder of a table (ids below ``before`` when given), with ``epoch``.

        This lists the table, so it is meant for reading final results, not
        for state read in every batch (see ``read_state``).
        """
        full = self._with_epoch(schema)
        if not _exists(spark, self.path(table)):
            return spark.createDataFrame([], full)
        df = spark.read.schema(full).parquet(self.path(table)).select(*full.fieldNames())
        if before is not None:
            df = df.where(F.col("epoch") < F.lit(int(before)))
        return df

    def read_epochs(self, spark: SparkSession, table: str, schema: T.StructType, epochs) -> DataFrame:
        """The named batch folders only (missing ones skipped), with ``epoch``; no listing of the table."""
        frames = []
        for e in epochs:
            path = self.folder(table, e)
            if _exists(spark, path):
                part = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
                frames.append(part.withColumn("epoch", F.lit(int(e)).cast("bigint")))
        if not frames:
            return spark.createDataFrame([], self._with_epoch(schema))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def _snapshot_epoch(self, spark: SparkSession, table: str, before: int) -> int | None:
        """The latest written snapshot id below ``before`` (a positive multiple of ``compact_every``).

        A batch that is due to write a snapshot reads its state before
        writing it, so the newest candidate may not exist yet; the one
        before it always does.
        """
        if not self.compact_every:
            return None
        last = (int(before) - 1) // self.compact_every * self.compact_every
        while last > 0:
            if _exists(spark, self.folder(f"{table}__snapshots", last)):
                return last
            last -= self.compact_every
        return None

    def read_state(
        self,
        spark: SparkSession,
        table: str,
        schema: T.StructType,
        before: int,
        merge: Callable[[DataFrame], DataFrame],
        initial: DataFrame | None = None,
        where=None,
    ) -> DataFrame:
        """State as of the start of batch ``before``: latest snapshot plus later batch folders, merged.

        ``initial`` is the state before the first batch; it is part of every
        snapshot, so it is only added when no snapshot exists yet.  ``where``
        restricts the rows read before merging; on a partition column it
        prunes whole folders.
        """
        snap = self._snapshot_epoch(spark, table, before)
        if snap is not None:
            base = self.read_epochs(spark, f"{table}__snapshots", schema, [snap]).drop("epoch")
            recent = range(snap + 1, int(before))
        else:
            base = initial.select(*schema.fieldNames()) if initial is not None else None
            recent = range(0, int(before))
        parts = self.read_epochs(spark, table, schema, recent).drop("epoch")
        if base is not None:
            parts = base.unionByName(parts)
        if where is not None:
            parts = parts.where(where)
        return merge(parts)

    def maybe_snapshot(
        self,
        spark: SparkSession,
        table: str,
        schema: T.StructType,
        epoch: int,
        merge: Callable[[DataFrame], DataFrame],
        initial: DataFrame | None = None,
    ) -> None:
        """After batch ``epoch`` wrote its folder, write the merged state when a snapshot is due.

        The snapshot is the previous snapshot (or ``initial``) plus every
        folder up to and including this batch.
        """
        if self.compact_every and epoch > 0 and epoch % self.compact_every == 0:
            before = self.read_state(spark, table, schema, epoch, lambda df: df, initial)
            this = self.read_epochs(spark, table, schema, [epoch]).drop("epoch")
            self.write(merge(before.unionByName(this)), f"{table}__snapshots", epoch)

    def checkpoint_location(self) -> str:
        return f"{self.root}/_checkpoint"
