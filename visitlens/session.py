"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Interpret zoneless text and render instants in UTC.

    Zoneless action times are defined as UTC, and day boundaries in other
    zones are computed with explicit ``from_utc_timestamp`` calls, both of
    which assume a UTC session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, to be given to a ``repartition`` of whole action tables.

    Without a number, adaptive execution merges partitions until few more are
    left than there are cores, and the memory of each task grows with the table.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` so that every executor sees the
    same storage.  Jobs never fall back to a machine-local folder: callers that
    run without this setting (such as tests) must set it first.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work dir for one run of one job."""
    return f"{shared_work_dir(spark)}/visitlens/{purpose}/{uuid.uuid4().hex}"


def checkpointed(df):
    """``df`` written to the shared checkpoint folder and read back: cuts lineage, survives lost executors."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
