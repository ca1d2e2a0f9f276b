"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import is_local_mode
from orderloom.sources.files import OwnedFolder, folder_size

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 8 << 20

_step_folder: ContextVar[OwnedFolder | None] = ContextVar("step_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. If none is configured, create a temporary one in local mode, or raise."""
    spark_context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or spark_context.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can read and write"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return spark_context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    folder = OwnedFolder(spark, shared_folder(spark), f"orderloom-{label}")
    folder.remove_at_exit()
    return folder


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block, except those given a ``within`` folder."""
    with scratch_folder(spark, "step") as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(
    rows: DataFrame, label: str, within: OwnedFolder | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    This truncates the lineage and, unlike caching, allows column pruning and filter pushdown downstream.
    It also gives the planner an accurate size for an aggregate, so that a small one is broadcast before
    the large side of the join is shuffled.

    The table is kept until the application exits or the enclosing scratch folder (``within``) is deleted.
    """
    spark = rows.sparkSession
    within = within or _step_folder.get()
    path = (
        OwnedFolder(spark, within.path, label)
        if within
        else scratch_folder(spark, label)
    ).path
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_summary(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, for a typically small join input. Add a broadcast hint if it is small enough.

    Compression and dictionary encoding are disabled so that the size on disk bounds the size in memory.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label).path
    rows.write.mode("append").option("parquet.enable.dictionary", False).parquet(
        path, compression="none"
    )
    summary_df = spark.read.schema(rows.schema).parquet(path)
    return (
        summary_df.hint("broadcast")
        if folder_size(spark, path) <= MAX_BROADCAST_BYTES
        else summary_df
    )
