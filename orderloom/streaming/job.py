"""Base class and shared configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Keyed state grows with the feed, so store it on disk in RocksDB and checkpoint only the changelog.
# Row count tracking is disabled because it adds a lookup to every write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in a single folder in shared storage.

    Restarting a job on the same folder resumes from its checkpoint. Late rows are never dropped,
    so the final result does not depend on batch size or order.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as "1 minute". By default, process available data and stop."""
        self.prepare()
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with _temporary_conf_defaults(self.spark, STATE_STORE_DEFAULTS):
            return writer.start()

    def prepare(self) -> None:
        """Seed the job's tables before the first batch, unless they have already been seeded."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. The output is passed to :meth:`write_batch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the job's tables. Must be idempotent for a given batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query can copy them at startup."""
    missing_configs = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_configs.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_configs:
            spark.conf.unset(key)
