"""Replay records from existing tables through a streaming job, e.g. for a backfill.

Records are hash-partitioned, unchanged, into a few chunks of files. The chunks are moved to an
inbox folder one at a time, and the job is restarted from its checkpoint for each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orderloom.sources import files
from orderloom.sources.archive import RESTORED_LAYOUT, delivery_id, writable_line
from orderloom.sources.scratch import materialize_summary, scratch_folder
from orderloom.streaming.job import StreamJob

NUM_CHUNKS = 2


@dataclass(frozen=True)
class Backlog:
    """Files staged in ``folder``, and the stream that reads them once they are moved to the inbox."""

    folder: files.OwnedFolder
    read_inbox: Callable[[str], DataFrame]

    def land_next(self) -> bool:
        """Move the next chunk into the inbox. Return ``False`` if none is left."""
        spark = self.folder.spark
        staging_path = f"{self.folder.path}/waiting"
        pending_chunks = [
            name
            for name in files.list_folder(spark, staging_path)
            if name.startswith("instalment=")
        ]
        files.make_folder(spark, f"{self.folder.path}/inbox")
        if pending_chunks:
            self.folder.move(
                f"waiting/{pending_chunks[0]}", f"inbox/{pending_chunks[0]}"
            )
        return bool(pending_chunks)

    def stream(self) -> DataFrame:
        return self.read_inbox(f"{self.folder.path}/inbox")


def backlog_of_records(records: DataFrame, instalments: int = NUM_CHUNKS) -> Backlog:
    """Stage records as Parquet files. The stream has the same schema as ``records``."""
    spark = records.sparkSession
    folder = scratch_folder(spark, "backlog")
    chunked = records.select("*", _assign_chunk(records, instalments))
    chunked.write.partitionBy("instalment").parquet(f"{folder.path}/waiting")
    return Backlog(
        folder,
        spark.readStream.schema(records.schema)
        .option("recursiveFileLookup", True)
        .parquet,
    )


def build_text_backlog(archive: DataFrame, instalments: int = NUM_CHUNKS) -> Backlog:
    """Stage archived lines of headerless files as text files. The stream has ``delivery`` and ``line_text`` columns."""
    spark = archive.sparkSession
    folder = scratch_folder(spark, "backlog")
    line_end = RESTORED_LAYOUT.line_end
    deliveries = materialize_summary(
        archive.select("delivery").distinct().select("*", delivery_id()), "deliveries"
    )
    chunked = archive.select(
        _assign_chunk(archive, instalments), delivery_id(), writable_line()
    )
    chunked.write.partitionBy("instalment", "delivery_id").text(
        f"{folder.path}/waiting", lineSep=line_end
    )

    def read_inbox(inbox_path: str) -> DataFrame:
        lines = spark.readStream.text(inbox_path, lineSep=line_end).join(
            deliveries, "delivery_id"
        )
        return lines.select("delivery", col("value").alias("line_text"))

    return Backlog(folder, read_inbox)


def replay(job: StreamJob, *backlogs: Backlog) -> DataFrame:
    """Run a job until it has processed all chunks of its backlogs, and return its result."""
    job.prepare()
    while [backlog for backlog in backlogs if backlog.land_next()]:
        job.start(*(backlog.stream() for backlog in backlogs)).awaitTermination()
    return job.result()


def _assign_chunk(records: DataFrame, instalments: int) -> Column:
    return pmod(xxhash64(*records.columns), lit(instalments)).alias("instalment")
