"""Archived deliveries: tables with one row per line of each delivered file.

An archive has the columns ``src_pos`` (read order), ``delivery``, ``file_name`` and ``line_text``.
Restoring it produces files that the feed readers can process as regular input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    lit,
    lpad,
    regexp_replace,
    sha2,
    when,
)

from orderloom.operators.joins import lookup
from orderloom.schema import POSITION
from orderloom.sources.lines import BYTE_ORDER_MARK, FileLayout
from orderloom.sources.scratch import materialize_summary, scratch_folder

# This layout lets multiple tasks write parts of a large file and preserves a lone CR or LF within a line.
RESTORED_LAYOUT = FileLayout(line_end="\r\n", parts_of=("file_id",))

NAME_COLUMNS = ("delivery", "file_name")
# Prevents Spark from inferring a numeric type for partition values.
_ID_PREFIX = "@"
# Maximum length of the ASCII file name suffix in a file ID, which helps trace errors to their source file.
_HINT_LENGTH = 60


def delivery_id() -> Column:
    """Hash the delivery name to a fixed-width folder name, since the original may be too long or invalid in a path."""
    return concat(lit(_ID_PREFIX), sha2("delivery", 224)).alias("delivery_id")


def writable_line() -> Column:
    """Return ``line_text``, prefixed with an empty line if it starts with a byte order mark (BOM).

    A BOM at the start of a file would otherwise be stripped on read.
    """
    line = col("line_text")
    prefixed_line = concat(lit(RESTORED_LAYOUT.line_end), line)
    return (
        when(line.startswith(BYTE_ORDER_MARK), prefixed_line)
        .otherwise(line)
        .alias("line_text")
    )


@dataclass(frozen=True)
class RestoredFiles:
    """Archive files restored under ``root``, partitioned by delivery. Each delivery's paths sort in read order.

    Folders are named by ID. ``names`` maps each ``file_id`` to its ``delivery`` and ``file_name``.
    """

    root: str
    names: DataFrame

    def delivery_folders(self) -> dict[str, str]:
        """Return a mapping from delivery name to folder path."""
        deliveries = self.names.select("delivery", delivery_id()).distinct().collect()
        return {
            name: f"{self.root}/delivery_id={partition_value}"
            for name, partition_value in deliveries
        }

    def with_names(self, df: DataFrame) -> DataFrame:
        """Join the original ``delivery`` and ``file_name`` onto records read from ``root``."""
        return lookup(df, self.names.withColumnRenamed("file_id", "file"), "file")


def restore_files(archive: DataFrame) -> RestoredFiles:
    """Restore an archive's files to a scratch folder, preserving line content and order."""
    root = scratch_folder(archive.sparkSession, "restored").path
    sort_key = concat(
        lit(_ID_PREFIX), lpad(F.hex(F.min(POSITION).bitwiseXOR(-(2**63))), 16, "0")
    )
    suffix = left(regexp_replace("file_name", r"[^\w.-]", "_"), lit(_HINT_LENGTH))
    names_df = materialize_summary(
        archive.groupBy(*NAME_COLUMNS).agg(
            concat_ws("-", sort_key, suffix).alias("file_id")
        ),
        "files",
    )
    partition_columns = ["delivery_id", "file_id"]
    (
        lookup(archive, names_df, NAME_COLUMNS)
        .repartitionByRange(POSITION)
        .select(delivery_id(), "file_id", POSITION, writable_line())
        .sortWithinPartitions(*partition_columns, POSITION)
        .drop(POSITION)
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(root, lineSep=RESTORED_LAYOUT.line_end)
    )
    return RestoredFiles(root, names_df)
