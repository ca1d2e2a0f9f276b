"""Read text files as lines, tracking each line's source file and position."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, monotonically_increasing_id, struct

from orderloom.schema import POSITION

Paths = str | Sequence[str]

WRONG_HEADER = "wrong header"
MALFORMED_LINE = "broken line"
BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class FileLayout:
    """The physical layout of a feed's files.

    Attributes:
        line_end: The line separator. By default LF, CR and CRLF are all accepted.
        parts_of: The partition columns that identify the logical file when large files are split
            into parts. Only the first part has a header.
        quoted_line_breaks: Whether quoted CSV fields may span multiple lines, which requires a shuffle.
    """

    line_end: str | None = None
    parts_of: tuple[str, ...] = ()
    quoted_line_breaks: bool = False


DEFAULT_LAYOUT = FileLayout()


def with_source_order(scan_df: DataFrame) -> DataFrame:
    """Add ``src_pos``, a sort key that orders the rows of a file scan by path, then by position in the file.

    Must be applied directly to the scan, where the row ID depends only on the file splits and is
    therefore deterministic across task retries. Another scan may be split differently, for example
    after executors are added or removed, which gives the same order but different values.
    """
    position = struct(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    return scan_df.withColumn(POSITION, position)


def read_lines(
    spark: SparkSession, paths: Paths, layout: FileLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read files, folders or globs into ``line_text``, ``src_pos``, ``file`` and any partition columns.

    A byte order mark at the start of a file is treated as an encoding marker. Anywhere else it is kept as text.
    """
    reader = spark.read.schema("value string")
    try:
        scan_df = reader.text(
            [paths] if isinstance(paths, str) else list(paths), lineSep=layout.line_end
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(
            f"no such file: {error.getMessageParameters()['path']}"
        ) from None
    partition_columns = [name for name in layout.parts_of if name in scan_df.columns]
    file_id = (
        concat_ws("/", *partition_columns)
        if partition_columns
        else col(POSITION)["path"]
    )
    return (
        with_source_order(scan_df)
        .withColumnRenamed("value", "line_text")
        .withColumn("file", file_id)
    )
