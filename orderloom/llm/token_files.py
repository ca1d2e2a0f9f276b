"""Read and write a corpus as one stream of token ids in ``doc_id`` order, stored in range-coded blocks.

Blocks from :mod:`orderloom.llm.range_coder` are stored in otherwise uncompressed Parquet
files, so Spark handles output commits and input splits on any file system.
Each row holds a run of complete documents: its ``part`` (one per file, in stream order), its token ``offset``
within the part, its ``n_tokens``, the ``doc_ids`` and ``lengths`` of its documents, and its ``blocks``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from orderloom.llm.batches import (
    Batches,
    binary_array,
    map_batches,
    lengths_to_offsets,
    slice_by_text_size,
)
from orderloom.llm.columns import text_or_empty
from orderloom.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from orderloom.llm.tokenizer import encoder_for, read_definition

_RUN_SCHEMA = "offset long, n_tokens long, doc_ids array<long>, lengths array<long>, blocks array<binary>"

# Enough text to nearly fill a block.
_RUN_TEXT_BYTES = 2 * MAX_BLOCK_IDS

# Rows exceed a megabyte, so the writer must check the row group size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    documents_df: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    files: int | None = None,
) -> None:
    """Tokenize documents (``doc_id``, ``text``), append ``end_id`` to each and write them to a new directory.

    Null or empty text is encoded as just ``end_id``. Null ``doc_id`` values sort first, ties are ordered
    by text, and duplicate rows are preserved. Other columns are ignored, and empty input produces
    a readable empty dataset. By default, one file is written per shuffle partition.
    """
    texts_df = documents_df.select(col("doc_id").cast("long"), text_or_empty())
    partitioned_df = (
        texts_df.repartitionByRange(files, "doc_id")
        if files
        else texts_df.repartitionByRange("doc_id")
    )
    encode = partial(_encode_runs, read_definition(tokenizer_path), end_id)
    runs_df = map_batches(
        partitioned_df.sortWithinPartitions("doc_id", "text"), encode, _RUN_SCHEMA
    )
    runs_df.withColumn("part", spark_partition_id()).write.options(
        **_WRITER_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document with its ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    runs_df = spark.read.schema(f"{_RUN_SCHEMA}, part int").parquet(path)
    token_counts = sorted(runs_df.groupBy("part").agg(F.sum("n_tokens")).collect())
    file_starts = dict(
        zip(
            (part for part, _ in token_counts),
            lengths_to_offsets([count for _, count in token_counts]).tolist(),
        )
    )
    return map_batches(
        runs_df,
        partial(_decode_runs, file_starts),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _encode_runs(definition: str, end_id: int, batches: Batches) -> Batches:
    tokens_written = 0
    for batch in slice_by_text_size(batches, _RUN_TEXT_BYTES):
        ids, offsets = encoder_for(definition).encode(batch["text"], end_id)
        blocks = [
            encode_block(chunk)
            for chunk in np.array_split(ids, -(-len(ids) // MAX_BLOCK_IDS))
        ]
        yield pa.record_batch(
            {
                "offset": [tokens_written],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "lengths": [np.diff(offsets)],
                "blocks": [blocks],
            }
        )
        tokens_written += len(ids)


def _decode_runs(file_starts: dict[int, int], batches: Batches) -> Batches:
    for batch in batches:
        for row_index in range(batch.num_rows):
            (run,) = batch.slice(row_index, 1).to_pylist()
            ids = np.concatenate([decode_block(block) for block in run["blocks"]])
            offsets = lengths_to_offsets(run["lengths"])
            if not len(ids) == offsets[-1] == run["n_tokens"]:
                raise CorruptBlockError(
                    "the blocks of a run do not hold the ids of its documents"
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(run["doc_ids"], pa.int64()),
                    "start": file_starts[run["part"]] + run["offset"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(ids, offsets).cast(pa.binary()),
                }
            )
