"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the Parquet tables. All
but the last preserve the schema of ``docs``. See the operators' docstrings for how null, empty and
duplicate rows are handled. Every stage accepts an empty table.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.host_quality import filter_by_quality
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.line_templates import TemplateTree
from orderloom.llm.packing import pack_documents, unpack_pieces
from orderloom.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, read_table
from orderloom.sources.scratch import materialize, scratch_folder, short_lived_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return filter_by_quality(docs)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least five documents. The next stage removes less frequent duplicate passages."""
    return _remove_template_lines(docs, TemplateTree(max_short_tokens=sys.maxsize))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates, then remove shared passages.

    The order matters: with its passages removed first, a duplicate would no longer match its original,
    and its short lines would remain as a separate document.
    """
    deduped_docs = materialize(JaccardJoin().keep_one_per_class(docs), "originals")
    return _remove_template_lines(deduped_docs, TemplateTree(min_documents=sys.maxsize))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece with its token ids and sequence position."""
    return unpack_pieces(pack_documents(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_template_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared storage and deleted once the next stage has finished.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        with short_lived_tables(spark):
            docs = materialize(stage(spark, docs, sf_dir), "result", folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def _remove_template_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Remove recurring lines, drop documents left blank as a result, and recompute ``n_chars`` if present."""
    cleaned = tree.clean_documents(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )
