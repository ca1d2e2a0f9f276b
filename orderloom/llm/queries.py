"""Queries that run each corpus operator with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text). Large results, such as token ids,
are returned as checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    when,
)

from orderloom.llm.chat import format_conversations
from orderloom.llm.columns import text_or_empty
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.host_quality import evaluate_document_quality
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.language import identify_languages, train_language_model
from orderloom.llm.line_templates import TemplateTree
from orderloom.llm.packing import pack_documents, unpack_pieces
from orderloom.llm.sharding import assign_shards
from orderloom.llm.token_counts import max_prefix_length, count_prefixes, total_tokens
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.sources.scratch import materialize, scratch_folder

FILE_END_ID = 2
SEQUENCE_END_ID = 1
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512
SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files and read them back, returning one row per document."""
    path = f"{scratch_folder(spark, 'tokens').path}/stream"
    write_token_files(read_table(spark, data_dir, "documents"), path, FILE_END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per document piece."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return (
        unpack_pieces(sequences)
        .withColumn("ids", crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, host-level result and ``kept`` flag."""
    evaluated = evaluate_document_quality(
        read_table(spark, data_dir, "documents"), carry=["doc_id"]
    )
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repetitive"])
    ).alias("base_failed")
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    reasons = (
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )
    return evaluated.select("doc_id", *metrics, base_failed, "kept", *reasons)


def without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents, or at least two if it has over 50 words."""
    return TemplateTree().drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a hash of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and the number of characters that fit in 512 tokens."""
    over_limit = total_tokens() > TOKEN_LIMIT
    chars_within_limit = when(over_limit, max_prefix_length(TOKEN_LIMIT)).otherwise(
        F.size("prefix_tokens") - 1
    )
    return count_prefixes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        total_tokens().cast("long").alias("n_tokens"),
        over_limit.alias("over_limit"),
        chars_within_limit.cast("long").alias("chars_within_limit"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are excluded from training and flagged as ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, clustered by language, source and size."""
    content = text_or_empty().cast("binary")
    size = length(content).cast("long") + 1
    checksum = crc32(content)
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
    )
    sharded = assign_shards(
        materialize(metadata, "metadata"), ["lang", "source", "size"], SHARDS
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def deduplicated_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are a prefix of a longer one, and render the rest with their training spans."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
