"""Test token ids, token files and prefix counts against full-text encoding by the tokenizers library."""

import os
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import size, substring, transform
from tokenizers import Tokenizer

from orderloom.llm import queries, token_counts, tokenizer
from orderloom.llm.range_coder import (
    ID_LIMIT,
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from orderloom.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_texts,
    fuzz_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER_TEST_TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + fuzz_texts(1, 3000)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), 7)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_per_word_encoding_matches_full_text_encoding_with_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_BYTES", 5000)
    encoder = tokenizer.Encoder(tokenizer.read_definition())
    for texts in (TOKENIZER_TEST_TEXTS, TOKENIZER_TEST_TEXTS[::-1], [""], ["", ""]):
        assert encode_texts(encoder, texts) == [
            [*reference_token_ids(text), 7] for text in texts
        ]


def test_word_bpe_tokenizer_falls_back_to_full_text_encoding():
    reference_tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    texts = TOKENIZER_TEST_TEXTS[:50]
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert (
        encode_texts(
            tokenizer.Encoder(tokenizer.read_definition(WORD_TOKENIZER)), texts
        )
        == expected
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 5000), st.sampled_from([1, 2, 50, 60_000]), st.integers(0, 99))
def test_block_encoding_round_trips(num_tokens, vocab_size, seed):
    ids = (np.random.default_rng(seed).zipf(1.3, num_tokens) % vocab_size).astype(
        np.uint32
    )
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_max_size_block_with_all_possible_ids_round_trips():
    ids = (
        np.random.default_rng(0).permutation(MAX_BLOCK_IDS).astype(np.uint32) % ID_LIMIT
    )
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize("ids", [[], [ID_LIMIT], [0] * (MAX_BLOCK_IDS + 1)])
def test_encode_block_rejects_empty_out_of_range_or_oversized_input(ids):
    with pytest.raises(ValueError):
        encode_block(np.array(ids, np.uint32))


@pytest.mark.parametrize("order, most_bits", [(0, 2.4), (1, 1.8), (2, 2.4)])
def test_compression_meets_bits_per_token_limit_for_each_context_order(
    order, most_bits
):
    rng = np.random.default_rng(order)
    successors = rng.integers(32, size=(32, 32))
    noise = rng.integers(32, size=200_000)
    ids = np.minimum(rng.geometric(0.5, len(noise)), 31).tolist()
    for i in range(2, len(ids) if order else 0):
        ids[i] = (
            noise[i]
            if i % 10 == 0
            else successors[ids[i - 1], ids[i - 2] if order == 2 else 0]
        )
    assert 8 * len(encode_block(np.array(ids, np.uint32))) / len(ids) < most_bits


def test_decode_block_detects_corruption_or_truncation_at_any_offset():
    block = encode_block(np.arange(100, dtype=np.uint32) % 7)
    for i in range(len(block)):
        # Deliberately truncate the block or flip a bit.
        for corrupt_block in (
            block[:i],
            block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)


def test_token_files_store_all_documents_in_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *random_texts(2, 60, 80)]
    rows = [
        *((1000 - 3 * n, text) for n, text in enumerate(texts)),
        (None, "no id"),
        (5, "b"),
        (5, "a"),
        (5, "a"),
    ]
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        f"{tmp_path}/ids",
        end_id=2,
        files=5,
    )

    sorted_rows = sorted(rows, key=lambda row: (row[0] or 0, row[1] or ""))
    token_arrays = [
        np.array([*reference_token_ids(text), 2], "<u4") for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, _), start, ids in zip(sorted_rows, offsets, token_arrays)
    ]
    assert (
        collect_tuples(read_token_files(spark, f"{tmp_path}/ids").orderBy("start"))
        == expected
    )
    assert len(list(tmp_path.glob("ids/*.parquet"))) == 5


def test_document_can_span_multiple_blocks(spark, tmp_path):
    repeats = MAX_BLOCK_IDS // 2 + 9
    write_token_files(
        documents(spark, [(1, " a b" * repeats)]), f"{tmp_path}/ids", end_id=2
    )
    ids = np.array(reference_token_ids(" a b") * repeats + [2], "<u4")
    assert collect_tuples(read_token_files(spark, f"{tmp_path}/ids")) == [
        (1, 0, len(ids), ids.tobytes())
    ]


def test_empty_input_round_trips_and_corrupt_file_fails_checksum(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/none", end_id=2)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0

    write_token_files(documents(spark, [(1, "some text")]), f"{tmp_path}/ids", end_id=2)
    # Deliberately truncate each block.
    truncated_blocks = transform("blocks", lambda block: substring(block, 1, 30))
    spark.read.parquet(f"{tmp_path}/ids").withColumn(
        "blocks", truncated_blocks
    ).write.parquet(f"{tmp_path}/damaged")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, f"{tmp_path}/damaged").collect()


def test_prefix_counts_match_encoding_each_prefix_separately(spark):
    texts = [
        text
        for text in [None, *TOKENIZER_TEST_TEXTS, *random_texts(3, 20, 30), "x" * 300]
        if len(text or "") < 400
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, None)]
    counts_df = token_counts.count_prefixes(
        with_conflicting_columns(documents(spark, rows))
    )
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (
            n,
            text,
            tuple(len(reference_token_ids(text[:end])) for end in range(len(text) + 1)),
        )
        for n, text in filled_rows
    ]
    assert to_multiset(counts_df) == to_multiset(expected)


def test_stored_counts_support_budget_truncation_and_prefix_lookup(spark, tmp_path):
    texts = ["", "unbelievable", "the establishment 😀 of  things", *fuzz_texts(4, 40)]
    token_counts.count_prefixes(documents(spark, enumerate(texts))).write.parquet(
        f"{tmp_path}/counts"
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts").orderBy("doc_id")
    for budget in (0, 1, 3, 50):
        longest_prefixes = [
            max(
                (
                    t[:n]
                    for n in range(len(t) + 1)
                    if len(reference_token_ids(t[:n])) <= budget
                ),
                key=len,
            )
            for t in texts
        ]
        expected = [
            (prefix, len(reference_token_ids(text[:budget])))
            for prefix, text in zip(longest_prefixes, texts)
        ]
        actual_df = counts_df.select(
            token_counts.truncate_to_budget(budget),
            token_counts.tokens_in_prefix(budget),
        )
        assert collect_tuples(actual_df) == expected


def test_count_prefixes_handles_long_and_empty_input_and_requires_byte_level_tokenizer(
    spark,
):
    counts_df = token_counts.count_prefixes(
        documents(spark, [(1, " café au lait" * 200_000)])
    )
    expected = (200_000 * len(reference_token_ids(" café au lait")), 13 * 200_000 + 1)
    assert collect_tuples(
        counts_df.select(token_counts.total_tokens(), size("prefix_tokens"))
    ) == [expected]
    assert token_counts.count_prefixes(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_prefixes(documents(spark, []), WORD_TOKENIZER)


def test_token_queries_match_reference_tokenizer(spark, small_dir):
    rows = sorted(
        collect_tuples(
            pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    token_arrays = [
        np.array([*reference_token_ids(text), 2], "<u4") for _, text in rows
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected_records = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(rows, offsets, token_arrays)
    ]
    assert to_multiset(queries.token_file_round_trip(spark, small_dir)) == to_multiset(
        expected_records
    )
    expected_counts = [
        (n, len(text.encode()), len(ids) - 1, len(ids) > 513)
        for (n, text), ids in zip(rows, token_arrays)
    ]
    assert to_multiset(
        queries.token_budgets(spark, small_dir).drop("chars_within_limit")
    ) == to_multiset(expected_counts)
