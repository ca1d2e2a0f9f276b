import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.packing import (
    difference,
    pack_documents,
    plan_windows,
    unpack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset, physical_plan, collect_tuples


def reference_karmarkar_karp_loads(sizes, num_windows):
    partitions = [[size] + [0] * (num_windows - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[0] - loads[-1])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(map(sum, zip(first, reversed(second))), reverse=True))
    return [load for load in partitions[0] if load]


def test_differencing_matches_published_example():
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


def test_sparse_differencing_matches_reference_karmarkar_karp():
    rng = random.Random(1)
    for _ in range(100):
        sizes, num_windows = [
            rng.randint(1, 10**12) for _ in range(rng.randint(1, 40))
        ], rng.randint(1, 12)
        windows = difference(sizes, num_windows)
        assert sorted(
            (load for load, _ in windows), reverse=True
        ) == reference_karmarkar_karp_loads(sizes, num_windows)
        assert all(
            load == sum(sizes[item] for item in items) for load, items in windows
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 90), max_size=40),
    st.integers(1, 32),
    st.sampled_from([0.0, 0.1, math.inf]),
)
def test_plan_assigns_each_token_once_within_capacity_and_padding_limits(
    lengths, capacity, max_padding
):
    windows = plan_windows(lengths, capacity, max_padding)
    token_positions = [
        (doc, i)
        for window in windows
        for doc, start, size in window
        for i in range(start, start + size)
    ]
    assert sorted(token_positions) == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]
    assert all(0 < sum(size for _, _, size in window) <= capacity for window in windows)
    if max_padding == math.inf:
        assert sum(map(len, windows)) == sum(
            math.ceil(length / capacity) for length in lengths
        )
    else:
        assert len(windows) <= (1 + max_padding) * math.ceil(sum(lengths) / capacity)


def test_window_count_increases_to_avoid_overflow():
    assert len(plan_windows([6] * 10, 10, math.inf)) == 10
    assert len(plan_windows([6] * 10, 10, 0.0)) == 6


def test_packed_sequences_preserve_all_token_ids(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, *random_texts(1, 80, 60)]), (None, "no id")]
    sequences_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), 64, end_id=1, pool_tokens=500
    )
    assert "Exchange" not in physical_plan(sequences_df)
    reconstructed = defaultdict(bytes)
    layouts = defaultdict(list)
    for piece in unpack_pieces(sequences_df).orderBy("start").collect():
        assert 4 * piece.start == len(reconstructed[piece.doc_id, piece.doc_tokens])
        reconstructed[piece.doc_id, piece.doc_tokens] += piece.ids
        layouts[piece.sequence_id].append((piece.offset, piece.length))
    token_ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in rows
    }
    assert reconstructed == {
        (doc_id, len(ids)): ids.tobytes() for doc_id, ids in token_ids_by_doc.items()
    }
    for sequence_id, n_tokens in collect_tuples(
        sequences_df.select("sequence_id", "n_tokens")
    ):
        offsets, lengths = zip(*sorted(layouts[sequence_id]))
        assert [*offsets, n_tokens] == list(
            accumulate(lengths, initial=0)
        ) and n_tokens <= 64


def test_packing_is_order_independent_and_preserves_duplicate_rows(spark):
    rows = [*enumerate(random_texts(2, 30, 20)), (3, "twice"), (3, "twice")]
    forward_df, reversed_df = (
        pack_documents(documents(spark, r).coalesce(1), 32, end_id=1)
        for r in (rows, rows[::-1])
    )
    assert to_multiset(unpack_pieces(forward_df)) == to_multiset(
        unpack_pieces(reversed_df)
    )
    assert sum(row.n_tokens for row in forward_df.collect()) == sum(
        len(reference_token_ids(text)) + 1 for _, text in rows
    )
    assert pack_documents(documents(spark, []), 32, end_id=1).count() == 0


def test_query_returns_valid_checksums_with_low_padding(spark, medium_dir):
    rows = collect_tuples(
        pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    token_ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert all(
        p.ids_crc32
        == zlib.crc32(token_ids_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids_by_doc.values()))
    assert total_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})
