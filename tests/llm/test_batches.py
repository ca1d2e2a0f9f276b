from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.batches import slice_by_text_size, align_batches_to_groups


@settings(deadline=None)
@given(st.lists(st.text(max_size=12)), st.integers(1, 20))
def test_slices_preserve_rows_and_only_single_row_slices_exceed_limit(texts, max_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        chunk["text"].to_pylist() for chunk in slice_by_text_size([batch], max_bytes)
    ]
    assert sum(slices, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in slices
    )


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3)), st.lists(st.integers(0, 30)))
def test_no_group_spans_two_batches(keys, split_points):
    keys, bounds = sorted(keys), [0, *sorted(split_points), max(30, len(keys))]
    batches = [
        pa.record_batch({"key": pa.array(keys[start:end], pa.int64())})
        for start, end in pairwise(bounds)
    ]
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(aligned, []) == keys
    assert all(previous[-1] != current[0] for previous, current in pairwise(aligned))


def test_aligns_contiguous_groups_with_unsorted_keys():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([9, 9, 1, 7, 5], [5, 5], [5, 8, 2, 2])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ] == [
        [9, 9, 1, 7],
        [5, 5, 5, 5, 8],
        [2, 2],
    ]
