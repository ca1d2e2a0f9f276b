"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Each task tokenizes its documents and packs them one pool at a time. A pool of a few thousand
sequences is enough to make padding negligible, so no shuffle is needed and memory use stays bounded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id

from orderloom.llm.batches import (
    Batches,
    binary_array,
    map_batches,
    lengths_to_offsets,
    slice_by_text_size,
)
from orderloom.llm.columns import text_or_empty
from orderloom.llm.tokenizer import encoder_for, read_definition

_PIECE = "struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>"
_IDS_PER_BATCH = 1 << 20
# On overflow, the window count grows by at least count // divisor, within the padding budget.
_WINDOW_GROWTH_DIVISOR = 200

# (document index in the pool, token offset in the document, length in tokens)
Piece = tuple[int, int, int]


def pack_documents(
    documents: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    max_padding: float = 0.01,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``), each followed by ``end_id``, into sequences of at most ``capacity`` ids.

    Args:
        max_padding: Allowed extra sequences per pool, as a fraction of the minimum needed. Documents that fit
            in a sequence are only split to stay within this budget. With ``math.inf`` they are never split.
        pool_tokens: Approximate number of tokens a task packs at once.

    Returns:
        One row per sequence, with a unique ``sequence_id``, ``n_tokens``, unpadded ``ids`` as little-endian
        unsigned 32-bit integers, and ordered ``pieces``. Each piece has a ``doc_id``, its ``start`` within the
        document's ``doc_tokens`` tokens, its ``length`` and its ``offset`` in the sequence.

    Every token belongs to exactly one piece. A null or empty text produces only ``end_id``. Null document ids
    and duplicate rows are preserved. Other columns are ignored, and empty input returns an empty
    result. Packing is deterministic across task retries, regardless of row order within the partition.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty()
    ).sortWithinPartitions("doc_id", "text")
    pack = partial(
        _pack,
        read_definition(tokenizer_path),
        capacity,
        end_id,
        max_padding,
        pool_tokens,
    )
    sequences = map_batches(
        texts, pack, f"n_tokens long, ids binary, pieces array<{_PIECE}>"
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    token_ids = col("ids").substr(
        (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        token_ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


@dataclass
class _PartialPartition:
    """A partial assignment of items to windows, stored as a min-heap of (load, items) per non-empty window."""

    windows: list[tuple[int, list[int]]]
    heaviest: int

    def imbalance(self, n_windows: int) -> int:
        return self.heaviest - (
            self.windows[0][0] if len(self.windows) == n_windows else 0
        )

    def absorb(self, other: _PartialPartition, n_windows: int) -> None:
        """Merge ``other`` into this partition, pairing its most loaded windows with the least loaded ones here."""
        n_empty = n_windows - len(self.windows)
        merged = sorted(other.windows, reverse=True)
        for rank in range(n_empty, len(merged)):
            load, items = heapq.heappop(self.windows)
            items += merged[rank][1]
            merged[rank] = (load + merged[rank][0], items)
        for window in merged:
            heapq.heappush(self.windows, window)
            self.heaviest = max(self.heaviest, window[0])


def difference(sizes: Sequence[int], n_windows: int) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``n_windows`` balanced windows, returning each one's load and item indices.

    Every item starts in its own partial partition. The two with the largest imbalance are repeatedly
    merged so that their imbalances cancel, until one remains. Ties are broken by lowest index.
    """
    queue = [
        (-size, item, _PartialPartition([(size, [item])], size))
        for item, size in enumerate(sizes)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, rank, larger), (_, _, smaller) = heapq.heappop(queue), heapq.heappop(queue)
        if len(larger.windows) < len(smaller.windows):
            larger, smaller = smaller, larger
        larger.absorb(smaller, n_windows)
        heapq.heappush(queue, (-larger.imbalance(n_windows), rank, larger))
    return queue[0][2].windows if queue else []


def plan_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Assign documents of the given lengths to windows and return each window's pieces.

    Long documents are first split into full windows. The remainders are partitioned into the minimum
    number of windows that could hold them, and windows are added while any exceeds the capacity.
    Once the ``max_padding`` budget is exhausted, overflowing windows are trimmed to capacity instead,
    and the overflow is repacked with the remaining pieces.
    """
    full_windows: list[list[Piece]] = []
    pending: list[Piece] = []
    for doc_index, length in enumerate(lengths):
        aligned_length = length - length % capacity
        full_windows += (
            [(doc_index, start, capacity)]
            for start in range(0, aligned_length, capacity)
        )
        if aligned_length < length:
            pending.append((doc_index, aligned_length, length - aligned_length))

    n_windows = -(-sum(size for _, _, size in pending) // capacity)
    window_budget = int(
        min(max_padding * max(n_windows + len(full_windows), 1), len(pending))
    )
    while True:
        assignments = difference([size for _, _, size in pending], n_windows)
        windows = [
            (load - capacity, sorted(pending[item] for item in items))
            for load, items in assignments
        ]
        overflow = sum(excess for excess, _ in windows if excess > 0)
        if not overflow:
            return full_windows + [pieces for _, pieces in windows]
        if window_budget:
            increment = min(
                window_budget,
                max(-(-overflow // capacity), n_windows // _WINDOW_GROWTH_DIVISOR),
            )
            n_windows = n_windows + increment
            window_budget = window_budget - increment
            continue
        pending = []
        for excess, pieces in windows:
            if excess < 0:
                pending += pieces
            else:
                pending += _trim_overflow(pieces, excess)
                full_windows.append(pieces)
                n_windows -= 1


def _trim_overflow(pieces: list[Piece], excess: int) -> list[Piece]:
    """Trim ``excess`` tokens from a window in place and return the removed pieces.

    Documents that are already split are trimmed first, then the longest.
    """
    pieces.sort(key=lambda piece: (piece[1] > 0, piece[2]))
    removed = []
    while excess:
        doc_index, start, size = pieces.pop()
        new_size = max(size - excess, 0)
        pieces += [(doc_index, start, new_size)] if new_size else []
        removed.append((doc_index, start + new_size, size - new_size))
        excess -= size - new_size
    return removed


def _tokenize_into_pools(
    definition: str, end_id: int, pool_tokens: int, batches: Batches
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    pool, size = [], 0
    for batch in slice_by_text_size(batches):
        ids, offsets = encoder_for(definition).encode(batch["text"], end_id)
        pool.append((batch["doc_id"], ids, offsets))
        size += len(ids)
        if size >= pool_tokens:
            yield pool
            pool, size = [], 0
    if pool:
        yield pool


def _pack(
    definition: str,
    capacity: int,
    end_id: int,
    max_padding: float,
    pool_tokens: int,
    batches: Batches,
) -> Batches:
    for pool in _tokenize_into_pools(definition, end_id, pool_tokens, batches):
        doc_ids = pa.concat_arrays([batch_doc_ids for batch_doc_ids, _, _ in pool])
        documents = [
            document
            for _, ids, offsets in pool
            for document in np.split(ids, offsets[1:-1])
        ]
        windows = plan_windows([len(ids) for ids in documents], capacity, max_padding)
        for window_batch in batched(windows, max(1, _IDS_PER_BATCH // capacity)):
            yield _build_sequence_batch(window_batch, doc_ids, documents)


def _build_sequence_batch(
    windows: Sequence[list[Piece]], doc_ids: pa.Array, documents: list[np.ndarray]
) -> pa.RecordBatch:
    pieces = list(chain.from_iterable(windows))
    ids = np.concatenate(
        [
            documents[doc_index][start : start + size]
            for doc_index, start, size in pieces
        ],
        dtype="<u4",
    )
    doc_indices, starts, sizes = np.array(pieces).T
    piece_offsets = lengths_to_offsets([len(window) for window in windows])
    token_offsets = lengths_to_offsets(sizes)
    bounds = token_offsets[piece_offsets]
    fields = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": sizes,
        "doc_tokens": [len(documents[doc_index]) for doc_index in doc_indices],
        "offset": token_offsets[:-1] - np.repeat(bounds[:-1], np.diff(piece_offsets)),
    }
    return pa.record_batch(
        {
            "n_tokens": np.diff(bounds),
            "ids": binary_array(ids, bounds).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                piece_offsets, pa.record_batch(fields).to_struct_array()
            ),
        }
    )
