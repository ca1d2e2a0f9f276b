"""Word n-gram sets, MinHash LSH banding, and exact pairwise Jaccard similarity between two blocks of sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from orderloom.llm.batches import lengths_to_offsets

_GRAMS_PER_STEP = 1024
# Above this document frequency in a block, an n-gram is cheaper to count by matrix product than pair by pair.
_MAX_SPARSE_DOC_FREQUENCY = 16


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are a candidate pair if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Choose the most rows per band (fewest false positives) that achieve ``recall`` at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit hash per band for a non-empty n-gram set."""
        n_hashes = self.bands * self.rows
        permutations = _generate_odd_constants("permutation", n_hashes).astype(
            np.uint32
        )[:, None]
        values = (ngrams >> 32).astype(np.uint32)
        offsets = range(0, len(values), _GRAMS_PER_STEP)
        signature = np.min(
            [
                (permutations * values[i : i + _GRAMS_PER_STEP]).min(axis=1)
                for i in offsets
            ],
            axis=0,
        )
        return (
            (signature * _generate_odd_constants("band", n_hashes))
            .reshape(self.bands, self.rows)
            .sum(axis=1)
            .view(np.int64)
        )


@cache
def _generate_odd_constants(purpose: str, count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(purpose.encode(), seed) | 1 for seed in range(count)],
        np.uint64,
    )


def ngram_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's lowercased word n-grams.

    Words are split on whitespace. A text shorter than ``ngram_size`` words has one n-gram, and a blank text has none.
    """
    trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    split = pc.utf8_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = split.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab)).take(
        encoded.indices.to_numpy()
    )
    weights = _generate_odd_constants("position", ngram_size)
    for start, end in pairwise(split.offsets.to_pylist()):
        if start == end:
            yield hashes[:0]
            continue
        ngrams = np.sort(np.correlate(hashes[start:end], weights[: end - start]))
        yield ngrams[np.concatenate(([True], ngrams[1:] != ngrams[:-1]))]


def jaccard_similarities(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the pairwise Jaccard similarity matrix of the left and right sets. All sets must be non-empty."""
    left_sizes = np.array([len(ngrams) for ngrams in left])
    right_sizes = np.array([len(ngrams) for ngrams in right])
    encoded = pa.array(np.concatenate([*left, *right])).dictionary_encode()
    left_ngrams, right_ngrams = np.split(encoded.indices.to_numpy(), [left_sizes.sum()])
    left_ids = np.arange(len(left)).repeat(left_sizes)
    right_ids = np.arange(len(right)).repeat(right_sizes)
    doc_freq = np.bincount(right_ngrams, minlength=len(encoded.dictionary))
    is_frequent = doc_freq > _MAX_SPARSE_DOC_FREQUENCY
    overlap = np.zeros((len(left), len(right)))

    doc_freq[is_frequent] = 0
    is_rare = ~is_frequent[right_ngrams]
    postings = right_ids[is_rare][np.argsort(right_ngrams[is_rare])]
    posting_offsets = lengths_to_offsets(doc_freq)
    ngrams, set_ids = left_ngrams, left_ids
    for rank in range(doc_freq.max()):
        remaining = doc_freq[ngrams] > rank
        ngrams, set_ids = ngrams[remaining], set_ids[remaining]
        np.add.at(
            overlap.ravel(),
            set_ids * len(right) + postings[posting_offsets[ngrams] + rank],
            1.0,
        )

    columns = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    width = int(is_frequent.sum())
    for start in range(0, width, _GRAMS_PER_STEP):
        step = min(_GRAMS_PER_STEP, width - start)
        left_matrix = _incidence_matrix(
            left_ids, columns[left_ngrams] - start, (len(left), step)
        )
        overlap += (
            left_matrix
            @ _incidence_matrix(
                right_ids, columns[right_ngrams] - start, (len(right), step)
            ).T
        )
    return overlap / (left_sizes[:, None] + right_sizes - overlap)


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
