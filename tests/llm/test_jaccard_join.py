import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderloom.llm import jaccard_join, queries
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.minhash import Banding, jaccard_similarities
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples, values


def ngrams(text):
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
    )


def similar_pairs_by_brute_force(rows):
    ngram_sets = [
        (doc_id, ngram_set)
        for doc_id, text in sorted(rows)
        if (ngram_set := ngrams(text))
    ]
    scored_pairs = (
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(ngram_sets, 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def classes_by_brute_force(rows):
    edges = similar_pairs_by_brute_force(rows)
    class_ids = {doc_id: doc_id for doc_id, _ in rows}
    while any(class_ids[a] != class_ids[b] for a, b, _ in edges):
        for a, b, _ in edges:
            class_ids[a] = class_ids[b] = min(class_ids[a], class_ids[b])
    return [
        (
            n,
            class_ids[n],
            sum(n in edge[:2] for edge in edges),
            min([n, *(a for a, b, s in edges if (b, s) == (n, 1))]),
        )
        for n in class_ids
    ]


@pytest.fixture(scope="module")
def rows():
    """Build a near-duplicate cluster, a similarity chain, pairs on both sides of the threshold, and texts sharing a passage."""
    rng = random.Random(1)
    base, chain, borderline, passage = (
        random_text(rng, size).split() for size in (150, 220, 104, 60)
    )
    cluster = [
        [random_text(rng, 1) if rng.random() < 0.012 else word for word in base]
        for _ in range(70)
    ]
    similar_docs = [
        *cluster,
        *cluster[:5],
        *(chain[i : i + 100] for i in range(0, 120, 8)),
        borderline,
        borderline[:84],
        borderline[21:],
    ]
    shared_passage_docs = [passage + random_text(rng, 25).split() for _ in range(25)]
    texts = [
        *map(" ".join, similar_docs + shared_passage_docs),
        *EDGE_CASE_TEXTS,
        None,
        "",
        "Two  Words",
        "two\nwords",
        "two words more",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert JaccardJoin().banding == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 <= Banding(24, 5).recall(0.8)
    assert (
        Banding.for_recall(0.9, 0.9, 128).rows > Banding.for_recall(0.5, 0.9, 128).rows
    )
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 4)


def test_bucket_collision_rate_matches_predicted_recall():
    rng = np.random.default_rng(1)
    banding = Banding(4, 5)
    ngram_sets = rng.integers(2**64, size=(2000, 100), dtype=np.uint64)
    collisions = [
        (banding.buckets(hashes[:90]) == banding.buckets(hashes[10:])).any()
        for hashes in ngram_sets
    ]
    assert np.mean(collisions) == pytest.approx(banding.recall(0.8), abs=0.03)


def test_block_similarities_are_exact_for_rare_and_common_ngrams():
    rng = np.random.default_rng(2)
    ngram_sets = [
        np.flatnonzero(rng.random(4000) < np.linspace(0, 1, 4000)).astype(np.uint64)
        for _ in range(50)
    ]
    left, right = ngram_sets[:10], ngram_sets[10:]
    expected = [
        [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for b in right] for a in left
    ]
    assert np.array_equal(jaccard_similarities(left, right), expected)


@pytest.mark.parametrize("block_sets", [1024, 6])
def test_classes_and_edge_counts_match_brute_force_across_block_sizes(
    spark, rows, block_sets
):
    input_df = with_conflicting_columns(documents(spark, rows))
    assert to_multiset(
        JaccardJoin(block_sets=block_sets).classes(input_df)
    ) == to_multiset(classes_by_brute_force(rows))


def test_pairs_match_brute_force_over_distinct_ngram_sets(spark, rows):
    canonical_ids = {canonical_id for *_, canonical_id in classes_by_brute_force(rows)}
    expected = similar_pairs_by_brute_force(
        [row for row in rows if row[0] in canonical_ids]
    )
    assert (
        sorted(
            map(
                tuple,
                JaccardJoin(block_sets=20).pairs(documents(spark, rows)).collect(),
            )
        )
        == expected
    )
    assert any(similarity == 0.8 for *_, similarity in expected)


@pytest.mark.parametrize("skip_connected", [False, True])
def test_keeps_one_document_per_class_with_null_and_duplicate_ids(
    spark, skip_connected
):
    rng = random.Random(3)
    first_text = random_text(rng, 80)
    second_text = random_text(rng, 80)
    long_text = random_text(rng, 300_000)
    expected = [
        (None, first_text),
        (2, second_text),
        (2, long_text),
        (7, None),
        (8, ""),
    ]
    duplicates = [(1, f"{first_text} more"), (2, second_text), (5, f"more {long_text}")]
    deduplicated_df = JaccardJoin().keep_one_per_class(
        with_conflicting_columns(documents(spark, duplicates + expected)),
        skip_connected,
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        with_conflicting_columns(documents(spark, expected))
    )


def test_skip_connected_keeps_same_representatives_as_brute_force(spark, rows):
    # Each text with a full suffix connects to the cluster by a single edge, which adjacent-block comparisons usually miss.
    rng = random.Random(4)
    base = random_text(rng, 104)
    suffixes = [random_text(rng, 34).split() for _ in range(12)]
    texts = [
        f"{base} {' '.join(suffix[:length])}"
        for suffix in suffixes
        for length in (1, 10, 34)
    ]
    input_rows = [*rows, *enumerate(texts, len(rows))]
    deduplicated_df = JaccardJoin(block_sets=3).keep_one_per_class(
        documents(spark, input_rows), skip_connected=True
    )
    assert sorted(values(deduplicated_df, "doc_id")) == sorted(
        {class_id for _, class_id, *_ in classes_by_brute_force(input_rows)}
    )


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def tiles_spy(df):
        tile_row_counts.append(original_tiles(df).count())
        return original_tiles(df)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    base = random_text(rng, 100)
    texts = [
        *(f"{base} {n}" for n in range(1000)),
        *(f"{base} {random_text(rng, 40)}" for _ in range(5)),
    ]
    deduplicated_df = JaccardJoin(block_sets=16).keep_one_per_class(
        documents(spark, enumerate(texts)), skip_connected=True
    )
    assert sorted(values(deduplicated_df, "doc_id")) == [0, *range(1000, 1005)]
    # Generating all tiles would compare each text against more than 60 blocks.
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) < 6 * len(texts)


def test_empty_input_returns_no_classes(spark):
    assert JaccardJoin().classes(documents(spark, [])).count() == 0
    assert (
        JaccardJoin()
        .keep_one_per_class(documents(spark, []), skip_connected=True)
        .count()
        == 0
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_tuples(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert to_multiset(queries.near_duplicate_classes(spark, small_dir)) == to_multiset(
        classes_by_brute_force(rows)
    )
