"""Similarity join on word n-grams: MinHash LSH generates candidates, which are verified on the full sets.

1. Documents with identical n-gram sets are deduplicated, so exact duplicates add no further cost.
2. Band hashes are shuffled into buckets. A set that shares no bucket needs no comparison.
3. Sets that share buckets form candidate groups, which are split into blocks of bounded size.
4. Two blocks with a common bucket form a tile, which one task verifies on the full sets. A pair
   belongs to exactly one tile however many bands it shares, so links (similar pairs) can be counted
   per tile. A tile returns a count and one edge per set, never the individual pairs.

A group of n distinct, mutually similar texts has O(n^2) links, and counting them takes quadratic
time. The work is spread evenly over tiles of up to a million pairs, each mostly a matrix product.
Keeping one document per class needs no counts, so it can skip pairs that are already connected.
Such a group then needs only O(n) tiles.

Documents need a ``doc_id`` and a ``text``. Text that is null or has no words matches nothing. Duplicate
rows count as copies of each other, null ids sort first, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh3_128_digest

from orderloom.llm.batches import (
    Batches,
    map_batches,
    run_bounds,
    slice_by_text_size,
    align_batches_to_groups,
)
from orderloom.llm.columns import KEY_TYPE, document_key, text_or_empty, row_struct
from orderloom.llm.minhash import Banding, ngram_sets, jaccard_similarities
from orderloom.operators.components import connected_components
from orderloom.operators.joins import drop_orphans, lookup
from orderloom.session import shuffle_parallelism
from orderloom.sources.scratch import materialize

# A block id packs the group label into the high bits and the index within the group into the low bits.
_LABEL_BITS, _NUMBER_BITS = 40, 24


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``words``-grams have a Jaccard similarity of at least ``threshold``.

    Attributes:
        recall: Probability of finding a pair exactly at the threshold; recall is higher for more similar pairs.
        max_hashes: Maximum number of MinHash values used to reach that recall. The defaults give 24 bands of 5 rows.
        block_sets, block_ngrams: Approximate block size limits. They control task size and never drop data.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_sets: int = 1024
    block_ngrams: int = 1 << 19

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``class_id``, ``n_links`` and ``copy_of``.

        ``class_id`` is the lowest id in the document's connected component. ``n_links`` counts the other
        similar documents, including exact duplicates, and ``copy_of`` is the lowest id with the same n-gram set.
        """
        sketches = self._sketches(documents)
        sets = _distinct_sets(sketches)
        classified = _classify(sketches, sets, self._connect_all(documents, sets))
        class_id = col("leader.doc_id").alias("class_id")
        copy_of = col("original.doc_id").alias("copy_of")
        return classified.select("key.doc_id", class_id, "n_links", copy_of)

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return every similar pair of distinct sets as ``doc_id``, ``other_id`` and ``similarity``.

        The ids are the ``copy_of`` values from :meth:`classes`, with the lower id first.
        """
        tiles = self._all_tiles(documents, _distinct_sets(self._sketches(documents)))
        return map_batches(
            tiles,
            partial(_list_links, self),
            "doc_id long, other_id long, similarity double",
        )

    def keep_one_per_class(
        self, documents: DataFrame, skip_connected: bool = False
    ) -> DataFrame:
        """Deduplicate to one row per class, keeping the document with the lowest id and all its columns.

        ``skip_connected`` skips pairs already connected through other links, with no loss of recall. It needs
        a second pass over the candidates, so it is intended for corpora with very large groups of near-duplicates.
        """
        find_components = (
            self._connect_sparingly if skip_connected else self._connect_all
        )
        sketches = self._sketches(documents)
        sets = _distinct_sets(sketches)
        classified = _classify(sketches, sets, find_components(documents, sets))
        canonical_keys = classified.filter(col("key") == col("leader")).select("key")
        canonical_rows = documents.select(document_key(), row_struct()).join(
            canonical_keys, "key", "left_semi"
        )
        return canonical_rows.dropDuplicates(["key"]).select("row.*")

    def _sketches(self, documents: DataFrame) -> DataFrame:
        """Compute the 128-bit fingerprint (``node``), size and LSH buckets of each document's n-gram set."""
        sketch_fn = partial(_compute_sketches, self.words, self.banding)
        schema = f"key {KEY_TYPE}, node binary, n_grams long, buckets array<long>"
        return materialize(
            map_batches(
                documents.select(document_key(), text_or_empty()), sketch_fn, schema
            ),
            "sketches",
        )

    def _all_tiles(self, documents: DataFrame, sets: DataFrame) -> DataFrame:
        """Build tiles that cover every pair of sets with a common bucket exactly once."""
        candidates, groups = self._crowds(sets)
        blocks = _assign_blocks(groups, self._block_load(groups)).select("tag", "block")
        assignments = materialize(candidates.join(blocks, "tag"), "blocks").withColumn(
            "settled", lit(None).cast("long")
        )
        return _tiles(_with_texts(_find_candidate_blocks(assignments), sets, documents))

    def _links(self, tiles: DataFrame) -> DataFrame:
        links = map_batches(
            tiles, partial(_count_links, self), "node binary, root binary, links long"
        )
        return materialize(links, "links")

    def _connect_all(self, documents: DataFrame, sets: DataFrame) -> DataFrame:
        return _resolve_components(self._links(self._all_tiles(documents, sets)))

    def _connect_sparingly(self, documents: DataFrame, sets: DataFrame) -> DataFrame:
        """Find the same components as :meth:`_connect_all` using only the tiles needed; ``links`` counts are incomplete.

        The first pass compares each block only with itself and its two neighbours in the group, which connects
        a group of near-duplicates. The second verifies all pairs that share a bucket and are not yet connected.
        """
        candidates, groups = self._crowds(sets)
        block_load = self._block_load(groups)
        block = col("block")
        block_index = pmod("tag", "n_blocks")
        has_previous = (block_index > 0).cast("long")
        has_next = (block_index + 1 < col("n_blocks")).cast("long")
        neighbours = sequence(block - has_previous, block + has_next)
        with_neighbours = _assign_blocks(groups, block_load).withColumn(
            "others", neighbours
        )
        block_texts = materialize(
            _with_texts(with_neighbours, sets, documents), "visitors"
        )
        components = materialize(
            _resolve_components(self._links(_tiles(block_texts))), "connected"
        )

        component = xxhash64(coalesce("component", "node")).alias("component")
        members = block_texts.join(components, "node", "left").select(
            "tag", "label", "load", "block", component
        )
        unresolved = materialize(
            _filter_unresolved_candidates(candidates, members), "undecided"
        )
        if unresolved.isEmpty():
            return components
        regrouped = _mark_large_components(
            drop_orphans(members, unresolved, "tag"), block_load
        )
        blocks = _assign_blocks(regrouped, block_load).select("tag", "block", "settled")
        candidate_blocks = _find_candidate_blocks(
            materialize(unresolved.join(blocks, "tag"), "blocks")
        )
        links = self._links(
            _tiles(block_texts.drop("block", "others").join(candidate_blocks, "tag"))
        )
        return _resolve_components(
            links.unionByName(components.withColumnRenamed("component", "root"))
        )

    def _crowds(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ``tag`` and ``bucket`` of sets in shared buckets, and each tag's ``load`` and group ``label``.

        A candidate group takes the label of the largest bucket within two hops. Labels and tags only
        determine which task compares a pair, so collisions do not affect correctness.
        """
        load = greatest("n_grams", lit(self.block_ngrams // self.block_sets)).alias(
            "load"
        )
        members = sets.select("tag", explode("buckets").alias("bucket"))
        bucket_size = least(count("*"), lit((1 << _NUMBER_BITS - 1) - 1))
        label = shiftleft(bucket_size, _LABEL_BITS) + F.min(
            shiftrightunsigned("tag", _NUMBER_BITS)
        )
        shared_buckets = (
            members.groupBy("bucket")
            .agg(label.alias("label"))
            .filter(col("label") >= 2 << _LABEL_BITS)
        )
        labelled = materialize(lookup(members, shared_buckets, "bucket"), "candidates")
        candidates = labelled.drop("label")

        def get_max_label(df: DataFrame, group_key: str) -> DataFrame:
            return df.groupBy(group_key).agg(F.max("label").alias("label"))

        for join_key in ("tag", "bucket"):
            labelled = lookup(candidates, get_max_label(labelled, join_key), join_key)
        loads = sets.groupBy("tag").agg(F.sum(load).alias("load"))
        return candidates, materialize(
            get_max_label(labelled, "tag").join(loads, "tag"), "crowds"
        )

    def _block_load(self, groups: DataFrame) -> float:
        """Return the largest block load at which no tile exceeds one task's share of the pairs.

        The result is clamped between ``block_ngrams / 16`` and ``block_ngrams``.
        """
        loads = groups.groupBy("label").agg(F.sum("load").alias("load"))
        total_pair_load = (loads.agg(F.sum(F.pow("load", 2))).first()[0] or 0) / 2
        balanced_load = math.sqrt(
            total_pair_load / shuffle_parallelism(groups.sparkSession)
        )
        return min(max(balanced_load, self.block_ngrams / 16), self.block_ngrams)


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    sets = (
        sketches.filter(col("node").isNotNull())
        .groupBy("node", "n_grams")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    return materialize(sets.withColumn("tag", xxhash64("node")), "sets")


def _assign_blocks(groups: DataFrame, block_load: float) -> DataFrame:
    """Add each set's ``block`` and ``n_blocks``, the number of blocks needed for its ``label``."""
    block_counts = groups.groupBy("label").agg(
        ceil(F.sum("load") / block_load).alias("n_blocks")
    )
    block = shiftleft("label", _NUMBER_BITS) + pmod("tag", "n_blocks")
    return lookup(groups, block_counts, "label").withColumn("block", block)


def _find_candidate_blocks(assignments: DataFrame) -> DataFrame:
    """Return each candidate's ``tag`` and ``block``, with the blocks of all sets sharing a bucket as ``others``.

    Sets with the same ``settled`` component are already connected and need no comparison.
    """
    bucket_blocks = assignments.groupBy("bucket", col("settled").alias("owner")).agg(
        collect_set("block").alias("others")
    )
    needs_comparison = coalesce(col("settled") != col("owner"), lit(True))
    other_blocks = array_distinct(flatten(collect_list("others"))).alias("others")
    return (
        lookup(assignments, bucket_blocks, "bucket")
        .filter(needs_comparison)
        .groupBy("tag", "block")
        .agg(other_blocks)
    )


def _filter_unresolved_candidates(
    candidates: DataFrame, members: DataFrame
) -> DataFrame:
    """Keep candidates whose bucket spans multiple components and was not already verified within one block."""
    is_unresolved = (F.min("component") != F.max("component")) & (
        F.min("block") != F.max("block")
    )
    buckets = (
        candidates.join(members, "tag")
        .groupBy("bucket")
        .agg(is_unresolved.alias("divided"))
    )
    return drop_orphans(candidates, buckets.filter("divided"), "bucket")


def _mark_large_components(members: DataFrame, block_load: float) -> DataFrame:
    """Mark components larger than a block as ``settled`` and give each its own ``label``.

    This lets the rest of the candidate group be packed into fewer blocks.
    """
    members = materialize(members, "members")
    loads = members.groupBy("component").agg(F.sum("load").alias("load"))
    large_components = loads.filter(col("load") > block_load).select(
        "component", col("component").alias("settled")
    )
    marked = lookup(members, large_components, "component", "left")
    return materialize(
        marked.withColumn("label", coalesce("settled", "label")), "settled"
    )


def _with_texts(tagged: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the ``key``, ``node``, ``copies`` and ``text`` of the set identified by each ``tag``."""
    keyed = sets.select("tag", "key", "node", "copies").join(tagged, "tag")
    return (
        documents.select(document_key(), "text")
        .join(keyed, "key")
        .dropDuplicates(["key"])
    )


def _tiles(visitors: DataFrame) -> DataFrame:
    """Replicate each text for every block it is compared with, sorted by tile with the lower block first."""
    exploded = visitors.select(
        "key.doc_id",
        "node",
        "copies",
        "text",
        "block",
        explode("others").alias("other"),
    )
    low = least("block", "other")
    high = greatest("block", "other")

    # Number each group's tiles consecutively to distribute them round-robin across partitions.
    n_partitions = shuffle_parallelism(visitors.sparkSession)
    row, column = (block.bitwiseAND((1 << _NUMBER_BITS) - 1) for block in (high, low))
    partition_offset = F.hash(
        shiftright(low, _NUMBER_BITS), shiftright(high, _NUMBER_BITS)
    )
    partition_id = pmod(
        partition_offset + shiftright(row * (row + 1), 1) + column, lit(n_partitions)
    ).cast("int")
    partitioned = exploded.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions(low, high, "block")
    tile = xxhash64(low, high).alias("tile")
    in_high = (col("block") > low).alias("in_high")
    return partitioned.select(tile, in_high, "doc_id", "node", "copies", "text")


def _classify(sketches: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    linked = materialize(sets.select("node", "key").join(components, "node"), "linked")
    linked = lookup(
        linked.drop("key"),
        linked.groupBy("component").agg(F.min("key").alias("leader")),
        "component",
    )
    set_classes = sets.select("node", col("key").alias("original"), "copies").join(
        linked, "node", "left"
    )
    return lookup(sketches.select("key", "node"), set_classes, "node", "left").select(
        "key",
        coalesce("leader", "original", "key").alias("leader"),
        coalesce("original", "key").alias("original"),
        (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
    )


def _resolve_components(links: DataFrame) -> DataFrame:
    """Merge per-tile results into each ``node``'s total ``links`` and connected ``component``.

    Nearly all members of a class share the same minimum root, so few edges remain to be contracted.
    """
    anchors = links.groupBy("node").agg(
        F.min("root").alias("anchor"), F.sum("links").alias("links")
    )
    anchors = materialize(anchors, "anchors")
    root_edges = (
        links.join(anchors, "node")
        .select("root", "anchor")
        .distinct()
        .toDF("node", "other")
    )
    components = connected_components(
        lookup(root_edges, anchors, "node").select("anchor", "other")
    )
    labelled = lookup(
        anchors, components.withColumnRenamed("node", "anchor"), "anchor", "left"
    )
    return labelled.select(
        "node", "links", coalesce("component", "anchor").alias("component")
    )


def _compute_sketches(words: int, banding: Banding, batches: Batches) -> Batches:
    for batch in slice_by_text_size(batches):
        sets = list(ngram_sets(batch["text"], words))
        buckets = [banding.buckets(ngrams) if len(ngrams) else None for ngrams in sets]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "node": pa.array(
                    [
                        xxh3_128_digest(ngrams) if len(ngrams) else None
                        for ngrams in sets
                    ],
                    pa.binary(),
                ),
                "n_grams": [len(ngrams) for ngrams in sets],
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
            }
        )


def _verify_candidates(
    join: JaccardJoin, tiles: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's row slice, the tile-relative left and right indices of its links, and their similarities."""
    sets = (
        ngrams
        for chunk in slice_by_text_size([tiles])
        for ngrams in ngram_sets(chunk["text"], join.words)
    )
    in_high = tiles["in_high"].to_numpy(zero_copy_only=False)
    for start, end in pairwise(run_bounds(tiles["tile"].to_numpy())):
        tile_sets = [next(sets) for _ in range(start, end)]
        high_start = int(in_high[start:end].argmax())
        similarities = (
            jaccard_similarities(tile_sets[:high_start], tile_sets[high_start:])
            if high_start
            else np.triu(jaccard_similarities(tile_sets, tile_sets), 1)
        )
        left, right = np.nonzero(similarities >= join.threshold)
        yield slice(start, end), left, right + high_start, similarities[left, right]


def _count_links(join: JaccardJoin, batches: Batches) -> Batches:
    for tiles in align_batches_to_groups(batches, "tile"):
        copies = tiles["copies"].to_numpy()
        link_counts = np.zeros(tiles.num_rows, np.int64)
        roots = np.arange(tiles.num_rows)
        for rows, left, right, _ in _verify_candidates(join, tiles):
            np.add.at(link_counts[rows], left, copies[rows][right])
            np.add.at(link_counts[rows], right, copies[rows][left])
            roots[rows] = rows.start + _find_component_roots(
                rows.stop - rows.start, left, right
            )
        # Label each component with its minimum node so that different tiles tend to agree on the root.
        nodes = tiles["node"]
        min_ranks = np.full(tiles.num_rows, tiles.num_rows)
        sorted_indices = pc.sort_indices(nodes).to_numpy()
        np.minimum.at(min_ranks, roots[sorted_indices], np.arange(tiles.num_rows))
        root_nodes = nodes.take(sorted_indices[min_ranks[roots]])
        yield pa.record_batch(
            {"node": nodes, "root": root_nodes, "links": link_counts}
        ).filter(link_counts > 0)


def _list_links(join: JaccardJoin, batches: Batches) -> Batches:
    for tiles in align_batches_to_groups(batches, "tile"):
        sort_keys = tiles["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        for rows, left, right, similarities in _verify_candidates(join, tiles):
            ids = tiles["doc_id"][rows]
            is_ascending = sort_keys[rows][left] <= sort_keys[rows][right]
            lower = np.where(is_ascending, left, right)
            higher = np.where(is_ascending, right, left)
            yield pa.record_batch(
                {
                    "doc_id": ids.take(lower),
                    "other_id": ids.take(higher),
                    "similarity": similarities,
                }
            )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's connected component, given the edges from ``left`` to ``right``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
