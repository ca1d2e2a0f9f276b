"""Remove boilerplate lines whose template recurs across documents, using a log-template tree.

The tree has a fixed depth, as in the Drain log parser (He et al., ICWS 2017). Tokens containing a
digit, ``@`` or ``://`` are masked, and each line is routed to a leaf by token count and leading tokens.
Within a leaf, a token's support is the number of lines that have it at the same position. Each line
keeps enough of its highest-support tokens to meet the similarity threshold, and the rest become ``<*>``.
Counting support, instead of merging lines incrementally, makes the templates independent of row
order and allows a large leaf to be split across partitions.

Small leaves are generalised within a single task. Large leaves get the same templates from aggregations.

Input requires ``doc_id`` and ``text`` columns. Lines are split on line feeds and tokens on ASCII
whitespace. Blank lines have no template, and a line with only variable tokens is left unmasked.
Duplicate rows count as one document, null ids sort first, and empty input returns an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    flatten,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from orderloom.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    run_bounds,
    align_batches_to_groups,
)
from orderloom.llm.columns import KEY_TYPE, document_key, unpack_row, row_struct
from orderloom.operators.frames import with_pushdown_barrier
from orderloom.operators.joins import lookup
from orderloom.session import shuffle_parallelism
from orderloom.sources.scratch import materialize

WILDCARD = "<*>"

_VARIABLE_TOKEN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"
# Per-line overhead in a task, in bytes, excluding the text itself.
_LINE_OVERHEAD = 100
_MIN_PASSAGE_DOCUMENTS = 2


@dataclass(frozen=True)
class TemplateTree:
    """Template tree configuration and the operators that use it.

    Attributes:
        depth: Number of leading tokens used to route a line to a leaf.
        similarity_percent: Minimum percentage of a line's remaining tokens that must match its template.
        min_documents: Minimum number of documents a template must occur in to count as recurring.
        max_leaf_bytes: Maximum size of a leaf generalised in a single task. Does not affect the result.
        max_short_tokens: Templates with more tokens are treated as passages. Passages are unlikely to match
            by chance, so two documents are enough for one to count as recurring.
    """

    depth: int = 2
    similarity_percent: int = 60
    min_documents: int = 5
    max_leaf_bytes: int = 8 << 20
    max_short_tokens: int = 50

    def __post_init__(self) -> None:
        if self.depth < 1 or not 0 <= self.similarity_percent <= 100:
            raise ValueError(
                "depth must be positive and similarity_percent between 0 and 100"
            )

    def recurring_templates(self, documents: DataFrame) -> DataFrame:
        """Return each recurring ``template`` with its ``n_documents``, ``n_lines`` and ``first_doc_id``."""
        grouped = self._line_templates(documents).groupBy("template")
        return grouped.agg(
            count_distinct("key").alias("n_documents"),
            count("*").alias("n_lines"),
            F.min("key")["doc_id"].alias("first_doc_id"),
        ).filter(self._recurs(col("n_documents"), _count_spaces("template") + 1))

    def drop_recurring_lines(self, documents: DataFrame) -> DataFrame:
        """Remove recurring template lines from each row's ``text``, and add ``n_lines`` and ``n_dropped_lines``.

        Each template is retained in the document with the lowest id, so one copy of duplicated text
        remains. Other lines are unchanged, and a null text stays null and has zero lines. The two counts
        overwrite input columns of the same name.
        """
        return unpack_row(self._cut(documents), ["text", "n_lines", "n_dropped_lines"])

    def clean_documents(self, documents: DataFrame) -> DataFrame:
        """Like :meth:`drop_recurring_lines`, but keep only the input columns and drop documents that become blank."""
        cleaned = self._cut(documents).filter(
            (col("n_dropped_lines") == 0) | col("text").rlike(r"\S")
        )
        return cleaned.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")

    def _recurs(
        self, n_documents: Column | np.ndarray, n_tokens: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether a template with the given document and token counts is recurring."""
        is_shared_passage = (n_tokens > self.max_short_tokens) & (
            n_documents >= _MIN_PASSAGE_DOCUMENTS
        )
        return is_shared_passage | (n_documents >= self.min_documents)

    def _cut(self, documents: DataFrame) -> DataFrame:
        lines = self._line_templates(documents).withColumn(
            "n_tokens", _count_spaces("template") + 1
        )
        lines = lines.withColumn("template", xxhash64("template"))
        matches = lines.groupBy("leaf", "template", "n_tokens", "key").agg(
            collect_set("line_no").alias("line_nos")
        )
        matches = materialize(matches, "templates")
        recurring = (
            matches.groupBy("leaf", "template", "n_tokens")
            .agg(count("*").alias("n_documents"), F.min("key").alias("first"))
            .filter(self._recurs(col("n_documents"), col("n_tokens")))
            .drop("n_tokens")
        )
        duplicates = lookup(matches, recurring, ["leaf", "template"]).filter(
            col("key") != col("first")
        )
        dropped_lines = duplicates.groupBy("key").agg(
            flatten(collect_list("line_nos")).alias("dropped")
        )

        joined = lookup(
            documents.select(document_key(), row_struct()), dropped_lines, "key", "left"
        )
        retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        cleaned_text = array_join(
            transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
        )
        results = {
            "text": when(col("dropped").isNull(), col("row.text")).otherwise(
                cleaned_text
            ),
            "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
            "n_dropped_lines": coalesce(array_size("dropped"), lit(0)).cast("long"),
        }
        return with_pushdown_barrier(
            joined.withColumn("lines", F.split("row.text", "\n")).withColumns(results),
            "text",
        )

    def _line_templates(self, documents: DataFrame) -> DataFrame:
        """Return ``key``, ``line_no``, ``leaf`` and ``template`` for lines in leaves large enough to recur."""
        lines = self._route(documents)
        routed = lookup(lines, self._large_leaves(lines), "leaf", "left")
        # Spread large leaves across partitions to avoid skew. Their lines pass through this stage unchanged.
        group_key = when(col("large"), xxhash64("key", "line_no")).otherwise(
            col("leaf")
        )
        partitioned = (
            routed.withColumn("group", group_key)
            .repartition("group")
            .sortWithinPartitions("large", "group")
        )
        schema = f"key {KEY_TYPE}, line_no int, leaf long, large boolean, line string"
        staged = materialize(
            map_batches(partitioned, partial(_generalise_small_leaves, self), schema),
            "leaves",
        )
        small_leaf_templates = staged.filter(col("large").isNull()).withColumnRenamed(
            "line", "template"
        )
        return small_leaf_templates.unionByName(
            self._generalise_large_leaves(staged.filter("large"))
        ).drop("large")

    def _route(self, documents: DataFrame) -> DataFrame:
        """Explode documents into masked, single-spaced, non-blank lines, with the tree path hash as ``leaf``."""
        split = documents.select(document_key(), F.split("text", "\n").alias("lines"))
        lines = split.select("key", posexplode("lines").alias("line_no", "line"))
        lines = with_pushdown_barrier(
            lines.withColumn("line", _mask_variable_tokens(col("line"))), "line"
        ).filter(col("line") != "")
        return lines.withColumn(
            "leaf",
            xxhash64(_count_spaces("line"), substring_index("line", " ", self.depth)),
        )

    def _large_leaves(self, lines: DataFrame) -> DataFrame:
        """Return the leaves larger than ``max_leaf_bytes`` or the average input size per task."""
        sizes = lines.groupBy("leaf").agg(
            F.sum(octet_length("line") + _LINE_OVERHEAD).alias("size")
        )
        sizes = materialize(sizes, "leaf-sizes")
        task_bytes = (sizes.agg(F.sum("size")).first()[0] or 0) // shuffle_parallelism(
            lines.sparkSession
        )
        large = sizes.filter(col("size") > min(task_bytes, self.max_leaf_bytes)).select(
            "leaf", lit(True).alias("large")
        )
        return materialize(large.hint("rebalance"), "large-leaves")

    def _generalise_large_leaves(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with ``template``, deduplicating lines first and never collecting a leaf into one task."""
        lines = lines.withColumn("variant", xxhash64("line"))
        variants = lines.groupBy("leaf", "variant", "line").agg(
            count("*").alias("copies")
        )
        tokens = variants.select(
            "leaf",
            "variant",
            "copies",
            posexplode(F.split("line", " ")).alias("at", "token"),
        )
        supports = tokens.groupBy("leaf", "at", "token").agg(
            F.sum("copies").alias("support")
        )
        scored = (
            lookup(tokens.drop("copies"), supports, ["leaf", "at", "token"])
            .groupBy("leaf", "variant")
            .agg(
                sort_array(collect_list(struct("at", "token", "support"))).alias(
                    "tokens"
                )
            )
        )
        max_masked = floor(
            greatest(size("tokens") - self.depth, lit(0))
            * (100 - self.similarity_percent)
            / 100
        )
        scored = with_pushdown_barrier(
            scored.withColumn("cutoff", get(sort_array("tokens.support"), max_masked)),
            "cutoff",
        )
        masked = transform(
            "tokens",
            lambda t: when(t["support"] >= col("cutoff"), t["token"]).otherwise(
                WILDCARD
            ),
        )
        templates = scored.select(
            "leaf", "variant", array_join(masked, " ").alias("template")
        )
        return lookup(lines.drop("line"), templates, ["leaf", "variant"]).drop(
            "variant"
        )


def _count_spaces(column: str) -> Column:
    return octet_length(column) - octet_length(replace(column, lit(" ")))


def _mask_variable_tokens(line: Column) -> Column:
    """Normalise whitespace and mask variable tokens. Most lines need neither step and take a fast path."""
    normalised = trim(regexp_replace(line, r"\s+", " "))
    masked = regexp_replace(normalised, _VARIABLE_TOKEN, WILDCARD)
    has_constant = trim(replace(masked, lit(WILDCARD))) != ""
    is_plain = ~(
        line.contains("  ") | line.contains("://") | line.rlike(r"[0-9@\s&&[^ ]]")
    )
    return when(is_plain, trim(line)).when(has_constant, masked).otherwise(normalised)


def _generalise_small_leaves(tree: TemplateTree, batches: Batches) -> Batches:
    for batch in align_batches_to_groups(batches, "group"):
        bounds = run_bounds(batch["group"].to_numpy())
        sizes = np.diff(bounds)
        is_large = batch["large"].is_valid().to_numpy(zero_copy_only=False)
        lines = batch.select(["key", "line_no", "leaf", "large", "line"])
        yield lines.filter(is_large)
        # All lines in a leaf have the same token count, and the line count is an upper bound on the document count.
        n_tokens = (
            pc.count_substring(batch["line"].take(bounds[:-1]), " ").to_numpy() + 1
        )
        lines = lines.filter(
            ~is_large & np.repeat(tree._recurs(sizes, n_tokens), sizes)
        )
        if lines.num_rows:
            templates = _extract_templates(
                tree, lines["leaf"].to_numpy(), lines["line"]
            )
            yield pa.record_batch([*lines.columns[:-1], templates], schema=lines.schema)


def _extract_templates(
    tree: TemplateTree, leaves: np.ndarray, lines: pa.Array
) -> pa.Array:
    """Return the template of each line. Each leaf must be complete and its lines contiguous."""
    split = pc.split_pattern(lines, " ")
    tokens = split.flatten()
    line_offsets = split.offsets.to_numpy().astype(np.int64)
    lengths = np.diff(line_offsets)
    leaf_bounds = run_bounds(leaves)
    # Identify each (leaf, position) pair by the index of the corresponding token in the leaf's first line.
    shift = line_offsets[:-1] - line_offsets[leaf_bounds[:-1]].repeat(
        np.diff(leaf_bounds)
    )
    positions = np.arange(len(tokens)) - shift.repeat(lengths)
    group_ids = (
        pa.array(positions << 32 | tokens.dictionary_encode().indices.to_numpy())
        .dictionary_encode()
        .indices
    )
    support = np.bincount(group_ids).take(group_ids)

    ranked = np.sort(np.arange(len(lines)).repeat(lengths) << 32 | support)
    max_masked = (
        np.maximum(lengths - tree.depth, 0) * (100 - tree.similarity_percent) // 100
    )
    cutoffs = ranked[line_offsets[:-1] + max_masked] & 0xFFFFFFFF
    masked = pc.if_else(support >= cutoffs.repeat(lengths), tokens, WILDCARD)
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), masked),
        pa.scalar(" ", masked.type),
    )
