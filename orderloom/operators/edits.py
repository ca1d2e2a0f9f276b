"""Find string pairs at edit distance 1 using deletion neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.joins import lookup


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all string pairs that differ by the insertion, deletion or substitution of one code point.

    ``texts`` has the columns ``id`` and ``text``, both unique. Each pair appears once, as
    ``text_a``, ``text_b``, ``id_a``, ``id_b``, with ``text_a`` < ``text_b``.

    Two strings differ by a substitution if deleting the same position from both makes them equal, and
    by a deletion if deleting a position from one gives the other. Hashes of each string and its deletion
    variants serve as join keys, so a common domain or prefix does not inflate the candidate set. The
    self-join shuffles hashes and ids rather than text; the few candidates are then verified on the text.
    """
    position, text = col("cut"), col("text")
    variant = when(position == 0, text).otherwise(
        overlay(text, lit(""), position, lit(1))
    )
    variants = texts.withColumn("cut", explode(sequence(lit(0), length(text))))
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast a very large side.
    variants = variants.select(xxhash64(variant).alias("hash"), "cut", "id").hint(
        "merge"
    )

    positions_compatible = (col("cut_1") == col("cut_2")) | (
        least("cut_1", "cut_2") == 0
    )
    candidates = variants.toDF("hash", "cut_1", "id_1").join(
        variants.toDF("hash", "cut_2", "id_2"), "hash"
    )
    pairs = (
        candidates.filter((col("id_1") < col("id_2")) & positions_compatible)
        .select("id_1", "id_2")
        .distinct()
    )
    for side in "12":
        text_lookup = texts.select("id", struct("text", "id")).toDF(
            f"id_{side}", f"end_{side}"
        )
        pairs = lookup(pairs, text_lookup, f"id_{side}")

    first = least("end_1", "end_2")
    second = greatest("end_1", "end_2")
    return pairs.filter(levenshtein("end_1.text", "end_2.text", 1) == 1).select(
        first["text"].alias("text_a"),
        second["text"].alias("text_b"),
        first["id"].alias("id_a"),
        second["id"].alias("id_b"),
    )
