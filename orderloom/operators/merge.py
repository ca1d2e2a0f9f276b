"""Change detection for upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def get_upsert_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str], remember: Sequence[str]
) -> DataFrame:
    """Return the new and changed ``source`` rows that an upsert would apply to ``target``.

    Keys must be unique and non-null on both sides. All non-key columns are compared with null-safe equality.
    Adds ``action`` (``inserted`` or ``updated``) and ``old``, a struct of the replaced row's ``remember`` columns.
    """
    values = struct(*(name for name in source.columns if name not in keys))
    existing = target.select(
        *keys, values.alias("before"), struct(*remember).alias("old")
    )
    changed = source.join(existing, list(keys), "left").filter(
        ~values.eqNullSafe(col("before"))
    )
    action = when(col("old").isNull(), INSERTED).otherwise(UPDATED)
    return changed.select(*source.columns, action.alias("action"), "old")
