"""As-of join: match each row to the latest source row at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, when

from orderloom.operators.running import last_before, with_running_aggregates


def asof_match(
    df: DataFrame,
    is_source: Column,
    by: Sequence[str],
    time: str,
    tie_breakers: Sequence[str],
    take: Sequence[str],
) -> DataFrame:
    """Return the non-source rows, each with a ``source`` struct holding the ``take`` columns of its match.

    The match is the latest source row with the same ``by`` keys (null-safe) at or before the row's
    ``time``, with ties resolved by the highest ``tie_breakers``. ``source`` is null if there is no match.
    Source and non-source rows are sorted together to avoid comparing each row with all its candidates.
    """
    sort_keys = [time, ~is_source, *tie_breakers]
    matched = with_running_aggregates(
        df, by, sort_keys, source=last_before(when(is_source, struct(*take)))
    )
    return matched.filter(~is_source)
