"""Parquet tables with exactly-once micro-batch writes.

``foreachBatch`` may redeliver a batch after a failure. Each write therefore goes to its own folder
and becomes visible only once a commit marker references it. If a batch is written several times,
only one write is visible. A job that derives a batch's writes from the table *as it was before that
batch* is idempotent: it produces the same table however often it is stopped and replayed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.joins import drop_orphans, in_range_of
from orderloom.sources.files import OwnedFolder, list_folder

# The batch ID for initial state that predates the stream, whose own batch IDs start at 0.
BEFORE_FIRST_BATCH = -1
COMPACTION_INTERVAL = 16

RowFilter = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    """A data folder that holds the output of batches ``first`` through ``last``."""

    first: int
    last: int
    folder: str

    @classmethod
    def from_marker(cls, marker: str) -> _Commit:
        """Parse a marker name of the form ``batches_<first>_<last>-<folder suffix>-<marker suffix>``."""
        _, first_batch, last_batch = marker.rsplit("-", 2)[0].split("_")
        return cls(int(first_batch), int(last_batch), marker.rpartition("-")[0])


# The marker and data folder of each commit that this process has written and not yet removed.
_written: dict[_Commit, tuple[OwnedFolder, OwnedFolder]] = {}


class StreamTable:
    """A table that batches append to or replace without rewriting all existing data.

    With ``combine``, the table is merge-on-read: a batch writes only its changes, and reads combine them.
    ``combine`` must reduce its input to one row per key, and must be associative and commutative.

    Compaction is tiered: by default, batch folders are compacted into one every 16 batches, those
    folders every 256, and so on. Readers thus open few folders, and a row is rewritten only a few times
    however long the stream runs. ``still_needed`` may filter out rows during compaction.

    Superseded folders are removed if this process wrote them. Those from earlier runs are never
    removed here; :meth:`retired_folders` lists them for cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        compact_every: int = COMPACTION_INTERVAL,
        still_needed: RowFilter = lambda rows: rows,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.combine = combine
        self.compact_every = compact_every
        self.still_needed = still_needed

    def exists(self) -> bool:
        return bool(self._live())

    def next_batch(self) -> int:
        """Return the ID of the first batch not yet committed to the table."""
        return (
            max((commit.last for commit in self._commits()), default=BEFORE_FIRST_BATCH)
            + 1
        )

    def read(
        self, before: float = math.inf, only: RowFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot before the given batch.

        ``only`` filters rows before they are combined, so it must keep either all or none of a key's rows.
        """
        rows = self.changes(before)
        return self.combine(only(rows) if only else rows)

    def changes(self, before: float = math.inf) -> DataFrame:
        """Return the unmerged rows that :meth:`read` would combine."""
        return self._scan(self._live(before))

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append or merge a batch's rows. Return a scan of the written rows to avoid recomputing them."""
        written = self._write(batch_id, batch_id, rows)
        compaction_span = 1
        while (
            batch_id > 0
            and (batch_id + 1) % (compaction_span * self.compact_every) == 0
        ):
            compaction_span *= self.compact_every
        if compaction_span > 1:
            first_batch = batch_id + 1 - compaction_span
            rows = self.combine(
                self._scan(
                    commit for commit in self._live() if commit.first >= first_batch
                )
            )
            self._write(first_batch, batch_id, self.still_needed(rows))
        return written

    def replace(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` as of this batch. Return a scan of the written rows."""
        return self._write(BEFORE_FIRST_BATCH, batch_id, rows)

    def retired_folders(self) -> list[str]:
        """List the markers and data folders that no replay or reader needs, in deletion order."""
        superseded = self._superseded().items()
        return [
            f"{self.folder}/{name}"
            for commit, marker in superseded
            for name in (f"_commits/{marker}", commit.folder)
        ]

    def _scan(self, commits: Iterable[_Commit]) -> DataFrame:
        paths = [f"{self.folder}/{commit.folder}" for commit in commits]
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        # A provably empty relation lets the optimizer prune the joins and unions that use the table.
        return rows if paths else rows.filter("false")

    def _write(self, first_batch: int, last_batch: int, rows: DataFrame) -> DataFrame:
        data_folder = OwnedFolder(
            self.spark, self.folder, f"batches_{first_batch}_{last_batch}"
        )
        rows.to(self.schema).write.mode("append").parquet(data_folder.path)
        marker = OwnedFolder(self.spark, f"{self.folder}/_commits", data_folder.name)
        commit = _Commit.from_marker(marker.name)
        _written[commit] = (marker, data_folder)
        for superseded in self._superseded():
            for folder in _written.pop(superseded, ()):
                folder.remove()
        return self._scan([commit])

    def _commits(self) -> dict[_Commit, str]:
        return {
            _Commit.from_marker(marker): marker
            for marker in list_folder(self.spark, f"{self.folder}/_commits")
        }

    def _live(self, before: float = math.inf) -> list[_Commit]:
        return _find_covering_commits(self._commits(), before)

    def _superseded(self) -> dict[_Commit, str]:
        """Return the commits that were replaced more than ``compact_every`` batches ago, with their markers."""
        commits = self._commits()
        cutoff = (
            max((commit.last for commit in commits), default=0) - self.compact_every
        )
        retained = _find_covering_commits(commits, cutoff)
        return {
            commit: marker
            for commit, marker in commits.items()
            if commit.last < cutoff and commit not in retained
        }


def _find_covering_commits(commits: Iterable[_Commit], before: float) -> list[_Commit]:
    """Return the fewest commits that cover every batch before the given one exactly once, newest first."""
    covering_commits = []
    for commit in sorted(commits, key=lambda c: (-c.last, c.first)):
        if commit.last < before:
            covering_commits.append(commit)
            before = commit.first
    return covering_commits


def build_batch_key_filter(batch: DataFrame, *columns: str) -> RowFilter:
    """Build a filter that restricts a large table to the rows that match ``batch`` on ``columns``."""
    in_range = in_range_of(batch, columns[0])
    keys = batch.select(*columns).distinct()
    return lambda rows: drop_orphans(rows.filter(in_range), keys, columns)
