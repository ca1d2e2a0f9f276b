"""Select which table files to retain and which to rewrite in a copy-on-write update.

A table's location is a single path, which may be a glob over several immutable folders. The files in
each folder are grouped by name prefix into at most 100 buckets. An update rewrites the affected
buckets, and the new glob references the rest. Spark names files in task order and each load
writes to its own folder, so rows that arrived together are co-located.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from orderloom.sources import files

MAX_BUCKETS = 100
# The Hive metastore limits a table location to 4,000 characters; leave room for the folders being added.
MAX_GLOB_LENGTH = 3000


class FileSplit(NamedTuple):
    """Globs matching a table's retained files, and the paths of the files to rewrite."""

    staying: list[str]
    rewritten: list[str]


def split_table_files(
    spark: SparkSession, content: Iterable[str], touched: Iterable[str], home: str
) -> FileSplit:
    """Split a table's file URIs into those to retain and those to rewrite, given the ``touched`` files.

    Folders on a different file system from ``home`` cannot share its glob and are rewritten. Whenever the
    glob grows too long, the smaller half of the folders is rewritten too, which also compacts small appends.
    """
    touched_by_folder, retained, to_rewrite = _group_by_folder(touched), {}, []
    for folder, names in _group_by_folder(content).items():
        same_filesystem = urlsplit(folder)[:2] == urlsplit(home)[:2]
        data_files = [
            name
            for name in files.list_folder(spark, folder)
            if not name.startswith(("_", "."))
        ]
        width = _bucket_prefix_length(data_files)
        stale_buckets = {
            name[:width]
            for name in data_files
            if name in touched_by_folder[folder] or name not in names
        }
        retained_files = {
            name
            for name in names
            if same_filesystem and name[:width] not in stale_buckets
        }
        to_rewrite += (f"{folder}/{name}" for name in names - retained_files)
        if retained_files:
            bucket_glob = f"/{_glob_alternation({escape(name[:width]) + '*' * (len(name) >= width) for name in retained_files})}"
            retained[folder] = (
                escape(folder) + (bucket_glob if stale_buckets else ""),
                retained_files,
            )

    while (
        retained
        and len(combine_globs([glob for glob, _ in retained.values()]))
        > MAX_GLOB_LENGTH
    ):
        for folder in sorted(retained, key=lambda path: files.folder_size(spark, path))[
            : (len(retained) + 1) // 2
        ]:
            to_rewrite += (f"{folder}/{name}" for name in retained.pop(folder)[1])
    return FileSplit(
        [glob for glob, _ in retained.values()], [escape(path) for path in to_rewrite]
    )


def combine_globs(globs: Sequence[str]) -> str:
    """Combine globs into a single glob that matches their union."""
    root = commonprefix([glob.split("{")[0] for glob in globs]).rpartition("/")[0] + "/"
    return root + _glob_alternation([glob.removeprefix(root) for glob in globs])


def _bucket_prefix_length(names: Collection[str]) -> int:
    """Return the shortest prefix length that yields the most buckets without exceeding :data:`MAX_BUCKETS`."""
    bucket_counts = (
        len({name[:width] for name in names})
        for width in range(max(map(len, names)) + 1)
    )
    allowed_counts = [count for count in bucket_counts if count <= MAX_BUCKETS]
    return allowed_counts.index(allowed_counts[-1])


def _group_by_folder(uris: Iterable[str]) -> dict[str, set[str]]:
    names = defaultdict(set)
    for scheme, host, path, _, _ in map(urlsplit, uris):
        folder, _, name = unquote(path).rpartition("/")
        names[f"{scheme}://{host}{folder}" if host else f"{scheme}:{folder}"].add(name)
    return names


def _glob_alternation(globs: Collection[str]) -> str:
    return f"{{{','.join(sorted(globs))}}}" if len(globs) > 1 else next(iter(globs))


def escape(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", path)
