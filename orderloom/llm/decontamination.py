"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Items and documents are normalised the same way: ASCII letters are lowercased, and every run of
non-alphanumeric ASCII characters separates words. The automaton contains every word n-gram of the
items, so a single scan of a text finds all matches. The corpus is not shuffled.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from orderloom.llm.batches import (
    Arrays,
    Batches,
    filter_texts,
    map_batches,
    lengths_to_offsets,
    slice_by_text_size,
)
from orderloom.llm.columns import text_or_empty
from orderloom.sources.scratch import materialize

BenchmarkItem = tuple[str | None, bytes]

MAX_AUTOMATON_TEXT = 500_000

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_SPACE = ord(" ")
_NORMALISE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(256)
).lower()

_SPANS = "array<struct<start:long,end:long>>"
_CONTAMINATION_SCHEMA = (
    f"doc_id long, n_words long, n_hit long, item_ids array<string>, spans {_SPANS}"
)
_CONTAMINATION_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_automaton_text: int = MAX_AUTOMATON_TEXT,
) -> DataFrame:
    """Return one row per input document (``doc_id``, ``text``) describing its overlap with the benchmark.

    Args:
        benchmark: Items with an ``item_id`` and text ``fields``, such as a question and an answer.
        window: Number of consecutive words of a field that must match. Shorter fields must match in full.
        max_automaton_text: Maximum bytes of benchmark text per broadcast; the automaton uses about 400 times
            as much memory. Larger benchmarks take one scan per chunk of this size, with the same result.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the matched ``item_ids`` as sorted strings,
        and the ``spans`` of consecutive matched words: zero-based, end-exclusive character ranges in the original text.

    A null text or field has no words, and an empty benchmark matches nothing. Items with a null id still
    match but are not listed, and duplicate item ids are listed once. Duplicate documents produce
    duplicate rows, and other columns are ignored.
    """

    def scan_chunk(df: DataFrame, items: Broadcast, is_last: bool) -> DataFrame:
        carried, schema = (
            ([], _CONTAMINATION_SCHEMA)
            if is_last
            else (["text"], f"{_CONTAMINATION_SCHEMA}, text string")
        )
        return map_batches(df, partial(_scan, items, window, carried), schema)

    initial_results = documents.select(
        col("doc_id").cast("long"),
        lit(0).cast("long").alias("n_hit"),
        array().cast("array<string>").alias("item_ids"),
        array().cast(_SPANS).alias("spans"),
        text_or_empty(),
    )
    return _scan_per_chunk(
        initial_results,
        _chunk_benchmark(benchmark, fields, max_automaton_text),
        scan_chunk,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_automaton_text: int = MAX_AUTOMATON_TEXT,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` would find no match, with all columns unchanged.

    Rows are filtered by text alone, without a shuffle, so a clean row is kept even if its id is null or
    shared with a contaminated row. Null and empty texts are clean, duplicates are preserved, and empty
    input produces empty output.
    """
    chunks = _chunk_benchmark(benchmark, fields, max_automaton_text)
    return _scan_per_chunk(
        documents,
        chunks,
        lambda df, items, _: filter_texts(
            df, partial(_flag_uncontaminated, items, window)
        ),
    )


def _scan_per_chunk(
    df: DataFrame,
    chunks: Iterator[list[BenchmarkItem]],
    scan: Callable[[DataFrame, Broadcast, bool], DataFrame],
) -> DataFrame:
    """Broadcast each chunk and chain the ``scan(df, items, is_last)`` calls.

    Every scan but the last is materialized, so a task holds only one automaton in memory.
    """
    broadcast = df.sparkSession.sparkContext.broadcast
    items = broadcast(next(chunks))
    for chunk in chunks:
        df = materialize(scan(df, items, False), "scanned")
        items.destroy()
        items = broadcast(chunk)
    return scan(df, items, True)


def _chunk_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one chunk of items. Only a single-item chunk can exceed ``max_bytes``."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    chunk: list[BenchmarkItem] = []
    chunk_bytes = 0
    for item_id, text in texts.filter(col("text") != "").toLocalIterator():
        content = text.encode()
        if chunk and chunk_bytes + len(content) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, content))
        chunk_bytes += len(content)
    yield chunk


def _pad_words(words: Sequence[bytes]) -> str:
    """Join and pad words with single spaces so only whole words match. Each byte decodes to one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(
    items: Sequence[BenchmarkItem], window: int
) -> ahocorasick.Automaton:
    """Build an automaton mapping each n-gram to its word count and the ids of the items containing it."""
    item_ids_by_pattern: dict[str, set[str | None]] = defaultdict(set)
    for item_id, content in items:
        words = content.translate(_NORMALISE).split()
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            item_ids_by_pattern[_pad_words(words[start : start + width])].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(
            pattern, (pattern.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _flag_uncontaminated(items: Broadcast, window: int, batches: Arrays) -> Arrays:
    """Flag the texts with no match in one benchmark chunk. Scanning a text stops at its first match."""
    automaton = _build_automaton(items.value, window)
    for texts in batches:
        padded_texts = (
            _pad_words(text.as_py().translate(_NORMALISE).split())
            for text in texts.cast(pa.large_binary())
        )
        yield pa.array(
            [
                not (len(automaton) and any(automaton.iter(padded)))
                for padded in padded_texts
            ],
            pa.bool_(),
        )


def _scan(
    items: Broadcast, window: int, carried: Sequence[str], batches: Batches
) -> Batches:
    """Merge the matches for one benchmark chunk into the results of previous scans."""
    automaton = _build_automaton(items.value, window)
    for batch in slice_by_text_size(batches):
        results = batch.select(["n_hit", "item_ids", "spans"]).to_pylist()
        for result, content in zip(
            results, batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            normalised = content.translate(_NORMALISE)
            words = normalised.split()
            result["n_words"] = len(words)
            if len(automaton) and (matches := list(automaton.iter(_pad_words(words)))):
                result |= _merge_matches(result, matches, normalised)
        result_batch = pa.RecordBatch.from_struct_array(
            pa.array(results, _CONTAMINATION_ARROW_TYPE)
        )
        columns = [
            batch["doc_id"],
            *result_batch.columns,
            *(batch[name] for name in carried),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", *result_batch.schema.names, *carried]
        )


def _merge_matches(
    previous: dict, matches: list[tuple[int, tuple[int, frozenset]]], normalised: bytes
) -> dict:
    """Map matches in the padded text back to the original text and merge them with the ``previous`` result.

    This relies on ``normalised`` preserving the original byte offsets.
    """
    data = np.frombuffer(normalised, np.uint8)
    byte_starts, byte_ends = _true_runs(data != _SPACE)
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    starts = char_offsets[byte_starts]
    ends = char_offsets[byte_ends]

    match_ends = np.searchsorted(
        lengths_to_offsets(byte_ends - byte_starts + 1), [end for end, _ in matches]
    )
    coverage_deltas = np.zeros(len(starts) + 1, np.int64)
    np.add.at(coverage_deltas, match_ends - [width for _, (width, _) in matches], 1)
    np.add.at(coverage_deltas, match_ends, -1)
    is_matched = np.cumsum(coverage_deltas[:-1]) > 0
    for span in previous["spans"]:
        is_matched[slice(*np.searchsorted(starts, [span["start"], span["end"]]))] = True

    run_starts, run_ends = _true_runs(is_matched)
    spans = zip(starts[run_starts].tolist(), ends[run_ends - 1].tolist())
    return {
        "n_hit": int(is_matched.sum()),
        "item_ids": sorted(
            set(previous["item_ids"]).union(*{item_ids for _, (_, item_ids) in matches})
        ),
        "spans": [{"start": start, "end": end} for start, end in spans],
    }


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
