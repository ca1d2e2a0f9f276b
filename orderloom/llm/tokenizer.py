"""Encode text with the tokenizers library, caching the token ids of each distinct word.

A byte-level BPE tokenizer never merges across the start of a whitespace run. Texts are split at
those boundaries, and each worker caches the ids per word. Other tokenizer types encode whole
texts. In both cases the ids match the library's output for the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.llm.batches import binary_array, flatten_to_bytes, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

# Memory budget per Python worker for cached words and their results.
MAX_REMEMBERED_BYTES = 64 << 20
_SLOT_BITS = 23
_WORDS_PER_CALL = 32

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0xA0, 0x80, 0x81])


def read_definition(path: str | None = None) -> str:
    """Read a tokenizer's JSON file, defaulting to :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``.

    The definition is serialised with the tasks, so executors do not need a copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_word_splitting(definition: str) -> bool:
    """Return whether this is a plain byte-level BPE tokenizer, whose ids are unaffected by :func:`split_words`."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that is known to follow a non-whitespace character.

    Returns the words, as bytes, and the offsets that delimit the words of each text.
    """
    data, text_offsets = flatten_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    is_boundary[space_positions] = _follows_non_space(data, space_positions)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _follows_non_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    prev_bytes = data[positions - 1]
    return (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~_MAY_BE_SPACE[data[positions - 2]]
    )


class _ByteStrings:
    """A growable array of byte strings, initialised with the empty string at index 0."""

    def __init__(self) -> None:
        self.count = 1
        self._data = np.zeros(0, np.uint8)
        self._offsets = np.zeros(2, np.int64)

    @property
    def size(self) -> int:
        return self._offsets[self.count] + 8 * self.count

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_to_bytes(values)
        end = self._offsets[self.count]
        self._data = _write_at(self._data, end, data)
        self._offsets = _write_at(self._offsets, self.count, offsets + end)
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        return binary_array(self._data, self._offsets[: self.count + 1]).take(indices)


def _write_at(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    if start + len(values) > len(buffer):
        buffer = np.concatenate(
            (buffer[:start], np.empty(len(values) + start // 4, buffer.dtype))
        )
    buffer[start : start + len(values)] = values
    return buffer


class WordCache:
    """A size-bounded cache for the binary results of an expensive per-word function.

    Each word hashes to a slot that points to an entry. The stored word must match exactly, so collisions are misses.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = _ByteStrings()
        self._results = _ByteStrings()

    def look_up(self, words: pa.Array) -> pa.Array:
        while (
            self._words.count > 1
            and self._words.size + self._results.size > MAX_REMEMBERED_BYTES
        ):
            # Evict the newest entries, since frequent words tend to be cached early.
            self._words.count = self._results.count = self._words.count * 3 // 4
            self._entries[self._entries >= self._words.count] = 0
        slots = _hash_to_slots(words)
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        new_words = words.take(misses).dictionary_encode()
        results = self._compute(new_words.dictionary.cast(pa.large_string()))
        entries[misses] = self._entries[slots[misses]] = (
            self._words.count + new_words.indices.to_numpy()
        )
        self._words.extend(new_words.dictionary)
        self._results.extend(results)
        return self._results.take(entries)


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Map each non-empty word to a slot using a multiplicative hash of its first and last eight bytes."""
    data, offsets = flatten_to_bytes(words)
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    head = uint64_view[starts] << excess_bits
    tail = uint64_view[np.maximum(starts, offsets[1:] - 8)] << excess_bits
    hashes = head * np.uint64(0x9E3779B97F4A7C15) + tail
    return (
        (hashes ^ hashes >> 32) * np.uint64(0x9E3779B97F4A7C15) >> 64 - _SLOT_BITS
    ).view(np.int64)


class Encoder:
    """Encodes texts without adding special tokens. Special tokens already in a text are still recognised."""

    def __init__(self, definition: str):
        self._memory = (
            WordCache(self._encode_words)
            if supports_word_splitting(definition)
            else None
        )
        self._tokenizer = load_tokenizer(definition)
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Returns the concatenated ids and per-text offsets."""
        if self._memory:
            words, word_offsets = split_words(texts)
            data, offsets = flatten_to_bytes(self._memory.look_up(words))
            ids = data.view(np.uint32)
            offsets = offsets[word_offsets] // 4
        else:
            ids, offsets = self._ask_library(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating those that re-split at the same boundaries to halve tokenizer time."""
        data, offsets = flatten_to_bytes(words)
        can_concat = np.isin(data[offsets[:-1]], (0x20, 0x0A)) & _follows_non_space(
            data, offsets[1:]
        )
        data, offsets = flatten_to_bytes(words.filter(can_concat))
        ids, _ = self._ask_library(
            binary_array(data, np.append(offsets[::_WORDS_PER_CALL], offsets[-1]))
        )
        batched_ids = binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        unbatched_ids = binary_array(*self._ask_library(words.filter(~can_concat)))
        indices = (
            np.where(
                can_concat,
                np.cumsum(can_concat),
                len(batched_ids) + np.cumsum(~can_concat),
            )
            - 1
        )
        return pa.concat_arrays([batched_ids, unbatched_ids]).take(indices)

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's cached encoder, which is reused across tasks."""
    return Encoder(definition)
