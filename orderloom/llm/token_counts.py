"""Compute the exact token count of every prefix of a text in one dynamic programming pass.

Truncating a text can change the preceding tokens, so prefix counts cannot be derived from token offsets.
However, a token sequence is the byte-pair encoding of its text if and only if each adjacent pair is
the encoding of its own text (Berglund and van der Merwe, 2023). The last token of a prefix is
therefore the unique token ending there that forms a valid pair with the last token of the prefix
before it, and the count is that shorter prefix's count plus one.

The counts are stored per document, so token budgets and truncation are plain column expressions.
"""

from __future__ import annotations

import re
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    left,
    lit,
    reverse,
    size,
    transform,
)

from orderloom.llm.batches import (
    Batches,
    binary_array,
    flatten_to_bytes,
    map_batches,
    slice_by_text_size,
)
from orderloom.llm.columns import text_or_empty
from orderloom.llm.tokenizer import (
    WordCache,
    split_words,
    supports_word_splitting,
    load_tokenizer,
    read_definition,
)

# Unicode whitespace, excluding the four separator control characters that Python's \s also matches.
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")
# Pre-tokens that split in two when truncated to their first two characters.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def count_prefixes(
    documents_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens`` for each document, using a byte-level BPE tokenizer.

    ``prefix_tokens[n]`` (zero-based) is the token count of the first n characters encoded on their
    own, without adding special tokens. Null text is treated as empty and yields ``[0]``.
    Duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    definition = read_definition(tokenizer_path)
    if not supports_word_splitting(definition):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
    texts_df = documents_df.select(col("doc_id").cast("long"), text_or_empty())
    return map_batches(
        texts_df,
        partial(_count_prefix_tokens, definition),
        "doc_id long, text string, prefix_tokens array<int>",
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return element_at("prefix_tokens", -1)


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``num_chars`` characters."""
    return coalesce(
        get("prefix_tokens", greatest(lit(num_chars), lit(0))), total_tokens()
    )


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic, so a shorter prefix may still exceed the budget.
    """
    within_budget = transform(
        "prefix_tokens", lambda count: count <= greatest(lit(budget), lit(0))
    )
    return (size("prefix_tokens") - array_position(reverse(within_budget), True)).cast(
        "int"
    )


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of the text with at most ``budget`` tokens."""
    return left("text", max_prefix_length(budget))


class _PrefixCounter:
    """Computes prefix token counts at each byte of a word. Counts are only valid at character boundaries."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        # Map every token prefix to whether it is itself a complete token.
        self._stems = {
            token[:end]: token[:end] in vocabulary
            for token in vocabulary
            for end in range(len(token) + 1)
        }
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._may_follow = lru_cache(maxsize=1 << 18)(self._stays_apart)
        self.memory = WordCache(self._count_words)

    def _count_words(self, words: pa.Array) -> pa.Array:
        """Return the per-byte token counts of each word, delta-encoded to save memory."""
        _, offsets = flatten_to_bytes(words)
        counts = np.fromiter(
            chain.from_iterable(map(self._word_counts, words.to_pylist())), np.int32
        )
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return binary_array(deltas.astype(np.int16), offsets)

    def _stays_apart(self, previous: str, token: str) -> bool:
        return [part.value for part in self._merge(previous + token)] == (
            [previous, token] if previous else [token]
        )

    def _piece_counts(self, pre_token: str, base_count: int) -> list[int]:
        """Compute the prefix counts of one pre-token by dynamic programming, offset by ``base_count``."""
        token_prefixes = self._stems
        is_valid_pair = self._may_follow
        last_tokens = [""]
        counts = [base_count]
        min_start = 0
        for end in range(1, len(pre_token) + 1):
            while (token := pre_token[min_start:end]) not in token_prefixes:
                min_start += 1
            start = min_start
            while not (
                token_prefixes.get(token) and is_valid_pair(last_tokens[start], token)
            ):
                start, token = start + 1, token[1:]
                if not token:
                    raise ValueError("the tokenizer's merges do not cover this text")
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _plain_counts(self, word: str, base_count: int) -> list[int]:
        """Compute prefix counts per pre-token, handling the two cases where truncation shifts their boundaries."""
        counts: list[int] = []
        prev_whitespace, prev_base_count = "", 0
        for pre_token, (start, end) in self._split(word):
            pre_token_counts = self._piece_counts(pre_token, base_count)
            end_count = pre_token_counts[-1]
            whitespace_match = _SPACES.match(word, start, end)
            if pre_token in _LONG_CONTRACTIONS:
                pre_token_counts[1] = base_count + 2
            if prev_whitespace and whitespace_match:
                # If the text ended at this pre-token's first character, it would join the preceding whitespace run.
                char_bytes = len(word[start].encode())
                pre_token_counts[char_bytes - 1] = self._piece_counts(
                    prev_whitespace + pre_token[:char_bytes], prev_base_count
                )[-1]
            prev_whitespace = (
                pre_token if whitespace_match and whitespace_match.end() == end else ""
            )
            prev_base_count = base_count
            base_count = end_count
            counts += pre_token_counts
        return counts

    def _word_counts(self, word: str, base_count: int = 0) -> list[int]:
        """Compute a word's prefix counts, treating a complete added token as one token and a partial one as text."""
        counts, start = [], 0
        for match in self._added.finditer(word):
            counts += self._word_counts(word[start : match.end() - 1], base_count)
            base_count = [
                base_count,
                *self._plain_counts(word[start : match.start()], base_count),
            ][-1] + 1
            counts += [base_count] * len(word[match.end() - 1].encode())
            start = match.end()
        return counts + self._plain_counts(word[start:], base_count)


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: str) -> _PrefixCounter:
    return _PrefixCounter(definition)


def _count_prefix_tokens(definition: str, batches: Batches) -> Batches:
    for batch in slice_by_text_size(batches):
        yield batch.append_column(
            "prefix_tokens",
            _prefix_table(_get_prefix_counter(definition), batch["text"]),
        )


def _prefix_table(counter: _PrefixCounter, texts: pa.Array) -> pa.Array:
    """Return the cumulative sum of each text's per-byte count deltas at every character boundary."""
    data, byte_offsets = flatten_to_bytes(texts)
    deltas, _ = flatten_to_bytes(counter.memory.look_up(split_words(texts)[0]))
    totals = np.cumulative_sum(
        deltas.view(np.int16), dtype=np.int32, include_initial=True
    )
    counts = totals[1:] - totals[byte_offsets[:-1]].repeat(np.diff(byte_offsets))

    is_continuation = data & 0xC0 == 0x80
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(is_continuation), byte_offsets
    )
    prefix_counts = np.insert(
        counts[~np.roll(is_continuation, -1)], char_offsets[:-1], 0
    )
    return pa.ListArray.from_arrays(
        char_offsets + np.arange(len(char_offsets)), prefix_counts
    )
