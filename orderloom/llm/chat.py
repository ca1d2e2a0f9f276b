"""Format chat logs as training text, dropping earlier snapshots of each conversation.

Services often log the whole conversation again after every exchange. Training on those snapshots
would repeat early turns many times. This module computes a rolling hash for every conversation prefix
and, before rendering, drops any conversation whose full hash matches a proper prefix of another.
It uses only DataFrame expressions and shuffles the text once.

The input has one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``. Other columns
are ignored. Null text is treated as empty and a null role as ``unknown``. Rows with a null ``conv_id``
are dropped, and a null turn sorts just before turn 0. Duplicate rows count once; distinct rows with the
same turn number are all kept, ordered deterministically by content. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.columns import text_or_empty
from orderloom.operators.joins import lookup
from orderloom.operators.running import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from orderloom.sources.scratch import materialize

# Use two 64-bit hashes to avoid collisions even across trillions of prefixes.
_HASH_HALVES = ("high", "low")
_TURN_ORDER = ("part", "turn", *_HASH_HALVES)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, content: Column) -> Column:
        """Escape template markers in a role or text by inserting a space, so a message cannot inject a turn."""
        for marker in (self.opening, self.closing):
            content = replace(content, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return content


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the lowest id among duplicates.

    Conversations are compared by the role and text of each turn, regardless of turn numbering.

    Returns:
        One row per ``conv_id`` and ``part``, with the whole conversation's ``n_turns`` and the number of
        ``copies`` logged, the rendered ``text``, and ``loss_spans``: the zero-based, end-exclusive character
        ranges of the trained role's messages, including the closing marker. Part n starts at turn
        ``n * turns_per_part``, so a very long conversation is never collected into a single row.
    """
    messages = _prepare_messages(turns, turns_per_part)
    prefixes = materialize(_rolling_hashes(messages), "prefixes")
    parts = lookup(
        prefixes.select("conv_id", "part").distinct(),
        _drop_prefix_conversations(prefixes),
        "conv_id",
    )

    header = concat(lit(template.opening), template.defuse(col("role")), lit("\n"))
    body = concat(template.defuse(col("text")), lit(template.closing))
    is_trained_role = col("role") == template.trained_role
    message = struct(
        *_TURN_ORDER,
        header.alias("header"),
        body.alias("body"),
        is_trained_role.alias("trained"),
    )
    grouped = (
        messages.join(parts, ["conv_id", "part"])
        .groupBy("conv_id", "part", "n_turns", "copies")
        .agg(sort_array(collect_set(message)).alias("messages"))
    )
    text = concat_ws(
        "",
        transform(
            "messages", lambda turn: concat(turn["header"], turn["body"], lit("\n"))
        ),
    )
    return grouped.withColumns(
        {"text": text, "loss_spans": _loss_spans(col("messages"))}
    ).drop("messages")


def _prepare_messages(turns: DataFrame, turns_per_part: int) -> DataFrame:
    valid_turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        floor(coalesce("turn", lit(0)) / turns_per_part).alias("part"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty(),
    )
    return valid_turns.withColumns(
        {half: xxhash64(lit(half), "role", "text") for half in _HASH_HALVES}
    )


def _rolling_hashes(messages: DataFrame) -> DataFrame:
    """Return each turn's position-salted hash, with the XOR of all preceding hashes as ``before``."""
    digests = materialize(messages.select("conv_id", *_TURN_ORDER).distinct(), "turns")
    numbered = with_row_number(digests, ["conv_id"], _TURN_ORDER, "position")
    salted = materialize(
        numbered.withColumns(
            {half: xxhash64("position", half) for half in _HASH_HALVES}
        ),
        "turns",
    )
    cumulative = with_running_aggregates(
        salted,
        ["conv_id"],
        ["position"],
        **{f"before_{h}": _running_xor(col(h)) for h in _HASH_HALVES},
    )
    prefix_hash = struct(*(col(f"before_{half}").alias(half) for half in _HASH_HALVES))
    return cumulative.select(
        "conv_id", "part", "position", *_HASH_HALVES, prefix_hash.alias("before")
    )


def _running_xor(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        bit_xor,
        lambda v, _: bit_xor(v),
        lambda a, b: coalesce(a.bitwiseXOR(b), a, b),
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one.

    Both sides of the anti-join are unique by hash, so common prefixes do not cause skew.
    """
    conversations = prefixes.groupBy("conv_id").agg(
        count("*").alias("n_turns"), *(bit_xor(h).alias(h) for h in _HASH_HALVES)
    )
    deduplicated = conversations.groupBy(*_HASH_HALVES).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("n_turns").alias("n_turns"),
        count("*").alias("copies"),
    )
    proper_prefixes = prefixes.filter(col("position") > 1).select("before.*").distinct()
    return deduplicated.join(proper_prefixes, list(_HASH_HALVES), "left_anti").drop(
        *_HASH_HALVES
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + length(turn["header"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("at"), spans.alias("spans"))

    initial_state = struct(
        lit(0).alias("at"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(
        messages, initial_state, accumulate_spans, lambda acc: acc["spans"]
    )
