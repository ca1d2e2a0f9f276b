"""Language identification with averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Subwords are character n-grams (lengths 1 to 4) of the lowercased words, including word boundaries,
hashed into a fixed number of embedding buckets. The model is trained by stochastic gradient descent
on a bounded sample, calibrated on a holdout set, and applied to full texts. Each sampled document
contributes its full text plus several excerpts, so the model also learns to classify short texts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from orderloom.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_by_text_size,
)
from orderloom.llm.columns import text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 16
_NO_SUBWORD = 1 << _BUCKET_BITS
_CHARACTERS_PER_STEP = 1 << 15
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sampling settings for training.

    Attributes:
        max_documents: Maximum sample size, split evenly across languages.
        held_back_share: Fraction of the sampled documents held out for calibration.
        excerpt_characters: Lengths of the excerpts taken from each sampled document in addition to its full text.
            Each excerpt starts at a random offset.
    """

    max_documents: int = 4000
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 1.0
    held_back_share: float = 0.2
    seed: int = 0
    excerpt_characters: tuple[int, ...] = (5, 16, 48, 256)


class _Example(NamedTuple):
    """A labelled text stored as its subword count and relative bucket frequencies, which bounds memory use."""

    buckets: np.ndarray
    shares: np.ndarray
    subwords: int
    label: int


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, softmax weights and calibration parameters.

    Attributes:
        sharpness, length_power: Logits are scaled by ``sharpness * subwords ** length_power``, since an average
            over more subwords is more reliable. The subword count is capped at ``calibrated_subwords``.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    calibrated_subwords: int = 1

    def probabilities(self, logits: np.ndarray, subwords: np.ndarray) -> np.ndarray:
        scale = (
            self.sharpness
            * np.minimum(subwords, self.calibrated_subwords) ** self.length_power
        )
        return _softmax(logits * scale[:, None])


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a deterministic sample of ``text`` and ``lang`` that is independent of row order.

    Rows with a null language or no letters are filtered out, and the sample is deduplicated. If no
    rows remain, the model has no languages.
    """
    sample = _sample_bags(labelled_df, config)
    languages = sorted({lang for lang, _ in sample})
    train_examples: list[_Example] = []
    holdout_examples: list[_Example] = []
    for label, language in enumerate(languages):
        documents = [bags for lang, bags in sample if lang == language]
        for rank, bags in enumerate(documents, 1):
            examples = (
                holdout_examples
                if rank <= config.held_back_share * len(documents)
                else train_examples
            )
            examples += (
                _Example(
                    np.frombuffer(buckets, "<u2"),
                    np.frombuffer(frequencies, "<f4"),
                    n_subwords,
                    label,
                )
                for buckets, frequencies, n_subwords in bags
                if n_subwords
            )
    model = _train_sgd(languages, train_examples, config)
    return _calibrate(model, holdout_examples) if holdout_examples else model


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``accepted``.

    The score is the calibrated probability of being correct, so rejecting scores below ``min_score`` bounds the
    risk of every accepted prediction (Chow, 1970). This rejects ambiguous fragments and unseen scripts.

    A text that is null or has no letters is labelled ``und`` with a score of 0, as is every text if the
    model has no languages. Ties are broken by language sort order. Predictions use only the text.
    Duplicate rows are preserved, and empty input returns an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    schema = "doc_id long, lang_pred string, score double, accepted boolean"
    return map_batches(texts, partial(_predict, broadcast_model, min_score), schema)


def _sample_bags(
    labelled_df: DataFrame, config: TrainingConfig
) -> list[tuple[str, list[Row]]]:
    """Sample up to ``max_documents`` documents as (language, subword bags) pairs, in a seeded random order."""
    valid = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid = valid.withColumn("digest", xxhash64(lit(config.seed), "text"))
    counts = (
        valid.groupBy("lang")
        .agg(approx_count_distinct("digest"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"a model learns at most {MAX_LANGUAGES} languages")
    if not counts:
        return []
    # Estimate each document's rank within its language, as if sorted by hash.
    count_by_lang = create_map(*(lit(value) for row in counts for value in row))
    rank = shiftrightunsigned("digest", 1) / 2.0**63 * count_by_lang[col("lang")]
    excerpts = (
        substring(
            "text",
            1
            + pmod(F.hash("digest", lit(n)), greatest(length("text") - n + 1, lit(1))),
            n,
        )
        for n in config.excerpt_characters
    )
    sampled = valid.filter(rank < config.max_documents / len(counts))
    sampled = sampled.select(
        rank.alias("rank"), "lang", "digest", text_or_empty()
    ).distinct()
    sampled = sampled.select(
        "rank", "lang", "text", array(*excerpts).cast("array<string>").alias("excerpts")
    )
    schema = "rank double, lang string, bags array<struct<buckets:binary,shares:binary,subwords:long>>"
    features = map_batches(sampled, _count_subwords, schema)
    return [
        (row.lang, row.bags)
        for row in features.orderBy("rank", "lang").take(config.max_documents)
    ]


def _count_subwords(batches: Batches) -> Batches:
    for batch in slice_by_text_size(batches):
        texts = zip(batch["text"].to_pylist(), batch["excerpts"].to_pylist())
        bags = [
            [_build_subword_bag(part) for part in (text, *excerpts)]
            for text, excerpts in texts
        ]
        yield pa.record_batch(
            {"rank": batch["rank"], "lang": batch["lang"], "bags": bags}
        )


def _train_sgd(
    languages: Sequence[str], examples: list[_Example], config: TrainingConfig
) -> LanguageModel:
    """Train with one SGD step per example, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((_NO_SUBWORD + 1, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, len(languages))).astype(np.float32)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for index, rate in zip(
        order, np.linspace(config.learning_rate, 0, len(order), False, dtype=np.float32)
    ):
        buckets, frequencies, _, label = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights)
        error[label] -= 1
        embeddings[buckets] = vectors - np.outer(frequencies, rate * (weights @ error))
        weights -= np.outer(mean_embedding, rate * error)
    return LanguageModel(languages, embeddings, weights)


def _calibrate(model: LanguageModel, examples: list[_Example]) -> LanguageModel:
    """Fit the logit scale that minimises cross-entropy on the holdout examples."""
    logits = (
        np.array([ex.shares @ model.embeddings[ex.buckets] for ex in examples], float)
        @ model.weights
    )
    lengths, labels = np.array([(ex.subwords, ex.label) for ex in examples]).T
    # Smooth the targets as in Platt scaling, so an error-free holdout set does not cause overconfidence.
    smoothing = 1 / (len(examples) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )
    # Also fit a length cap. Otherwise a long enough text in any script would get full confidence.
    length_caps = np.quantile(lengths, (0.5, 0.75, 0.9, 1.0), method="lower")
    candidates = (
        replace(model, sharpness=sharpness, length_power=power, calibrated_subwords=cap)
        for sharpness, power, cap in product(
            np.geomspace(0.01, 100, 41), (0.0, 0.25, 0.5, 0.75, 1.0), length_caps
        )
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        return (
            targets * np.log(candidate.probabilities(logits, lengths) + 1e-300)
        ).sum()

    best = max(candidates, key=log_likelihood)
    # Refine the coarse grid: one exponent step changes the scale severalfold between a word and a full text.
    for radius in 0.5 ** np.arange(5):
        steps = np.linspace(-radius, radius, 9)
        grid = product(
            np.clip(best.sharpness * 3**steps, 0.01, 100),
            np.clip(best.length_power + steps / 4, 0, 1),
        )
        best = max(
            (
                replace(best, sharpness=scale, length_power=power)
                for scale, power in grid
            ),
            key=log_likelihood,
        )
    return best


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: the lowercase form (0 unless a letter or mark) and an is-letter mask."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    lowercase = np.zeros(len(categories), np.uint32)
    word_chars = np.flatnonzero((categories == "L") | (categories == "M"))
    lowercase[word_chars] = [
        ord(chr(code_point).lower()[0]) for code_point in word_chars.tolist()
    ]
    return lowercase, categories == "L"


def _code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the space-prefixed texts with trailing padding, and return the code points and start offsets."""
    joined = f" {' '.join(texts)}{' ' * _MAX_SUBWORD_LENGTH}"
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        lengths_to_offsets([len(text) + 1 for text in texts])[:-1],
    )


def _subword_buckets(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """For each subword length, yield the hash bucket at every start position, or ``_NO_SUBWORD`` if there is none.

    The last ``_MAX_SUBWORD_LENGTH - 1`` code points are not used as start positions.
    """
    characters = _character_tables()[0].take(code_points)
    in_word = characters != 0
    count = len(code_points) - _MAX_SUBWORD_LENGTH + 1
    hashes = np.ones(count, np.uint32)
    is_contiguous = np.ones(count, bool)
    has_word_char = np.zeros(count, bool)
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes + characters[offset : offset + count]) * _MULTIPLIER
        has_word_char |= in_word[offset : offset + count]
        if offset > 1:
            is_contiguous &= in_word[offset - 1 : offset - 1 + count]
        yield np.where(
            is_contiguous & has_word_char, hashes >> 32 - _BUCKET_BITS, _NO_SUBWORD
        )


def _overlapping_windows(code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield fixed-size windows with their start offsets. Windows overlap so each subword is counted exactly once."""
    for start in range(
        0, len(code_points) - _MAX_SUBWORD_LENGTH + 1, _CHARACTERS_PER_STEP
    ):
        yield start, code_points[
            start : start + _CHARACTERS_PER_STEP + _MAX_SUBWORD_LENGTH - 1
        ]


def _build_subword_bag(text: str) -> dict[str, bytes | int]:
    """Return the text's subword buckets, their relative frequencies and the total subword count."""
    counts = np.zeros(_NO_SUBWORD + 1, np.int64)
    for _, window in _overlapping_windows(_code_points([text])[0]):
        for buckets in _subword_buckets(window):
            np.add.at(counts, buckets, 1)
    buckets = np.flatnonzero(counts[:_NO_SUBWORD] > 0)
    n_subwords = int(counts[buckets].sum())
    frequencies = (counts[buckets] / n_subwords).astype("<f4")
    return {
        "buckets": buckets.astype("<u2").tobytes(),
        "shares": frequencies.tobytes(),
        "subwords": n_subwords,
    }


def _predict(shared: Broadcast, min_score: float, batches: Batches) -> Batches:
    model: LanguageModel = shared.value
    label_names = pa.array([*model.languages, UNDETERMINED])
    # The model is linear, so embeddings can be projected before averaging. The last column counts subwords.
    table = np.column_stack(
        (model.embeddings @ model.weights, np.arange(_NO_SUBWORD + 1) != _NO_SUBWORD)
    )
    for batch in slice_by_text_size(batches):
        code_points, starts = _code_points(batch["text"].to_pylist())
        labels = np.full(batch.num_rows, len(model.languages))
        scores = np.zeros(batch.num_rows)
        has_letter = np.logical_or.reduceat(
            _character_tables()[1].take(code_points), starts
        )
        if model.languages:
            sums = _sum_per_text(table, code_points, starts)[has_letter]
            probabilities = model.probabilities(
                sums[:, :-1] / sums[:, -1:], sums[:, -1]
            )
            labels[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        accepted = (scores >= min_score) & (labels < len(model.languages))
        results = {
            "lang_pred": label_names.take(labels),
            "score": scores,
            "accepted": accepted,
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **results})


def _sum_per_text(
    table: np.ndarray, code_points: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum the lookup table rows over each text's subwords, one fixed-size window at a time."""
    sums = np.zeros((len(starts), table.shape[1]))
    for offset, window in _overlapping_windows(code_points):
        vectors = sum(
            table.take(buckets, axis=0) for buckets in _subword_buckets(window)
        )
        text_slice = slice(
            np.searchsorted(starts, offset, "right") - 1,
            np.searchsorted(starts, offset + len(vectors)),
        )
        sums[text_slice] += np.add.reduceat(
            vectors, np.maximum(starts[text_slice] - offset, 0)
        )
    return sums
