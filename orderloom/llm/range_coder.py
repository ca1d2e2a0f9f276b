"""Adaptive context-mixing range coder for blocks of token ids.

Three models predict each id: the frequencies of all ids so far (order 0), and the likely successor
of the previous id (order 1) and of the previous two (order 2). Mixture weights are based on each
model's hit rate at the same confidence. Model state is reset for every block.

A block is split into lanes of consecutive ids. The lanes share the models and advance in lockstep,
each with its own range coder, so that numpy can vectorise over thousands of ids per operation.

Layout, little-endian: the magic bytes ``TRC1``; the CRC-32 of the payload that follows; the number
of ids; their CRC-32; the byte size of the alphabet; the alphabet, a deflated bitmap of the ids
present; and the coders' 32-bit words in the order the decoder reads them.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAX_BLOCK_IDS = 1 << 21
ID_LIMIT = 1 << 20

_MAGIC = b"TRC1"
_ENVELOPE = struct.Struct("<4sI")
_HEADER = struct.Struct("<III")

_IDS_PER_LANE = 384
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_CONTEXT_BITS = 17
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_WORD = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _MixtureModel:
    """Models each lane's next symbol as integer frequencies that sum to ``2 ** _TOTAL_BITS``.

    In the two-row arrays, row 0 is order 1 and row 1 is order 2. Each context slot stores a predicted symbol
    and a confidence counter, incremented on a hit and decremented on a miss until the prediction is replaced.
    ``x >> 31`` is an all-ones mask where ``x`` is negative, which is much faster to apply than a conditional.
    """

    def __init__(self, symbols: int, num_lanes: int):
        self._slots = np.zeros((1 << _CONTEXT_BITS) + symbols, np.int32)
        self._contexts = np.zeros((2, num_lanes), np.intp)
        self._counts = np.ones(symbols, np.int64)
        # Hit counts per confidence pair: neither order, order 1 only, order 2 only, both.
        self._outcomes = np.tile(np.array([2, 0, 0, 0]), (1 << 2 * _CONFIDENCE_BITS, 1))
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._rescale()

    def _rescale(self) -> None:
        remaining_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._frequencies = (
            1 + self._counts * remaining_mass // self._counts.sum()
        ).astype(np.int32)
        self._frequencies[self._counts.argmax()] += (
            1 << _FREQUENCY_BITS
        ) - self._frequencies.sum()
        self._cumulative = (
            np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        )
        self._symbol_at: np.ndarray | None = None
        _, order1_hits, order2_hits, shared_hits = self._outcomes.T
        scores = np.stack(
            (2 * order1_hits + shared_hits, 2 * order2_hits + shared_hits)
        )
        self._weights = (
            (scores << _WEIGHT_BITS) // (2 * self._outcomes.sum(axis=1))
        ).astype(np.int32)

    def predict(self) -> None:
        slots = self._slots.take(self._contexts)
        self._guesses, self._confidences = (
            slots >> _CONFIDENCE_BITS,
            slots & _MAX_CONFIDENCE,
        )
        self._state = self._confidences[0] << _CONFIDENCE_BITS | self._confidences[1]
        weights = self._weights.take(self._state, axis=1)
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._masses = weights << _FREQUENCY_BITS

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each target.

        Subtracting the predictions' probability mass reduces this to an order-0 table lookup.
        """
        if self._symbol_at is None:
            symbols = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._symbol_at = np.repeat(symbols, self._frequencies)
        prediction_starts = self._cumulative.take(self._guesses) * self._base_weight
        order2_is_lower = self._guesses[1] - self._guesses[0] >> 31
        prediction_starts[0] += self._masses[1] & order2_is_lower
        prediction_starts[1] += self._masses[0] & ~order2_is_lower
        mass_below = np.minimum(
            np.maximum(targets - prediction_starts, 0), self._masses
        )
        order0_targets = (targets - mass_below[0] - mass_below[1]) / self._base_weight
        return self._symbol_at.take(order0_targets.astype(np.intp)).astype(np.int32)

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``symbols`` and return their interval starts and sizes from before the update."""
        deltas = self._guesses - symbols
        hits = (deltas == 0).astype(np.int32)
        mass_below = self._masses & deltas >> 31
        hit_mass = self._masses * hits
        index = symbols.astype(np.intp)
        starts = (
            self._cumulative.take(index) * self._base_weight
            + mass_below[0]
            + mass_below[1]
        )
        sizes = (
            self._frequencies.take(index) * self._base_weight
            + hit_mass[0]
            + hit_mass[1]
        )

        confidences = np.minimum(self._confidences + hits + hits - 1, _MAX_CONFIDENCE)
        replace_mask = confidences >> 31
        slots = (
            self._guesses - (deltas & replace_mask) << _CONFIDENCE_BITS
            | confidences - replace_mask
        )
        # If several lanes share a context, the last write wins.
        self._slots[self._contexts.ravel()] = slots.ravel()
        self._contexts[1] = (self._contexts[0] * 40503 + index) & (
            1 << _CONTEXT_BITS
        ) - 1
        self._contexts[0] = index + (1 << _CONTEXT_BITS)

        self._recent.append((index, 4 * self._state + hits[0] + hits[1] + hits[1]))
        self._steps += 1
        if self._steps.bit_count() == 1:
            observed_symbols, outcomes = map(np.concatenate, zip(*self._recent))
            self._counts += 4 * np.bincount(
                observed_symbols, minlength=len(self._counts)
            )
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._recent.clear()
            self._rescale()
        return starts.astype(np.uint64), sizes.astype(np.uint64)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress 1 to :data:`MAX_BLOCK_IDS` token ids, each below :data:`ID_LIMIT`, into a block."""
    if not 0 < len(ids) <= MAX_BLOCK_IDS or not 0 <= ids.min() <= ids.max() < ID_LIMIT:
        raise ValueError(
            f"a block takes 1 to {MAX_BLOCK_IDS} ids from 0 to {ID_LIMIT - 1}"
        )
    is_present = np.bincount(ids) > 0
    num_lanes, num_steps = _lane_shape(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    words = _encode(
        symbols.reshape(num_lanes, num_steps).T.copy(),
        _MixtureModel(int(is_present.sum()), num_lanes),
    )
    alphabet = zlib.compress(np.packbits(is_present).tobytes())
    payload = (
        _HEADER.pack(len(ids), zlib.crc32(ids.astype("<u4")), len(alphabet))
        + alphabet
        + words.tobytes()
    )
    return _ENVELOPE.pack(_MAGIC, zlib.crc32(payload)) + payload


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to little-endian 32-bit token ids. Raises :class:`CorruptBlockError` if it is corrupt."""
    payload = block[_ENVELOPE.size :]
    if len(payload) < _HEADER.size or _ENVELOPE.unpack_from(block) != (
        _MAGIC,
        zlib.crc32(payload),
    ):
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    num_ids, checksum, alphabet_size = _HEADER.unpack_from(payload)
    bitmap = zlib.decompress(payload[_HEADER.size : _HEADER.size + alphabet_size])
    alphabet = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))).astype(
        "<u4"
    )
    words = np.frombuffer(payload, "<u4", offset=_HEADER.size + alphabet_size).astype(
        np.uint64
    )
    num_lanes, num_steps = _lane_shape(num_ids)
    ids = alphabet.take(
        _decode(
            words, num_lanes, num_steps, _MixtureModel(len(alphabet), num_lanes)
        ).T.ravel()[:num_ids]
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a token block do not match their checksum")
    return ids


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)


def _encode(symbols: np.ndarray, model: _MixtureModel) -> np.ndarray:
    """Range-encode ``symbols`` row by row, using a 64-bit range per lane.

    The decoder reads two words ahead, so each lane reserves an output position two words before
    its value is known. Carries are stored in bit 32 of each word and propagated at the end.
    """
    num_steps, num_lanes = symbols.shape
    words = np.zeros((num_steps + 2) * num_lanes, np.uint64)
    prev_pos = np.zeros(len(words), np.intp)
    pos = np.arange(num_lanes)
    next_pos = np.arange(num_lanes, 2 * num_lanes)
    cursor = 2 * num_lanes
    prev_pos[next_pos] = pos
    low = np.zeros(num_lanes, np.uint64)
    carry = np.zeros(num_lanes, bool)
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    for row in symbols:
        model.predict()
        starts, sizes = model.observe(row)
        scale = width >> _TOTAL_BITS
        increment, width = scale * starts, scale * sizes
        low += increment
        carry |= low < increment

        renorm_lanes = np.flatnonzero(width < _WORD)
        renorm_low = low[renorm_lanes]
        reserved_pos = next_pos[renorm_lanes]
        words[pos[renorm_lanes]] = (
            renorm_low >> 32 | carry[renorm_lanes].astype(np.uint64) << 32
        )
        low[renorm_lanes], carry[renorm_lanes] = renorm_low << 32, False
        width[renorm_lanes] <<= 32
        pos[renorm_lanes] = prev_pos[cursor : cursor + len(renorm_lanes)] = reserved_pos
        next_pos[renorm_lanes] = np.arange(cursor, cursor + len(renorm_lanes))
        cursor += len(renorm_lanes)

    words[pos], words[next_pos] = low >> 32 | carry.astype(np.uint64) << 32, low % _WORD
    words = words[:cursor]
    while len(overflow_pos := np.flatnonzero(words >= _WORD)):
        words[overflow_pos] -= _WORD
        words[prev_pos[overflow_pos]] += 1
    return words.astype("<u4")


def _decode(
    words: np.ndarray, num_lanes: int, num_steps: int, model: _MixtureModel
) -> np.ndarray:
    symbols = np.empty((num_steps, num_lanes), np.int32)
    code = words[:num_lanes] << 32 | words[num_lanes : 2 * num_lanes]
    cursor = 2 * num_lanes
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    for row in symbols:
        model.predict()
        scale = width >> _TOTAL_BITS
        row[:] = model.symbols_at((code // scale).astype(np.int32))
        starts, sizes = model.observe(row)
        code -= scale * starts
        width = scale * sizes

        renorm_lanes = np.flatnonzero(width < _WORD)
        code[renorm_lanes] = (
            code[renorm_lanes] << 32 | words[cursor : cursor + len(renorm_lanes)]
        )
        width[renorm_lanes] <<= 32
        cursor += len(renorm_lanes)
    return symbols
