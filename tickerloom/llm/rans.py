"""Static range asymmetric numeral systems (rANS) coding (Duda, 2013), with interleaved lanes (Giesen, 2014).

Symbol ``i`` is assigned to lane ``i mod lanes``. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so each step codes one symbol per lane with a few vectorized operations.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tickerloom.llm.storage import CorruptFileError

SCALE_BITS = 20

_TOTAL_SLOTS = 1 << SCALE_BITS
_STATE_LOWER_BOUND = 1 << 31
_MAX_LANES = 1024
# Each lane stores an 8-byte state, a small overhead when amortized over this many symbols.
_SYMBOLS_PER_LANE = 512


class FrequencyTable:
    """Quantized symbol frequencies, expressed as the number of coder slots allocated to each symbol."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def fit(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate slots in proportion to ``counts``, with at least one for each observed symbol."""
        remaining_slots = _TOTAL_SLOTS - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError(f"A table holds at most {_TOTAL_SLOTS} different symbols")
        frequencies = (counts > 0) + counts * remaining_slots // counts.sum()
        frequencies[counts.argmax()] += _TOTAL_SLOTS - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def symbol_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32),
            self.frequencies.astype(np.int64),
        )


def encode(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode symbols as the final lane states, where decoding starts, followed by the renormalization words."""
    states = np.full(_get_lane_count(len(symbols)), _STATE_LOWER_BOUND, "<u8")
    emitted_words = []
    for start in reversed(range(0, len(symbols), len(states))):
        step_symbols = symbols[start : start + len(states)]
        state = states[: len(step_symbols)]
        frequency = table.frequencies.take(step_symbols)
        renorm_lanes = np.flatnonzero(state >= frequency << (63 - SCALE_BITS))
        emitted_words.append(state[renorm_lanes].astype("<u4").tobytes())
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << SCALE_BITS) + remainder + table.starts.take(step_symbols)
        )
    return b"".join([states.tobytes(), *reversed(emitted_words)])


def decode(stream: bytes, count: int, table: FrequencyTable) -> np.ndarray:
    """Decode ``count`` symbols from a stream produced by ``encode``."""
    states = np.frombuffer(stream, "<u8", _get_lane_count(count)).copy()
    words = np.frombuffer(stream, "<u4", offset=states.nbytes)
    symbols = np.empty(count, "<u4")
    for start in range(0, count, len(states)):
        state = states[: count - start]
        slot = state & (_TOTAL_SLOTS - 1)
        step_symbols = symbols[start : start + len(state)] = table.symbol_of_slot.take(
            slot.view(np.int64)
        )
        state[:] = (
            table.frequencies.take(step_symbols) * (state >> SCALE_BITS)
            + slot
            - table.starts.take(step_symbols)
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        if len(renorm_lanes) > len(words):
            raise CorruptFileError("The coded stream ends too early")
        state[renorm_lanes] = (state[renorm_lanes] << 32) | words[: len(renorm_lanes)]
        words = words[len(renorm_lanes) :]
    if len(words) or (states != _STATE_LOWER_BOUND).any():
        raise CorruptFileError("The coded stream does not lead back to its first state")
    return symbols


def _get_lane_count(count: int) -> int:
    return min(max(count // _SYMBOLS_PER_LANE, 1), _MAX_LANES)
