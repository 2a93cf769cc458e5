"""A suffix automaton that greedily parses text into the longest phrases that occur in a reference text.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from metricframe.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

# Pads lanes to a fixed length; this byte never occurs in UTF-8.
PADDING = 0xFF

_UNSEEN_SYMBOL, _PADDING_SYMBOL = 0, 1

# Texts are split into fixed-length chunks (lanes) for vectorized parsing. Neither setting affects the results.
_LANE_BYTES = 256
_WARMUP_BYTES = 64


class Lanes(NamedTuple):
    """Fixed-length text chunks stored as the columns of a byte `matrix`, grouped by text through `offsets`."""

    matrix: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Lanes":
        n_lanes = -(-np.diff(offsets) // _LANE_BYTES)
        starts = np.repeat(offsets[:-1], n_lanes) + _LANE_BYTES * concat_ranges(
            0, n_lanes
        )
        lanes = sliding_window_view(np.pad(data, (0, _LANE_BYTES)), _LANE_BYTES)[starts]
        lengths = np.minimum(
            np.repeat(offsets[1:], n_lanes) - starts, _LANE_BYTES
        ).astype(np.int16)
        lanes[np.arange(_LANE_BYTES, dtype=np.int16) >= lengths[:, None]] = PADDING
        return cls(np.ascontiguousarray(lanes.T), lengths_to_offsets(n_lanes))


class PhraseCounter:
    """A reference text's suffix automaton as a flat transition table, where a missing transition starts a new phrase.

    The first rows, one per symbol, are the states for a phrase that has just started with that symbol.
    They are followed by an idle state, from which no phrase continues, and the automaton's own states. Each
    entry is the offset of the next state's row, so a transition takes one addition and one lookup.
    """

    def __init__(self, text: bytes):
        alphabet = np.unique(np.frombuffer(text, np.uint8))
        n_symbols = len(alphabet) + 2
        self._symbols = np.full(256, _UNSEEN_SYMBOL, np.uint8)
        self._symbols[alphabet] = np.arange(2, n_symbols)
        self._symbols[PADDING] = _PADDING_SYMBOL
        self._idle = n_symbols * n_symbols

        n_states, (sources, symbols, targets) = _build_transitions(
            self._symbols[np.frombuffer(text, np.uint8)].tobytes()
        )
        root = n_symbols + 1
        table = np.tile(
            np.arange(n_symbols, dtype=np.uint32) * n_symbols, (root + n_states, 1)
        )
        table[:, _PADDING_SYMBOL] = self._idle
        table[root + sources, symbols] = (root + targets) * n_symbols
        table[2:n_symbols] = table[table[root, 2:] // n_symbols]
        self._table = table.ravel()

    def count(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in the greedy parse of each text. An unseen byte counts as its own phrase.

        Each lane must start in the previous lane's end state. Parses from different start positions converge
        quickly, so a short warm-up almost always predicts that state. Mispredicted lanes are parsed again.
        """
        matrix, offsets = lanes
        is_first = np.zeros(matrix.shape[1] + 1, bool)
        is_first[offsets] = True
        predicted_states, _ = self._run(
            matrix[-_WARMUP_BYTES:], np.full(matrix.shape[1], self._idle, np.uint32)
        )
        start_states = np.where(is_first[:-1], self._idle, np.roll(predicted_states, 1))
        end_states, phrase_counts = self._run(matrix, start_states)
        for lane in np.flatnonzero(
            ~is_first[:-1] & (start_states != np.roll(end_states, 1))
        ).tolist():
            while not is_first[lane] and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_counts[lane] = self._run_one(
                    matrix[:, lane], int(start_states[lane])
                )
                lane += 1
        return row_sums(phrase_counts, offsets)

    def _run(
        self, matrix: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's end state and the number of phrases that start in the lane."""
        phrase_counts = np.zeros(len(states), np.int32)
        for row in matrix:
            states = self._table.take(states + self._symbols.take(row))
            phrase_counts += states < self._idle
        return states, phrase_counts

    def _run_one(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        table = memoryview(self._table)
        idle_state = self._idle
        n_phrases = 0
        for symbol in self._symbols.take(lane).tobytes():
            state = table[state + symbol]
            n_phrases += state < idle_state
        return state, n_phrases


@lru_cache(maxsize=256)
def _build_transitions(text: bytes) -> tuple[int, np.ndarray]:
    """Return the state count and rows of sources, symbols and targets. Cached because it is small but slow to build."""
    states = _build_suffix_automaton(text)
    edges = (
        (source, *edge)
        for source, targets in enumerate(states)
        for edge in targets.items()
    )
    return len(states), np.fromiter(edges, (np.uint32, 3)).T


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the automaton with the online algorithm and return each state's transitions. State 0 is the start state."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions
