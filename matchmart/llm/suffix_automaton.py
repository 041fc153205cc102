"""A generalised suffix automaton over token sequences (Blumer et al., 1985 and 1987).

It has at most two states per token. A single pass over a text yields, at every token, the longest
substring ending there that occurs in any indexed sequence. The built automaton is a few flat arrays,
which are small enough to ship to every task and allow a vectorized scan of a text in parallel lanes.
"""

from array import array
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from matchmart.llm.batches import lengths_to_offsets

# Sentinel for a token that occurs in no indexed sequence. It terminates any match.
UNKNOWN_TOKEN = -1

_LANE_TOKENS = 32
_LOW_32_BITS_MASK = (1 << 32) - 1
# Fibonacci hashing multiplier. It is odd, so distinct keys never get the same hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _pack_key(high: np.ndarray | int, low: np.ndarray | int) -> np.ndarray | int:
    return high << 32 | low


def _insert_separators(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert `UNKNOWN_TOKEN` after each sequence, and return the tokens and adjusted offsets."""
    return np.insert(tokens, offsets[1:], UNKNOWN_TOKEN), offsets + np.arange(
        len(offsets)
    )


def _find_nearest_marked_states(
    suffix_links: np.ndarray, is_marked: np.ndarray
) -> np.ndarray:
    """Return the first marked state on each state's suffix link chain (itself included), or the start state if none."""
    nearest = np.where(
        is_marked, np.arange(len(suffix_links), dtype=suffix_links.dtype), suffix_links
    )
    while ((ancestors := nearest[nearest]) != nearest).any():
        nearest = ancestors
    return nearest


class _AutomatonBuilder:
    """Online automaton builder. `moves` maps a packed (state, token) key to the next state; state 0 is the start."""

    def __init__(self):
        self.moves: dict[int, int] = {}
        self.link = array("i", [-1])
        self.length = array("i", [0])
        # Linked list of each state's outgoing tokens, used to copy its transitions when it is cloned.
        self._newest = array("i", [-1])
        self._earlier = array("i")
        self._tokens = array("i")

    def _add_state(self, length: int, suffix_link: int) -> int:
        self.length.append(length)
        self.link.append(suffix_link)
        self._newest.append(-1)
        return len(self.link) - 1

    def _add_move(self, state: int, token: int, target: int) -> None:
        self.moves[_pack_key(state, token)] = target
        self._earlier.append(self._newest[state])
        self._newest[state] = len(self._tokens)
        self._tokens.append(token)

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self.moves[_pack_key(state, token)]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(self.length[state] + 1, self.link[target])
        entry = self._newest[target]
        while entry >= 0:
            self._add_move(
                clone,
                self._tokens[entry],
                self.moves[_pack_key(target, self._tokens[entry])],
            )
            entry = self._earlier[entry]
        self.link[target] = clone
        while state >= 0 and self.moves.get(_pack_key(state, token)) == target:
            self.moves[_pack_key(state, token)] = clone
            state = self.link[state]
        return clone

    def insert(self, tokens: Iterable[int]) -> int:
        """Add a sequence and return the state whose longest substring is the full sequence."""
        last = 0
        for token in tokens:
            if _pack_key(last, token) in self.moves:
                last = self._split(last, token)
                continue
            state = last
            last = self._add_state(self.length[last] + 1, 0)
            while state >= 0 and _pack_key(state, token) not in self.moves:
                self._add_move(state, token, last)
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._split(state, token)
        return last


class _TransitionTable:
    """State transitions in an ordered hash table (Amble and Knuth, 1974) that supports vectorized lookups."""

    def __init__(self, transitions: dict[int, int]):
        hashes = np.fromiter(transitions, np.uint64) * _HASH_MULTIPLIER
        sort_order = np.argsort(hashes)
        ranks = np.arange(len(transitions))
        self._slots = 2 * len(transitions)
        slots = np.maximum.accumulate(self._homes(hashes[sort_order]) - ranks) + ranks
        self._hashes = np.full(
            slots.max(initial=self._slots) + 2, np.iinfo(np.uint64).max
        )
        self._targets = np.zeros(len(self._hashes), np.int32)
        self._hashes[slots] = hashes[sort_order]
        self._targets[slots] = np.fromiter(transitions.values(), np.int32)[sort_order]

    def _homes(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self._slots >> 32).view(np.int64)

    def targets(self, states: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or 0 if there is no transition."""
        query_hashes = _pack_key(states, tokens).view(np.uint64) * _HASH_MULTIPLIER
        slots = self._homes(query_hashes)
        pending = np.flatnonzero(self._hashes[slots] < query_hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes[slots[pending]] < query_hashes[pending]]
        return np.where(
            self._hashes[slots] == query_hashes, self._targets[slots], np.int64(0)
        )


class Occurrences(NamedTuple):
    """Window matches in a batch of texts, sorted by text and end. Text `i` has entries `offsets[i]:offsets[i + 1]`.

    `starts` and exclusive `ends` are token positions within each text. `matched` is the length of the
    longest match ending with the window, and `windows` is the state that identifies the window.
    """

    starts: np.ndarray
    ends: np.ndarray
    matched: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


class SuffixAutomaton:
    """An index of windows: any `window` consecutive tokens of a sequence, or the full sequence if it is shorter.

    Sequences and texts are passed as concatenated zero-based token ids, delimited by `offsets`.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, window: int):
        builder = _AutomatonBuilder()
        end_states = [
            builder.insert(tokens[start:stop].tolist())
            for start, stop in pairwise(offsets)
        ]
        self._link = np.maximum(builder.link, 0)
        self._length = np.array(builder.length)
        self._moves = _TransitionTable(builder.moves)
        self._window = window
        del builder

        self._from_start = self._moves.targets(
            0, np.append(np.arange(tokens.max(initial=-1) + 1), UNKNOWN_TOKEN)
        )
        is_end_state = np.isin(np.arange(len(self._link)), end_states)
        self._full = _find_nearest_marked_states(
            self._link, self._length[self._link] < window
        )
        self._short = _find_nearest_marked_states(
            self._link, is_end_state & (self._length < window)
        )

        lengths = np.diff(offsets)
        self._shortest = lengths[lengths > 0].min(initial=window)
        self_matches = self.windows_in(tokens, offsets)
        sequence_ids = np.repeat(np.arange(len(lengths)), np.diff(self_matches.offsets))
        is_own_window = (
            self_matches.ends - self_matches.starts
            == np.minimum(lengths, window)[sequence_ids]
        )
        self._holders = np.unique(
            _pack_key(self_matches.windows, sequence_ids)[is_own_window]
        )

    def longest_matches(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest indexed substring ending at each token.

        Lanes start at evenly spaced positions and run in lockstep. Each continues into the next lane's range
        while its current match starts within its own, so some lane always finds the longest match.
        """
        best_matches = np.zeros(len(tokens), np.int64)
        position = np.arange(0, len(tokens), _LANE_TOKENS)
        lane_end, state, match_length = (
            position + _LANE_TOKENS,
            np.zeros_like(position),
            np.zeros_like(position),
        )
        while len(position):
            token = tokens[position]
            suffix_link = self._link[state]
            target = self._moves.targets(state, token)
            restart_state = self._from_start[token]
            has_transition = target > 0
            can_fall_back = suffix_link > 0
            state = np.where(
                has_transition,
                target,
                np.where(can_fall_back, suffix_link, restart_state),
            )
            match_length = np.where(
                has_transition,
                match_length + 1,
                np.where(can_fall_back, self._length[suffix_link], restart_state > 0),
            )
            consumed = has_transition | ~can_fall_back
            np.maximum.at(
                best_matches, position, _pack_key(match_length, state) * consumed
            )
            position += consumed
            if not (
                is_active := (position - match_length < lane_end)
                & (position < len(tokens))
            ).all():
                position, lane_end, state, match_length = (
                    values[is_active]
                    for values in (position, lane_end, state, match_length)
                )
        return best_matches >> 32, best_matches & _LOW_32_BITS_MASK

    def windows_in(self, tokens: np.ndarray, offsets: np.ndarray) -> Occurrences:
        """Find all window occurrences in a batch of texts, skipping runs of known tokens too short to contain one."""
        tokens, offsets = _insert_separators(tokens, offsets)
        run_lengths = np.diff(np.flatnonzero(tokens == UNKNOWN_TOKEN), prepend=-1)
        scan_indices = np.flatnonzero(
            np.repeat(run_lengths > self._shortest, run_lengths)
        )
        match_lengths, states = self.longest_matches(tokens[scan_indices])
        positions = np.flatnonzero(match_lengths >= self._window)
        matches = [(positions, self._full[states[positions]])]
        positions = np.flatnonzero(self._short[states])
        short_states = self._short[states[positions]]
        while len(positions):
            is_full_match = self._length[short_states] <= match_lengths[positions]
            matches.append((positions[is_full_match], short_states[is_full_match]))
            short_states = self._short[self._link[short_states]]
            positions = positions[short_states > 0]
            short_states = short_states[short_states > 0]
        positions, windows = map(np.concatenate, zip(*matches))
        sort_order = np.argsort(positions)
        positions = positions[sort_order]
        windows = windows[sort_order].astype(np.int64)
        match_offsets = np.searchsorted(scan_indices[positions], offsets)
        ends = (
            scan_indices[positions]
            + 1
            - np.repeat(offsets[:-1], np.diff(match_offsets))
        )
        return Occurrences(
            ends - np.minimum(self._length[windows], self._window),
            ends,
            match_lengths[positions],
            windows,
            match_offsets,
        )

    def sequences_with(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of the sequences that contain any of the given windows."""
        unique_windows = np.unique(windows)
        starts, stops = (
            self._holders.searchsorted(_pack_key(unique_windows + step, 0))
            for step in (0, 1)
        )
        offsets = lengths_to_offsets(stops - starts)
        entries = np.repeat(starts - offsets[:-1], stops - starts) + np.arange(
            offsets[-1]
        )
        return np.unique(self._holders[entries] & _LOW_32_BITS_MASK)
