"""Data-parallel execution of a deterministic transducer over a long input.

The input is split into chunks that are processed in parallel. Each yields a *state map* from candidate
entry states to the exit state and emitted count. Map composition is associative, so a prefix scan
gives the exact state and cumulative count after every chunk (Mytkowicz et al., 2014).
"""

from collections.abc import Callable, Hashable

import numpy as np

CHUNK_SIZE = 256

_LOOKBACK = 32
_SYMBOL_BITS = 21
_COUNT_BITS = 24
_EMPTY_SLOT = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

StateMap = dict[int, tuple[int, int]]


def compose_prefixes(state_maps: list[StateMap]) -> tuple[np.ndarray, int]:
    """Return the cumulative count per chunk and the final state, starting from the first map's first state.

    Uses a Hillis-Steele scan. Every exit state of a map must be an entry state of the next.
    """
    final_states = [state for state, _ in state_maps[-1].values()]
    next_entry_states = [*map(list, state_maps[1:]), final_states]
    cells = [
        (row, column, next_entry_states[row].index(state), count)
        for row, state_map in enumerate(state_maps)
        for column, (state, count) in enumerate(state_map.values())
    ]
    rows, columns, *values = np.array(cells).T
    successors, counts = np.zeros((2, len(state_maps), columns.max() + 1), np.int64)
    successors[rows, columns], counts[rows, columns] = values
    stride = 1
    while stride < len(state_maps):
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], successors[:-stride], 1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], successors[:-stride], 1
        )
        stride *= 2
    return counts[:, 0], final_states[successors[-1, 0]]


class Transducer:
    """A lazily compiled transition table that stores each transition's next state and emitted count.

    ``step(state, symbol)`` defines the transitions. There may be too many to enumerate, so each is compiled
    on first use. The table is cleared between scans once it holds more than ``max_states`` states.
    """

    def __init__(
        self,
        step: Callable[[Hashable, int], tuple[Hashable, int]],
        start: Hashable,
        max_states: int,
    ):
        self.start = start
        self._step, self._max_states = step, max_states
        self._slot_bits = (4 * max_states).bit_length()
        self._keys, self._transitions = np.empty((2, 2**self._slot_bits), np.int64)
        self._forget_states()

    def scan(self, chunks: np.ndarray, state: Hashable) -> tuple[np.ndarray, Hashable]:
        """Scan consecutive chunks from ``state``. Returns the cumulative count per chunk and the final state."""
        if len(self._states) > self._max_states:
            self._forget_states()
        totals, final_state_id = compose_prefixes(
            self._maps(chunks, self._number(state))
        )
        return totals, self._states[final_state_id]

    def _maps(self, chunks: np.ndarray, initial_state_id: int) -> list[StateMap]:
        """Build each chunk's state map, covering a speculative entry state and the previous chunk's exit states.

        The entry state is predicted from the preceding symbols. Predictions fail repeatedly only on
        periodic input, where memoization avoids rerunning identical chunks.
        """
        predicted_states, _ = self._run(
            chunks[:-1, -_LOOKBACK:], np.full(len(chunks) - 1, self._number(self.start))
        )
        pending, state_maps, results = (
            list(enumerate([initial_state_id, *predicted_states])),
            [{} for _ in chunks],
            {},
        )
        while pending:
            cache_keys = [(state, chunks[row].tobytes()) for row, state in pending]
            if uncached := {
                key: request
                for key, request in zip(cache_keys, pending)
                if key not in results
            }:
                rows, states = np.array(list(uncached.values())).T
                results.update(zip(uncached, zip(*self._run(chunks[rows], states))))
            for (row, state), key in zip(pending, cache_keys):
                state_maps[row][state] = results[key]
            reached = {
                (row + 1, state_maps[row][state][0])
                for row, state in pending
                if row + 1 < len(state_maps)
            }
            pending = [
                (row, state) for row, state in reached if state not in state_maps[row]
            ]
        return state_maps

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Run each chunk from its entry state and return the exit states and emitted counts."""
        counts = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = self._look_up(states << _SYMBOL_BITS | symbols)
            states = transitions >> _COUNT_BITS
            counts += transitions & (2**_COUNT_BITS - 1)
        return states.tolist(), counts.tolist()

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's hash table slot by linear probing, or an empty slot if the key is absent."""
        slots = (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero(
            (stored_keys != keys) & (stored_keys != _EMPTY_SLOT)
        )
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys[next_slots]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != _EMPTY_SLOT)
            ]
        return slots

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        transitions = self._transitions[slots]
        if len(misses := np.flatnonzero(self._keys[slots] == _EMPTY_SLOT)):
            new_keys = keys[misses].tolist()
            compiled = {key: self._compile(key) for key in set(new_keys)}
            transitions[misses] = [compiled[key] for key in new_keys]
            # If new keys collide on a slot, only the last is stored; the others are recompiled on their next lookup.
            self._keys[slots[misses]], self._transitions[slots[misses]] = (
                keys[misses],
                transitions[misses],
            )
            self._load += len(compiled)
            if 2 * self._load > len(self._keys):
                self._forget_transitions()
        return transitions

    def _compile(self, key: int) -> int:
        state, count = self._step(
            self._states[key >> _SYMBOL_BITS], key & (2**_SYMBOL_BITS - 1)
        )
        return self._number(state) << _COUNT_BITS | count

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _forget_transitions(self) -> None:
        self._keys[:], self._load = _EMPTY_SLOT, 0

    def _forget_states(self) -> None:
        self._states, self._numbers = [], {}
        self._forget_transitions()
