"""A character-level BiLSTM-CRF (Huang, Xu and Yu, 2015), implemented in NumPy.

Tags follow the BIO scheme: 0 is outside any span, and ``2k + 1`` and ``2k + 2`` begin and continue a
span of kind k. The network processes overlapping windows in batches of hundreds. Each character takes
its emission scores from the window whose central region contains it. A single Viterbi path is decoded
over the whole text, so a span may cross any number of windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hexloom.llm.batches import lengths_to_offsets

# Symbols are ASCII codes, except that padding, all digits and all non-ASCII characters get one symbol each.
PADDING, _DIGIT, _NON_ASCII = 0, ord("0"), 128
N_SYMBOLS = _NON_ASCII + 1

# Characters scored per window, and characters of context each direction first reads from the adjacent window.
WINDOW, MARGIN = 192, 32

_WINDOWS_PER_BATCH = 384


class Span(NamedTuple):
    """A labelled text range, with offsets in code points and an exclusive end."""

    start: int
    end: int
    kind: str


class LstmStep(NamedTuple):
    """The activations of both directions at one time step. Each array is indexed by direction, unit and window."""

    inputs: np.ndarray
    gates: np.ndarray
    previous_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


def encode(text: str) -> np.ndarray:
    """Map each code point to its symbol ID."""
    symbols = np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _NON_ASCII
    ).astype(np.uint8)
    symbols[symbols - np.uint8(_DIGIT) < 10] = _DIGIT
    return symbols


@dataclass(frozen=True)
class SpanTagger:
    """A BiLSTM-CRF model and its weights. ``lstm`` and ``output`` have one matrix per direction."""

    kinds: tuple[str, ...]
    embedding: np.ndarray
    lstm: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def run(self, forward: np.ndarray, backward: np.ndarray) -> Iterator[LstmStep]:
        """Run both LSTM directions over symbols indexed by time step and window."""
        units = self.output.shape[2]
        n_windows = forward.shape[1]
        hidden = cell = np.zeros((2, units, n_windows), self.lstm.dtype)
        bias_input = np.ones((2, 1, n_windows), self.lstm.dtype)
        for symbols in np.stack([forward, backward], axis=1):
            inputs = np.concatenate(
                [
                    hidden,
                    self.embedding.take(symbols, axis=0).swapaxes(1, 2),
                    bias_input,
                ],
                axis=1,
            )
            # A single tanh computes the cell candidate and, after rescaling, the sigmoid input, forget and output gates.
            gates = (self.lstm @ inputs).reshape(2, 4, units, n_windows)
            np.tanh(gates, out=gates)
            gates[:, :3] *= 0.5
            gates[:, :3] += 0.5
            previous_cell = cell
            cell = gates[:, 1] * cell + gates[:, 0] * gates[:, 3]
            tanh_cell = np.tanh(cell)
            hidden = gates[:, 2] * tanh_cell
            yield LstmStep(inputs, gates, previous_cell, tanh_cell, hidden)

    def _window_scores(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of emission scores, indexed by character, tag and window. Input windows include margins."""
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            symbols = windows[start : start + _WINDOWS_PER_BATCH].T
            scores = np.empty(
                (WINDOW, 2, len(self.transitions), symbols.shape[1]), self.lstm.dtype
            )
            for position, step in enumerate(
                self.run(symbols[:-MARGIN], symbols[::-1][:-MARGIN]), -MARGIN
            ):
                if position >= 0:
                    np.matmul(self.output, step.hidden, out=scores[position])
            yield scores[:, 0] + scores[::-1, 1]

    def _undecided(self, windows: np.ndarray, text_mask: np.ndarray) -> np.ndarray:
        """Return the positions that the Viterbi path may assign to a span. All others are provably tagged outside.

        A run of span tags on the best path scores at least as high as outside tags would. It must therefore lie in
        a segment where the upper bounds on its gains, plus the best exit transition, sum to at least zero.
        """
        relative_transitions = self.transitions - self.transitions[0, 0]
        best_entry = relative_transitions[:, 1:].max(axis=0)[:, None]
        best_exit = relative_transitions[1:, 0].max()
        batches = self._window_scores(windows)
        gains = [
            ((scores[:, 1:] + best_entry).max(axis=1) - scores[:, 0]).T.ravel()
            for scores in batches
        ]
        prefix_sums = np.concatenate(
            [[0], np.cumsum(np.concatenate(gains), dtype=np.float64)]
        )
        max_gains = np.maximum.accumulate(prefix_sums[::-1])[
            -2::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return np.flatnonzero((max_gains + best_exit >= 0) & text_mask)

    def best_tags(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Viterbi-decode consecutive segments of scores, assuming an outside tag before and after each segment."""
        lengths = np.diff(starts, append=len(scores))
        path_scores = self.transitions[0] + scores[starts].astype(np.float64)
        backpointers = np.zeros(scores.shape, np.uint8)
        for step in range(1, lengths.max()):
            active = np.flatnonzero(lengths > step)
            candidate_scores = path_scores[active, :, None] + self.transitions
            backpointers[starts[active] + step] = candidate_scores.argmax(axis=1)
            path_scores[active] = (
                candidate_scores.max(axis=1) + scores[starts[active] + step]
            )
        tags = np.zeros(len(scores), np.int64)
        tags[starts + lengths - 1] = (path_scores + self.transitions[:, 0]).argmax(
            axis=1
        )
        for step in range(lengths.max() - 1, 0, -1):
            positions = starts[lengths > step] + step
            tags[positions - 1] = backpointers[positions, tags[positions]]
        return tags

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text. Every character is scored, and texts never share a window."""
        spans = [[] for _ in texts]
        if not (self.kinds and texts):
            return spans
        lengths = np.array([len(text) for text in texts])
        padding = MARGIN + -(lengths + MARGIN) % WINDOW
        offsets = lengths_to_offsets(lengths + padding)
        text_mask = np.repeat(
            np.tile([True, False], len(texts)),
            np.stack([lengths, padding], axis=1).ravel(),
        )
        symbols = np.full(offsets[-1] + 2 * MARGIN, PADDING, np.uint8)
        symbols[MARGIN:-MARGIN][text_mask] = encode("".join(texts))
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols, WINDOW + 2 * MARGIN
        )[::WINDOW]

        positions = self._undecided(windows, text_mask)
        if not len(positions):
            return spans
        # Recomputing scores for these few windows is cheaper than storing the scores of every window.
        window_ids, inverse = np.unique(positions // WINDOW, return_inverse=True)
        scores = np.concatenate(list(self._window_scores(windows[window_ids])), axis=2)[
            positions % WINDOW, :, inverse
        ]
        is_segment_start = np.diff(positions, prepend=-2) > 1
        tags = self.best_tags(scores, np.flatnonzero(is_segment_start))

        kind_ids = (tags + 1) // 2
        run_starts = np.flatnonzero(
            is_segment_start | (tags % 2 == 1) | (np.diff(kind_ids, prepend=0) != 0)
        )
        for run_start, length in zip(
            run_starts.tolist(), np.diff(run_starts, append=len(tags)).tolist()
        ):
            if kind_ids[run_start]:
                row = np.searchsorted(offsets, positions[run_start], "right") - 1
                start = int(positions[run_start] - offsets[row])
                spans[row].append(
                    Span(start, start + length, self.kinds[kind_ids[run_start] - 1])
                )
        return spans
