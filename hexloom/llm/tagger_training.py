"""Train the span tagger on labelled spans using CRF likelihood, backpropagation through time, and Adam."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from hexloom.llm.frames import bounded_sample, text_or_empty
from hexloom.llm.span_tagger import MARGIN, N_SYMBOLS, PADDING, Span, SpanTagger, encode

_EMBEDDING_SIZE = 7
_CROP, _CROPS_PER_STEP = 80, 48
_LEARNING_RATE = 0.03


def _compute_crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients with respect to the emission scores and transitions.

    The loss is the CRF negative log-likelihood plus a per-character cross-entropy. The second term
    gives plain text a confident outside score, so decoding can skip it quickly.
    Each gradient is the expected counts from the forward-backward algorithm minus the observed counts.
    """
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    softmax = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    normalizers = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        unnormalized = exp_scores[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        normalizers[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / normalizers[step]
    exp_scores /= normalizers
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot = np.eye(len(exp_transitions))[tags].swapaxes(1, 2)
    observed_transitions = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (one_hot * (shifted + np.log(softmax))).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        loss,
        (forward * backward + softmax - 2 * one_hot).astype(scores.dtype),
        expected_transitions - observed_transitions,
    )


def compute_loss_and_gradients(
    tagger: SpanTagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Return the loss and the gradients by weight name, for symbols and tags indexed by character and crop."""
    inputs, gates, previous_cell, tanh_cell, hidden = map(
        np.stack, zip(*tagger.run(symbols, symbols[::-1]))
    )
    direction_scores = tagger.output @ hidden
    loss, d_scores, d_transitions = _compute_crf_gradients(
        direction_scores[:, 0] + direction_scores[::-1, 1], tagger.transitions, tags
    )
    d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden = tagger.output.swapaxes(1, 2) @ d_direction_scores

    # Derivatives of the cell state (the hidden state for the output gate) with respect to each gate's pre-activation.
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    d_gates = np.stack([candidate, previous_cell, tanh_cell, input_gate], axis=2)
    d_gates[:, :, :3] *= 2 * gates[:, :, :3] * (1 - gates[:, :, :3])
    d_gates[:, :, 3] *= 1 - candidate**2
    cell_to_hidden = output_gate * (1 - tanh_cell**2)
    steps, _, units, batch_size = hidden.shape
    d_inputs = np.empty_like(inputs)
    d_cell = 0
    d_hidden_next = 0
    for step in reversed(range(steps)):
        d_state = d_hidden[step] + d_hidden_next
        d_cell = d_cell + d_state * cell_to_hidden[step]
        d_gates[step] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
        d_inputs[step] = tagger.lstm.swapaxes(1, 2) @ d_gates[step].reshape(
            2, -1, batch_size
        )
        d_cell = d_cell * forget_gate[step]
        d_hidden_next = d_inputs[step, :, :units]

    symbol_ids = np.stack([symbols, symbols[::-1]], axis=1).ravel()
    d_embedding = [
        np.bincount(symbol_ids, d_dim.ravel(), N_SYMBOLS)
        for d_dim in np.moveaxis(d_inputs[:, :, units:-1], 2, 0)
    ]
    return loss, {
        "embedding": np.transpose(d_embedding),
        "lstm": (d_gates.reshape(steps, 2, -1, batch_size) @ inputs.swapaxes(2, 3)).sum(
            axis=0
        ),
        "output": (d_direction_scores @ hidden.swapaxes(2, 3)).sum(axis=0),
        "transitions": d_transitions,
    }


def _concatenate_examples(
    examples: Sequence[tuple[str, list[Span]]], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the symbols and tags of all examples, with padding between them."""
    symbols, tags = [], []
    for text, spans in examples:
        example_tags = np.zeros(len(text), np.int64)
        for start, end, kind in spans:
            example_tags[start:end] = 2 * kinds.index(kind) + 2
            example_tags[start] -= 1
        symbols += [encode(text), np.full(MARGIN, PADDING, np.uint8)]
        tags += [example_tags, np.zeros(MARGIN, np.int64)]
    return np.concatenate(symbols), np.concatenate(tags)


def fit_tagger(
    examples: Sequence[tuple[str, list[Span]]],
    units: int = 12,
    steps: int = 400,
    seed: int = 0,
) -> SpanTagger:
    """Fit a tagger to texts and their spans. Half of the crops in each batch are sampled around a span."""
    rng = np.random.default_rng(seed)
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    n_tags = 2 * len(kinds) + 1
    weights = {
        "embedding": rng.normal(0, 0.1, (N_SYMBOLS, _EMBEDDING_SIZE)),
        "lstm": rng.normal(0, 0.2, (2, 4 * units, units + _EMBEDDING_SIZE + 1)),
        "output": rng.normal(0, 0.2, (2, n_tags, units)),
        "transitions": np.zeros((n_tags, n_tags)),
    }
    # Start with a positive forget gate bias and a penalty on inside tags that do not follow a tag of the same kind.
    weights["lstm"][:, units : 2 * units, -1] = 0.5
    tag_to_kind = (np.arange(n_tags) + 1) // 2
    weights["transitions"][:, 2::2] = np.where(
        tag_to_kind[:, None] == tag_to_kind[2::2], 0, -10
    )
    weights = {name: weight.astype(np.float32) for name, weight in weights.items()}
    tagger = SpanTagger(kinds, **weights)
    if not kinds:
        return tagger

    symbols, tags = _concatenate_examples(examples, kinds)
    span_starts = np.flatnonzero(tags % 2)
    half_batch = _CROPS_PER_STEP // 2
    first_moment = dict.fromkeys(weights, 0)
    second_moment = dict.fromkeys(weights, 0)
    for step in range(1, steps + 1):
        span_crop_starts = rng.choice(span_starts, half_batch) - rng.integers(
            0, _CROP // 2, half_batch
        )
        positions = (
            np.concatenate([span_crop_starts, rng.integers(0, len(tags), half_batch)])
            + np.arange(_CROP)[:, None]
        )
        _, gradients = compute_loss_and_gradients(
            tagger,
            symbols.take(positions, mode="wrap"),
            tags.take(positions, mode="wrap"),
        )
        norm = max(
            np.sqrt(sum((gradient**2).sum() for gradient in gradients.values())),
            _CROPS_PER_STEP,
        )
        step_size = (
            _LEARNING_RATE
            * min(1, 3 * (1 - step / steps) + 0.02)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient / norm
            second_moment[name] = (
                0.99 * second_moment[name] + 0.01 * (gradient / norm) ** 2
            )
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return tagger


def train_tagger(
    labelled_df: DataFrame,
    max_examples: int = 10_000,
    units: int = 12,
    steps: int = 400,
) -> SpanTagger:
    """Fit a tagger to a DataFrame of ``text`` and ``spans``, an array of (``start``, ``end``, ``kind``) structs.

    At most ``max_examples`` distinct rows are sampled by hash and collected to the driver, so training is
    deterministic. Null, empty and out-of-bounds spans are ignored. Where spans overlap, the later one takes
    precedence. If the input has no spans, the resulting tagger predicts none.
    """
    valid_spans_sql = """filter(spans, span ->
        span.kind IS NOT NULL AND 0 <= span.start AND span.start < span.end AND span.start < length(text))"""
    examples_df = labelled_df.select(text_or_empty().alias("text"), "spans").selectExpr(
        "text", f"{valid_spans_sql} AS spans"
    )
    sample = bounded_sample(examples_df, max_examples).collect()
    examples = [
        (text, [Span(span.start, span.end, span.kind) for span in spans or []])
        for text, spans in sample
    ]
    return fit_tagger(examples, units, steps)
