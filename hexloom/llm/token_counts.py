"""Count byte-level or SentencePiece BPE tokens with a finite-state transducer, without materializing the tokens.

A byte-level tokenizer is a pipeline of three deterministic stages: special token matching, pre-tokenization into
pieces, and BPE merging of each piece's bytes. SentencePiece uses only the last stage, over the characters of the
whole text. Each stage buffers only the input that later input can still affect, and that buffer is bounded (Berglund
and van der Merwe, 2023). The buffers form the state of the compiled transducer, and each transition emits the number
of tokens that it finalizes.
"""

import json
from functools import cache, lru_cache
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from hexloom.llm.batches import map_texts
from hexloom.llm.frames import cache_per_worker, text_or_empty
from hexloom.llm.piece_models import PIECE_SPACE, parse_piece_bpe, read_piece_bpe
from hexloom.llm.transducers import CHUNK_SIZE, Transducer
from hexloom.llm.vocabularies import entry_bytes, read_byte_level_bpe

# Marks the end of a text or of a piece. It is a surrogate, which no valid text contains.
_END_MARKER = "\ud800"

# The standard pre-tokenizer emits one piece per contraction, and one per run of a single character class
# with an optional leading space.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_LETTER = "a"
_NUMBER = "1"
_SIGN = "!"
_SPACE = " "

_CHUNKS_PER_SCAN = 8192


def _kind(character: str) -> str:
    """Return the character class according to ``tokenizers``, which uses its own Unicode version."""
    if character == _END_MARKER:
        return _END_MARKER
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            kind
            for kind in (_LETTER, _NUMBER, _SIGN)
            if len(pre_tokenize(kind + character)) == 1
        ),
        _SPACE,
    )


def _find_special_tokens(special_tokens: list[str], text: str) -> tuple[str, str, int]:
    """Replace special tokens with end markers.

    Returns the suffix that may still become a special token, the processed text, and the number of matches.
    """
    output, count = "", 0
    while text and not any(
        token.startswith(text) and token != text for token in special_tokens
    ):
        token = max(filter(text.startswith, special_tokens), key=len, default="")
        output = output + (_END_MARKER if token else text[0])
        count = count + bool(token)
        text = text[len(token) or 1 :]
    return text, output, count


def _pretokenize(run_kind: str, text: str) -> tuple[str, str, str]:
    """Split text into pieces, continuing a run of the character class ``run_kind``.

    Returns the new run class, the suffix that needs lookahead, and the processed text with end markers between pieces.
    """
    output = ""
    while text:
        kind = _kind(text[0])
        next_kind = text[1:] and _kind(text[1])
        if kind == _SPACE and not next_kind:
            break
        if kind == _SPACE and next_kind not in (_SPACE, _END_MARKER):
            run_kind = next_kind if text[0] == " " else _END_MARKER
            emitted = _END_MARKER + text[0]
        elif kind == run_kind:
            emitted = text[0]
        elif contraction := next(filter(text.startswith, _CONTRACTIONS), None):
            run_kind = _END_MARKER
            emitted = _END_MARKER + contraction
        elif any(contraction.startswith(text) for contraction in _CONTRACTIONS):
            break
        else:
            run_kind, emitted = kind, _END_MARKER + text[0]
        output, text = output + emitted, text[max(len(emitted) - 1, 1) :]
    return run_kind, text, output


class _IncrementalBpeMerger[Piece: (bytes, str)]:
    """Applies BPE merges to a growing piece, lowest rank first, with ties going to the leftmost pair."""

    def __init__(self, ranks: dict[tuple[Piece, Piece], int], cache_size: int):
        self._ranks = ranks
        self._never = max(ranks.values(), default=0) + 1
        tokens = {left + right for left, right in ranks}
        self._unfinished = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self.borders = lru_cache(cache_size)(self._borders)

    def _borders(self, piece: Piece) -> int:
        """Return a bitmask of the token end offsets in a complete piece."""
        get_rank = self._ranks.get
        no_merge_rank = self._never
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks = [*map(get_rank, pairwise(parts), repeat(no_merge_rank)), no_merge_rank]
        parts.append(piece[:0])
        while (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            parts[i] = merged = parts[i] + parts.pop(i + 1)
            del ranks[i]
            ranks[i] = get_rank((merged, parts[i + 1]), no_merge_rank)
            if i:
                ranks[i - 1] = get_rank((parts[i - 1], merged), no_merge_rank)
        mask = 0
        for part in parts[-2::-1]:
            mask = (mask | 1) << len(part)
        return mask

    def settle(self, pending: Piece) -> tuple[Piece, int]:
        """Finalize the tokens that further input cannot change. Returns the remaining input and the token count.

        For any continuation, a token starts either at the end of ``pending`` or at a suffix that is a token prefix.
        The input before that point merges independently, so a boundary common to all these cases is final.
        """
        common = self.borders(pending)
        for start in range(len(pending)):
            if pending[start:] in self._unfinished and not (
                common := common & self.borders(pending[:start])
            ):
                break
        return pending[max(common.bit_length() - 1, 0) :], common.bit_count()


def compile_byte_level(content: bytes, max_states: int) -> Transducer:
    """Compile the content of a ``tokenizers`` file into a transducer from code points to token counts."""
    config = json.loads(content)
    special_tokens = [token["content"] for token in config["added_tokens"]]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merger = _IncrementalBpeMerger(
        {tuple(map(entry_bytes, pair)): rank for rank, pair in enumerate(pairs)},
        max_states,
    )

    @cache
    def intern_state(split_state: tuple) -> tuple:
        return split_state

    @lru_cache(2**16)
    def split(
        split_state: tuple[str, str, str], symbol: int
    ) -> tuple[tuple, list[bytes], int]:
        partial_match, run_kind, lookahead = split_state
        partial_match, plain_text, count = _find_special_tokens(
            special_tokens, partial_match + chr(symbol)
        )
        run_kind, lookahead, output = _pretokenize(run_kind, lookahead + plain_text)
        return (
            intern_state((partial_match, run_kind, lookahead)),
            [part.encode() for part in output.split(_END_MARKER)],
            count,
        )

    def step(state: tuple, symbol: int) -> tuple[tuple, int]:
        split_state, (continuation, *new_pieces), count = split(state[0], symbol)
        pending = state[1] + continuation
        for piece in new_pieces:
            count = count + merger.borders(pending).bit_count()
            pending = piece
        pending, n_finalized = merger.settle(pending)
        return (split_state, pending), count + n_finalized

    return Transducer(step, (("", _END_MARKER, ""), b""), max_states)


def compile_pieces(content: bytes, max_states: int) -> Transducer:
    """Compile a SentencePiece model into a transducer from code points to token counts.

    The state holds the characters that may still merge, or None at the start of a text.
    """
    scores, prefix = parse_piece_bpe(content)
    score_ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    splits = ((piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece)))
    ranks = {
        (left, right): score_ranks[scores[left + right]]
        for left, right in splits
        if left in scores and right in scores
    }
    merger = _IncrementalBpeMerger(ranks, max_states)

    def step(pending: str | None, symbol: int) -> tuple[str | None, int]:
        character = chr(symbol).replace(" ", PIECE_SPACE)
        if character == _END_MARKER:
            return None, merger.borders(pending or "").bit_count()
        pending = prefix if pending is None else pending
        if character in scores:
            return merger.settle(pending + character)
        # Byte fallback: an out-of-vocabulary character yields one token per byte, and nothing merges across it.
        return "", merger.borders(pending).bit_count() + len(character.encode())

    return Transducer(step, None, max_states)


class TokenCounter:
    """Counts tokens within one process, caching compiled transitions across calls."""

    def __init__(self, content: bytes, max_states: int, is_sentencepiece: bool = False):
        self._transducer = (compile_pieces if is_sentencepiece else compile_byte_level)(
            content, max_states
        )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return each text's token count. End markers pad its last chunk and reset the transducer's state."""
        n_chunks = np.array([len(text) // CHUNK_SIZE + 1 for text in texts], np.int64)
        padded = "".join(
            text.ljust(size, _END_MARKER)
            for text, size in zip(texts, (n_chunks * CHUNK_SIZE).tolist())
        )
        totals = [np.zeros(1, np.int64)]
        state = self._transducer.start
        for start in range(0, len(padded), _CHUNKS_PER_SCAN * CHUNK_SIZE):
            symbols = padded[start : start + _CHUNKS_PER_SCAN * CHUNK_SIZE].encode(
                "utf-32-le", "surrogatepass"
            )
            counts, state = self._transducer.scan(
                np.frombuffer(symbols, "<i4").reshape(-1, CHUNK_SIZE), state
            )
            totals.append(totals[-1][-1] + counts)
        return np.diff(np.concatenate(totals)[n_chunks.cumsum()], prepend=0)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, max_states: int = 500_000
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens that the tokenizer's own library produces for each text.

    A ``.model`` file is read as ``sentencepiece`` BPE, which treats special token strings as plain text. Any other
    file is read as ``tokenizers`` byte-level BPE, which counts each as one token. No BOS or EOS token is added.

    Null and empty texts have zero tokens, long texts are not truncated, and invalid UTF-8 is read as U+FFFD.
    Rows are processed independently without a shuffle, so duplicates are preserved and empty input gives empty
    output. Only the text column is read, and an existing ``n_tokens`` column is overwritten.

    ``max_states`` bounds Python worker memory, at about 400 bytes per state, and does not affect the counts.
    """
    is_sentencepiece = Path(tokenizer_file).suffix == ".model"
    content = (read_piece_bpe if is_sentencepiece else read_byte_level_bpe)(
        tokenizer_file
    )
    get_counter = cache_per_worker(
        documents.sparkSession, TokenCounter, content, max_states, is_sentencepiece
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts.to_pylist()))

    text = F.make_valid_utf8(text_or_empty())
    return documents.withColumn(
        "n_tokens", map_texts(count_batch, "bigint", text, chunk_bytes=2**23)
    )
