"""Align two tokenizations of the same text for cross-tokenizer distillation.

Tokenizer *A* is byte-level BPE and *B* is a SentencePiece model. Both always split before a word's leading
space, so each distinct word is encoded and aligned once, and the results are concatenated for each text.
"""

import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hexloom.llm.batches import to_list_array, flatten_lists, lengths_to_offsets
from hexloom.llm.frames import cache_per_worker
from hexloom.llm.link_counts import ID_BITS, LinkCounts, count_links
from hexloom.llm.vocabularies import entry_bytes, read_byte_level_bpe

_ALIGNMENT_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, groups string"
_PIECE_SPACE = "▁"
_KNOWN_WORD_BYTES = 2**22

# UTF-8 leading bytes of characters that cannot be whitespace.
_IS_WORD_START_BYTE = np.array(
    [code > 0x20 and code not in (0xC2, 0xE1, 0xE2, 0xE3) for code in range(256)]
)


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, each with a leading space, and the word count of each text."""
    contents = [
        content and b" " + content
        for content in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = lengths_to_offsets([len(content) for content in contents])
    codes = np.frombuffer(b"".join([*contents, b" "]), np.uint8)
    is_start = np.zeros(len(codes), bool)
    is_space = codes == ord(" ")
    is_start[1:-1] = ~is_space[:-2] & is_space[1:-1] & _IS_WORD_START_BYTE[codes[2:]]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(codes)],
    )
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


class _TokenizedWords:
    """The token IDs that one tokenizer produced for a batch of words."""

    def __init__(self, token_bytes: pa.Array, encoded: Sequence[list[int]]):
        id_lists = pa.array(encoded, pa.list_(pa.int64()))
        self.ids = flatten_lists(id_lists)
        self.counts = pc.list_value_length(id_lists).to_numpy()
        self._tokens = token_bytes.take(self.ids)

    def spells(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words whose tokens round-trip to the original bytes."""
        decoded = pc.binary_join(
            to_list_array(self._tokens, self.counts), pa.scalar(b"", pa.large_binary())
        )
        return pc.equal(decoded, words).to_numpy(zero_copy_only=False)

    def keep(self, word_mask: np.ndarray) -> np.ndarray:
        """Keep only the tokens of the selected words, and return their end offsets in bytes."""
        token_mask = np.repeat(word_mask, self.counts)
        self.ids, self.counts, self._tokens = (
            self.ids[token_mask],
            self.counts * word_mask,
            self._tokens.filter(token_mask),
        )
        return lengths_to_offsets(pc.binary_length(self._tokens).to_numpy())[1:]

    def listed(self, last_indices: np.ndarray) -> pa.Array:
        """Format each group's IDs as a comma-separated string, given the index of each group's last token."""
        return pc.binary_join(
            to_list_array(
                pa.array(self.ids).cast(pa.string()), np.diff(last_indices, prepend=-1)
            ),
            ",",
        )


def _load_byte_level_tokenizer(content: bytes) -> tuple[Tokenizer, pa.Array]:
    """Load the tokenizer and the bytes of each token ID. Parallelism defaults to off, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_to_token = {
        token_id: token
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    token_bytes = [
        entry_bytes(id_to_token.get(token_id, ""))
        for token_id in range(max(id_to_token) + 1)
    ]
    return tokenizer, pa.array(token_bytes, pa.large_binary())


def _load_sentencepiece_model(
    content: bytes,
) -> tuple[SentencePieceProcessor, pa.Array]:
    """Load the SentencePiece model and the bytes of each token ID."""
    model = SentencePieceProcessor(model_proto=content)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )
        for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]
    return model, pa.array(token_bytes, pa.large_binary())


class Aligner:
    """Aligns texts within one process, with an LRU cache holding a few megabytes of words."""

    def __init__(self, byte_level_bpe: bytes, sentencepiece_model: bytes):
        self._a = _load_byte_level_tokenizer(byte_level_bpe)
        self._b = _load_sentencepiece_model(sentencepiece_model)
        self._known = self._align_words(pa.array([], pa.large_binary()))

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        (tokenizer, a_bytes), (model, b_bytes), texts = (
            self._a,
            self._b,
            words.cast(pa.large_string()).to_pylist(),
        )
        a = _TokenizedWords(
            a_bytes,
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
        )
        b = _TokenizedWords(
            b_bytes, model.encode([text[1:] for text in texts], num_threads=1)
        )
        is_lossless = a.spells(words) & b.spells(words)
        _, a_last_indices, b_last_indices = np.intersect1d(
            a.keep(is_lossless), b.keep(is_lossless), True, return_indices=True
        )
        n_groups = np.diff(
            np.searchsorted(a_last_indices, lengths_to_offsets(a.counts))
        )
        groups = pc.binary_join_element_wise(
            a.listed(a_last_indices), b.listed(b_last_indices), "|"
        )
        return pa.record_batch(
            {
                "word": words,
                "is_sound": is_lossless,
                "n_a": a.counts,
                "n_b": b.counts,
                "n_groups": n_groups,
                "groups": pc.binary_join(to_list_array(groups, n_groups), ";"),
                "links": to_list_array(
                    b.ids[b_last_indices] << ID_BITS | a.ids[a_last_indices], n_groups
                ),
            }
        )

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return alignments for distinct words, computing cache misses and evicting the least recently used."""
        cache = self._known
        positions = pc.index_in(self._known["word"], words)
        is_miss = np.ones(len(words), bool)
        is_miss[positions.drop_null()] = False
        aligned = pa.concat_batches(
            [
                cache.filter(positions.is_valid()),
                self._align_words(words.filter(is_miss)),
            ]
        )
        cache = pa.concat_batches([aligned, cache.filter(positions.is_null())])
        self._known = cache[
            : np.searchsorted(
                pc.binary_length(cache["word"]).to_numpy().cumsum(), _KNOWN_WORD_BYTES
            )
        ]
        return aligned.take(
            np.argsort(np.append(positions.drop_null(), np.flatnonzero(is_miss)))
        )

    def align(self, texts: pa.Array) -> tuple[pa.RecordBatch, pa.Array]:
        """Return ``n_a``, ``n_b``, ``n_groups`` and ``groups`` for valid, non-null texts, along with their links."""
        words, n_words = _split_words(texts)
        aligned, word_ids = self._look_up(words.dictionary), words.indices.to_numpy()
        is_lossless = (
            _sums(aligned["is_sound"].to_numpy(zero_copy_only=False)[word_ids], n_words)
            == n_words
        )
        word_ids, n_words = (
            word_ids[np.repeat(is_lossless, n_words)],
            n_words * is_lossless,
        )
        results = {
            name: _sums(aligned[name].to_numpy()[word_ids], n_words)
            for name in ("n_a", "n_b", "n_groups")
        }
        results["groups"] = pc.binary_join(
            to_list_array(aligned["groups"].take(word_ids), n_words), ";"
        )
        return pa.record_batch(results), to_list_array(
            aligned["links"].take(word_ids).flatten(), results["n_groups"]
        )


def _read_sentencepiece_model(path: str) -> bytes:
    content = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=content)
    crosses_word_boundary = re.compile(f"[^{_PIECE_SPACE}]{_PIECE_SPACE}").search
    if any(map(crosses_word_boundary, model.id_to_piece(list(range(len(model)))))):
        raise ValueError(f"{path} has pieces that span two words")
    return content


def align_tokens(
    documents: DataFrame,
    bpe_path: str,
    sentencepiece_path: str,
    summarise: Callable[[str], str] = str,
) -> LinkCounts:
    """Align each text's ``n_a`` and ``n_b`` tokens into ``n_groups`` groups, and count the links between tokens.

    A encodes the text with a leading space; B adds that space itself. Special token strings are treated as plain
    text. A group ends at each shared token boundary, and the two tokens ending there form a link. ``groups`` lists
    the IDs, as in ``a1,a2|b1;a3|b2,b3``. It is four times as long as the text, so ``summarise`` may shorten it.

    A text has no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip through both
    tokenizers. Long texts are not truncated, duplicate rows are preserved and count separately, tied pairs all
    rank as best, and empty input gives empty output. Input columns named like result columns are overwritten.
    """
    serialized_models = read_byte_level_bpe(bpe_path), _read_sentencepiece_model(
        sentencepiece_path
    )
    get_aligner = cache_per_worker(documents.sparkSession, Aligner, *serialized_models)

    def align_batch(texts: pa.Array) -> tuple[pa.RecordBatch, pa.Array]:
        aligned, links = get_aligner().align(texts)
        groups = pa.array(map(summarise, aligned["groups"].to_pylist()), pa.string())
        return aligned.drop_columns("groups").append_column("groups", groups), links

    return count_links(documents, align_batch, _ALIGNMENT_SCHEMA)
