"""Split a chunk of texts into dictionary-encoded words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from hexloom.llm.batches import lengths_to_offsets

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())


class Words(NamedTuple):
    """Dictionary-encoded words. ``ids[offsets[i]:offsets[i + 1]]`` holds the vocabulary indices for text ``i``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Unlike word IDs, hashes are stable across chunks."""
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Lowercase A-Z and split non-null texts on runs of ASCII separators. A space is always a separator."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    contents = texts.cast(pa.large_binary()).to_pylist()
    text_bytes = np.frombuffer(
        b" ".join([b"", *contents, b""]).translate(translation_table), np.uint8
    )
    in_word = text_bytes != ord(" ")
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(text_bytes[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(content) + 1 for content in contents])
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_starts),
    )
