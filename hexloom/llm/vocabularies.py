"""Load public tokenizer files. They are read on the driver and sent to the executors as bytes."""

import json
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Byte-level BPE maps printable bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def entry_bytes(entry: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return entry.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")


def read_byte_level_bpe(path: str) -> bytes:
    """Read a ``tokenizers`` file. Raises ``ValueError`` unless it is GPT-2-style byte-level BPE."""
    content = Path(path).read_bytes()
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        and all(
            chr(code) in model["vocab"]
            for code in [*_PRINTABLE_BYTES, *_NON_PRINTABLE_BYTE_MAP]
        )
        and all(
            token["special"] and not any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            f"{path} is no byte-level BPE tokenizer with the standard split and without normalisation"
        )
    return content
