"""Keccak-256, the hash used for event topics and function selectors.

Neither Spark nor ``hashlib`` provides it: SHA3-256 uses the same permutation with different padding.
The permutation follows FIPS 202 and is vectorized over a batch, with one NumPy column per message.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import Column

from hexloom.functions.arrow import map_distinct

_RATE_BYTES = 136
_KECCAK_PADDING = 0x01


def _build_iota_constants() -> np.ndarray:
    constants, lfsr = [0] * 24, 1
    for round_index in range(24):
        for power in range(7):
            constants[round_index] |= (lfsr & 1) << (2**power - 1)
            lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
    return np.array(constants, np.uint64)


def _build_rho_rotations() -> np.ndarray:
    rotations, x, y = [0] * 25, 1, 0
    for step in range(24):
        rotations[x + 5 * y] = (step + 1) * (step + 2) // 2 % 64
        x, y = y, (2 * x + 3 * y) % 5
    return np.array(rotations, np.uint64)[:, None]


_IOTA = _build_iota_constants()
_RHO = _build_rho_rotations()
_PI = [(x + 3 * y) % 5 + 5 * x for y in range(5) for x in range(5)]


def _rotate(lanes: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
    return (lanes << bits) | (lanes >> ((64 - bits) % 64))


def _permute(lanes: np.ndarray) -> np.ndarray:
    for round_constant in _IOTA:
        planes = lanes.reshape(5, 5, -1)
        parity = np.bitwise_xor.reduce(planes)
        planes = planes ^ np.roll(parity, 1, 0) ^ _rotate(np.roll(parity, -1, 0), 1)
        planes = _rotate(planes.reshape(25, -1), _RHO)[_PI].reshape(5, 5, -1)
        lanes = (planes ^ (~np.roll(planes, -1, 1) & np.roll(planes, -2, 1))).reshape(
            25, -1
        )
        lanes[0] ^= round_constant
    return lanes


def keccak_digests(texts: list[str], padding: int = _KECCAK_PADDING) -> list[str]:
    """Return the digest of each string's UTF-8 bytes, as ``0x`` followed by 64 hex digits."""
    messages_by_block_count = defaultdict(dict)
    for text in texts:
        message = bytearray(text.encode()) + bytes([padding])
        message += bytes(-len(message) % _RATE_BYTES)
        message[-1] |= 0x80
        messages_by_block_count[len(message) // _RATE_BYTES][text] = message

    digests = {}
    for block_count, messages in messages_by_block_count.items():
        words = np.frombuffer(b"".join(messages.values()), "<u8")
        lanes = np.zeros((25, len(messages)), np.uint64)
        for block in words.reshape(len(messages), block_count, -1).transpose(1, 2, 0):
            lanes[: len(block)] ^= block
            lanes = _permute(lanes)
        for text, digest in zip(messages, lanes[:4].T.astype("<u8")):
            digests[text] = "0x" + digest.tobytes().hex()
    return [digests[text] for text in texts]


def keccak(column: Column) -> Column:
    """Return the Keccak-256 hash of a string column, as ``0x`` followed by 64 hex digits."""
    return map_distinct(keccak_digests, column, "string")
