"""SQL expressions that validate a payload's structure and read individual ABI words.

A *body* is a hex string cast to binary, since Spark slices binary in constant time but strings in
linear time. Positions are 1-based character indexes.
"""

from hexloom.functions.text import (
    HEX_DIGIT,
    MAX_VALUE_BYTES,
    SELECTOR_LENGTH,
    TOPIC_LENGTH,
    WORD_DIGITS,
)

# Position of the first argument in a log's data and in a call's input.
DATA_START = len("0x") + 1
INPUT_START = SELECTOR_LENGTH + 1

# Distance between consecutive log topics, and position of the first indexed argument.
TOPIC_STRIDE = TOPIC_LENGTH + len(",")
TOPICS_START = TOPIC_STRIDE + DATA_START

# Even an empty array or struct takes 16 bytes of a Spark row.
MAX_VALUES_PER_ROW = MAX_VALUE_BYTES // 16

Position = int | str


def size_literal(size: int) -> str:
    """Format a declared size as a bigint literal, capped because Spark strings are always under 2**31 bytes."""
    return f"{min(size, 2**31 - 1)}L"


def topics_length(indexed_count: Position) -> str:
    """Return the length of an event hash followed by ``indexed_count`` topics."""
    return f"({TOPIC_LENGTH} + {TOPIC_STRIDE} * {indexed_count})"


def has_topics(topics: str, indexed_count: Position) -> str:
    """Check that exactly ``indexed_count`` well-formed topics follow the first, which must be validated separately."""
    indexed_topics = f"string(substr(binary({topics}), {TOPIC_LENGTH + 1}))"
    return rf"""(octet_length({topics}) = {topics_length(indexed_count)}
        AND {indexed_topics} RLIKE r'^(?:,0x{HEX_DIGIT}{{{WORD_DIGITS}}})*+\z')"""


def binary_slice_at(body: str, at: Position, count: Position) -> str:
    """Read ``count`` hex digits from the body as binary."""
    return f"substr({body}, {at}, {count})"


def hex_digits_at(body: str, at: Position, count: Position) -> str:
    """Read ``count`` hex digits from the body as a string."""
    return f"string({binary_slice_at(body, at, count)})"


def has_digits(body: str, at: Position, count: Position) -> str:
    """Check that the body has at least ``count`` digits starting at position ``at``."""
    return f"({at} + {count} - 1 <= length({body}))"


def count_at(body: str, at: Position) -> str:
    """Read a word as an unsigned integer, or null if it is missing or exceeds 32 bits."""
    padding = WORD_DIGITS - 8
    is_uint32 = f"{has_digits(body, at, WORD_DIGITS)} AND {hex_digits_at(body, at, padding)} = repeat('0', {padding})"
    return f"IF({is_uint32}, try_cast(conv({hex_digits_at(body, f'{at} + {padding}', 8)}, 16, 10) AS BIGINT), NULL)"


def size_at(body: str, at: Position) -> str:
    """Read a word as an offset, a length, or a count of elements with non-zero width.

    A missing or oversized word evaluates to the body's length. This fails every bounds check and
    prevents a malicious payload from overflowing position arithmetic.
    """
    return f"least({count_at(body, at)}, length({body}))"


def resolve_offset(body: str, start: Position, at: Position) -> str:
    """Convert the offset at ``at``, relative to the tuple at ``start``, to an absolute position."""
    return f"({start} + 2 * {size_at(body, at)})"


def content_in_bounds(body: str, at: Position) -> str:
    """Check that the body contains the length word and full content of a ``bytes`` or ``string`` value."""
    return has_digits(body, at, f"{WORD_DIGITS} + 2 * {size_at(body, at)}")


def bytes_content_at(body: str, at: Position) -> str:
    """Read the hex digits of the ``bytes`` value whose length word is at position ``at``."""
    return hex_digits_at(body, f"{at} + {WORD_DIGITS}", f"2 * {size_at(body, at)}")


def text_at(body: str, at: Position) -> str:
    """Decode the ``string`` whose length word is at position ``at``, replacing invalid UTF-8 with U+FFFD."""
    return f"make_valid_utf8(string(unhex({bytes_content_at(body, at)})))"


def bool_at(body: str, at: Position) -> str:
    """Decode a word as a ``bool``, treating any non-zero value as true."""
    return f"({hex_digits_at(body, at, WORD_DIGITS)} != repeat('0', {WORD_DIGITS}))"
