"""SQL expressions for hex strings, identifiers and JSON strings."""

import json
import string

# Characters are enumerated because the JVM matches this faster than a character class with ranges.
HEX_DIGIT = "[0123456789abcdef]"

WORD_DIGITS = 64
TOPIC_LENGTH = len("0x") + WORD_DIGITS
SELECTOR_LENGTH = len("0x") + 8

# Spark stores a row in a single Java array of under 2 GiB. This leaves room for the other columns.
MAX_VALUE_BYTES = 2**31 - 2**20

_CONTROL_ESCAPES = " ".join(json.dumps(chr(code))[1:-1] for code in range(32))


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def string_literal(text: str) -> str:
    """Build a SQL string literal, hex-encoding non-alphanumeric text to prevent SQL injection."""
    return f"'{text}'" if text.isalnum() else f"string(X'{text.encode().hex()}')"


def is_hex(text: str) -> str:
    """Check that the text is ``0x`` followed by pairs of lowercase hex digits; false for null."""
    return rf"coalesce(octet_length({text}) % 2 = 0 AND {text} RLIKE r'^0x{HEX_DIGIT}*\z', false)"


def first_topic(topics: str) -> str:
    """Extract the event hash from a log's comma-separated topics."""
    return f"substr({topics}, 1, {TOPIC_LENGTH})"


def selector(call_input: str) -> str:
    """Extract the function selector from a call's input."""
    return f"substr({call_input}, 1, {SELECTOR_LENGTH})"


def has_event_hash(topics: str) -> str:
    """Check that a log's topics start with a well-formed event hash."""
    return f"{topics} RLIKE '^0x{HEX_DIGIT}{{{WORD_DIGITS}}}'"


def has_selector(call_input: str) -> str:
    """Check that a call's input starts with a well-formed function selector."""
    return f"{selector(call_input)} RLIKE '^0x{HEX_DIGIT}{{8}}'"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters only, matching how a warehouse normalizes unquoted identifiers."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def json_string(text: str) -> str:
    """Quote text as a JSON string, using only the required escapes, written in lowercase hex."""
    escaped = rf"""aggregate(
        array_distinct(regexp_extract_all(plain, r'[\x00-\x1f]', 0)),
        replace(replace(plain, '\\', '\\\\'), '"', '\\"'),
        (so_far, control) ->
            replace(so_far, control, split(r'{_CONTROL_ESCAPES}', ' ')[ascii(control)]))"""
    return let("plain", text, f"""concat('"', {escaped}, '"')""")
