"""Pure-Python reference implementation of Contract ABI hashing, encoding, decoding and validation."""

import json
import re
from functools import cache

HEX_PATTERN = re.compile(r"0x(?:[0-9a-f]{2})*")
TOPIC_PATTERN = re.compile(r"0x[0-9a-f]{64}")
SELECTOR_PATTERN = re.compile(r"0x[0-9a-f]{8}")

BASE_TYPES = (
    {"address", "bool", "string", "bytes", "function", "tuple"}
    | {f"bytes{n}" for n in range(1, 33)}
    | {f"{sign}int{n}" for sign in ("", "u") for n in range(8, 257, 8)}
)


@cache
def keccak(text):
    def rotate_left(lane, shift):
        return (lane << shift % 64 | lane >> (64 - shift % 64)) % 2**64

    message = bytearray(text.encode() + b"\x01")
    message.extend(bytes(-len(message) % 136))
    message[-1] ^= 0x80
    state = {(x, y): 0 for x in range(5) for y in range(5)}
    for start in range(0, len(message), 136):
        for i in range(17):
            state[i % 5, i // 5] ^= int.from_bytes(
                message[start + 8 * i : start + 8 * i + 8], "little"
            )
        lfsr = 1
        for _ in range(24):
            parity = [
                state[x, 0] ^ state[x, 1] ^ state[x, 2] ^ state[x, 3] ^ state[x, 4]
                for x in range(5)
            ]
            state = {
                (x, y): lane ^ parity[x - 1] ^ rotate_left(parity[(x + 1) % 5], 1)
                for (x, y), lane in state.items()
            }
            x, y, current_lane = 1, 0, state[1, 0]
            for t in range(24):
                x, y = y, (2 * x + 3 * y) % 5
                current_lane, state[x, y] = state[x, y], rotate_left(
                    current_lane, (t + 1) * (t + 2) // 2
                )
            state = {
                (x, y): lane ^ ~state[(x + 1) % 5, y] & state[(x + 2) % 5, y]
                for (x, y), lane in state.items()
            }
            for j in range(7):
                lfsr = (lfsr << 1 ^ (lfsr >> 7) * 0x71) % 256
                state[0, 0] ^= (lfsr >> 1 & 1) << (2**j - 1)
    return "0x" + b"".join(state[x, 0].to_bytes(8, "little") for x in range(4)).hex()


def split_tuple_components(canonical):
    parts, depth, current = [], 0, ""
    for character in canonical[1:-1]:
        depth += {"(": 1, ")": -1}.get(character, 0)
        if character == "," and depth == 0:
            parts.append(current)
            current = ""
        else:
            current += character
    return [*parts, current] if current else parts


def parse_array_type(canonical):
    element_type, length = re.fullmatch(r"(.*)\[(\d*)\]", canonical).groups()
    return element_type, int(length) if length else None


def is_dynamic(canonical):
    return bool(re.search(r"string|bytes(?!\d)|\[\]", canonical))


def is_hashed(canonical):
    return is_dynamic(canonical) or canonical[-1] in ")]"


def inline_bytes(canonical):
    if is_dynamic(canonical) or canonical[-1] not in ")]":
        return 32
    if canonical.endswith(")"):
        return sum(map(inline_bytes, split_tuple_components(canonical)))
    element_type, length = parse_array_type(canonical)
    return length * inline_bytes(element_type)


def encode(types, values):
    """ABI-encode a tuple. Pass integers as ints, and addresses and byte values as 0x-prefixed hex strings."""
    head = bytearray()
    tail = bytearray()
    head_size = sum(map(inline_bytes, types))
    for canonical, value in zip(types, values, strict=True):
        if is_dynamic(canonical):
            head += (head_size + len(tail)).to_bytes(32)
            tail += _encode_value(canonical, value)
        else:
            head += _encode_value(canonical, value)
    return bytes(head + tail)


def _encode_value(canonical, value):
    if canonical.endswith("]"):
        element_type, length = parse_array_type(canonical)
        return (len(value).to_bytes(32) if length is None else b"") + encode(
            [element_type] * len(value), value
        )
    if canonical.endswith(")"):
        return encode(split_tuple_components(canonical), value)
    if canonical in ("string", "bytes"):
        content = (
            value.encode(errors="surrogateescape")
            if canonical == "string"
            else bytes.fromhex(value[2:])
        )
        return len(content).to_bytes(32) + content + bytes(-len(content) % 32)
    if isinstance(value, int):
        return (value % 2**256).to_bytes(32)
    content = bytes.fromhex(value[2:])
    return (
        content.rjust(32, b"\0") if canonical == "address" else content.ljust(32, b"\0")
    )


class MalformedPayloadError(Exception):
    pass


def _slice(data, offset, length):
    if offset + length > len(data):
        raise MalformedPayloadError("out_of_range")
    return data[offset : offset + length]


def _number(data, offset):
    return int.from_bytes(_slice(data, offset, 32))


def _decode_tuple(types, data, start):
    values, offset = [], start
    for canonical in types:
        values.append(
            _decode_value(
                canonical,
                data,
                start + _number(data, offset) if is_dynamic(canonical) else offset,
            )
        )
        offset += inline_bytes(canonical)
    return values


def _decode_value(canonical, data, offset):
    if canonical.endswith("]"):
        element_type, length = parse_array_type(canonical)
        if length is None:
            length, offset = _number(data, offset), offset + 32
        return _decode_tuple((element_type for _ in range(length)), data, offset)
    if canonical.endswith(")"):
        return _decode_tuple(split_tuple_components(canonical), data, offset)
    if canonical in ("string", "bytes"):
        content = _slice(data, offset + 32, _number(data, offset))
        return (
            content.decode(errors="replace")
            if canonical == "string"
            else "0x" + content.hex()
        )
    if canonical == "bool":
        return _number(data, offset) != 0
    if "int" in canonical:
        bits = int(canonical.partition("int")[2])
        value = _number(data, offset) % 2**bits
        return (
            value - 2**bits
            if canonical.startswith("int") and value >= 2 ** (bits - 1)
            else value
        )
    word = _slice(data, offset, 32)
    size = 24 if canonical == "function" else None
    return (
        "0x"
        + (
            word[12:] if canonical == "address" else word[: size or int(canonical[5:])]
        ).hex()
    )


def _parse_hex_payload(text):
    if text is None or not HEX_PATTERN.fullmatch(text):
        raise MalformedPayloadError("bad_hex")
    return bytes.fromhex(text[2:])


def decode_log(inputs, topics, data):
    """Decode a log's ``(name, type, indexed)`` inputs. Return ``(values, None)``, or ``(None, error)`` if malformed."""
    topics = topics.split(",")
    if len(topics) != 1 + sum(indexed for *_, indexed in inputs) or not all(
        map(TOPIC_PATTERN.fullmatch, topics)
    ):
        return None, "bad_topics"
    try:
        data_values = _decode_tuple(
            [canonical for _, canonical, indexed in inputs if not indexed],
            _parse_hex_payload(data),
            0,
        )
    except MalformedPayloadError as error:
        return None, str(error)
    values = []
    for _, canonical, indexed in inputs:
        if indexed:
            topic = topics.pop(1)
            values.append(
                topic
                if is_hashed(canonical)
                else _decode_value(canonical, _parse_hex_payload(topic), 0)
            )
        else:
            values.append(data_values.pop(0))
    return values, None


def decode_call(inputs, text):
    try:
        return (
            _decode_tuple(
                [canonical for _, canonical, _ in inputs],
                _parse_hex_payload(text)[4:],
                0,
            ),
            None,
        )
    except MalformedPayloadError as error:
        return None, str(error)


def to_json(value):
    if isinstance(value, list):
        return "[" + ",".join(map(to_json, value)) + "]"
    return json.dumps(str(value) if type(value) is int else value, ensure_ascii=False)


def args_json(inputs, values):
    if values is None:
        return None
    return (
        "{"
        + ",".join(
            f"{to_json(name)}:{to_json(value)}"
            for (name, *_), value in zip(inputs, values)
        )
        + "}"
    )


def column_type(canonical):
    if canonical.endswith("]"):
        return f"array<{column_type(parse_array_type(canonical)[0])}>"
    if canonical.endswith(")"):
        return (
            "struct<"
            + ",".join(
                f"_{i}:{column_type(part)}"
                for i, part in enumerate(split_tuple_components(canonical))
            )
            + ">"
        )
    if "int" in canonical and (bits := int(canonical.partition("int")[2])) <= 120:
        return (
            "bigint"
            if bits <= (56 if canonical.startswith("u") else 64)
            else "decimal(38,0)"
        )
    return "boolean" if canonical == "bool" else "string"


def canonical_type(argument):
    if not argument["type"].startswith("tuple"):
        return argument["type"]
    return (
        "("
        + ",".join(map(canonical_type, argument.get("components") or []))
        + ")"
        + argument["type"][5:]
    )


def _has_types(record, **types):
    return type(record) is dict and all(
        type(record.get(name)) in (expected, type(None))
        for name, expected in types.items()
    )


def get_rejection_reason(address, abi):
    """Return the rejection reason for an (address, ABI) registry pair, or None if it is valid."""
    if address is None:
        return "no_address"
    try:
        entries = json.loads(abi, parse_constant=int)
    except (TypeError, ValueError, RecursionError):
        return "bad_json"
    field_types = {"type": str, "name": str, "inputs": list, "outputs": list}
    if type(entries) is not list or not all(
        _has_types(entry, **field_types) for entry in entries
    ):
        return "bad_json"
    arguments = [
        arg
        for entry in entries
        for field in ("inputs", "outputs")
        for arg in entry.get(field) or []
    ]
    for argument in arguments:
        if not _has_types(argument, name=str, type=str, indexed=bool, components=list):
            return "bad_json"
        arguments += argument.get("components") or []
    if any(
        e.get("type")
        not in ("function", "event", "constructor", "fallback", "receive", "error")
        for e in entries
    ):
        return "bad_entry"
    if any(
        re.sub(r"(\[[0-9]*\])*\Z", "", arg.get("type") or "") not in BASE_TYPES
        for arg in arguments
    ):
        return "bad_argument"
    return None
