"""Decode values whose ABI type is known at query build time, using only built-in expressions."""

from functools import partial
from itertools import accumulate

from hexloom.functions import deep_values, payloads
from hexloom.functions.abi_types import AbiType, spark_type
from hexloom.functions.payloads import MAX_VALUES_PER_ROW, Position, size_literal
from hexloom.functions.text import WORD_DIGITS, let
from hexloom.functions.wide_integers import integer_text, unsigned_text


def _count_zero_width_values(hollow: AbiType) -> int:
    """Count the arrays and structs in a value whose encoded size is zero, such as ``uint8[0][5]``."""
    if hollow.length == 0:
        return 1
    return 1 + (hollow.length or 1) * sum(map(_count_zero_width_values, hollow.members))


def _fits_in_row(static: AbiType) -> bool:
    return (
        all(map(_fits_in_row, static.members))
        if static.inline
        else _count_zero_width_values(static) <= MAX_VALUES_PER_ROW
    )


def _locate(declared: AbiType, body: str, start: Position, slot: Position) -> Position:
    return payloads.resolve_offset(body, start, slot) if declared.dynamic else slot


def _locate_members(
    declared: AbiType, body: str, at: Position
) -> list[tuple[AbiType, Position]]:
    """Return the type and position of each member of the tuple that starts at ``at``."""
    offsets = accumulate((member.inline for member in declared.members), initial=0)
    return [
        (member, _locate(member, body, at, f"({at} + {size_literal(offset)})"))
        for member, offset in zip(declared.members, offsets)
    ]


def _array_start_and_length(
    declared: AbiType, body: str, at: Position
) -> tuple[Position, str]:
    """Return the start position and count of an array's elements."""
    if declared.length is None:
        read_count = (
            payloads.size_at if declared.members[0].inline else payloads.count_at
        )
        return f"({at} + {WORD_DIGITS})", read_count(body, at)
    return at, size_literal(declared.length)


def _element_positions(declared: AbiType, body: str, at: Position) -> str:
    (element_type,) = declared.members
    start, count = _array_start_and_length(declared, body, at)
    position = _locate(
        element_type,
        body,
        start,
        f"({start} + nth * {size_literal(element_type.inline)})",
    )
    return f"transform(array_repeat(0, int({count})), (unused, nth) -> {position})"


def _integer_expr(declared: AbiType, digits: str) -> str:
    target_type = spark_type(declared)
    signed = declared.form == "int"
    if target_type == "bigint" and signed:
        left_aligned = f"bigint(conv(rpad(string({digits}), 16, '0'), 16, -10))"
        return f"shiftright({left_aligned}, {64 - 4 * declared.digits})"
    if target_type == "bigint":
        return f"bigint(conv(string({digits}), 16, 10))"
    to_decimal_text = integer_text if signed else unsigned_text
    return (
        f"CAST({to_decimal_text(digits, max_digits=declared.digits)} AS {target_type})"
    )


def _bind_position(build_expr, declared: AbiType, body: str, at: Position) -> str:
    """Bind a dynamic value's position so that its offset is resolved only once."""
    if declared.dynamic:
        return let("here", str(at), build_expr(declared, body, "here"))
    return build_expr(declared, body, at)


def _in_bounds_expr(declared: AbiType, body: str, at: Position) -> str:
    if declared.length == 0:
        return "true"
    if not declared.dynamic:
        return (
            payloads.has_digits(body, at, size_literal(declared.inline))
            if _fits_in_row(declared)
            else "false"
        )
    if deep_values.is_deeply_nested(declared):
        return f"({deep_values.decode_json_at(declared, body, at)} IS NOT NULL)"
    if declared.form == "tuple":
        head_check = payloads.has_digits(
            body, at, size_literal(sum(member.inline for member in declared.members))
        )
        tail_checks = [
            _bind_position(_in_bounds_expr, member, body, position)
            for member, position in _locate_members(declared, body, at)
            if member.dynamic or not _fits_in_row(member)
        ]
        return f"({' AND '.join([head_check, *tail_checks])})"
    if declared.form == "array":
        (element_type,) = declared.members
        start, count = _array_start_and_length(declared, body, at)
        head_check = payloads.has_digits(
            body, start, f"{count} * {size_literal(element_type.inline)}"
        )
        if not element_type.inline:
            return f"coalesce({count} <= {MAX_VALUES_PER_ROW // _count_zero_width_values(element_type)}, false)"
        if not element_type.dynamic:
            return head_check if _fits_in_row(element_type) else f"({count} = 0)"
        positions = _element_positions(declared, body, at)
        return f"IF({head_check}, forall({positions}, here -> {_in_bounds_expr(element_type, body, 'here')}), false)"
    return payloads.content_in_bounds(body, at)


def _value_expr(declared: AbiType, body: str, at: Position) -> str:
    if deep_values.is_deeply_nested(declared):
        return deep_values.parsed(
            declared, deep_values.decode_json_at(declared, body, at)
        )
    if declared.form == "tuple":
        fields = [
            f"'_{i}', {_bind_position(_value_expr, member, body, position)}"
            for i, (member, position) in enumerate(_locate_members(declared, body, at))
        ]
        return f"named_struct({', '.join(fields)})"
    if declared.form == "array":
        element_expr = _value_expr(declared.members[0], body, "here")
        return f"transform({_element_positions(declared, body, at)}, here -> {element_expr})"
    if declared.form == "string":
        return payloads.text_at(body, at)
    if declared.form == "bytes":
        return f"concat('0x', {payloads.bytes_content_at(body, at)})"
    if declared.form == "bool":
        return payloads.bool_at(body, at)
    digits = payloads.binary_slice_at(
        body, f"{at} + {declared.padding}", declared.digits
    )
    return (
        f"concat('0x', string({digits}))"
        if declared.form == "hex"
        else _integer_expr(declared, digits)
    )


def _bind_binary_body(build_expr, declared: AbiType, payload: str, at: int) -> str:
    """Cast the hex payload to binary. The cast copies the data, so dynamic and nested values bind it once."""
    if declared.dynamic or any(member.members for member in declared.members):
        return let("body", f"binary({payload})", build_expr(declared, "body", at))
    return build_expr(declared, f"binary({payload})", at)


def value_in_bounds(declared: AbiType, payload: str, at: int) -> str:
    """Check that the value at ``at`` lies entirely within the hex payload and fits in a Spark row."""
    return _bind_binary_body(_in_bounds_expr, declared, payload, at)


def typed_value_expr(declared: AbiType, payload: str, at: int) -> str:
    """Decode the value at ``at`` to its Spark type. The value must be in bounds."""
    return _bind_binary_body(_value_expr, declared, payload, at)


def typed_member_exprs(declared: AbiType, payload: str, at: int) -> list[str]:
    """Decode a tuple like ``typed_value_expr``, but return a separate expression for each member."""

    def member_expr(index: int, declared: AbiType, body: str, at: int) -> str:
        member, position = _locate_members(declared, body, at)[index]
        return _bind_position(_value_expr, member, body, position)

    return [
        _bind_binary_body(partial(member_expr, i), declared, payload, at)
        for i in range(len(declared.members))
    ]
