"""Contract ABI argument types and their mapping to Spark types."""

from __future__ import annotations

import string
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column

from hexloom.functions.arrow import map_distinct
from hexloom.functions.recursion import to_any_depth
from hexloom.functions.text import WORD_DIGITS

# Maximum integer width, in hex digits, that always fits in decimal(38,0): 120 bits.
DECIMAL_DIGITS = 30


class AbiType(NamedTuple):
    """Layout of an ABI type in an encoded payload. All sizes are in hex digits."""

    form: str  # hex, bool, uint, int, bytes, string, array or tuple
    digits: int = WORD_DIGITS  # width of an elementary value within its word
    padding: int = 0  # left padding before the value within its word
    dynamic: bool = (
        False  # whether the value is stored in the tail, with an offset in the head
    )
    inline: int = WORD_DIGITS  # head size within the enclosing tuple
    members: tuple[
        AbiType, ...
    ] = ()  # a tuple's components, or an array's element type
    length: int | None = None  # element count of a fixed-size array


ELEMENTARY_TYPES = {
    "address": AbiType("hex", digits=40, padding=24),
    "function": AbiType("hex", digits=48),
    "bool": AbiType("bool"),
    "bytes": AbiType("bytes", dynamic=True),
    "string": AbiType("string", dynamic=True),
    **{f"bytes{size}": AbiType("hex", digits=2 * size) for size in range(1, 33)},
    **{
        f"{form}{8 * size}": AbiType(
            form, digits=2 * size, padding=WORD_DIGITS - 2 * size
        )
        for form in ("uint", "int")
        for size in range(1, 33)
    },
}


def make_tuple_type(members: list[AbiType]) -> AbiType:
    """Build a tuple type from the given component types."""
    is_dynamic = any(member.dynamic for member in members)
    head_size = WORD_DIGITS if is_dynamic else sum(member.inline for member in members)
    return AbiType(
        "tuple", dynamic=is_dynamic, inline=head_size, members=tuple(members)
    )


def _make_array_type(element_type: AbiType, length: int | None) -> AbiType:
    is_dynamic = length is None or element_type.dynamic
    head_size = WORD_DIGITS if is_dynamic else length * element_type.inline
    return AbiType(
        "array",
        dynamic=is_dynamic,
        inline=head_size,
        members=(element_type,),
        length=length,
    )


def _split_components(text: str) -> list[str]:
    components, depth = [], 0
    for part in text.split(",") if text else []:
        if depth:
            components[-1] += "," + part
        else:
            components.append(part)
        depth += part.count("(") - part.count(")")
    return components


def abi_type(canonical: str) -> AbiType:
    """Parse a canonical type name such as ``uint8`` or ``(address,bytes)[2]``."""
    if canonical in ELEMENTARY_TYPES:
        return ELEMENTARY_TYPES[canonical]
    element, _, length = canonical[:-1].rpartition("[")
    if canonical.endswith("]") and not length.strip(string.digits):
        # Unlike int, Decimal has no limit on the number of digits it parses.
        return _make_array_type(
            abi_type(element), int(Decimal(length)) if length else None
        )
    if canonical.startswith("(") and canonical.endswith(")"):
        return make_tuple_type(
            [abi_type(component) for component in _split_components(canonical[1:-1])]
        )
    raise ValueError(f"not a canonical ABI type: {canonical!r}")


def as_topic(declared: AbiType) -> AbiType:
    """Return the log topic type of an indexed input. Dynamic types, arrays and tuples are stored as a hash."""
    is_hashed = declared.dynamic or declared.form in ("array", "tuple")
    return ELEMENTARY_TYPES["bytes32"] if is_hashed else declared


def spark_type(declared: AbiType) -> str:
    """Return the narrowest lossless Spark type for an ABI type. Wide integers map to decimal strings."""
    if declared.form == "array":
        return f"array<{spark_type(declared.members[0])}>"
    if declared.form == "tuple":
        fields = [
            f"_{i}:{spark_type(member)}" for i, member in enumerate(declared.members)
        ]
        return f"struct<{','.join(fields)}>"
    if declared.form in ("uint", "int") and declared.digits <= DECIMAL_DIGITS:
        bits_with_sign = 4 * declared.digits + (declared.form == "uint")
        return "bigint" if bits_with_sign <= 64 else "decimal(38,0)"
    return "boolean" if declared.form == "bool" else "string"


@to_any_depth
def _column_types(canonicals: list[str]) -> list[tuple[str, str]]:
    return [
        (spark_type(declared), spark_type(as_topic(declared)))
        for declared in map(abi_type, canonicals)
    ]


def column_types(canonical: Column) -> Column:
    """Map a column of canonical type names to the Spark types of a ``plain`` and an ``indexed`` input."""
    return map_distinct(_column_types, canonical, "struct<plain:string,indexed:string>")
