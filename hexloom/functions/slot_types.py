"""Flatten an ABI definition into the widest type of each topic and inline word."""

from itertools import cycle, islice

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexloom.functions.abi_types import ELEMENTARY_TYPES, AbiType, abi_type, as_topic
from hexloom.functions.arrow import map_distinct
from hexloom.functions.recursion import to_any_depth
from hexloom.functions.text import WORD_DIGITS

# Fallback type that preserves the raw value of any word.
OPAQUE_TYPE = "bytes32"

_WIDEST_TYPES = {
    "uint": "uint256",
    "int": "int256",
    "bool": "bool",
    "bytes": "bytes",
    "string": "string",
}


def _inline_word_types(declared: AbiType, limit: int) -> list[str]:
    """Return the types of the first ``limit`` inline words. A fixed array can declare more than any payload holds."""
    if not declared.inline:
        return []
    if declared.members and not declared.dynamic:
        member_types = [
            word_type
            for member in declared.members
            for word_type in _inline_word_types(member, limit)
        ]
        return list(
            islice(cycle(member_types), min(limit, declared.inline // WORD_DIGITS))
        )
    if declared.form == "array" and as_topic(*declared.members) is declared.members[0]:
        return [f"{_inline_word_types(*declared.members, 1)[0]}[]"]
    return [
        (
            "address"
            if declared == ELEMENTARY_TYPES["address"]
            else _WIDEST_TYPES.get(declared.form, OPAQUE_TYPE)
        )
    ]


@to_any_depth
def _slot_types(requests: list[str]) -> list[list[str]]:
    def resolve_request(limit: str, canonical: str) -> list[str]:
        indexed, non_indexed = abi_type(canonical).members
        arg_types = [*map(as_topic, indexed.members), *non_indexed.members]
        return [
            word_type
            for arg in arg_types
            for word_type in _inline_word_types(arg, int(limit))
        ][: int(limit)]

    return [resolve_request(*request.split()) for request in requests]


def slot_types(canonical: Column, count: Column) -> Column:
    """Return the first ``count`` slot types of a definition given as ``((indexed types),(non-indexed types))``."""
    return map_distinct(
        _slot_types,
        F.concat(count.cast("string"), F.lit(" "), canonical),
        "array<string>",
    )
