"""Decode arguments whose ABI definition varies by row.

A *layout* is a struct that records the position and encoding of each argument in a payload. It is
computed once per distinct definition and joined to the rows, so a single query plan can decode any
number of definitions. Positions are relative to a call's input, or to a log's topics concatenated
with its data.
"""

import json
from itertools import count

from pyspark.sql import Column

from hexloom.functions import payloads
from hexloom.functions.abi_types import abi_type, as_topic
from hexloom.functions.arrow import map_distinct
from hexloom.functions.payloads import (
    DATA_START,
    INPUT_START,
    TOPIC_STRIDE,
    TOPICS_START,
)
from hexloom.functions.recursion import to_any_depth
from hexloom.functions.text import TOPIC_LENGTH, WORD_DIGITS, json_string, let
from hexloom.functions.wide_integers import integer_text

# Each slot describes one input: its JSON key, encoding, index in the payload tuple (null for a topic)
# and digit position. ``nested`` is the payload's ABI type if it contains an array or tuple.
_LAYOUT_SCHEMA = """struct<
    indexed_count: int, start: int, has_content: boolean, nested: string,
    slots: array<struct<key: string, form: string, digits: int, place: int, at: int>>>"""


@to_any_depth
def _build_layout(inputs: list[dict], is_event: bool) -> dict:
    non_indexed_types = [arg["type"] for arg in inputs if not arg["indexed"]]
    indexed_count = len(inputs) - len(non_indexed_types)
    start = (
        TOPIC_LENGTH + TOPIC_STRIDE * indexed_count + DATA_START
        if is_event
        else INPUT_START
    )

    slots = []
    topic_starts = count(TOPICS_START, TOPIC_STRIDE)
    tuple_indexes = count()
    for arg in inputs:
        arg_type = abi_type(arg["type"])
        if arg["indexed"]:
            arg_type = as_topic(arg_type)
            tuple_index = None
            word_start = next(topic_starts)
        else:
            tuple_index = next(tuple_indexes)
            word_start = start + WORD_DIGITS * tuple_index
        key = json.dumps(arg["name"], ensure_ascii=False) + ":"
        slots.append(
            (
                key,
                arg_type.form,
                arg_type.digits,
                tuple_index,
                word_start + arg_type.padding,
            )
        )

    forms = {form for _, form, *_ in slots}
    return {
        "indexed_count": indexed_count,
        "start": start,
        "has_content": bool(forms & {"bytes", "string"}),
        "nested": (
            f"({','.join(non_indexed_types)})" if forms & {"array", "tuple"} else None
        ),
        "slots": slots,
    }


def compute_layout(inputs_json: Column, is_event: bool) -> Column:
    """Compute a definition's layout from its JSON-encoded inputs."""

    def build_layouts(documents: list[str]) -> list[dict]:
        return [_build_layout(json.loads(document), is_event) for document in documents]

    return map_distinct(build_layouts, inputs_json, _LAYOUT_SCHEMA)


def _content_position(body: str) -> str:
    return payloads.resolve_offset(body, "layout.start", "slot.at")


def flat_args_in_bounds(body: str) -> str:
    """Check that every argument is within the body, for a ``layout`` without arrays or tuples."""
    head_digits = f"{WORD_DIGITS} * (size(layout.slots) - layout.indexed_count)"
    slot_check = let(
        "here", _content_position(body), payloads.content_in_bounds(body, "here")
    )
    content_check = f"forall(layout.slots, slot -> slot.form NOT IN ('bytes', 'string') OR {slot_check})"
    return f"({payloads.has_digits(body, 'layout.start', head_digits)} AND (NOT layout.has_content OR {content_check}))"


def json_members_expr(body: str, nested_values: str) -> str:
    """Build an array with one ``"name":value`` string per argument of ``layout``.

    ``nested_values`` holds the payload's values if the layout has an array or tuple, and is null otherwise.
    """
    digits = payloads.binary_slice_at(body, "slot.at", "slot.digits")
    content = f"""IF(slot.form = 'bytes',
        concat('"0x', {payloads.bytes_content_at(body, "here")}, '"'),
        {json_string(payloads.text_at(body, "here"))})"""
    return f"""transform(layout.slots, slot -> CASE
        WHEN {nested_values} IS NOT NULL AND slot.place IS NOT NULL
            THEN concat(slot.key, {nested_values}[slot.place])
        WHEN slot.form = 'hex' THEN concat(slot.key, '"0x', string({digits}), '"')
        WHEN slot.form = 'uint' OR slot.form = 'int'
            THEN concat(slot.key, '"', {integer_text(digits, signed="slot.form = 'int'")}, '"')
        WHEN slot.form = 'bool' THEN concat(slot.key, string({payloads.bool_at(body, "slot.at")}))
        ELSE concat(slot.key, {let("here", _content_position(body), content)}) END)"""
