"""Decode types nested hundreds of levels deep, using built-in expressions of constant depth.

Spark's analyzer fails at about a dozen nested lambdas, so the type is flattened into a node table and the
value is expanded one level per iteration. It starts as a list with one *item*, and each iteration replaces every
array or tuple with its children enclosed in brackets. The final list forms JSON, which Spark parses into the type.
"""

from collections.abc import Iterator
from itertools import accumulate

from hexloom.functions import payloads
from hexloom.functions.abi_types import AbiType, spark_type
from hexloom.functions.payloads import MAX_VALUES_PER_ROW, Position, size_literal
from hexloom.functions.text import WORD_DIGITS, json_string, let
from hexloom.functions.wide_integers import integer_text

# Up to this depth, one lambda per level is faster.
_MAX_SHALLOW_DEPTH = 4

# Arrays this deep are known to work. Spark can plan twice this depth, but reading the values can crash the executor.
MAX_TYPED_DEPTH = 450

_NODE_EXPR = "nodes[item.node]"
_CHILD_EXPR = f"{_NODE_EXPR}.first_child + IF({_NODE_EXPR}.form = 'tuple', nth, 0)"


def _iter_type_levels(declared: AbiType) -> Iterator[list[AbiType]]:
    level = [declared]
    while level:
        yield level
        level = [member for parent in level for member in parent.members]


def is_deeply_nested(declared: AbiType) -> bool:
    """Return whether a type is too deeply nested for an expression with one lambda per level."""
    return len(list(_iter_type_levels(declared))) - 1 > _MAX_SHALLOW_DEPTH


def _type_nodes_expr(declared: AbiType) -> str:
    """Build the node table in breadth-first order from node 1, so siblings are adjacent. Node 0 represents a bracket."""
    node_structs, offsets = [], [0, 0]
    for node in [
        AbiType("bracket"),
        *(node for level in _iter_type_levels(declared) for node in level),
    ]:
        *member_offsets, head_size = accumulate(
            (member.inline for member in node.members), initial=0
        )
        is_array = node.form == "array"
        child_count = node.length if is_array else len(node.members)
        fields = {
            "form": f"'{node.form}'",
            "digits": node.digits,
            "padding": node.padding,
            "is_dynamic": node.dynamic,
            "is_text": not node.members and spark_type(node) == "string",
            "slot": size_literal(offsets[len(node_structs)]),
            "first_child": len(offsets),
            "n_children": (
                "bigint(NULL)" if child_count is None else size_literal(child_count)
            ),
            "stride": size_literal(head_size if is_array else 0),
            "heads": size_literal(0 if is_array else head_size),
        }
        node_structs.append(
            f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
        )
        offsets += member_offsets
    return f"array({', '.join(node_structs)})"


def _item_struct_expr(prefix: str, node_index: str, position: Position) -> str:
    return (
        f"named_struct('before', {prefix}, 'node', {node_index}, 'place', {position})"
    )


def _build_json_expr(
    declared: AbiType, root: Position, children_expr: str, leaf_expr: str
) -> str:
    """Build the JSON for the value at ``root``; null if ``children_expr`` or ``leaf_expr`` is null for any ``item``."""
    depth = len(list(_iter_type_levels(declared))) - 1
    if depth > MAX_TYPED_DEPTH:
        raise RecursionError(
            f"a typed column can have {MAX_TYPED_DEPTH} levels, not {depth}; read args_json instead"
        )

    def if_tuple(then_expr: str, else_expr: str) -> str:
        return f"IF({_NODE_EXPR}.form = 'tuple', {then_expr}, {else_expr})"

    json_key = if_tuple("""concat('"_', string(nth), '":')""", "''")
    open_bracket = _item_struct_expr(
        f"""concat(item.before, {if_tuple("'{'", "'['")})""", "0", "item.place"
    )
    child_item = _item_struct_expr(
        f"concat(IF(nth = 0, '', ','), {json_key})", _CHILD_EXPR, "place"
    )
    close_bracket = _item_struct_expr(if_tuple("'}'", "']'"), "0", "item.place")
    items = f"""aggregate(
        sequence(1, {depth + 1}),
        array({_item_struct_expr("''", "1", root)}),
        (items, level) -> flatten(transform(items, item -> IF(
            {_NODE_EXPR}.form IN ('array', 'tuple'),
            concat(array({open_bracket}), transform({children_expr}, (place, nth) -> {child_item}), array({close_bracket})),
            array(item)))))"""
    fragments = f"transform({items}, item -> IF(item.node = 0, item.before, concat(item.before, {leaf_expr})))"
    json_expr = "IF(exists(texts, one -> one IS NULL), NULL, array_join(texts, ''))"
    return let("texts", let("nodes", _type_nodes_expr(declared), fragments), json_expr)


def decode_json_at(declared: AbiType, payload: str, position: Position) -> str:
    """Decode the array or tuple at ``position`` to JSON for ``parsed``; null if out of bounds or too large for a row."""
    start = f"(item.place + IF({_NODE_EXPR}.n_children IS NULL, {WORD_DIGITS}, 0))"
    child_count = (
        f"coalesce({_NODE_EXPR}.n_children, {payloads.count_at(payload, 'item.place')})"
    )
    head_size = f"{child_count} * {_NODE_EXPR}.stride + {_NODE_EXPR}.heads"
    slot = f"({start} + nth * {_NODE_EXPR}.stride + nodes[{_CHILD_EXPR}].slot)"
    children_expr = f"""CASE
        WHEN {child_count} > {MAX_VALUES_PER_ROW} THEN NULL
        WHEN {head_size} = 0 OR {payloads.has_digits(payload, start, head_size)} THEN transform(
            array_repeat(0, int({child_count})),
            (unused, nth) -> IF(nodes[{_CHILD_EXPR}].is_dynamic, {payloads.resolve_offset(payload, start, slot)}, {slot})) END"""

    digits = payloads.binary_slice_at(
        payload, f"item.place + {_NODE_EXPR}.padding", f"{_NODE_EXPR}.digits"
    )
    quote = f"""IF({_NODE_EXPR}.is_text, '"', '')"""
    leaf_expr = f"""CASE
        WHEN {_NODE_EXPR}.form = 'hex' THEN concat('"0x', string({digits}), '"')
        WHEN {_NODE_EXPR}.form = 'bool' THEN string({payloads.bool_at(payload, "item.place")})
        WHEN NOT {_NODE_EXPR}.is_dynamic THEN concat({quote}, {integer_text(digits, f"{_NODE_EXPR}.form = 'int'")}, {quote})
        WHEN NOT {payloads.content_in_bounds(payload, "item.place")} THEN NULL
        WHEN {_NODE_EXPR}.form = 'bytes' THEN concat('"0x', {payloads.bytes_content_at(payload, "item.place")}, '"')
        ELSE {json_string(payloads.text_at(payload, "item.place"))} END"""
    return _build_json_expr(declared, f"bigint({position})", children_expr, leaf_expr)


def json_from_text(declared: AbiType, text: str) -> str:
    """Convert bulk-decoded text, where tuples are lists and all numbers are quoted, to JSON for ``parsed``."""
    leaf_expr = f"IF({_NODE_EXPR}.is_text, {json_string('item.place')}, item.place)"
    return _build_json_expr(
        declared, text, "from_json(item.place, 'array<string>')", leaf_expr
    )


def parsed(declared: AbiType, json_expr: str) -> str:
    """Parse a JSON value into the Spark type for ``declared``."""
    return (
        f"from_json(concat('[', {json_expr}, ']'), 'array<{spark_type(declared)}>')[0]"
    )
