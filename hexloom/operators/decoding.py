"""Decode payloads into arguments: typed columns for a single definition, or JSON for many at once.

The payload is in ``topics`` and ``data`` for logs, and in ``input`` for calls. A payload is *malformed*
if its topics do not match the definition, it is not valid hex, or decoding would read out of bounds.
Malformed payloads never fail a job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.functions import layouts, payloads
from hexloom.functions.arrow import limit_arrow_batch_bytes
from hexloom.functions.nested_values import nested_fault, nested_values
from hexloom.functions.text import is_hex
from hexloom.functions.typed_values import (
    value_in_bounds,
    typed_member_exprs,
    typed_value_expr,
)
from hexloom.operators.definition import EVENT, Definition

_FLAT_FAULT_EXPR = f"IF({layouts.flat_args_in_bounds('_body')}, NULL, 'out_of_range')"


def _get_payload_location(kind: str) -> tuple[str, int]:
    return (
        ("data", payloads.DATA_START)
        if kind == EVENT
        else ("input", payloads.INPUT_START)
    )


def is_well_formed(definition: Definition) -> str:
    """Return a SQL predicate that checks whether a row with the definition's signature hash can be decoded."""
    payload_col, start = _get_payload_location(definition.kind)
    format_check = is_hex(payload_col)
    if definition.kind == EVENT:
        format_check = f"{payloads.has_topics('topics', len(definition.topic_types))} AND {format_check}"
    return f"IF({format_check}, {value_in_bounds(definition.payload_type, payload_col, start)}, false)"


def build_argument_exprs(definition: Definition) -> dict[str, str]:
    """Map each argument's column name to a SQL expression for its typed value. Assumes well-formed rows."""
    topic_exprs = (
        typed_value_expr(
            topic_type, "topics", payloads.TOPICS_START + index * payloads.TOPIC_STRIDE
        )
        for index, topic_type in enumerate(definition.topic_types)
    )
    payload_exprs = iter(
        typed_member_exprs(
            definition.payload_type, *_get_payload_location(definition.kind)
        )
    )
    arg_exprs = [
        next(topic_exprs if arg.indexed else payload_exprs) for arg in definition.inputs
    ]
    return dict(zip(definition.column_names, arg_exprs))


def decode_typed_arguments(
    df: DataFrame,
    definition: Definition,
    columns: Sequence[str],
    keep_malformed: bool = True,
) -> DataFrame:
    """Select ``columns`` and one typed column per argument from rows with the definition's signature hash.

    All arguments of a malformed row are null. Uses no Python UDFs, and unused arguments are never computed.
    """
    arg_exprs = build_argument_exprs(definition)
    if keep_malformed:
        df = df.selectExpr("*", f"{is_well_formed(definition)} AS _well_formed")
        arg_exprs = {
            name: f"IF(_well_formed, {expr}, NULL)" for name, expr in arg_exprs.items()
        }
    else:
        df = df.where(is_well_formed(definition))
    return df.select(
        *map(F.expr, columns),
        *(F.expr(expr).alias(name) for name, expr in arg_exprs.items()),
    )


def with_layout(definitions: DataFrame, kind: str, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from catalog rows and add the ``layout`` required by ``decode_json_arguments``."""
    layout = layouts.compute_layout(F.to_json("inputs"), is_event=kind == EVENT)
    return definitions.withColumn("layout", layout).selectExpr(*columns, "layout")


def layout_by_kind(kinds: Sequence[str]) -> Column:
    """Return a column with the layout of catalog rows of the given kinds, and null for other kinds."""
    inputs = {
        kind: F.when(F.col("kind") == kind, F.to_json("inputs")) for kind in kinds
    }
    return F.coalesce(
        *(
            layouts.compute_layout(inputs[kind], is_event=kind == EVENT)
            for kind in kinds
        )
    )


def _with_payload_body(routed_df: DataFrame, kind: str) -> DataFrame:
    """Add ``_body``, the binary payload that layouts refer to, and ``_bad_frame``, any topic or hex error."""
    payload_col, _ = _get_payload_location(kind)
    body_expr = payload_col
    fault_cases = f"WHEN NOT {is_hex(payload_col)} THEN 'bad_hex'"
    if kind == EVENT:
        body_expr = "concat(topics, data)"
        fault_cases = f"WHEN NOT {payloads.has_topics('topics', 'layout.indexed_count')} THEN 'bad_topics' {fault_cases}"
    return routed_df.selectExpr(
        "*", f"CASE {fault_cases} END AS _bad_frame", f"binary({body_expr}) AS _body"
    )


def _nested_payload_columns(df: DataFrame, kind: str) -> list[Column]:
    """Return type and hex columns for payloads with an array or tuple, or [] if ``layout`` has no ``nested`` field."""
    payload_col, start = _get_payload_location(kind)
    hex_expr = f"IF(layout.nested IS NOT NULL AND _bad_frame IS NULL, substr({payload_col}, {start}), NULL)"
    return (
        [F.expr("layout.nested"), F.expr(hex_expr)]
        if "nested" in df.schema["layout"].dataType.names
        else []
    )


def with_fault(routed_df: DataFrame, kind: str) -> DataFrame:
    """Add the ``fault`` that ``decode_json_arguments`` would report, without building the JSON."""
    payload_df = _with_payload_body(limit_arrow_batch_bytes(routed_df), kind)
    fault = F.expr(_FLAT_FAULT_EXPR)
    if nested_cols := _nested_payload_columns(payload_df, kind):
        fault = F.when(F.expr("layout.nested IS NULL"), fault).otherwise(
            nested_fault(*nested_cols)
        )
    return payload_df.withColumn("fault", F.coalesce("_bad_frame", fault)).drop(
        "_bad_frame", "_body"
    )


def decode_json_arguments(routed_df: DataFrame, kind: str) -> DataFrame:
    """Decode each row's arguments to JSON using its ``layout``.

    Adds ``args_json``, its ``members`` as an array, a ``decode_error`` flag and a ``fault`` code:
    ``bad_topics``, ``bad_hex``, ``out_of_range``, or ``too_large`` for a well-formed payload whose JSON
    exceeds Spark's string size limit. Only payloads with an array or tuple are sent to Python. If
    ``layout`` has no ``nested`` field, the query plan contains no Python UDFs.
    """
    payload_df = _with_payload_body(limit_arrow_batch_bytes(routed_df), kind)
    fault_expr = _FLAT_FAULT_EXPR
    nested_args = F.lit(None).cast("array<string>")
    if nested_cols := _nested_payload_columns(payload_df, kind):
        nested_args = nested_values(*nested_cols)
        fault_expr = f"""CASE WHEN layout.nested IS NULL THEN {fault_expr}
            WHEN _nested IS NULL THEN 'out_of_range'
            WHEN size(_nested) = 0 THEN 'too_large' END"""
    return (
        payload_df.withColumn("_nested", nested_args)
        .selectExpr("*", f"coalesce(_bad_frame, {fault_expr}) AS fault")
        .selectExpr(
            "*",
            f"IF(fault IS NULL, {layouts.json_members_expr('_body', '_nested')}, NULL) AS members",
        )
        .selectExpr(
            "* EXCEPT (_bad_frame, _body, _nested)",
            "concat('{', array_join(members, ','), '}') AS args_json",
            "fault IS NOT NULL AS decode_error",
        )
    )
