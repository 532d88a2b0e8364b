"""Infer the argument types of unknown signature hashes from their payloads.

Each indexed topic and each inline word of a payload is a *slot*, and each value in a slot has a
*shape*, such as "160 bits" or "offset to a string". A classifier trained on known definitions maps
shapes to types. It always predicts the widest type, so decoding with an inferred type is lossless.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.payloads import (
    DATA_START,
    INPUT_START,
    TOPIC_STRIDE,
    count_at,
    has_topics,
)
from hexloom.functions.slot_types import OPAQUE_TYPE, slot_types
from hexloom.functions.text import (
    TOPIC_LENGTH,
    WORD_DIGITS,
    first_topic,
    has_event_hash,
    is_hex,
    let,
)
from hexloom.learning.naive_bayes import classify
from hexloom.operators.calls import (
    filter_function_calls,
    traces_to_calls,
    with_route_key,
)
from hexloom.operators.decoding import decode_json_arguments, with_layout
from hexloom.operators.definition import EVENT, FUNCTION
from hexloom.operators.events import EVENT_SHAPE_COLUMNS
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import first_per_key
from hexloom.sources.workspace import checkpoint

# Events that share a hash but index different inputs are different definitions.
HASH_KEY = ["kind", "sig_hash", "indexed_count"]

_SLOT_KEY = [*HASH_KEY, "slot"]

# Minimum share of payloads required to keep a shape for a slot, and a slot for a hash.
_MIN_SHAPE_SHARE = 0.05
_MIN_SLOT_SHARE = 0.5


def _word_shape_expr(word: str) -> str:
    significant_digits = f"length(regexp_replace({word}, '^0+', ''))"
    shape_expr = f"""CASE WHEN used = 0 THEN 'zero'
        WHEN used = 1 AND endswith({word}, '1') THEN 'one'
        WHEN used BETWEEN 38 AND 40 THEN 'address'
        WHEN used < 62 THEN concat('number', (used + 7) DIV 8)
        WHEN {word} = repeat('f', {WORD_DIGITS}) THEN 'maximum'
        WHEN startswith({word}, 'ffff') THEN 'negative'
        WHEN endswith({word}, '0000') THEN 'left_aligned'
        ELSE 'full' END"""
    return let("used", significant_digits, shape_expr)


def _target_shape_expr(target: str) -> str:
    """Classify an offset's target by its first word and the number of words before the next target."""
    word_count = f"coalesce(array_min(filter(head_targets, other -> other > {target})), size(words)) - {target} - 1"
    length = f"numbers[{target}]"
    content = (
        f"unhex(left(array_join(slice(words, {target} + 2, room), ''), 2 * {length}))"
    )
    # An oversized length is null. The comparison must be false, not null, or Spark reads past the last word.
    shape_expr = f"""CASE WHEN {length} = 0 AND room = 0 THEN 'empty'
        WHEN {length} <=> room AND (room > 1 OR startswith(words[{target} + 1], '00'))
            THEN concat('list_of_', {_word_shape_expr(f"words[{target} + 1]")})
        WHEN ({length} + 31) DIV 32 = room THEN IF(is_valid_utf8(string({content})), 'text', 'blob')
        ELSE 'nested' END"""
    return let("room", word_count, shape_expr)


def _get_distinct_payloads(logs: DataFrame, traces: DataFrame) -> DataFrame:
    """Return the distinct, well-formed payloads of logs and successful calls."""
    indexed_count = f"int(length(topics) DIV {TOPIC_STRIDE})"
    events = logs.where(
        f"{has_event_hash('topics')} AND {has_topics('topics', indexed_count)} AND {is_hex('data')}"
    )
    calls = filter_function_calls(traces_to_calls(traces)).where(
        f"error IS NULL AND {is_hex('input')}"
    )
    return (
        events.selectExpr(
            f"'{EVENT}'",
            first_topic("topics"),
            indexed_count,
            f"replace(substr(topics, {TOPIC_LENGTH + 1}), ',0x', '')",
            f"substr(data, {DATA_START})",
        )
        .union(
            calls.selectExpr(
                f"'{FUNCTION}'", "selector", "0", "''", f"substr(input, {INPUT_START})"
            )
        )
        .toDF(*HASH_KEY, "indexed", "plain")
        .distinct()
    )


def _count_slot_shapes(payloads: DataFrame) -> DataFrame:
    """Count payloads by hash, slot and shape. Slot -1 holds the hash's total payload count."""

    def split_words(digits: str) -> str:
        return f"regexp_extract_all({digits}, '.{{{WORD_DIGITS}}}', 0)"

    number_expr = count_at("word", 1)
    target_expr = "IF(number % 32 = 0 AND number DIV 32 BETWEEN i + 1 AND size(words) - 1, int(number DIV 32), NULL)"
    shapes_expr = f"""concat(
        array('payload'),
        transform({split_words("indexed")}, word -> {_word_shape_expr("word")}),
        transform(head_targets, (target, i) ->
            IF(target IS NULL, {_word_shape_expr("words[i]")}, {_target_shape_expr("target")})))"""
    return (
        payloads.selectExpr("*", f"{split_words('plain')} AS words")
        .selectExpr("*", f"transform(words, word -> {number_expr}) AS numbers")
        .selectExpr("*", f"transform(numbers, (number, i) -> {target_expr}) AS targets")
        # The inline words end at the smallest offset target.
        .selectExpr(
            "*",
            "slice(targets, 1, coalesce(array_min(targets), size(words))) AS head_targets",
        )
        .selectExpr(*HASH_KEY, f"posexplode({shapes_expr}) AS (place, feature)")
        .groupBy(*HASH_KEY, F.expr("place - 1 AS slot"), "feature")
        .count()
    )


def get_most_common_definitions(catalog: DataFrame) -> DataFrame:
    """Return the most common ``declared`` types for each hash in the catalog."""
    indexed = "filter(inputs, input -> input.indexed).type"
    non_indexed = "filter(inputs, input -> NOT input.indexed).type"
    variants = (
        catalog.selectExpr(
            "kind",
            "sig_hash",
            f"size({indexed}) AS indexed_count",
            f"concat('((', array_join({indexed}, ','), '),(', array_join({non_indexed}, ','), '))') AS declared",
        )
        .groupBy(*HASH_KEY, "declared")
        .count()
    )
    return first_per_key(variants, HASH_KEY, "count DESC, declared").drop("count")


def infer_definitions(
    logs: DataFrame, traces: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Infer the ``inputs`` of every observed hash that is missing from the catalog.

    Indexed inputs come first. Members of a static tuple or array are indistinguishable from
    separate arguments, and are inferred as such.
    """
    shape_counts = checkpoint(_count_slot_shapes(_get_distinct_payloads(logs, traces)))
    hashes = checkpoint(
        shape_counts.groupBy(*HASH_KEY)
        .agg(
            F.expr("min_by(count, slot) AS payload_count"),
            F.expr("max(slot) + 1 AS slots_seen"),
        )
        .join(get_most_common_definitions(catalog), HASH_KEY, "left")
        .select(
            *HASH_KEY,
            "payload_count",
            slot_types(F.col("declared"), F.col("slots_seen")).alias("types"),
        )
    )
    shapes = shape_counts.where("slot >= 0").join(hashes, HASH_KEY)
    slots = checkpoint(
        shapes.groupBy(*_SLOT_KEY, "payload_count", F.expr("get(types, slot) AS label"))
        .agg(F.sum("count").alias("count"))
        .where(f"count > {_MIN_SLOT_SHARE} * payload_count")
        .select(*_SLOT_KEY, "label")
    )
    features = shapes.where(f"count >= {_MIN_SHAPE_SHARE} * payload_count").select(
        *_SLOT_KEY, "feature"
    )

    input_expr = "named_struct('name', concat('arg', slot), 'type', prediction, 'indexed', slot < indexed_count)"
    inferred_inputs = (
        classify(slots, features, _SLOT_KEY, fallback=OPAQUE_TYPE)
        .groupBy(*HASH_KEY)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(slot, {input_expr} AS input))).input AS guessed"
            )
        )
    )
    return (
        hashes.where("types IS NULL")
        .join(inferred_inputs, HASH_KEY, "left")
        .selectExpr(*HASH_KEY, "payload_count", "coalesce(guessed, array()) AS inputs")
    )


def decode_with_inferred_definitions(
    logs: DataFrame, traces: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Decode logs and traced calls that have an inferred definition; ``args_json`` is null on a payload mismatch."""
    definitions = checkpoint(definitions)

    def decode(df: DataFrame, kind: str, join_keys: list[str]) -> DataFrame:
        columns = [*join_keys, "kind", "array_join(inputs.type, ',') AS guessed_types"]
        layouts = Lookup.of(
            with_layout(definitions.where(f"kind = '{kind}'"), kind, columns)
        )
        return decode_json_arguments(layouts.join(df, join_keys), kind)

    fields = ["kind", "sig_hash", "guessed_types", "args_json"]
    events = decode(
        logs.selectExpr("*", *EVENT_SHAPE_COLUMNS), EVENT, ["sig_hash", "indexed_count"]
    ).selectExpr(
        "address AS contract_address",
        "block_number",
        "transaction_hash AS tx_hash",
        "log_index AS item_index",
        *fields,
    )
    calls = decode(with_route_key(traces_to_calls(traces)), FUNCTION, ["sig_hash"])
    return events.union(
        calls.selectExpr(
            "contract_address", "txn_block_number", "txn_hash", "txn_index", *fields
        )
    )
