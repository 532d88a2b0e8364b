"""The signature catalog: one *definition* for every event and function of every valid ABI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.keccak import keccak
from hexloom.functions.text import selector
from hexloom.operators.registry import PAIR_KEY, explode_entries, parse_abis

DEFAULT_NAMESPACE = "ns"

# The longest identifier that the warehouse accepts, in UTF-8 bytes.
MAX_VIEW_NAME_BYTES = 255

DEFINITION_KEY = [*PAIR_KEY, "entry_index"]

_KIND_EXPR = "CASE entry.type WHEN 'event' THEN 'evt' WHEN 'function' THEN 'fn' END"
_VIEW_NAME_EXPR = (
    f"concat(namespace, '_', contract_address, '_', {_KIND_EXPR}, '_', entry.name)"
)
_SIGNATURE_EXPR = (
    "concat(entry.declared_name, '(', array_join(entry.inputs.type, ','), ')')"
)
_INPUTS_EXPR = """transform(entry.inputs, (input, i) -> named_struct(
    'name', IF(input.name = '', concat(IF(entry.type = 'event', 'arg', 'inp_'), i), input.name),
    'type', input.type,
    'indexed', input.indexed AND entry.type = 'event'))"""


def build_catalog(pairs: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Build the event and function definitions for the given contract-ABI pairs.

    Each has a ``kind`` (``evt`` or ``fn``), a ``name`` that is unique within the ABI, the
    canonical ``signature``, the ``sig_hash`` that identifies it on-chain, a ``view_name``, and
    ``inputs``, where unnamed inputs get default names.

    Each Python step in a task needs its own worker process, so ABI parsing and signature hashing
    share one step. Only pairs already parsed without digests need a separate hashing step.
    """
    entries = explode_entries(
        parse_abis(pairs, hashed=True).withColumn("namespace", F.lit(namespace))
    )
    has_digest = "digest" in entries.schema["entry"].dataType.names
    definitions = entries.where("entry.type IN ('event', 'function')").selectExpr(
        *DEFINITION_KEY,
        "first_loaded_at",
        f"{_KIND_EXPR} AS kind",
        "entry.name",
        f"{_SIGNATURE_EXPR} AS signature",
        f"{_VIEW_NAME_EXPR} AS view_name",
        f"{_INPUTS_EXPR} AS inputs",
        *(["entry.digest AS _digest"] if has_digest else []),
    )
    if not has_digest:
        definitions = definitions.withColumn("_digest", keccak(F.col("signature")))
    return definitions.selectExpr(
        "* EXCEPT (_digest)",
        f"IF(kind = 'fn', {selector('_digest')}, _digest) AS sig_hash",
        "to_json(inputs) AS inputs_json",
    )


def find_unnamed_inputs(parsed_abis: DataFrame) -> DataFrame:
    """Return the event and function inputs that are unnamed in their ABI, with their default names."""
    definitions = explode_entries(parsed_abis).where(f"{_KIND_EXPR} IS NOT NULL")
    inputs = explode_inputs(
        definitions.selectExpr("*", f"{_INPUTS_EXPR} AS inputs"),
        *DEFINITION_KEY,
        "entry",
    )
    return inputs.where("entry.inputs[int(input_index)].name = ''").drop("entry")


def explode_inputs(catalog: DataFrame, *columns: str) -> DataFrame:
    """Explode each definition into one row per top-level input, with its view column name."""
    return catalog.selectExpr(
        *columns, "posexplode(inputs) AS (place, input)"
    ).selectExpr(
        *columns,
        "bigint(place) AS input_index",
        "input.name AS input_name",
        "input.type AS input_type",
        "input.indexed AS is_indexed",
        "concat('inp_', input.name) AS column_name",
    )


def plan_contracts(pairs: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Determine whether each contract-ABI pair can be published, and count its definitions.

    ``outcome`` is ``invalid``, ``long_name`` (one view name over the limit skips the whole ABI),
    ``empty`` or ``planned``. Everything is computed per row, so no shuffle is needed.
    """

    def count_sql(entry_type: str) -> str:
        return (
            f"bigint(array_size(filter(entries, entry -> entry.type = '{entry_type}')))"
        )

    has_long_name = f"exists(entries, entry -> octet_length({_VIEW_NAME_EXPR}) > {MAX_VIEW_NAME_BYTES})"
    with_counts = (
        parse_abis(pairs)
        .withColumn("namespace", F.lit(namespace))
        .selectExpr(
            "*",
            f"{count_sql('event')} AS event_count",
            f"{count_sql('function')} AS function_count",
        )
    )
    return with_counts.selectExpr(
        "*",
        f"""CASE WHEN reason IS NOT NULL THEN 'invalid'
                 WHEN {has_long_name} THEN 'long_name'
                 WHEN event_count + function_count = 0 THEN 'empty'
                 ELSE 'planned' END AS outcome""",
    )


def get_publishable_definitions(
    plan: DataFrame, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Return the definitions of the pairs that can be published."""
    return build_catalog(plan.where("outcome = 'planned'"), namespace)


def get_rejected_contracts(plan: DataFrame) -> DataFrame:
    """Return the pairs that cannot be published, with the rejection ``stage`` and ``reason``."""
    return plan.where("outcome != 'planned'").selectExpr(
        *PAIR_KEY,
        "IF(outcome = 'invalid', 'validate', 'plan') AS stage",
        "coalesce(reason, outcome) AS reason",
    )
