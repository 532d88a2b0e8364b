"""Typed views: one relation per contract and definition, with one column per argument."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hexloom.functions import deep_values
from hexloom.functions.abi_types import (
    AbiType,
    abi_type,
    as_topic,
    column_types,
    spark_type,
)
from hexloom.functions.text import let
from hexloom.operators.calls import CALL_ORDER, call_table
from hexloom.operators.catalog import DEFAULT_NAMESPACE
from hexloom.operators.definition import EVENT, FUNCTION, Definition
from hexloom.operators.events import EVENT_ORDER, event_table

# Leading columns shared by all views of each kind.
FIXED_COLUMNS = {
    EVENT: {
        "contract_address": "string",
        "evt_block_number": "bigint",
        "evt_tx_hash": "string",
        "evt_index": "bigint",
    },
    FUNCTION: {
        "contract_address": "string",
        "txn_block_number": "bigint",
        "txn_hash": "string",
        "txn_index": "bigint",
        "success": "boolean",
    },
}


def chain_order(kind: str) -> list:
    """Return the sort expressions for a view of the given kind."""
    return [
        F.asc_nulls_last(column)
        for column in (EVENT_ORDER if kind == EVENT else CALL_ORDER)
    ]


def quote_identifier(name: str) -> str:
    """Quote a view or column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def register_view(df: DataFrame, name: str, kind: str) -> None:
    """Create or replace a temporary view of ``df``, sorted in chain order."""
    df.orderBy(*chain_order(kind)).createOrReplaceTempView(quote_identifier(name))


def create_view(
    source: DataFrame,
    definition: Definition,
    address: str,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Create or replace a view that decodes raw logs or calls each time it is read.

    Returns the view's rows, unsorted.
    """
    decoded = (event_table if definition.kind == EVENT else call_table)(
        source, definition, address
    )
    register_view(decoded, definition.view_name(namespace, address), definition.kind)
    return decoded


class ViewSet:
    """Lazily loaded views of the current ``manifest``. ``read_view`` maps a manifest row to the view's DataFrame."""

    def __init__(
        self, manifest: Callable[[], DataFrame], read_view: Callable[[Row], DataFrame]
    ):
        self._manifest = manifest
        self._rows_of = read_view
        self._registered: dict[str, set[str]] = {}
        self._refreshing = Lock()

    @classmethod
    def over_raw_tables(
        cls, manifest: DataFrame, logs: DataFrame, calls: DataFrame
    ) -> "ViewSet":
        """Create views that decode the raw tables on every read, so they are always up to date."""

        def read_view(view: Row) -> DataFrame:
            decode, source = (
                (event_table, logs) if view.kind == EVENT else (call_table, calls)
            )
            return decode(source, Definition.from_catalog(view), view.contract_address)

        return cls(lambda: manifest, read_view)

    def open(self, view_name: str) -> DataFrame:
        """Return a view's rows in chain order, with a typed column per argument. Raises ``KeyError`` if unknown."""
        view = self._manifest().where(F.col("view_name") == view_name).first()
        if view is None:
            raise KeyError(view_name)
        return self._rows_of(view).orderBy(*chain_order(view.kind))

    def register(self, contract_address: str) -> int:
        """Register a contract's views as temporary views in this session, and return the view count."""
        manifest, view_names = self._manifest(), set()
        for view in manifest.where(
            F.col("contract_address") == contract_address
        ).toLocalIterator():
            register_view(self._rows_of(view), view.view_name, view.kind)
            view_names.add(view.view_name.lower())
        for stale_name in self._registered.get(contract_address, set()) - view_names:
            manifest.sparkSession.catalog.dropTempView(stale_name)
        self._registered[contract_address] = view_names
        return len(view_names)

    def refresh(self) -> None:
        """Re-register the views of all registered contracts to pick up manifest and data changes."""
        with self._refreshing:
            for contract_address in list(self._registered):
                self.register(contract_address)

    def unregister(self, contract_address: str) -> int:
        """Drop a contract's registered views, and return the number dropped."""
        catalog = self._manifest().sparkSession.catalog
        return sum(
            map(catalog.dropTempView, self._registered.pop(contract_address, ()))
        )


def find_compatible_views(manifest: DataFrame, definition: Definition) -> DataFrame:
    """Return views of any contract with the same signature hash, types and indexed flags. Input names may differ."""
    same_types = F.col("inputs.type") == F.lit([arg.type for arg in definition.inputs])
    same_flags = F.col("inputs.indexed") == F.lit(
        [arg.indexed for arg in definition.inputs]
    )
    return manifest.where(
        (F.col("sig_hash") == definition.sig_hash) & same_types & same_flags
    )


def _cast_from_text(arg_type: AbiType, text: str) -> str:
    if deep_values.is_deeply_nested(arg_type):
        return deep_values.parsed(arg_type, deep_values.json_from_text(arg_type, text))
    items = f"from_json({text}, 'array<string>')"
    if arg_type.form == "array":
        return f"transform({items}, item -> {_cast_from_text(arg_type.members[0], 'item')})"
    if arg_type.form == "tuple":
        fields = [
            f"'_{i}', {_cast_from_text(member, f'items[{i}]')}"
            for i, member in enumerate(arg_type.members)
        ]
        return let(
            "items",
            items,
            f"IF(items IS NULL, NULL, named_struct({', '.join(fields)}))",
        )
    return f"CAST({text} AS {spark_type(arg_type)})"


def parse_typed_arguments(
    decoded: DataFrame, definition: Definition, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and parse ``args_json`` into one typed column per argument of the definition.

    Arguments are read by position, because their names may not be unique.
    """
    with_values = decoded.selectExpr(
        "*", "map_values(from_json(args_json, 'map<string,string>')) AS _values"
    )
    arg_types = [
        as_topic(abi_type(arg.type)) if arg.indexed else abi_type(arg.type)
        for arg in definition.inputs
    ]
    arg_columns = [
        F.expr(_cast_from_text(arg_type, f"_values[{index}]")).alias(name)
        for index, (arg_type, name) in enumerate(
            zip(arg_types, definition.column_names)
        )
    ]
    return with_values.select(*columns, *arg_columns)


def describe_view_columns(
    manifest: DataFrame, key: Sequence[str] = ("view_name",)
) -> DataFrame:
    """Return one row per view column, with the view's ``key`` and the column's position, name and Spark type."""

    def column_struct(
        name: str, fixed_type: str = "NULL", abi_input: str = "NULL"
    ) -> str:
        return f"named_struct('name', {name}, 'fixed_type', {fixed_type}, 'input', {abi_input})"

    def fixed_columns_array(kind: str) -> str:
        columns = (
            column_struct(f"'{name}'", f"'{data_type}'")
            for name, data_type in FIXED_COLUMNS[kind].items()
        )
        return f"array({', '.join(columns)})"

    fixed_columns = f"IF(kind = '{EVENT}', {fixed_columns_array(EVENT)}, {fixed_columns_array(FUNCTION)})"
    arg_column = column_struct("concat('inp_', input.name)", abi_input="input")
    columns = manifest.selectExpr(
        *key,
        f"posexplode(concat({fixed_columns}, transform(inputs, input -> {arg_column}))) AS (place, listed)",
    )
    return columns.withColumn(
        "types", column_types(F.col("listed.input.type"))
    ).selectExpr(
        *key,
        "bigint(place) AS column_position",
        "listed.name AS column_name",
        "coalesce(listed.fixed_type, IF(listed.input.indexed, types.indexed, types.plain)) AS column_type",
    )
