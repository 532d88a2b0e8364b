"""Build small chain tables for tests. All addresses, hashes and messages are synthetic."""

import hashlib
import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hexloom.sources import raw
from tests.model import abi

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
BLOCKS_PER_DAY = 7200

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_RAW_TABLES = [table for table in vars(raw).values() if isinstance(table, raw.RawTable)]


def address(label) -> str:
    return "0x" + hashlib.sha256(f"address {label}".encode()).hexdigest()[:40]


def txn_hash(label) -> str:
    return "0x" + hashlib.sha256(f"transaction {label}".encode()).hexdigest()


def day_start(day: float) -> datetime:
    """Return the start of the given day of March 2024."""
    return START_TIME + timedelta(days=day - 1)


def block_at_day(day: float) -> int:
    return int((day - 1) * BLOCKS_PER_DAY)


def encode_word(value: int) -> str:
    return f"{value % 2**256:064x}"


def _build_abi_param(canonical: str) -> dict:
    if not canonical.startswith("("):
        return {"type": canonical}
    end = canonical.rindex(")") + 1
    return {
        "type": "tuple" + canonical[end:],
        "components": list(
            map(_build_abi_param, abi.split_tuple_components(canonical[:end]))
        ),
    }


class AbiEntry:
    """An ABI entry whose inputs are written like ``"address indexed from"``."""

    def __init__(self, entry_type: str, name: str, *inputs: str):
        self.inputs = []
        for canonical, *rest in map(str.split, inputs):
            self.inputs.append(
                (
                    "".join(part for part in rest if part != "indexed"),
                    canonical,
                    "indexed" in rest,
                )
            )
        self.types = [canonical for _, canonical, _ in self.inputs]
        self.digest = abi.keccak(f"{name}({','.join(self.types)})")
        params = [
            {"name": param_name, "indexed": indexed, **_build_abi_param(canonical)}
            for param_name, canonical, indexed in self.inputs
        ]
        self.json = {"type": entry_type, "name": name, "inputs": params}

    def call(self, *values) -> str:
        """Encode the calldata for a call with the given arguments."""
        return self.digest[:10] + abi.encode(self.types, values).hex()

    def log(self, *values) -> tuple[str, str]:
        """Encode the topics and data for a log with the given arguments."""
        topics = [self.digest]
        data_types = []
        data_values = []
        for (_, canonical, indexed), value in zip(self.inputs, values, strict=True):
            if not indexed:
                data_types.append(canonical)
                data_values.append(value)
            elif abi.is_hashed(canonical):
                topics.append(abi.keccak(ascii(value)))
            else:
                topics.append("0x" + abi.encode([canonical], [value]).hex())
        return ",".join(topics), "0x" + abi.encode(data_types, data_values).hex()


def event(name: str, *inputs: str) -> AbiEntry:
    return AbiEntry("event", name, *inputs)


def function(name: str, *inputs: str) -> AbiEntry:
    return AbiEntry("function", name, *inputs)


def build_abi_json(*entries: AbiEntry | dict, **json_options) -> str:
    return json.dumps(
        [entry.json if isinstance(entry, AbiEntry) else entry for entry in entries],
        **json_options,
    )


def build_message_body(contract: str, *view_names: str, **overrides) -> str:
    statements = "".join(
        f"CREATE OR REPLACE VIEW ethereum_contracts.{name}\n AS SELECT 1;\n"
        for name in view_names
    )
    body = {
        "contract_address": contract,
        "sql_statements": statements,
        "number_of_statements": len(view_names),
    }
    return json.dumps(body | overrides)


TRANSFER = event(
    "Transfer", "address indexed from", "address indexed to", "uint256 value"
)
APPROVAL = event(
    "Approval", "address indexed owner", "address indexed spender", "uint256 value"
)
SYNC = event("Sync", "uint112 reserve0", "uint112 reserve1")
SWAP = event(
    "Swap",
    "address indexed sender",
    "int256 a0",
    "int256 a1",
    "int24 tick",
    "address indexed to",
)
UPGRADED = event("Upgraded", "address indexed implementation")
TRANSFER_CALL = function("transfer", "address to", "uint256 value")
APPROVE_CALL = function("approve", "address spender", "uint256 value")
TOKEN_ENTRIES = [
    TRANSFER,
    APPROVAL,
    TRANSFER_CALL,
    APPROVE_CALL,
    function("balanceOf", "address"),
]


class Tables:
    """Accumulates rows for all raw tables. Block timestamps are derived from block numbers."""

    def __init__(self):
        self.rows = defaultdict(list)
        self._serial = count()

    def add(self, table: raw.RawTable, *values, copies: int = 1) -> None:
        self.rows[table.name] += [
            dict(zip(table.columns, values, strict=True))
        ] * copies

    @staticmethod
    def _times(block: int, hours_late: float) -> tuple[datetime, datetime]:
        block_time = START_TIME + block * timedelta(days=1) / BLOCKS_PER_DAY
        return block_time, block_time + timedelta(hours=hours_late)

    def register(self, contract, abi_json, on_day=1, copies=1) -> None:
        self.add(raw.REGISTRY, contract, abi_json, day_start(on_day), copies=copies)

    def log(self, contract, payload, block=1, txn=None, hours_late=0, copies=1) -> None:
        index = next(self._serial)
        timestamps = self._times(block, hours_late)
        self.add(
            raw.LOGS,
            contract,
            *payload,
            block,
            index,
            txn_hash(txn or index),
            *timestamps,
            copies=copies,
        )

    def transaction(
        self, txn, contract, payload, block=1, index=0, hours_late=0, copies=1
    ) -> None:
        timestamps = self._times(block, hours_late)
        self.add(
            raw.TRANSACTIONS,
            txn_hash(txn),
            block,
            index,
            contract,
            payload,
            *timestamps,
            copies=copies,
        )

    def trace(
        self,
        txn,
        contract,
        payload,
        error=None,
        block=1,
        index=0,
        hours_late=0,
        copies=1,
    ) -> None:
        timestamps = self._times(block, hours_late)
        self.add(
            raw.TRACES,
            txn and txn_hash(txn),
            block,
            index,
            contract,
            payload,
            error,
            *timestamps,
            copies=copies,
        )

    def deliver(self, message_id, body, on_day=1) -> None:
        self.add(
            raw.DELIVERIES,
            f"receipt-{next(self._serial)}",
            message_id,
            body,
            day_start(on_day),
            day_start(on_day + 1),
        )

    def _arrow(self, table: raw.RawTable) -> pa.Table:
        schema = pa.schema(
            [
                (name, _ARROW_TYPES[data_type])
                for name, data_type in table.columns.items()
            ]
        )
        return pa.Table.from_pylist(self.rows[table.name], schema)

    def write(self, folder: Path) -> str:
        """Write a data folder with one Parquet file per table."""
        folder.mkdir(parents=True, exist_ok=True)
        for table in _RAW_TABLES:
            pq.write_table(self._arrow(table), table.path(str(folder)))
        return str(folder)

    def land(self, table: raw.RawTable, folder: Path) -> None:
        """Write one table's rows as a new Parquet file in a streaming source folder."""
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            self._arrow(table), folder / f"{len(list(folder.iterdir()))}.parquet"
        )
