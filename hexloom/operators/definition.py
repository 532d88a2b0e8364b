"""The definition of a single event or function, known at query build time."""

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Row

from hexloom.functions.abi_types import AbiType, abi_type, as_topic, make_tuple_type
from hexloom.functions.keccak import keccak_digests
from hexloom.functions.text import SELECTOR_LENGTH

EVENT = "evt"
FUNCTION = "fn"


class Input(NamedTuple):
    """An argument, with a canonical type such as ``uint256`` or ``(address,bytes)[]``."""

    name: str
    type: str
    indexed: bool = False


def _hash_signature(name: str, inputs: tuple[Input, ...]) -> str:
    types = f"({','.join(argument.type for argument in inputs)})"
    abi_type(types)
    return keccak_digests([name + types])[0]


@dataclass(frozen=True)
class Definition:
    """The metadata needed to match and decode the rows of one event or function."""

    kind: str
    name: str
    sig_hash: str
    inputs: tuple[Input, ...]

    @classmethod
    def event(cls, name: str, *inputs: Input) -> "Definition":
        """Create an event definition. Raises ``ValueError`` for a non-canonical type."""
        return cls(EVENT, name, _hash_signature(name, inputs), inputs)

    @classmethod
    def function(cls, name: str, *inputs: Input) -> "Definition":
        """Create a function definition. Raises ``ValueError`` for a non-canonical type."""
        inputs = tuple(argument._replace(indexed=False) for argument in inputs)
        return cls(
            FUNCTION, name, _hash_signature(name, inputs)[:SELECTOR_LENGTH], inputs
        )

    @classmethod
    def from_catalog(cls, row: Row) -> "Definition":
        """Create a definition from a catalog or manifest row."""
        inputs = tuple(Input(**argument) for argument in json.loads(row["inputs_json"]))
        return cls(row["kind"], row["name"], row["sig_hash"], inputs)

    def view_name(self, namespace: str, address: str) -> str:
        """Return this definition's view name for the given contract."""
        return f"{namespace}_{address}_{self.kind}_{self.name}"

    @property
    def topic_types(self) -> list[AbiType]:
        """The ABI types of the topics that follow the signature hash."""
        return [
            as_topic(abi_type(argument.type))
            for argument in self.inputs
            if argument.indexed
        ]

    @property
    def payload_type(self) -> AbiType:
        """The tuple type of the non-indexed inputs."""
        return make_tuple_type(
            [
                abi_type(argument.type)
                for argument in self.inputs
                if not argument.indexed
            ]
        )

    @property
    def column_names(self) -> list[str]:
        """The ``inp_<name>`` column name of each input.

        Spark column names are case-insensitive, so collisions are resolved by appending the input's index.
        """
        names = {}
        for index, argument in enumerate(self.inputs):
            default_name = f"arg{index}" if self.kind == EVENT else f"inp_{index}"
            name = f"inp_{argument.name or default_name}"
            while name.lower() in names:
                name += f"_{index}"
            names[name.lower()] = name
        return list(names.values())
