"""Standard event and function definitions shared by many contracts."""

from hexloom.operators.definition import Definition, Input

# The sender of every mint and the recipient of every burn.
ZERO_ADDRESS = "0x" + "0" * 40

TRANSFER = Definition.event(
    "Transfer",
    Input("from", "address", True),
    Input("to", "address", True),
    Input("value", "uint256"),
)
COLLECTIBLE_TRANSFER = Definition.event(
    "Transfer",
    Input("from", "address", True),
    Input("to", "address", True),
    Input("tokenId", "uint256", True),
)
APPROVAL = Definition.event(
    "Approval",
    Input("owner", "address", True),
    Input("spender", "address", True),
    Input("value", "uint256"),
)
SYNC = Definition.event(
    "Sync", Input("reserve0", "uint112"), Input("reserve1", "uint112")
)
SWAP = Definition.event(
    "Swap",
    Input("sender", "address", True),
    Input("amount0", "int256"),
    Input("amount1", "int256"),
    Input("tick", "int24"),
    Input("recipient", "address", True),
)
RECORD_SET = Definition.event(
    "RecordSet",
    Input("label", "string", True),
    Input("text", "string"),
    Input("proof", "bytes"),
    Input("active", "bool"),
    Input("owner", "address", True),
)
UPGRADED = Definition.event("Upgraded", Input("implementation", "address", True))

TRANSFER_CALL = Definition.function(
    "transfer", Input("to", "address"), Input("value", "uint256")
)
MULTICALL = Definition.function("multicall", Input("calls", "bytes[]"))

# An order is (maker, legs, expiry, memo), and a leg is (token, amount).
FILL_ORDER = Definition.function(
    "fillOrder",
    Input("order", "(address,(address,uint256)[],uint64,string)"),
    Input("signature", "bytes"),
)
