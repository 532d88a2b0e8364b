"""A small chain dataset of edge cases and malformed records. All of it, including the corrupted text, is synthetic."""

import json
import random

from hexloom.sources import raw
from tests.builders import (
    APPROVAL,
    APPROVE_CALL,
    SWAP,
    SYNC,
    TOKEN_ENTRIES,
    TRANSFER,
    TRANSFER_CALL,
    UPGRADED,
    Tables,
    build_abi_json,
    address,
    block_at_day,
    day_start,
    event,
    function,
    build_message_body,
    encode_word,
)
from tests.model.analyses import ZERO_ADDRESS
from tests.model.chain import TOKEN

MAX_UINT256 = 2**256 - 1
ALICE, BOB, CAROL = map(address, ["alice", "bob", "carol"])
MIXED_CASE_TOKEN = "0x" + TOKEN[2:].upper()
LAB, POOL, ITEMS = map(address, ["lab", "pool", "items"])

ITEM_TRANSFER = event(
    "Transfer", "address indexed from", "address indexed to", "uint256 indexed tokenId"
)
RECORD_SET = event(
    "RecordSet",
    "string indexed label",
    "string text",
    "bytes proof",
    "bool active",
    "address indexed owner",
)
NESTED = event(
    "Nested$",
    "(uint8,string)[] rows",
    "uint16[2] indexed pair",
    "int8 indexed",
    "bool[2][] Rows",
)
FILL_ORDER = function(
    "fillOrder", "(address,(address,uint256)[],uint64,string) order", "bytes signature"
)
MULTICALL = function("multicall", "bytes[] calls")
PING = event("Ping")

INVALID_UTF8 = ["\udcff\udce2\udc82", "\udced\udca0\udc80x"]
EDGE_CASE_TEXTS = [
    "",
    " a ",
    'say "hi"\\\n\t\x00\x1f\x7f/',
    "null",
    "é€😀",
    *INVALID_UTF8,
    "\\u001F",
]

INVALID_ABIS = [
    None,
    "",
    "null",
    "not json",
    "[] []",
    "[{'type': 'event'}]",
    '[{"type": "event", "gas": NaN}]',
    '[{"type": "event"},]',
    '{"type": "event"}',
    json.dumps(build_abi_json(PING)),
    build_abi_json(PING)[:-5],
    "[7]",
    "[null]",
    "[" * 100_000,
    '[{"type": "event", "name": 5}]',
    '[{"type": "event", "inputs": {}}]',
    '[{"type": "event", "inputs": [null]}]',
    '[{"type": "modifier"}, {"type": "event", "inputs": [{"type": "bool", "indexed": 1}]}]',
    '[{"name": "untyped"}]',
    '[{"type": "Event", "inputs": [{"type": "uint"}]}]',
    '[{"type": "error", "inputs": [{"name": "untyped"}]}]',
    '[{"type": "function", "outputs": [{"type": "fixed128x18"}]}]',
    *(
        build_abi_json(function("f", abi_type))
        for abi_type in [
            "uint",
            "uint7",
            "bytes33",
            "bytes0",
            "bool[",
            "(bool,(int))[]",
        ]
    ),
]

MALFORMED_MESSAGE_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    build_message_body(TOKEN, "cut")[:-4],
    build_message_body(TOKEN, "trailing") + " x",
    *(
        build_message_body(TOKEN, "mistyped", number_of_statements=count)
        for count in ["1", 1.0, True, 2**63]
    ),
    build_message_body(TOKEN, "exponent").replace(": 1}", ": 1e0}"),
    build_message_body(7, "mistyped"),
    build_message_body(TOKEN, sql_statements=["a"]),
]


def make_malformed_logs(topics: str, data: str) -> list[tuple[str | None, str | None]]:
    """Return truncated, padded and corrupted variants of a valid log."""
    bad_topics = [
        None,
        "",
        topics[:66],
        topics[:-2],
        topics + ",",
        topics + "\n",
        topics + f",0x{encode_word(1)}" * 3,
    ]
    bad_topics += [
        topics[:70] + topics[70:].upper(),
        topics[:-1] + "é",
        topics.replace(",", ";"),
        topics[:40],
    ]
    return [(variant, data) for variant in bad_topics] + [
        (topics, variant) for variant in [*make_malformed_payloads(data, 2), data[2:]]
    ]


def make_malformed_payloads(payload: str, start: int = 10) -> list[str | None]:
    """Return corrupted variants of a valid payload. Those that only add trailing bytes remain well formed."""
    variants = [
        None,
        "",
        "0x",
        payload[:start],
        payload[:-1],
        payload[:-2],
        payload[:-64],
    ]
    variants += [payload + "ff", payload + "\n\n"]
    variants += [payload[:-2] + suffix for suffix in ["zz", "AB", "-1", "é"]]
    for offset in range(start, len(payload), 64):
        variants += [
            payload[:offset] + encode_word(value) + payload[offset + 64 :]
            for value in (2**31 - 1, 2**64 + 32, MAX_UINT256)
        ]
    return variants


def _add_registry_rows(tables: Tables) -> None:
    tables.register(TOKEN, build_abi_json(*TOKEN_ENTRIES), on_day=5, copies=3)
    tables.register(TOKEN, build_abi_json(*TOKEN_ENTRIES), on_day=2)
    tables.register(TOKEN, build_abi_json(*TOKEN_ENTRIES, indent=1), on_day=2)
    renamed_transfer = event(
        "Transfer", "address indexed src", "address indexed dst", "uint256 wad"
    )
    for variant in range(6):
        late_entries = [
            renamed_transfer,
            function("APPROVE", "address"),
            function(f"extra{variant}"),
        ]
        tables.register(TOKEN, build_abi_json(*late_entries), on_day=22 + variant)
        tables.register(
            MIXED_CASE_TOKEN,
            build_abi_json(function("balanceOf"), function(f"EXTRA{variant}")),
        )
    tables.register(TOKEN, "[]", on_day=10)
    tables.register(None, build_abi_json(PING), copies=2)
    tables.register(None, None)

    overloads = [
        function("foo"),
        function("foo0"),
        function("foo", "bool"),
        event("foo"),
        function("FOO"),
    ]
    unnamed_entries = [
        {"type": "constructor", "inputs": None},
        {"type": "fallback"},
        {"type": "function", "name": None},
    ]
    lab_entries = [
        RECORD_SET,
        NESTED,
        FILL_ORDER,
        MULTICALL,
        PING,
        TRANSFER,
        ITEM_TRANSFER,
        TRANSFER_CALL,
        TRANSFER_CALL,
    ]
    non_ascii_events = [event("größe", "uint8 é"), event("GRÖSSE"), event("GRößE")]
    tables.register(
        LAB,
        build_abi_json(*lab_entries, *overloads, *unnamed_entries, *non_ascii_events),
    )
    tables.register(POOL, build_abi_json(SYNC, SWAP))
    nft_functions = [
        function("ownerOf", "uint256"),
        function("safeTransferFrom", "address", "address", "uint256"),
    ]
    tables.register(ITEMS, build_abi_json(ITEM_TRANSFER, *nft_functions))

    # Names at the length limit and just over it.
    boundary_entries = [
        event("e" * 205),
        event("e" * 206),
        function("f" * 206),
        function("f" * 207),
        event("é" * 103),
    ]
    for i, abi_json in enumerate(
        [
            *INVALID_ABIS,
            "[]",
            *(build_abi_json(PING, entry) for entry in boundary_entries),
        ]
    ):
        tables.register(address(i), abi_json)
        tables.log(address(i), PING.log(), copies=5)
    for n_logs in (0, 1, 4, 5):
        tables.register(address(f"{n_logs} logs"), build_abi_json(PING))
        for i in range(n_logs):
            tables.log(
                address(f"{n_logs} logs"), PING.log(), block=block_at_day(17 + i)
            )
    for requested in (
        TOKEN,
        TOKEN,
        MIXED_CASE_TOKEN,
        " " + LAB,
        *map(address, ["0 logs", 0, "nobody"]),
        "",
        None,
    ):
        tables.add(raw.REQUESTED_CONTRACTS, requested)


def _tokens(tables: Tables, rng: random.Random) -> None:
    wallets = [
        ZERO_ADDRESS,
        ALICE,
        ALICE,
        ALICE,
        *(address(f"wallet {i}") for i in range(14)),
    ]
    amounts = [
        0,
        1,
        2**63,
        2**64 - 1,
        2**64,
        10**26 - 1,
        10**26,
        2**120 - 1,
        2**120,
        10**38,
        10**52,
        MAX_UINT256 - 1,
        MAX_UINT256,
    ]
    for i in range(400):
        token = rng.choice([TOKEN, TOKEN, LAB, address("unregistered token")])
        sender = rng.choice(wallets)
        recipient = rng.choice(wallets)
        amount = rng.choice(amounts)
        txn = f"payment {i}"
        block = block_at_day(rng.randrange(4, 120) / 4)
        hours_late = rng.choice([0, 0, 1, 1.01, 120])
        entry = rng.choice([TRANSFER, TRANSFER, TRANSFER, APPROVAL])
        tables.log(
            token,
            entry.log(sender, recipient, amount),
            block,
            txn,
            hours_late,
            copies=rng.choice([1, 1, 1, 3]),
        )
        payload = (TRANSFER_CALL if i % 9 else APPROVE_CALL).call(
            recipient, rng.choice([amount, amount, 7])
        )
        tables.transaction(
            txn, token, payload, block, i, copies=rng.choice([0, 1, 1, 1, 2])
        )
        for _ in range(rng.randrange(4)):
            trace_payload = rng.choice(
                [payload, payload, TRANSFER_CALL.call(BOB, 1), payload + "00"]
            )
            error = rng.choice([None, None, None, "", "Reverted", "out of gas"])
            tables.trace(
                txn,
                token,
                trace_payload,
                error,
                block + (i % 31 == 0),
                i,
                rng.choice([0, 120, 400]),
            )
    for topics, data in make_malformed_logs(*TRANSFER.log(ALICE, BOB, 5)):
        for contract in (TOKEN, LAB, address("unregistered token")):
            tables.log(contract, (topics, data), block_at_day(9), "payment 1", copies=2)
    tables.log(
        TOKEN,
        (
            f"{TRANSFER.digest},0x{'f' * 24}{ALICE[2:]},0x{'f' * 24}{ZERO_ADDRESS[2:]}",
            f"0x{encode_word(3)}",
        ),
    )
    for i, payload in enumerate(make_malformed_payloads(TRANSFER_CALL.call(BOB, 5))):
        tables.transaction(f"broken {i}", TOKEN, payload, block_at_day(20.9), i)
        tables.trace(
            f"broken {i}",
            TOKEN,
            payload,
            "Reverted" if i % 2 else None,
            block_at_day(20.9),
            i,
            9,
        )
    for index, error, hours_late in [(None, None, 0), (None, "", 600), (3, None, 0)]:
        tables.trace(
            None,
            TOKEN,
            TRANSFER_CALL.call(BOB, 1),
            error,
            index=index,
            hours_late=hours_late,
        )
    tables.trace(None, ALICE, None, index=None)
    tables.transaction("creation", None, TRANSFER_CALL.call(BOB, 1))
    tables.trace("creation", None, TRANSFER_CALL.call(BOB, 1))

    # A wallet reached early via a long transfer path and late via a short one, and a wallet with only a self-transfer.
    relay_wallets = [ZERO_ADDRESS, *(address(f"relay {i}") for i in range(8))]
    for i in range(8):
        tables.log(
            address("relay token"),
            TRANSFER.log(relay_wallets[i], relay_wallets[i + 1], 1),
            block=10 + i,
        )
    tables.log(
        address("relay token"),
        TRANSFER.log(ZERO_ADDRESS, relay_wallets[5], 1),
        block=99,
    )
    tables.log(address("relay token"), TRANSFER.log(CAROL, CAROL, 1))
    for i in range(30):
        nft_transfer = ITEM_TRANSFER.log(
            rng.choice(wallets), rng.choice(wallets[:3]), rng.choice(amounts[-5:])
        )
        collection = rng.choice([ITEMS, LAB, address("unregistered items")])
        tables.log(collection, nft_transfer, rng.randrange(5), copies=1 + i % 2)


def _add_pool_logs(tables: Tables, rng: random.Random) -> None:
    for _ in range(150):
        pool = rng.choice([POOL, POOL, address("unregistered pool")])
        block = block_at_day(rng.randrange(2, 12) / 2)
        txn = f"trade {block} {rng.randrange(2)}"
        if rng.random() < 0.5:
            topics, data = SYNC.log(
                *(rng.choice([0, 3, 10**30, 2**112 - 1]) for _ in range(2))
            )
            payload = (topics, "0xff" + data[4:])
        else:
            amounts = [
                rng.choice(
                    [0, -1, -(2**64), -(2**120), -(2**255), 2**255 - 1, -(10**40)]
                )
                for _ in range(2)
            ]
            payload = SWAP.log(
                ALICE, *amounts, rng.choice([0, -1, -(2**23), 2**23 - 1]), BOB
            )
        tables.log(pool, payload, block, txn, copies=rng.choice([1, 1, 2]))
    for payload in make_malformed_logs(*SYNC.log(1, 2)) + make_malformed_logs(
        *SWAP.log(ALICE, -1, 1, 1, BOB)
    ):
        tables.log(POOL, payload, block_at_day(3))


def _add_nested_type_rows(tables: Tables) -> None:
    for i, text in enumerate(EDGE_CASE_TEXTS):
        tables.log(
            LAB, RECORD_SET.log("label", text, "0x" + "ab" * 11 * i, i % 2 == 0, ALICE)
        )
        tables.log(
            LAB, NESTED.log([[255, text]] * i, [1, 2], -i, [[True, False]] * (i % 3))
        )
    valid_logs = [
        RECORD_SET.log("label", "text", "0x01", True, ALICE),
        NESTED.log([[1, "a"]], [1, 2], -128, [[True, True]]),
    ]
    for payload in [
        variant
        for log in [*valid_logs, PING.log()]
        for variant in make_malformed_logs(*log)
    ]:
        tables.log(LAB, payload, block_at_day(12), hours_late=30)

    orders = [
        FILL_ORDER.call(
            [ALICE, [[TOKEN, MAX_UINT256]] * (n % 3), 2**64 - 1, text], "0x01"
        )
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    multicalls = [
        MULTICALL.call([]),
        MULTICALL.call(["0x", "0x01", MULTICALL.call([]), MULTICALL.digest[:10]]),
    ]
    for _ in range(25):
        multicalls.append(
            MULTICALL.call([TRANSFER_CALL.call(BOB, len(multicalls)), multicalls[-1]])
        )
    payloads = [
        *orders,
        *multicalls,
        *make_malformed_payloads(orders[1]),
        *make_malformed_payloads(multicalls[1]),
        function("foo").call(),
    ]
    for i, payload in enumerate(payloads):
        target = LAB if i % 7 else None
        tables.transaction(f"nested {i}", target, payload, index=i, copies=1 + i % 2)
        tables.trace(
            f"nested {i}", LAB, payload, "Reverted" if i % 5 == 0 else None, index=i
        )


def _add_proxy_rows(tables: Tables) -> None:
    proxy = address("proxy")
    tables.register(proxy, build_abi_json(UPGRADED))
    malformed_logs = [(TRANSFER.digest, "0x"), (UPGRADED.digest, "0x"), (None, None)]
    for block, target in enumerate(
        [None, TOKEN, LAB, address("nobody"), address(3), POOL]
    ):
        if target:
            tables.log(
                proxy, UPGRADED.log(target), block, hours_late=100 - block, copies=2
            )
        for payload in [TRANSFER.log(ALICE, BOB, block), *malformed_logs]:
            tables.log(proxy, payload, block, copies=2)
        valid_call = TRANSFER_CALL.call(BOB, block)
        for index, payload in enumerate(
            [
                valid_call,
                valid_call[:-2],
                APPROVE_CALL.call(BOB, MAX_UINT256),
                "0x",
                None,
            ]
        ):
            tables.transaction(
                f"delegated {block} {index}", proxy, payload, block, index, copies=2
            )
        tables.trace(
            f"delegated {block} 0",
            proxy,
            valid_call,
            "Reverted" if block % 2 else None,
            block,
        )
    proxy_chain = [*(address(f"link {i}") for i in range(11)), proxy]
    cyclic_chain = [address(f"loop {i}") for i in (0, 1, 2, 3, 1)]
    for path in (
        proxy_chain,
        cyclic_chain,
        [address("selfish")] * 2,
        [address("dead end"), address(3)],
    ):
        for source, target in zip(path, path[1:]):
            tables.log(source, UPGRADED.log(target))


def _add_unknown_signature_rows(tables: Tables) -> None:
    for i in range(12):
        contract = address(f"mystery {i % 5}")
        tables.log(
            contract, event(f"Mystery{i % 4}", "bool").log(True), i, copies=1 + i % 3
        )
        tables.trace(
            f"mystery {i}", contract, function(f"mystery{i % 3}").call(), block=i
        )
    tables.trace(
        "mystery", address("only failed"), TRANSFER_CALL.call(BOB, 1), "Reverted"
    )


def _add_warehouse_rows(tables: Tables) -> None:
    transfer_view = f"ns_{TOKEN}_evt_Transfer"
    owners = [
        "ABI_VIEW_MANAGER_PROD",
        "ABI-VIEW-MANAGER2",
        "ABI_VIEW_MANAGER",
        "abi_view_manager_dev",
        "ANALYST",
        None,
    ]
    view_names = [
        f"NS_{POOL.upper()}_EVT_SYNC",
        "NS_0XSTALE",
        "NS_OLD_0X",
        "NSX0X",
        "ns_0xlower",
        "NS_0X É",
    ]
    for i, owner in enumerate(
        [*owners, "ABI_VIEW_MANAGER\n", " ABI_VIEW_MANAGER_PROD"]
    ):
        for schema in ("ETHEREUM_CONTRACTS", "ethereum_contracts"):
            for name in view_names:
                tables.add(raw.VIEW_LIST, name + "X" * i, schema, owner, day_start(28))
    tables.add(
        raw.VIEW_LIST, transfer_view.upper(), "ETHEREUM_CONTRACTS", None, day_start(28)
    )

    for i, body in enumerate(MALFORMED_MESSAGE_BODIES):
        tables.deliver(f"broken-{i}", body)
    statements = [
        "\x0b\f CREATE OR REPLACE VIEW ethereum_contracts.größe",
        "CREATE OR REPLACE VIEW ethereum_contracts. nameless",
        "create or replace view ethereum_contracts.lower",
        "SELECT 'CREATE OR REPLACE VIEW ethereum_contracts.quoted'",
        "\N{NO-BREAK SPACE}",
    ]
    bodies = [
        "{}",
        build_message_body(None, "anonymous", extra=[1.5]),
        build_message_body(ITEMS, "miscounted", number_of_statements=-1),
        build_message_body(ITEMS, "uncounted", number_of_statements=None),
        build_message_body(
            LAB,
            sql_statements="; \t;".join(statements),
            number_of_statements=len(statements),
        ),
        *(
            build_message_body(contract, transfer_view, transfer_view.lower())
            for contract in [TOKEN, MIXED_CASE_TOKEN, POOL, TOKEN]
        ),
        *(
            build_message_body(address(label), "other")
            for label in [0, "nobody", "1 logs", "0 logs"]
        ),
    ]
    for i, body in 2 * list(enumerate(bodies)):
        tables.deliver(f"message-{i}", body, on_day=1 + i % 2)

    runs = [
        ("ns", None, None, None, None, None),
        ("nss", False, True, -1, 0, ""),
        (None, False, False, 3, 2, "," + TOKEN),
        (
            "n'`{s}",
            False,
            False,
            1,
            1000,
            f"{TOKEN}, {LAB},{address('0 logs')},{TOKEN},",
        ),
        ("ns", False, True, 2**40, 5, None),
        ("ns", False, False, 0, 10**6, None),
        ("ns", True, True, 0, 5, ""),
        ("dev", True, False, 2, 5, TOKEN),
    ]
    for run_id, options in enumerate(runs):
        tables.add(raw.RUN_OPTIONS, run_id, *options)


def build_edge_case_chain() -> Tables:
    """Build all raw tables with their rows in random order."""
    tables, rng = Tables(), random.Random(7)
    _add_registry_rows(tables)
    _tokens(tables, rng)
    _add_pool_logs(tables, rng)
    _add_nested_type_rows(tables)
    _add_proxy_rows(tables)
    _add_unknown_signature_rows(tables)
    _add_warehouse_rows(tables)
    for rows in tables.rows.values():
        rng.shuffle(rows)
    return tables
