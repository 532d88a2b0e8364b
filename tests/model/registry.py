"""Reference model for the registry, producer, consumer and view listing queries."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import abi

SCHEMA = "ETHEREUM_CONTRACTS"
WHITE_SPACE = " \t\n\r\f\v"


def sha256_hex(text):
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


def upper(text):
    return text.encode().upper().decode()


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


def build_view_definitions(pair, namespace="ns"):
    definitions, used_names = [], set()
    for index, entry in enumerate(pair.entries):
        kind = {"event": "evt", "function": "fn"}.get(entry["type"])
        if kind is None:
            continue
        base_name = entry.get("name") or ""
        names = (
            [base_name, *(f"{base_name}{n}" for n in range(len(used_names)))]
            if (kind, base_name) in used_names
            else [base_name]
        )
        name = next(name for name in names if (kind, name) not in used_names)
        used_names.add((kind, name))
        inputs = [
            (
                param.get("name") or (f"arg{i}" if kind == "evt" else f"inp_{i}"),
                abi.canonical_type(param),
                kind == "evt" and bool(param.get("indexed")),
            )
            for i, param in enumerate(entry.get("inputs") or [])
        ]
        signature = f"{base_name}({','.join(param[1] for param in inputs)})"
        input_dicts = [
            dict(zip(("name", "type", "indexed"), param)) for param in inputs
        ]
        definitions.append(
            SimpleNamespace(
                key=(pair.address, pair.abi_id, index),
                rank=(pair.abi_id, index, pair.address),
                address=pair.address,
                pair=pair,
                kind=kind,
                name=name,
                signature=signature,
                sig_hash=abi.keccak(signature)[: 66 if kind == "evt" else 10],
                view_name=f"{namespace}_{pair.address}_{kind}_{name}",
                inputs=inputs,
                inputs_json=json.dumps(
                    input_dicts, separators=(",", ":"), ensure_ascii=False
                ),
            )
        )
    return definitions


def outcome(pair, namespace="ns"):
    if pair.reason:
        return "invalid"
    definitions = build_view_definitions(pair, namespace)
    if any(len(d.view_name.encode()) > 255 for d in definitions):
        return "long_name"
    return "planned" if definitions else "empty"


def build_candidate_views(pairs, namespace="ns"):
    return [
        view
        for pair in pairs
        if outcome(pair, namespace) == "planned"
        for view in build_view_definitions(pair, namespace)
    ]


def settle(pairs, namespace="ns"):
    views_by_name = group_by_key(
        build_candidate_views(pairs, namespace), lambda view: upper(view.view_name)
    )
    return [
        min(candidates, key=lambda view: view.rank)
        for candidates in views_by_name.values()
    ]


def count_entries_by_kind(pair):
    kinds = [d.kind for d in build_view_definitions(pair)]
    return (None, None) if pair.reason else (kinds.count("evt"), kinds.count("fn"))


def is_managed(view):
    return view.table_schema == SCHEMA and bool(
        re.match("ABI.VIEW.MANAGER.", view.table_owner or "", re.DOTALL)
    )


def parse_message_body(body):
    """Parse a queue message body into (status, contract address, declared statement count, statements)."""
    try:
        fields = json.loads(body, parse_constant=int)
        address, sql, count = (
            default if fields.get(name) is None else fields[name]
            for name, default in (
                ("contract_address", ""),
                ("sql_statements", ""),
                ("number_of_statements", 0),
            )
        )
    except (TypeError, ValueError, AttributeError):
        return "malformed", None, None, []
    if (type(address), type(sql), type(count)) != (str, str, int) or count not in range(
        -(2**63), 2**63
    ):
        return "malformed", None, None, []
    statements = [
        part.lstrip(WHITE_SPACE) for part in sql.split(";") if part.strip(WHITE_SPACE)
    ]
    status = (
        "empty"
        if count == 0
        else "applied" if count == len(statements) else "count_mismatch"
    )
    return status, address, count, statements


class RegistryModel:
    """Each public method computes the expected rows, as tuples, for the query with the same name."""

    def __init__(self, data_dir):
        def read_table(name):
            return [
                SimpleNamespace(**row)
                for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            ]

        self.registry = read_table("deployed_contract_metadata")
        self.logs = read_table("chain_logs")
        self.transactions = read_table("chain_transactions")
        self.traces = read_table("chain_traces")
        self.deliveries = read_table("queue_messages")
        self.views = read_table("warehouse_views")
        self.requested = {
            row.contract_address for row in read_table("requested_contracts")
        } - {None}
        self.runs = read_table("run_options")
        self.log_counts = Counter(log.address for log in self.logs)

    @cached_property
    def pairs(self):
        pairs = []
        for (address, abi_json), rows in group_by_key(
            self.registry, lambda row: (row.contract_address, row.abi)
        ).items():
            reason = abi.get_rejection_reason(address, abi_json)
            pairs.append(
                SimpleNamespace(
                    key=(address, sha256_hex(abi_json)),
                    address=address,
                    abi=abi_json,
                    abi_id=sha256_hex(abi_json),
                    copies=len(rows),
                    loaded_at=min(row.loaded_at for row in rows),
                    reason=reason,
                    entries=[] if reason else json.loads(abi_json),
                )
            )
        return pairs

    @cached_property
    def catalog(self):
        return [d for pair in self.pairs for d in build_view_definitions(pair)]

    @cached_property
    def manifest(self):
        return settle(self._active())

    @cached_property
    def registered(self):
        return {pair.address for pair in self.pairs if not pair.reason}

    def _active(self, min_logs=5, limit=0):
        active = [
            pair
            for pair in self.pairs
            if self.log_counts[pair.address] >= max(min_logs, 1)
        ]
        active.sort(key=lambda pair: (pair.address, pair.abi is not None, pair.abi))
        return active[:limit] if limit > 0 else active

    def _listed(self):
        addresses = self.requested - {""}
        return (
            [pair for pair in self.pairs if pair.address in addresses]
            if addresses
            else self._active()
        )

    def _selected_by(self, run):
        addresses = (run.contract_list or "").split(",")
        if addresses[0]:
            return [pair for pair in self.pairs if pair.address in addresses]
        return self._active(
            5 if run.min_logs is None else run.min_logs, run.contract_limit or 0
        )

    def scan_contract_abis(self):
        return [tuple(vars(row).values()) for row in self.registry]

    def distinct_contract_abis(self):
        return [(pair.address, pair.abi) for pair in self.pairs]

    def filter_contract_list(self):
        addresses = self.requested - {""}
        return [
            pair.key
            for pair in self.pairs
            if not addresses or pair.address in addresses
        ]

    def join_logs_to_contracts(self):
        abi_counts = Counter(pair.address for pair in self.pairs)
        return [
            (log.address, abi_counts[log.address], log.block_number, log.log_index)
            for log in self.logs
            if abi_counts[log.address]
        ]

    def select_contracts(self):
        return [(pair.address, pair.abi) for pair in self._active()]

    def select_active_contracts(self):
        return [(*pair.key, self.log_counts[pair.address]) for pair in self._active()]

    def select_limited_contracts(self):
        return [
            (i, *pair.key, self.log_counts[pair.address])
            for i, pair in enumerate(self._active(limit=20), 1)
        ]

    def validate_abis(self):
        return [(*pair.key, pair.copies, pair.reason) for pair in self.pairs]

    def abi_entries(self):
        return [
            (
                *pair.key,
                i,
                e["type"],
                e.get("name") or "",
                len(e.get("inputs") or []),
                len(e.get("outputs") or []),
            )
            for pair in self.pairs
            for i, e in enumerate(pair.entries)
        ]

    def signature_catalog(self):
        return [
            (
                *d.key,
                d.kind,
                d.name,
                d.signature,
                d.sig_hash,
                d.view_name,
                d.inputs_json,
            )
            for d in self.catalog
        ]

    def stream_signature_catalog(self):
        return [
            (*d.key, d.view_name, d.sig_hash, d.inputs_json, d.pair.loaded_at)
            for d in self.catalog
        ]

    def catalog_events(self):
        return [(*d.key, d.name, d.signature) for d in self.catalog if d.kind == "evt"]

    def catalog_functions(self):
        return [(*d.key, d.name, d.signature) for d in self.catalog if d.kind == "fn"]

    def catalog_event_topics(self):
        return {(d.signature, d.sig_hash) for d in self.catalog if d.kind == "evt"}

    def catalog_selectors(self):
        return {(d.signature, d.sig_hash) for d in self.catalog if d.kind == "fn"}

    def catalog_inputs(self):
        return [
            (*d.key, i, *param, "inp_" + param[0])
            for d in self.catalog
            for i, param in enumerate(d.inputs)
        ]

    def catalog_default_names(self):
        return [
            (*d.key, i, name, "inp_" + name)
            for d in self.catalog
            for i, (name, *_) in enumerate(d.inputs)
            if not d.pair.entries[d.key[2]]["inputs"][i].get("name")
        ]

    def catalog_inputs_json(self):
        return [(*d.key, d.inputs_json) for d in self.catalog]

    def catalog_view_names(self):
        return [(*d.key, d.view_name) for d in self.catalog]

    def view_manifest(self):
        return [
            (
                v.view_name,
                *v.pair.key,
                v.kind,
                v.name,
                v.signature,
                v.sig_hash,
                v.inputs_json,
            )
            for v in self.manifest
        ]

    def view_name_conflicts(self):
        selected_by_name = {upper(view.view_name): view for view in self.manifest}
        for candidate in build_candidate_views(self._active()):
            selected = selected_by_name[upper(candidate.view_name)]
            if candidate.key != selected.key:
                input_difference = (
                    "none"
                    if candidate.inputs_json == selected.inputs_json
                    else "inputs"
                )
                difference = (
                    input_difference
                    if candidate.signature == selected.signature
                    else "signature"
                )
                yield *candidate.key, candidate.view_name, *selected.key[1:], difference

    def produce_dry_run(self):
        return [
            (*pair.key, outcome(pair), *count_entries_by_kind(pair))
            for pair in self._active()
        ]

    def produce_work_items(self):
        for key, views in group_by_key(
            build_candidate_views(self._active()), lambda d: d.pair.key
        ).items():
            views.sort(key=lambda d: d.kind != "evt")
            yield *key, len(views), ",".join(d.view_name for d in views), ",".join(
                d.sig_hash for d in views
            )

    def stream_work_items(self):
        return [(*item[:3], "applied", True) for item in self.produce_work_items()]

    def bundle_definitions(self):
        for key, views in group_by_key(
            build_candidate_views(self.pairs), lambda d: d.pair.key
        ).items():
            bundle = [
                {"kind": d.kind, "entry_index": d.key[2]}
                | {
                    name: getattr(d, name)
                    for name in ("view_name", "name", "signature", "sig_hash")
                }
                | {"inputs": json.loads(d.inputs_json)}
                for d in sorted(views, key=lambda d: d.kind != "evt")
            ]
            yield *key, len(views), json.dumps(
                bundle, separators=(",", ":"), ensure_ascii=False
            )

    def produce_listed_contracts(self):
        for pair in self._listed():
            is_sent = outcome(pair) == "planned"
            yield *pair.key, "sent" if is_sent else outcome(pair), (
                len(build_view_definitions(pair)) if is_sent else 0
            )

    def reject_invalid_abis(self):
        rejected = [pair for pair in self.pairs if outcome(pair) != "planned"]
        return [
            (
                *pair.key,
                "validate" if pair.reason else "plan",
                pair.reason or outcome(pair),
            )
            for pair in rejected
        ]

    def definitions_per_contract(self):
        return [
            (*pair.key, *count_entries_by_kind(pair), len(build_view_definitions(pair)))
            for pair in self.pairs
            if not pair.reason
        ]

    def exclude_long_names(self):
        return [
            pair.key
            for pair in self.pairs
            if outcome(pair) not in ("invalid", "long_name")
        ]

    def skip_empty_contracts(self):
        return [
            (*pair.key, len(build_view_definitions(pair)))
            for pair in self.pairs
            if outcome(pair) == "planned"
        ]

    def run_summary(self):
        counts = Counter(map(outcome, self._active()))
        view_count = len(build_candidate_views(self._active()))
        rate = 100.0 if counts["planned"] else None
        return [
            (
                counts.total(),
                counts["invalid"],
                counts["long_name"],
                counts["empty"],
                counts["planned"],
                counts["planned"],
                view_count,
                rate,
            )
        ]

    def run_entry_point(self):
        for run in self.runs:
            if run.drop_views:
                yield run.run_id, "drop", 0, sum(map(is_managed, self.views)), 0
                continue
            selected = self._selected_by(run)
            planned = [
                pair
                for pair in selected
                if outcome(pair, run.view_namespace or "") == "planned"
            ]
            view_count = sum(len(build_view_definitions(pair)) for pair in planned)
            yield run.run_id, "create", len(selected), view_count, (
                0 if run.dry_run else len(planned)
            )

    def list_managed_views(self):
        return [tuple(vars(view).values()) for view in self.views if is_managed(view)]

    def drop_dry_run(self):
        managed = list(filter(is_managed, self.views))
        return [(view.table_name, view.table_owner, len(managed)) for view in managed]

    def drop_managed_views(self):
        return [
            (v.table_schema, v.table_name, v.table_owner, v.created_at)
            for v in self.views
            if not is_managed(v)
        ]

    def preview_view_changes(self):
        target_names = {upper(view.view_name) for view in self.manifest}
        existing = {
            view.table_name: view for view in self.views if view.table_schema == SCHEMA
        }
        for name in target_names:
            yield (
                (name, "replace", existing[name].table_owner)
                if name in existing
                else (name, "create", None)
            )
        for name, view in existing.items():
            if (
                name not in target_names
                and is_managed(view)
                and name.startswith("NS_0X")
            ):
                yield name, "drop", view.table_owner

    def sync_managed_views(self):
        rows = {
            (v.table_schema, v.table_name): (v.table_owner, None, None, "kept")
            for v in self.views
        }
        target_views = {upper(view.view_name): view for view in self.manifest}
        for name, action, _ in self.preview_view_changes():
            rows.pop((SCHEMA, name), None)
            if view := target_views.get(name):
                rows[SCHEMA, name] = (
                    "ABI_VIEW_MANAGER_PROD",
                    view.pair.abi_id,
                    view.sig_hash,
                    action + "d",
                )
        return [(*key, *row) for key, row in rows.items()]

    def consume_queue_messages(self):
        for delivery in self.deliveries:
            status, address, count, _ = parse_message_body(delivery.body)
            yield delivery.receipt_handle, delivery.message_id, address, count, status, status in (
                "empty",
                "applied",
            )

    def apply_queued_views(self):
        existing = {
            (view.table_schema, view.table_name): ("kept", None, view.created_at)
            for view in self.views
        }
        rows = dict(existing)
        for delivery in sorted(
            self.deliveries, key=lambda message: (message.sent_at, message.message_id)
        ):
            status, _, _, statements = parse_message_body(delivery.body)
            for statement in statements if status == "applied" else []:
                if match := re.match(
                    r"CREATE OR REPLACE VIEW ethereum_contracts\.(\S+)",
                    statement,
                    re.ASCII,
                ):
                    key = (SCHEMA, upper(match[1]))
                    rows[key] = (
                        "replaced" if key in existing else "created",
                        delivery.message_id,
                        delivery.sent_at,
                    )
        return [(*key, *row) for key, row in rows.items()]

    def signature_dictionary(self):
        for key, definitions in group_by_key(
            self.catalog, lambda d: (d.kind, d.signature, d.sig_hash)
        ).items():
            variant_counts = Counter(
                variant
                for variant, _ in {(d.inputs_json, d.address) for d in definitions}
            )
            most_common_variant = min(
                variant_counts, key=lambda variant: (-variant_counts[variant], variant)
            )
            yield *key, len({d.address for d in definitions}), len(
                variant_counts
            ), most_common_variant

    def signature_collisions(self):
        def get_layout_key(d):
            return (
                d.kind,
                d.sig_hash,
                d.signature,
                "".join("01"[indexed] for *_, indexed in d.inputs),
            )

        definitions_by_layout = group_by_key(self.catalog, get_layout_key)
        layout_counts = Counter(key[:2] for key in definitions_by_layout)
        for key, definitions in definitions_by_layout.items():
            if layout_counts[key[:2]] > 1:
                yield *key, layout_counts[key[:2]], len(
                    {d.address for d in definitions}
                )

    def contract_standards(self):
        definitions = group_by_key(self.catalog, lambda d: (d.address, d.kind))
        token_functions = {
            "transfer(address,uint256)",
            "approve(address,uint256)",
            "balanceOf(address)",
        }
        for address in self.registered:
            events, functions = (
                {d.signature for d in definitions.get((address, kind), [])}
                for kind in ("evt", "fn")
            )
            matches = {
                "collectible": {
                    "ownerOf(uint256)",
                    "safeTransferFrom(address,address,uint256)",
                }
                <= functions,
                "token": token_functions <= functions
                and "Transfer(address,address,uint256)" in events,
                "pool": "Sync(uint112,uint112)" in events,
                "proxy": "Upgraded(address)" in events,
                "other": True,
            }
            yield address, next(filter(matches.get, matches)), len(events), len(
                functions
            )

    def interface_groups(self):
        interfaces = {
            address: tuple(sorted({f"{d.kind}:{d.signature}" for d in definitions}))
            for address, definitions in group_by_key(
                self.catalog, lambda d: d.address
            ).items()
        }
        for interface, addresses in group_by_key(interfaces, interfaces.get).items():
            for address in addresses:
                yield address, sha256_hex(";".join(interface)), len(interface), len(
                    addresses
                ), min(addresses)

    def abi_version_changes(self):
        for address, versions in group_by_key(
            [p for p in self.pairs if not p.reason], lambda p: p.address
        ).items():
            versions.sort(key=lambda pair: (pair.loaded_at, pair.abi_id))
            inputs_by_version = [
                {
                    (d.kind, d.signature): d.inputs_json
                    for d in build_view_definitions(pair)[::-1]
                }
                for pair in versions
            ]
            for version in range(2, len(versions) + 1):
                old, new = inputs_by_version[version - 2 : version]
                for key in old | new:
                    if old.get(key) != new.get(key):
                        change = (
                            "added"
                            if key not in old
                            else "removed" if key not in new else "changed"
                        )
                        yield address, version, versions[
                            version - 1
                        ].abi_id, *key, change
