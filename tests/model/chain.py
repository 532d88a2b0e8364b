"""Reference model for the queries that load, decode and publish logs and calls."""

import re
from collections import Counter, namedtuple
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from tests.model import abi
from tests.model.registry import (
    SCHEMA,
    RegistryModel,
    build_candidate_views,
    group_by_key,
    is_managed,
    nulls_last_key,
    parse_message_body,
    settle,
    sha256_hex,
    upper,
)

TOKEN = "0x2cd0947b6bc9862ae1da09a32f9df35f6b472857"
CUTOFF = datetime(2024, 3, 21, tzinfo=UTC)

Call = namedtuple("Call", "address hash block index error input")
Decoded = namedtuple(
    "Decoded", "view block hash index success values args_json fault source"
)


def declare_signature(name, *types):
    """Return the signature hash and input definitions. A trailing ``*`` marks a type as indexed."""
    inputs = [("", abi_type.rstrip("*"), abi_type.endswith("*")) for abi_type in types]
    return abi.keccak(f"{name}({','.join(arg[1] for arg in inputs)})"), inputs


TRANSFER = declare_signature("Transfer", "address*", "address*", "uint256")
SWAP = declare_signature("Swap", "address*", "int256", "int256", "int24", "address*")
TRANSFER_CALL = declare_signature("transfer", "address", "uint256")


def place(log):
    return log.block_number, log.log_index


def is_late(log):
    return log.loaded_at - log.block_timestamp > timedelta(hours=1)


def deduplicate_logs(logs):
    """Deduplicate and sort logs by block number and log index."""
    return sorted({place(log): log for log in logs}.values(), key=place)


def as_call(row):
    txn_hash = row.hash if hasattr(row, "hash") else row.transaction_hash
    return Call(
        row.to_address,
        txn_hash,
        row.block_number,
        row.transaction_index,
        vars(row).get("error"),
        row.input,
    )


def group_calls_by_transaction(calls):
    fn_calls = [
        call
        for call in calls
        if call.address is not None and abi.SELECTOR_PATTERN.match(call.input or "")
    ]
    return group_by_key(
        fn_calls,
        lambda call: (call.address, call.input[:10], call.hash, call.block, call.index),
    )


def kept(calls):
    return min(calls, key=lambda call: nulls_last_key(call.error, call.input))


def to_typed_values(inputs, values):
    """Convert decoded scalar values to their representation in a typed view."""
    if values is None:
        return [None] * len(inputs)
    return [
        str(v) if abi.column_type(arg[1]) == "string" else v
        for arg, v in zip(inputs, values)
    ]


def add_row_numbers(rows, sort_key):
    return [
        (*row, row_number)
        for row_number, row in enumerate(sorted(rows, key=sort_key), 1)
    ]


def decoded_events(manifest, logs):
    views = group_by_key(
        manifest, lambda view: (view.kind, view.address, view.sig_hash)
    )
    for log in logs:
        for view in views.get(("evt", log.address, (log.topics or "")[:66]), []):
            values, decode_error = abi.decode_log(view.inputs, log.topics, log.data)
            location = (log.block_number, log.transaction_hash, log.log_index)
            yield Decoded(
                view,
                *location,
                True,
                values,
                abi.args_json(view.inputs, values),
                decode_error,
                log,
            )


def decoded_calls(manifest, calls, collapse=True):
    views = group_by_key(
        manifest, lambda view: (view.kind, view.address, view.sig_hash)
    )
    for call in (
        map(kept, group_calls_by_transaction(calls).values()) if collapse else calls
    ):
        for view in views.get(("fn", call.address, (call.input or "")[:10]), []):
            values, decode_error = abi.decode_call(view.inputs, call.input)
            location = (call.block, call.hash, call.index)
            yield Decoded(
                view,
                *location,
                call.error is None,
                values,
                abi.args_json(view.inputs, values),
                decode_error,
                call,
            )


def totals(rows):
    return (
        len(rows),
        sum(row.fault is not None for row in rows),
        sum(not row.success for row in rows),
    )


class Chain(RegistryModel):
    @cached_property
    def calls(self):
        return list(map(as_call, self.transactions + self.traces))

    @cached_property
    def published_events(self):
        return list(decoded_events(self.manifest, self.logs))

    @cached_property
    def published_calls(self):
        return list(decoded_calls(self.manifest, self.calls))

    def _rows_by_view(self, manifest):
        rows = [
            *decoded_events(manifest, self.logs),
            *decoded_calls(manifest, self.calls),
        ]
        return {view.view_name: [] for view in manifest} | group_by_key(
            rows, lambda row: row.view.view_name
        )

    def _kept_calls(self, signature):
        """Yield one function's calls with their decoded values, deduplicated per contract and transaction."""
        for key, calls in group_calls_by_transaction(self.calls).items():
            if signature[0].startswith(key[1]):
                yield kept(calls), abi.decode_call(signature[1], kept(calls).input)[0]

    def scan_logs(self):
        return [tuple(vars(row).values()) for row in self.logs]

    def scan_transactions(self):
        return [tuple(vars(row).values()) for row in self.transactions]

    def scan_traces(self):
        return [tuple(vars(row).values()) for row in self.traces]

    def event_envelope(self):
        return [
            (log.address, log.block_number, log.transaction_hash, log.log_index)
            for log in self.logs
        ]

    def align_call_sources(self):
        return self.calls

    def call_success_flag(self):
        return [
            (call.address, call.block, call.hash, call.index, call.error is None)
            for call in self.calls
        ]

    def union_calls(self):
        return {(*call, call.error is None) for call in self.calls}

    def one_call_per_transaction(self):
        for key, calls in group_calls_by_transaction(self.calls).items():
            group_stats = any(call.error is None for call in calls), len(
                {call.input for call in calls}
            )
            yield *key, kept(calls).error, kept(calls).input, kept(
                calls
            ).error is None, *group_stats

    def load_chain_logs(self):
        for key, (log, *duplicates) in group_by_key(self.logs, place).items():
            topics = log.topics.split(",") if log.topics else []
            if len(topics) > 4 or not all(map(abi.TOPIC_PATTERN.fullmatch, topics)):
                validation_result = ("bad_topics", None, None)
            elif not abi.HEX_PATTERN.fullmatch(log.data or ""):
                validation_result = ("bad_data", None, None)
            else:
                validation_result = ("clean", len(topics), len(log.data[2:]) // 2)
            yield *key, log.address, log.transaction_hash, *validation_result, 1 + len(
                duplicates
            )

    def load_chain_calls(self):
        def classify_call(call):
            conditions = {
                "no_transaction": call.hash is None,
                "creation": call.address is None,
                "bad_input": not abi.HEX_PATTERN.fullmatch(call.input or ""),
                "no_selector": len(call.input or "") < 10,
                "call": True,
            }
            return next(filter(conditions.get, conditions))

        for origin, rows in (
            ("transaction", self.transactions),
            ("trace", self.traces),
        ):
            for key, calls in group_by_key(
                map(as_call, rows), lambda call: (call.block, classify_call(call))
            ).items():
                failed_count = sum(call.error is not None for call in calls)
                yield origin, *key, len(calls), failed_count, len(
                    {call.address for call in calls} - {None}
                )

    def chain_consistency_audit(self):
        logs = group_by_key(self.logs, lambda log: log.transaction_hash)
        transactions = group_by_key(self.transactions, lambda row: row.hash)
        traces = group_by_key(self.traces, lambda row: row.transaction_hash)
        for txn_hash in {*logs, *transactions, *traces} - {None}:
            txn_logs, txn_rows, txn_traces = (
                table.get(txn_hash, []) for table in (logs, transactions, traces)
            )
            blocks = {row.block_number for row in txn_logs + txn_rows + txn_traces}
            traced = {(trace.to_address, trace.input) for trace in txn_traces}
            violations = {
                "no_transaction": not txn_rows,
                "no_trace": not txn_traces,
                "several_blocks": len(blocks) > 1,
                "no_matching_trace": txn_rows
                and traced
                and (txn_rows[0].to_address, txn_rows[0].input) not in traced,
            }
            for violation in filter(violations.get, violations):
                yield txn_hash, violation, len(txn_logs), len(txn_traces), min(blocks)

    def match_event_logs(self):
        return [
            row for row in self.scan_logs() if (row[1] or "").startswith(TRANSFER[0])
        ]

    def match_function_calls(self):
        return [
            call
            for call in self.calls
            if call.address is not None and (call.input or "")[:10] == "0xa9059cbb"
        ]

    def typed_events(self, signature=TRANSFER):
        for envelope, log in zip(self.event_envelope(), self.logs):
            if (log.topics or "").startswith(signature[0]):
                yield *envelope, *to_typed_values(
                    signature[1], abi.decode_log(signature[1], log.topics, log.data)[0]
                )

    def typed_calls(self):
        for call, values in self._kept_calls(TRANSFER_CALL):
            yield call.address, call.block, call.hash, call.index, call.error is None, *to_typed_values(
                TRANSFER_CALL[1], values
            )

    def order_events(self):
        return add_row_numbers(self.typed_events(), lambda row: (row[1], row[3]))

    def order_calls(self):
        return add_row_numbers(
            self.typed_calls(),
            lambda row: nulls_last_key(row[1], row[3], row[2], row[0]),
        )

    def event_view(self):
        return add_row_numbers(
            [row for row in self.typed_events() if row[0] == TOKEN],
            lambda row: (row[1], row[3]),
        )

    def function_view(self):
        rows = [row for row in self.typed_calls() if row[0] == TOKEN]
        return add_row_numbers(rows, lambda row: nulls_last_key(row[1], row[3], row[2]))

    def swap_events(self):
        return self.typed_events(SWAP)

    def record_events(self):
        return self.typed_events(
            declare_signature(
                "RecordSet", "string*", "string", "bytes", "bool", "address*"
            )
        )

    def order_call_legs(self):
        fill_order = declare_signature(
            "fillOrder", "(address,(address,uint256)[],uint64,string)", "bytes"
        )
        for call, values in self._kept_calls(fill_order):
            maker, legs, expiry, memo = values[0] if values else (None, [], None, None)
            for leg in [
                (i, token, str(amount)) for i, (token, amount) in enumerate(legs)
            ] or [(None, None, None)]:
                yield *call[:4], call.error is None, maker, expiry, memo, *leg

    def unwrap_multicalls(self):
        sig_hash, inputs = declare_signature("multicall", "bytes[]")

        def flatten_calls(payload, path):
            values = (
                abi.decode_call(inputs, payload)[0]
                if payload.startswith(sig_hash[:10])
                else None
            )
            if values is None:
                yield ".".join(map(str, path)), len(path), (
                    payload[:10] if len(payload) >= 10 else None
                ), payload
            for i, inner_payload in enumerate(values[0] if values else []):
                yield from flatten_calls(inner_payload, [*path, i])

        for call in set(map(as_call, self.transactions)):
            if (call.input or "").startswith(sig_hash[:10]):
                yield from (
                    (call.hash, call.address, *leaf)
                    for leaf in flatten_calls(call.input, [])
                )

    def route_by_signature(self):
        rows = [
            *self.published_events,
            *decoded_calls(self.manifest, self.calls, collapse=False),
        ]
        return [
            (r.view.view_name, r.view.signature, r.view.kind, r.view.address, *r[1:4])
            for r in rows
        ]

    def publish_event_tables(self):
        return [
            (r.view.view_name, r.view.address, *r[1:4], r.args_json, bool(r.fault))
            for r in self.published_events
        ]

    def publish_call_tables(self):
        return [
            (r.view.view_name, r.view.address, *r[1:5], r.args_json, bool(r.fault))
            for r in self.published_calls
        ]

    decoded_events = stream_decoded_events = publish_event_tables
    decoded_calls = stream_decoded_calls = publish_call_tables

    def argument_columns(self):
        for row in self.published_events:
            if (
                row.view.sig_hash,
                [("", *arg[1:]) for arg in row.view.inputs],
            ) == TRANSFER:
                yield row.view.view_name, row.view.address, *row[1:4], *to_typed_values(
                    TRANSFER[1], row.values
                )

    def decode_all_contracts(self):
        rows = self._rows_by_view(self.manifest)
        for view in self.manifest:
            blocks = [row.block for row in rows[view.view_name]] or [None]
            yield view.view_name, view.address, view.kind, *totals(
                rows[view.view_name]
            ), min(blocks), max(blocks)

    def stream_publish_contracts(self):
        messages = [parse_message_body(delivery.body) for delivery in self.deliveries]
        requested = {address for status, address, *_ in messages if status == "applied"}
        manifest = settle([pair for pair in self.pairs if pair.address in requested])
        rows = self._rows_by_view(manifest)
        return [
            (view.view_name, view.address, view.kind, *totals(rows[view.view_name])[:2])
            for view in manifest
        ]

    def register_typed_views(self):
        envelope_schemas = {
            "evt": "contract_address:string evt_block_number:bigint evt_tx_hash:string evt_index:bigint",
            "fn": "contract_address:string txn_block_number:bigint txn_hash:string txn_index:bigint success:boolean",
        }
        for view in self.manifest:
            columns = [
                column.split(":") for column in envelope_schemas[view.kind].split()
            ] + [
                (
                    "inp_" + name,
                    (
                        "string"
                        if indexed and abi.is_hashed(canonical)
                        else abi.column_type(canonical)
                    ),
                )
                for name, canonical, indexed in view.inputs
            ]
            yield from (
                (view.view_name, position, *column)
                for position, column in enumerate(columns)
            )

    def resume_interrupted_publish(self):
        rows = self.published_events + self.published_calls
        block_ranges = group_by_key(
            rows, lambda row: (row.view.view_name, row.block // 50000 * 50000)
        )
        return [(*key, *totals(rows)) for key, rows in block_ranges.items()]

    def decode_log_arguments(self):
        for row in decoded_events(self.manifest, deduplicate_logs(self.logs)):
            for i, ((name, canonical, _), value) in enumerate(
                zip(row.view.inputs, row.values or [])
            ):
                text = str(value) if type(value) in (int, str) else abi.to_json(value)
                yield row.view.view_name, row.block, row.index, i, name, canonical, text

    def decode_every_call(self):
        counts = Counter(map(as_call, self.traces))
        for row in decoded_calls(self.manifest, counts, collapse=False):
            yield row.view.view_name, *row.source[1:5], row.args_json, bool(
                row.fault
            ), counts[row.source]

    def quarantine_bad_payloads(self):
        return {
            (
                r.view.view_name,
                r.view.kind,
                *r[1:4],
                r.fault,
                r.source.data if r.view.kind == "evt" else r.source.input,
            )
            for r in self.published_events + self.published_calls
            if r.fault
        }

    def merge_new_events(self):
        initial_logs = [log for log in self.logs if log.loaded_at < CUTOFF]
        counts = Counter(log.address for log in initial_logs)
        manifest = settle([pair for pair in self.pairs if counts[pair.address] >= 5])
        existing = {
            (row.view.view_name, row.block, row.index)
            for row in decoded_events(manifest, initial_logs)
        }
        for row in decoded_events(self.manifest, deduplicate_logs(self.logs)):
            key = (row.view.view_name, row.block, row.index)
            yield *key, row.hash, row.args_json, (
                "kept" if key in existing else "inserted"
            )

    def merge_late_calls(self):
        def index_by_merge_key(rows):
            return {
                (row.view.view_name, row.hash, row.block, row.index): (
                    row.success,
                    row.args_json,
                )
                for row in rows
            }

        initial_calls = [
            as_call(row)
            for row in self.transactions + self.traces
            if row.loaded_at < CUTOFF
        ]
        existing = index_by_merge_key(decoded_calls(self.manifest, initial_calls))
        for key, value in index_by_merge_key(self.published_calls).items():
            yield *key, *value, (
                "inserted"
                if key not in existing
                else "kept" if existing[key] == value else "updated"
            )

    def republish_changed_abis(self):
        manifests = (
            settle([pair for pair in self._active() if pair.loaded_at < CUTOFF]),
            self.manifest,
        )
        old, new = (
            {view.view_name: (view.sig_hash, view.inputs_json) for view in manifest}
            for manifest in manifests
        )
        rows_before, rows_after = map(self._rows_by_view, manifests)
        for name in old | new:
            change_type = (
                "added"
                if name not in old
                else "removed" if name not in new else "replaced"
            )
            action = "unchanged" if old.get(name) == new.get(name) else change_type
            yield name, action, len(rows_before.get(name, [])), len(
                rows_after.get(name, [])
            )

    def _with_totals(self, views, get_extra_value):
        rows = self._rows_by_view(views)
        for view in views:
            definition = view.view_name, *view.pair.key, view.sig_hash, view.inputs_json
            yield *definition, get_extra_value(view), *totals(rows[view.view_name])[:2]

    def extend_publication(self):
        manifests = settle(
            [pair for pair in self._active() if pair.loaded_at < CUTOFF]
        ), settle(self._listed())
        old, new = (
            {upper(view.view_name): view for view in views} for views in manifests
        )
        actions = dict.fromkeys(old, "kept") | {
            name: "replaced" if name in old else "created" for name in new
        }
        return self._with_totals(
            list((old | new).values()), lambda view: actions[upper(view.view_name)]
        )

    def _sent_last(self):
        by_name = group_by_key(
            build_candidate_views(self._active(), "dev"),
            lambda view: upper(view.view_name),
        )
        return [
            min(views, key=lambda view: (CUTOFF - view.pair.loaded_at, view.rank))
            for views in by_name.values()
        ]

    def stream_replace_views(self):
        return self._with_totals(self._sent_last(), lambda view: view.pair.loaded_at)

    def stream_live_publication(self):
        for name, rows in self._rows_by_view(self._sent_last()).items():
            for row in rows:
                success = None if row.view.kind == "evt" else row.success
                yield name, row.view.pair.abi_id, row.view.kind, *row[
                    1:4
                ], success, row.args_json, bool(row.fault)

    def redeliver_failed_items(self):
        existing = {
            view.table_name: is_managed(view)
            for view in self.views
            if view.table_schema == SCHEMA
        }
        items = group_by_key(
            build_candidate_views(self._active()), lambda view: view.pair.key
        )
        conflicts = {
            key: {existing.get(upper(view.view_name)) for view in views} - {None}
            for key, views in items.items()
        }
        manifest = settle(
            [views[0].pair for key, views in items.items() if all(conflicts[key])]
        )
        rows = self._rows_by_view(manifest)
        views_by_pair = group_by_key(manifest, lambda view: view.pair.key)
        for key, managed_flags in conflicts.items():
            counts = [len(rows[view.view_name]) for view in views_by_pair.get(key, [])]
            yield *key, 1 + len(managed_flags) if all(managed_flags) else 3, all(
                managed_flags
            ), len(counts), sum(counts)

    def run_view_life_cycle(self):
        existing, view_stats = {
            (view.table_schema, view.table_name): is_managed(view)
            for view in self.views
        }, {}
        for run in sorted(self.runs, key=lambda run: run.run_id):
            count_before, manifest = len(existing), []
            if run.drop_views and not run.dry_run:
                existing, view_stats = {
                    key: False for key, managed in existing.items() if not managed
                }, {}
            elif not run.dry_run:
                manifest = settle(self._selected_by(run), run.view_namespace or "")
                rows = self._rows_by_view(manifest)
                existing |= {(SCHEMA, upper(view.view_name)): True for view in manifest}
                view_stats |= {
                    upper(view.view_name): (view.kind, len(rows[view.view_name]))
                    for view in manifest
                }
            created = max(len(existing) - count_before, 0)
            dropped = max(count_before - len(existing), 0)
            row_counts = [
                sum(n for view_kind, n in view_stats.values() if view_kind == kind)
                for kind in ("evt", "fn")
            ]
            yield run.run_id, created, len(manifest) - created, dropped, len(
                existing
            ), *row_counts

    def create_named_views(self):
        views = settle(self._listed())
        initial_calls = [
            as_call(row)
            for row in self.transactions + self.traces
            if row.loaded_at < CUTOFF
        ]
        initial_logs = [log for log in self.logs if log.loaded_at < CUTOFF]
        initial_rows = [
            *decoded_events(views, initial_logs),
            *decoded_calls(views, initial_calls),
        ]
        counts_before = Counter(row.view.view_name for row in initial_rows)
        rows_after = self._rows_by_view(views)
        for view in views:
            sanitized, replacements = re.subn("[^A-Za-z0-9_]", "_", view.view_name)
            sql_name = f"{SCHEMA}.{sanitized}{f'_{sha256_hex(upper(view.view_name))[:8]}' if replacements else ''}".lower()
            column_count = len(view.inputs) + (4 if view.kind == "evt" else 5)
            counts = (
                column_count,
                counts_before[view.view_name],
                len(rows_after[view.view_name]),
            )
            yield view.view_name, view.address, view.kind, sql_name, *counts

    def retract_forked_calls(self):
        blocks = {row.hash: row.block_number for row in self.transactions}
        for row in self.published_calls:
            block = blocks.get(row.hash)
            status = (
                "unconfirmed"
                if block is None
                else "confirmed" if block == row.block else "retracted"
            )
            yield row.view.view_name, row.hash, row.block, row.index, row.success, row.args_json, block, status

    def backfill_date_range(self):
        partitions = group_by_key(
            self.published_events,
            lambda row: (row.view.view_name, row.source.block_timestamp.date()),
        )
        for (name, day), rows in partitions.items():
            if not date(2024, 3, 8) <= day <= date(2024, 3, 14):
                rows = [row for row in rows if not is_late(row.source)]
            if rows:
                yield name, day, len(rows), sum(
                    is_late(row.source) for row in rows
                ), totals(rows)[1]

    def stream_contract_activation(self):
        with_abi = {pair.address for pair in self.pairs}
        for address, logs in group_by_key(self.logs, lambda log: log.address).items():
            if address in with_abi and len(logs) >= 5:
                yield address, len(logs), sorted(log.loaded_at for log in logs)[4]

    def stream_hourly_event_counts(self):
        def get_hourly_key(log):
            return (
                log.address,
                (log.topics or "")[:66],
                log.block_timestamp.replace(minute=0, second=0, microsecond=0),
            )

        return [
            (*key, len(logs), sum(map(is_late, logs)))
            for key, logs in group_by_key(
                deduplicate_logs(self.logs), get_hourly_key
            ).items()
        ]
