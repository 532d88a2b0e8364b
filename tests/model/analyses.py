"""Reference model for the analytics queries over decoded chain data."""

from collections import Counter, defaultdict, namedtuple
from functools import cached_property

from tests.model import abi
from tests.model.chain import (
    SWAP,
    TRANSFER,
    TRANSFER_CALL,
    Chain,
    as_call,
    declare_signature,
    kept,
    group_calls_by_transaction,
    place,
    deduplicate_logs,
)
from tests.model.registry import group_by_key

ZERO_ADDRESS = "0x" + "0" * 40
SYNC = declare_signature("Sync", "uint112", "uint112")
UPGRADED = declare_signature("Upgraded", "address*")

Transfer = namedtuple("Transfer", "token block index hash time sender recipient amount")


def call_envelope(call):
    return call.address, call.block, call.hash, call.index, call.error is None


def decode_call_to_json(function, payload):
    return abi.args_json(function.inputs, abi.decode_call(function.inputs, payload)[0])


class AnalysesModel(Chain):
    def _events(self, signature):
        """Yield one event's deduplicated, well-formed logs with their decoded values, in chain order."""
        for log in deduplicate_logs(self.logs):
            if (log.topics or "").startswith(signature[0]):
                values, error = abi.decode_log(signature[1], log.topics, log.data)
                if not error:
                    yield log, *values

    @cached_property
    def transfers(self):
        return [
            Transfer(
                log.address,
                *place(log),
                log.transaction_hash,
                log.block_timestamp,
                *values,
            )
            for log, *values in self._events(TRANSFER)
        ]

    def hash_uses(self, traces):
        """Yield (kind, hash, address, block) for each signature hash occurrence in the logs or the given traces."""
        for log in self.logs:
            if abi.TOPIC_PATTERN.match(log.topics or ""):
                yield "evt", log.topics[:66], log.address, log.block_number
        for trace in traces:
            if trace.to_address is not None and abi.SELECTOR_PATTERN.match(
                trace.input or ""
            ):
                yield "fn", trace.input[:10], trace.to_address, trace.block_number

    def decoding_coverage(self):
        events_by_log = group_by_key(
            self.published_events, lambda row: (row.block, row.index)
        )
        with_abi = {pair.address for pair in self.pairs}
        published = {view.address for view in self.manifest}
        for address, logs in group_by_key(self.logs, lambda log: log.address).items():
            matches = [
                events_by_log[place(log)] for log in logs if place(log) in events_by_log
            ]
            decoded_count = sum(any(not row.fault for row in rows) for rows in matches)
            abi_status = "published" if address in published else "unusable_abi"
            status = (
                "no_abi"
                if address not in with_abi
                else "below_threshold" if len(logs) < 5 else abi_status
            )
            counts = (
                len(logs),
                decoded_count,
                len(matches) - decoded_count,
                len(logs) - len(matches),
            )
            yield address, status, *counts, decoded_count / len(logs)

    def unknown_signatures(self):
        known = {(d.kind, d.sig_hash) for d in self.catalog}
        uses = group_by_key(
            [use for use in self.hash_uses(self.traces) if use[:2] not in known],
            lambda use: use[:2],
        )
        ranks = Counter()
        for key in sorted(uses, key=lambda key: (-len(uses[key]), key)):
            ranks[key[0]] += 1
            _, _, addresses, blocks = zip(*uses[key])
            yield *key, len(blocks), len(set(addresses)), min(blocks), ranks[key[0]]

    def decode_unregistered_logs(self):
        events = [d for d in self.catalog if d.kind == "evt"]
        best_variants = {}
        for key, entries in group_by_key(
            events, lambda d: (d.sig_hash, sum(indexed for *_, indexed in d.inputs))
        ).items():
            by_inputs = group_by_key(entries, lambda d: d.inputs_json).values()
            variants = [
                (len({d.address for d in group}), group[0]) for group in by_inputs
            ]
            best_variants[key] = min(
                variants, key=lambda variant: (-variant[0], variant[1].inputs_json)
            )
        for log in deduplicate_logs(self.logs):
            key = ((log.topics or "")[:66], (log.topics or "").count(","))
            if log.address not in self.registered and key in best_variants:
                contract_count, event = best_variants[key]
                values, _ = abi.decode_log(event.inputs, log.topics, log.data)
                yield log.address, *place(
                    log
                ), event.signature, contract_count, abi.args_json(event.inputs, values)

    def decode_unregistered_calls(self):
        best_variants = {}
        for selector, entries in group_by_key(
            [d for d in self.catalog if d.kind == "fn"], lambda d: d.sig_hash
        ).items():
            variants = group_by_key(entries, lambda d: (d.inputs_json, d.signature))
            contract_count = {
                variant: len({d.address for d in group})
                for variant, group in variants.items()
            }
            best = min(
                variants, key=lambda variant: (-contract_count[variant], variant)
            )
            best_variants[selector] = contract_count[best], variants[best][0]
        for call in map(kept, group_calls_by_transaction(self.calls).values()):
            if call.address not in self.registered and call.input[:10] in best_variants:
                contract_count, function = best_variants[call.input[:10]]
                yield *call_envelope(
                    call
                ), function.signature, contract_count, decode_call_to_json(
                    function, call.input
                )

    @cached_property
    def _declared(self):
        return group_by_key(self.catalog, lambda d: (d.kind, d.address, d.sig_hash))

    def _decoded_by(self, address, payload):
        """Decode a call using the contract's ABIs and return its signature and JSON arguments."""
        if entries := self._declared.get(("fn", address, payload[:10])):
            function = min(entries, key=lambda d: d.rank)
            return function.signature, decode_call_to_json(function, payload)
        return None, None

    def decode_batched_calls(self):
        for txn_hash, address, path, _, _, payload in self.unwrap_multicalls():
            yield txn_hash, address, path, *self._decoded_by(address, payload)

    def suggest_abis(self):
        declared = {
            a: {d.sig_hash for d in entries}
            for a, entries in group_by_key(self.catalog, lambda d: d.address).items()
        }
        uses = self.hash_uses([trace for trace in self.traces if trace.error is None])
        for address, contract_uses in group_by_key(uses, lambda use: use[2]).items():
            if address not in self.registered:
                observed = {use[1] for use in contract_uses}
                candidates = [
                    (len(hashes), candidate)
                    for candidate, hashes in declared.items()
                    if observed <= hashes
                ]
                yield address, len(observed), *reversed(
                    min(candidates, default=(None, None))
                )

    def decode_proxy_events(self):
        upgrades = {place(log): target for log, target in self._events(UPGRADED)}
        events = group_by_key(self.catalog, lambda d: (d.kind, d.address, d.sig_hash))
        implementation_by_proxy = {}
        for log in deduplicate_logs(self.logs):
            if place(log) in upgrades:
                implementation_by_proxy[log.address] = upgrades[place(log)]
            elif target := implementation_by_proxy.get(log.address):
                decoded = (None, None)
                if entries := events.get(("evt", target, (log.topics or "")[:66])):
                    event = min(entries, key=lambda d: d.rank)
                    values, _ = abi.decode_log(event.inputs, log.topics, log.data)
                    decoded = (event.signature, abi.args_json(event.inputs, values))
                yield log.address, *place(log), target, *decoded

    def decode_proxy_calls(self):
        upgrades = group_by_key(
            self._events(UPGRADED), lambda upgrade: upgrade[0].address
        )
        for call in map(kept, group_calls_by_transaction(self.calls).values()):
            if targets := [
                target
                for log, target in upgrades.get(call.address, [])
                if log.block_number < call.block
            ]:
                yield *call_envelope(call), targets[-1], *self._decoded_by(
                    targets[-1], call.input
                )

    def resolve_proxy_chains(self):
        implementation_by_proxy = {
            log.address: target for log, target in self._events(UPGRADED)
        }
        for proxy, direct_target in implementation_by_proxy.items():
            visited, target = {proxy}, direct_target
            while target in implementation_by_proxy and target not in visited:
                visited.add(target)
                target = implementation_by_proxy[target]
            if target in visited:
                yield proxy, direct_target, None, None, True, False
            else:
                yield proxy, direct_target, target, len(
                    visited
                ), False, target in self.registered

    def function_failure_rates(self):
        for key, rows in group_by_key(
            self.published_calls, lambda row: (row.view.view_name, row.view.signature)
        ).items():
            errors = Counter(row.source.error for row in rows if not row.success)
            top_error = min(
                errors, key=lambda error: (-errors[error], error), default=None
            )
            yield *key, len(rows), errors.total(), errors.total() / len(rows), top_error

    def transaction_event_sequences(self):
        logs = group_by_key(
            deduplicate_logs(self.logs), lambda log: log.transaction_hash
        )
        events = group_by_key(self.published_events, lambda row: (row.block, row.index))
        calls = group_by_key(
            self.published_calls, lambda row: (*row.source[:4], row.view.sig_hash)
        )
        for call in set(map(as_call, self.transactions)):
            matches = calls.get((*call[:4], (call.input or "")[:10]), [])
            function = min(
                ((row.view.name, row.success) for row in matches), default=(None, None)
            )
            txn_logs = logs.get(call.hash, [])
            names = [
                min((row.view.name for row in events.get(place(log), [])), default="?")
                for log in txn_logs
            ]
            yield call.hash, *function, len(txn_logs), len(
                {log.address for log in txn_logs}
            ), ",".join(names)

    def reconcile_transfer_calls(self):
        events = group_by_key(self.transfers, lambda t: (t.token, t.hash, t.recipient))
        for call, values in self._kept_calls(TRANSFER_CALL):
            if values and call.error is None:
                amounts = [
                    t.amount
                    for t in events.get((call.address, call.hash, values[0]), [])
                ]
                status = (
                    "matched"
                    if values[1] in amounts
                    else "other_amount" if amounts else "no_event"
                )
                yield *call[:4], values[0], str(values[1]), len(amounts), status

    def token_transfers(self):
        return [(*transfer[:-1], str(transfer.amount)) for transfer in self.transfers]

    @cached_property
    def holdings(self):
        """Map each (token, holder) to its balance changes as (block, sign, amount) tuples."""
        holdings = defaultdict(list)
        for t in self.transfers:
            holdings[t.token, t.recipient].append((t.block, 1, t.amount))
            holdings[t.token, t.sender].append((t.block, -1, t.amount))
        return {
            key: changes for key, changes in holdings.items() if key[1] != ZERO_ADDRESS
        }

    def token_balances(self):
        for key, changes in self.holdings.items():
            blocks, signs, _ = zip(*changes)
            balance = sum(sign * amount for _, sign, amount in changes)
            yield *key, str(balance), signs.count(1), signs.count(-1), max(blocks)

    def stream_token_balances(self):
        return [(*row[:3], row[5]) for row in self.token_balances()]

    def token_balance_history(self):
        for key, changes in self.holdings.items():
            changes_by_block, balance = (
                group_by_key(changes, lambda change: change[0]),
                0,
            )
            for block, next_block in zip(
                changes_by_block, [*list(changes_by_block)[1:], None]
            ):
                net_change = sum(
                    sign * amount for _, sign, amount in changes_by_block[block]
                )
                balance += net_change
                yield *key, block, str(net_change), str(balance), next_block

    def token_daily_activity(self):
        supply = Counter()
        for (token, day), transfers in sorted(
            group_by_key(self.transfers, lambda t: (t.token, t.time.date())).items()
        ):
            wallets = {
                wallet for t in transfers for wallet in (t.sender, t.recipient)
            } - {ZERO_ADDRESS}
            minted = sum(t.amount for t in transfers if t.sender == ZERO_ADDRESS)
            burned = sum(t.amount for t in transfers if t.recipient == ZERO_ADDRESS)
            supply[token] += minted - burned
            amounts = (sum(t.amount for t in transfers), minted, burned, supply[token])
            yield token, day, len(transfers), len(wallets), *map(str, amounts)

    def top_token_holders(self):
        negated_balances = [
            (token, -int(balance), holder)
            for token, holder, balance, *_ in self.token_balances()
        ]
        for token, holders in group_by_key(
            [row for row in negated_balances if row[1] < 0], lambda row: row[0]
        ).items():
            total = sum(negated for _, negated, _ in holders)
            for rank, (_, negated, holder) in enumerate(sorted(holders)[:10], 1):
                yield token, rank, holder, str(-negated), negated / total

    def latest_allowances(self):
        approvals = self._events(
            declare_signature("Approval", "address*", "address*", "uint256")
        )
        for key, events in group_by_key(
            approvals, lambda event: (event[0].address, event[1], event[2])
        ).items():
            log, _, _, allowance = events[-1]
            if allowance:
                yield *key, str(
                    allowance
                ), allowance == 2**256 - 1, log.block_number, len(events)

    def collectible_owners(self):
        transfers = self._events(
            declare_signature("Transfer", "address*", "address*", "uint256*")
        )
        for key, events in group_by_key(
            transfers, lambda event: (event[0].address, str(event[3]))
        ).items():
            log, _, owner, _ = events[-1]
            if owner != ZERO_ADDRESS:
                yield *key, owner, log.block_number, len(events)

    def pool_daily_prices(self):
        updates = [
            (log, reserve1 / reserve0)
            for log, reserve0, reserve1 in self._events(SYNC)
            if reserve0 and reserve1
        ]
        for key, group in group_by_key(
            updates, lambda row: (row[0].address, row[0].block_timestamp.date())
        ).items():
            prices = [price for _, price in group]
            yield *key, prices[0], max(prices), min(prices), prices[-1], len(prices)

    def swaps_with_prior_reserves(self):
        updates = group_by_key(self._events(SYNC), lambda event: event[0].address)
        for swap, _, amount, *_ in self._events(SWAP):
            reserve_metrics = (None, None, None)
            for log, reserve0, reserve1 in updates.get(swap.address, []):
                if (
                    place(log) < place(swap)
                    and log.transaction_hash != swap.transaction_hash
                ):
                    reserve_metrics = (
                        str(reserve0),
                        str(reserve1),
                        abs(amount) / reserve0 if reserve0 else None,
                    )
            yield swap.address, *place(swap), str(amount), *reserve_metrics

    @cached_property
    def edges(self):
        return {
            (t.sender, t.recipient)
            for t in self.transfers
            if ZERO_ADDRESS not in (t.sender, t.recipient)
        }

    def transfer_graph_components(self):
        component_by_wallet = {
            wallet: {wallet} for edge in self.edges for wallet in edge
        }
        for edge in self.edges:
            smaller, larger = sorted(
                (component_by_wallet[wallet] for wallet in edge), key=len
            )
            if smaller is not larger:
                larger |= smaller
                component_by_wallet.update(dict.fromkeys(smaller, larger))
        for component in {
            id(component): component for component in component_by_wallet.values()
        }.values():
            component_id = min(component)
            yield from ((wallet, component_id, len(component)) for wallet in component)

    def transfer_graph_rank(self):
        edges = [(source, target) for source, target in self.edges if source != target]
        out_degree = Counter(edge[0] for edge in edges)
        in_degree = Counter(edge[1] for edge in edges)
        wallets = {*out_degree, *in_degree}
        scores = {wallet: 1 / len(wallets) for wallet in wallets}
        for _ in range(20):
            dangling_mass = sum(
                scores[wallet] for wallet in wallets if not out_degree[wallet]
            )
            contributions = {wallet: dangling_mass / len(wallets) for wallet in wallets}
            for source, target in edges:
                contributions[target] += scores[source] / out_degree[source]
            scores = {
                wallet: 0.15 / len(wallets) + 0.85 * contributions[wallet]
                for wallet in wallets
            }
        return [
            (wallet, scores[wallet], in_degree[wallet], out_degree[wallet])
            for wallet in wallets
        ]

    def trace_minted_funds(self):
        hops, first_block = {}, {}
        for t in self.transfers:
            if (
                t.amount
                and t.recipient != ZERO_ADDRESS
                and (t.sender == ZERO_ADDRESS or (t.token, t.sender) in hops)
            ):
                hop_count = (
                    0 if t.sender == ZERO_ADDRESS else hops[t.token, t.sender] + 1
                )
                hops[t.token, t.recipient] = min(
                    hop_count, hops.get((t.token, t.recipient), hop_count)
                )
                first_block.setdefault((t.token, t.recipient), t.block)
        return [(*key, hops[key], first_block[key]) for key in hops]
