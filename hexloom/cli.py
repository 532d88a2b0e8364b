"""The command line. Every command is one call into the library."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hexloom.operators.catalog import DEFAULT_NAMESPACE
from hexloom.operators.selection import DEFAULT_MIN_LOGS
from hexloom.operators.view_list import Ownership
from hexloom.plans.entry_point import RunInputs, RunOptions, run
from hexloom.plans.forks import retract_calls
from hexloom.plans.incremental import update
from hexloom.plans.permanent_views import CatalogTables
from hexloom.plans.publication import Publication
from hexloom.plans.publishing import publish_contracts, purge_retired_rows
from hexloom.plans.sql_catalog import SqlCatalog, rejected_views
from hexloom.plans.view_upkeep import stored_view_list
from hexloom.queries import all_queries
from hexloom.queries.common import DataFolder
from hexloom.session import build_session
from hexloom.sources import queue
from hexloom.sources.history import ContractHistory
from hexloom.streaming.consumers import DEFAULT_ATTEMPTS, WorkItemConsumer
from hexloom.streaming.job import StreamJob
from hexloom.streaming.live import LivePublisher
from hexloom.streaming.publishers import WorkItemPublisher


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _options(arguments: argparse.Namespace) -> RunOptions:
    given = vars(arguments)
    return RunOptions(
        **{
            option.name: given[option.name]
            for option in fields(RunOptions)
            if option.name in given
        }
    )


def _build_sql_catalog(arguments: argparse.Namespace) -> SqlCatalog:
    tables = arguments.tables and CatalogTables(*arguments.tables)
    return SqlCatalog(
        _get_session(), Ownership(arguments.schema, role=arguments.owner), tables
    )


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _run_stream(job: StreamJob, stream: DataFrame, interval: str | None) -> None:
    if interval:
        job.start(stream, interval).awaitTermination()
    else:
        job.catch_up(stream)


def _publish(arguments: argparse.Namespace) -> None:
    """Select contracts, and decode and store all their events and calls."""
    data = DataFolder(_get_session(), arguments.data)
    options = _options(arguments)
    publication = Publication(data.spark, arguments.output)
    totals = publish_contracts(
        publication,
        data.registry,
        data.chain,
        options.selection,
        options.view_namespace,
    )
    print(json.dumps(totals))


def _update(arguments: argparse.Namespace) -> None:
    """Decode and store what was loaded since the last update, and the history of new views."""
    data = DataFolder(_get_session(), arguments.data)
    options = _options(arguments)
    publication = Publication(data.spark, arguments.output)
    number = update(
        publication,
        data.registry,
        data.chain,
        arguments.until,
        options.selection,
        options.view_namespace,
    )
    print(json.dumps({"run": number}))


def _produce(arguments: argparse.Namespace) -> None:
    """Queue a work item for each selected contract, or drop the managed views: listed, published and in SQL."""
    data = DataFolder(_get_session(), arguments.data)
    inputs = RunInputs.of(
        data.registry,
        data.logs,
        data.views,
        SqlCatalog(data.spark, Ownership(arguments.schema)),
    )
    print(json.dumps(run(inputs, _options(arguments), arguments.output)._asdict()))


def _consume(arguments: argparse.Namespace) -> None:
    """Create or replace the views of the work items in the output folder's queue."""
    data = DataFolder(_get_session(), arguments.data)
    folder = arguments.output
    history = ContractHistory(data.spark, f"{folder}/history", data.chain)
    view_list = stored_view_list(data.views, f"{folder}/views")
    catalog = arguments.tables and _build_sql_catalog(arguments)
    publisher = WorkItemPublisher(data.spark, folder, history, view_list, catalog)
    consumer = WorkItemConsumer(
        data.spark, folder, publisher, max_attempts=arguments.attempts
    )
    _run_stream(
        consumer, queue.receive(data.spark, consumer.queue_folder), arguments.every
    )


def _live(arguments: argparse.Namespace) -> None:
    """Follow the queue and the folders of the chain tables, and keep every view fresh."""
    catalog = arguments.tables and _build_sql_catalog(arguments)
    job = LivePublisher(
        _get_session(),
        arguments.output,
        catalog=catalog,
        max_attempts=arguments.attempts,
    )
    _run_stream(job, job.feeds(arguments.data), arguments.every)


def _purge(arguments: argparse.Namespace) -> None:
    """Rewrite the published tables without the rows of replaced and removed views."""
    print(
        json.dumps(
            {
                "purged": purge_retired_rows(
                    Publication(_get_session(), arguments.output), arguments.min_share
                )
            }
        )
    )


def _retract(arguments: argparse.Namespace) -> None:
    """Take back the published calls of blocks that a fork abandoned."""
    data = DataFolder(_get_session(), arguments.data)
    print(
        json.dumps(
            {
                "retracted": retract_calls(
                    Publication(data.spark, arguments.output), data.transactions
                )
            }
        )
    )


def _catalog(arguments: argparse.Namespace) -> None:
    """List the SQL views, create or replace one for every published view (--tables), or drop the managed ones."""
    catalog = _build_sql_catalog(arguments)
    publication = Publication(_get_session(), arguments.output)
    if arguments.drop:
        print(
            json.dumps(
                {
                    "dropped": (
                        catalog.managed() if arguments.dry_run else catalog.drop()
                    ).count()
                }
            )
        )
    elif arguments.tables:
        outcomes = (catalog.preview if arguments.dry_run else catalog.create)(
            publication.manifest.read()
        )
        if not arguments.dry_run:
            publication.rejects.append(rejected_views(outcomes))
        print(json.dumps(dict(outcomes.groupBy("action").count().collect())))
    else:
        for view in (
            catalog.views()
            .select("sql_name", "table_owner", "namespace")
            .toLocalIterator()
        ):
            print(json.dumps(view.asDict()))


def _view(arguments: argparse.Namespace) -> None:
    """Show the first rows of a published view, with a typed column per argument."""
    try:
        rows = (
            Publication(_get_session(), arguments.output)
            .stored_views()
            .open(arguments.name)
        )
    except (KeyError, FileNotFoundError):
        raise SystemExit(
            f"no view {arguments.name} is published in {arguments.output}"
        ) from None
    rows.show(truncate=False)


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or save all of them."""
    rows = all_queries()[arguments.name](_get_session(), arguments.data)
    if arguments.save:
        rows.write.parquet(arguments.save)
    else:
        rows.show(truncate=70)


def _queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    data, output, namespace, selection = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="the folder of the raw tables")
    output.add_argument(
        "--output",
        required=True,
        help="the folder of the queue and the published tables",
    )
    namespace.add_argument(
        "--namespace",
        dest="view_namespace",
        default=DEFAULT_NAMESPACE,
        help="starts view names",
    )
    selection.add_argument(
        "--min-logs",
        type=int,
        default=DEFAULT_MIN_LOGS,
        help="the logs that a contract needs",
    )
    selection.add_argument(
        "--limit",
        dest="contract_limit",
        type=int,
        default=0,
        help="at most this many ABIs",
    )
    selection.add_argument(
        "--contract-list",
        default="",
        help="addresses joined by commas; overrides the other two",
    )

    schema, sql_views, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    schema.add_argument(
        "--schema", default=Ownership.schema, help="the schema of the SQL views"
    )
    sql_views.add_argument(
        "--tables",
        nargs=3,
        metavar=CatalogTables._fields,
        help="create SQL views of these tables",
    )
    sql_views.add_argument(
        "--owner", default=Ownership.role, help="the owner that those views carry"
    )
    stream.add_argument(
        "--every", help="keep running, at an interval such as '10 seconds'"
    )
    stream.add_argument(
        "--attempts",
        type=int,
        default=DEFAULT_ATTEMPTS,
        help="how often to try a failing work item",
    )

    parser = argparse.ArgumentParser(prog="hexloom")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(handler, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"), parents=parents, help=handler.__doc__
        )
        added.set_defaults(handler=handler)
        return added

    command(_publish, data, output, namespace, selection)
    incremental = command(_update, data, output, namespace, selection)
    incremental.add_argument(
        "--until",
        type=_instant,
        help="leave rows loaded from this UTC time on for a later run",
    )
    produce = command(_produce, data, output, namespace, selection, schema)
    produce.add_argument(
        "--drop", dest="drop_views", action="store_true", help="drop views instead"
    )
    produce.add_argument(
        "--dry-run", action="store_true", help="report, and change nothing"
    )
    command(_consume, data, output, stream, schema, sql_views)
    command(_live, data, output, stream, schema, sql_views)
    purging = command(_purge, output)
    purging.add_argument(
        "--min-share",
        type=float,
        default=0.0,
        help="the share of them that a partition needs",
    )
    command(_retract, data, output)
    catalog = command(_catalog, output, schema, sql_views)
    catalog.add_argument(
        "--drop", action="store_true", help="drop the managed SQL views instead"
    )
    catalog.add_argument(
        "--dry-run", action="store_true", help="report, and change nothing"
    )
    command(_view, output).add_argument("name")
    query = command(_query, data)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--save", help="a new folder for the result, as Parquet")
    command(_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hexloom").setLevel(logging.INFO)
    arguments.handler(arguments)
