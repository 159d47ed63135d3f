"""The command line. A scheduler calls it once per load and reads its exit code."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from loadbay.jobs.retries import retry_failed
from loadbay.jobs.snapshots import dedupe_and_shard
from loadbay.jobs.sync import DependencyNotMet, PartitionConflict, run_task
from loadbay.operators.runs import RETENTION_DAYS
from loadbay.operators.versions import Versioning
from loadbay.plans import LoadWindow, RunResult, RunState
from loadbay.plans.window import parse_timestamp
from loadbay.queries import all_queries
from loadbay.session import build_session
from loadbay.task_files import read_task
from loadbay.warehouse import ServingTable, Warehouse
from loadbay.warehouse.ledger import DEFAULT_TIME_ZONE

EXIT_FAILED = 1
EXIT_REFUSED = 2
EXIT_NOT_READY = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("loadbay")
    log.setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments)
    except (ValueError, PartitionConflict) as refusal:
        log.error("%s", refusal)
        return EXIT_REFUSED
    except DependencyNotMet as delay:
        log.warning("%s", delay)
        return EXIT_NOT_READY


def _sync(arguments: Namespace) -> int:
    """Run the task that a JSON file describes."""
    task = read_task(arguments.task_file)
    times = arguments.start, arguments.end, arguments.synced_at
    window = LoadWindow(arguments.mode, arguments.partition_date, *times)
    return _exit_code(run_task(task, window, _warehouse(arguments), arguments.force))


def _snapshot(arguments: Namespace) -> int:
    """Write a change table's newest versions as a 16 by 16 shard layout."""
    result = dedupe_and_shard(
        _warehouse(arguments),
        arguments.task_id,
        arguments.source,
        arguments.target,
        arguments.mode,
        arguments.partition_date,
        start=arguments.start,
        end=arguments.end,
        versioning=Versioning(
            arguments.keys, arguments.version_time, arguments.tie_breakers
        ),
        routing_id=arguments.routing_id,
        force=arguments.force,
    )
    return _exit_code(result)


def _retry(arguments: Namespace) -> int:
    """Rerun the failed loads of the tasks that some JSON files describe."""
    tasks = [read_task(path) for path in arguments.task_files]
    retries = retry_failed(_warehouse(arguments), tasks, arguments.synced_at)
    return (
        0 if all(retry.state is RunState.SUCCESS for retry in retries) else EXIT_FAILED
    )


def _compact(arguments: Namespace) -> int:
    """Fold a serving table's layers into its base."""
    ServingTable(_create_hive_session(arguments), arguments.table).compact(
        arguments.buckets
    )
    return 0


def _expire(arguments: Namespace) -> int:
    """Remove old successful runs from the ledger."""
    _warehouse(arguments).ledger.expire(
        parse_timestamp(arguments.as_of), arguments.days
    )
    return 0


def _query(arguments: Namespace) -> int:
    """Run a ready-made query on a folder of the standard tables."""
    result = all_queries()[arguments.name](
        _create_session(arguments), arguments.data_dir
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
    return 0


def _list(_: Namespace) -> int:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_parser() -> ArgumentParser:
    on_spark = ArgumentParser(add_help=False)
    on_spark.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    in_warehouse = ArgumentParser(add_help=False, parents=[on_spark])
    in_warehouse.add_argument(
        "--warehouse", required=True, help="the database with the ledger"
    )
    in_warehouse.add_argument(
        "--zone", default=DEFAULT_TIME_ZONE, help="the ledger's time zone"
    )
    one_load = ArgumentParser(add_help=False, parents=[in_warehouse])
    one_load.add_argument("--mode", required=True, help="full, daily or range")
    one_load.add_argument("--partition-date", required=True, metavar="YYYYMMDD")
    one_load.add_argument(
        "--start", help="where a range begins, as an ISO date or time"
    )
    one_load.add_argument("--end", help="where a range ends, as an ISO date or time")
    one_load.add_argument(
        "--force", action="store_true", help="load whatever the ledger says"
    )

    parser = ArgumentParser("loadbay", description="Load and publish warehouse tables.")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[..., int], *parents: ArgumentParser) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    sync = add(_sync, one_load)
    sync.add_argument("task_file")
    sync.add_argument(
        "--synced-at", help="the time to stamp; 00:05 of the next day by default"
    )

    snapshot = add(_snapshot, one_load)
    snapshot.add_argument("source", help="the change table in the catalog")
    snapshot.add_argument("target", help="the layout's table in the catalog")
    snapshot.add_argument("--task-id", type=int, required=True)
    snapshot.add_argument("--keys", nargs="+", default=Versioning.keys)
    snapshot.add_argument("--version-time", default=Versioning.time)
    snapshot.add_argument("--tie-breakers", nargs="+", default=Versioning.tie_breakers)
    snapshot.add_argument("--routing-id")

    retry = add(_retry, in_warehouse)
    retry.add_argument("task_files", nargs="+")
    retry.add_argument(
        "--synced-at", help="the time to stamp; that of each first attempt by default"
    )

    compact = add(_compact, on_spark)
    compact.add_argument("table", help="the serving table in the catalog")
    compact.add_argument("--buckets", type=int, help="a new number of buckets")

    expire = add(_expire, in_warehouse)
    expire.add_argument(
        "--as-of", required=True, help="the present, as an ISO date or time"
    )
    expire.add_argument("--days", type=int, default=RETENTION_DAYS)

    query = add(_query, on_spark)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")

    add(_list)
    return parser


def _create_session(arguments: Namespace, **defaults: str) -> SparkSession:
    return build_session(
        defaults | dict(setting.split("=", 1) for setting in arguments.conf)
    )


def _create_hive_session(arguments: Namespace) -> SparkSession:
    # Tables must outlast the process, which Spark's default catalog doesn't.
    return _create_session(arguments, **{"spark.sql.catalogImplementation": "hive"})


def _warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(
        _create_hive_session(arguments), arguments.warehouse, zone=arguments.zone
    )


def _exit_code(result: RunResult) -> int:
    return 0 if result.state is RunState.SUCCESS else EXIT_FAILED
