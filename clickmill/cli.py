"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from clickmill.feeds import DEFAULT_RULES, Rules
from clickmill.jobs.analysis import analyse_store
from clickmill.jobs.build import build_warehouse
from clickmill.jobs.history import UnreadableDateError, load_history, read_history
from clickmill.jobs.increment import load_increment
from clickmill.operators.integrity import KeyViolationError
from clickmill.plans.catalog import PLANS, accepts_work_dir
from clickmill.reports.campaigns import DRILLDOWN_DAYS
from clickmill.runtime import build_session
from clickmill.sources.database import Database
from clickmill.sources.json_drops import BrokenDropError
from clickmill.sources.warehouse import Warehouse
from clickmill.streaming.drops import upsert_drops


def build(args: argparse.Namespace) -> None:
    """Load the history into a warehouse and merge the inbox into it; run it again to resume."""
    build_warehouse(
        build_session(),
        csv_folder=args.csv,
        inbox=args.inbox,
        location=args.warehouse,
        hits_snapshot=args.hits,
        sessions_snapshot=args.sessions,
        strict=args.strict,
        rules=_rules_from_args(args),
    )


def history(args: argparse.Namespace) -> None:
    """Replace the raw tables and the store with the history."""
    warehouse = Warehouse(build_session(), args.warehouse)
    raw = read_history(warehouse, args.csv, args.hits, args.sessions)
    load_history(warehouse, raw, args.csv, args.strict, _rules_from_args(args))


def increment(args: argparse.Namespace) -> None:
    """Merge the inbox's new JSON drops as one batch into the store and, given a URL, into a database."""
    warehouse = Warehouse(build_session(), args.warehouse)
    mirror = _connect(args) if args.url else None
    load_increment(
        warehouse,
        args.inbox,
        args.strict,
        args.stop_at_empty,
        _rules_from_args(args),
        mirror,
    )


def stream(args: argparse.Namespace) -> None:
    """Merge the JSON drops that arrived since the last run, delivery by delivery."""
    warehouse = Warehouse(build_session(), args.warehouse)
    upsert_drops(warehouse, args.inbox, _rules_from_args(args)).start(
        args.every
    ).awaitTermination()


def analyse(args: argparse.Namespace) -> None:
    """Export the store as CSV and write the standing reports."""
    reports = analyse_store(
        _open_loaded_warehouse(args.warehouse).store.read(),
        args.out,
        args.day or DRILLDOWN_DAYS,
    )
    reports["daily_overview"].orderBy("date", ascending=False).show(truncate=False)


def database(args: argparse.Namespace) -> None:
    """Bring a relational database up to date with the store and, on request, with the raw tables."""
    warehouse = _open_loaded_warehouse(args.warehouse)
    target = _connect(args)
    target.load(warehouse.store.read())
    if args.raw:
        for name, table in warehouse.raw_tables().items():
            target.copy_raw(name, table)


def adopt(args: argparse.Namespace) -> None:
    """Start a new store from the cleaned tables that a relational database holds."""
    store = Warehouse(build_session(), args.warehouse).store
    if store.is_loaded():
        raise SystemExit(f"clickmill: {args.warehouse} has a store already.")
    store.publish(*store.stage(_connect(args).tables()))


def compact(args: argparse.Namespace) -> None:
    """Fold the store's merges into its base files, and list the folders that are no longer needed."""
    store = _open_loaded_warehouse(args.warehouse).store
    store.compact()
    print(*store.hits.superseded(), *store.sessions.superseded(), sep="\n")


def status(args: argparse.Namespace) -> None:
    """Count the rows in the store and those that were set aside."""
    warehouse = _open_loaded_warehouse(args.warehouse)
    tables = {
        "hits": warehouse.store.hits,
        "sessions": warehouse.store.sessions,
    } | warehouse.set_aside()
    for name, table in tables.items():
        print(f"{name:<30}{table.read().count():>16,}")


def plans(_: argparse.Namespace) -> None:
    """List the ready-made plans."""
    width = max(map(len, PLANS))
    for name, function in PLANS.items():
        print(f"{name:<{width}} {_docstring_summary(function)}")


def plan(args: argparse.Namespace) -> None:
    """Run a ready-made plan over a dataset folder."""
    function = PLANS[args.name]
    result = function(
        build_session(),
        args.data,
        **({"work_dir": args.work} if accepts_work_dir(function) else {}),
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _open_loaded_warehouse(location: str) -> Warehouse:
    warehouse = Warehouse(build_session(), location)
    if not warehouse.store.is_loaded():
        raise FileNotFoundError(f"Nothing has been loaded into {location}.")
    return warehouse


def _rules_from_args(args: argparse.Namespace) -> Rules:
    keywords = args.keyword or DEFAULT_RULES.keywords
    media = args.medium or DEFAULT_RULES.media
    return Rules(keywords, media, args.date_format or (), args.only_missing_os)


def _connect(args: argparse.Namespace) -> Database:
    lines = Path(args.properties).read_text().splitlines() if args.properties else []
    properties = dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return Database(build_session(), args.url, properties, args.connections)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _jdbc_options(required: bool) -> argparse.ArgumentParser:
    jdbc = argparse.ArgumentParser(add_help=False)
    jdbc.add_argument(
        "--url", required=required, help="JDBC URL of a PostgreSQL or Derby database"
    )
    jdbc.add_argument(
        "--properties", help="local file of key=value lines, such as user and password"
    )
    jdbc.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="most connections at once",
    )
    return jdbc


def _build_parser() -> argparse.ArgumentParser:
    warehouse, sources, inbox, strict, rules = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the raw tables and the store"
    )
    sources.add_argument(
        "--csv", required=True, help="folder of the historical CSV files"
    )
    sources.add_argument(
        "--hits", help="Parquet snapshot of the raw hits (default: their CSV files)"
    )
    sources.add_argument(
        "--sessions",
        help="Parquet snapshot of the raw sessions (default: their CSV files)",
    )
    inbox.add_argument("--inbox", required=True, help="folder of the JSON drops")
    strict.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input instead of setting it aside",
    )
    rules.add_argument(
        "--keyword",
        action="append",
        help="an action that contains this is a conversion; repeatable",
    )
    rules.add_argument(
        "--medium",
        action="append",
        help="a medium that means organic traffic; repeatable",
    )
    rules.add_argument(
        "--date-format",
        action="append",
        help="a further date pattern, such as dd.MM.yyyy; repeatable",
    )
    rules.add_argument(
        "--only-missing-os",
        action="store_true",
        help="keep a session's own operating system if known",
    )

    parser = argparse.ArgumentParser(
        "clickmill", description="Load, clean, merge and analyse web hits and sessions."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__,
            parents=shared,
            help=_docstring_summary(run),
            description=_docstring_summary(run),
        )
        command.set_defaults(run=run)
        return command

    add(build, warehouse, sources, inbox, strict, rules)
    add(history, warehouse, sources, strict, rules)

    command = add(
        increment, warehouse, inbox, strict, rules, _jdbc_options(required=False)
    )
    command.add_argument(
        "--stop-at-empty",
        action="store_true",
        help="end each file at its first date without records",
    )

    command = add(stream, warehouse, inbox, rules)
    command.add_argument(
        "--every", help='keep running, with a batch at this interval, such as "1 hour"'
    )

    command = add(analyse, warehouse)
    command.add_argument(
        "--out", required=True, help="folder for the exports and reports"
    )
    command.add_argument(
        "--day",
        action="append",
        type=datetime.date.fromisoformat,
        help="a day to drill into",
    )

    command = add(database, warehouse, _jdbc_options(required=True))
    command.add_argument(
        "--raw", action="store_true", help="also keep copies of the raw tables there"
    )

    add(adopt, warehouse, _jdbc_options(required=True))
    add(compact, warehouse)
    add(status, warehouse)
    add(plans)

    command = add(plan)
    command.add_argument(
        "name",
        choices=PLANS,
        metavar="NAME",
        help="a name that `clickmill plans` lists",
    )
    command.add_argument("--data", required=True, help="the dataset folder")
    command.add_argument(
        "--work", help="folder for what the plan writes; give it again to resume"
    )
    command.add_argument(
        "--out",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand named in `argv`, by default the process's own arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        BrokenDropError,
        FileNotFoundError,
        KeyViolationError,
        UnreadableDateError,
    ) as bad_input:
        raise SystemExit(f"clickmill: {bad_input}") from bad_input
