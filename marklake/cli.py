"""Run jobs against the marks data lake or the record stores, or run a predefined query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any, get_args

from marklake.operators.enquiries import enquire
from marklake.operators.roster import EMAIL_DOMAIN
from marklake.plans.lake import Lake, audit_layers
from marklake.plans.layered_load import RUN_MODES, LoadFailedError, run_load
from marklake.plans.notifications import (
    apply_receipts,
    dispatch_events,
    send_risk_alerts,
)
from marklake.plans.publishing import publish_class_reports
from marklake.plans.results import sync_scores
from marklake.plans.seeding import read_lines, seed_stores
from marklake.plans.stores import (
    REQUEST_LOGS,
    Store,
    Stores,
    replay_scores,
    replay_students,
)
from marklake.queries.catalog import QUERIES
from marklake.session import build_session
from marklake.sources.inputs import read_with_schema
from marklake.streaming.marks import stream_into_bronze

log = logging.getLogger(__name__)

_Command = Callable[[argparse.Namespace], None]

_BOOLEANS = {"true": True, "false": False}
_PARSERS = {
    bool: lambda text: _BOOLEANS[text.lower()],
    datetime: datetime.fromisoformat,
}
_REPLAYS = {"students": replay_students, "scores": replay_scores}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marklake").setLevel(logging.INFO)
    try:
        options.command(options)
    except LoadFailedError as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marklake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: _Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_store_command(name: str, command: _Command) -> argparse.ArgumentParser:
        subparser = add_command(name, command)
        subparser.add_argument("stores")
        subparser.add_argument(
            "--batch", help="a new name for this input; a retry reuses it"
        )
        return subparser

    load_parser = add_command("load", _run_load)
    load_parser.add_argument("lake")
    load_parser.add_argument(
        "source", help="a CSV file or folder; a landing folder without --semester"
    )
    load_parser.add_argument("--semester")
    load_parser.add_argument("--mode", default="full", choices=RUN_MODES)

    watch_parser = add_command("watch", _run_watch)
    watch_parser.add_argument("lake")
    watch_parser.add_argument("landing")
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    add_command("audit", _run_audit).add_argument("lake")

    seed_parser = add_store_command("seed", _run_seed)
    seed_parser.add_argument("source", help="a CSV file or folder")
    seed_parser.add_argument(
        "--domain", default=EMAIL_DOMAIN, help="of the generated email addresses"
    )

    apply_parser = add_store_command("apply", _run_apply)
    apply_parser.add_argument("store", choices=_REPLAYS)
    apply_parser.add_argument("requests", help="a Parquet file or folder")

    dispatch_parser = add_store_command("dispatch", _run_dispatch)
    dispatch_parser.add_argument("events", help="a Parquet file or folder")

    add_store_command("alert", _run_alert)
    add_store_command("read", _run_mark_read).add_argument(
        "receipts", help="a Parquet file or folder"
    )
    add_store_command("sync", _run_sync).add_argument("lake")

    enquire_parser = add_command("enquire", _run_student_lookup)
    enquire_parser.add_argument("stores")
    enquire_parser.add_argument("student_id", type=int)

    publish_parser = add_command("publish", _run_publish)
    publish_parser.add_argument("stores")
    publish_parser.add_argument(
        "reports", help="the folder that gets one subfolder per report"
    )

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("parameters", nargs="*", metavar="KEY=VALUE")
    query_parser.add_argument(
        "--tables", required=True, help="a folder of input tables, or of stores"
    )
    query_parser.add_argument(
        "--output", help="a new folder for all rows; else the first are printed"
    )
    query_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "csv"]
    )
    return parser


def _run_load(options: argparse.Namespace) -> None:
    """Load mark-sheet CSV files through staging, bronze, silver and gold."""
    run_load(
        Lake(build_session(), options.lake),
        options.source,
        options.semester,
        options.mode,
    )


def _run_watch(options: argparse.Namespace) -> None:
    """Stream new files from a landing directory into bronze, ingesting each once."""
    lake = Lake(build_session(), options.lake)
    checkpoint_path = f"{lake.root}/progress"
    stream_into_bronze(
        lake, options.landing, checkpoint_path, options.every
    ).awaitTermination()


def _run_audit(options: argparse.Namespace) -> None:
    """Print which layers of a lake exist, and their row counts."""
    audit_layers(Lake(build_session(), options.lake)).show()


def _run_seed(options: argparse.Namespace) -> None:
    """Seed profiles and scores from a mark sheet and send notifications for new results."""
    lines_df = read_lines(build_session(), options.source)
    seed_stores(
        lines_df,
        Stores.at(build_session(), options.stores, options.batch),
        options.domain,
    )


def _run_apply(options: argparse.Namespace) -> None:
    """Apply a log of creates, patches and deletes to the profile or score store."""
    requests_df = read_with_schema(
        build_session(), options.requests, REQUEST_LOGS[options.store]
    )
    _REPLAYS[options.store](_open_store(options, options.store), requests_df)


def _run_dispatch(options: argparse.Namespace) -> None:
    """Create and store notifications from an event log."""
    events_df = read_with_schema(build_session(), options.events, "notify_events")
    dispatch_events(_open_store(options, "notifications"), events_df)


def _run_alert(options: argparse.Namespace) -> None:
    """Send an inbox alert to every student whose active score puts them at risk."""
    send_risk_alerts(
        _open_store(options, "notifications"), _open_store(options, "scores").read()
    )


def _run_mark_read(options: argparse.Namespace) -> None:
    """Mark notifications as read from a log of read receipts."""
    receipts_df = read_with_schema(build_session(), options.receipts, "read_receipts")
    apply_receipts(_open_store(options, "notifications"), receipts_df)


def _run_sync(options: argparse.Namespace) -> None:
    """Sync each student's latest marks from a lake to the score store and notify on changes."""
    spark = build_session()
    stores = Stores.at(spark, options.stores, options.batch)
    sync_scores(Lake(spark, options.lake).silver.read(), stores)


def _run_student_lookup(options: argparse.Namespace) -> None:
    """Print one student's profile, current score and inbox counts."""
    store_dfs = Stores.at(build_session(), options.stores).read()
    enquire(options.student_id, *store_dfs).show(vertical=True, truncate=False)


def _run_publish(options: argparse.Namespace) -> None:
    """Publish all class reports as JSON, and print how many scores each covers."""
    score_store = Store(build_session(), options.stores, "scores")
    publish_class_reports(score_store.read(), options.reports).show()


def _list_queries(options: argparse.Namespace) -> None:
    """List the queries with their parameters and defaults."""
    for name, query in QUERIES.items():
        parameters = "".join(
            f" {key}={value}" for key, value in _get_parameter_defaults(query).items()
        )
        print(f"{name}{parameters}\n    {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a query against a directory of input tables or record stores."""
    query = QUERIES[options.name]
    parameters = _parse_parameters(options.parameters, query)
    result_df = query(build_session(), options.tables, **parameters)
    if options.output:
        result_df.write.format(options.format).option("header", True).save(
            options.output
        )
    else:
        result_df.show(truncate=60)


def _open_store(options: argparse.Namespace, name: str) -> Store:
    return Store(build_session(), options.stores, name, batch_tag=options.batch)


def _get_parameter_defaults(query: Callable) -> dict[str, Any]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_parameters(pairs: Sequence[str], query: Callable) -> dict[str, Any]:
    """Parse ``KEY=VALUE`` pairs, converting each value to its parameter's annotated type."""
    defaults = _get_parameter_defaults(query)
    parsed = {}
    annotations = {key: inspect.get_annotations(query)[key] for key in defaults}
    for pair in pairs:
        key, _, raw_value = pair.partition("=")
        try:
            param_type, *_ = get_args(annotations[key]) or [annotations[key]]
            parsed[key] = _PARSERS.get(param_type, param_type)(raw_value)
        except (KeyError, ValueError):
            raise SystemExit(
                f"cannot use {pair!r}; the parameters are {defaults}"
            ) from None
    return parsed
