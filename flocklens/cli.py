"""The command line: refresh the stored tables, run one job or report, or start a stream."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flocklens.plans import (
    audience,
    campaigns,
    estimates,
    exchange,
    growth,
    loading,
    network,
    predictions,
    publishing,
    quality,
    refresh,
    stages,
    walls,
)
from flocklens.session import get_spark
from flocklens.sources.landing import read_file_stream
from flocklens.sources.outputs import save
from flocklens.sources.state import StateFolder
from flocklens.streaming.members import stream_member_changes
from flocklens.streaming.monitors import (
    stream_campaign_conversions,
    stream_landing_health,
    stream_trending_posts,
)
from flocklens.streaming.subscriptions import stream_subscriptions
from flocklens.streaming.walls import stream_posts_ready, stream_wall_updates

_PLAN_MODULES = (
    refresh,
    loading,
    exchange,
    quality,
    publishing,
    campaigns,
    audience,
    growth,
    walls,
    network,
    estimates,
    predictions,
    stages,
)

# Maps each stream name to its start function and the landing tables it reads.
STREAMS = {
    "member_changes": (stream_member_changes, ["responses"]),
    "subscriptions": (stream_subscriptions, ["responses"]),
    "wall_updates": (stream_wall_updates, ["responses"]),
    "posts_ready": (stream_posts_ready, ["responses"]),
    "landing_health": (stream_landing_health, ["responses"]),
    "campaign_conversions": (
        stream_campaign_conversions,
        ["campaign_lists", "group_growth"],
    ),
    "trending_posts": (stream_trending_posts, ["reactions"]),
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports (public plan functions that return a DataFrame) by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flocklens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name the jobs and reports")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        cmd = commands.add_parser(name, help=help_text)
        cmd.set_defaults(action=action)
        cmd.add_argument(
            "--input", required=True, help="folder of input tables, or a state folder"
        )
        cmd.add_argument(
            "--set",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a keyword setting of the job; the value is JSON or plain text",
        )
        return cmd

    refresh_cmd = add_command("refresh", _refresh, "bring the stored tables up to date")
    refresh_cmd.add_argument(
        "--state", required=True, help="the state folder to advance"
    )
    refresh_cmd.add_argument(
        "--jobs", nargs="+", choices=refresh.CYCLE_JOBS, default=refresh.CYCLE_JOBS
    )

    run_cmd = add_command("run", _run, "run one job or report")
    run_cmd.add_argument("name", choices=jobs(), metavar="NAME")
    run_cmd.add_argument(
        "--output", help="a new folder for the result; without it, show the top"
    )

    stream_cmd = add_command("stream", _stream, "keep tables current while files land")
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--landing", required=True, help="has a subfolder per arriving table"
    )
    stream_cmd.add_argument(
        "--state", required=True, help="the state folder to advance"
    )
    stream_cmd.add_argument("--format", choices=["json", "parquet"], default="json")
    stream_cmd.add_argument(
        "--batch-bytes", type=int, help="read about this much per batch"
    )

    compact_cmd = commands.add_parser(
        "compact", help="merge a state's small folders; name unused ones"
    )
    compact_cmd.set_defaults(action=_compact)
    compact_cmd.add_argument("--state", required=True)
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = dict(args.set, jobs=args.jobs, state_dir=args.state)
    refresh.run_refresh_cycle(spark, args.input, **settings).show()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job, settings = jobs()[args.name], dict(args.set)
    if unknown := settings.keys() - (job.__kwdefaults__ or {}).keys():
        known = ", ".join(job.__kwdefaults__ or ["none"])
        raise SystemExit(
            f"{args.name} has no setting {', '.join(sorted(unknown))}; it has {known}"
        )
    result = job(spark, args.input, **settings)
    if args.output:
        save(result, args.output)
    else:
        result.show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_stream, tables = STREAMS[args.name]
    input_streams = (
        read_file_stream(
            spark, f"{args.landing}/{table}", table, args.format, args.batch_bytes
        )
        for table in tables
    )
    state = StateFolder(spark, args.state, args.input)
    start_stream(*input_streams, state, **dict(args.set)).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    state = StateFolder(spark, args.state)
    state.compact()
    for folder in state.obsolete_folders():
        print(folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the requested command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in jobs().items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flocklens").setLevel(logging.INFO)
    args.action(get_spark(), args)
