"""Market price feeds on Spark. Options can also be read from a file, one per line: @FILE."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from tickloom.cli import commands
from tickloom.cli.options import (
    checkpoint_option,
    frame_options,
    key_and_value,
    label_option,
    layout_option,
    reports_option,
    starting_position,
    store_options,
    stream_options,
    table_options,
    topic_options,
    trade_paths,
)
from tickloom.functions.messages import TIMESTAMP_UNITS
from tickloom.plans.catalog import discover_jobs
from tickloom.session import build_session
from tickloom.sources.topics import DEFAULT_TOPIC

OptionAdder = Callable[[ArgumentParser], object]


def _option(*names: str, **kwargs) -> OptionAdder:
    return lambda parser: parser.add_argument(*names, **kwargs)


def _command_options() -> dict[Callable, list[OptionAdder]]:
    batches_option = _option(
        "--batches", required=True, help="where batches of parsed ticks land"
    )
    view_folder_option = _option(
        "--folder", required=True, help="where the view keeps its tables"
    )
    landed_options = [
        _option("--landed", required=True, help="the landed records"),
        _option("--topic", default=DEFAULT_TOPIC),
        reports_option,
    ]
    ingest_options = [topic_options, stream_options, reports_option]
    return {
        commands.produce: [
            _option("feed", choices=list(TIMESTAMP_UNITS)),
            frame_options,
            *ingest_options,
            _option("--max-bytes", type=int, help="log larger frames as failed sends"),
            _option(
                "--log-sends", action="store_true", help="log successful sends too"
            ),
        ],
        commands.consume: [
            *ingest_options,
            store_options,
            layout_option,
            _option(
                "--start",
                type=starting_position,
                help="earliest, latest or an ISO time",
            ),
            _option("--assets", nargs="+", help="store only these names"),
            _option(
                "--vendor",
                type=trade_paths,
                action="append",
                default=[],
                metavar="ITEMS,NAME,PRICE",
                help="read stock messages by these dotted paths; may be repeated",
            ),
            _option(
                "--compact",
                action="store_true",
                help="merge small files between triggers",
            ),
        ],
        commands.resume: [
            _option("--offsets", required=True, help="the table of saved offsets"),
            topic_options,
            store_options,
            checkpoint_option,
            reports_option,
        ],
        commands.catch_up: [
            _option("--limit", type=int, required=True, help="records per trigger"),
            *landed_options,
            store_options,
            checkpoint_option,
        ],
        commands.system: [frame_options, *ingest_options, store_options],
        commands.sink: [batches_option, store_options, stream_options, reports_option],
        commands.backfill: [
            *landed_options,
            table_options,
            label_option,
            layout_option,
        ],
        commands.repair: [*landed_options, store_options, label_option],
        commands.compact: [
            table_options,
            _option(
                "--into",
                metavar="NAMESPACE.TABLE",
                help="rewrite all rows into this table",
            ),
            _option("--days", nargs="+", type=date.fromisoformat),
        ],
        commands.retract: [
            _option(
                "--labels",
                required=True,
                help="the table of ticks labelled as bad or sound",
            ),
            table_options,
        ],
        commands.thin: [
            store_options,
            _option("--into", required=True, metavar="FOLDER"),
            _option("--full-days", type=int, default=7),
        ],
        commands.replay: [store_options, topic_options, label_option],
        commands.read: [
            _option("name"),
            store_options,
            _option("--min-price", type=float),
            _option("--max-price", type=float),
        ],
        commands.watch_topic: [
            _option("view", choices=list(commands.TOPIC_VIEWS)),
            view_folder_option,
            topic_options,
            stream_options,
        ],
        commands.watch_breakouts: [
            view_folder_option,
            topic_options,
            store_options,
            stream_options,
        ],
        commands.watch_sends: [
            view_folder_option,
            topic_options,
            _option("--deliveries", required=True, help="where delivery reports land"),
            stream_options,
        ],
        commands.watch_jumps: [view_folder_option, batches_option, stream_options],
        commands.watch_feeds: [view_folder_option, frame_options, stream_options],
        commands.run: [_job_options],
    }


def _job_options(parser: ArgumentParser) -> None:
    jobs = discover_jobs()
    parser.add_argument("job", choices=list(jobs), metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {job.purpose}" for name, job in jobs.items()
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser("tickloom", description=__doc__, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _command_options().items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_options in options:
            add_options(subparser)
        subparser.add_argument(
            "--output", help="a new folder for the result, if there is one"
        )
        subparser.add_argument(
            "--conf",
            type=key_and_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write any result to ``--output`` if set, otherwise show the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = build_session(f"tickloom {args.command.__name__}", dict(args.conf))
    result_df = args.command(spark, args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
