"""Command-line interface: `python -m scanledger <command> --help`."""

import argparse
import logging
from collections.abc import Sequence

from scanledger.cli.commands import COMMANDS
from scanledger.cli.options import Run, add_options
from scanledger.scratch import scratch_scope
from scanledger.session import build_session
from scanledger.sources.trees import ACCEPT_COMPRESSED_KEY


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="scanledger",
        description="Catalog, store, validate and archive medical images.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    add_options(parser, ["accept-compressed"])
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        add_options(
            subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            ),
            options,
        )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    handler, _ = COMMANDS[args.command]
    spark = build_session()
    if args.accept_compressed:
        spark.conf.set(ACCEPT_COMPRESSED_KEY, "true")
    with scratch_scope(spark):
        handler(Run(spark, args))
