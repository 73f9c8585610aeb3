"""Run applications, producers, maintenance jobs and queries from the command line.

A topic location is either a directory or kafka://host:port/name.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from keytally.cli.commands import COMMANDS


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="keytally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option, kwargs in command.options:
            subparser.add_argument(option, **kwargs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("keytally").setLevel(logging.INFO)
    COMMANDS[args.command].run(args)
