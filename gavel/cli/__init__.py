"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Sequence

from gavel.cli import analysis, loading, trading, watching
from gavel.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="gavel", description="Auction-market analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (loading, watching, analysis, trading):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(build_session(args.master), args)
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"gavel: {error}\n")
