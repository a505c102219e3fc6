"""Weather risk and marketing digests. The exit code is 0 on success and 1 if a job fails."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from squallmark.cli import digest, queries, streams, upkeep, weather
from squallmark.errors import SquallmarkError
from squallmark.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = ArgumentParser(prog="squallmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (weather, digest, streams, queries, upkeep):
        module.add_commands(subparsers.add_parser)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("squallmark").setLevel(logging.INFO)
    try:
        options.command(build_session(dict(options.conf)), options)
    except SquallmarkError as error:
        log.error("%s", error)
        return 1
    return 0
