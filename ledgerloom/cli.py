"""Command-line interface: ``python -m ledgerloom JOB --data-dir DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from ledgerloom.jobs import JOBS, LOADERS
from ledgerloom.session import build_session
from ledgerloom.settings import Settings
from ledgerloom.storage import store

_COMMANDS = JOBS | LOADERS


def _argparse_kwargs(type_hint: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a job parameter with this type hint."""
    if get_origin(type_hint) is UnionType:
        return _argparse_kwargs(
            next(member for member in get_args(type_hint) if member is not NoneType)
        )
    if get_origin(type_hint) is Sequence:
        return {"nargs": "+", **_argparse_kwargs(get_args(type_hint)[0])}
    if type_hint is Settings:
        return {
            "type": Settings.read,
            "metavar": "TOML_FILE",
            "help": "addresses, links and folders",
        }
    if type_hint is bool:
        return {"action": "store_true"}
    return {"type": date.fromisoformat if type_hint is date else type_hint}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Run a back-office reporting job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job)
        type_hints = get_type_hints(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.kind is parameter.KEYWORD_ONLY:
                continue
            kwargs = _argparse_kwargs(type_hints[parameter.name])
            # Require dates explicitly, so that omitting one can't publish a report for the default date.
            is_required_date = (
                kwargs.get("type") == date.fromisoformat
                and parameter.default is not None
            )
            if is_required_date or parameter.default is parameter.empty:
                kwargs["required"] = True
            else:
                kwargs = {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                } | kwargs
            subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result. The process exits with a non-zero status on failure."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    job = _COMMANDS[options.pop("job")]
    result_path = options.pop("result")
    result_df = job(build_session(), **options)
    (store(result_df, result_path) if result_path else result_df).show()
