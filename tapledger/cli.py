"""Command-line interface: ``python -m tapledger <job> <source> [options]``.

A job's keyword-only parameters become its options. Its metrics are printed as a single JSON line and its status
is used as the exit code, so schedulers and monitoring systems can run it directly.
"""

import argparse
import inspect
import json
import re
import traceback
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from types import UnionType

from tapledger.catalog import JOBS
from tapledger.session import build_session

# Exit code for a job that failed to run. Monitoring systems show it as "unknown".
COULD_NOT_RUN = 3

# Help text for options shared across jobs.
_OPTION_HELP = {
    "out": "the folder to write under; without it nothing is kept",
    "oper_ids": "the operators; without it all",
    "lists": "a text file with one key per line, or a folder of them; without it the archived lists",
    "logs": "the folder of the worker logs; without it the archived logs",
    "feeds": "the folder in whose subfolders the files of each table arrive; without it the stored tables",
    "at": "the time of the change, or 'now'",
    "as_of": "the time of the check, or 'now'",
    "clock": "the time by which to judge, or 'now'",
}
_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_DAYS_AGO = {"today": 0, "yesterday": 1}


def moment(text: str) -> datetime:
    """Parse an ISO timestamp or ``now``."""
    return (
        datetime.now().replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )


def day(text: str) -> date:
    """Parse an ISO date, ``today`` or ``yesterday``."""
    return (
        date.today() - timedelta(days=_DAYS_AGO[text])
        if text in _DAYS_AGO
        else date.fromisoformat(text)
    )


def duration(text: str) -> timedelta:
    """Parse a duration in seconds, minutes, hours or days, such as ``90m``."""
    if not re.fullmatch(r"[0-9]+[smhd]", text):
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[text[-1]]: int(text[:-1])})


_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: moment,
    date: day,
    time: time.fromisoformat,
    timedelta: duration,
}


def _get_argument_options(annotation: object) -> dict | None:
    """Return the ``add_argument`` kwargs for a type annotation, or None if the type is unsupported."""
    for param_type in (
        typing.get_args(annotation)
        if isinstance(annotation, UnionType)
        else [annotation]
    ):
        if param_type is bool:
            return {"action": argparse.BooleanOptionalAction}
        if typing.get_origin(param_type) is Sequence:
            return {"type": _PARSERS[typing.get_args(param_type)[0]], "nargs": "+"}
        if param_type in _PARSERS:
            return {"type": _PARSERS[param_type]}
    return None


def _add_job_parser(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    parser.add_argument(
        "source",
        nargs="+",
        help="the input folder; of several, the first with a table supplies it",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (default: 20)"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all resulting rows to a new folder, as Parquet",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        kwargs = (
            _get_argument_options(parameter.annotation)
            if parameter.kind is parameter.KEYWORD_ONLY
            else None
        )
        if kwargs is None:
            continue
        help_text = _OPTION_HELP.get(name, "")
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs["default"] = parameter.default
            help_text += " (default: %(default)s)"
        parser.add_argument(f"--{name.replace('_', '-')}", help=help_text, **kwargs)


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> typing.NoReturn:
        """Exit with ``COULD_NOT_RUN`` on usage errors, since monitoring treats the default code, 2, as critical."""
        self.exit(
            COULD_NOT_RUN, f"{self.format_usage()}{self.prog}: error: {message}\n"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = _Parser(prog="tapledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job in JOBS.values():
        _add_job_parser(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    job_name, sources, show_limit, save_path = (
        options.pop(name) for name in ("job", "source", "show", "save")
    )
    metrics: dict[str, object] = {}
    if "notify" in inspect.signature(JOBS[job_name]).parameters:
        options["notify"] = metrics.update
    try:
        spark = build_session(f"tapledger {job_name}")
        result_df = JOBS[job_name](
            spark, sources[0] if len(sources) == 1 else sources, **options
        )
        if save_path:
            result_df.write.parquet(save_path)
        if show_limit:
            (spark.read.parquet(save_path) if save_path else result_df).show(
                show_limit, truncate=False
            )
    except Exception:
        traceback.print_exc()
        return COULD_NOT_RUN
    print(json.dumps({"job": job_name, **metrics}, default=str))
    return metrics.get("status", 0)
