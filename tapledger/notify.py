"""Callbacks for reporting job status and metrics.

A job returns its result rows. Everything else (status, number of rows changed, output folder) is passed to
the ``notify`` callback as keyword arguments. Pass ``notify=metrics.update`` to collect them in a dict.
"""

import logging
from collections.abc import Callable

Notify = Callable[..., None]

# Severity and status codes, following the exit code convention of monitoring systems.
OK = 0
WARNING = 1
CRITICAL = 2


def log_figures(**figures: object) -> None:
    """Log the metrics on one line, at WARNING level if the status is not OK. This is the default callback."""
    level = logging.WARNING if figures.get("status") else logging.INFO
    logging.getLogger("tapledger").log(level, "%s", figures)
