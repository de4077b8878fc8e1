"""What every job does around its own work: check its arguments and log its outcome."""

from __future__ import annotations

import functools
import inspect
import logging
import time
from collections.abc import Callable
from typing import ParamSpec, TypeVar

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def job(run: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Fail before any work if a required argument is none or empty; log and raise all errors."""
    log = logging.getLogger(run.__module__)
    signature = inspect.signature(run)
    required = [
        name
        for name, item in signature.parameters.items()
        if item.default is item.empty
    ]

    @functools.wraps(run)
    def supervised(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        started = time.monotonic()
        try:
            given = signature.bind_partial(*args, **kwargs).arguments
            if missing := [name for name in required if _is_blank(given.get(name))]:
                raise ValueError(f"{run.__name__} needs: {', '.join(missing)}")
            log.info("%s started", run.__name__)
            result = run(*args, **kwargs)
        except Exception:
            log.exception("%s failed", run.__name__)
            raise
        log.info("%s finished in %.1f s", run.__name__, time.monotonic() - started)
        return result

    return supervised


def _is_blank(value: object) -> bool:
    return value is None or (isinstance(value, str) and not value.strip())
