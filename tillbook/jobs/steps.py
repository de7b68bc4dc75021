"""Consistent logging and error handling for job steps."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from tillbook.errors import StepFailedError

log = logging.getLogger(__name__)


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log a step's outcome and wrap any failure in a :class:`StepFailedError` with its name."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("%s: failed: %s", name, error)
        raise StepFailedError(name) from error
    log.info("%s: done in %.1f s", name, time.monotonic() - start_time)
