"""Retry logic, and fault injection for testing recovery."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


def with_retries(
    operation: Callable[[], Result], retries: int = 3, delay_seconds: float = 10
) -> Result:
    """Call `operation`, retrying up to `retries` times on failure. The operation must be idempotent."""
    for attempt in range(1, retries + 1):
        try:
            return operation()
        except Exception as error:
            logger.warning(
                "attempt %d failed and is repeated in %g s: %s",
                attempt,
                delay_seconds,
                error,
            )
            time.sleep(delay_seconds)
    return operation()


class InjectedFailure(RuntimeError):
    """Raised by `FailOnce`."""


class FailOnce:
    """A fault injection hook that raises on its first call and is a no-op afterwards."""

    def __init__(self, moment: str):
        self.moment = moment
        self.has_failed = False

    def __call__(self, *_: object) -> None:
        if not self.has_failed:
            self.has_failed = True
            raise InjectedFailure(f"rehearsed failure {self.moment}")
