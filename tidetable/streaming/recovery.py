"""Restart failed streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException

logger = logging.getLogger(__name__)


def run_with_restarts(run_query: Callable[[], None], restarts: int) -> None:
    """Call ``run_query``, which resumes from its checkpoint, retrying up to ``restarts`` times."""
    for remaining_restarts in reversed(range(restarts + 1)):
        try:
            return run_query()
        except StreamingQueryException:
            if not remaining_restarts:
                raise
            logger.warning("the stream failed; restarting it from its checkpoint")
