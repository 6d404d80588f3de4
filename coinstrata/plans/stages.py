"""Pipeline stage results, timing and sequential execution."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from coinstrata.functions.times import utc_now

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class StageResult:
    """The outcome of one stage. ``details`` holds metadata such as its source and target."""

    stage: str
    records: int | None
    duration_seconds: float
    finished_at: datetime
    details: Mapping[str, Any] = field(default_factory=dict)
    error: Exception | None = None

    @property
    def status(self) -> str:
        """The run log status: ``success`` or ``failed``."""
        return SUCCESS if self.error is None else FAILED

    @property
    def error_message(self) -> str | None:
        """The exception type and message, or ``None`` if the stage succeeded."""
        return self.error and f"{type(self.error).__name__}: {self.error}"

    def as_dict(self) -> dict[str, Any]:
        """Return the result as a flat dictionary for display."""
        display_fields = (
            "stage",
            "status",
            "records",
            "duration_seconds",
            "finished_at",
            "error_message",
        )
        return {
            **{name: getattr(self, name) for name in display_fields},
            **self.details,
        }


class StageTimer:
    """Timer that starts on construction, and logs and returns the stage's result."""

    def __init__(self, stage: str):
        self.stage = stage
        self._started = time.monotonic()

    @property
    def seconds(self) -> float:
        """Elapsed seconds, rounded to two decimal places."""
        return round(time.monotonic() - self._started, 2)

    def succeeded(self, record_count: int, **details: Any) -> StageResult:
        """Log and return a successful result with the number of records written."""
        log.info(
            "%s stored %d records in %.2f s: %s",
            self.stage,
            record_count,
            self.seconds,
            details,
        )
        return StageResult(self.stage, record_count, self.seconds, utc_now(), details)

    def failed(self, error: Exception) -> StageResult:
        """Log and return a failed result for ``error``."""
        log.error("%s failed after %.2f s: %s", self.stage, self.seconds, error)
        return StageResult(self.stage, None, self.seconds, utc_now(), error=error)


def run_in_order(stages: Mapping[str, Callable[[], StageResult]]) -> list[StageResult]:
    """Run stages until one fails. The failure is the last result; nothing is rolled back."""
    results = []
    for name, stage in stages.items():
        timer = StageTimer(name)
        try:
            results.append(stage())
        except Exception as error:
            results.append(timer.failed(error))
            break
    return results
