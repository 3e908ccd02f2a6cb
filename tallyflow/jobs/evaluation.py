"""Model evaluation results on held-out data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline scores on a held-out set. Both are None if the set is empty."""

    measure: str
    baseline_name: str
    cases: int
    model: float | None
    baseline: float | None

    def __str__(self) -> str:
        if not self.cases:
            return f"No held-out cases to measure {self.measure} on"
        return (
            f"Held-out {self.measure} over {self.cases} cases: {self.model:.4f}, "
            f"against {self.baseline:.4f} for {self.baseline_name}"
        )

    def logged(self) -> Evaluation:
        """Log the evaluation and return it."""
        log.info("%s", self)
        return self
