"""Exceptions raised by pipeline gates."""

from __future__ import annotations


class QualityGateError(RuntimeError):
    """A fail rule found violations; nothing of the batch was written."""

    def __init__(self, rule: str, violations: int, checked: int):
        super().__init__(
            f"quality rule {rule!r} failed for {violations} of {checked} rows; "
            "the update was stopped before writing"
        )
        self.rule = rule
        self.violations = violations
        self.checked = checked


class AcquisitionError(RuntimeError):
    """Requested quarters could not be acquired (bad period, missing or empty archive)."""

    def __init__(self, problems: list[tuple[str, str]], total: int | None = None):
        total = len(problems) if total is None else total
        text = "; ".join(f"{what}: {why}" for what, why in problems[:20])
        more = "" if total <= 20 else f" (+{total - 20} more)"
        super().__init__(f"{total} acquisition problem(s): {text}{more}")
        self.problems = problems
        self.total = total
