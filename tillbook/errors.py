"""Exception types that callers can handle separately."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = missing


class StepFailedError(RuntimeError):
    """A named job step failed; the original exception is chained as the cause."""

    def __init__(self, step: str):
        super().__init__(f"step failed: {step}")
        self.step = step


class InconsistentStateError(RuntimeError):
    """Stored tables or their database replicas have an inconsistency that must not propagate."""
