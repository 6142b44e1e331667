"""Exceptions that a scheduler or an analyst is expected to act on."""


class MilemarkerError(Exception):
    """Base class for all milemarker errors."""


class TableError(MilemarkerError):
    """A table is missing or cannot be read with its declared schema."""

    def __init__(self, table: str, reason: str) -> None:
        super().__init__(f"table {table}: {reason}")
        self.table = table


class DeliveryRejectedError(MilemarkerError):
    """A delivery violated at least one acceptance rule."""

    def __init__(self, violations: dict[str, int]) -> None:
        summary = ", ".join(f"{rule} ({count})" for rule, count in violations.items())
        super().__init__(f"delivery rejected: {summary}")
        self.violations = violations


class ModelInputError(MilemarkerError):
    """The input data is insufficient for a model, or a saved model is incomplete."""


class ConvergenceError(MilemarkerError):
    """An iterative fit did not converge within its iteration limit."""


class ConfigurationError(MilemarkerError):
    """A job setting is missing, invalid or unsupported."""
