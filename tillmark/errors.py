"""Exception types that callers may want to handle separately."""

from collections.abc import Iterator
from contextlib import contextmanager


class SchemaMismatchError(ValueError):
    """An input column is missing or has an unexpected type."""


class InsufficientDataError(ValueError):
    """The input has too little history, too few rows or too little variation for the job."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge within the iteration limit."""


class DataQualityError(RuntimeError):
    """A job's output failed reconciliation or violated a data quality rule."""


class MissingOutputError(FileNotFoundError):
    """A required upstream output is missing or only partially written."""


class StageFailedError(RuntimeError):
    """A pipeline stage failed; the original exception is chained as the cause."""


@contextmanager
def failing_as(step: str) -> Iterator[None]:
    """Re-raise any exception in the block as a ``StageFailedError`` for the named step."""
    try:
        yield
    except Exception as error:
        raise StageFailedError(f"{step} failed: {error}") from error


def check_count(description: str, actual: int, expected: int) -> None:
    """Raise ``DataQualityError`` if the actual and expected row counts differ."""
    if actual != expected:
        raise DataQualityError(
            f"{description}: found {actual:,}, expected {expected:,}"
        )
