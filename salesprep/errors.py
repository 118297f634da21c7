"""Exceptions that jobs raise to avoid writing incorrect results."""


class DataQualityError(RuntimeError):
    """A data quality check failed, so the job left the stored tables unchanged."""


class ConcurrentUpdateError(RuntimeError):
    """Another writer changed a table store while this job was preparing its own update."""


class CheckpointMismatchError(RuntimeError):
    """A stream's checkpoint and tables are out of sync; resuming would lose or duplicate data."""


def require_equal(description: str, expected: object, actual: object) -> None:
    """Raise :class:`DataQualityError` unless a control total has its expected value."""
    if expected != actual:
        raise DataQualityError(f"{description}: expected {expected}, found {actual}")
