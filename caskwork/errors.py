"""Exceptions for data errors, as opposed to invalid job arguments."""


class BadInputError(RuntimeError):
    """Raised when an input is invalid and the job is not configured to skip it."""


class ReconciliationError(RuntimeError):
    """Raised when the number of rows received or written does not match the source row count."""
