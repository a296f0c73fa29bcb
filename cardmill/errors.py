"""Exceptions that abort a job before it publishes any output."""


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


class DataCheckError(RuntimeError):
    """Raised when data fails a quality check that a job depends on."""
