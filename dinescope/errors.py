"""Exceptions for failures that callers can handle."""


class DinescopeError(Exception):
    """Base class for job failures; the message explains the cause."""


class MissingInputError(DinescopeError, FileNotFoundError):
    """Raised when an input table or file does not exist."""


class SchemaError(DinescopeError):
    """Raised when an input has missing columns or mismatched column types."""


class ConstraintError(DinescopeError):
    """Raised when rows violate warehouse constraints and the caller treats violations as fatal."""


class SetupError(DinescopeError, ValueError):
    """Raised when job arguments or the session configuration are unsafe or incomplete."""
