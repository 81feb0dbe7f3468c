"""Exceptions raised by jobs. Each also subclasses the matching built-in exception."""


class ScorebookError(Exception):
    """Base class for all exceptions in this module."""


class ConfigurationError(ScorebookError, RuntimeError):
    """A job setting or option is missing or invalid."""


class DeclarationError(ScorebookError, ValueError):
    """A table's data contract is missing or invalid."""


class ExtractError(ScorebookError, ValueError):
    """An input can't be read: a table or column is missing, or a query is invalid."""


class EmptyExtractError(ScorebookError, ValueError):
    """An input that must contain rows is empty."""


class DatabaseConnectionError(ScorebookError, ConnectionError):
    """The database is unreachable or authentication failed."""


class CheckFailedError(ScorebookError, ValueError):
    """A table violates its data contract."""


class WriteError(ScorebookError, OSError):
    """Output could not be written."""


class MissingPathError(WriteError, FileNotFoundError):
    """The output path does not exist."""


class WriteDeniedError(WriteError, PermissionError):
    """The storage system denied write access."""
