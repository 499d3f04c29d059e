"""Exceptions that jobs raise for expected failures, each with an actionable message."""


class BooksparkError(Exception):
    """Base class for all bookspark exceptions."""


class MissingInputError(BooksparkError, FileNotFoundError):
    """An input table, file or directory does not exist."""


class MissingColumnsError(BooksparkError, ValueError):
    """A table is missing required columns."""


class IntegrityError(BooksparkError, ValueError):
    """The data violates a constraint that downstream steps depend on."""


class ConfigurationError(BooksparkError, RuntimeError):
    """The session or job configuration is invalid."""
