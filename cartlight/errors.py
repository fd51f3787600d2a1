"""Exceptions that callers can handle."""


class MissingInputError(FileNotFoundError):
    """Raised when a table, model or upstream stage output is not found."""


class MissingColumnError(ValueError):
    """Raised when an input table is missing a required column."""


class NoExamplesError(ValueError):
    """Raised when a model that had no training examples is used as a trained model."""


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer changed a table first. It is safe to re-read and retry."""
