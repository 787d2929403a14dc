"""Exceptions for invalid input, failed reconciliation and storage failures."""


class TillrollError(Exception):
    """Base class for all tillroll exceptions."""


class InputNotFoundError(TillrollError, FileNotFoundError):
    """No file matches an input path."""


class MissingColumnsError(TillrollError, ValueError):
    """An input is missing required columns."""


class NoUsableLinesError(TillrollError, ValueError):
    """No invoice lines remain after cleaning."""


class BadFileError(TillrollError, ValueError):
    """Strict validation found a file that cannot be loaded."""


class ReconciliationError(TillrollError):
    """A report's total plus its excluded sales does not equal total revenue."""


class StorageError(TillrollError):
    """No shared folder is available, or a stored table cannot be read or committed."""
