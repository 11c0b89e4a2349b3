"""Exceptions that a scheduler or an operator is expected to handle."""


class MillwrightError(Exception):
    """Base class for all errors explicitly raised by the library."""


class InputError(MillwrightError):
    """An input or parameter is missing or invalid."""


class ValidationError(MillwrightError):
    """Data failed a validation rule that the caller asked to enforce."""


class ModelError(MillwrightError):
    """A model cannot be fitted, found or loaded."""


class ConcurrentWriteError(MillwrightError):
    """Another job modified the stored table first. Nothing was committed; retry the job."""
