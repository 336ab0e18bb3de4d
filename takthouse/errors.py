"""Exceptions raised by jobs. All messages are user-facing."""


class TakthouseError(Exception):
    """Base class for all errors that jobs raise explicitly."""


class InvalidArgumentError(TakthouseError, ValueError):
    """A job received an invalid or unsupported argument."""


class SourceSchemaError(TakthouseError):
    """A raw table is missing or does not match its declared schema."""


class DataQualityError(TakthouseError):
    """A data quality check found invalid rows in strict mode."""


class RejectedRowsError(TakthouseError):
    """A job in strict mode encountered rows that would otherwise be quarantined."""


class WarehouseError(TakthouseError):
    """The warehouse is not in the state that a job requires."""


class ConcurrentWriteError(TakthouseError):
    """Another job committed first. No part of this write is visible, and it is safe to retry."""
