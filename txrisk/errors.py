"""Exceptions that jobs report as readable error messages instead of Spark stack traces."""


class TxRiskError(Exception):
    """Base class for all exceptions raised explicitly by this library."""


class OptionError(TxRiskError, ValueError):
    """An option value is invalid for the job."""


class MissingInputError(TxRiskError):
    """A required table, record or model does not exist."""


class SchemaError(TxRiskError):
    """A table is missing a required column."""


class LeakageError(TxRiskError):
    """Data that must be excluded from a model would leak into it."""


class TrainingDataError(TxRiskError):
    """The training data is insufficient for the requested fit."""


class SizeLimitError(TxRiskError):
    """Data that must be sent to every task exceeds the size limit."""
