"""Exception types that callers may want to handle separately."""


class DataError(ValueError):
    """Non-retryable error: the input data cannot produce the requested result."""


class ClassTooSmallError(DataError):
    """There are too few current or delinquent loans to split the data or fit a model."""


class ConstraintError(DataError):
    """A strict load found rows that violate the comparison table's constraints."""


class ConvergenceError(DataError):
    """A solver failed to converge."""


class UnsafeOverwriteError(DataError):
    """The directory to overwrite contains an input, or something other than previous output."""


class RowCountMismatchError(RuntimeError):
    """A loaded table's row count does not match its source."""


class StorageError(Exception):
    """A file could not be read for a reason unrelated to its content, so the task should be retried."""
