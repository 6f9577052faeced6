"""Job exceptions with actionable, user-facing messages."""


class JobError(Exception):
    """Raised when a job cannot continue with the given input or configuration."""


class MissingInput(JobError):
    """Raised when a required history table, report or list is missing or empty."""


class OutputExistsError(JobError):
    """Raised when the output already exists and overwriting is not allowed."""


class OutOfOrderError(JobError):
    """Raised when rows to be published would violate the history table's sort order."""
