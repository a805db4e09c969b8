"""Exceptions that abort a run when its inputs fail validation."""


class SourceValidationError(ValueError):
    """Raised when an input is missing, is rejected, or fails a pre-publication check."""


class SchemaValidationError(SourceValidationError):
    """Raised when a table is missing columns required by its layout."""


class SourceIdentityConflictError(SourceValidationError):
    """Raised when duplicates of a source record have conflicting values and cannot be deduplicated."""
