"""Custom exceptions raised by jobs."""


class DataQualityError(ValueError):
    """Raised in strict mode for invalid input that lenient mode would quarantine."""
