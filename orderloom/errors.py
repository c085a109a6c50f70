"""Custom exceptions raised by jobs."""


class BadDataError(ValueError):
    """Raised in strict mode for rows that would otherwise be quarantined."""


class TableStateError(RuntimeError):
    """Raised when a table cannot be safely modified in its current state."""


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""
