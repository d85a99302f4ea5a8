"""Exceptions that callers are expected to handle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class MissingDataError(FileNotFoundError):
    """A source table, stored table or saved model does not exist."""


class MissingColumnsError(ValueError):
    """A table is missing required columns."""


class UnusableSourceError(ValueError):
    """The source tables failed validation before a refresh."""


class NoFrequentItemsError(ValueError):
    """No product meets the minimum support threshold."""


def require_columns(
    available: Sequence[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise an error listing the missing and available columns if any required column is absent."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"Required columns are missing from {dataset_name}: {missing}; available: {list(available)}"
        )


def summarize_error(error: Exception) -> str:
    """Return a one-line error summary without the JVM stack trace that Spark appends."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
