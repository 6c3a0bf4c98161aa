"""Default run time for jobs that are not given an explicit timestamp."""

from __future__ import annotations

from datetime import UTC, datetime

from touchline.functions.dates import as_utc

_pinned: datetime | None = None


def freeze_time(timestamp: datetime | None) -> None:
    """Freeze the clock at ``timestamp`` to reproduce past job runs. Pass ``None`` to unfreeze it."""
    global _pinned
    _pinned = timestamp


def now(override: datetime | None = None) -> datetime:
    """Return ``override`` if given, otherwise the frozen or current time, in UTC."""
    return as_utc(override or _pinned or datetime.now(UTC))
