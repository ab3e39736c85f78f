"""Shared job settings: analysis period, engagement threshold and output locations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

MIN_ENGAGED_SESSIONS = 80
WATERMARK_MINUTES = 60


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of(cls, first: str, last: str) -> DateRange:
        """Build a range from two ``YYYY-MM-DD`` strings."""
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.last - self.first).days + 1

    @property
    def day_after(self) -> date:
        """The exclusive end date of the range."""
        return self.last + timedelta(1)

    def month_starts(self) -> list[date]:
        """Return the first day of each month that overlaps the range."""
        return sorted(
            {(self.first + timedelta(n)).replace(day=1) for n in range(self.days)}
        )

    def shifted(self, days: int) -> DateRange:
        """Return the range shifted forward by ``days`` days."""
        return DateRange(self.first + timedelta(days), self.last + timedelta(days))

    def widened(self, before: int = 0, after: int = 0) -> DateRange:
        """Return the range extended by ``before`` days at the start and ``after`` days at the end."""
        return DateRange(self.first - timedelta(before), self.last + timedelta(after))

    def preceding(self, days: int) -> DateRange:
        """Return the ``days`` days immediately before the range."""
        return DateRange(self.first - timedelta(days), self.first - timedelta(1))

    def following(self, days: int) -> DateRange:
        """Return the ``days`` days immediately after the range."""
        return DateRange(self.day_after, self.last + timedelta(days))

    def trailing(self, days: int) -> DateRange:
        """Return the ``days`` days ending on ``last``. The result may start before ``first``."""
        return DateRange(self.day_after - timedelta(days), self.last)


@dataclass(frozen=True)
class Settings:
    """Configuration for a job run.

    Attributes:
        period: The analysis period.
        min_sessions: Minimum distinct sessions in the period for a user to count as engaged.
        watermark_minutes: Watermark delay: how long after a window ends the stream accepts late rows.
        output: Root of the curated layer. If unset, each run uses a new scratch directory.
        checkpoint: Root of the streaming checkpoints. Defaults to ``<output>/checkpoints``.
        database: Catalog database for published tables. Defaults to the session's current database.
        file_format: Format of all stored tables except ingested sessions, which serve as input and stay Parquet.
        table_paths: Path overrides, keyed by table name, for tables outside the input directory.
    """

    period: DateRange = DateRange(date(2025, 7, 1), date(2025, 8, 31))
    min_sessions: int = MIN_ENGAGED_SESSIONS
    watermark_minutes: int = WATERMARK_MINUTES
    output: str | None = None
    checkpoint: str | None = None
    database: str | None = None
    file_format: str = "parquet"
    table_paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.min_sessions < 1:
            raise ValueError("min_sessions must be at least 1")
        if self.watermark_minutes < 0:
            raise ValueError("watermark_minutes cannot be negative")
        if self.checkpoint and not self.output:
            raise ValueError(
                "A checkpoint records what an output holds, so it needs that output"
            )


DEFAULTS = Settings()
