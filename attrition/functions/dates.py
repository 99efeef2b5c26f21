"""Date arithmetic for cohorts, profiles and look-back ranges."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_add, datediff, floor, lit

UNKNOWN_GAP = -1


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"A period must end after it starts, got {self.start} to {self.end}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def contains(self, column: str) -> Column:
        """Return whether a date or timestamp column falls within the period."""
        return (col(column) >= lit(self.start)) & (col(column) < lit(self.end))

    def day_at(self, fraction: Column) -> Column:
        """Interpolate between the first day (0) and the last day (1), rounding to the nearest date."""
        return date_add(
            lit(self.start), floor((self.days - 1) * fraction + 0.5).cast("int")
        )


def lookback_day_number(anchor_date: Column | str, event_date: Column | str) -> Column:
    """Return the day number counting back from the anchor: the anchor is 1, the day before 2, the day after 0."""
    return datediff(anchor_date, event_date) + 1


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age in whole 365-day years; negative if the birth date is after `as_of`."""
    return floor(datediff(lit(as_of), birth_date) / 365).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, or -1 if either is null."""
    return coalesce(datediff(end, start), lit(UNKNOWN_GAP))
