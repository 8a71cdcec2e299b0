"""Run scope: the index rules, the dates to process and an optional point-in-time cutoff."""

from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta

from equipoise.calendars import Calendar, DateArgument, parse_date


@dataclass(frozen=True)
class IndexRules:
    """Index construction parameters.

    Attributes:
        top_n: Number of members, selected by market cap.
        base_value: The level at which the index starts and restarts.
        max_age_days: Maximum number of days to carry prices forward while the market is closed.
    """

    top_n: int = 100
    base_value: float = 100.0
    max_age_days: int = 9

    def __post_init__(self):
        if self.top_n < 1 or not self.base_value > 0 or self.max_age_days < 0:
            raise ValueError(
                f"need top_n >= 1, base_value > 0 and max_age_days >= 0: {self}"
            )


DEFAULT_RULES = IndexRules()

# The date range that jobs process by default.
DEFAULT_DATES = Calendar.between("2024-01-02", "2024-12-31")


@dataclass(frozen=True)
class Scope:
    """The dates, index rules and data cutoff for a job.

    Attributes:
        dates: Calendar dates to process, including weekends and holidays.
        rules: Index construction parameters.
        known_before: If set, rows fetched at or after this time are ignored.
    """

    dates: Calendar = DEFAULT_DATES
    rules: IndexRules = DEFAULT_RULES
    known_before: datetime | None = None

    def over(self, dates: Calendar) -> "Scope":
        """Return a copy of this scope with the given ``dates``."""
        return replace(self, dates=dates)

    def as_known_on(self, as_of_date: DateArgument) -> "Scope":
        """Return a copy limited to the dates and data available at the end of ``as_of_date``."""
        cutoff = datetime.combine(parse_date(as_of_date) + timedelta(1), time.min)
        return replace(self, dates=self.dates.through(as_of_date), known_before=cutoff)


DEFAULT_SCOPE = Scope()
