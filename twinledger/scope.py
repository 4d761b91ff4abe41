"""Market and date filters that define the scope of a run."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

MARKET_DAY = ("bsp_code", "run_date")


def parse_market(text: str) -> str:
    """Validate that a market code is alphanumeric and return it in upper case."""
    if not re.fullmatch(r"[A-Za-z0-9]+", text):
        raise ValueError(f"{text!r} is not a market code")
    return text.upper()


def parse_day(day: str | date) -> date:
    """Parse a date in yyyy-mm-dd format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(day)):
        raise ValueError(f"{day!r} is not a day in the form yyyy-mm-dd")
    return date.fromisoformat(str(day))


@dataclass(frozen=True)
class Scope:
    """A filter on markets and days. Fields left as ``None`` apply no restriction."""

    markets: tuple[str, ...] | None = None
    days: tuple[date, ...] | None = None
    first_day: date | None = None
    last_day: date | None = None

    @classmethod
    def parse(
        cls,
        markets: Iterable[str] | None = None,
        days: Iterable[str | date] | None = None,
        first_day: str | date | None = None,
        last_day: str | date | None = None,
    ) -> Scope:
        """Build a scope from user input, raising ``ValueError`` if the input is invalid."""
        if isinstance(markets, str) or isinstance(days, str):
            raise ValueError("markets and days must be given as lists")
        scope = cls(
            markets=None if markets is None else tuple(map(parse_market, markets)),
            days=None if days is None else tuple(map(parse_day, days)),
            first_day=None if first_day is None else parse_day(first_day),
            last_day=None if last_day is None else parse_day(last_day),
        )
        if scope.first_day and scope.last_day and scope.first_day > scope.last_day:
            raise ValueError(
                f"the first day {first_day} is after the last day {last_day}"
            )
        return scope

    def has_market(self, market: str = "bsp_code") -> Column:
        """Return a predicate that checks whether the market column is in scope."""
        return (
            lit(True) if self.markets is None else col(market).isin(list(self.markets))
        )

    def limits_days(self) -> bool:
        """Return whether any date filter is set."""
        return (self.days, self.first_day, self.last_day) != (None, None, None)

    def has_day(self, moment: str = "run_date") -> Column:
        """Return a scope predicate on a date or timestamp column, with bounds that push down to the Parquet scan."""
        day = col(moment).cast("date")
        predicate = lit(True)
        if self.days is not None:
            predicate &= day.isin(list(self.days))
        if self.days:
            predicate &= day.between(min(self.days), max(self.days))
        if self.first_day:
            predicate &= day >= self.first_day
        if self.last_day:
            predicate &= day <= self.last_day
        return predicate

    def covers(self, market: str = "bsp_code", moment: str = "run_date") -> Column:
        """Return a predicate that checks whether both the market and the day of a row are in scope."""
        return self.has_market(market) & self.has_day(moment)


FULL_SCOPE = Scope()
