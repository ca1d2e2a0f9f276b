"""The date range a model predicts. All earlier dates are treated as history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit


@dataclass(frozen=True)
class Period:
    """A UTC date range of whole calendar months, starting on ``first_day``."""

    first_day: date
    months: int = 6

    def __post_init__(self) -> None:
        if self.first_day.day != 1 or not 1 <= self.months <= 6:
            raise ValueError(
                "a period starts on the first of a month and lasts one to six months"
            )

    @property
    def last_day(self) -> date:
        return self.shifted(self.months).first_day - timedelta(days=1)

    @property
    def previous(self) -> Period:
        """The immediately preceding period with the same number of months."""
        return self.shifted(-self.months)

    def shifted(self, months: int) -> Period:
        year, month = divmod(
            self.first_day.year * 12 + self.first_day.month - 1 + months, 12
        )
        return Period(date(year, month + 1, 1), self.months)

    def contains(self, day: Column) -> Column:
        return day.between(_date_literal(self.first_day), _date_literal(self.last_day))

    def starts_after(self, day: Column) -> Column:
        return day < _date_literal(self.first_day)

    def days_until_start(self, day: Column) -> Column:
        return datediff(_date_literal(self.first_day), day)

    def day_numbers(self) -> np.ndarray:
        """Return every date in the period as days since the Unix epoch."""
        return np.arange(
            self.first_day, self.shifted(self.months).first_day, dtype="datetime64[D]"
        ).astype(np.int64)


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
