"""Forecast daily counts from day-of-week effects, a trend and yearly seasonality.

The same model handles any length of history. Each effect has a zero-mean prior, so it shrinks towards
zero unless the data supports it: weekday effects need a few weeks, while trend and seasonality need years.
Spark aggregates the rows to daily counts, so the model is fitted on at most a few thousand values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_date

DAYS_PER_YEAR = 365.25

# Prior standard deviations on the log scale: intercept, weekday, annual growth, and each yearly harmonic.
LEVEL_SPREAD = 100.0
WEEKDAY_SPREAD = 0.5
GROWTH_SPREAD = 0.3
SEASON_SPREADS = (0.3, 0.03)
# Overdispersion: daily variation beyond Poisson noise, as a fraction of the expected count.
DAILY_NOISE = 0.05
# A residual of this many standard deviations gets a weight of 0.25; much larger ones get almost none.
OUTLIER_DEVIATIONS = 5
FIT_ITERATIONS = 50


@dataclass(frozen=True)
class DailyCounts:
    """Row ``counts`` for the observed ``days``, stored in ascending order as days since the Unix epoch.

    A day with no rows is treated as missing: it predates the first load, or its ingestion failed.
    """

    days: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, date_col: Column) -> DailyCounts:
        daily_counts = df.groupBy(unix_date(date_col)).count().collect()
        return cls(*np.array(sorted(daily_counts), np.int64).reshape(-1, 2).T)

    def before(self, cutoff_day: int) -> DailyCounts:
        return DailyCounts(
            self.days[self.days < cutoff_day], self.counts[self.days < cutoff_day]
        )

    def forecast(self, days: np.ndarray) -> np.ndarray:
        """Forecast counts for ``days`` using robust Poisson regression. Returns zeros if there is no history."""
        if not len(self.days):
            return np.zeros(len(days))
        mean_day = np.average(self.days, weights=self.counts)
        features = _build_features(self.days, mean_day)
        prior_precision = np.diag(
            np.array(
                [
                    LEVEL_SPREAD,
                    *[WEEKDAY_SPREAD] * 7,
                    GROWTH_SPREAD,
                    *SEASON_SPREADS * 2,
                ]
            )
            ** -2
        )
        # Weight the initial estimate by row count so that low-volume outlier days do not set the baseline.
        expected = np.full(
            len(self.days), np.exp(np.average(np.log(self.counts), weights=self.counts))
        )
        for _ in range(FIT_ITERATIONS):
            dispersion = 1 + DAILY_NOISE**2 * expected
            residuals = (
                2 * (np.sqrt(self.counts) - np.sqrt(expected)) / np.sqrt(dispersion)
            )
            scale = max(1.0, np.median(np.abs(residuals)) / 0.6745)
            robust_weights = (1 + (residuals / scale / OUTLIER_DEVIATIONS) ** 2) ** -2
            weighted_features = (
                features.T * robust_weights * expected / dispersion / scale**2
            )
            working_response = np.log(expected) + self.counts / expected - 1
            coefficients = np.linalg.solve(
                weighted_features @ features + prior_precision,
                weighted_features @ working_response,
            )
            expected = np.exp(features @ coefficients)
        return np.exp(_build_features(days, mean_day) @ coefficients)


def _build_features(days: np.ndarray, mean_day: float) -> np.ndarray:
    years = (days - mean_day) / DAYS_PER_YEAR
    angles = math.tau * np.outer(years, 1 + np.arange(len(SEASON_SPREADS)))
    return np.column_stack(
        (np.ones(len(days)), np.eye(7)[days % 7], years, np.sin(angles), np.cos(angles))
    )
