"""Source freshness checks that compare the time since the last load with warning and error thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martsmith.functions.labels import bucket_at_most
from martsmith.functions.times import HOUR, elapsed
from martsmith.operators.frames import alias_columns

FRESH, AGEING, STALE = "pass", "warn", "error"


@dataclass(frozen=True)
class FreshnessThresholds:
    """Age thresholds, in hours, above which a source reports a warning or an error."""

    warn_after: float
    error_after: float

    def measure(
        self, df: DataFrame, loaded_at: Column | str, now: datetime
    ) -> DataFrame:
        """Return one row with ``latest_at``, ``hours_old`` and ``status``.

        ``hours_old`` is negative for a future timestamp. Empty input gets the error status.
        """
        latest_at = F.max(loaded_at)
        age_hours = elapsed(latest_at, lit(now), HOUR)
        return df.agg(
            *alias_columns(
                latest_at=latest_at,
                hours_old=age_hours,
                status=bucket_at_most(age_hours, self._limits, STALE),
            )
        )

    def status(self, loaded_at: datetime, now: datetime) -> str:
        """Return the freshness status for a known load time, such as a commit timestamp."""
        age_hours = (now - loaded_at) / HOUR
        return next(
            (
                status
                for status, threshold in self._limits.items()
                if age_hours <= threshold
            ),
            STALE,
        )

    @property
    def _limits(self) -> dict[str, float]:
        return {FRESH: self.warn_after, AGEING: self.error_after}
