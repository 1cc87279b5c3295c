"""Anomaly detection thresholds."""

from dataclasses import dataclass

# Null rates at which a column is flagged as a medium or critical anomaly, respectively.
NULL_WARNING = 0.05
NULL_CRITICAL = 0.20
# Outlier thresholds, in interquartile ranges and standard deviations, respectively.
IQR_FACTOR = 1.5
ZSCORE_LIMIT = 3.0
# Daily row count thresholds relative to the historical mean: fractional drop and spike multiplier.
DROP_FRACTION = 0.30
SPIKE_RATIO = 2.0
# Default and maximum lookback window, and the minimum number of non-empty days required for a baseline.
LOOKBACK_DAYS = 7
MAX_LOOKBACK_DAYS = 90
MIN_HISTORY_DAYS = 3
# Maximum distinct count for a column to be considered categorical.
LOW_CARDINALITY = 5

SEVERITIES = ("low", "medium", "high", "critical")


@dataclass(frozen=True)
class Limits:
    """Thresholds that can be configured per run or registered per table."""

    lookback_days: int = LOOKBACK_DAYS
    null_warning: float = NULL_WARNING
    null_critical: float = NULL_CRITICAL
    drop_fraction: float = DROP_FRACTION
    spike_ratio: float = SPIKE_RATIO

    def __post_init__(self) -> None:
        if self.lookback_days not in range(1, MAX_LOOKBACK_DAYS + 1):
            raise ValueError(
                f"lookback_days must be from 1 to {MAX_LOOKBACK_DAYS}, not {self.lookback_days!r}"
            )
        for name in ("null_warning", "null_critical", "drop_fraction"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must be from 0 to 1, not {getattr(self, name)!r}"
                )
