"""Settings that affect results: thresholds, window lengths and the run date."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime

# Source record types: measured demand and the grid operator's day-ahead forecast.
DEMAND = "D"
DAY_AHEAD = "DF"

TOTAL_CODE = "TOTAL"
SPIKE_FACTOR = 3.0
DROP_FACTOR = 0.2
LOOKBACK_YEARS = 5
CAGR_YEARS = 4
MIN_HOURS = 20
WINDOW_DAYS = 90


@dataclass(frozen=True)
class Settings:
    """Parameters for a pipeline run.

    Attributes:
        run_date: Months before this date's month count as closed.
        total_code: Code of the grid total series, which is ranked separately from the regions.
        spike_factor: A reading above this multiple of its region's median is a spike.
        drop_factor: A reading below this multiple of its region's median is a drop.
        strict: Fail on a malformed period instead of rejecting the row.
        cagr_years: Years between the first and the last twelve months, used for compound annual growth.
        min_hours: Minimum usable hours for a day to qualify for forecasting.
        window_days: Length of the forecast scoring window in days, ending on the latest qualified day.
    """

    run_date: date = field(default_factory=lambda: datetime.now(UTC).date())
    total_code: str = TOTAL_CODE
    spike_factor: float = SPIKE_FACTOR
    drop_factor: float = DROP_FACTOR
    strict: bool = False
    cagr_years: int = CAGR_YEARS
    min_hours: int = MIN_HOURS
    window_days: int = WINDOW_DAYS

    def __post_init__(self) -> None:
        if not 0 <= self.drop_factor <= 1 <= self.spike_factor:
            raise ValueError(
                "thresholds must satisfy 0 <= drop_factor <= 1 <= spike_factor"
            )
        if not 1 <= self.min_hours <= 24:
            raise ValueError("min_hours must lie between 1 and 24")
        if self.window_days < 1 or self.cagr_years < 1:
            raise ValueError("window_days and cagr_years must be positive")
