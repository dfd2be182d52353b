"""Analyst reviews of anomalous hours and their effect on monthly load metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, max_by, struct, when

from loadlens.functions.clock import utc_month
from loadlens.functions.parsing import is_finite_positive
from loadlens.operators.cleaning import HOUR_KEY, is_usable

VERDICTS = ("fault", "real")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest ``fault`` or ``real`` verdict for each region and hour."""
    latest_verdict = max_by("verdict", struct("reviewed_at", "review_id"))
    return (
        reviews.filter(col("verdict").isin(*VERDICTS))
        .groupBy(*HOUR_KEY)
        .agg(latest_verdict.alias("verdict"))
    )


def apply_reviews(hourly: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each region's monthly average and peak load before and after applying reviews.

    A finite spike or drop reviewed as ``real`` is restored, and an ok hour reviewed as ``fault`` is excluded.
    Quality flags and medians are not recomputed.
    """
    demand = col("demand_mwh")
    verdict = col("verdict")
    is_restored = (
        col("quality_flag").isin("spike", "drop")
        & is_finite_positive(demand)
        & verdict.eqNullSafe("real")
    )
    is_excluded = is_usable() & verdict.eqNullSafe("fault")
    usable_demand = when(is_usable(), demand)
    reviewed_demand = when(~is_excluded, demand)
    return (
        hourly.join(get_latest_verdicts(reviews), list(HOUR_KEY), "left")
        .filter(is_usable() | is_restored)
        .groupBy("region_code", utc_month("hour_utc").alias("month_utc"))
        .agg(
            count_if(is_usable()).alias("hours_ok"),
            count_if(is_restored).alias("hours_restored"),
            count_if(is_excluded).alias("hours_excluded"),
            avg(usable_demand).alias("avg_load_mw"),
            F.max(usable_demand).alias("peak_load_mw"),
            avg(reviewed_demand).alias("reviewed_avg_load_mw"),
            F.max(reviewed_demand).alias("reviewed_peak_load_mw"),
        )
    )
