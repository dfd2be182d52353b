"""Monthly load adjusted for weekly seasonality, so months with missing nights or weekends stay comparable."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod

from loadlens.functions.clock import HOURS_PER_WEEK, to_epoch_hour, utc_month
from loadlens.operators.cleaning import usable_readings

_SCHEMA = "region_code string, month_utc date, hours_ok long, avg_load_mw double, adjusted_load_mw double"


def compute_gap_adjusted_monthly_load(hourly: DataFrame, passes: int = 10) -> DataFrame:
    """Model each region's demand as a monthly level plus an hour-of-week effect, using backfitting.

    Spark pre-aggregates the readings to a count and a sum per month and hour of week. Backfitting then runs
    in memory on those aggregates (at most 2,016 rows per region and year), avoiding a shuffle per iteration.
    """
    hour_of_week = pmod(to_epoch_hour("hour_utc"), HOURS_PER_WEEK)
    return (
        usable_readings(hourly)
        .groupBy(
            "region_code",
            utc_month("hour_utc").alias("month_utc"),
            hour_of_week.alias("slot"),
        )
        .agg(count("*").alias("hours"), F.sum("demand_mwh").alias("energy"))
        .groupBy("region_code")
        .applyInArrow(lambda table: _fit_region(table, passes), _SCHEMA)
    )


def _fit_region(table: pa.Table, passes: int) -> pa.Table:
    _, first_row_idx, month_idx = np.unique(
        table["month_utc"].to_numpy(), return_index=True, return_inverse=True
    )
    hours_of_week, hour_idx = np.unique(table["slot"].to_numpy(), return_inverse=True)
    hour_counts = table["hours"].to_numpy()
    energy = table["energy"].to_numpy()

    def mean_residual(group_idx: np.ndarray, fitted: np.ndarray | float) -> np.ndarray:
        return np.bincount(group_idx, energy - hour_counts * fitted) / np.bincount(
            group_idx, hour_counts
        )

    month_level = unadjusted_mean = mean_residual(month_idx, 0.0)
    hour_effect = np.zeros(len(hours_of_week))
    for _ in range(passes):
        month_level = mean_residual(month_idx, hour_effect[hour_idx])
        hour_effect = mean_residual(hour_idx, month_level[month_idx])
    return pa.table(
        {
            "region_code": table["region_code"].take(first_row_idx),
            "month_utc": table["month_utc"].take(first_row_idx),
            "hours_ok": np.bincount(month_idx, hour_counts).astype("int64"),
            "avg_load_mw": unadjusted_mean,
            "adjusted_load_mw": month_level + hour_effect.mean(),
        }
    )
