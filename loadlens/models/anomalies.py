"""Statistical detection of anomalous readings that the fixed cleaning thresholds miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    percentile,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from loadlens.functions.clock import is_weekend, month_index, utc_month
from loadlens.functions.expressions import evaluate_once
from loadlens.functions.parsing import is_finite_positive
from loadlens.operators.cleaning import HOUR_KEY, usable_readings
from loadlens.operators.peaks import with_local_time

# Tolerance in MWh so that floating-point error does not remove values from a near-constant month.
SCREEN_SLACK = 0.000001

SEASONS = ("dec_feb", "mar_may", "jun_aug", "sep_nov")
# The interquartile range (IQR) of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Prior weight, in hours, for shrinking a context's IQR towards the region's median IQR.
PRIOR_HOURS = 8
# Minimum spread as a fraction of load, to avoid infinite scores for a constant series.
MIN_SPREAD = 0.005


def screen_outliers_iteratively(
    hourly_df: DataFrame, num_stddevs: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Apply iterative sigma clipping per region and month, and summarize the remaining values.

    A month has at most 744 values, so all passes run on one array, avoiding a shuffle or job per pass.
    """

    def array_mean(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value) / size(
            values
        )

    def filter_inliers(values: Column, mean: Column) -> Column:
        threshold = num_stddevs * sqrt(
            array_mean(transform(values, lambda v: (v - mean) * (v - mean)))
        )
        return evaluate_once(
            threshold + SCREEN_SLACK,
            lambda limit: F.filter(values, lambda v: F.abs(v - mean) <= limit),
        )

    def build_state(values: Column, removal_passes: Column) -> Column:
        return struct(values.alias("values"), removal_passes.alias("removals"))

    def run_pass(state: Column, passes_done: Column) -> Column:
        values = state["values"]
        removal_passes = state["removals"]
        inliers = evaluate_once(
            array_mean(values), lambda mean: filter_inliers(values, mean)
        )
        next_state = evaluate_once(
            inliers,
            lambda arr: build_state(
                arr, removal_passes + (size(arr) < size(values)).cast("int")
            ),
        )
        return when(removal_passes == passes_done, next_state).otherwise(state)

    final_inliers = col("end.values")
    return (
        usable_readings(hourly_df)
        .groupBy("region_code", utc_month("hour_utc").alias("month_utc"))
        .agg(collect_list("demand_mwh").alias("values"), count("*").alias("hours_ok"))
        .withColumn(
            "end",
            aggregate(
                lit(list(range(max_passes))),
                build_state(col("values"), lit(0)),
                run_pass,
            ),
        )
        .select(
            "region_code",
            "month_utc",
            "hours_ok",
            (col("hours_ok") - size(final_inliers)).alias("hours_removed"),
            col("end.removals").alias("rounds"),
            array_mean(final_inliers).alias("screened_avg_mw"),
            array_max(final_inliers).alias("screened_peak_mw"),
        )
    )


def score_contextual_anomalies(
    readings_df: DataFrame, areas_df: DataFrame, by_region: bool = False
) -> DataFrame:
    """Compute an anomaly score for each retained reading relative to its region, season and local hour.

    Each reading is detrended by dividing it by its region's median for that season and year. It is then compared
    with readings from all years with the same season, local hour and day type (weekday or weekend). ``z_score`` is
    the signed distance from their median in robust standard deviations, and ``anomaly_score`` is its absolute value.
    Medians and quartiles are robust to outliers, so no quality flag, threshold or label is used. NaN and infinite
    values score infinity. The score is null if the value is null or there is no positive reading to compare with.

    Set ``by_region`` if the readings are already partitioned by region, to avoid a full shuffle.
    """
    hourly_df = readings_df.select(*HOUR_KEY, "demand_mwh")
    demand = col("demand_mwh")
    quarter = floor(month_index("day_local") / 3)
    season = get(lit(list(SEASONS)), pmod(quarter, len(SEASONS)).cast("int"))
    valid_demand = when(is_finite_positive(demand), demand)
    context_window = Window.partitionBy(
        "region_code", "season", "is_weekend", "hour_local"
    )

    seasonal_median = col("level")
    quartiles = col("quartiles")
    n_hours = col("context_hours")
    # Correct small-sample bias: the quartiles of n values span only (n - 1) / (n + 1) of the central 50%.
    context_iqr = try_divide((quartiles[2] - quartiles[0]) * (n_hours + 1), n_hours - 1)
    region_iqr = percentile(context_iqr, 0.5).over(Window.partitionBy("region_code"))
    smoothed_iqr = (
        n_hours * coalesce(context_iqr, region_iqr) + PRIOR_HOURS * region_iqr
    ) / (n_hours + PRIOR_HOURS)
    not_finite = F.abs(demand) >= float("inf")
    z_score = when(~not_finite, (demand - col("expected_mwh")) / col("spread_mwh"))
    # Broadcast the small areas table. A shuffle join would lose the region partitioning and reshuffle for each window.
    return (
        with_local_time(
            hourly_df if by_region else hourly_df.repartition("region_code"),
            broadcast(areas_df),
        )
        .withColumns(
            {
                "quarter": quarter,
                "season": season,
                "is_weekend": is_weekend("day_local"),
            }
        )
        .withColumn(
            "level",
            percentile(valid_demand, 0.5).over(
                Window.partitionBy("region_code", "quarter")
            ),
        )
        .withColumn(
            "quartiles",
            percentile(valid_demand / seasonal_median, [0.25, 0.5, 0.75]).over(
                context_window
            ),
        )
        .withColumn("context_hours", count(valid_demand).over(context_window))
        .select(
            *HOUR_KEY,
            "season",
            "is_weekend",
            "hour_local",
            "context_hours",
            "demand_mwh",
            (seasonal_median * coalesce(quartiles[1], lit(1.0))).alias("expected_mwh"),
            (
                seasonal_median * greatest(smoothed_iqr / NORMAL_IQR, lit(MIN_SPREAD))
            ).alias("spread_mwh"),
        )
        .withColumns(
            {
                "z_score": z_score,
                "anomaly_score": when(not_finite, float("inf")).otherwise(
                    F.abs(z_score)
                ),
            }
        )
    )
