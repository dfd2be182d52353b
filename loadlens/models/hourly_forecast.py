"""Day-ahead hourly demand forecasting with a single model shared by all regions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    lag,
    lit,
    pmod,
    when,
)

from loadlens.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    to_epoch_hour,
    utc_day,
)
from loadlens.models.regression import fit_least_absolute
from loadlens.operators.cleaning import HOUR_KEY, usable_readings
from loadlens.storage import materialize

TEST_DAYS = 14
FEATURES = ("to_week_mean", "usual_step", "usual_to_week_mean")
# Number of zero-valued pseudo-observations in each historical mean, to stabilize short histories.
PRIOR_WEEKS = 3
# Lower bound on a prediction, as a fraction of the demand a day earlier. Keeps predictions positive.
MIN_SHARE = 0.1


def _normalized_daily_change() -> Column:
    return (col("actual_mwh") - col("naive_mwh")) / col("median_mwh")


def build_day_ahead_features(hourly: DataFrame) -> DataFrame:
    """Return usable hours with ``naive_mwh`` (24-hour lag), ``step`` (day-over-day change) and ``FEATURES``.

    The features are the difference between the past week's mean for this hour of day and yesterday's demand,
    and the historical means of ``step`` and of that difference per region and hour of week. All are
    normalized by the region's ``median_mwh`` and use only readings that are at least a day old.
    """
    hour = col("hour")
    demand = col("demand_mwh")
    median = col("median_mwh")
    hour_window = Window.partitionBy("region_code", "hour_of_day").orderBy("hour")
    naive = when(
        hour - lag(hour).over(hour_window) == HOURS_PER_DAY,
        lag(demand).over(hour_window),
    )
    week_mean = avg(demand).over(
        hour_window.rangeBetween(-HOURS_PER_WEEK, -HOURS_PER_DAY)
    )
    history_window = (
        Window.partitionBy("region_code", "hour_of_week")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    historical_means = {
        f"usual_{name}": F.sum(name).over(history_window)
        / (count(name).over(history_window) + PRIOR_WEEKS)
        for name in ("step", "to_week_mean")
    }
    return (
        usable_readings(hourly)
        .withColumn("hour", to_epoch_hour("hour_utc"))
        .withColumns(
            {
                "hour_of_day": pmod(hour, HOURS_PER_DAY),
                "hour_of_week": pmod(hour, HOURS_PER_WEEK),
            }
        )
        .withColumns({"actual_mwh": demand, "naive_mwh": naive, "week_mean": week_mean})
        .withColumn("step", _normalized_daily_change())
        .withColumn("to_week_mean", (col("week_mean") - col("naive_mwh")) / median)
        .withColumns(historical_means)
        .select(*HOUR_KEY, "actual_mwh", "naive_mwh", "median_mwh", "step", *FEATURES)
    )


def fit_predict_day_ahead(hourly: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict the ``test_days`` UTC dates ending with the latest usable hour, training on all earlier hours."""
    # Recompute step instead of storing it: it compresses poorly and derives from columns that compress well.
    features = materialize(build_day_ahead_features(hourly).drop("step")).withColumn(
        "step", _normalized_daily_change()
    )
    latest_day = features.agg(F.max(utc_day("hour_utc"))).first()[0]
    is_test = datediff(lit(latest_day), utc_day("hour_utc")) < test_days
    examples = features.dropna(subset="naive_mwh")
    model = fit_least_absolute(examples.filter(~is_test), FEATURES, "step")
    naive = col("naive_mwh")
    prediction = greatest(
        naive + model.predict() * col("median_mwh"), naive * MIN_SHARE
    )
    return examples.filter(is_test).select(
        *HOUR_KEY,
        "actual_mwh",
        "naive_mwh",
        prediction.alias("prediction_mwh"),
        "median_mwh",
    )


def evaluate_hourly_model(predicted: DataFrame) -> DataFrame:
    """Return one row with the model and naive mean absolute errors, as a percentage of each region's median."""
    return predicted.agg(
        *[
            avg(100 * F.abs(col("actual_mwh") - col(column)) / col("median_mwh")).alias(
                metric
            )
            for metric, column in (
                ("model_error_pct", "prediction_mwh"),
                ("naive_error_pct", "naive_mwh"),
            )
        ]
    )
