"""Three baseline forecasts of daily average load, with backtesting and error metrics.

Each window partition holds one region's days, at most 366 rows a year. The scoring window ends on the
latest day across all regions, so the qualified days are scanned twice: pass a stored or materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    element_at,
    explode,
    lag,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from loadlens.functions.clock import utc_day
from loadlens.functions.expressions import global_aggregate
from loadlens.functions.parsing import is_finite_positive
from loadlens.operators.cleaning import HOUR_KEY
from loadlens.operators.rollups import BY_NAME, BY_REGION
from loadlens.settings import DAY_AHEAD, DEMAND, MIN_HOURS, WINDOW_DAYS

BASELINES = ("yesterday", "last_week", "ma7")


def filter_qualified_days(
    daily: DataFrame, min_hours: int | Column = MIN_HOURS
) -> DataFrame:
    """Return the days with at least ``min_hours`` usable hours, enough for a reliable average."""
    return daily.filter(col("hours_ok") >= min_hours)


def summarize_qualified_days(qualified: DataFrame) -> DataFrame:
    """Return one row with the number of qualified region-days and the latest qualified date."""
    return qualified.agg(
        count("*").alias("qualified_days"), F.max("day_utc").alias("latest_day_utc")
    )


def get_recent_days(qualified: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` latest qualified region-days across all regions."""
    return qualified.orderBy(desc("day_utc"), *BY_NAME).limit(n)


def history(scope: Sequence[str] = ()) -> WindowSpec:
    """Return a per-region window ordered by day. Offsets are row-based, so they skip over missing dates."""
    return Window.partitionBy("region_code", *scope).orderBy("day_utc", "region_name")


def naive_forecast(qualified: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``yesterday``: the load of the previous qualified day."""
    return qualified.withColumn("yesterday", lag("avg_load_mw").over(history(scope)))


def seasonal_forecast(
    qualified: DataFrame, period: int = 7, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``last_week``: the load ``period`` qualified days earlier, which may be a different weekday after a gap."""
    return qualified.withColumn(
        "last_week", lag("avg_load_mw", period).over(history(scope))
    )


def moving_average_forecast(
    qualified: DataFrame, width: int = 7, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``ma7``: the mean load of up to ``width`` preceding qualified days."""
    return qualified.withColumn(
        "ma7", avg("avg_load_mw").over(history(scope).rowsBetween(-width, -1))
    )


def add_baseline_forecasts(
    qualified: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add a column for each of ``BASELINES``; all three share a single sort."""
    for forecast_fn in (naive_forecast, seasonal_forecast, moving_average_forecast):
        qualified = forecast_fn(qualified, scope=scope)
    return qualified


def _in_trailing_window(latest_day: Column, window_days: int | Column) -> Column:
    return datediff(latest_day, "day_utc").between(0, window_days - 1)


def in_scoring_window(qualified: DataFrame, window_days: int = WINDOW_DAYS) -> Column:
    """Return whether ``day_utc`` is within the ``window_days`` dates ending on the latest day in ``qualified``."""
    return _in_trailing_window(
        global_aggregate(qualified, F.max("day_utc")), window_days
    )


def evaluation_window(
    forecasts: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the rows in the scoring window. Apply after forecasting so that forecasts can use earlier days."""
    return forecasts.filter(in_scoring_window(forecasts, window_days))


def unpivot_forecasts(
    forecasts: DataFrame,
    methods: Sequence[str] = BASELINES,
    by: Sequence[str] = BY_NAME,
) -> DataFrame:
    """Unpivot to one row per day and method, keeping only positive loads and non-null predictions."""
    return (
        forecasts.withColumnRenamed("avg_load_mw", "actual_mw")
        .filter(col("actual_mw") > 0)
        .unpivot(
            [*by, "day_utc", "actual_mw"], list(methods), "method", "prediction_mw"
        )
        .dropna(subset="prediction_mw")
        .select(*by, "day_utc", "method", "actual_mw", "prediction_mw")
    )


def add_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Add each prediction's absolute error and its error relative to the actual load."""
    abs_error = F.abs(col("prediction_mw") - col("actual_mw"))
    return predictions.withColumns(
        {"abs_error_mw": abs_error, "relative_error": abs_error / col("actual_mw")}
    )


def compute_baseline_errors(
    qualified: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each baseline's prediction and error for every day in the scoring window."""
    return add_forecast_errors(
        unpivot_forecasts(
            evaluation_window(add_baseline_forecasts(qualified), window_days)
        )
    )


def summarize_errors(errors: DataFrame, by: Sequence[str] = BY_REGION) -> DataFrame:
    """Compute the unrounded MAPE, MAE and bias of each method."""
    return errors.groupBy(*by, "method").agg(
        (avg("relative_error") * 100).alias("mape_pct"),
        avg("abs_error_mw").alias("mae_mw"),
        avg(col("prediction_mw") - col("actual_mw")).alias("bias_mw"),
        count("*").alias("days_scored"),
    )


def round_scores(scores: DataFrame) -> DataFrame:
    """Round scores for publishing and comparison: MAPE to two decimal places and MAE to one."""
    return scores.withColumns(
        {"mape_pct": F.round("mape_pct", 2), "mae_mw": F.round("mae_mw", 1)}
    )


def compute_forecast_scores(
    errors: DataFrame, by: Sequence[str] = BY_NAME
) -> DataFrame:
    """Compute each method's published scores, grouped by region code and name by default."""
    return round_scores(summarize_errors(errors, by).drop("bias_mw"))


def backtest(
    daily: DataFrame, window_days: int = WINDOW_DAYS, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Score the three baselines on the daily table for each region code and name."""
    return compute_forecast_scores(
        compute_baseline_errors(filter_qualified_days(daily, min_hours), window_days)
    )


def run_backtest_sweep(
    daily: DataFrame,
    window_days: Sequence[int] = (30, 90, 365),
    min_hours: Sequence[int] = (16, 20, 24),
) -> DataFrame:
    """Backtest each baseline for every combination of ``window_days`` and ``min_hours``.

    Predictions are computed once per ``min_hours`` value and reused across window lengths.
    """
    param_cols = ["window_days", "min_hours"]
    candidates = daily.withColumn("min_hours", explode(lit(list(min_hours))))
    qualified = filter_qualified_days(candidates, col("min_hours"))
    # One row per min_hours value, so it is safe to broadcast.
    latest_day_by_threshold = qualified.groupBy("min_hours").agg(
        F.max("day_utc").alias("latest_day")
    )
    forecasts = (
        add_baseline_forecasts(qualified, ["min_hours"])
        .join(broadcast(latest_day_by_threshold), "min_hours")
        .withColumn("window_days", explode(lit(list(window_days))))
        .filter(_in_trailing_window(col("latest_day"), col("window_days")))
    )
    group_cols = [*param_cols, *BY_NAME]
    scores = compute_forecast_scores(
        add_forecast_errors(unpivot_forecasts(forecasts, by=group_cols)), group_cols
    )
    comparison_window = Window.partitionBy(*param_cols, "region_code")
    win_flags = {
        "wins_by_mape": col("mape_pct") == F.min("mape_pct").over(comparison_window),
        "wins_by_mae": col("mae_mw") == F.min("mae_mw").over(comparison_window),
    }
    return (
        scores.withColumns(win_flags)
        .groupBy(*param_cols, "method")
        .agg(
            count("*").alias("score_rows"),
            F.sum("days_scored").alias("days_scored"),
            avg("mape_pct").alias("avg_mape_pct"),
            *[count_if(name).alias(name) for name in win_flags],
        )
    )


def _score_on_common_days(forecasts: DataFrame, methods: Sequence[str]) -> DataFrame:
    common_days = forecasts.dropna(subset=list(methods))
    return summarize_errors(
        add_forecast_errors(unpivot_forecasts(common_days, methods, BY_REGION))
    )


def run_calendar_backtest(
    qualified: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Score the baselines using calendar-day offsets, on the days where all three have a prediction."""
    calendar_window = Window.partitionBy("region_code").orderBy("day_no")
    frame_bounds = {"yesterday": (-1, -1), "last_week": (-7, -7), "ma7": (-7, -1)}
    forecasts = qualified.withColumn("day_no", unix_date("day_utc")).withColumns(
        {
            name: avg("avg_load_mw").over(calendar_window.rangeBetween(*bounds))
            for name, bounds in frame_bounds.items()
        }
    )
    return _score_on_common_days(
        evaluation_window(forecasts, window_days), BASELINES
    ).drop("bias_mw")


def compare_day_ahead_to_baselines(
    qualified: DataFrame,
    day_ahead: DataFrame,
    window_days: int = WINDOW_DAYS,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Score the grid operators' day-ahead forecasts and the baselines on days where all four have a prediction.

    ``day_ahead`` holds deduplicated hourly forecasts; a day needs at least ``min_hours`` finite positive values.
    """
    valid_forecast = when(is_finite_positive(col("demand_mwh")), col("demand_mwh"))
    operator_forecasts = (
        day_ahead.groupBy("region_code", utc_day("hour_utc").alias("day_utc"))
        .agg(
            avg(valid_forecast).alias("day_ahead"),
            count(valid_forecast).alias("hours_announced"),
        )
        .filter(col("hours_announced") >= min_hours)
    )
    baselines = evaluation_window(add_baseline_forecasts(qualified), window_days)
    forecasts = baselines.join(operator_forecasts, ["region_code", "day_utc"])
    return _score_on_common_days(forecasts, [*BASELINES, "day_ahead"])


def join_day_ahead_forecasts(readings: DataFrame) -> DataFrame:
    """Pair each hour's deduplicated demand and day-ahead forecast, where both are finite and positive."""
    columns_by_kind = {DEMAND: "actual_mwh", DAY_AHEAD: "forecast_mwh"}
    return (
        readings.filter(is_finite_positive(col("demand_mwh")))
        .groupBy(*HOUR_KEY)
        .agg(
            *[
                F.max(when(col("kind") == k, col("demand_mwh"))).alias(n)
                for k, n in columns_by_kind.items()
            ]
        )
        .dropna()
        .withColumn("error_mwh", col("forecast_mwh") - col("actual_mwh"))
    )


def select_best_method(scores: DataFrame) -> DataFrame:
    """Select the method with the lowest MAPE for each region, breaking ties alphabetically."""
    best = F.min(struct("mape_pct", "method"))
    return (
        scores.groupBy("region_code")
        .agg(best.alias("best"))
        .select("region_code", "best.*")
    )


def forecast_next_day(
    qualified: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Forecast each region's next day with its best baseline; the margin is the 90th percentile absolute error."""
    errors = compute_baseline_errors(qualified, window_days)
    # collect_list is bounded: each region and method has at most one error per day in the window.
    p90_position = ceil(count("*") * 9 / 10).cast("int")
    margins = errors.groupBy("region_code", "method").agg(
        element_at(sort_array(collect_list("abs_error_mw")), p90_position).alias(
            "margin_mw"
        ),
        count("*").alias("errors_used"),
    )
    # Append a null-load placeholder day per region so the forecast uses the same windows as the backtest.
    next_days = qualified.groupBy("region_code").agg(
        date_add(F.max("day_utc"), 1).alias("day_utc")
    )
    predictions = (
        add_baseline_forecasts(
            qualified.unionByName(next_days, allowMissingColumns=True)
        )
        .filter(col("avg_load_mw").isNull())
        .unpivot(["region_code", "day_utc"], list(BASELINES), "method", "prediction_mw")
        .withColumnRenamed("day_utc", "forecast_day_utc")
    )
    return (
        select_best_method(compute_forecast_scores(errors))
        .join(margins, ["region_code", "method"])
        .join(predictions, ["region_code", "method"])
        .select(
            "region_code",
            "forecast_day_utc",
            "method",
            "prediction_mw",
            "margin_mw",
            "errors_used",
        )
    )
