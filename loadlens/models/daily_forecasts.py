"""Daily load forecasts beyond the three baselines: exponential smoothing, a baseline blend and pooled regression.

Each model takes the qualified days, stored or materialized, and is evaluated on the baselines' scoring window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    element_at,
    exp,
    explode,
    expr,
    lag,
    lit,
    ln,
    size,
    sort_array,
    struct,
    weekday,
    when,
)

from loadlens.functions.clock import is_weekend
from loadlens.functions.expressions import clamp
from loadlens.models.regression import fit_least_absolute
from loadlens.operators import forecast
from loadlens.operators.forecast import BASELINES
from loadlens.settings import WINDOW_DAYS
from loadlens.storage import materialize

POOLED_FEATURES = (
    "to_last_week",
    "to_ma7",
    "to_day_before",
    "weekend_step",
    "weekend_offset",
    "weekday_step",
)
# Cap on the absolute day-over-day log change predicted by the pooled model, regardless of its coefficients.
MAX_STEP = 3.0


def _flag_scoring_window(qualified_df: DataFrame, window_days: int) -> DataFrame:
    return qualified_df.withColumn(
        "scored", forecast.in_scoring_window(qualified_df, window_days)
    )


def backtest_exponential_smoothing(
    qualified_df: DataFrame,
    alphas: Sequence[float] = (0.2, 0.5, 0.8),
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Backtest exponential smoothing over each region's full history, once per smoothing factor.

    The recurrence is computed as a fold over the region's sorted days, at most 366 per year.
    """
    alpha, days = col("alpha"), col("days")

    def update_state(state: Column, day: Column) -> Column:
        level, actual = state["level"], day["avg_load_mw"]
        is_scored = day["scored"] & level.isNotNull()
        abs_error = when(is_scored, F.abs(actual - level)).otherwise(0.0)
        return struct(
            coalesce(alpha * actual + (1 - alpha) * level, actual).alias("level"),
            (state["relative"] + abs_error / actual).alias("relative"),
            (state["absolute"] + abs_error).alias("absolute"),
            (state["days"] + is_scored.cast("long")).alias("days"),
        )

    initial_state = expr(
        "struct(CAST(NULL AS DOUBLE) AS level, 0D AS relative, 0D AS absolute, 0L AS days)"
    )
    scores_df = (
        _flag_scoring_window(qualified_df, window_days)
        .groupBy("region_code")
        .agg(
            sort_array(collect_list(struct("day_utc", "avg_load_mw", "scored"))).alias(
                "days"
            )
        )
        .filter((size(days) > 1) & element_at(days, -1)["scored"])
        .withColumn("alpha", explode(lit([float(a) for a in alphas])))
        .withColumn("end", aggregate(days, initial_state, update_state))
        .select(
            "region_code",
            "alpha",
            (100 * col("end.relative") / col("end.days")).alias("mape_pct"),
            (col("end.absolute") / col("end.days")).alias("mae_mw"),
            col("end.days").alias("days_scored"),
            col("end.level").alias("next_day_mw"),
        )
    )
    return forecast.round_scores(scores_df)


def fit_blended_forecast(
    qualified_df: DataFrame, window_days: int = WINDOW_DAYS, ridge: float = 0.001
) -> DataFrame:
    """Fit per-region weights that blend ``ma7`` with the other two baselines.

    The two weights minimise the squared error relative to ``ma7`` on the days before the scoring window,
    with a ridge penalty. The resulting 2-by-2 system is solved in closed form from five sums per region.
    """
    actual = col("avg_load_mw")
    ma7 = col("ma7")
    is_scored = col("scored")
    x_day, x_week, y = (
        (col(name) - ma7) / ma7 for name in ("yesterday", "last_week", "avg_load_mw")
    )
    moments = {
        "dd": x_day * x_day,
        "ww": x_week * x_week,
        "dw": x_day * x_week,
        "dt": x_day * y,
        "wt": x_week * y,
    }
    region_window = Window.partitionBy("region_code")
    sums = {
        name: F.sum(when(is_scored, 0.0).otherwise(value)).over(region_window)
        for name, value in moments.items()
    }

    dd = col("dd") + ridge
    ww = col("ww") + ridge
    dw = col("dw")
    dt = col("dt")
    wt = col("wt")
    determinant = dd * ww - dw * dw
    weights = {
        "weight_yesterday": (ww * dt - dw * wt) / determinant,
        "weight_last_week": (dd * wt - dw * dt) / determinant,
    }
    blend = ma7 * (
        1 + col("weight_yesterday") * x_day + col("weight_last_week") * x_week
    )

    def compute_mape(prediction: Column) -> Column:
        return F.round(
            100 * avg(when(is_scored, F.abs(actual - prediction) / actual)), 4
        )

    return (
        forecast.add_baseline_forecasts(_flag_scoring_window(qualified_df, window_days))
        .dropna(subset=list(BASELINES))
        .withColumns(sums)
        .withColumns(weights)
        .groupBy("region_code")
        .agg(
            count_if(~is_scored).alias("days_trained"),
            count_if(is_scored).alias("days_scored"),
            *[F.round(F.max(name), 4).alias(name) for name in weights],
            compute_mape(blend).alias("mape_pct"),
            compute_mape(ma7).alias("ma7_mape_pct"),
        )
        .filter(col("days_scored") > 0)
    )


def add_pooled_features(qualified_df: DataFrame) -> DataFrame:
    """Add ``POOLED_FEATURES`` and the target ``step``, the log change since the previous qualified day.

    All features are ratios, so regions of any size can share one model, and use only earlier days' loads. The first
    three are log ratios of other recent loads to yesterday's and are null after a long gap. The rest capture
    the region's historical weekend and day-of-week effects.
    """
    history_window = forecast.history()
    preceding_rows = (Window.unboundedPreceding, -1)
    weekend_flag = is_weekend("day_utc").cast("int")
    has_recent_history = (
        datediff("day_utc", lag("day_utc", 7).over(history_window)) <= 10
    )

    def log_ratio_to_yesterday(load: Column) -> Column:
        return ln(load / col("yesterday"))

    features_df = forecast.add_baseline_forecasts(qualified_df).withColumns(
        {
            "step": log_ratio_to_yesterday(col("avg_load_mw")),
            "to_last_week": when(
                has_recent_history, log_ratio_to_yesterday(col("last_week"))
            ),
            "to_ma7": when(has_recent_history, log_ratio_to_yesterday(col("ma7"))),
            "to_day_before": when(
                has_recent_history,
                log_ratio_to_yesterday(lag("avg_load_mw", 2).over(history_window)),
            ),
            "follows": datediff("day_utc", lag("day_utc").over(history_window)) == 1,
            "after_weekend": lag(weekend_flag).over(history_window),
            "weekday": weekday("day_utc"),
        }
    )
    daily_change = when(col("follows"), col("step"))
    transition = weekend_flag - col("after_weekend")
    effect = when(transition != 0, daily_change * transition)
    past_window = history_window.rowsBetween(*preceding_rows)
    # A pseudocount of one shrinks the estimate towards zero when few weekends have been observed.
    weekend_effect = F.sum(effect).over(past_window) / (
        count(effect).over(past_window) + 1
    )
    return features_df.withColumns(
        {
            "weekend_step": weekend_effect * transition,
            "weekend_offset": weekend_effect * (col("after_weekend") - 2 / 7),
            "weekday_step": avg(daily_change).over(
                forecast.history(["weekday"]).rowsBetween(*preceding_rows)
            ),
        }
    )


def fit_predict_pooled_daily(
    qualified_df: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Train one model for all regions on the days before the scoring window and predict the days in it.

    Returns the scored days with ``avg_load_mw``, the three baselines and the model's prediction, ``pooled``.
    """
    features_df = add_pooled_features(
        _flag_scoring_window(qualified_df, window_days)
    ).dropna(subset=list(BASELINES))
    output_cols = ["region_code", "day_utc", "avg_load_mw", *BASELINES]
    features_df = materialize(
        features_df.select(*output_cols, "scored", "step", *POOLED_FEATURES)
    )
    model = fit_least_absolute(
        features_df.filter(~col("scored")), POOLED_FEATURES, "step"
    )
    prediction = col("yesterday") * exp(clamp(model.predict(), -MAX_STEP, MAX_STEP))
    return features_df.filter("scored").select(*output_cols, prediction.alias("pooled"))


def evaluate_pooled_model(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the MAPE of the pooled model and each baseline, computed over the same days."""
    actual = col("avg_load_mw")
    methods = ["pooled", *BASELINES]
    return predictions_df.agg(
        *[
            avg(100 * F.abs(actual - col(m)) / actual).alias(f"{m}_mape_pct")
            for m in methods
        ]
    )
