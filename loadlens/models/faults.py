"""Classify spikes and drops as faulty readings or real events, using analyst verdicts as training labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    when,
)

from loadlens.functions.clock import to_epoch_hour, utc_day
from loadlens.models.regression import LinearModel
from loadlens.operators.cleaning import HOUR_KEY
from loadlens.operators.reviews import VERDICTS, get_latest_verdicts
from loadlens.operators.runs import with_concurrent_region_count
from loadlens.storage import materialize

FEATURES = ("is_spike", "mild_spike", "mild_and_lasting", "lasting_drop", "shared")
# Readings with the same flag within this many hours before or after an anomaly count as the same event.
EVENT_HOURS = 6
# L2 regularization strength, set fairly high because the labels are scarce and noisy.
PENALTY = 0.05


def build_fault_features(hourly_df: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for readings flagged as spikes or drops.

    Real events are mild, last for hours and affect neighbouring regions; faults are extreme, brief or isolated.
    Spike duration is weighted by mildness because unit errors also persist. All features are bounded so that one
    extreme reading cannot distort the fit, and a missing hour does not split an event.
    """
    demand = col("demand_mwh")
    median = col("median_mwh")
    median_similarity = nanvl(
        least(demand, median) / greatest(demand, median), lit(0.0)
    )
    anomalies_df = hourly_df.filter(col("quality_flag").isin("spike", "drop"))
    anomalies_df = materialize(
        anomalies_df.select(
            *HOUR_KEY, "quality_flag", median_similarity.alias("mildness")
        )
    )

    event_window = (
        Window.partitionBy("region_code", "quality_flag")
        .orderBy("hour")
        .rangeBetween(-EVENT_HOURS, EVENT_HOURS)
    )
    is_spike = (col("quality_flag") == "spike").cast("double")
    mildness = col("mildness")
    log_duration = ln(count("*").over(event_window))
    features = {
        "is_spike": is_spike,
        "mild_spike": is_spike * mildness,
        "mild_and_lasting": mildness * log_duration,
        "lasting_drop": (1 - is_spike) * log_duration,
        "shared": least(avg("regions_alongside").over(event_window), lit(1.0)),
    }
    features_df = (
        with_concurrent_region_count(anomalies_df)
        .withColumn("hour", to_epoch_hour("hour_utc"))
        .withColumns(features)
    )
    return features_df.select(*HOUR_KEY, "quality_flag", *FEATURES)


def classify_faults(
    hourly_df: DataFrame, reviews_df: DataFrame, holdout_from: date
) -> DataFrame:
    """Predict the fault probability of each spike and drop.

    Only verdicts for hours before ``holdout_from`` are used for training; the rest are held out for evaluation.
    """
    is_training = col("verdict").isNotNull() & (utc_day("hour_utc") < holdout_from)
    examples_df = build_fault_features(hourly_df).join(
        get_latest_verdicts(reviews_df), list(HOUR_KEY), "left"
    )
    examples_df = materialize(examples_df.withColumn("is_training", is_training))
    probability = _learn_fault_probability(examples_df.filter("is_training"))
    prediction = when(probability >= 0.5, "fault").otherwise("real")
    return examples_df.withColumns(
        {"fault_probability": probability, "predicted": prediction}
    ).drop(*FEATURES)


def _learn_fault_probability(training_df: DataFrame) -> Column:
    is_fault = col("verdict") == "fault"
    n_faults, n_events = training_df.agg(
        count_if(is_fault), count_if(~is_fault)
    ).first()
    if not n_faults or not n_events:
        # A classifier needs both classes, so fall back to the Laplace-smoothed fault rate.
        return lit((n_faults + 1) / (n_faults + n_events + 2))
    # Give both classes the same total weight to correct for class imbalance in the reviewed hours.
    weighted_df = training_df.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        is_fault.cast("double").alias("label"),
        when(is_fault, n_events / n_faults).otherwise(1.0).alias("weight"),
    )
    model = LogisticRegression(regParam=PENALTY, weightCol="weight").fit(weighted_df)
    logit_model = LinearModel(
        model.intercept,
        dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)),
    )
    return 1 / (1 + exp(-logit_model.predict()))


def evaluate_holdout(classified_df: DataFrame) -> DataFrame:
    """Return one row with the number of held-out hours and the prediction accuracy for each verdict."""
    metrics = []
    for verdict in VERDICTS:
        is_correct = when(
            col("verdict") == verdict, (col("predicted") == verdict).cast("int")
        )
        metrics += [
            count(is_correct).alias(f"{verdict}_hours"),
            avg(is_correct).alias(f"{verdict}_accuracy"),
        ]
    return classified_df.filter(~col("is_training")).agg(*metrics)
