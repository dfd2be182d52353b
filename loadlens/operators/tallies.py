"""Pre-aggregate the large raw and hourly tables so that multiple reports can share a single scan.

A report that computes its metrics with :func:`total` returns the same result for detail and pre-aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from loadlens.operators.cleaning import is_usable, rejection_reason


def _metric_expr(metric: str) -> Column:
    return {
        "rows": count("*"),
        "rescued": count("rescued_data"),
        "rejected": count(rejection_reason()),
        "non_numeric": count("demand_raw") - count("demand_mwh"),
        "usable_mwh": zeroifnull(F.sum(when(is_usable(), col("demand_mwh")))),
    }[metric]


def _aggregate_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[_metric_expr(metric).alias(f"_tallied_{metric}") for metric in metrics]
    )


def tally_raw(raw: DataFrame) -> DataFrame:
    """Count total, rescued and rejected rows per region, type and source file."""
    return _aggregate_metrics(
        raw, ["respondent", "type", "source_file"], ["rows", "rescued", "rejected"]
    )


def tally_hourly(hourly: DataFrame) -> DataFrame:
    """Count hours and non-numeric values, and sum usable energy, per region and quality flag."""
    return _aggregate_metrics(
        hourly, ["region_code", "quality_flag"], ["rows", "non_numeric", "usable_mwh"]
    )


def total(df: DataFrame, metric: str) -> Column:
    """Return the aggregate expression for ``metric``, whether ``df`` holds detail or pre-aggregated rows."""
    subtotal_col = f"_tallied_{metric}"
    return (
        zeroifnull(F.sum(subtotal_col))
        if subtotal_col in df.columns
        else _metric_expr(metric)
    )
