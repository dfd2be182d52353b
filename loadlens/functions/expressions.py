"""General-purpose helpers for single evaluation, clamping, scalar subqueries and null-safe joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, greatest, least, lit, struct, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reuses it in conditional branches."""
    return transform(array(value), func)[0]


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` between two bounds. NaN and null map to the upper bound."""
    return greatest(least(value, lit(upper)), lit(lower))


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, which requires no join or action."""
    return df.agg(agg_expr).scalar()


def cross_join_single_row(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row."""
    values = single_row_df.select(struct(*single_row_df.columns)).scalar()
    return df.withColumns({name: values[name] for name in single_row_df.columns})


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, returning each join key column once."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", struct(*join_keys)).drop(*join_keys)

    return (
        pack_keys(left)
        .join(pack_keys(right), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )
