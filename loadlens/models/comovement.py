"""Clustering of regions within an area by daily load correlation.

Exact link counts require comparing all pairs of regions in an area, but pairs are never materialized as rows.
Each area is split into blocks of bounded size, and each task compares one pair of blocks (a tile) using matrix
multiplication. It returns one row per region with its link count in that tile and a representative of its
connected component. This distributes areas of any size across the cluster with bounded memory per task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from loadlens.functions.parsing import extract_area
from loadlens.operators.components import connected_components
from loadlens.operators.forecast import evaluation_window
from loadlens.settings import TOTAL_CODE, WINDOW_DAYS
from loadlens.storage import materialize

REGIONS_PER_BLOCK = 1500
# Relative tolerance for floating-point error. A series with less variation is treated as constant.
EPSILON = 1e-12


def group_comoving_regions(
    qualified_df: DataFrame,
    total_code: str = TOTAL_CODE,
    window_days: int = WINDOW_DAYS,
    min_correlation: float = 0.8,
    min_shared_days: int = 14,
    regions_per_block: int = REGIONS_PER_BLOCK,
) -> DataFrame:
    """Return each region's count of direct ``links`` and its connected component, labelled by the smallest code.

    Two regions are linked if their load correlation reaches ``min_correlation`` over at least ``min_shared_days``
    shared days in the scoring window.
    """

    def compare_tile(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        return _compare_blocks(tile_pdf, min_correlation, min_shared_days)

    series_df = (
        evaluation_window(qualified_df, window_days)
        .where(col("region_code") != total_code)
        .groupBy("region_code")
        .agg(
            collect_list(
                struct(unix_date("day_utc").alias("days"), "avg_load_mw")
            ).alias("points")
        )
        .select(
            "region_code",
            extract_area("region_code").alias("area_code"),
            "points.days",
            "points.avg_load_mw",
        )
    )
    tiles = _assign_block_pairs(series_df, regions_per_block).groupBy(
        "area_code", "low_block", "high_block"
    )
    tile_results_df = materialize(
        tiles.applyInPandas(
            compare_tile, "region_code string, links long, reaches string"
        )
    )

    components_df = connected_components(
        tile_results_df.select("region_code", "reaches")
    ).toDF("region_code", "root")
    sizes_df = components_df.groupBy(col("root").alias("group_code")).agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        tile_results_df.groupBy("region_code")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "region_code", "left")
        .withColumn("group_code", coalesce("root", "region_code"))
        .join(sizes_df, "group_code", "left")
        .fillna({"group_size": 1})
        .select("region_code", "links", "group_code", "group_size")
    )


def _assign_block_pairs(series_df: DataFrame, regions_per_block: int) -> DataFrame:
    """Hash each region to a block within its area, and replicate its row for every pair that includes that block."""
    block_counts_df = series_df.groupBy("area_code").agg(
        ceil(count("*") / regions_per_block).alias("blocks")
    )
    return (
        series_df.join(block_counts_df, "area_code")
        .repartition("region_code")
        .withColumn("block", pmod(xxhash64("region_code"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
    )


def _compare_blocks(
    tile_pdf: pd.DataFrame, min_correlation: float, min_shared_days: int
) -> pd.DataFrame:
    days = np.concatenate(tile_pdf["days"])
    loads = np.full((len(tile_pdf), days.max() - days.min() + 1), np.nan)
    row_idx = np.repeat(np.arange(len(tile_pdf)), tile_pdf["days"].map(len))
    loads[row_idx, days - days.min()] = np.concatenate(tile_pdf["avg_load_mw"])
    loads = loads / np.nanmean(loads, axis=1, keepdims=True) - 1

    low_idx, high_idx = (
        np.flatnonzero(tile_pdf["block"] == tile_pdf[side])
        for side in ("low_block", "high_block")
    )
    is_correlated = _compute_correlation_mask(
        loads[low_idx], loads[high_idx], min_correlation, min_shared_days
    )
    adjacency = np.zeros((len(tile_pdf), len(tile_pdf)), dtype=bool)
    adjacency[np.ix_(low_idx, high_idx)] = is_correlated
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    codes = tile_pdf["region_code"].to_numpy()
    return pd.DataFrame(
        {
            "region_code": codes,
            "links": adjacency.sum(axis=1),
            "reaches": _label_connected_components(codes, adjacency),
        }
    )


def _compute_correlation_mask(
    left: np.ndarray, right: np.ndarray, min_correlation: float, min_days: int
) -> np.ndarray:
    """Return a mask of correlated row pairs from ``left`` and ``right``, using only days where neither is NaN."""
    left_mask = np.isfinite(left).astype(float)
    right_mask = np.isfinite(right).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    n_shared = left_mask @ right_mask
    sum_x, sum_y = x @ right_mask, left_mask @ y
    squares_x = n_shared * (x**2 @ right_mask)
    squares_y = n_shared * (left_mask @ y**2)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    abs_tol = (EPSILON * n_shared) ** 2
    both_vary = (scaled_var_x > EPSILON * squares_x + abs_tol) & (
        scaled_var_y > EPSILON * squares_y + abs_tol
    )
    scaled_cov = n_shared * (x @ y) - sum_x * sum_y
    is_correlated = scaled_cov >= min_correlation * np.sqrt(
        np.abs(scaled_var_x * scaled_var_y)
    )
    return (n_shared >= min_days) & both_vary & is_correlated


def _label_connected_components(codes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Label each region in a tile with the smallest code in its connected component, using breadth-first search."""
    labels = codes.copy()
    unvisited = np.ones(len(codes), dtype=bool)
    for start in np.argsort(codes):
        frontier = np.array([start] if unvisited[start] else [], dtype=int)
        while len(frontier):
            labels[frontier], unvisited[frontier] = codes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
