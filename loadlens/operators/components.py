"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in component size, the edge count never grows, and the neighbours of a
high-degree node are aggregated to their minimum rather than collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from loadlens.operators.skew import with_group_summary
from loadlens.storage import create_scratch_folder, write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same type; direction, duplicates and self-loops are ignored. Each iteration
    is checkpointed to shared scratch storage, after which the previous checkpoint is deleted.
    """
    spark = edges.sparkSession
    current_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    folder = create_scratch_folder(spark, "links")
    current_edges = write_and_read(
        _remove_self_loops_and_duplicates(current_edges), f"{folder.path}/rows"
    )
    while not _is_star_forest(current_edges):
        previous_folder = folder
        folder = create_scratch_folder(spark, "links")
        current_edges = write_and_read(
            _small_star(_large_star(current_edges)), f"{folder.path}/rows"
        )
        previous_folder.remove()
    return current_edges


def _remove_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("root").alias("node"), col("node").alias("root"))
    return edges.select(inline(array(struct("node", "root"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_summary(
        edges, ["node"], F.min("root").alias("least"), spread_by=["root"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("root") > col("node")
    )
    return larger_neighbours.select("root", least("least", "node")).toDF("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    endpoints = explode(array("node", "root"))
    return _remove_self_loops_and_duplicates(
        _with_min_neighbour(edges).select(endpoints, "least").toDF("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("root").alias("least"))
    )
    return nodes.filter((col("degree") > 1) & (col("least") < col("node"))).isEmpty()
