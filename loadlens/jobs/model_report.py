"""Persist each trained model's holdout metrics to the model report table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, map_from_arrays

from loadlens.sources.tables import MODEL_REPORT
from loadlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def record_metrics(warehouse: Warehouse, model_name: str, report_df: DataFrame) -> None:
    """Log a single-row report and overwrite the model's partition with one row per metric."""
    metrics = report_df.first().asDict()
    log.info("%s on held-out data: %s", model_name, metrics)
    metrics_map = map_from_arrays(
        lit(list(metrics)), lit(list(metrics.values())).cast("array<double>")
    )
    warehouse.replace_partition(
        MODEL_REPORT,
        warehouse.spark.tvf.explode(metrics_map).toDF("figure", "value"),
        model_name,
    )
