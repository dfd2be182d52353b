"""Streaming monitors for load volume, schema drift, bad readings and missing hours."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loadlens.operators import cleaning, load_audit, presence, quality
from loadlens.settings import Settings
from loadlens.sources.tables import HOURS_SEEN, LOAD_AUDIT, OPEN_GAPS, QUALITY_ALERTS
from loadlens.sources.warehouse import Warehouse
from loadlens.storage import cached
from loadlens.streaming.runner import maintain


def audit_loads(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track volume, rescued rows, invalid periods and maximum delay per load day and region."""

    def process_batch(batch: DataFrame, change_id: str) -> None:
        with cached(load_audit.daily_loads(batch)) as metrics:
            warehouse.accumulate(
                LOAD_AUDIT, metrics, load_audit.sum_daily_loads, change_id
            )

    return maintain(raw, warehouse, LOAD_AUDIT, process_batch)


def quality_alerts(
    raw: DataFrame, medians: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataStreamWriter:
    """Check every incoming reading against its region's median and append one alert per region, hour and flag."""

    def build_alerts(batch: DataFrame) -> DataFrame:
        readings = cleaning.parse_readings(batch)
        return quality.build_quality_alerts(
            readings, medians, settings.spike_factor, settings.drop_factor
        )

    def process_batch(batch: DataFrame, _change_id: str) -> None:
        with cached(build_alerts(batch)) as alerts:
            warehouse.append_new(QUALITY_ALERTS, alerts)

    # Create the empty table up front so consumers can query it before the first file arrives.
    warehouse.create(
        QUALITY_ALERTS, build_alerts(warehouse.spark.createDataFrame([], raw.schema))
    )
    return maintain(
        cleaning.select_series(raw), warehouse, QUALITY_ALERTS, process_batch
    )


def coverage(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the open gaps for the regions in each batch. A late-arriving hour shortens, splits or closes its gap."""

    def process_batch(batch: DataFrame, change_id: str) -> None:
        with cached(
            presence.compute_delivered_spans(cleaning.parse_readings(batch))
        ) as new_spans:
            merged_spans = warehouse.accumulate(
                HOURS_SEEN, new_spans, presence.unite_spans, change_id
            )
        warehouse.upsert(OPEN_GAPS, presence.open_gaps(merged_spans))

    return maintain(cleaning.select_series(raw), warehouse, OPEN_GAPS, process_batch)
