"""Load landing files into the raw table and evolve its schema to include new source fields."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadlens.operators import widening
from loadlens.sources import landing
from loadlens.sources.tables import RAW
from loadlens.sources.warehouse import Warehouse
from loadlens.storage import create_scratch_folder, write_and_read


def load_with_schema_evolution(
    warehouse: Warehouse, landing_folder: str, ingested_at: datetime
) -> DataFrame:
    """Load landing files into the raw table, promote new fields to columns and return the updated table.

    Reloading a file that this job already ingested replaces its earlier rows, so reruns create no duplicates.
    The table is fully rewritten because existing rows also change.
    """
    load_times = warehouse.facts(RAW).get("load_times", [])
    with create_scratch_folder(warehouse.spark, "landed") as scratch:
        landing_df = landing.read_with_rescue(
            warehouse.spark, landing_folder, ingested_at
        )
        landing_df = write_and_read(landing_df, f"{scratch.path}/rows")
        existing_df = warehouse.read(RAW)
        files_df = landing_df.select("source_file").distinct()
        loaded_by_this_job = col("ingested_at").isin(
            [datetime.fromisoformat(ts) for ts in load_times]
        )
        retained_df = existing_df.join(
            files_df,
            (existing_df["source_file"] == files_df["source_file"])
            & loaded_by_this_job,
            "left_anti",
        )
        evolved_df = widening.promote_rescued_fields(
            retained_df.unionByName(landing_df, allowMissingColumns=True)
        )
        return warehouse.publish(
            RAW, evolved_df, load_times=sorted({*load_times, ingested_at.isoformat()})
        )
