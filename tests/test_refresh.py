"""Test that full and incremental refreshes match reference SQL over existing and newly landed rows."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadlens.jobs import refresh, widen
from loadlens.plans.catalog import build_reference_sql
from loadlens.plans.layers import DEFAULT_SETTINGS
from loadlens.sources.inputs import input_path
from loadlens.sources.tables import DAILY, HOURLY, MONTHLY, RAW
from loadlens.sources.warehouse import Warehouse
from tests.compare import run_sql
from tests.rows import raw_row, make_raw_table, source_record, values, write_lines


@pytest.fixture(scope="module")
def united_dir(odd_dir, tmp_path_factory):
    """Return a data directory whose raw table is the union of the edge-case raw table and its landing files."""
    data_dir = str(tmp_path_factory.mktemp("united"))
    landing_sql = (
        f"SELECT * EXCLUDE (rescued_fields) FROM ({build_reference_sql('ingest_raw')})"
    )
    combined = run_sql(
        f"({build_reference_sql('publish_table')}) UNION ALL BY NAME {landing_sql}",
        odd_dir,
    )
    combined.write_parquet(input_path(data_dir, "raw_demand"))
    return data_dir


def test_reports_scan_each_large_table_once(spark, warehouse, rows_read, tmp_path):
    hours = range(2400)
    warehouse.publish(RAW, make_raw_table(spark, [raw_row("A", n, 100) for n in hours]))
    refresh.rebuild_from_stored(warehouse, DEFAULT_SETTINGS)

    def generate_reports():
        report = refresh.RefreshReport.of(warehouse)
        report.save(str(tmp_path))
        refresh.control_totals(warehouse, tallied=report.tallied).collect()

    assert rows_read(generate_reports) // len(hours) == 2


def test_rebuild_skips_only_completed_tables_with_unchanged_input_and_settings(
    spark, warehouse
):
    raw_df = make_raw_table(spark, [raw_row("A", 0, 100)])

    def run_rebuild(version="v1", settings=DEFAULT_SETTINGS):
        return list(refresh.rebuild(warehouse, raw_df, version, settings).values())

    assert run_rebuild() == [1] * 6
    hourly_files = warehouse.read(HOURLY).inputFiles()
    assert run_rebuild() == [1] * 6
    warehouse.set_state(MONTHLY.name, {"unfinished": True})
    assert run_rebuild() == [1, 1, 1, 3, 3, 1]
    assert warehouse.read(HOURLY).inputFiles() == hourly_files
    assert run_rebuild("v2") == [4] * 6
    relaxed_settings = replace(DEFAULT_SETTINGS, spike_factor=4.0)
    assert run_rebuild("v2", relaxed_settings) == [5] * 6
    assert (
        run_rebuild("v2", replace(relaxed_settings, run_date=date(2025, 4, 21)))
        == [5] * 6
    )
    assert run_rebuild("v2", replace(relaxed_settings, run_date=date(2025, 5, 1))) == [
        5,
        5,
        5,
        5,
        7,
        5,
    ]
    assert run_rebuild(
        "v2", replace(relaxed_settings, run_date=date(2025, 5, 1), window_days=30)
    ) == [5, 5, 5, 5, 7, 8]


def test_failed_strict_run_preserves_cleaned_table(spark, warehouse):
    raw_df = make_raw_table(spark, [raw_row("A", 0, 100), raw_row("A", "bad", 5)])
    refresh.build_table(warehouse, HOURLY, raw_df, DEFAULT_SETTINGS)
    with pytest.raises(Exception, match="malformed period"):
        refresh.build_table(
            warehouse, HOURLY, raw_df, replace(DEFAULT_SETTINGS, strict=True)
        )
    assert values(spark.table(warehouse.name(HOURLY)), "demand_mwh") == [100]


def test_schema_evolution_is_idempotent(spark, warehouse, tmp_path):
    write_lines(tmp_path / "demand_A.json", [source_record("A", 1, note="new", Note=2)])
    warehouse.publish(
        RAW,
        make_raw_table(
            spark, [raw_row("A", 0, 1, rescued='{"note":1.0}', file="demand_A.json")]
        ),
    )
    for load_day in (1, 2):
        raw_df = widen.load_with_schema_evolution(
            warehouse, str(tmp_path), datetime(2025, 5, load_day, tzinfo=UTC)
        )
        assert raw_df.columns[-2:] == ["rescued_fields", "note"]
        assert values(raw_df, "note", "rescued_data") == [
            ("1.0", None),
            ("new", '{"Note":2}'),
        ]


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("1")
    original_fingerprint = refresh.compute_path_fingerprint(spark, str(tmp_path))
    assert (
        refresh.compute_path_fingerprint(spark, str(tmp_path)) == original_fingerprint
    )
    (tmp_path / "a").write_text("12")
    assert (
        refresh.compute_path_fingerprint(spark, str(tmp_path)) != original_fingerprint
    )
