"""Run queries on the sample, edge-case and empty datasets, comparing with reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadlens.plans import catalog
from tests.compare import assert_matches_sql

QUERIES = catalog.queries()
CASES = [
    (name, dataset_fixture)
    for dataset_fixture in ("odd_dir", "empty_dir", "sample_dir")
    for name in QUERIES
    if catalog.has_sql(name) or dataset_fixture == "empty_dir"
]


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if catalog.has_sql(name):
        assert_matches_sql(result_df, catalog.build_reference_sql(name), data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since query planning dominates runtime on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("landing_profile", ["region_code"]),
        ("coverage_report", ["pct_usable"]),
        ("flag_counts", ["region_code", "quality_flag"]),
        ("flagged_sample", ["region_code", "hour_utc"]),
        ("daily_trend", ["region_code", "day_utc"]),
        ("error_by_region", ["region_code", "mape_pct"]),
        ("best_methods", ["mape_pct"]),
    ],
)
def test_reports_are_sorted(spark, odd_dir, name, order):
    sort_keys = [
        [row[column] for column in order]
        for row in QUERIES[name](spark, odd_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys, key=lambda row: (None not in row, row))
