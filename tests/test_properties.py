"""Property-based tests for invariants that hold for any raw input, row order and partitioning."""

from collections import Counter
from statistics import median_low

from hypothesis import given, settings
from hypothesis import strategies as st

from loadlens.operators import cleaning, forecast, quality, rollups
from tests.rows import make_daily_table, day, hour, raw_row, make_raw_table, values

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

deliveries = st.lists(
    st.fixed_dictionaries(
        {
            "code": st.sampled_from(["A", "B", None]),
            "when": st.integers(740, 750) | st.just("2024-02-30T00"),
            "value": st.integers(-20, 400) | st.none(),
            "file": st.sampled_from("ab"),
            "load": st.integers(1, 2),
        }
    ),
    min_size=20,
    max_size=60,
)


def reference_clean_hourly(rows):
    def get_sort_key(row):
        return row["load"], row["file"], row["value"] is not None, str(row["value"])

    valid_key_rows = [
        row for row in rows if row["code"] and isinstance(row["when"], int)
    ]
    latest_values = {
        (row["code"], hour(row["when"])): row["value"]
        for row in sorted(valid_key_rows, key=get_sort_key)
    }
    for (region, timestamp), value in latest_values.items():
        if value is None or value <= 0:
            yield region, timestamp, "missing" if value is None else "non_positive"
        else:
            median = median_low(
                v
                for (row_region, _), v in latest_values.items()
                if row_region == region and v and v > 0
            )
            yield region, timestamp, (
                "spike"
                if value > 3 * median
                else "drop" if value < 0.2 * median else "ok"
            )


@few_examples
@given(deliveries, st.integers(1, 5))
def test_cleaning_matches_brute_force_regardless_of_order_and_duplicates(
    spark, rows, num_partitions
):
    raw_df = make_raw_table(
        spark, [raw_row(**row) for row in rows[::-1] + rows[:5]]
    ).repartition(num_partitions)
    cleaned = values(
        cleaning.clean_hourly(raw_df), "region_code", "hour_utc", "quality_flag"
    )
    assert cleaned == sorted(reference_clean_hourly(rows))


@few_examples
@given(deliveries)
def test_hour_counts_reconcile_across_layers(spark, rows):
    hourly_df = cleaning.clean_hourly(
        make_raw_table(spark, [raw_row(**row) for row in rows])
    )
    usable_counts = Counter(
        region for region, _, flag in reference_clean_hourly(rows) if flag == "ok"
    )
    for coverage in quality.coverage(hourly_df).collect():
        assert (
            usable_counts[coverage.region_code]
            == coverage.hours_ok
            <= coverage.hours_present
            <= coverage.hours_expected
        )
    for rollup_df in (
        rollups.daily_rollup(hourly_df),
        rollups.monthly_rollup(hourly_df),
    ):
        assert (
            dict(rollup_df.groupBy("region_code").sum("hours_ok").collect())
            == usable_counts
        )


@few_examples
@given(st.lists(st.integers(1, 1000), min_size=12, max_size=12), st.integers(0, 11))
def test_baseline_forecasts_have_no_same_day_or_future_leakage(
    spark, loads, changed_day
):
    original = dict(enumerate(loads))
    daily_df = make_daily_table(
        spark, {"A": original, "B": original | {changed_day: 5000}}
    )
    predictions = values(
        forecast.add_baseline_forecasts(daily_df),
        "region_code",
        "day_utc",
        *forecast.BASELINES
    )
    predictions_to_date = [row[1:] for row in predictions if row[1] <= day(changed_day)]
    assert (
        predictions_to_date[: changed_day + 1] == predictions_to_date[changed_day + 1 :]
    )
