"""Test models against brute-force references, injected effects and held-out data."""

import math
import random
from collections import defaultdict
from datetime import date, datetime
from statistics import fmean

import numpy as np
import pytest

from loadlens.models import (
    anomalies,
    comovement,
    daily_forecasts,
    faults,
    hourly_forecast,
    load_shapes,
    trends,
)
from loadlens.models.regression import fit_least_absolute
from loadlens.operators import cleaning
from loadlens.operators.components import connected_components
from loadlens.plans import layers, models
from loadlens.plans.catalog import build_reference_sql
from loadlens.sources.inputs import read_input
from loadlens.sources.tables import MODEL_REPORT
from tests.compare import assert_matches_sql, assert_same, assert_same_rows, run_sql
from tests.rows import (
    make_daily_table,
    day,
    hour,
    make_raw_table_from_series,
    table,
    values,
)


@pytest.fixture
def no_areas(spark):
    return table(spark, "grid_areas", [])


def read_model_metrics(warehouse):
    return dict(values(warehouse.read(MODEL_REPORT), "figure", "value"))


def daily_curve(hour_of_day, peak_hour=18, swing=0.3):
    return 1 + swing * math.cos((hour_of_day - peak_hour) * math.pi / 12)


def test_least_absolute_fit_ignores_outliers(spark):
    rows = [(x / 100, 2 * x / 100 + 1 + (50 if x % 10 == 0 else 0)) for x in range(200)]
    model = fit_least_absolute(
        spark.createDataFrame(rows, "x double, y double"), ["x"], "y", passes=6
    )
    assert (model.intercept, model.weights["x"]) == pytest.approx((1, 2), abs=0.01)


def test_pooled_model_outperforms_all_baselines_on_same_days(
    spark, sample_dir, warehouse
):
    predictions_df = models.pooled_daily_model(spark, sample_dir, warehouse=warehouse)
    sql_template = "SELECT region_code, day_utc, avg_load_mw AS actual_mw FROM ({}) WHERE last_week IS NOT NULL"
    assert_matches_sql(
        predictions_df.drop("prediction_mw"),
        sql_template.format(build_reference_sql("evaluation_window")),
        sample_dir,
    )
    metrics = read_model_metrics(warehouse)
    mape = fmean(
        abs(row.actual_mw - row.prediction_mw) / row.actual_mw
        for row in predictions_df.collect()
    )
    assert metrics.pop("pooled_mape_pct") == pytest.approx(100 * mape)
    assert len(metrics) == 3 and 100 * mape < 0.8 * min(metrics.values())


def test_pooled_model_has_no_same_day_or_future_leakage(spark):
    rng = random.Random(5)
    loads = {n: rng.uniform(90, 110) for n in range(40)}

    def predict(series):
        predictions_df = daily_forecasts.fit_predict_pooled_daily(
            make_daily_table(spark, {"A": series}), window_days=10
        )
        return predictions_df.filter(predictions_df.day_utc <= day(35)).select(
            "day_utc", "pooled"
        )

    assert_same(predict(loads), predict(loads | dict.fromkeys(range(35, 40), 300)))


def test_hourly_model_outperforms_naive_forecast(spark, sample_dir, warehouse):
    predictions_df = models.hourly_day_ahead_model(
        spark, sample_dir, warehouse=warehouse
    )
    expected_sql = f"""
        WITH ok AS ({build_reference_sql("usable_readings")})
        SELECT own.region_code, own.hour_utc, own.demand_mwh AS actual_mwh, earlier.demand_mwh AS naive_mwh
        FROM ok AS own
        JOIN ok AS earlier
            ON earlier.region_code = own.region_code AND earlier.hour_utc = own.hour_utc - INTERVAL 1 DAY
        WHERE own.hour_utc::DATE > (SELECT max(hour_utc)::DATE - 14 FROM ok)"""
    assert_matches_sql(predictions_df.drop("prediction_mwh"), expected_sql, sample_dir)
    assert all(
        0 < value < math.inf for value in values(predictions_df, "prediction_mwh")
    )
    metrics = read_model_metrics(warehouse)
    assert metrics["model_error_pct"] < 0.85 * metrics["naive_error_pct"]


def test_hourly_model_uses_only_readings_at_least_one_day_old(spark):
    rng = random.Random(6)
    loads = [100 * daily_curve(n) + rng.uniform(-5, 5) for n in range(24 * 30)]

    def predict(series):
        rows = [("A", hour(n), load, 100.0, "ok") for n, load in enumerate(series)]
        hourly_df = spark.createDataFrame(
            rows,
            ["region_code", "hour_utc", "demand_mwh", "median_mwh", "quality_flag"],
        )
        predictions_df = hourly_forecast.fit_predict_day_ahead(hourly_df)
        return predictions_df.filter(predictions_df.hour_utc < hour(624)).select(
            "hour_utc", "prediction_mwh"
        )

    assert_same(predict(loads), predict(loads[:600] + [250.0] * 120))


def test_fault_classifier_is_accurate_on_held_out_labels(spark, sample_dir, warehouse):
    classified_df = models.fault_classifier(spark, sample_dir, warehouse=warehouse)
    expected_sql = f"""
        SELECT region_code, hour_utc, quality_flag, verdict,
            verdict IS NOT NULL AND hour_utc < '2025-01-01' AS is_training
        FROM ({build_reference_sql("clean_hourly")})
        LEFT JOIN (
            SELECT region_code, make_timestamp(epoch_us(hour_utc)) AS hour_utc,
                last(verdict ORDER BY reviewed_at, review_id) AS verdict
            FROM flag_reviews WHERE verdict IN ('fault', 'real') GROUP BY 1, 2
        ) USING (region_code, hour_utc)
        WHERE quality_flag IN ('spike', 'drop')"""
    assert_matches_sql(
        classified_df.drop("fault_probability", "predicted"), expected_sql, sample_dir
    )
    assert all(0 <= value <= 1 for value in values(classified_df, "fault_probability"))
    metrics = read_model_metrics(warehouse)
    assert min(metrics["fault_hours"], metrics["real_hours"]) >= 30
    assert (metrics["fault_accuracy"] + metrics["real_accuracy"]) / 2 >= 0.8

    train_reviews_df = read_input(spark, sample_dir, "flag_reviews").filter(
        "hour_utc < '2025-01-01T00:00:00Z'"
    )
    without_test_labels_df = faults.classify_faults(
        layers.build_hourly(spark, sample_dir, layers.DEFAULT_SETTINGS),
        train_reviews_df,
        date(2025, 1, 1),
    )
    assert_same(without_test_labels_df.drop("verdict"), classified_df.drop("verdict"))


def test_long_wrong_unit_run_is_classified_as_fault_without_training_examples(spark):
    train_heatwave = range(100, 110)
    glitches = range(200, 400, 20)
    test_heatwave = range(800, 808)
    wrong_unit_hours = range(900, 930)
    loads = dict.fromkeys(range(1000), 100) | dict.fromkeys(
        [*train_heatwave, *test_heatwave], 340
    )
    loads |= dict.fromkeys(glitches, 900) | dict.fromkeys(wrong_unit_hours, 100_000)
    verdicts = dict.fromkeys(train_heatwave, "real") | dict.fromkeys(glitches, "fault")
    reviews_df = table(
        spark,
        "flag_reviews",
        [(n, "A", hour(n), verdict, hour(n)) for n, verdict in verdicts.items()],
    )
    classified_df = faults.classify_faults(
        cleaning.clean_hourly(make_raw_table_from_series(spark, {"A": loads})),
        reviews_df,
        day(30),
    )
    assert dict(
        values(classified_df.filter("NOT is_training"), "hour_utc", "predicted")
    ) == {
        hour(n): "real" if n in test_heatwave else "fault"
        for n in [*test_heatwave, *wrong_unit_hours]
    }


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.pooled_daily_model, "prediction_mw"),
        (models.hourly_day_ahead_model, "prediction_mwh"),
        (models.fault_classifier, "fault_probability"),
        (models.load_shape_clusters, "distance"),
    ],
)
def test_model_outputs_are_finite_on_edge_case_data(spark, odd_dir, query, column):
    outputs = values(query(spark, odd_dir), column)
    assert outputs and all(0 <= output < math.inf for output in outputs)


def test_attribution_covers_every_edge_case_region(spark, odd_dir):
    rows = values(
        models.large_load_attribution(spark, odd_dir),
        "region_code",
        "prior_load_mw",
        "evidence",
    )
    assert [row[0] for row in rows] == sorted(
        {
            row[0]
            for row in run_sql(build_reference_sql("clean_hourly"), odd_dir).fetchall()
        }
    )
    assert {evidence for _, prior_load, evidence in rows if prior_load is None} == {
        "undetermined"
    }
    assert {
        0 <= prior_load < math.inf
        for _, prior_load, _ in rows
        if prior_load is not None
    } == {True}


def test_gap_adjustment_matches_brute_force(spark, odd_dir):
    def mean_by_key(pairs):
        groups = defaultdict(list)
        for key, value in pairs:
            groups[key].append(value)
        return {key: fmean(group_values) for key, group_values in groups.items()}

    rows_by_region, expected = defaultdict(list), []
    for region, _, timestamp, load, *_ in run_sql(
        build_reference_sql("usable_readings"), odd_dir
    ).fetchall():
        rows_by_region[region].append(
            (
                timestamp.date().replace(day=1),
                (timestamp.weekday(), timestamp.hour),
                load,
            )
        )
    for region, rows in rows_by_region.items():
        effects = {hour_of_week: 0 for _, hour_of_week, _ in rows}
        for _ in range(10):
            levels = mean_by_key(
                (month, load - effects[hour_of_week])
                for month, hour_of_week, load in rows
            )
            effects = mean_by_key(
                (hour_of_week, load - levels[month])
                for month, hour_of_week, load in rows
            )
        for month, level in levels.items():
            loads = [load for row_month, _, load in rows if row_month == month]
            expected.append(
                (
                    region,
                    month,
                    len(loads),
                    fmean(loads),
                    level + fmean(effects.values()),
                )
            )
    adjusted_df = models.gap_adjusted_monthly_load(spark, odd_dir)
    assert_same_rows(adjusted_df.columns, adjusted_df.collect(), expected)


def test_anomaly_score_depends_on_time_of_day(spark, no_areas):
    rng = random.Random(8)
    loads = {
        n: round(100 * daily_curve(n) * rng.gauss(1, 0.01), 2) for n in range(24 * 50)
    }
    off_peak_spike_hour = 24 * 16 + 6
    nan_hour = 24 * 17
    series = {
        "A": loads | {off_peak_spike_hour: 130, nan_hour: "NaN"},
        "FLAT": dict.fromkeys(range(99), 5),
    }
    scores_df = anomalies.score_contextual_anomalies(
        cleaning.get_latest_readings(make_raw_table_from_series(spark, series)),
        no_areas,
    )
    ranked = values(scores_df.filter("region_code = 'A'"), "anomaly_score", "hour_utc")
    assert len(ranked) == len(loads) and ranked.pop() == (math.inf, hour(nan_hour))
    assert (
        ranked[-1][1] == hour(off_peak_spike_hour)
        and ranked[-1][0] > 10 * ranked[-2][0]
    )
    assert fmean(score for score, _ in ranked[:-1]) == pytest.approx(0.8, abs=0.15)
    assert set(values(scores_df.filter("region_code = 'FLAT'"), "anomaly_score")) == {0}


def test_anomaly_scores_cover_all_edge_case_hours_and_rank_flagged_hours_higher(
    spark, odd_dir
):
    scores_df = models.contextual_anomaly_scores(spark, odd_dir)
    flags = {
        row[:2]: row[-1]
        for row in run_sql(build_reference_sql("flag_quality"), odd_dir).fetchall()
    }
    scores_by_flag = defaultdict(list)
    for region, timestamp, score in values(
        scores_df, "region_code", "hour_utc", "anomaly_score"
    ):
        scores_by_flag[flags.pop((region, timestamp))] += (
            [] if score is None else [score]
        )
    assert not flags and not scores_by_flag["missing"]
    assert min(
        np.median(scores_by_flag["spike"]), np.median(scores_by_flag["drop"])
    ) > np.quantile(scores_by_flag["ok"], 0.99)


def test_attribution_distinguishes_constant_load_from_proportional_growth(
    spark, no_areas
):
    rng = random.Random(9)
    growth = {"FLAT": (1.0, 80), "SCALED": (1.08, 0), "BOTH": (1.04, 40)}
    series = {region: {} for region in growth}
    for month_start in [
        datetime(year, month, 1) for year in (2023, 2024) for month in range(1, 13)
    ]:
        for region, (factor, offset) in growth.items():
            for n in range(24 * 4):
                load = 1000 * daily_curve(n) * rng.gauss(1, 0.005)
                series[region][hour(n, month_start)] = (
                    load * factor + offset if month_start.year == 2024 else load
                )
    hourly_df = cleaning.clean_hourly(make_raw_table_from_series(spark, series))
    attribution_df = trends.attribute_load_growth(hourly_df, no_areas, date(2025, 1, 5))
    assert values(
        attribution_df, "region_code", "growth_mw", "round_the_clock_share", "evidence"
    ) == [
        ("BOTH", pytest.approx(80, abs=2), pytest.approx(0.5, abs=0.05), "likely"),
        ("FLAT", pytest.approx(80, abs=2), pytest.approx(1.0, abs=0.05), "likely"),
        (
            "SCALED",
            pytest.approx(80, abs=2),
            pytest.approx(0.0, abs=0.05),
            "not_evident",
        ),
    ]


def test_clusters_converge_and_are_tighter_than_peak_hour_baseline(spark, sample_dir):
    hourly_df = layers.build_hourly(spark, sample_dir, layers.DEFAULT_SETTINGS)
    areas_df = read_input(spark, sample_dir, "grid_areas")
    shapes = np.array(
        [
            row[1]
            for row in values(
                load_shapes.compute_load_shapes(hourly_df, areas_df),
                "region_code",
                "shape",
            )
        ]
    )
    rows = values(load_shapes.cluster_load_shapes(hourly_df, areas_df))
    _, peak_hours, peak_ratios, clusters, distances = map(
        np.array, zip(*rows, strict=True)
    )

    def compute_centroid_distances(labels):
        return {
            label: np.linalg.norm(shapes - shapes[labels == label].mean(axis=0), axis=1)
            for label in set(labels)
        }

    assert shapes.mean(axis=1) == pytest.approx(1) and set(clusters) == {0, 1, 2, 3}
    assert (peak_hours == shapes.argmax(axis=1)).all() and (
        peak_ratios == shapes.max(axis=1)
    ).all()
    assert distances == pytest.approx(
        [compute_centroid_distances(clusters)[c][i] for i, c in enumerate(clusters)]
    )
    assert all(
        (distances <= other + 0.002).all()
        for other in compute_centroid_distances(clusters).values()
    )
    baseline_distances = [
        compute_centroid_distances(peak_hours // 6)[group][i]
        for i, group in enumerate(peak_hours // 6)
    ]
    assert np.sum(distances**2) <= np.sum(np.square(baseline_distances))


def test_identical_shapes_share_cluster_regardless_of_scale(spark, no_areas):
    regions = {"A": (0.7, 0.3), "B": (9001, 0.3), "C": (50, 0.05), "PARTIAL": (50, 0.3)}
    series = {
        region: {
            n: scale * daily_curve(n, swing=swing)
            for n in range(23 if region == "PARTIAL" else 24)
        }
        for region, (scale, swing) in regions.items()
    }
    clustered_df = load_shapes.cluster_load_shapes(
        cleaning.clean_hourly(make_raw_table_from_series(spark, series)), no_areas
    )
    clusters = dict(values(clustered_df, "region_code", "cluster"))
    assert (
        clusters.keys() == {"A", "B", "C"}
        and clusters["A"] == clusters["B"] != clusters["C"]
    )


def test_comovement_groups_are_independent_of_block_size(spark):
    # Adjacent regions in the chain are 30 degrees out of phase (correlation 0.87); two steps apart gives 0.5.
    phases = random.Random(2).sample(range(9), 9)
    series = {
        f"A-{i}": {n: 100 + 10 * math.sin((n + phase) * math.pi / 6) for n in range(48)}
        for i, phase in enumerate(phases)
    }
    series |= {
        "A-FLAT": dict.fromkeys(range(48), 0.1),
        "A-SHORT": dict(list(series["A-0"].items())[:13]),
    }
    daily_df = make_daily_table(
        spark, series | {"B-0": series["A-0"], "TOTAL": series["A-0"]}
    )
    expected_chain = [
        (f"A-{i}", 1 if phase in (0, 8) else 2, "A-0", 9)
        for i, phase in enumerate(phases)
    ]
    expected_singletons = [
        (region, 0, region, 1) for region in ("A-FLAT", "A-SHORT", "B-0")
    ]
    for regions_per_block in (100, 2):
        groups_df = comovement.group_comoving_regions(
            daily_df, regions_per_block=regions_per_block
        )
        assert values(groups_df) == expected_chain + expected_singletons


def test_connected_components_match_brute_force(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300, 400), 100)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += list(zip(chain[:-1], chain[1:], strict=True))
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        values(connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )
