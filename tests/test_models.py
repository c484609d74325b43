"""Tests for the fitted models, using brute-force NumPy references or holdout accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skylift.operators.balancing import ConvergenceError, with_expected_conversions
from skylift.operators.local_weather import market_days
from skylift.plans.models import baselines, climate, conversion, humidity
from skylift.plans.models.holdout import IS_HELD_OUT
from skylift.registry import load_reference_sql
from skylift.schemas import CAMPAIGN_DAILY, WEATHER_DAILY
from skylift.sources.tables import read_campaigns_and_weather, read_table
from tests.support.compare import assert_same_rows, records, run_sql, values
from tests.support.plans import measure_shuffle_bytes
from tests.support.tables import days_ago, make_campaign, frame, weather


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_robust_baseline_matches_bisection(spark, folder):
    sql = load_reference_sql("baseline_day_conversions")
    expected = run_sql(sql, folder)
    for row in expected:
        xs = np.array(row.pop("xs"))
        median = float(np.median(xs))
        clip = 2 * np.median(np.abs(xs - median))
        low = xs.min()
        high = xs.max()
        for _ in range(80):
            mid = (low + high) / 2
            residual_sum = np.clip(xs - mid, -clip, clip).sum()
            low, high = (mid, high) if residual_sum > 0 else (low, mid)
        row.update(day_count=len(xs), mean_daily=float(xs.mean()), median_daily=median)
        row.update(robust_daily=float(low) if clip else median)
    assert_same_rows(
        records(baselines.robust_channel_baseline(spark, folder)), expected
    )


def assert_totals_match(cells_pdf: pd.DataFrame) -> None:
    for key in (["brand", "city"], ["brand", "date"]):
        totals = cells_pdf.groupby(key)[["conversions", "expected_conversions"]].sum()
        abs_error = (totals.expected_conversions - totals.conversions).abs()
        assert (abs_error <= np.maximum(0.01 * totals.conversions, 0.5)).all()
    assert (cells_pdf.expected_conversions >= 0).all()


def assert_balanced(cells_pdf: pd.DataFrame) -> None:
    """Assert that marginal totals match and fitted rates are products of city and date factors."""
    assert_totals_match(cells_pdf)
    for _, brand_pdf in cells_pdf[cells_pdf.expected_conversions > 0].groupby("brand"):
        design = pd.get_dummies(brand_pdf[["city", "date"]].astype(str)).to_numpy(float)
        log_rates = np.log(brand_pdf.expected_conversions / brand_pdf.clicks)
        assert np.allclose(design @ np.linalg.lstsq(design, log_rates)[0], log_rates)


def test_market_baseline_matches_city_and_date_totals(spark, folder):
    sql = load_reference_sql("observed_market_days")
    result = baselines.market_day_baseline(spark, folder).toArrow()
    assert_same_rows(
        result.drop_columns("expected_conversions").to_pylist(), run_sql(sql, folder)
    )
    assert_balanced(result.to_pandas())


def test_fit_is_independent_of_block_size(spark, small_dir):
    cells_df = market_days(read_table(spark, small_dir, CAMPAIGN_DAILY), ["brand"])
    single_block, multi_block = (
        values(df.orderBy("brand", "city", "date"), "expected_conversions")
        for df in (
            with_expected_conversions(cells_df),
            with_expected_conversions(cells_df, 100),
        )
    )
    assert multi_block == pytest.approx(single_block)


def test_multi_block_brand_matches_marginal_totals(spark):
    cells_df = spark.range(260_000).selectExpr(
        "'Acme' AS brand",
        "string(id div 100) AS city",
        "date_add(DATE '2026-03-01', int(id % 100 + id div 5000)) AS date",
        "bigint(1 + pmod(hash(id), 500)) AS clicks",
        "pmod(hash(id, 1), 3 + id % 7 + id div 9000) AS conversions",
    )
    assert_totals_match(with_expected_conversions(cells_df).toArrow().to_pandas())


@pytest.fixture
def chain_of_markets(spark):
    rows = [
        make_campaign(
            city=f"City {n}",
            day=days_ago(n + offset),
            clicks=1000,
            conversions=900 * offset,
        )
        for n in range(8)
        for offset in (0, 1)
    ]
    return market_days(frame(spark, CAMPAIGN_DAILY, rows), ["brand"])


def test_markets_with_minimal_overlap_converge_in_few_iterations(chain_of_markets):
    assert_balanced(
        with_expected_conversions(chain_of_markets, most_passes=15).toPandas()
    )


def test_unconverged_fit_raises(chain_of_markets):
    with pytest.raises(ConvergenceError, match="Acme"):
        with_expected_conversions(chain_of_markets, most_passes=2)


def test_multi_block_brand_has_same_iteration_limit(chain_of_markets):
    assert_balanced(
        with_expected_conversions(chain_of_markets, 8, most_passes=15).toPandas()
    )
    with pytest.raises(ConvergenceError, match="Acme"):
        with_expected_conversions(chain_of_markets, 8, most_passes=2)


@pytest.fixture
def quickly_fitted_brands(spark):
    return spark.range(60_000).selectExpr(
        "concat('Brand ', id div 1000) AS brand",
        "concat('City ', id div 100) AS city",
        "date_add(DATE '2026-03-01', int(id % 100)) AS date",
        "bigint(1 + pmod(hash(id), 500)) AS clicks",
        "bigint(pmod(hash(id, 1), 20)) AS conversions",
    )


@pytest.mark.usefixtures("like_large_data")
@pytest.mark.parametrize("cells_per_block", [8, 100_000])
def test_slow_converging_brand_does_not_reshuffle_converged_brands(
    spark, quickly_fitted_brands, chain_of_markets, cells_per_block
):
    def measure_fit_shuffle(df) -> int:
        return measure_shuffle_bytes(
            spark, lambda: with_expected_conversions(df, cells_per_block)
        )

    all_brands_df = quickly_fitted_brands.unionByName(chain_of_markets)
    assert measure_fit_shuffle(all_brands_df) < 1.1 * measure_fit_shuffle(
        quickly_fitted_brands
    )


@pytest.mark.usefixtures("like_large_data")
def test_fit_costs_less_than_two_full_shuffles(spark, quickly_fitted_brands):
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: quickly_fitted_brands.repartition("brand", "date")
    )
    fit_bytes = measure_shuffle_bytes(
        spark, lambda: with_expected_conversions(quickly_fitted_brands)
    )
    assert fit_bytes < 2 * baseline_bytes


@pytest.mark.parametrize("cells_per_block", [1, 100_000])
def test_fit_preserves_extra_columns_and_zero_expectation_cells(spark, cells_per_block):
    rows = [
        ("fitted", "Acme", "Oslo", days_ago(1), 10, 4, 4.0),
        ("idle day", "Acme", "Oslo", days_ago(2), 10, 0, 0.0),
        ("idle city", "Acme", "Rome", days_ago(1), 10, 0, 0.0),
        ("idle brand", "Bolt", "Oslo", days_ago(1), 10, 0, 0.0),
        (None, "Bolt", "Rome", days_ago(1), 2**53 + 1, 0, 0.0),
        ("no brand", None, "Oslo", days_ago(1), 10, 3, 0.0),
    ]
    columns = [
        "note",
        "brand",
        "city",
        "date",
        "clicks",
        "conversions",
        "expected_conversions",
    ]
    cells_df = spark.createDataFrame(rows, columns).drop("expected_conversions")
    fitted_df = with_expected_conversions(cells_df, cells_per_block)
    assert fitted_df.columns == columns
    assert sorted(map(tuple, fitted_df.collect()), key=repr) == sorted(rows, key=repr)


def assert_good_segments(cities_pdf: pd.DataFrame) -> None:
    cities_pdf = cities_pdf.sort_values(["avg_temp_c", "city"], ignore_index=True)
    features = cities_pdf[list(climate.CLIMATE_FEATURES)]
    points = (features / features.std(ddof=0)).loc[:, features.nunique() > 1]
    assert set(cities_pdf.segment) <= {0, 1, 2, 3}
    assert cities_pdf.segment.nunique() == 4 or len(features.drop_duplicates()) < 4

    def squared_distances(labels) -> pd.Series:
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum(axis=1)

    if points.size:
        assigned_dist = squared_distances(cities_pdf.segment)
        centroids = points.groupby(cities_pdf.segment).mean()
        nearest_dist = np.min(
            [
                ((points - centroid) ** 2).sum(axis=1)
                for centroid in centroids.to_numpy()
            ],
            axis=0,
        )
        assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.98
        temp_quartiles = np.repeat(
            range(4), [len(bucket) for bucket in np.array_split(cities_pdf.index, 4)]
        )
        assert assigned_dist.sum() <= squared_distances(temp_quartiles).sum() + 1e-9


def test_climate_segments(spark, folder):
    sql = load_reference_sql("climate_profiles")
    result = climate.city_climate_segments(spark, folder).toArrow()
    assert_same_rows(result.drop_columns("segment").to_pylist(), run_sql(sql, folder))
    assert_good_segments(result.to_pandas())


@pytest.mark.usefixtures("like_large_data")
@pytest.mark.parametrize(
    "temperatures",
    [[20.1], [20.1] * 9, [1, 2, 3], [0.1] * 47 + [5, 6, 40], list(range(43))],
)
def test_climate_segments_with_degenerate_inputs(spark, temperatures):
    rows = [
        (f"City {n}", float(temp), 0.1, 12.3, 45.6)
        for n, temp in enumerate(temperatures)
    ]
    profiles_df = spark.createDataFrame(rows, ["city", *climate.CLIMATE_FEATURES])
    assert_good_segments(climate.segment_climates(profiles_df).toPandas())


def test_calibrated_weights_match_closed_form_solution(spark, folder):
    sql = load_reference_sql("rates_and_penalties")
    expected = run_sql(sql, folder)
    for row in expected:
        observed = np.array(row.pop("observed"))
        clicks = observed[:, 0]
        rates = observed[:, 1]
        features = observed[:, 2:]
        sample_weights = clicks / clicks.sum()
        normal_matrix = (features.T * sample_weights) @ features + np.diag(
            [0, 0.01, 0.01, 0.01]
        )
        coefficients = np.linalg.solve(
            normal_matrix, (features.T * sample_weights) @ rates
        ).tolist()
        columns = ["intercept", "temp_weight", "rain_weight", "wind_weight"]
        row.update(zip(columns, coefficients, strict=True), observations=len(observed))
    assert_same_rows(
        records(conversion.score_weight_calibration(spark, folder)), expected
    )


def test_rate_predictions_cover_holdout_days(spark, folder):
    sql = load_reference_sql("held_out_market_days")
    rows = records(conversion.conversion_rate_model(spark, folder))
    assert all(0 <= row.pop("predicted_rate") < np.inf for row in rows)
    assert_same_rows(rows, run_sql(sql, folder))


def test_weather_rate_model_beats_baseline_without_holdout_leakage(spark, medium_dir):
    campaigns_df, weather_df = read_campaigns_and_weather(spark, medium_dir)
    holdout_pdf = conversion.predict_holdout_rates(campaigns_df, weather_df).toPandas()

    def weighted_sse(rate: pd.Series) -> float:
        return (
            holdout_pdf.clicks
            * (holdout_pdf.conversions / holdout_pdf.clicks - rate) ** 2
        ).sum()

    assert weighted_sse(holdout_pdf.predicted_rate) < 0.95 * weighted_sse(
        holdout_pdf.baseline_rate
    )
    perturbed_df = campaigns_df.withColumn(
        "conversions", F.expr(f"conversions * IF({IS_HELD_OUT}, 9, 1)")
    )
    refit_rates = values(
        conversion.predict_holdout_rates(perturbed_df, weather_df), "predicted_rate"
    )
    assert sorted(refit_rates) == pytest.approx(sorted(holdout_pdf.predicted_rate))


def test_humidity_is_imputed_for_missing_and_holdout_days(spark, folder):
    sql = load_reference_sql("days_to_impute")
    result_df = humidity.humidity_imputation(spark, folder)
    rows = records(result_df)
    assert all(0 <= row.pop("estimated_pct") <= 100 for row in rows)
    assert_same_rows(rows, run_sql(sql, folder))
    assert result_df.schema["estimated_pct"].metadata["derived"] is True


def test_humidity_imputation_beats_city_mean_without_holdout_leakage(spark, medium_dir):
    weather_df = read_table(spark, medium_dir, WEATHER_DAILY).dropDuplicates(
        ["city", "date"]
    )
    holdout_pdf = (
        humidity.impute_humidity(weather_df).where("role = 'held_out'").toPandas()
    )

    def rmse(estimate: pd.Series) -> float:
        return np.sqrt(((estimate - holdout_pdf.mean_humidity_pct) ** 2).mean())

    assert rmse(holdout_pdf.estimated_pct) < 0.75 * rmse(holdout_pdf.baseline_pct)
    perturbed_col = F.expr(f"mean_humidity_pct / IF({IS_HELD_OUT}, 2, 1)")
    refit_df = humidity.impute_humidity(
        weather_df.withColumn("mean_humidity_pct", perturbed_col)
    )
    estimates = values(refit_df.where("role = 'held_out'"), "estimated_pct")
    assert sorted(estimates) == pytest.approx(sorted(holdout_pdf.estimated_pct))


def test_humidity_estimates_are_null_without_training_data(spark):
    weather_df = frame(
        spark,
        WEATHER_DAILY,
        [weather(), weather(day=days_ago(1), mean_humidity_pct=0.0)],
    )
    estimates_df = humidity.impute_humidity(weather_df)
    assert values(estimates_df, "baseline_pct", "estimated_pct") == [(None, None)] * 2
