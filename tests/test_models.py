"""Tests for fitted models against brute-force reference results and holdout data."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.models import queries
from pricelake.models.direction import (
    evaluate_direction_predictions,
    predict_latest_snapshot,
)
from pricelake.models.forecast import forecast_after, get_holdout_cutoff
from pricelake.models.identities import find_item_components
from pricelake.models.imputation import estimate_blank_prices
from pricelake.models.patterns import cluster_products
from pricelake.models.price_levels import NotConvergedError, fit_price_levels
from pricelake.sources.parquet import read_table
from tests.builders import day, region_price, shelf_price, table, values
from tests.comparison import assert_same_rows, assert_same_table, run_sql

EDGE_CASE_PRICES = [
    shelf_price("2026-01-05", None),
    shelf_price("2026-01-05", 0),
    shelf_price("2026-01-05", 5, product_no=None),
]


@pytest.fixture
def export(data_root) -> str:
    return str(data_root / "sf0.01")


def error_ratio(lake) -> float:
    ((model, baseline),) = values(
        lake.read("model_errors"), "model_error", "baseline_error"
    )
    return model / baseline


def test_forecast_outperforms_last_price_baseline(spark, export, lake):
    forecasts = queries.forecast_region_prices(spark, export, lake)
    sql = """
    WITH days AS (
        SELECT product_no, country_cd, res_dt, avg(price) AS price,
               res_dt > max(res_dt) OVER () - 7 AS is_later
        FROM market_prices
        WHERE price > 0 AND COLUMNS(['res_dt', 'product_no', 'country_cd']) IS NOT NULL
        GROUP BY product_no, country_cd, res_dt
    )
    SELECT product_no, country_cd, later.res_dt, later.price AS actual_price,
           arg_max(known.price, known.res_dt) AS last_price
    FROM days later JOIN days known USING (product_no, country_cd)
    WHERE later.is_later AND NOT known.is_later GROUP BY ALL
    """
    assert_same_table(forecasts.drop("forecast_price").toArrow(), run_sql(sql, export))
    actual, baseline, forecast = np.log(values(forecasts, *forecasts.columns[3:])).T
    ratio = np.abs(forecast - actual).mean() / np.abs(baseline - actual).mean()
    assert ratio < 0.95 and error_ratio(lake) == pytest.approx(ratio)


def test_future_prices_do_not_leak_into_forecast(spark, export):
    prices = read_table(spark, export, "market_prices")
    cutoff = get_holdout_cutoff(prices)
    with_future, without_future = (
        forecast_after(history, cutoff, every_day=True).drop("actual_price")
        for history in (prices, prices.where(F.col("res_dt") <= cutoff))
    )
    assert without_future.select("res_dt").distinct().count() == 7
    assert_same_rows(with_future, without_future)


def test_forecast_falls_back_to_last_price_without_training_data(spark):
    rows = [shelf_price("2025-06-01", 100), shelf_price("2026-01-06", 130)]
    new_product_row = shelf_price("2026-01-06", 7, product_no=2)
    prices = table(spark, "market_prices", [*rows, new_product_row, *EDGE_CASE_PRICES])
    forecasts = forecast_after(prices, get_holdout_cutoff(prices))
    assert values(forecasts) == [
        (1, "1", day("2026-01-06"), 130, 100, pytest.approx(100))
    ]


def test_imputation_outperforms_product_mean_on_holdout(spark, export, lake):
    estimates = queries.impute_missing_prices(spark, export, lake)
    sql = """
    SELECT * EXCLUDE visible,
           exp(avg(ln(actual_price)) FILTER (visible) OVER (PARTITION BY product_no))
           AS baseline_price
    FROM (
        SELECT res_dt, product_no, country_cd, market_nm, avg(price) FILTER (price > 0)
               AS actual_price, actual_price > 0 AND day(res_dt) % 10 <> 0 AS visible
        FROM market_prices
        WHERE COLUMNS(['res_dt', 'product_no', 'country_cd', 'market_nm']) IS NOT NULL
        GROUP BY res_dt, product_no, country_cd, market_nm
    ) QUALIFY visible IS NOT TRUE AND baseline_price IS NOT NULL
    """
    assert_same_table(estimates.drop("estimated_price").toArrow(), run_sql(sql, export))
    assert all(0 < price < math.inf for price in values(estimates, "estimated_price"))
    actual, baseline, estimate = np.log(
        values(estimates.dropna(), *estimates.columns[4:])
    ).T
    ratio = np.abs(estimate - actual).mean() / np.abs(baseline - actual).mean()
    assert ratio < 0.5 and error_ratio(lake) == pytest.approx(ratio)


def test_holdout_prices_do_not_leak_into_imputation(spark, export):
    prices = read_table(spark, export, "market_prices")
    factor = F.when(F.dayofmonth("res_dt").isin(10, 20, 30), 3).otherwise(1)
    perturbed = prices.withColumn("price", F.col("price") * factor)
    assert_same_rows(
        *(estimate_blank_prices(p).drop("actual_price") for p in (prices, perturbed))
    )


def test_imputation_is_robust_to_adjacent_outlier(spark):
    price_by_day = {5: 100, 6: 100, 7: None, 8: 1000, 9: 100}
    rows = [shelf_price(f"2026-01-0{n}", price) for n, price in price_by_day.items()]
    unpriced_rows = [
        shelf_price("2026-01-07", None, market_nm="New"),
        shelf_price("2026-01-07", None, product_no=2),
    ]
    prices = table(spark, "market_prices", rows + unpriced_rows + EDGE_CASE_PRICES)
    estimates = estimate_blank_prices(prices)
    assert values(estimates, "estimated_price") == pytest.approx([100, 100], rel=0.15)


def test_direction_probabilities_outperform_class_priors(spark, data_root, lake):
    export = str(data_root / "sf0.1")
    predictions = queries.predict_price_direction(spark, export, lake)
    labels_sql = """
    SELECT dt, country_cd, product_no, min(direction_tp) AS actual_tp FROM region_prices
    WHERE country_cd IS NOT NULL AND product_no IS NOT NULL AND direction_tp IN ('0', '1', '2')
    GROUP BY ALL
    """
    holdout = run_sql(f"FROM ({labels_sql}) QUALIFY dt = max(dt) OVER ()", export)
    assert_same_table(predictions.select(holdout.column_names).toArrow(), holdout)

    train_labels = run_sql(f"FROM ({labels_sql}) QUALIFY dt < max(dt) OVER ()", export)[
        "actual_tp"
    ]
    priors = np.bincount(train_labels.cast("int64")) / len(train_labels)
    rows = np.array(
        values(predictions, "actual_tp", "p_fall", "p_rise", "p_level"), dtype=float
    )
    labels = rows[:, 0].astype(int)
    probs = rows[:, 1:]
    assert probs.min() > 0 and probs.sum(axis=1) == pytest.approx(1)
    ratio = np.log(np.choose(labels, probs.T)).mean() / np.log(priors[labels]).mean()
    assert ratio < 1 and error_ratio(lake) == pytest.approx(ratio)


def test_direction_model_outperforms_baseline_on_series_with_gaps(spark, data_root):
    prices = read_table(spark, str(data_root / "sf0.1"), "region_prices")
    errors = evaluate_direction_predictions(
        predict_latest_snapshot(prices.sample(0.66, seed=1))
    ).first()
    assert errors.model_error < errors.baseline_error


def test_direction_model_fits_with_only_two_classes(spark, data_root):
    prices = read_table(spark, str(data_root / "sf0.1"), "region_prices")
    prices = prices.where("direction_tp != '2'")
    predictions = predict_latest_snapshot(prices)
    errors = evaluate_direction_predictions(predictions).first()
    assert errors.model_error < errors.baseline_error
    assert values(predictions.select("p_level").distinct(), "p_level") == [
        pytest.approx(0.001)
    ]


def test_latest_snapshot_does_not_leak_into_predictions(spark, export):
    prices = read_table(spark, export, "region_prices")
    is_latest = F.col("dt") == prices.agg(F.max("dt")).first()[0]
    permuted_labels = F.translate("direction_tp", "012", "120")
    perturbed = prices.withColumns(
        {
            "direction_tp": F.when(is_latest, permuted_labels).otherwise(
                F.col("direction_tp")
            ),
            "base_pr": F.when(is_latest, 1.0).otherwise(F.col("base_pr")),
        }
    )
    columns = ("country_cd", "product_no", "p_fall", "p_rise", "p_level")
    assert_same_rows(
        *(predict_latest_snapshot(p).select(*columns) for p in (prices, perturbed))
    )


@pytest.mark.parametrize("dates", [["2026-01-06"], ["2026-01-05", "2026-01-06"]])
def test_unseen_direction_has_nonzero_probability(spark, dates):
    rows = [region_price(date, 1, direction_tp="2") for date in dates]
    edge_cases = [
        region_price(dates[0], None, direction_tp="0"),
        region_price("2026-01-07", 1),
    ]
    predictions = predict_latest_snapshot(
        table(spark, "region_prices", rows * 2 + edge_cases)
    )
    (probs,) = values(predictions, "p_fall", "p_rise", "p_level")
    assert min(probs) > 0 and sum(probs) == pytest.approx(1)


@pytest.mark.parametrize("stripe_rows", [1_000_000, 2])
def test_price_levels_match_direct_least_squares_solution(spark, stripe_rows):
    rng = random.Random(3)
    n_products, n_regions = 25, 12
    pairs = [(0, region) for region in range(n_regions - 1)] + [
        (n_products - 1, n_regions - 1)
    ]
    pairs += [
        (p, r)
        for p in range(1, n_products - 1)
        for r in rng.sample(range(n_regions - 1), 3)
    ]
    log_prices = [
        5 + product / 9 + region / 20 + rng.gauss(0, 0.1) for product, region in pairs
    ]

    design = np.zeros((len(pairs) + n_regions, n_products + n_regions))
    for row, (product, region) in enumerate(pairs):
        design[row, [product, n_products + region]] = 1
    design[len(pairs) :, n_products:] = np.eye(n_regions)
    effects = np.linalg.lstsq(design, log_prices + [0] * n_regions)[0][n_products:]

    rows = [
        shelf_price(
            "2026-01-05",
            math.exp(log_price) * factor,
            product_no=p,
            country_cd=f"{r:02}",
        )
        for (p, r), log_price in zip(pairs, log_prices, strict=True)
        for factor in (2, 0.5)
    ]
    prices = table(spark, "market_prices", rows + EDGE_CASE_PRICES)
    fitted = fit_price_levels(prices, stripe_rows=stripe_rows)
    levels = values(fitted.sort("country_cd"), "price_level")
    assert np.log(levels) == pytest.approx(effects, abs=1e-8)
    with pytest.raises(NotConvergedError):
        fit_price_levels(prices, max_iterations=2)


def test_clusters_recover_synthetic_patterns_at_any_price_level(spark):
    rng = random.Random(4)
    mondays = [day("2025-11-03") + datetime.timedelta(weeks=n) for n in range(6)]
    rows = [
        shelf_price(
            str(monday),
            (1 + product) * (2 if week == product % 6 else 1) * rng.uniform(99, 101),
            product_no=product,
        )
        for product in range(60)
        for week, monday in enumerate(mondays)
    ]
    patterns = cluster_products(table(spark, "market_prices", rows + EDGE_CASE_PRICES))
    members = values(patterns.members, "product_no", "cluster_id")
    assert len({(product % 6, cluster) for product, cluster in members}) == 6
    assert {cluster for _, cluster in members} == set(range(6))


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(100):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array([points[labels == n].mean(axis=0) for n in set(labels)])
    return distances.min(axis=1).sum()


def test_products_are_assigned_to_nearest_stored_centroid(spark, export, lake):
    members = (
        queries.cluster_price_patterns(spark, export, lake)
        .sort("product_no")
        .toPandas()
    )
    sql = """
    SELECT product_no, date_trunc('week', res_dt) AS week, avg(ln(price)) AS log_price
    FROM market_prices
    WHERE price > 0 AND res_dt IS NOT NULL AND product_no IS NOT NULL GROUP BY ALL
    """
    weekly = run_sql(sql, export).to_pandas().pivot(index="product_no", columns="week")
    profiles = weekly.sub(weekly.mean(axis=1), axis=0).fillna(0)
    centroids = profiles.groupby(members.cluster_id.to_numpy()).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

    assert members.week_count.tolist() == weekly.count(axis=1).tolist()
    assert members.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    reference_cost = min(k_means_cost(profiles.to_numpy(), seed) for seed in range(10))
    assert members.distance.sum() <= 1.5 * reference_cost
    stored = values(
        lake.read("cluster_profiles").sort("cluster_id", "week_start"), "log_deviation"
    )
    assert stored == pytest.approx(centroids.ravel())


@pytest.mark.parametrize("products", [0, 1, 3])
def test_clustering_handles_fewer_products_than_clusters(spark, products):
    rows = [
        shelf_price("2026-01-05", 10, product_no=product) for product in range(products)
    ]
    patterns = cluster_products(table(spark, "market_prices", rows + EDGE_CASE_PRICES))
    assert values(patterns.members, "distance") == [0] * products


def test_item_components_distinguish_codes_from_identical_names(spark):
    pairs = [
        ("1", "x"),
        ("2", "x"),
        ("2", "y"),
        ("3", "y"),
        ("4", "1"),
        ("5", ""),
        (None, "x"),
    ]
    rows = [{"item_cd": code, "item_nm": name} for code, name in pairs]
    components = find_item_components(
        [table(spark, "market_prices", rows), table(spark, "eco_prices", rows)]
    )
    assert sorted(values(components)) == [
        ("1", 1, "1", 3),
        ("2", 2, "1", 3),
        ("3", 1, "1", 3),
        ("4", 1, "4", 1),
    ]
