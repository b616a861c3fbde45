"""Model jobs over an export. Metrics and profiles are written to `lake` or to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.lake import Lake
from pricelake.models import direction, forecast, imputation
from pricelake.models.evaluation import report_errors
from pricelake.models.identities import find_item_components
from pricelake.models.patterns import cluster_products
from pricelake.models.price_levels import fit_price_levels
from pricelake.schemas import CLEANED_TABLES
from pricelake.sources.parquet import read_table, read_tables
from pricelake.sources.scratch import materialize


def forecast_region_prices(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Forecast each product's regional price for the latest week, training on earlier data."""
    prices = read_table(spark, data_dir, "market_prices")
    forecasts = forecast.forecast_after(prices, forecast.get_holdout_cutoff(prices))
    report_errors(
        lake or Lake.scratch(spark), "forecast", forecast.evaluate_forecasts(forecasts)
    )
    return forecasts


def impute_missing_prices(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Impute missing shelf prices, along with known prices held out for evaluation."""
    prices = read_table(spark, data_dir, "market_prices")
    estimates = materialize(imputation.estimate_blank_prices(prices), "estimates")
    errors = imputation.evaluate_imputation(estimates)
    report_errors(lake or Lake.scratch(spark), "imputation", errors)
    return estimates


def predict_price_direction(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Predict price direction probabilities for the latest snapshot, training on earlier ones."""
    predictions = direction.predict_latest_snapshot(
        read_table(spark, data_dir, "region_prices")
    )
    report_errors(
        lake or Lake.scratch(spark),
        "direction",
        direction.evaluate_direction_predictions(predictions),
    )
    return predictions.drop("baseline_chance")


def cluster_price_patterns(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Group products into up to six clusters by price movement, to cross-check the season list."""
    patterns = cluster_products(read_table(spark, data_dir, "market_prices"))
    (lake or Lake.scratch(spark)).table("cluster_profiles").overwrite(
        patterns.mean_profiles
    )
    return patterns.members


def regional_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's overall price level, controlling for its product mix."""
    return fit_price_levels(read_table(spark, data_dir, "market_prices"))


def link_item_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item codes that are linked by shared or changed names."""
    return find_item_components(read_tables(spark, data_dir, *CLEANED_TABLES))
