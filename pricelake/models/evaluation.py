"""Holdout error metrics for comparing a model with its baseline."""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricelake.lake import Lake
from pricelake.sources.parquet import literal_table

log = logging.getLogger(__name__)


def absolute_log_error(estimate_col: str, actual_col: str = "actual_price") -> Column:
    """Return the absolute log ratio of two prices, a symmetric approximation of relative error."""
    return F.abs(F.log(estimate_col) - F.log(actual_col))


def compute_mean_errors(
    predictions: DataFrame, metric: str, model_error: Column, baseline_error: Column
) -> DataFrame:
    """Return one row with the mean model and baseline errors over rows with an actual value."""
    return predictions.agg(
        F.lit(metric).alias("metric"),
        F.count(model_error).alias("record_count"),
        F.avg(model_error).alias("model_error"),
        F.avg(baseline_error).alias("baseline_error"),
    )


def report_errors(lake: Lake, model_name: str, errors: DataFrame) -> Row:
    """Log a `compute_mean_errors` result and overwrite the model's row in `model_errors`."""
    table = lake.table("model_errors")
    report = errors.select(F.lit(model_name).alias("model"), "*").first()
    table.replace_partitions(literal_table(lake.spark, [report], table.schema))
    log.info("%s, %s on %d held-out rows: %s, against %s for the baseline", *report)
    return report
