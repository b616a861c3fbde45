"""Predict whether a regional price falls, rises or stays unchanged in the next snapshot.

Fits one multinomial logistic regression over all series. Features use only strictly earlier
snapshots, so the latest snapshot can serve as a test set without data leakage.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.domain import DIRECTION_DOWN, DIRECTION_UNCHANGED, DIRECTION_UP
from pricelake.functions.numbers import clip
from pricelake.models.evaluation import compute_mean_errors
from pricelake.operators.frames import join_groups, not_null
from pricelake.sources.scratch import materialize
from pricelake.trends.series import REGION_SERIES

log = logging.getLogger(__name__)

# Probability column for each direction. A direction's code is also its index in this mapping.
PROBABILITY_COLUMNS = {
    DIRECTION_DOWN: "p_fall",
    DIRECTION_UP: "p_rise",
    DIRECTION_UNCHANGED: "p_level",
}

# Larger log differences are treated as data entry errors rather than price changes.
_MAX_MOVE = 0.1

# Weight of the uniform distribution mixed into each prediction to keep probabilities above zero.
_SMOOTHING = 0.003


def _build_examples(region_prices: DataFrame) -> DataFrame:
    has_key_and_label = not_null(*REGION_SERIES) & F.col("direction_tp").isin(
        *PROBABILITY_COLUMNS
    )
    return (
        region_prices.filter(has_key_and_label)
        .groupBy("dt", *REGION_SERIES)
        .agg(
            F.min("direction_tp").alias("actual_tp"),
            F.avg(F.log("base_pr")).alias("log_price"),
        )
    )


def _add_features(examples: DataFrame) -> DataFrame:
    """Add features for recent series and product direction, and for relative price momentum.

    Momentum is only measured relative to the product's mean across regions. Snapshots are unevenly
    spaced, so the size of a product-wide change would not be comparable across holiday gaps.
    """
    series_window = Window.partitionBy(*REGION_SERIES).orderBy("dt")

    def trailing_mean(num_snapshots: int, value: Column) -> Column:
        return F.avg(value).over(series_window.rowsBetween(-num_snapshots, -1))

    direction = F.col("actual_tp")
    log_price = F.col("log_price")
    sign = (
        F.when(direction == DIRECTION_UP, 1.0)
        .when(direction == DIRECTION_DOWN, -1.0)
        .otherwise(0.0)
    )
    prev_unchanged = trailing_mean(
        1, (direction == DIRECTION_UNCHANGED).cast("double")
    ) - 1 / len(PROBABILITY_COLUMNS)
    sign_cols = {f"sign_{n}": trailing_mean(n, sign) for n in (1, 5)}
    momentum_cols = {
        f"lead_{n}": clip(
            trailing_mean(1, log_price) - trailing_mean(n, log_price), _MAX_MOVE
        )
        for n in (3, 10)
    }
    with_lags = examples.withColumns(
        {**sign_cols, **momentum_cols, "held": prev_unchanged}
    )
    product_keys = ["dt", "product_no"]
    means = with_lags.groupBy(product_keys).agg(
        *[F.avg(n).alias(f"all_{n}") for n in sign_cols | momentum_cols]
    )
    features = [
        F.col("held"),
        *[F.col(column) for name in sign_cols for column in (name, f"all_{name}")],
        *[F.col(name) - F.col(f"all_{name}") for name in momentum_cols],
    ]
    feature_array = F.array(*map(F.zeroifnull, features)).alias("features")
    return join_groups(with_lags, means, product_keys).select(
        "dt", *REGION_SERIES, "actual_tp", feature_array
    )


def _fit_class_probabilities(history: DataFrame, observed_classes: list[str]) -> Column:
    """Fit a model on the observed classes and return an array of all three class probabilities.

    The softmax is built as a column expression from the coefficients, because a fitted two-class
    model references its SparkSession and cannot always be serialized to the executors.
    """
    label = F.array_position(F.lit(observed_classes), F.col("actual_tp")) - 1
    train_df = history.select(
        array_to_vector("features").alias("features"), label.alias("label")
    )
    regression = LogisticRegression(
        family="multinomial", regParam=0.002, tol=1e-5, maxIter=50
    )
    model = regression.fit(train_df)
    coefficients = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    exp_logits = dict.fromkeys(PROBABILITY_COLUMNS, F.lit(0.0))
    for code, weights, intercept in zip(
        observed_classes, coefficients.tolist(), intercepts.tolist(), strict=True
    ):
        terms = (
            weight * F.col("features")[index] for index, weight in enumerate(weights)
        )
        exp_logits[code] = F.exp(sum(terms, intercept))
    return F.array(
        *(exp_logit / sum(exp_logits.values()) for exp_logit in exp_logits.values())
    )


def predict_latest_snapshot(region_prices: DataFrame) -> DataFrame:
    """Train on earlier snapshots and predict class probabilities for each row of the latest one.

    `baseline_chance` is the prior of the actual direction in the training data. The model is fitted
    on the classes present there; a missing class gets the minimum smoothed probability. With fewer
    than two classes, no model is fitted and predictions fall back to the class priors.
    """
    examples = materialize(_add_features(_build_examples(region_prices)), "cases")
    snapshot_counts = examples.groupBy("dt", "actual_tp").count().collect()
    latest_dt = max((dt for dt, _, _ in snapshot_counts), default=0)
    class_counts = [
        sum(n for dt, tp, n in snapshot_counts if dt < latest_dt and tp == code)
        for code in PROBABILITY_COLUMNS
    ]

    label = F.col("actual_tp").cast("int")
    uniform_prob = 1 / len(PROBABILITY_COLUMNS)
    scoring_df = examples.filter(F.col("dt") == latest_dt)
    priors = F.lit(
        [
            count / sum(class_counts) if any(class_counts) else uniform_prob
            for count in class_counts
        ]
    )
    observed_classes = [
        code
        for code, count in zip(PROBABILITY_COLUMNS, class_counts, strict=True)
        if count
    ]
    if len(observed_classes) < 2:
        log.warning(
            "The earlier snapshots show %d directions; predicting their shares",
            len(observed_classes),
        )
        probabilities = priors
    else:
        probabilities = _fit_class_probabilities(
            examples.filter(F.col("dt") < latest_dt), observed_classes
        )
    return scoring_df.select(
        *("dt", "country_cd", "product_no", "actual_tp"),
        *[
            (
                (1 - _SMOOTHING) * probabilities[int(code)] + _SMOOTHING * uniform_prob
            ).alias(name)
            for code, name in PROBABILITY_COLUMNS.items()
        ],
        priors[label].alias("baseline_chance"),
    )


def evaluate_direction_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the log loss of the predictions and of a class-prior baseline."""
    actual_class_prob = F.array(*PROBABILITY_COLUMNS.values())[
        F.col("actual_tp").cast("int")
    ]
    return compute_mean_errors(
        predictions, "log loss", -F.log(actual_class_prob), -F.log("baseline_chance")
    )
