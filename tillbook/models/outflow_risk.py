"""Predict which wallets will have an outflow in the coming week and lose their unmoved status.

A logistic regression is trained on wallet snapshots from the start of several past weeks, labelled
by whether an outflow followed. Data from the prediction week onward is excluded to prevent leakage.
"""

import datetime
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    var_pop,
)

from tillbook.operators.history import is_outflow, aggregate_by_user_day
from tillbook.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

# Aggregates over a wallet's active days; ``age`` is the number of days before the week starts.
_FEATURES = {
    "outflows_28d": "sum(if(age BETWEEN 1 AND 28, outflows, 0))",
    "outflow_days_7d": "count_if(age BETWEEN 1 AND 7 AND outflows > 0)",
    "outflow_days_28d": "count_if(age BETWEEN 1 AND 28 AND outflows > 0)",
    "active_days_7d": "count_if(age BETWEEN 1 AND 7)",
    "active_days_28d": "count_if(age BETWEEN 1 AND 28)",
    "outflow_days_per_week": "7 * count_if(age > 0 AND outflows > 0) / greatest(max(age), 7)",
    "idle_days": "min(if(age > 0, age, NULL))",
}
# Round the weights so that floating-point summation order does not affect the probabilities.
_WEIGHT_DECIMALS = 6


def predict_outflows(
    feed: DataFrame, week_start: datetime.date, training_weeks: int = 3
) -> DataFrame:
    """Predict the week's outflow ``probability`` for each wallet seen before ``week_start``.

    ``had_outflow`` is the observed outcome, for weeks that the feed already covers.

    ``training_weeks`` limits the training set: each wallet contributes one example for each of that
    many weeks before ``week_start``. Features use the wallet's full history up to the example.
    """
    snapshots = materialize(
        _build_weekly_features(feed, week_start, training_weeks), "wallet-snapshots"
    )
    probability = _fit(snapshots.where(col("weeks_back") > 0))
    return snapshots.where(col("weeks_back") == 0).select(
        "user_id", probability.alias("probability"), "had_outflow"
    )


def report_quality(predictions: DataFrame) -> dict[str, float]:
    """Log and return the area under the ROC curve and the mean squared error.

    ``constant_error`` is the baseline error of the best constant prediction. Returns an empty dict
    unless both classes are present.
    """
    scored = predictions.select(
        "probability", col("had_outflow").cast("double").alias("label")
    )
    mse, baseline_mse = scored.agg(
        avg((col("probability") - col("label")) ** 2), var_pop("label")
    ).first()
    if not baseline_mse:
        log.warning("outflow risk cannot be judged on a week with a single outcome")
        return {}
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics = {
        "area_under_roc": evaluator.evaluate(scored),
        "squared_error": mse,
        "constant_error": baseline_mse,
    }
    log.info("outflow risk on the predicted week: %s", metrics)
    return metrics


def _build_weekly_features(
    feed: DataFrame, week_start: datetime.date, training_weeks: int
) -> DataFrame:
    """Build features and labels per wallet and ``weeks_back``, where 0 is the prediction week."""
    age = datediff(lit(week_start), "date") - 7 * col("weeks_back")
    return (
        aggregate_by_user_day(feed, count_if(is_outflow()).alias("outflows"))
        .withColumn("weeks_back", explode(sequence(lit(0), lit(training_weeks))))
        .withColumn("age", age)
        .groupBy("user_id", "weeks_back")
        .agg(
            *(
                expr(f"log1p({feature})").alias(name)
                for name, feature in _FEATURES.items()
            ),
            expr("bool_or(age BETWEEN -6 AND 0 AND outflows > 0)").alias("had_outflow"),
        )
        .where(isnotnull("idle_days"))
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return the outflow probability as an expression over the features."""
    num_examples, num_positives = train_df.agg(
        count("*"), count_if("had_outflow")
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(train_df)
    labelled = assembled.select(
        "features", col("had_outflow").cast("double").alias("label")
    )
    regression = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3)
    with cached(labelled):
        model = regression.fit(labelled)
    log_odds = lit(round(model.intercept, _WEIGHT_DECIMALS))
    for name, weight in zip(_FEATURES, model.coefficients, strict=True):
        log_odds += col(name) * round(float(weight), _WEIGHT_DECIMALS)
    return 1 / (1 + exp(-log_odds))
