"""Cluster wallets by active days, mean transaction amount and share of outflows."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from tillbook.functions.money import Money
from tillbook.functions.nonfinite import is_finite, to_stand_in
from tillbook.operators.history import is_outflow
from tillbook.sources.scratch import materialize


def segment_wallets(feed: DataFrame, num_segments: int = 4, seed: int = 0) -> DataFrame:
    """Return each wallet's usage metrics and k-means ``segment``, ignoring non-finite amounts."""
    row_count = count("*")
    usage = materialize(
        feed.where(is_finite("amount"))
        .groupBy("user_id")
        .agg(
            count_distinct("event_date").alias("active_days"),
            (Money.of("abs(amount)").sum().double() / row_count).alias("mean_amount"),
            (count_if(is_outflow()) / row_count).alias("outflow_share"),
        ),
        "wallet-usage",
    )
    mean_amount = to_stand_in(col("mean_amount"))
    features = [log1p("active_days"), log1p(mean_amount), col("outflow_share")]
    stddevs = usage.agg(*map(stddev_pop, features)).first()
    scaled = [
        feature / stddev
        for feature, stddev in zip(features, stddevs, strict=True)
        if stddev
    ]
    if not scaled:
        return usage.withColumn("segment", lit(0))
    features_df = usage.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
