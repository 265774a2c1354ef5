"""K-means customer segmentation on recency, frequency and monetary value (RFM), plus the share of buy trades."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_between
from tallyhouse.functions.numbers import LOG_BOUND, clamp
from tallyhouse.plans.curated import has_status, latest_date
from tallyhouse.plans.ledger import is_buy
from tallyhouse.schema import APPROVED
from tallyhouse.session import checkpoint, parallel_map

FEATURES = ("log_trades", "log_amount", "log_idle", "buy_share")


def build_customer_features(curated: DataFrame) -> DataFrame:
    """Compute the FEATURES for every customer with an approved trade."""
    customer_stats = checkpoint(
        curated.filter(has_status(APPROVED))
        .groupBy("customer_id")
        .agg(
            F.log(F.count("*")).alias("log_trades"),
            F.log(F.avg("transaction_amount")).alias("log_amount"),
            F.avg(is_buy().cast("double")).alias("buy_share"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    recency_days = days_between("last_date", latest_date(customer_stats, "last_date"))
    return customer_stats.withColumn("log_idle", F.log1p(recency_days)).select(
        "customer_id", *FEATURES
    )


def customer_segments(
    curated: DataFrame, num_segments: int = 5, num_runs: int = 3, max_passes: int = 500
) -> DataFrame:
    """Return the unscaled features with a zero-based `segment` from the lowest-cost k-means run that converged.

    Raises RuntimeError if no run converges in fewer than `max_passes` iterations.
    """
    features = build_customer_features(curated)
    clamped = [clamp(F.col(name), -LOG_BOUND, LOG_BOUND) for name in FEATURES]
    stddevs = features.select(*map(F.stddev_pop, clamped)).first()
    scaled = [feature / stddev for feature, stddev in zip(clamped, stddevs) if stddev]
    if not scaled:
        return features.withColumn("segment", F.lit(0))

    vectors = checkpoint(
        features.withColumn("features", array_to_vector(F.array(*scaled)))
    )
    kmeans = KMeans(
        k=num_segments, maxIter=max_passes, tol=0.01, predictionCol="segment"
    )
    estimators = [kmeans.copy({kmeans.seed: seed}) for seed in range(num_runs)]
    models = parallel_map(
        curated.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    converged = [model for model in models if model.summary.numIter < max_passes]
    if not converged:
        raise RuntimeError(f"The segments did not converge in {max_passes} passes")
    return (
        min(converged, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
