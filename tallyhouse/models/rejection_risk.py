"""Logistic regression that predicts transaction rejection from trade features and customer history."""

from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import bounded_log
from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.plans.curated import has_status, latest_date
from tallyhouse.plans.ledger import is_buy
from tallyhouse.schema import PENDING, REJECTED
from tallyhouse.session import checkpoint
from tallyhouse.sources.folders import write_table
from tallyhouse.sources.versioned import VersionedFolder

HOLDOUT_MONTHS = 3
FOLDS = 5
# Number of pseudo-observations used to smooth each customer's rejection rate towards the overall rate.
PRIOR_DECISIONS = 6


class RiskModel(NamedTuple):
    """A fitted regression and each known customer's `propensity` (rejection log-odds relative to the base rate)."""

    regression: LogisticRegressionModel
    customers: DataFrame

    @classmethod
    def train(cls, history: DataFrame) -> Self:
        """Fit the model on the approved and rejected transactions in `history`.

        Customer propensity is computed out-of-fold during training to prevent target leakage, so a row's
        own label is excluded from its customer's rejection counts.
        """
        labeled = history.filter(~has_status(PENDING)).withColumns(
            {
                "label": has_status(REJECTED).cast("double"),
                "fold": F.pmod(F.hash("transaction_id"), FOLDS),
            }
        )
        fold_counts = checkpoint(
            labeled.groupBy("customer_id", "fold").agg(
                F.count("*").alias("decided"), F.sum("label").alias("rejected")
            )
        )
        base_rate = fold_counts.select(
            (F.zeroifnull(F.sum("rejected")) + 1) / (F.zeroifnull(F.sum("decided")) + 2)
        ).first()[0]

        out_of_fold_counts = (
            F.sum(name).over(Window.partitionBy("customer_id")) - F.col(name)
            for name in ("rejected", "decided")
        )
        propensities = fold_counts.select(
            "customer_id", "fold", _propensity(*out_of_fold_counts, base_rate)
        )
        examples = salted_lookup_join(
            labeled, propensities, ["customer_id", "fold"], spread_by="transaction_id"
        )
        regression = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
            _build_training_vectors(examples)
        )
        customers = fold_counts.groupBy("customer_id").agg(
            _propensity(F.sum("rejected"), F.sum("decided"), base_rate)
        )
        return cls(regression, customers)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model that `train_and_score` published to `folder`."""
        path = VersionedFolder(spark, folder).latest_path()
        return cls(
            LogisticRegressionModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/customers"),
        )

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        self.customers.write.parquet(f"{path}/customers")

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add the rejection probability as `risk`. Unseen customers get a propensity of 0 (the base rate)."""
        enriched = salted_lookup_join(
            transactions, self.customers, ["customer_id"], spread_by="transaction_id"
        )
        scored = self.regression.transform(
            enriched.withColumn(
                "features", array_to_vector(F.array(*_feature_columns()))
            )
        )
        return scored.select(
            *transactions.columns,
            vector_to_array(F.col("probability"))[1].alias("risk"),
        )


def train_and_score(
    curated: DataFrame, folder: str, holdout_months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Train on pre-holdout data, score the holdout, and publish the model, `scores` and `quality` as one version."""
    is_holdout = F.col("transaction_date") >= F.add_months(
        latest_date(curated), -holdout_months
    )
    model = RiskModel.train(curated.filter(~is_holdout))
    scores = model.score(curated.filter(is_holdout)).select(
        "transaction_id", "transaction_status", "risk"
    )

    output = VersionedFolder(curated.sparkSession, folder)
    version = output.next_version()
    with output.adding(version) as staging_path:
        model.save(staging_path)
        evaluate_scores(write_table(scores, f"{staging_path}/scores")).write.parquet(
            f"{staging_path}/quality"
        )
    return curated.sparkSession.read.schema(scores.schema).parquet(
        f"{output.path(version)}/scores"
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of ROC AUC and calibration metrics for the non-pending scored transactions."""
    labeled = scores.filter(~has_status(PENDING)).withColumn(
        "label", has_status(REJECTED).cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labeled)
    return labeled.agg(
        F.count("*").alias("decided"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg("risk").alias("mean_risk"),
        F.avg("label").alias("rejected_share"),
        F.avg(F.pow(F.col("risk") - F.col("label"), 2)).alias("brier_score"),
    )


def _propensity(num_rejected: Column, num_decided: Column, base_rate: float) -> Column:
    odds = (num_rejected + PRIOR_DECISIONS * base_rate) / (
        num_decided - num_rejected + PRIOR_DECISIONS * (1 - base_rate)
    )
    return F.log(odds * (1 - base_rate) / base_rate).alias("propensity")


def _feature_columns() -> list[Column]:
    is_weekend = F.weekday("transaction_date") >= 5
    flags = (flag.cast("double") for flag in (is_weekend, is_buy()))
    return [
        F.zeroifnull("propensity"),
        bounded_log("transaction_amount"),
        bounded_log("qtty"),
        *flags,
    ]


def _build_training_vectors(examples: DataFrame) -> DataFrame:
    """Build feature vectors, adding one all-zero row per class as a Laplace prior so an empty history can be fit."""
    features = _feature_columns()
    prior_examples = examples.sparkSession.range(0, 2, numPartitions=1).select(
        F.lit([0.0] * len(features)), "id"
    )
    training_data = examples.select(
        F.array(*features).alias("features"), "label"
    ).union(prior_examples)
    return checkpoint(
        training_data.withColumn("features", array_to_vector(F.col("features")))
    )
