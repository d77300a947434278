"""Customer churn prediction and segmentation."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.config import INACTIVE_AFTER_DAYS
from tallymart.functions.times import utc_date
from tallymart.models.features import assemble_vector
from tallymart.operators.lineage import materialize

_LOOKBACK_WINDOWS_DAYS = (30, 90, 180, 365)


def predict_inactivity(
    orders: DataFrame, cutoff: date, horizon_days: int = INACTIVE_AFTER_DAYS
) -> DataFrame:
    """Predict the probability that each customer places no order in the ``horizon_days`` starting at ``cutoff``.

    A logistic regression is trained on examples from one horizon earlier, so no data on or after
    ``cutoff`` leaks into the predictions. The result also includes the actual outcome.
    """
    purchases = orders.select(
        "customer_id", utc_date("order_purchase_timestamp").alias("day")
    ).dropna()
    as_of_dates = F.explode(F.lit([cutoff - timedelta(days=horizon_days), cutoff]))
    examples = materialize(
        _build_features_and_labels(
            purchases.withColumn("as_of", as_of_dates), horizon_days
        )
    )
    training_df = examples.filter(F.col("as_of") < cutoff)
    scoring_df = examples.filter(F.col("as_of") == cutoff)
    if training_df.select("went_inactive").distinct().count() < 2:
        probability = F.lit(0.5)
    else:
        labelled_df = training_df.withColumn(
            "label", F.col("went_inactive").cast("double")
        )
        scoring_df = (
            LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4)
            .fit(labelled_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return scoring_df.select(
        "customer_id",
        "prior_orders",
        "went_inactive",
        probability.alias("inactive_probability"),
    )


def _build_features_and_labels(purchases: DataFrame, horizon_days: int) -> DataFrame:
    """Build features from prior purchases and an inactivity label for each customer and ``as_of`` date."""
    days_after = F.datediff("day", "as_of")
    days_ago = F.when(days_after < 0, -days_after)
    order_count = F.count(days_ago)
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    features = assemble_vector(
        *map(F.ln, (order_count, recency, tenure)),
        *[
            F.log1p(F.count_if(days_ago <= window_days))
            for window_days in _LOOKBACK_WINDOWS_DAYS
        ],
        order_count == 1,
        # Expected number of orders since the last purchase, at the customer's historical order rate.
        F.log1p(recency * (order_count - 1) / tenure),
    )
    examples = purchases.groupBy("customer_id", "as_of").agg(
        order_count.alias("prior_orders"),
        (F.count_if(days_after.between(0, horizon_days - 1)) == 0).alias(
            "went_inactive"
        ),
        features.alias("features"),
    )
    return examples.filter(F.col("prior_orders") > 0)


def cluster_customers(
    summary: DataFrame, run_date: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Segment customers using k-means on standardised log recency, frequency and monetary value (RFM).

    Customers with no last order date are excluded.
    """
    rfm_features = {
        "recency_z": F.greatest(
            F.datediff(F.lit(run_date), utc_date("last_order_date")), F.lit(0)
        ),
        "frequency_z": F.col("total_orders"),
        "value_z": F.col("total_lifetime_value"),
    }
    log_features = materialize(
        summary.filter(F.isnotnull("last_order_date")).select(
            "customer_id",
            "customer_unique_id",
            *[F.log1p(value).alias(name) for name, value in rfm_features.items()],
        )
    )
    if log_features.isEmpty():
        return log_features.withColumn("segment", F.lit(0))
    scaled_df = _standardise_columns(log_features, list(rfm_features)).withColumn(
        "features", assemble_vector(*rfm_features)
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(scaled_df)
    return model.transform(scaled_df).drop("features")


def _standardise_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Scale each column to mean 0 and standard deviation 1. Constant columns become 0."""
    # Floating-point error can give a constant column a tiny nonzero stddev, so compare min and max instead.
    stats = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in columns
    ]
    for name, (mean, stddev) in zip(columns, df.agg(*stats).first(), strict=True):
        df = df.withColumn(
            name, (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        )
    return df
