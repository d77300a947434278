"""Predict which orders will arrive after their estimated delivery date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.config import STATE_CODES
from tallymart.functions.times import SECONDS_PER_DAY, midnight, utc_date
from tallymart.marts.orders import is_late
from tallymart.models.features import fit_ridge, one_hot, assemble_vector, zip_distance
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize

# Smoothing strength: at this many orders, a seller's own mean and the global mean have equal weight.
_SELLER_PRIOR_ORDERS = 3
# With this scale factor, the logistic function approximates the standard normal CDF to within 0.01.
_LOGISTIC_SCALE = 1.702
# Shorter delivery times, including negative ones, are clipped to this minimum.
_MIN_DAYS = 1.0


def predict_late_deliveries(
    orders: DataFrame,
    accounts: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and score orders purchased on or after it.

    Log delivery time is regressed on route, seasonality and historical seller handling time.
    ``late_probability`` is the probability that delivery takes longer than promised. Regressing on the
    duration extracts more signal from each order than classifying a rare binary outcome would.
    """
    order_features = materialize(_build_duration_features(orders, accounts, cutoff))
    features = assemble_vector(
        *one_hot(F.col("customer_state"), STATE_CODES),
        *one_hot(F.col("month"), range(1, 13)),
        *(
            "crosses_states",
            "crossing_share",
            "distance",
            "slowest_seller",
            "average_seller",
            "allowed",
        ),
        F.isnull("distance"),
        F.ln("sellers"),
    )
    examples = materialize(
        order_features.join(
            _build_seller_features(order_features, items, sellers), "order_id", "left"
        ).select("order_id", "is_late", "allowed", "label", features.alias("features"))
    )
    model = fit_ridge(examples.filter(F.isnotnull("label")))
    scoring_df = examples.filter(F.isnull("label"))
    if model is None:
        return scoring_df.select(
            "order_id", "is_late", F.lit(0.5).alias("late_probability")
        )
    z_score = (F.col("allowed") - F.col("prediction")) / max(
        model.summary.rootMeanSquaredError, 0.01
    )
    # A null z-score means the estimated delivery date had already passed at purchase time.
    probability = F.coalesce(1 / (1 + F.exp(_LOGISTIC_SCALE * z_score)), F.lit(1.0))
    return model.transform(scoring_df).select(
        "order_id", "is_late", probability.alias("late_probability")
    )


def _build_duration_features(
    orders: DataFrame, accounts: DataFrame, cutoff: date
) -> DataFrame:
    """Select the training and scoring orders, with durations expressed as log days since purchase.

    ``allowed`` is the time to the end of the estimated delivery date. ``label`` (time to delivery) and
    ``handling`` (time to carrier handover) are populated only for training orders.
    """
    purchased_at = F.col("order_purchase_timestamp")
    delivered_at = F.col("order_delivered_customer_date")
    deadline = midnight(F.date_add(utc_date("order_estimated_delivery_date"), 1))
    should_score = purchased_at >= midnight(cutoff)
    is_training = ~should_score & (delivered_at < midnight(cutoff))

    def log_days_until(timestamp: Column | str) -> Column:
        return F.ln(
            (F.unix_seconds(timestamp) - F.unix_seconds(purchased_at)) / SECONDS_PER_DAY
        )

    eligible_orders = orders.filter(deadline.isNotNull() & (should_score | is_training))
    return skew_join(eligible_orders, accounts, "customer_id", "left").select(
        "order_id",
        "customer_state",
        "customer_zip_code_prefix",
        F.month(utc_date(purchased_at)).alias("month"),
        log_days_until(deadline).alias("allowed"),
        is_late().alias("is_late"),
        F.when(
            is_training,
            F.greatest(log_days_until(delivered_at), F.ln(F.lit(_MIN_DAYS))),
        ).alias("label"),
        F.when(is_training, log_days_until("order_delivered_carrier_date")).alias(
            "handling"
        ),
    )


def _build_seller_features(
    order_features: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build per-order seller features: distance, and handling time on other orders relative to the global mean."""
    mean_handling = order_features.agg(F.zeroifnull(F.avg("handling"))).first()[0]
    shipments = skew_join(
        items.select("order_id", "seller_id").dropna().distinct(),
        order_features,
        "order_id",
    )
    shipments = materialize(
        shipments.withColumn("delay", F.col("handling") - mean_handling)
    )
    seller_stats = shipments.groupBy("seller_id").agg(
        F.sum("delay").alias("delays"), F.count("delay").alias("handled")
    )
    # Leave-one-out encoding: exclude the order's own delay to prevent target leakage.
    other_order_count = F.col("handled") - F.isnotnull("delay").cast("int")
    smoothed_delay = (F.zeroifnull("delays") - F.zeroifnull("delay")) / (
        other_order_count + _SELLER_PRIOR_ORDERS
    )
    is_interstate = (F.col("seller_state") != F.col("customer_state")).cast("int")
    return (
        skew_join(
            shipments, seller_stats.join(sellers, "seller_id", "left"), "seller_id"
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("sellers"),
            F.max(is_interstate).alias("crosses_states"),
            F.avg(is_interstate).alias("crossing_share"),
            F.avg(zip_distance()).alias("distance"),
            F.max(smoothed_delay).alias("slowest_seller"),
            F.avg(smoothed_delay).alias("average_seller"),
        )
    )
