"""Freight imputation for items whose missing freight value breaks reconciliation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import midnight
from tallymart.models.features import fit_ridge, safe_log, assemble_vector, zip_distance
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize

_ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "freight_value",
)
_MAX_GRAMS = 1e6
_MAX_CUBIC_CM = 1e8


def estimate_freight(
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Estimate freight for items where it is missing, plus a holdout set due to ship on or after ``cutoff``.

    A regression of log freight on size and distance is trained on all other items. The log transform makes
    multiplicative shipping rates additive and yields a median estimate, which is robust to outliers.
    """
    product_sizes = products.groupBy("product_id").agg(
        F.avg(safe_log("product_weight_g", _MAX_GRAMS)).alias("weight"),
        F.avg(safe_log("product_dimension_cm3", _MAX_CUBIC_CM)).alias("volume"),
    )
    enriched = skew_join(
        items, skew_join(orders, accounts, "customer_id"), "order_id", "left"
    )
    enriched = skew_join(
        skew_join(enriched, product_sizes, "product_id", "left"),
        sellers,
        "seller_id",
        "left",
    )

    weight = F.col("weight")
    volume = F.col("volume")
    distance = zip_distance()
    features = assemble_vector(
        *(weight, weight * weight, weight.isNull()),
        *(volume, volume * volume, volume.isNull()),
        *(distance, distance * distance, distance.isNull()),
        F.col("seller_state") != F.col("customer_state"),
    )
    should_score = F.isnull("freight_value") | (
        F.col("shipping_limit_date") >= midnight(cutoff)
    )
    label = F.when(should_score, None).otherwise(
        F.log1p(F.greatest("freight_value", F.lit(0)))
    )
    examples = materialize(
        enriched.select(
            *_ITEM_COLUMNS, label.alias("label"), features.alias("features")
        )
    )

    model = fit_ridge(examples.filter(F.isnotnull("label")))
    scoring_df = examples.filter(F.isnull("label"))
    predictions = (
        model.transform(scoring_df)
        if model
        else scoring_df.withColumn("prediction", F.lit(0.0))
    )
    estimate = F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), 2)
    return predictions.select(*_ITEM_COLUMNS, estimate.alias("estimated_freight"))
