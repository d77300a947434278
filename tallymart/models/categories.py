"""Category prediction for products that cleaning drops because their category is missing."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import product_categories
from tallymart.models.features import safe_log, assemble_vector
from tallymart.operators.lineage import materialize
from tallymart.sources import schemas

_NUMERIC_FEATURES = [
    name for name, data_type in schemas.PRODUCTS.types.items() if data_type == "bigint"
]
_MAX_FEATURE_VALUE = 1e6


def suggest_categories(
    raw_products: DataFrame,
    products: DataFrame,
    holdout_prefixes: Sequence[str] = ("0", "1", "2"),
) -> DataFrame:
    """Predict product categories using Gaussian naive Bayes on log-transformed numeric features.

    Scores products with no known category, plus a holdout set whose ids start with a character in
    ``holdout_prefixes``. The remaining products form the training set. If it is empty, predictions are null.
    """
    product_features = raw_products.filter(F.isnotnull("product_id")).groupBy(
        "product_id"
    )
    product_features = product_features.agg(
        *[
            F.avg(safe_log(name, _MAX_FEATURE_VALUE)).alias(name)
            for name in _NUMERIC_FEATURES
        ]
    )
    examples = materialize(
        product_features.join(product_categories(products), "product_id", "left")
    )

    should_score = F.isnull("category") | F.left("product_id", F.lit(1)).isin(
        *holdout_prefixes
    )
    training_count, *means = (
        examples.filter(~should_score)
        .agg(F.count("*"), *map(F.avg, _NUMERIC_FEATURES))
        .first()
    )
    imputed = examples.withColumn(
        "features",
        assemble_vector(
            *[
                F.coalesce(name, F.lit(mean))
                for name, mean in zip(_NUMERIC_FEATURES, means)
            ]
        ),
    )
    predictions = imputed.filter(should_score)
    if training_count:
        stages = [
            StringIndexer(inputCol="category", outputCol="label"),
            NaiveBayes(modelType="gaussian"),
        ]
        model = Pipeline(stages=stages).fit(imputed.filter(~should_score))
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=model.stages[0].labels,
        )
        predictions = label_decoder.transform(model.transform(predictions))
    else:
        predictions = predictions.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    return predictions.select(
        "product_id", F.col("category").alias("known_category"), "predicted_category"
    )
