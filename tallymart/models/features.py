"""Feature expressions and ridge regression shared across models."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions import column

_NUM_ZIP_PREFIXES = 100_000


def assemble_vector(*features: Column | str) -> Column:
    """Assemble numeric and boolean columns into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*[F.zeroifnull(column(value).cast("double")) for value in features])
    )


def one_hot(value: Column, categories: Iterable) -> list[Column]:
    """Return one boolean indicator column per category."""
    return [value == category for category in categories]


def safe_log(value: Column | str, max_value: float) -> Column:
    """Return the natural log of ``value``, or null if it is null, non-positive or greater than ``max_value``."""
    value = column(value)
    return F.when((value > 0) & (value <= max_value), F.ln(value))


def zip_distance() -> Column:
    """Approximate seller-to-customer distance on a 0 to 1 scale, assuming zip prefixes are ordered geographically."""
    seller_zip = F.col("seller_zip_code_prefix")
    customer_zip = F.col("customer_zip_code_prefix")
    is_valid = seller_zip.between(1, _NUM_ZIP_PREFIXES) & customer_zip.between(
        1, _NUM_ZIP_PREFIXES
    )
    return F.when(is_valid, F.abs(seller_zip - customer_zip) / _NUM_ZIP_PREFIXES)


def fit_ridge(training_df: DataFrame) -> LinearRegressionModel | None:
    """Fit a closed-form ridge regression of ``label`` on ``features``, or return None if the input is empty."""
    if training_df.isEmpty():
        return None
    return LinearRegression(solver="normal", regParam=1e-3).fit(training_df)
