"""Weekly demand forecasting by product category."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import product_categories
from tallymart.functions.times import utc_week
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize

# Half-life of the exponential decay used to downweight older weeks.
_HALF_LIFE_WEEKS = 26
_FIT_ITERATIONS = 50


def forecast_demand(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: date,
    weeks: int = 8,
) -> DataFrame:
    """Return forecast and actual units per category for ``weeks`` weeks from ``start``, which must be a Monday.

    The forecast is top-down: the overall trend is allocated by category share. Both are estimated from the full
    history with exponentially decaying weights. Per-category weekly sales are too noisy to fit separate trends.
    """
    if start.weekday():
        raise ValueError(f"{start} is not a Monday")
    week_offset = (
        F.datediff(utc_week("order_purchase_timestamp"), F.lit(start)) / 7
    ).cast("int")
    order_weeks = orders.select("order_id", week_offset.alias("week")).filter(
        F.col("week") < weeks
    )
    by_product = (
        skew_join(items, order_weeks, "order_id").groupBy("product_id", "week").count()
    )
    weekly_units = materialize(
        by_product.join(product_categories(products), "product_id")
        .groupBy("category", "week")
        .agg(F.sum("count").alias("units"))
    )

    history = weekly_units.filter(F.col("week") < 0)
    totals = dict(history.groupBy("week").sum("units").collect())
    intercept, slope = _fit_robust_trend(totals)
    latest_week = max(totals, default=0)
    weighted_units = F.sum(
        F.col("units") * F.pow(0.5, (latest_week - F.col("week")) / _HALF_LIFE_WEEKS)
    )
    weighted_total = sum(
        units * 0.5 ** ((latest_week - week) / _HALF_LIFE_WEEKS)
        for week, units in totals.items()
    )
    shares = history.groupBy("category").agg(
        (weighted_units / max(weighted_total, 1)).alias("share")
    )
    return (
        shares.withColumn("week", F.explode(F.lit(list(range(weeks)))))
        .join(weekly_units, ["category", "week"], "left")
        .select(
            "category",
            F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
            F.zeroifnull("units").alias("actual_units"),
            (
                F.col("share")
                * F.greatest(intercept + slope * F.col("week"), F.lit(0.0))
            ).alias("forecast_units"),
        )
    )


def _fit_robust_trend(units_by_week: dict[int, int]) -> tuple[float, float]:
    """Return the intercept and slope that minimise weighted absolute error.

    The fit uses iteratively reweighted least squares and is robust to outliers such as promotions and bulk orders.
    Weeks are negative offsets from week 0, and missing weeks are filled with 0 units.
    """
    weeks = np.arange(min(units_by_week, default=-1), 0)
    units = np.array([units_by_week.get(week, 0) for week in weeks], float)
    if len(weeks) == 1:
        return float(units[0]), 0.0
    decay_weights = 0.5 ** (-weeks / _HALF_LIFE_WEEKS)
    abs_residuals = np.ones(len(weeks))
    for _ in range(_FIT_ITERATIONS):
        slope, intercept = np.polyfit(
            weeks, units, 1, w=np.sqrt(decay_weights / abs_residuals)
        )
        abs_residuals = np.maximum(np.abs(units - intercept - slope * weeks), 1e-3)
    return float(intercept), float(slope)
