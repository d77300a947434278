"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymart.functions.money import cents
from tallymart.functions.times import utc_date
from tallymart.operators.lineage import materialize
from tallymart.operators.sliced_window import SlicedWindow


def rfm_scores(summary: DataFrame, run_date: date, n_quantiles: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``n_quantiles`` to each customer with a non-null last order date.

    A score is the customer's quantile, based on how many customers rank strictly lower, so ties
    get equal scores. The few score thresholds are computed exactly from a histogram, which avoids
    sorting the customer rows.
    """
    customers = materialize(
        summary.filter(F.isnotnull("last_order_date")).select(
            "customer_id",
            "customer_unique_id",
            F.datediff(F.lit(run_date), utc_date("last_order_date")).alias(
                "recency_days"
            ),
            "total_orders",
            "total_lifetime_value",
        )
    )
    # One integer metric per score, where higher is better.
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": cents("total_lifetime_value"),
    }
    scores = dict.fromkeys(metrics, F.lit(1))
    for score_name, quantile, threshold in _score_thresholds(
        customers, metrics, n_quantiles
    ):
        scores[score_name] = F.when(
            metrics[score_name] >= threshold, quantile
        ).otherwise(scores[score_name])
    return customers.withColumns(scores)


def _score_thresholds(
    customers: DataFrame, metrics: dict[str, Column], n_quantiles: int
) -> list[Row]:
    """Return the minimum metric value in each quantile of each score, lowest quantile first."""
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    histogram = metric_values.groupBy("score", "merit").count()
    rank_window = SlicedWindow(["score"], ["merit"])
    ranked = rank_window.with_sums(rank_window.slice(histogram), count=F.col("count"))
    quantile = F.expr(f"{n_quantiles} * (running_count - count) div total_count + 1")
    return sorted(ranked.groupBy("score", quantile).agg(F.min("merit")).collect())
