"""Payment anomaly detection, to surface errors and fraud that fixed rules do not cover."""

import math
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import PAYMENT_RULES
from tallymart.functions.money import amount, cents
from tallymart.functions.statuses import is_mismatch
from tallymart.marts.totals import sum_owed_by_order, sum_paid_by_order
from tallymart.operators.lineage import materialize

# Expected values from the source system.
PAYMENT_TYPES = (
    "credit_card",
    "bank_slip",
    "instant_transfer",
    "debit_card",
    "voucher",
)
ORDER_STATUSES = (
    "created",
    "approved",
    "processing",
    "invoiced",
    "shipped",
    "delivered",
    "cancelled",
    "unavailable",
)


def score_payment_anomalies(
    orders: DataFrame, items: DataFrame, raw_payments: DataFrame
) -> DataFrame:
    """Return the anomaly score and top contributing feature for every order id that has payments.

    Uses a histogram-based outlier score (HBOS). Each feature is binned and contributes
    ``ln(max bin count / order's bin count)``, so an order in the most frequent bin of every feature scores 0.
    Raw payments are used because the duplicates and refunds that cleaning drops are useful anomaly signals.
    """
    features = _binned_features()
    binned = materialize(
        _aggregate_payment_stats(raw_payments)
        .join(sum_owed_by_order(items), "order_id", "left")
        .join(orders, "order_id", "left")
        .select(
            "order_id",
            "payment_count",
            amount("owed_cents").alias("items_total"),
            amount("paid_cents").alias("payments_total"),
            *[
                F.coalesce(value.cast("string"), F.lit("none")).alias(feature)
                for feature, value in features.items()
            ],
        )
    )
    histograms = defaultdict(dict)
    bins = binned.unpivot([], list(features), "trait", "bin")
    for feature, bin_label, count in bins.groupBy("trait", "bin").count().collect():
        histograms[feature][bin_label] = count
    return binned.withColumns(
        {
            feature: _feature_anomaly_score(feature, histograms[feature])
            for feature in features
        }
    ).select(
        "order_id",
        "payment_count",
        "items_total",
        "payments_total",
        sum(map(F.col, features)).alias("anomaly_score"),
        _top_anomaly_feature(features).alias("main_reason"),
    )


def _aggregate_payment_stats(raw_payments: DataFrame) -> DataFrame:
    value = cents("payment_value")
    installments = F.col("payment_installments")
    return sum_paid_by_order(
        PAYMENT_RULES.typed(raw_payments),
        F.count("*").alias("payment_count"),
        F.max("payment_sequential").alias("last_number"),
        F.count_if(value > 0).alias("positive"),
        F.count_if(F.col("payment_type").isin(*PAYMENT_TYPES)).alias("typed"),
        F.count_if(installments >= 1).alias("with_term"),
        F.min(F.when((value > 0) & (installments > 1), value / installments)).alias(
            "least_installment"
        ),
    )


def _binned_features() -> dict[str, Column]:
    """Return the binning expression for each feature.

    Each has a few fixed bins, or one per power of two in the 64-bit range, which keeps the histograms small.
    """
    count = F.col("payment_count")
    paid = F.col("paid_cents")
    owed = F.col("owed_cents")
    log_ratio_bin = F.floor(F.log2(F.try_divide(paid, owed))) + 0.5
    return {
        "paid_vs_owed": F.when(~is_mismatch(owed, paid), 0).otherwise(log_ratio_bin),
        "amount_paid": F.floor(F.log2(paid)),
        "number_of_payments": F.ceil(F.log2(count)),
        "payment_numbering": F.signum(F.col("last_number").cast("double") - count),
        "nonpositive_payment": F.col("positive") < count,
        "unknown_payment_type": F.col("typed") < count,
        "missing_installments": F.col("with_term") < count,
        "tiny_installments": F.least(F.floor(F.log10("least_installment")), F.lit(3)),
        "paid_order_status": F.when(
            F.col("order_status").isin(*ORDER_STATUSES), F.col("order_status")
        ),
    }


def _feature_anomaly_score(feature: str, histogram: dict[str, int]) -> Column:
    """Score one feature as the log ratio of its largest bin count to the count of the order's bin."""
    max_count = max(histogram.values(), default=1)
    bin_scores = [math.log(max_count / count) for count in histogram.values()]
    return F.map_from_arrays(F.lit(list(histogram)), F.lit(bin_scores)).cast(
        "map<string, double>"
    )[F.col(feature)]


def _top_anomaly_feature(features: Iterable[str]) -> Column:
    """Return the name of the highest-scoring feature, or null if no score is positive."""
    top_feature = F.greatest(
        *[
            F.struct(F.col(name).alias("surprise"), F.lit(name).alias("trait"))
            for name in features
        ]
    )
    return F.when(top_feature["surprise"] > 0, top_feature["trait"])
