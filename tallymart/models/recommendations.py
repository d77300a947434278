"""Product recommendations for each customer, based on association rules and popularity."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.times import midnight
from tallymart.operators.frames import union_all
from tallymart.operators.grouping import apply_per_key
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize
from tallymart.operators.sliced_window import SlicedWindow

# Rule thresholds: support is a customer count, confidence a fraction of the antecedent product's buyers.
_MIN_SUPPORT, _MIN_CONFIDENCE = 2, 0.02
# Smoothing term added to the buyer count, so rules for rare products do not get inflated confidence.
_PRIOR_BUYERS = 10
# Purchases per block when generating product pairs. Affects the query plan, not the resulting rules.
_HISTORY_BLOCK_SIZE = 1_000
# Approximate purchase count above which a customer is a hot key, with candidates spread across tasks.
_BIG_BUYER = 5_000


def recommend_products(
    orders: DataFrame,
    items: DataFrame,
    cutoff: date,
    top: int = 10,
    context_steps: int = 4,
) -> DataFrame:
    """Return the ``top`` products each customer has not yet bought, based on purchases before ``cutoff``.

    A product's score is its rule confidence averaged over the customer's purchased products, plus its
    share of all purchases. Where no rule applies, the ranking therefore falls back to best sellers.

    Two products co-occur if a customer first bought them at most ``context_steps`` purchases apart.
    Timestamp ties are broken by a hash that varies by customer.
    """
    past_orders = orders.filter(
        F.isnotnull("customer_id")
        & (F.col("order_purchase_timestamp") < midnight(cutoff))
    )
    bought = materialize(
        skew_join(items.filter(F.isnotnull("product_id")), past_orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_purchase_timestamp").alias("first_bought"))
    )
    catalog = materialize(_rank_by_popularity(bought))
    customers = materialize(
        bought.groupBy("customer_id").agg(F.count("*").alias("owned"))
    )
    history = skew_join(
        skew_join(bought, customers, "customer_id"), catalog, "product_id"
    )
    history = materialize(history.drop("product_id"))

    # The minimum confidence bounds the number of rules per product, so they can be joined to purchases as one array.
    shares = catalog.select("rank", "share")
    rules = skew_join(
        mine_association_rules(history, context_steps),
        shares.toDF("consequent", "share"),
        "consequent",
    )
    rule_lists = rules.groupBy("rank").agg(
        F.collect_list(_candidate_struct("consequent", F.col("confidence"))).alias(
            "offers"
        )
    )
    rule_offers = skew_join(
        history.select("customer_id", "owned", "rank"), rule_lists, "rank", "left"
    )
    offers = union_all(
        [rule_offers, _get_best_seller_candidates(customers, history, shares, top)]
    )
    top_offers = apply_per_key(
        offers,
        "customer_id",
        partial(_select_top_candidates, top=top),
        _BIG_BUYER,
        sized_by=history,
    )
    return skew_join(top_offers, catalog, "rank").select(
        "customer_id", "position", "product_id"
    )


def _candidate_struct(rank_col: str, confidence: Column) -> Column:
    # Sum confidences as decimals: floating-point sums depend on order and could break ties nondeterministically.
    return F.struct(
        F.col(rank_col).alias("rank"),
        "share",
        confidence.cast("decimal(8, 7)").alias("confidence"),
    )


def _select_top_candidates(offers: DataFrame, top: int) -> DataFrame:
    """Return each customer's ``top`` candidates with their ``position``, excluding products already purchased."""
    # Append the purchased product with a null share, which marks it for exclusion.
    all_offers = F.array_append(
        F.coalesce("offers", F.array()), _candidate_struct("rank", F.lit(None))
    )
    exploded = offers.withColumn("share", F.lit(None).cast("double")).select(
        "customer_id", "owned", F.inline(all_offers)
    )
    affinity = F.sum("confidence").cast("double") / F.max("owned")
    candidates = (
        exploded.groupBy("customer_id", "rank")
        .agg(
            (F.zeroifnull(affinity) + F.max("share")).alias("score"),
            F.every(F.isnotnull("share")).alias("is_new"),
        )
        .filter("is_new")
    )
    # Spark applies the limit per task before the shuffle, so no task receives all of a hot customer's candidates.
    score_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "rank")
    ranked = candidates.select(
        "customer_id", "rank", F.row_number().over(score_window).alias("position")
    )
    return ranked.filter(F.col("position") <= top)


def _rank_by_popularity(bought: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` count, purchase ``share`` and ``rank``, which is also its surrogate key."""
    window = SlicedWindow([], [F.desc("buyers"), "product_id"])
    buyer_counts = window.slice(
        bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    return window.with_sums(
        buyer_counts, buyers=F.col("buyers"), products=F.lit(1)
    ).select(
        "product_id",
        "buyers",
        F.col("running_products").alias("rank"),
        F.expr("buyers / total_buyers").alias("share"),
    )


def mine_association_rules(history: DataFrame, context_steps: int) -> DataFrame:
    """Mine rules from an antecedent product (``rank``) to a ``consequent`` often bought around the same time.

    Each purchase history gets exact row numbers, regardless of its length, and is split into blocks for pair
    generation. Rows near a boundary are replicated to the adjacent block, so no pair is missed.
    """
    history_window = SlicedWindow(["customer_id"], ["first_bought", "lot", "rank"])
    sliced = history_window.slice(
        history.withColumn("lot", F.xxhash64("customer_id", "rank"))
    )
    numbered = history_window.with_sums(sliced, steps=F.lit(1)).withColumnRenamed(
        "running_steps", "step"
    )

    def block_id(offset: int) -> Column:
        return F.floor(
            F.greatest(F.least(F.col("step") + offset, F.col("owned")), F.lit(1))
            / _HISTORY_BLOCK_SIZE
        )

    context_window = (
        Window.partitionBy("customer_id", "block")
        .orderBy("step")
        .rowsBetween(-context_steps, context_steps)
    )
    return (
        numbered.withColumn(
            "block",
            F.explode(F.sequence(block_id(-context_steps), block_id(context_steps))),
        )
        .withColumn("context", F.collect_list("rank").over(context_window))
        .filter(F.col("block") == block_id(0))
        .withColumn("consequent", F.explode(F.array_remove("context", F.col("rank"))))
        .groupBy("rank", "consequent")
        .agg(
            F.count("*").alias("support"),
            (F.count("*") / (F.max("buyers") + _PRIOR_BUYERS)).alias("confidence"),
        )
        .filter(
            (F.col("support") >= _MIN_SUPPORT)
            & (F.col("confidence") >= _MIN_CONFIDENCE)
        )
    )


def _get_best_seller_candidates(
    customers: DataFrame, history: DataFrame, shares: DataFrame, top: int
) -> DataFrame:
    """Return ``offers`` guaranteed to include the ``top`` best sellers that each customer has not purchased.

    Each of those is either in the overall ``top`` or ranked at most ``top`` places after a purchased product.
    """
    rank = F.col("rank")
    offer = _candidate_struct("rank", F.lit(None))
    best_sellers = shares.filter(rank <= top).agg(F.collect_list(offer).alias("offers"))
    base_offers = customers.select("customer_id").crossJoin(F.broadcast(best_sellers))
    popular_purchases = history.filter(rank < F.col("owned") + top)
    next_ranks = F.explode(F.sequence(F.greatest(rank, F.lit(top)) + 1, rank + top))
    extra_offers = skew_join(
        popular_purchases.select("customer_id", next_ranks.alias("rank")),
        shares,
        "rank",
    )
    return base_offers.union(extra_offers.select("customer_id", F.array(offer)))
