"""Orders as baskets of distinct products, the shared input for co-purchase analyses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize

# Baskets with more products than this count as large, and are joined in tiles of about TILE_SIZE x TILE_SIZE.
TILE_SIZE = 64


@dataclass(frozen=True)
class Baskets:
    """The distinct products of each order, materialized with integer surrogate keys for cheaper joins.

    Attributes:
        orders: ``basket`` (surrogate key), ``order_id`` and ``size`` (number of products).
        products: ``product`` (surrogate key), ``product_id`` and ``orders`` (number of baskets).
        members: ``basket``, ``size`` and ``product``, for baskets with at least two products.
    """

    orders: DataFrame
    products: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, items: DataFrame) -> Baskets:
        """Build baskets from the items with a non-null ``order_id`` and ``product_id``."""
        order_products = materialize(
            items.select("order_id", "product_id").dropna().distinct()
        )

        def build_dimension(
            key_col: str, surrogate_col: str, count_col: str
        ) -> DataFrame:
            counts = order_products.groupBy(key_col).agg(F.count("*").alias(count_col))
            return materialize(
                counts.withColumn(surrogate_col, F.monotonically_increasing_id())
            )

        orders, products = run_concurrently(
            items.sparkSession,
            lambda: build_dimension("order_id", "basket", "size"),
            lambda: build_dimension("product_id", "product", "orders"),
        )
        members = skew_join(
            order_products, orders.filter(F.col("size") > 1), "order_id"
        )
        members = skew_join(members, products, "product_id")
        return cls(
            orders, products, materialize(members.select("basket", "size", "product"))
        )


def is_large_basket() -> Column:
    """Return whether a row's basket is too large to generate its product pairs in a single task."""
    return F.col("size") > TILE_SIZE


def join_basket_partners(members: DataFrame, partners: DataFrame) -> DataFrame:
    """Join each row of ``members`` to every other product of the same basket in ``partners``, as ``partner``.

    Callers first filter ``members`` to exclude baskets they can handle without generating pairs.
    """
    partners = partners.select("basket", "size", F.col("product").alias("partner"))
    small_pairs = members.filter(~is_large_basket()).join(
        partners.filter(~is_large_basket()).drop("size"), "basket"
    )
    large_pairs = _join_in_tiles(
        members.filter(is_large_basket()), partners.filter(is_large_basket())
    )
    return small_pairs.unionByName(large_pairs).filter(
        F.col("product") != F.col("partner")
    )


def _join_in_tiles(members: DataFrame, partners: DataFrame) -> DataFrame:
    """Split each basket's cross join of members and partners into tiles, each with its own salted join key.

    The grid height depends on the rows remaining in ``members``, so a basket with none produces no tiles.
    """
    heights = members.groupBy("basket").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("height")
    )
    height = F.col("height")
    width = F.ceil(F.col("size") / TILE_SIZE)
    left_df = (
        skew_join(members, heights, "basket")
        .withColumn("row", F.pmod(F.xxhash64("product"), height))
        .withColumn("column", F.explode(F.sequence(F.lit(0), width - 1)))
    )
    right_df = skew_join(partners, heights, "basket").select(
        "basket",
        F.explode(F.sequence(F.lit(0), height - 1)).alias("row"),
        F.pmod(F.xxhash64("partner"), width).alias("column"),
        "partner",
    )
    # Spark's size estimates ignore explode, so without the hint it might broadcast a side that is far too big.
    return left_df.join(right_df.hint("merge"), ["basket", "row", "column"]).select(
        *members.columns, "partner"
    )
