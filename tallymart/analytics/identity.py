"""Identity resolution: group the customer accounts that belong to the same buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.components import connected_components
from tallymart.operators.frames import union_all
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize


def identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared person ids.

    Each person is first mapped to their lowest account id (``anchor``). This resolves nearly every
    group, so only accounts with multiple person ids need the iterative connected components step.
    """
    id_pairs = raw_customers.filter(F.isnotnull("customer_id")).select(
        "customer_id", "customer_unique_id"
    )
    persons = (
        id_pairs.dropna()
        .groupBy("customer_unique_id")
        .agg(F.min("customer_id").alias("anchor"))
    )
    with_anchor = materialize(
        skew_join(id_pairs.distinct(), persons, "customer_unique_id", "left")
    )
    accounts = with_anchor.groupBy("customer_id").agg(
        F.coalesce(F.min("anchor"), "customer_id").alias("node")
    )
    components = connected_components(
        skew_join(with_anchor, accounts, "customer_id").select("anchor", "node")
    )

    # One row per account, plus one row per person with a null customer_id.
    person_rows = with_anchor.filter(F.col("customer_id") == F.col("anchor")).select(
        F.col("anchor").alias("node")
    )
    members = skew_join(
        union_all([accounts, person_rows]), components, "node", "left"
    ).select("customer_id", F.coalesce("component", "node").alias("group_id"))
    group_sizes = members.groupBy("group_id").agg(
        F.count("customer_id").alias("account_count"),
        F.count_if(F.isnull("customer_id")).alias("person_id_count"),
    )
    return skew_join(
        members.filter(F.isnotnull("customer_id")), group_sizes, "group_id"
    )
