"""Standardise misspelt city names using fuzzy matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.text import fold_accents
from tallymart.operators.joins import skew_join

_ZIP = "customer_zip_code_prefix"


def standard_spellings(accounts: DataFrame, max_edits: int = 2) -> DataFrame:
    """Map each city spelling to the most frequent one in its zip prefix, if within ``max_edits`` edits.

    Edit distance ignores accents. More distant spellings may be different cities and are left unchanged.
    Each spelling is compared with a single candidate, which avoids an all-pairs comparison.
    """
    spellings = (
        accounts.filter((F.col(_ZIP) != 0) & (F.col("customer_city") != ""))
        .groupBy(_ZIP, "customer_city")
        .agg(F.count("*").alias("account_count"))
    )
    most_frequent = F.min(F.struct(-F.col("account_count"), "customer_city"))[
        "customer_city"
    ]
    canonical_cities = spellings.groupBy(_ZIP).agg(most_frequent.alias("usual_city"))
    # levenshtein returns -1 above the threshold, which also keeps it linear-time on long free-text values.
    is_similar = (
        F.levenshtein(
            fold_accents("customer_city"), fold_accents("usual_city"), max_edits
        )
        >= 0
    )
    return skew_join(spellings, canonical_cities, _ZIP).select(
        _ZIP,
        "customer_city",
        "account_count",
        F.when(is_similar, F.col("usual_city"))
        .otherwise(F.col("customer_city"))
        .alias("standard_city"),
    )
