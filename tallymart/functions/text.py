"""Text comparison helpers with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_accents(text: Column | str) -> Column:
    """Strip accents by applying canonical decomposition (NFD) and removing combining marks.

    Spark has no Unicode normalisation, so this runs in Python, one Arrow batch at a time.
    """

    # Nest the UDF so it is serialised by value and executors do not need this package installed.
    @F.arrow_udf("string")
    def strip_accents(texts):
        import pyarrow.compute as pc

        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFD"), r"\p{M}+", ""
        )

    return strip_accents(text)
