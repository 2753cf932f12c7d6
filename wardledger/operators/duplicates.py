"""Remove exact duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import column

COPIES_REMOVED = "copies_removed"


def remove_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, treating nulls as equal, and add a `copies_removed` count.

    Partial aggregation runs before the shuffle, so heavily duplicated rows don't cause skew.
    """
    return df.groupBy(*map(column, df.columns)).agg(
        (F.count("*") - 1).alias(COPIES_REMOVED)
    )
