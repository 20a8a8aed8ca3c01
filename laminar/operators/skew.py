"""Help for joins on keys that very many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_anew(grouped: DataFrame, key: str) -> DataFrame:
    """The rows of a result grouped by a whole-number key, to be joined on that key.

    Spark would join a grouped side where it lies, and adaptive execution can then not split the
    rows of a hot key on the other side. With the key computed once more (negated twice), both sides are dealt out
    for the join alone, and hot keys are split over several tasks.
    """
    return grouped.withColumn(key, F.bitwise_not(F.bitwise_not(key)))
