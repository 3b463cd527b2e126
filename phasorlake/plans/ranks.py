"""Exact order statistics without sorting the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

_BUCKET_BITS = 16


def exact_percentile(df: DataFrame, column: str, percent: int) -> int | None:
    """Return the exact nearest-rank percentile of an integer column, or None for empty input.

    This is the smallest value with at least ``percent`` percent of the rows at or below it. Each
    pass builds a histogram of the remaining range with at most 65,537 buckets and narrows the
    search to one bucket, so a few scans suffice for any distribution.
    """
    value = col(column)
    count, low, high = df.agg(F.count(value), F.min(value), F.max(value)).first()
    rank = max(1, -(-count * percent // 100))
    while count and low < high:
        shift = max((high - low).bit_length() - _BUCKET_BITS, 0)
        histogram = (
            df.filter(value.between(low, high))
            .groupBy(shiftright(value, shift))
            .agg(F.count("*"), F.min(value), F.max(value))
        )
        for _, bucket_size, low, high in sorted(histogram.collect()):
            if rank <= bucket_size:
                break
            rank -= bucket_size
    return low
