"""Approximate quantiles for groups of any size."""

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 2_000


def estimate_quantiles(column: str, **probabilities: float) -> list[Column]:
    """Return one quantile aggregate per named probability, all from a single mergeable sketch."""
    quantiles = percentile_approx(column, list(probabilities.values()), ACCURACY)
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
