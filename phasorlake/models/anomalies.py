"""Score anomalies against each PMU's joint distribution of frequency, ROCOF and voltage."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr

from phasorlake.analytics.readings import get_frequency_samples
from phasorlake.functions import phasor
from phasorlake.schemas import READING_KEY

VALUES = ("freq", "rocof", "volts")

# Scores are meaningless with too few training rows or with nearly collinear features.
MIN_ROWS = 30
MIN_DETERMINANT = 1e-6


def select_observations(readings: DataFrame) -> DataFrame:
    """Return the trusted readings in which all three ``VALUES`` are finite."""
    volts = phasor.get_phase("voltages")["magnitude"]
    finite_df = readings.filter(
        phasor.is_finite("rocof_hz_s") & phasor.is_finite(volts)
    )
    samples = get_frequency_samples(
        finite_df, col("rocof_hz_s").alias("rocof"), volts.alias("volts")
    )
    return samples.withColumnRenamed("freq_hz", "freq")


def fit_profiles(observations: DataFrame) -> DataFrame:
    """Compute each PMU's mean and population covariance using mergeable aggregates."""
    all_vary_sql = " AND ".join(
        f"min({feature}) < max({feature})" for feature in VALUES
    )
    return observations.groupBy("pmu_id").agg(
        count("*").alias("training_rows"),
        expr(all_vary_sql).alias("all_vary"),
        *(avg(feature).alias(f"mean_{feature}") for feature in VALUES),
        *(
            covar_pop(x, y).alias(f"cov_{x}_{y}")
            for x, y in combinations_with_replacement(VALUES, 2)
        ),
    )


def anomaly_scores(observations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each observation's squared Mahalanobis distance, or null for an invalid PMU profile.

    Voltage and frequency differ by many orders of magnitude, so the features are standardized
    (x, y, z) and the correlation matrix is inverted, using cofactors, instead of the covariance.
    """
    axes = dict(zip("xyz", VALUES))
    correlations = (
        f"try_divide(cov_{axes[a]}_{axes[b]}, sd_{a} * sd_{b}) AS {a}{b}"
        for a, b in ("xy", "xz", "yz")
    )
    profile_stats = (
        profiles.selectExpr(
            "*", *(f"sqrt(cov_{v}_{v}) AS sd_{axis}" for axis, v in axes.items())
        )
        .selectExpr("*", *correlations)
        .selectExpr(
            "*", "1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz AS determinant"
        )
    )
    is_valid = (
        f"training_rows >= {MIN_ROWS} AND all_vary AND determinant >= {MIN_DETERMINANT}"
    )
    distance = """(
        (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
        + 2 * ((xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z)
    ) / determinant"""
    return (
        observations.join(profile_stats, "pmu_id")
        .selectExpr(
            "*",
            *(
                f"try_divide({v} - mean_{v}, sd_{axis}) AS {axis}"
                for axis, v in axes.items()
            ),
        )
        .selectExpr(
            *READING_KEY, "training_rows", f"if({is_valid}, {distance}, NULL) AS score"
        )
    )
