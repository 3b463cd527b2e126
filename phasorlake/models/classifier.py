"""Classify disturbances in windows of readings with a model trained on analysts' labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from phasorlake.analytics.readings import get_frequency_samples
from phasorlake.functions import clock, phasor, quantiles, wire
from phasorlake.plans.ranges import join_to_ranges

MIN_SAMPLES = 10
# One in every HOLD_OUT labelled windows is held out for testing.
HOLD_OUT = 5
MAX_FEATURE = 1e9
_WINDOWS_PER_TASK = 10_000

# Use quantiles instead of min and max so that a single spike isn't mistaken for a disturbance.
_HZ, _ROCOF, _VOLTS = (
    f"percentile_approx({column}, array(0.04, 0.25, 0.5, 0.75, 0.96), {quantiles.ACCURACY})"
    for column in ("freq_hz", "rocof", "volts")
)
_NOMINAL = "if(avg(freq_hz) < 55, 50, 60)"
FEATURES = {
    "low_hz": f"{_HZ}[0] - {_NOMINAL}",
    "median_hz": f"{_HZ}[2] - {_NOMINAL}",
    "high_hz": f"{_HZ}[4] - {_NOMINAL}",
    "range_hz": f"{_HZ}[4] - {_HZ}[0]",
    "dip_hz": f"min_by(freq_hz, seconds) - {_HZ}[0]",
    "rise_hz": f"{_HZ}[4] - min_by(freq_hz, seconds)",
    "drift_hz_s": "regr_slope(freq_hz, seconds)",
    "fastest_fall": f"{_ROCOF}[0]",
    "fastest_rise": f"{_ROCOF}[4]",
    "rocof_balance": f"try_divide({_ROCOF}[4] + {_ROCOF}[0], {_ROCOF}[4] - {_ROCOF}[0])",
    "swing_rate": f"try_divide({_ROCOF}[3] - {_ROCOF}[1], {_HZ}[3] - {_HZ}[1])",
    "bend": "regr_slope(rocof, seconds)",
    "fall_at": "min(if(rocof IS NULL, NULL, array(rocof, seconds)))[1]",
    "rise_at": "min(if(rocof IS NULL, NULL, array(-rocof, seconds)))[1]",
    "deepest_volts": f"try_divide(min(volts), {_VOLTS}[4])",
    "low_volts": f"try_divide({_VOLTS}[0], {_VOLTS}[4])",
}


def window_features(
    readings: DataFrame, windows: DataFrame, max_feature: float = MAX_FEATURE
) -> DataFrame:
    """Compute ``FEATURES`` and the dataset split (``usage``) for each window with enough samples.

    A feature is set to 0 if it is undefined or its magnitude is at least ``max_feature``, as can
    happen for a ratio with a near-zero denominator.
    """
    samples = get_frequency_samples(
        readings,
        phasor.finite_or_null(col("rocof_hz_s")).alias("rocof"),
        phasor.lowest_magnitude("voltages").alias("volts"),
    )
    split_sql = f"""CASE WHEN disturbance IS NULL THEN 'unlabelled'
        WHEN window_id % {HOLD_OUT} = 0 THEN 'test' ELSE 'train' END"""
    # Round to six decimals to hide floating-point differences caused by summation order.
    rounded = {
        name: f"if(abs({name}) < {max_feature}, rint({name} * 1e6) / 1e6, 0)"
        for name in FEATURES
    }
    return (
        join_to_ranges(
            samples, windows, ["pmu_id"], "event_time", "window_start", "window_end"
        )
        .withColumn(
            "seconds", clock.elapsed_us("window_start", "event_time") / clock.SECOND
        )
        .groupBy("window_id", "disturbance")
        .agg(*wire.columns(samples="count(*)", **FEATURES))
        .filter(col("samples") >= MIN_SAMPLES)
        .select(
            "window_id",
            "samples",
            *wire.columns(usage=split_sql, disturbance="disturbance", **rounded),
        )
    )


def fit_classifier(features: DataFrame, seed: int = 7) -> PipelineModel | None:
    """Fit a random forest on the ``train`` windows, or return None if there are none."""
    train_df = features.filter("usage = 'train'")
    count = train_df.count()
    if not count:
        return None
    # Bootstrap sampling depends on partitioning and row order, so fix both for reproducibility.
    train_df = train_df.repartition(
        1 + count // _WINDOWS_PER_TASK, "window_id"
    ).sortWithinPartitions("window_id")
    label_indexer = StringIndexer(
        inputCol="disturbance", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=7, seed=seed),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def classify(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each window with its ``predicted`` disturbance, which is null if ``model`` is None."""
    predictions = (
        model.transform(features)
        if model
        else features.selectExpr("*", "string(NULL) AS predicted")
    )
    return predictions.select(
        "window_id", "samples", "usage", "disturbance", "predicted"
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on the ``test`` windows, per label and overall (the null-label row)."""
    is_correct = expr("if(predicted = disturbance, 1, 0)")
    test_df = predictions.filter("usage = 'test'").select(
        col("disturbance").alias("label"), is_correct.alias("hit")
    )
    return test_df.rollup("label").agg(
        F.count("*").alias("windows"), avg("hit").alias("accuracy")
    )
