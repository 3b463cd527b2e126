"""Analytics and ML jobs with persisted results. Each overwrites its tables in the ``output`` store."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from phasorlake.analytics import frequency, triggers
from phasorlake.models import anomalies, classifier, clusters, forecast, location, modes
from phasorlake.operators import fleet
from phasorlake.operators.configs import configurations
from phasorlake.plans.ranks import exact_percentile
from phasorlake.sources.scratch import materialize
from phasorlake.sources.store import Store, WritableStore, overwrite_table


def write_config_history(
    frames: DataFrame, sessions: DataFrame, output: str
) -> DataFrame:
    """Write and return the ``config_history`` table."""
    return overwrite_table(
        fleet.config_history(configurations(frames), sessions), output, "config_history"
    )


def write_frequency_rollup(readings: DataFrame, output: str) -> DataFrame:
    """Write and return the ``frequency_rollup`` table, partitioned by resolution."""
    rollup = frequency.compute_frequency_rollup(readings)
    return overwrite_table(
        rollup, output, "frequency_rollup", partition_by="resolution"
    )


def write_trends(readings: DataFrame, output: str) -> DataFrame:
    """Write and return the ``trends`` table of samples retained by ``compress_frequency_series``."""
    return overwrite_table(
        frequency.compress_frequency_series(readings), output, "trends"
    )


def write_trigger_captures(
    readings: DataFrame, sites: DataFrame, output: str
) -> DataFrame:
    """Write the readings around each trigger to ``captures`` and return a summary row per trigger."""
    captures = overwrite_table(
        triggers.capture_trigger_windows(readings, sites), output, "captures"
    )
    return triggers.summarize_captures(captures)


def write_oscillation_modes(
    readings: DataFrame, sites: DataFrame, output: str
) -> DataFrame:
    """Write and return the ``oscillation_modes`` table for recorded or archived readings."""
    return overwrite_table(
        modes.oscillation_modes(readings, sites), output, "oscillation_modes"
    )


def write_disturbance_locations(
    readings: DataFrame, sites: DataFrame, lines: DataFrame, output: str
) -> DataFrame:
    """Write and return the ``disturbance_locations`` table for recorded or archived readings."""
    locations = location.disturbance_location(readings, sites, lines)
    return overwrite_table(locations, output, "disturbance_locations")


def score_anomalies(readings: DataFrame, output: str) -> DataFrame:
    """Write each PMU's mean and covariance to ``profiles`` and return per-reading anomaly scores."""
    observations = anomalies.select_observations(readings)
    return anomalies.anomaly_scores(
        observations,
        overwrite_table(anomalies.fit_profiles(observations), output, "profiles"),
    )


def cluster_disturbances(readings: DataFrame, output: str) -> DataFrame:
    """Cluster each PMU's five-second windows, write the ``centres`` and return the assignments."""
    assignments = clusters.assign_clusters(
        materialize(clusters.window_shapes(readings))
    )
    overwrite_table(clusters.cluster_centres(assignments), output, "centres")
    return assignments


def classify_disturbances(
    readings: DataFrame,
    windows: DataFrame,
    output: str,
    max_feature: float = classifier.MAX_FEATURE,
) -> DataFrame:
    """Train a classifier on the labelled windows and return ``predictions`` for all windows.

    Also saves the ``model`` and its ``accuracy`` on the holdout set. Features that are undefined
    or exceed ``max_feature`` are treated as 0.
    """
    store = WritableStore(readings.sparkSession, output)
    with store.commit() as commit:
        features = materialize(
            classifier.window_features(readings, windows, max_feature)
        )
        if model := classifier.fit_classifier(features):
            model.save(model_path := commit.new_folder("model"))
            # Reload the model: a newly fitted random forest with at most two classes references
            # its SparkSession, which can break task serialization.
            model = PipelineModel.load(model_path)
        predictions = commit.replace(
            "predictions", classifier.classify(features, model)
        )
        commit.replace("accuracy", classifier.held_out_accuracy(predictions))
    return store.read("predictions")


def load_classifier(spark: SparkSession, output: str) -> PipelineModel:
    """Load the model saved by ``classify_disturbances``, for use with ``classifier.classify``."""
    return PipelineModel.load(Store(spark, output).folder("model"))


def forecast_frequency(
    readings: DataFrame,
    output: str,
    train_percent: int = 70,
    max_rocof_hz_s: float = forecast.MAX_ROCOF_HZ_S,
    max_change_hz: float = forecast.MAX_CHANGE_HZ,
) -> DataFrame:
    """Train on the earliest ``train_percent`` percent of cases and return forecasts for the rest.

    Also saves the ``model`` and its ``errors`` alongside those of a persistence baseline. The two
    thresholds identify inputs caused by device errors; see ``forecast.forecast_cases``.
    """
    spark = readings.sparkSession
    cases = materialize(
        forecast.forecast_cases(readings, max_rocof_hz_s, max_change_hz)
    )
    is_train = col("time_us") <= lit(exact_percentile(cases, "time_us", train_percent))
    coefficients = forecast.fit_forecast(cases.filter(is_train), max_change_hz)
    forecasts = forecast.forecast(cases.filter(~is_train), coefficients)
    model_df = spark.range(1).select(
        *(lit(value).alias(name) for name, value in coefficients.items())
    )
    with WritableStore(spark, output).commit() as commit:
        commit.replace("model", model_df)
        commit.replace("errors", forecast.forecast_errors(forecasts))
    return forecasts


def load_forecast_model(spark: SparkSession, output: str) -> dict[str, float]:
    """Load the coefficients saved by ``forecast_frequency``, for use with ``forecast.forecast``."""
    return Store(spark, output).read("model").first().asDict()
