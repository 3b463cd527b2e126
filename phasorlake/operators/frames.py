"""Frame-level operators that don't require a configuration.

They take ``stream_id``, ``seq`` and ``frame``, and pass other columns through.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    dense_rank,
    explode,
    format_string,
    lit,
)

from phasorlake.functions import header
from phasorlake.plans.copies import deduplicate_within_batches
from phasorlake.plans.series import Series, seq_block, with_sum_before
from phasorlake.schemas import FRAME_KEY


def validate_frames(frames: DataFrame, strict: bool = False) -> DataFrame:
    """Keep frames with a valid sync byte, length and CRC.

    With ``strict``, the first corrupt frame fails the job instead of being dropped.
    """
    if not strict:
        return frames.filter(header.is_intact())
    integrity_error = header.integrity_error()
    message = format_string(
        "damaged frame (%s) in stream %s at seq %d", integrity_error, *FRAME_KEY
    )
    return frames.filter(assert_true(integrity_error.isNull(), message).isNull())


def get_rejected_frames(frames: DataFrame, strict: bool = False) -> DataFrame:
    """Return the frames that ``validate_frames`` drops, with the first failed check as ``reason``.

    With ``strict``, any rejected frame fails the job.
    """
    input_frames = validate_frames(frames, strict=True) if strict else frames
    # Exploding a single-element array evaluates the reason once. A filter on a plain column would
    # be pushed below its projection and compute every CRC twice.
    frames_with_reason = input_frames.withColumn(
        "reason", explode(array(header.integrity_error()))
    )
    return frames_with_reason.filter(col("reason").isNotNull())


def filter_valid_frames_by_type(frames: DataFrame, frame_type: str) -> DataFrame:
    """Return valid frames of the given type, skipping the CRC check for other types.

    If the table stores ``frame_type``, as written by ``ingest_captures``, the filter is pushed down
    to the scan.
    """
    if "frame_type" in frames.columns:
        frames = frames.filter(col("frame_type") == frame_type)
    return frames.filter(header.has_type(frame_type) & header.is_intact())


def classify_frames(frames: DataFrame) -> DataFrame:
    """Return valid frames with their ``frame_type`` and protocol ``version``."""
    return validate_frames(frames).withColumns(
        {"frame_type": header.frame_type(), "version": header.version()}
    )


def with_destination(frames: DataFrame) -> DataFrame:
    """Add ``destination``: the frame type if the frame is valid, otherwise the failed check."""
    return frames.withColumn(
        "destination", coalesce(header.integrity_error(), header.frame_type())
    )


def decode_headers(frames: DataFrame) -> DataFrame:
    """Return valid frames of any type with their size, IDCODE and time fields as columns."""
    return validate_frames(frames).select("*", *header.fields())


def first_frames(frames: DataFrame, count: int = 50) -> DataFrame:
    """Return the first ``count`` valid data frames of each stream, numbered by ``frame_number``.

    Spark pushes a small rank limit into each map task, so little of a large stream is shuffled.
    For larger counts, frames are numbered per block, which spreads a large stream across tasks.
    """
    data_frames = filter_valid_frames_by_type(frames, "Data")
    if count < int(
        frames.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = dense_rank().over(Window.partitionBy("stream_id").orderBy("seq"))
        ranked_frames = deduplicate_within_batches(data_frames, *FRAME_KEY).withColumn(
            "frame_number", rank
        )
        return ranked_frames.filter(col("frame_number") <= count).dropDuplicates(
            FRAME_KEY
        )
    series = Series(["stream_id"], "seq", [seq_block("seq")])
    ranked_frames = with_sum_before(
        data_frames.dropDuplicates(FRAME_KEY), series, "earlier", lit(1)
    )
    return ranked_frames.filter(col("earlier") < count).selectExpr(
        *frames.columns, "int(earlier + 1) AS frame_number"
    )
