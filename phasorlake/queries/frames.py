"""Queries on individual frames, raw byte streams and commands."""

from pyspark.sql import DataFrame, SparkSession

from phasorlake.functions import header
from phasorlake.operators import binding, commands, frames, legacy, splitting
from phasorlake.schemas import FRAME_KEY
from phasorlake.sources.tables import load, load_tables

FRAME_HEX_EXPR = "hex(frame) AS frame_hex"


def split_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stream into intact frames and the skipped byte ranges between them."""
    frames_df = splitting.split_frames(load(spark, data_dir, "chunks"))
    return frames_df.selectExpr(
        *FRAME_KEY, "intact", "length(frame) AS byte_count", FRAME_HEX_EXPR
    )


def validate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored frames with a valid sync byte, length and checksum."""
    return frames.validate_frames(load(spark, data_dir, "frames")).selectExpr(
        *FRAME_KEY, FRAME_HEX_EXPR
    )


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corrupt frame with the first validation check it fails."""
    rejected = frames.get_rejected_frames(load(spark, data_dir, "frames"))
    return rejected.selectExpr(*FRAME_KEY, "reason", FRAME_HEX_EXPR)


def classify_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intact frame's type and version, plus the label used by legacy clients."""
    classified = legacy.with_legacy_type(
        frames.classify_frames(load(spark, data_dir, "frames"))
    )
    return classified.select(*FRAME_KEY, "frame_type", "version", "legacy_type")


def decode_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intact frame's header fields, plus the time fields as legacy clients read them."""
    decoded = legacy.with_legacy_time(
        frames.decode_headers(load(spark, data_dir, "frames"))
    )
    return decoded.select(
        *FRAME_KEY, *header.FIELDS, "legacy_quality", "legacy_fraction"
    )


def first_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 intact data frames of each stream as a preview."""
    preview = frames.first_frames(load(spark, data_dir, "frames"))
    return preview.selectExpr(*FRAME_KEY, "frame_number", FRAME_HEX_EXPR)


def bind_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each data frame to its configuration, with the expected block offsets and length."""
    return binding.bind_config(load(spark, data_dir, "frames")).selectExpr(
        *FRAME_KEY,
        "outcome",
        "config_seq",
        "layout.data_at AS block_offsets",
        "expected_size"
    )


def encode_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each operator command as a frame, or report why it cannot be encoded."""
    encoded = commands.encode_commands(load(spark, data_dir, "commands").distinct())
    return encoded.selectExpr(
        "command_id", "endpoint_id", "step", FRAME_HEX_EXPR, "problem"
    )


def session_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's handshake and shutdown frames, along with their legacy encodings."""
    commands_df = commands.session_commands(
        *load_tables(spark, data_dir, "device_sessions", "endpoints")
    )
    encoded = legacy.with_legacy_frame(commands.encode_commands(commands_df))
    return encoded.selectExpr(
        *commands_df.columns, FRAME_HEX_EXPR, "hex(legacy_frame) AS legacy_hex"
    )


def command_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which header and configuration requests received a response within two seconds."""
    tables = load_tables(spark, data_dir, "commands", "frames", "device_sessions")
    return commands.command_responses(*tables)
