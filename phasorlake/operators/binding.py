"""As-of join of data frames to the active configuration of their stream.

A data frame is matched to the latest preceding intact Config-2 frame in its stream, by ``seq``.
Device time is ignored because clocks can jump. Each frame gets an ``outcome``:

==============  ==========================================================================
``config``      a Config-2 frame whose fields fill its body exactly
``bad_config``  any other Config-2 frame; it still invalidates the previous configuration
``record``      a data frame with the length that its configuration specifies
``bad_layout``  a data frame with any other length
``no_config``   a data frame before the first Config-2 frame, or after a ``bad_config``
``other``       an intact frame of another type
==============  ==========================================================================

Frames are shuffled once, by stream and ``seq`` block, so a high-volume stream is spread over many
tasks and nothing is broadcast. A small subquery finds the Config-2 frame that each block inherits
and adds it to the block. One sorted pass then deduplicates and forward-fills the configuration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from phasorlake.functions import header, wire
from phasorlake.operators.configs import SETTINGS, with_settings
from phasorlake.operators.frames import filter_valid_frames_by_type, with_destination
from phasorlake.plans.copies import deduplicate_within_batches
from phasorlake.plans.series import SEQ_BLOCK_BITS, seq_block
from phasorlake.schemas import FRAME_KEY

DAMAGED = ("bad_sync", "bad_length", "bad_crc")
UNDECODABLE = ("bad_config", "no_config", "bad_layout")
REJECTED = DAMAGED + UNDECODABLE

# Block size, in bits, for frames whose seq is a byte offset and so increases by the frame length.
BYTE_BLOCK_BITS = 22

_ACTIVE_CONFIG_COLUMNS = ("config_seq", "config_frame", *SETTINGS)
_BY_BLOCK = "PARTITION BY stream_id, seq_block"
_EARLIER_BLOCKS = "PARTITION BY stream_id ORDER BY seq_block RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_OUTCOME = f"""CASE
    WHEN destination = 'Data' AND well_formed
        THEN if(length(frame) = expected_size, 'record', 'bad_layout')
    WHEN destination = 'Data' THEN 'no_config'
    WHEN destination = 'Config-2' THEN if(well_formed, 'config', 'bad_config')
    WHEN destination IN {DAMAGED} THEN destination
    ELSE 'other' END"""


def _forward_fill_exprs(window: str) -> dict[str, str]:
    return {
        name: f"last({name}, true) OVER ({window})"
        for name in ("well_formed", *_ACTIVE_CONFIG_COLUMNS)
    }


def _build_config_markers(
    config_frames: DataFrame, keys: DataFrame, block_bits: int
) -> DataFrame:
    """Build marker rows of Config-2 settings, for their own block and inheriting blocks in ``keys``.

    A body identical to the previous one is not decoded again: its null settings are forward-filled
    later. Only one decoded row per block enters the window over the whole stream.
    """
    block = seq_block("seq", block_bits).alias("seq_block")
    over_clause = f"OVER ({_BY_BLOCK} ORDER BY seq)"
    configs_to_decode = (
        deduplicate_within_batches(config_frames, *FRAME_KEY)
        .select(*FRAME_KEY, block, "frame")
        .repartition("stream_id", "seq_block")
        .withColumn("body", header.body())
        .selectExpr(
            "*",
            f"lead(seq) {over_clause} IS NULL AS ends_block",
            f"lag(body) {over_clause} AS old",
        )
        .selectExpr(
            *(*FRAME_KEY, "seq_block", "ends_block", "frame AS config_frame"),
            "if(body = old AND NOT ends_block, NULL, frame) AS frame",
        )
    )
    local_markers = with_settings(configs_to_decode).selectExpr(
        "* EXCEPT (frame)",
        "seq AS config_seq",
        "nvl2(frame, expected_size IS NOT NULL, NULL) AS well_formed",
    )
    inherited_markers = (
        keys.select("stream_id", block)
        .distinct()
        .unionByName(local_markers.filter("ends_block"), allowMissingColumns=True)
        .select(
            *FRAME_KEY,
            "seq_block",
            *wire.columns(**_forward_fill_exprs(_EARLIER_BLOCKS)),
        )
        .filter("seq IS NULL AND config_seq IS NOT NULL")
    )
    return local_markers.drop("ends_block").unionByName(inherited_markers)


def resolve_frames(
    frames: DataFrame,
    config_frames: DataFrame,
    keys: DataFrame | None = None,
    block_bits: int = SEQ_BLOCK_BITS,
) -> DataFrame:
    """Deduplicate the checked ``frames`` and add their ``outcome`` and active settings.

    ``frames`` must have a ``destination``, and ``config_frames`` must be intact Config-2 frames.
    ``keys`` is an optional, cheaper source of ``stream_id`` and ``seq`` that must cover all the
    frames. A block spans ``2 ** block_bits`` values of ``seq``, and should be widened if ``seq``
    increases in large steps.

    The settings are ``config_seq``, ``config_frame`` and ``configs.SETTINGS``, all null without a
    configuration. The result stays partitioned by ``stream_id`` and ``seq_block``, which later
    windows can reuse.
    """
    markers = _build_config_markers(
        config_frames, frames if keys is None else keys, block_bits
    )
    frame_rows = deduplicate_within_batches(frames, *FRAME_KEY).withColumn(
        "seq_block", seq_block("seq", block_bits)
    )

    # Nulls sort first: inherited markers have a null seq, and all markers have a null destination.
    window = f"{_BY_BLOCK} ORDER BY seq, destination"
    fill_exprs = _forward_fill_exprs(
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    is_duplicate = f"lag(if(destination IS NULL, NULL, seq)) OVER ({window}) <=> seq"
    active_config_exprs = {
        name: f"if(well_formed, {name}, NULL)" for name in _ACTIVE_CONFIG_COLUMNS
    }
    return (
        frame_rows.unionByName(markers, allowMissingColumns=True)
        .select(*frame_rows.columns, *wire.columns(is_copy=is_duplicate, **fill_exprs))
        .filter("destination IS NOT NULL AND NOT is_copy")
        .select(
            *frame_rows.columns, *wire.columns(outcome=_OUTCOME, **active_config_exprs)
        )
        .drop("destination")
    )


def bind_checked(
    data_frames: DataFrame,
    config_frames: DataFrame,
    keys: DataFrame | None = None,
    block_bits: int = SEQ_BLOCK_BITS,
) -> DataFrame:
    """Apply ``resolve_frames`` to frames that are known to be intact data frames."""
    return resolve_frames(
        data_frames.withColumn("destination", lit("Data")),
        config_frames,
        keys,
        block_bits,
    )


def bind_spans(spans: DataFrame) -> DataFrame:
    """Bind intact frames already grouped by configuration, like ``bind_checked`` without a shuffle.

    Each row has ``stream_id``, ``config_seq``, ``config_frame`` and the ``frames`` that use that
    Config-2 frame, each with ``seq`` and ``frame``. Frames of types other than Data are dropped.
    """
    decoded_spans = with_settings(
        spans.selectExpr("*", "config_frame AS frame")
    ).selectExpr(
        "stream_id",
        "frames",
        "expected_size IS NOT NULL AS well_formed",
        *(
            f"nvl2(expected_size, {name}, NULL) AS {name}"
            for name in _ACTIVE_CONFIG_COLUMNS
        ),
    )
    return (
        decoded_spans.selectExpr(
            "* EXCEPT (frames)", "'Data' AS destination", "inline_outer(frames)"
        )
        .filter(header.has_type("Data"))
        .selectExpr(
            *FRAME_KEY, "frame", f"{_OUTCOME} AS outcome", *_ACTIVE_CONFIG_COLUMNS
        )
    )


def bind_config(frames: DataFrame, block_bits: int = SEQ_BLOCK_BITS) -> DataFrame:
    """Return deduplicated intact data frames with their outcome and settings; see ``resolve_frames``."""
    data_frames = filter_valid_frames_by_type(frames, "Data")
    config_frames = filter_valid_frames_by_type(frames, "Config-2")
    return bind_checked(data_frames, config_frames, frames, block_bits)


def frame_outcomes(frames: DataFrame) -> DataFrame:
    """Return deduplicated frames with their outcome; a damaged frame's outcome is the failed check."""
    return resolve_frames(
        with_destination(frames),
        filter_valid_frames_by_type(frames, "Config-2"),
        frames,
    )


def select_records(bound_frames: DataFrame) -> DataFrame:
    """Select the bound frames that can be decoded and add their ``event_time``."""
    return bound_frames.filter("outcome = 'record'").withColumn(
        "event_time", header.event_time()
    )


def select_rejects(bound_frames: DataFrame) -> DataFrame:
    """Select the bound frames that are damaged or undecodable, with the rejection ``reason``."""
    return bound_frames.filter(col("outcome").isin(*REJECTED)).select(
        *FRAME_KEY, "frame", col("outcome").alias("reason")
    )


def bind_records(frames: DataFrame, block_bits: int = SEQ_BLOCK_BITS) -> DataFrame:
    """Return the deduplicated data frames that match their configuration, ready for decoding."""
    return select_records(bind_config(frames, block_bits))
