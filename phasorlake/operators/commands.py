"""Command frame encoding, session handshakes, and request-response matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    desc,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from phasorlake.functions import clock, header, wire
from phasorlake.functions.checksum import crc16
from phasorlake.plans.series import TIME_BLOCK_US, with_overlapping_time_blocks

STOP_DATA, START_DATA, SEND_HEADER, SEND_CONFIG_1, SEND_CONFIG_2, SEND_CONFIG_3 = range(
    1, 7
)
HANDSHAKE = (STOP_DATA, SEND_CONFIG_2, START_DATA)
REQUESTED_TYPES = {
    SEND_HEADER: "Header",
    SEND_CONFIG_1: "Config-1",
    SEND_CONFIG_2: "Config-2",
    SEND_CONFIG_3: "Config-3",
}

# Sync byte, frame type Command (version 1), and a FRAMESIZE of 18.
COMMAND_PREFIX = bytes.fromhex("AA410012")
# Fallback for devices whose IDCODE is unknown or out of range.
DEFAULT_IDCODE = 1001


def resolve_idcode(idcode: Column) -> Column:
    """Return the device's IDCODE, or ``DEFAULT_IDCODE`` if it is null or out of range."""
    return when(idcode.between(0, 0xFFFF), idcode).otherwise(DEFAULT_IDCODE)


def command_frame(idcode: Column, fracsec: Column) -> Column:
    """Build a frame from ``command`` and ``issued_at``; return null if a value is out of range."""
    frame_without_crc = concat(
        lit(COMMAND_PREFIX),
        wire.pack_unsigned(idcode, 2),
        wire.pack_unsigned(clock.period_number("issued_at", clock.SECOND), 4),
        wire.pack_unsigned(fracsec, 4),
        wire.pack_unsigned(col("command"), 2),
    )
    return concat(
        frame_without_crc,
        wire.pack_unsigned(crc16(frame_without_crc), header.CRC_BYTES),
    )


def encode_commands(
    commands: DataFrame, time_quality: int = 0, time_base: int = clock.SECOND
) -> DataFrame:
    """Encode each command as a timestamped, checksummed ``frame``.

    If encoding fails, ``problem`` is ``missing`` for a null input or ``out_of_range`` for a value
    that doesn't fit its field.
    """
    if not (0 <= time_quality <= 0xFF and 0 < time_base <= 0xFFFFFF):
        raise ValueError(
            "time_quality must fit one byte, and time_base three without being 0"
        )
    fraction = clock.trunc_div(
        clock.period_offset_us("issued_at", clock.SECOND) * time_base, clock.SECOND
    )
    has_null_input = isnull("idcode") | isnull("issued_at") | isnull("command")
    return commands.withColumn(
        "frame", command_frame(col("idcode"), fraction + (time_quality << 24))
    ).withColumn(
        "problem", when(has_null_input, "missing").when(isnull("frame"), "out_of_range")
    )


def session_commands(sessions: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Generate the commands for each session that connected, numbered by ``step``.

    Every session starts with the handshake. A graceful shutdown adds a final stop command.
    """
    close_reason = col("close_reason")
    closed_gracefully = (close_reason == "stopped") & col("closed_at").isNotNull()
    command_codes = when(closed_gracefully, lit([*HANDSHAKE, STOP_DATA])).otherwise(
        lit([*HANDSHAKE])
    )
    issued_at = expr(f"if(place < {len(HANDSHAKE)}, opened_at, closed_at)")
    return (
        sessions.filter(~close_reason.eqNullSafe("refused"))
        .join(endpoints.select("endpoint_id", "idcode"), "endpoint_id", "left")
        .select("*", posexplode(command_codes).alias("place", "command"))
        .select(
            "stream_id",
            (col("place") + 1).alias("step"),
            "endpoint_id",
            resolve_idcode(col("idcode")).alias("idcode"),
            issued_at.alias("issued_at"),
            "command",
        )
    )


def command_responses(
    commands: DataFrame,
    frames: DataFrame,
    sessions: DataFrame,
    timeout_us: int = 2 * clock.SECOND,
) -> DataFrame:
    """Match each header or configuration request to its first response within ``timeout_us``.

    This forward as-of join avoids building request-response pairs. Both sides are unioned, and a
    window partitioned by endpoint, frame type and time block selects each request's next response.
    """
    frame_type_map = create_map(
        *(lit(part) for item in REQUESTED_TYPES.items() for part in item)
    )
    requests = (
        commands.filter(
            col("issued_at").isNotNull() & col("command").isin(*REQUESTED_TYPES)
        )
        .select("command_id", "endpoint_id", "command", col("issued_at").alias("time"))
        .distinct()
        .withColumn("frame_type", frame_type_map[col("command")])
        .withColumn("time_block", clock.period_number("time", TIME_BLOCK_US))
    )
    responses = (
        frames.filter(~header.has_type("Data") & header.is_intact())
        .select(
            "stream_id",
            "seq",
            col("received_at").alias("time"),
            header.frame_type().alias("frame_type"),
        )
        .join(sessions.select("stream_id", "endpoint_id"), "stream_id")
        .groupBy("endpoint_id", "frame_type", "time")
        .agg(F.min(struct("time", "stream_id", "seq")).alias("answer"))
    )
    lookahead_window = Window.partitionBy(
        "endpoint_id", "frame_type", "time_block"
    ).orderBy(desc("time"))
    delay_us = clock.elapsed_us("time", "answer.time")
    return (
        requests.unionByName(
            with_overlapping_time_blocks(responses, "time", after_us=timeout_us),
            allowMissingColumns=True,
        )
        .withColumn("answer", F.min("answer").over(lookahead_window))
        .filter(col("command_id").isNotNull())
        .withColumn("answer", when(delay_us <= timeout_us, col("answer")))
        .select(
            "command_id",
            "endpoint_id",
            "command",
            "answer.stream_id",
            "answer.seq",
            delay_us.alias("delay_us"),
        )
    )
