"""Event logs derived from the status and digital words of consecutive records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, posexplode

from phasorlake.functions import status, wire
from phasorlake.functions.layout import DataBlock
from phasorlake.operators.configs import explode_channels, explode_pmus
from phasorlake.operators.measurements import extract_pmu_status
from phasorlake.plans.series import (
    Series,
    filter_with_previous_row,
    sessionize,
    seq_block,
)
from phasorlake.schemas import PMU_ROW_KEY


def status_episodes(records: DataFrame) -> DataFrame:
    """Sessionize each PMU's records into device error, sync loss and trigger episodes.

    Only a record with the flag cleared ends an episode; lost frames and new configurations don't.
    Consecutive records with the same three flags are aggregated first, which makes the per-flag
    sessionization cheap.
    """
    flags = {
        "data_error": status.has_error(),
        "sync_lost": status.get_stat_field("sync_lost"),
        "triggered": status.get_stat_field("triggered"),
    }
    aggregations = {
        "record_count": F.sum,
        "start_time": lambda time: min_by(time, "seq"),
        "end_time": lambda time: max_by(time, "seq"),
    }
    states = extract_pmu_status(records).select(
        *PMU_ROW_KEY,
        "seq_block",
        sum(
            is_set.cast("int") * (1 << bit) for bit, is_set in enumerate(flags.values())
        ).alias("state"),
        *wire.columns(
            record_count="1L", start_time="event_time", end_time="event_time"
        ),
    )
    flag_states = (
        sessionize(states, Series.in_stream("pmu_index"), "state", aggregations)
        .select("*", posexplode(lit(list(flags))).alias("bit", "flag"))
        .withColumns(
            {"is_on": expr(wire.is_set("state", "bit")), "seq_block": seq_block("seq")}
        )
    )
    episodes = sessionize(
        flag_states,
        Series.in_stream("pmu_index", "flag"),
        "is_on",
        aggregations,
        keep=col("is_on"),
    )
    return episodes.selectExpr(
        "stream_id",
        "pmu_index",
        "flag",
        "seq AS first_seq",
        "until AS last_seq",
        *aggregations,
        "followed_at IS NULL AS still_open",
    )


def digital_transitions(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Build the sequence-of-events log: each change of a valid breaker or switch input, by name.

    Words from a PMU that reports an error are skipped. Names and masks are much larger than the
    words, so they are joined only after filtering to the words that changed.
    """
    healthy_pmus = extract_pmu_status(records).filter(~status.has_error())
    words = explode_channels(
        healthy_pmus, "array_repeat(0, pmu.digital_count)", "word_index"
    ).select(
        *PMU_ROW_KEY,
        "word_index",
        "seq_block",
        "config_seq",
        "event_time",
        *wire.columns(word=DataBlock().digital("word_index - 1")),
    )
    changed_words = filter_with_previous_row(
        words,
        Series.in_stream("pmu_index", "word_index"),
        ["seq", "word"],
        expr("word != previous.word"),
    )
    channel_metadata = explode_channels(
        explode_pmus(configs), "digital_channels", "word_index"
    ).selectExpr("stream_id", "seq AS config_seq", "pmu_index", "word_index", "channel")
    return (
        changed_words.join(
            channel_metadata, ["stream_id", "config_seq", "pmu_index", "word_index"]
        )
        .selectExpr("*", "posexplode(channel.names) AS (bit_index, channel_name)")
        .filter(wire.is_set("(word ^ previous.word) & channel.valid_mask", "bit_index"))
        .selectExpr(
            *PMU_ROW_KEY,
            "word_index",
            "bit_index",
            "previous.seq AS previous_seq",
            "event_time",
            "channel_name",
            f"{wire.is_set('word', 'bit_index')} AS new_state",
            f"NOT {wire.is_set('word ^ channel.normal_mask', 'bit_index')} AS back_to_normal",
        )
    )
