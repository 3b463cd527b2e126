"""Decoders that return one row per PMU or channel from the output of ``bind_records``.

Each explodes the layout before reading the bytes, so decoding runs in generated code and unused
columns are pruned. Rows are not filtered by STAT.
"""

from pyspark.sql import DataFrame

from phasorlake.functions import status, units, wire
from phasorlake.functions.layout import DataBlock
from phasorlake.operators.configs import explode_channels, explode_pmus
from phasorlake.schemas import PMU_ROW_KEY

_BLOCK = DataBlock()
_FREQUENCY_EXPRS = {
    "freq_hz": units.freq_hz(_BLOCK),
    "rocof_hz_s": units.rocof_hz_s(_BLOCK),
}


def extract_pmu_measurements(records: DataFrame) -> DataFrame:
    """Return one row per record and PMU with its station and all raw values."""
    decoded = explode_pmus(records).select(
        *PMU_ROW_KEY,
        "config_seq",
        "pmu.pmu_idcode",
        "station",
        *wire.columns(**_BLOCK.values()),
    )
    return decoded.select(
        *PMU_ROW_KEY,
        "config_seq",
        "pmu_idcode",
        "station",
        "stat",
        *wire.columns(phasor_a="phasors.a", phasor_b="phasors.b"),
        "freq",
        "dfreq",
        "analogs",
        "digitals",
    )


def extract_pmu_readings(records: DataFrame) -> DataFrame:
    """Apply ``explode_pmus`` and add ``pmu_idcode``, ``stat``, ``freq_hz`` and ``rocof_hz_s``."""
    return explode_pmus(records).select(
        "*", "pmu.pmu_idcode", *wire.columns(stat=_BLOCK.stat(), **_FREQUENCY_EXPRS)
    )


def with_channels(pmus: DataFrame) -> DataFrame:
    """Add arrays ``voltages`` and ``currents`` (polar, scaled), ``analogs`` and ``digitals``."""
    components = units.decode_phasor(_BLOCK, "raw.a", "raw.b", "channel.scale")
    polar = wire.struct(
        magnitude=components["magnitude"], angle_rad=components["angle_rad"]
    )
    scaled_phasor = wire.struct(kind="channel.kind", polar=polar)
    phasors = f"zip_with({_BLOCK.phasors()}, phasor_channels, (raw, channel) -> {scaled_phasor})"
    channel_cols = wire.columns(
        voltages="filter(scaled, p -> p.kind = 'V').polar",
        currents="filter(scaled, p -> p.kind = 'I').polar",
        analogs=_BLOCK.analogs(),
        digitals=_BLOCK.digitals(),
    )
    return pmus.select("*", *wire.columns(scaled=phasors)).select(
        *pmus.columns, *channel_cols
    )


def extract_pmu_status(records: DataFrame) -> DataFrame:
    """Apply ``explode_pmus`` and add the status word as ``stat``."""
    return explode_pmus(records).select("*", *wire.columns(stat=_BLOCK.stat()))


def decode_status_flags(records: DataFrame) -> DataFrame:
    """Decode each PMU's status word into typed flag columns."""
    flag_cols = (status.get_stat_field(name).alias(name) for name in status.STAT_FIELDS)
    return extract_pmu_status(records).select(*PMU_ROW_KEY, "stat", *flag_cols)


def frequency_values(records: DataFrame) -> DataFrame:
    """Return each PMU's raw FREQ and DFREQ, and whether they were encoded as floats."""
    value_cols = wire.columns(
        is_float="pmu.freq_float", freq=_BLOCK.freq(), dfreq=_BLOCK.dfreq()
    )
    return explode_pmus(records).select(*PMU_ROW_KEY, *value_cols)


def extract_phasor_values(records: DataFrame) -> DataFrame:
    """Return raw phasors as ``a`` and ``b``: real and imaginary, or polar magnitude and angle."""
    phasors = explode_channels(
        explode_pmus(records), "array_repeat(0, pmu.phasor_count)"
    )
    value_cols = wire.columns(
        is_float="pmu.phasor_float", **_BLOCK.phasor("channel_index - 1")
    )
    return phasors.select(*PMU_ROW_KEY, "channel_index", "pmu.polar", *value_cols)


def extract_analog_values(records: DataFrame) -> DataFrame:
    """Return each analog value with its channel name.

    Values are left unscaled because the user-defined scale has no standard meaning.
    """
    value_cols = wire.columns(
        channel_name="channel.name", analog_value=_BLOCK.analog("channel_index - 1")
    )
    analogs = explode_channels(explode_pmus(records), "analog_channels")
    return analogs.select(*PMU_ROW_KEY, "channel_index", *value_cols)


def extract_digital_words(records: DataFrame) -> DataFrame:
    """Return each digital word; ``abnormal_bits`` marks valid inputs not in their normal state."""
    words = explode_channels(explode_pmus(records), "digital_channels", "word_index")
    word = _BLOCK.digital("word_index - 1")
    abnormal_bits = f"({word} ^ channel.normal_mask) & channel.valid_mask"
    return words.select(
        *PMU_ROW_KEY,
        "word_index",
        *wire.columns(word=word, abnormal_bits=abnormal_bits),
    )


def to_engineering_units(records: DataFrame) -> DataFrame:
    """Return each phasor in volts or amperes, rectangular and polar, with time and frequency."""
    phasors = explode_channels(extract_pmu_readings(records), "phasor_channels")
    return phasors.select(
        "*", *wire.columns(**_BLOCK.phasor("channel_index - 1"))
    ).select(
        *PMU_ROW_KEY,
        "channel_index",
        *wire.columns(channel_name="channel.name", kind="channel.kind"),
        "event_time",
        *_FREQUENCY_EXPRS,
        *wire.columns(**units.decode_phasor(_BLOCK, "a", "b", "channel.scale")),
    )
