"""Test decoding of reference frames and bit-exact round trips of ``struct``-packed values."""

import math
import random
import struct
from binascii import crc_hqx

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from phasorlake.functions import wire
from phasorlake.functions.checksum import crc16
from phasorlake.functions.layout import BlockShape
from phasorlake.operators import binding, configs, frames, legacy, measurements, records
from tests import builders
from tests.builders import Pmu, config_frame, flip_bit, data_frame, frame
from tests.support import make_dataframe, collect_rows

# The example frames of IEEE C37.118.2, with their published checksums.
_CHANNEL_NAMES = ["VA", "VB", "VC", "I1", "ANALOG1", "ANALOG2", "ANALOG3"]
_CHANNEL_NAMES += [f"BREAKER {breaker_id} STATUS" for breaker_id in "123456789ABCDEFG"]
EXAMPLE_CONFIG = (
    bytes.fromhex("AA3101C61E36448527F056071098000F42400001")
    + b"Station A".ljust(16)
    + bytes.fromhex("1E360004000400030001")
    + b"".join(name.encode().ljust(16) for name in _CHANNEL_NAMES)
    + bytes.fromhex(
        "000DF847000DF847000DF8470100B2D0 000000010100000102000001 0000FFFF"
    )
    + bytes.fromhex("00000016001ED5D1")
)
EXAMPLE_DATA = bytes.fromhex(
    "AA0100341E3644853600000041B10000392B0000E36ACE7CE36A318304440000"
    "09C4000042C80000447A0000461C40003C12D43F"
)


def make_frames_df(spark, *raw_frames):
    return make_dataframe(
        spark, "frames", [("s", seq, data, 0) for seq, data in enumerate(raw_frames)]
    )


@pytest.fixture(scope="module")
def example(spark):
    return make_frames_df(spark, EXAMPLE_CONFIG, EXAMPLE_DATA)


def test_crc_matches_standard_check_value(spark):
    assert spark.range(1).select(crc16(lit(b"123456789"))).first()[0] == 0x29B1


def test_decodes_example_config(example):
    config = configs.decode_configs(configs.configurations(example)).first()
    assert config[2:10] == (454, 7734, 1149577200, 86, 463000, 1_000_000, 1, 30)
    (pmu,) = config.pmus
    assert pmu[:8] == ("Station A", 7734, False, True, False, False, 60, 22)
    assert pmu.phasors[2:] == [("VC", "V", 915527), ("I1", "I", 45776)]
    assert pmu.analogs == [
        ("ANALOG1", "PoW", 1),
        ("ANALOG2", "RMS", 1),
        ("ANALOG3", "Peak", 1),
    ]
    assert pmu.digitals == [(_CHANNEL_NAMES[7:], 0, 0xFFFF)]


def test_filter_on_decoded_values_skips_undecodable_frames(spark):
    pmu = Pmu(format=0)
    raw_frames = [
        data_frame(),
        config_frame(pmu),
        data_frame(pmu.measure(freq=-7)),
        data_frame(),
    ]
    decoded_df = records.decode_data(
        binding.bind_records(make_frames_df(spark, *raw_frames))
    )
    assert [
        row.pmus[0].freq for row in decoded_df.filter("pmus[0].freq < 0").collect()
    ] == [-7]


def test_decodes_example_data_to_raw_and_scaled_values(example):
    bound_df = binding.bind_records(example)
    phasors = [(14635, 0), (-7318, -12676), (-7318, 12675), (1092, 0)]
    assert records.decode_data(bound_df).first().pmus == [
        (0, phasors, 2500, 0, [100, 1000, 10000], [15378])
    ]
    scaled = {
        row.channel_name: row
        for row in measurements.to_engineering_units(bound_df).collect()
    }
    assert scaled["VA"].freq_hz == 62.5
    assert scaled["VA"].magnitude == pytest.approx(133987.37645)
    assert scaled["I1"].re == pytest.approx(499.87392)
    assert scaled["VB"].angle_rad == pytest.approx(-math.tau / 3, abs=1e-3)


def test_legacy_records_use_unsigned_integers_and_invert_two_flags(example):
    record = legacy.to_legacy_records(binding.bind_records(example)).first()
    assert record.raw_values[2:4] == [58218, 52860]
    assert (record.trigger_text, record.modified_text) == (
        "Trigger detected",
        "Data Modified",
    )
    legacy_time_df = legacy.with_legacy_time(example).select(
        "legacy_quality", "legacy_fraction"
    )
    assert sorted(collect_rows(legacy_time_df)) == [(152, 5637904), (177, 65)]


def test_config_report_supports_unsigned_scales_and_rates(spark):
    configs_df = configs.configurations(
        make_frames_df(
            spark, config_frame(Pmu(phasors=1, analogs=1, scale=-2), rate=-5)
        )
    )
    for signed, expected in (
        (True, ("(RMS,-2)", "-5")),
        (False, ("(RMS,16777214)", "65531")),
    ):
        report = dict(
            collect_rows(
                configs.config_report(configs_df, signed).select(
                    "field_key", "field_value"
                )
            )
        )
        assert (report["1-ANUNIT"], report["DATA_RATE"]) == expected


def test_float_decoding_is_exact_for_every_sign_and_exponent(spark):
    rng = random.Random(0)
    mantissas = [0, 1, 0x7FFFFF, *(rng.getrandbits(23) for _ in range(20))]
    patterns = [
        ((sign_exponent << 23 | mantissa).to_bytes(4),)
        for sign_exponent in range(512)
        for mantissa in mantissas
    ]
    decoded_df = spark.createDataFrame(patterns, "p binary").selectExpr(
        "p", wire.number("p", 0, True)
    )
    for pattern, value in collect_rows(decoded_df):
        assert repr(value) == repr(struct.unpack(">f", pattern)[0])


def test_decoding_random_layouts_matches_struct_unpack(spark):
    rng = random.Random(1)
    raw_frames = []
    expected = {}
    for _ in range(60):
        pmus = [
            Pmu("X", 1, rng.getrandbits(16), *rng.choices(range(4), k=3))
            for _ in range(rng.randrange(4))
        ]
        blocks = [pmu.noise(rng) for pmu in pmus]
        raw_frames += [config_frame(*pmus), data_frame(*blocks)]
        expected[len(raw_frames) - 1] = [
            struct.unpack(pmu.value_format(), block) for pmu, block in zip(pmus, blocks)
        ]

    decoded = records.decode_data(
        binding.bind_records(make_frames_df(spark, *raw_frames))
    ).collect()
    assert len(decoded) == len(expected)
    for record in decoded:
        for pmu, expected_values in zip(record.pmus, expected[record.seq], strict=True):
            actual_values = [
                pmu.stat,
                *sum(pmu.phasors, ()),
                pmu.freq,
                pmu.dfreq,
                *pmu.analogs,
                *pmu.digitals,
            ]
            assert repr(list(map(float, actual_values))) == repr(
                list(map(float, expected_values))
            )


def test_frequency_series_selects_pmu_and_preserves_negative_zero(spark):
    float_pmu = Pmu()
    int_pmu = Pmu(format=0, nominal_hz=60)
    bound_df = binding.bind_records(
        make_frames_df(
            spark,
            config_frame(float_pmu, int_pmu, time_base=3),
            data_frame(float_pmu.measure(-0.0), int_pmu.measure(-25), fraction=2),
        )
    )
    (float_row,), (int_row,), missing_pmu_rows = (
        collect_rows(records.frequency_series(bound_df, index)) for index in (1, 2, 3)
    )
    assert (repr(float_row[3]), int_row[3], missing_pmu_rows) == ("-0.0", 59.975, [])
    assert float_row[2] == builders.SOC * 1_000_000 + 666_667


def test_classifies_frame_outcomes(spark):
    data = data_frame(Pmu().measure())
    cases = [
        (data, "no_config"),
        (config_frame(Pmu()), "config"),
        (flip_bit(config_frame(Pmu(phasors=1))), "bad_crc"),
        (frame(builders.CONFIG_1), "other"),
        (data, "record"),
        (EXAMPLE_DATA, "bad_layout"),
        (frame(builders.CONFIG_2, b"too short"), "bad_config"),
        (data, "no_config"),
        (data[:-1], "bad_length"),
        (None, "bad_sync"),
    ]
    raw_frames, outcomes = zip(*cases)
    result_df = binding.frame_outcomes(make_frames_df(spark, *raw_frames)).select(
        "seq", "outcome"
    )
    assert sorted(collect_rows(result_df)) == list(enumerate(outcomes))


def test_any_single_flipped_bit_is_rejected(spark):
    corrupted_df = make_frames_df(
        spark, *(flip_bit(EXAMPLE_DATA, bit) for bit in range(8 * len(EXAMPLE_DATA)))
    )
    assert frames.validate_frames(corrupted_df).isEmpty()
    reason_counts = dict(
        collect_rows(frames.get_rejected_frames(corrupted_df).groupBy("reason").count())
    )
    assert reason_counts == {"bad_sync": 8, "bad_length": 16, "bad_crc": 392}


def test_strict_mode_raises_only_on_corrupt_frames(spark, example):
    assert frames.validate_frames(example, strict=True).count() == 2
    assert frames.get_rejected_frames(example, strict=True).count() == 0
    with pytest.raises(
        SparkRuntimeException, match=r"\(bad_crc\) in stream s at seq 1"
    ):
        frames.get_rejected_frames(
            make_frames_df(spark, EXAMPLE_DATA, flip_bit(EXAMPLE_DATA)), strict=True
        ).collect()


def test_integers_can_be_read_unsigned(example):
    (pmu,) = (
        records.decode_data(binding.bind_records(example), signed=False).first().pmus
    )
    assert pmu.phasors[1] == (58218, 52860)


def test_fixed_layout_decodes_without_config_frame(spark):
    pmu = Pmu(format=1, phasors=1, analogs=1, digitals=1)
    frames_df = make_frames_df(
        spark, data_frame(pmu.measure(-25), pmu.measure(40, word=6)), EXAMPLE_DATA
    )
    bound_df = records.bind_fixed_layout(
        frames_df, BlockShape(False, False, False, True, 1, 1, 1), pmu_count=2
    )
    fields_df = records.select_fields(
        bound_df.filter("outcome = 'record'"),
        ["1-FREQ", "2-FREQ", "2-DIGITAL", "3-STAT"],
    )
    assert collect_rows(fields_df) == [("s", 0, -25, 40, [6], None)]
    assert collect_rows(binding.select_rejects(bound_df)) == [
        ("s", 1, EXAMPLE_DATA, "bad_layout")
    ]


@pytest.mark.parametrize("key", ["FREQ", "0-FREQ", "1-SOC", "1-freq"])
def test_select_fields_rejects_unknown_keys(example, key):
    with pytest.raises(ValueError):
        records.select_fields(example, [key])


def test_example_frames_have_valid_checksums():
    assert crc_hqx(EXAMPLE_CONFIG, 0xFFFF) == crc_hqx(EXAMPLE_DATA, 0xFFFF) == 0
