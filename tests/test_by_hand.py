"""Test order-dependent queries on small synthetic inputs against hand-computed results.

Times are offsets in microseconds from midnight, which is a boundary between two time blocks.
``SEQ_BLOCK_BOUNDARY`` is the first ``seq`` of a sequence block.
"""

import math

import pytest

from phasorlake.functions.clock import MILLISECOND as MS
from phasorlake.functions.clock import MINUTE, SECOND
from phasorlake.operators.frames import first_frames
from phasorlake.plans.series import SEQ_BLOCK_BITS
from phasorlake.queries import all_queries
from tests.builders import HEADER, SOC, Pmu, config_frame, flip_bit, data_frame, frame
from tests.odd_rows import MIDNIGHT as T
from tests.support import assert_same_rows, make_dataframe, land

SEQ_BLOCK_BOUNDARY = 1 << SEQ_BLOCK_BITS
PMU = Pmu(phasors=0, digitals=1)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        for name, rows in tables.items():
            land(tmp_path / f"{name}.parquet", name, rows)
        assert_same_rows(
            all_queries()[query_name](spark, str(tmp_path)), expected, tolerance=1e-9
        )

    return assert_query_result


def make_data_row(seq, time=0, received=MINUTE, quality=0, **values):
    seconds, fraction = divmod(time, SECOND)
    data = data_frame(
        PMU.measure(**values), soc=SOC + seconds, fraction=fraction, quality=quality
    )
    return "s", seq, data, T + received


def make_config_row(seq=0, **settings):
    return "s", seq, config_frame(PMU, **settings), T


def session(stream_id, opened=0, closed=None, reason=None, endpoint="e"):
    return (
        stream_id,
        endpoint,
        T + opened,
        None if closed is None else T + closed,
        reason,
    )


def make_reading(time, freq_hz=50.0, pmu_id=1, volts=(), stat=0, received=0):
    return (
        pmu_id,
        T + time,
        T + received,
        stat,
        freq_hz,
        0.0,
        [(v, 0.0) for v in volts],
        [],
    )


def site(pmu_id, area="north", endpoint="e", station=None, nominal_hz=50):
    return pmu_id, endpoint, pmu_id, station, area, nominal_hz, 100.0


def test_config_history(check):
    frames = [
        ("a", 0, config_frame(PMU, rate=-2, soc=SOC + 9), T),
        ("a", 1, config_frame(PMU, soc=SOC - 5), T),
        *[("B", SEQ_BLOCK_BOUNDARY - 1, config_frame(PMU, soc=SOC + 1), T)] * 2,
        ("B", SEQ_BLOCK_BOUNDARY, config_frame(PMU, soc=SOC + 2), T),
        ("z", 7, config_frame(PMU), T),
        ("unknown", 0, config_frame(), T),
    ]
    expected = [
        ("e", 1, "z", 7, 3, 1, 50, T, T + 9 * SECOND),
        ("e", 2, "a", 0, 1, 1, -2, T + 9 * SECOND, T - 5 * SECOND),
        ("e", 3, "a", 1, 1, 1, 50, T - 5 * SECOND, None),
    ]
    sessions = [session("a"), session("B"), session("z", -1)]
    check("config_history", expected, frames=frames, device_sessions=sessions)


def test_channel_changes(check):
    frames = [
        ("B", SEQ_BLOCK_BOUNDARY - 1, config_frame(Pmu(phasors=2, scale=5)), T),
        ("B", SEQ_BLOCK_BOUNDARY, config_frame(Pmu(phasors=2, scale=6)), T),
        ("a", 0, config_frame(Pmu(phasors=1, analogs=1, format=0, scale=6)), T),
    ]
    expected = [
        ("e", "a", 0, 1, "phasor", 1, "changed", "CH0", "CH0", "V", "V", 0, 6),
        ("e", "a", 0, 1, "phasor", 2, "removed", "CH1", None, "I", None, 0, None),
        ("e", "a", 0, 1, "analog", 1, "added", None, "CH1", None, "RMS", None, 6),
    ]
    check(
        "channel_changes",
        expected,
        frames=frames,
        device_sessions=[session("a"), session("B")],
    )


def test_registry_audit(check):
    latest_config = config_frame(
        Pmu("North", 1), Pmu("second block", 1), Pmu("É", 2), Pmu("new", 5)
    )
    frames = [("a", 0, latest_config, T), ("B", 9, config_frame(Pmu("old", 3)), T)]
    sites = [
        site(1, station=" NORTH ", nominal_hz=60),
        site(2, station="é", nominal_hz=None),
        site(3),
        site(4, endpoint="quiet"),
    ]
    expected = [
        ("e", 1, "matched", 1, "North", False, True),
        ("e", 2, "matched", 2, "É", True, None),
        ("e", 3, "missing", 3, None, None, None),
        ("quiet", 4, "silent", 4, None, None, None),
        ("e", 5, "unregistered", None, "new", None, None),
    ]
    sessions = [session("a"), session("B")]
    check(
        "registry_audit",
        expected,
        frames=frames,
        device_sessions=sessions,
        pmu_sites=sites,
    )


def test_endpoint_outages(check):
    sessions = [
        session("long", -50, 10),
        session("inside", -40, -30),
        session("also inside", 2, 3),
        session("touching", 10, 20),
        session("never closed", 30),
        session("backwards", 30 * MINUTE, 0),
        *(
            session(f"refused {opened}", opened, 99, "refused")
            for opened in (19, 20, 29, 30 * MINUTE)
        ),
    ]
    expected = [
        ("e", T + 20, T + 30, 10, 2),
        ("e", T + 30, T + 30 * MINUTE, 30 * MINUTE - 30, 0),
    ]
    check("endpoint_outages", expected, device_sessions=sessions)


def test_command_responses(check):
    issue_times = {1: -2 * SECOND - 1, 2: -2 * SECOND, 3: 0, 4: 1}
    commands = [
        (command_id, "e", 0, 9, T + time, 3) for command_id, time in issue_times.items()
    ]
    commands += [
        commands[1],
        (5, "e", 0, 9, T, 5),
        (6, "e", 0, 9, T, 2),
        (7, "e", 0, 9, None, 3),
    ]
    frames = [
        (stream_id, seq, frame(HEADER), T)
        for stream_id, seq in (("a", 1), ("B", 8), ("B", 7))
    ]
    frames.append(("B", 0, flip_bit(frame(HEADER)), T - 1))
    no_response = None, None, None
    expected = [
        (1, "e", 3, *no_response),
        (2, "e", 3, "B", 7, 2 * SECOND),
        (3, "e", 3, "B", 7, 0),
        (4, "e", 3, *no_response),
        (5, "e", 5, *no_response),
    ]
    sessions = [session("a"), session("B")]
    check(
        "command_responses",
        expected,
        commands=commands,
        frames=frames,
        device_sessions=sessions,
    )


def test_data_gaps(check):
    frames = [
        *(
            make_config_row(),
            make_data_row(2, -40 * MS + 1),
            make_data_row(1, -10 * MS),
            make_data_row(SEQ_BLOCK_BOUNDARY, 20 * MS),
        ),
        *(
            make_config_row(SEQ_BLOCK_BOUNDARY + 1, rate=-2),
            make_data_row(SEQ_BLOCK_BOUNDARY + 2, 20 * MS),
            make_data_row(SEQ_BLOCK_BOUNDARY + 3, 40 * MS),
        ),
        *(
            make_config_row(SEQ_BLOCK_BOUNDARY + 4, rate=0),
            make_data_row(SEQ_BLOCK_BOUNDARY + 5, 20 * MINUTE),
        ),
        make_data_row(SEQ_BLOCK_BOUNDARY + 6, 50 * MINUTE),
    ]
    expected = [
        ("s", T - 10 * MS, T + 20 * MS, 50, 1),
        ("s", T + 40 * MS, T + 20 * MINUTE, -2, 599),
    ]
    check("data_gaps", expected, frames=frames)


def test_clock_faults(check):
    frames = [
        *(make_config_row(), make_data_row(1, 5, quality=0x0F)),
        make_data_row(SEQ_BLOCK_BOUNDARY - 1, 7, received=7, quality=0xFE),
        *(
            make_data_row(SEQ_BLOCK_BOUNDARY, 7),
            make_data_row(SEQ_BLOCK_BOUNDARY, 7),
            make_data_row(3 * SEQ_BLOCK_BOUNDARY, 6),
            make_data_row(4 * SEQ_BLOCK_BOUNDARY, 9, received=8),
        ),
    ]
    expected = [
        ("s", 1, T + 5, None, False, False, False, True),
        ("s", SEQ_BLOCK_BOUNDARY, T + 7, T + 7, True, False, False, False),
        ("s", 3 * SEQ_BLOCK_BOUNDARY, T + 6, T + 7, False, True, False, False),
        ("s", 4 * SEQ_BLOCK_BOUNDARY, T + 9, T + 6, False, False, True, False),
    ]
    check("clock_faults", expected, frames=frames)


def test_status_episodes(check):
    frames = [
        *(
            make_config_row(),
            make_data_row(SEQ_BLOCK_BOUNDARY - 1, 1, stat=0x4000),
            make_data_row(SEQ_BLOCK_BOUNDARY, 2, stat=0xA000),
        ),
        *(
            make_data_row(3 * SEQ_BLOCK_BOUNDARY, 3, stat=0x2800),
            make_config_row(3 * SEQ_BLOCK_BOUNDARY + 1, time_base=0),
        ),
        make_data_row(4 * SEQ_BLOCK_BOUNDARY, 4, stat=0x2000),
    ]
    expected = [
        (
            "s",
            1,
            "data_error",
            SEQ_BLOCK_BOUNDARY - 1,
            SEQ_BLOCK_BOUNDARY,
            2,
            T + 1,
            T + 2,
            False,
        ),
        (
            "s",
            1,
            "sync_lost",
            SEQ_BLOCK_BOUNDARY,
            4 * SEQ_BLOCK_BOUNDARY,
            3,
            T + 2,
            None,
            True,
        ),
        (
            "s",
            1,
            "triggered",
            3 * SEQ_BLOCK_BOUNDARY,
            3 * SEQ_BLOCK_BOUNDARY,
            1,
            T + 3,
            T + 3,
            False,
        ),
    ]
    check("status_episodes", expected, frames=frames)


def test_digital_transitions(check):
    # Bits 7-0 are normally set, and bits 11-8 are not valid.
    frames = [
        *(make_config_row(), make_data_row(SEQ_BLOCK_BOUNDARY - 1, 1, word=0x0001)),
        *(
            make_data_row(SEQ_BLOCK_BOUNDARY, 2, word=0xFFFF, stat=0x4000),
            make_data_row(2 * SEQ_BLOCK_BOUNDARY, 3, word=0x8102),
        ),
    ]
    expected = [
        (
            "s",
            2 * SEQ_BLOCK_BOUNDARY,
            1,
            1,
            0,
            SEQ_BLOCK_BOUNDARY - 1,
            T + 3,
            "CH0",
            False,
            False,
        ),
        (
            "s",
            2 * SEQ_BLOCK_BOUNDARY,
            1,
            1,
            1,
            SEQ_BLOCK_BOUNDARY - 1,
            T + 3,
            "CH1",
            True,
            True,
        ),
        (
            "s",
            2 * SEQ_BLOCK_BOUNDARY,
            1,
            1,
            15,
            SEQ_BLOCK_BOUNDARY - 1,
            T + 3,
            "CH15",
            True,
            False,
        ),
    ]
    check("digital_transitions", expected, frames=frames)


def test_voltage_sags(check):
    volts_by_time = {
        -2 * SECOND: [90.0],
        -SECOND: [100.0, 89.0],
        0: [math.nan, 91.9],
        SECOND: [92.0],
        2 * SECOND: [91.0],
        3 * SECOND: [50.0],
        4 * SECOND + 1: [91.0],
        5 * SECOND: [10.0],
    }
    readings = [
        make_reading(time, volts=phases) for time, phases in volts_by_time.items()
    ]
    readings.append(make_reading(-1, volts=[100.0], stat=0x2000))
    expected = [
        (1, T - SECOND, T, 2, 0.89, True),
        (1, T + 3 * SECOND, T + 3 * SECOND, 1, 0.5, False),
        (1, T + 5 * SECOND, T + 5 * SECOND, 1, 0.1, False),
    ]
    check("voltage_sags", expected, readings=readings, pmu_sites=[site(1)])


def test_align_readings(check):
    readings = [
        make_reading(0, 10.0, 1, stat=0x8000, received=5),
        *[make_reading(0, 50.0, 2, received=6)] * 2,
        make_reading(0, 51.0, 3, received=5 + 100 * MS),
        make_reading(0, 99.0, 4, received=6 + 100 * MS),
        make_reading(0, 99.0, 6),
        make_reading(-1, math.inf, 5),
    ]
    expected = [
        ("north", T, T + 5 + 100 * MS, 3, 1, 1, 50.5, 1.0),
        ("north", T - 1, T + 100 * MS, 1, 0, 4, None, None),
    ]
    sites = [*map(site, range(1, 6)), site(6, area=None)]
    check("align_readings", expected, readings=readings, pmu_sites=sites)


def test_resample_frequency(check):
    readings = [
        make_reading(-450 * MS, 50.0),
        make_reading(0, math.nan),
        make_reading(550 * MS, 51.0),
    ]
    readings += [
        make_reading(1550 * MS + 1, 52.0),
        *[make_reading(1600 * MS, 53.0)] * 2,
    ]
    interpolated = [
        50.05,
        50.15,
        50.25,
        50.35,
        50.45,
        50.55,
        50.65,
        50.75,
        50.85,
        50.95,
    ]
    expected = [
        (1, T + step * 100 * MS, hz, True) for step, hz in enumerate(interpolated, -4)
    ]
    check(
        "resample_frequency",
        [*expected, (1, T + 1600 * MS, 53.0, False)],
        readings=readings,
    )


def test_steepest_rocof(check):
    window = 500 * MS
    readings = [
        make_reading(n * window, hz)
        for n, hz in enumerate([50.0, 49.0, 50.0, 49.0], -2)
    ]
    readings += [
        make_reading(t, hz, pmu_id)
        for pmu_id in range(2, 12)
        for t, hz in ((-window, 50.0), (0, 49.0))
    ]
    readings += [
        make_reading(window + 1, 0.0, 2),
        make_reading(0, 0.0, 99),
        make_reading(window, 50.0, 99),
    ]
    expected = [("north", 1, 1, T - window, -2.0), ("north", 2, 1, T, 2.0)]
    expected += [("north", pmu_id + 1, pmu_id, T, -2.0) for pmu_id in range(2, 10)]
    check(
        "steepest_rocof",
        expected,
        readings=readings,
        pmu_sites=list(map(site, range(1, 12))),
    )


def test_first_frames(check, spark):
    data = data_frame()
    seqs = range(SEQ_BLOCK_BOUNDARY - 60, SEQ_BLOCK_BOUNDARY + 60, 2)
    frames = [("s", seq, data, T - seq) for seq in seqs] * 2
    frames += [
        ("s", 0, flip_bit(data), T),
        ("s", 1, frame(HEADER), T),
        ("short", 9, data, T),
    ]
    expected = [
        ("short", 9, 1),
        *(("s", seq, frame_number) for frame_number, seq in enumerate(seqs, 1)),
    ]
    check(
        "first_frames",
        [(*row, data.hex().upper()) for row in expected[:51]],
        frames=frames,
    )
    result_df = first_frames(make_dataframe(spark, "frames", frames), count=5000)
    assert_same_rows(result_df.select("stream_id", "seq", "frame_number"), expected)


def test_frame_counts(check):
    frames = [
        *(
            make_data_row(-1),
            make_config_row(),
            make_data_row(1, -1),
            make_data_row(2, 0),
            make_data_row(2, 0),
            make_data_row(SEQ_BLOCK_BOUNDARY, 0),
        ),
        *(
            make_data_row(SEQ_BLOCK_BOUNDARY + 1, SECOND - 1),
            make_data_row(SEQ_BLOCK_BOUNDARY + 2, SECOND),
            make_data_row(SEQ_BLOCK_BOUNDARY + 3, -T),
        ),
        *(
            make_config_row(SEQ_BLOCK_BOUNDARY + 4, time_base=0),
            make_data_row(SEQ_BLOCK_BOUNDARY + 5),
        ),
        *(
            ("s", SEQ_BLOCK_BOUNDARY + 6, config_frame(), T),
            ("s", SEQ_BLOCK_BOUNDARY + 7, data_frame(), T),
        ),
    ]
    expected = [("s", 0, 1), ("s", T - SECOND, 1), ("s", T, 3), ("s", T + SECOND, 1)]
    check("frame_counts", expected, frames=frames)
