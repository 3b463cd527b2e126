"""Synthetic edge-case rows for the input tables, spanning every kind of block boundary.

Streams cross ``seq`` blocks and byte segments; readings cross time blocks, midnight and the Unix
epoch. Some frames are deliberately corrupt, and every table except the registry has duplicate rows.
"""

import math
import random
from collections.abc import Iterator

from phasorlake.functions.clock import DAY, HOUR, MILLISECOND, SECOND
from phasorlake.operators.splitting import LOOKAHEAD, SEGMENT_BYTES
from phasorlake.plans.series import SEQ_BLOCK_BITS, TIME_BLOCK_US
from tests import builders
from tests.builders import SOC, Pmu, config_frame, data_frame, frame

MIDNIGHT = SOC * SECOND
STREAMS = ["", "odd/1", "_odd 2", ".odd%3+", "ödd=4", "odd-5", "odd-6", "odd-7"]
ENDPOINTS = ["", "odd/é*", "odd-b"]
STATIONS = [
    "",
    'a,"b"\\',
    "two\nlines\r\n.",
    "\xa0café\x85",
    " padded\0",
    "x\0y\rz",
    "North",
]
PMU_IDS = range(-2, 7)

_SEQ_BLOCK_SIZE = 1 << SEQ_BLOCK_BITS
_INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]


def _with_duplicates(rows: list, rng: random.Random) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def generate_device_traffic(rng: random.Random, num_frames: int) -> Iterator[bytes]:
    """Yield a random mix of valid and malformed frames to simulate an unreliable device."""
    pmus, stat, word, tick, current_config = [Pmu()], 0, 0, 0, config_frame(Pmu())
    for _ in range(num_frames):
        draw = rng.random()
        if draw < 0.05:
            pmus = [
                Pmu(
                    rng.choice(STATIONS),
                    rng.randrange(3),
                    rng.randrange(16),
                    *rng.choices(range(3), k=3),
                    scale=rng.choice([7, -2]),
                )
                for _ in range(rng.choice([0, 1, 2, 2, 3]))
            ]
            time_base = rng.choice([0, 3, 1_000_000, 1_000_000, 0x7F_FFFFFF])
            current_config = config_frame(
                *pmus, time_base=time_base, rate=rng.choice([50, 50, 32_767, 0, -2])
            )
            yield current_config
        elif draw < 0.1:
            yield current_config
        elif draw < 0.11:
            yield frame(
                builders.CONFIG_2,
                rng.choice([b"", current_config[14:-3], b"\xff" * 40]),
            )
        elif draw < 0.15:
            yield frame(
                rng.choice(
                    [
                        builders.HEADER,
                        builders.CONFIG_1,
                        builders.CONFIG_3,
                        0x27,
                        0x7F,
                        0x82,
                    ]
                ),
                b"\xaa",
            )
        elif draw < 0.19:
            yield rng.choice(
                [
                    b"",
                    b"\xaa",
                    current_config[:-1],
                    current_config[1:],
                    builders.flip_bit(current_config),
                ]
            )
        else:
            stat = (
                rng.choice([0, 0, 0x0800, 0x2800, 0xC123])
                if rng.random() < 0.1
                else stat
            )
            word = rng.randrange(1 << 16) if rng.random() < 0.1 else word
            tick += rng.choice([1] * 12 + [0, -1, 2, 170])
            soc = rng.choice([SOC + tick // 50] * 40 + [0, 0xFFFFFFFF])
            blocks = [
                p.noise(rng) if rng.random() < 0.2 else p.measure(-25, stat, word)
                for p in pmus
            ]
            yield data_frame(
                *blocks,
                soc=soc,
                fraction=tick % 50 * 20_000,
                quality=rng.choice([0] * 9 + [0x8F]),
            )


def frames(rng: random.Random) -> list[tuple]:
    rows = []
    for stream_id in STREAMS:
        seq = rng.choice([-70, _SEQ_BLOCK_SIZE - 70, (1 << 40) - 70])
        for index, data in enumerate([*generate_device_traffic(rng, 260), None]):
            seq += rng.choice(
                [1] * 30
                + [2, _SEQ_BLOCK_SIZE // 3, _SEQ_BLOCK_SIZE, 5 * _SEQ_BLOCK_SIZE]
            )
            delay = rng.choice([0] * 12 + [DAY, -DAY, 90 * DAY])
            rows.append(
                (
                    stream_id,
                    seq,
                    data,
                    MIDNIGHT + (index - 100) * 40 * MILLISECOND + delay,
                )
            )
    return _with_duplicates(rows, rng)


def chunks(rng: random.Random) -> list[tuple]:
    rows = [("only-empty", 5, b"", MIDNIGHT)]
    for stream_id in STREAMS:
        raw_frames = list(generate_device_traffic(rng, 120))
        raw_frames.insert(60, frame(builders.HEADER, b"".join(raw_frames[:6])))
        start_offset = rng.choice(
            [
                0,
                -2_000,
                SEGMENT_BYTES - LOOKAHEAD - 2_000,
                (SEGMENT_BYTES << 12) - 2_000,
            ]
        )
        for offset, payload in builders.split_into_chunks(
            b"".join(raw_frames), [1, 7, 60, 300], rng, start_offset
        ):
            if rng.random() > 0.02:
                overlap = rng.randbytes(rng.choice([0] * 30 + [9]))
                rows.append((stream_id, offset, payload + overlap, MIDNIGHT))
    return _with_duplicates(rows, rng)


def device_sessions(rng: random.Random) -> list[tuple]:
    rows = []
    for stream_id in [*STREAMS[:-1], *(f"odd-attempt-{n}" for n in range(150))]:
        opened = MIDNIGHT + rng.randrange(2 if stream_id in STREAMS else 60) * 3 * HOUR
        closed = rng.choice(
            [
                None,
                opened,
                opened - 1,
                opened + 3 * HOUR,
                opened + HOUR,
                opened + 30 * HOUR,
            ]
        )
        reason = rng.choice(
            ["refused", "refused", "refused", "stopped", "io_error", "Refused", None]
        )
        rows.append((stream_id, rng.choice(ENDPOINTS), opened, closed, reason))
    return [*rows, ("odd-ancient", "odd-gone", -1, (1 << 32) * SECOND, "stopped")]


def commands(rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(1, 120):
        traffic_time = MIDNIGHT + rng.randrange(-160, 160) * 40 * MILLISECOND
        issued_at = rng.choice(
            [traffic_time] * 8 + [None, -1, (1 << 32) * SECOND - 1, (1 << 32) * SECOND]
        )
        idcode = rng.choice([0, 7, 7, 65_535, 65_536, -1, None])
        command = rng.choice([3, 4, 5, 5, 6, 0, 1, 65_535, 65_536, -5, None])
        rows.append((-index, rng.choice(ENDPOINTS), 1, idcode, issued_at, command))
    return _with_duplicates(rows, rng)


def _generate_recording(
    rng: random.Random, pmu_id: int, midpoint_us: int
) -> Iterator[tuple]:
    def maybe_corrupt(value: float) -> float | None:
        return rng.choice(_INVALID_NUMBERS) if rng.random() < 0.01 else value

    def generate_phasors(magnitude: float, angle: float) -> list | None:
        angles = [math.remainder(angle - n * math.tau / 3, math.tau) for n in range(4)]
        phasors = [
            (maybe_corrupt(magnitude + rng.random()), maybe_corrupt(a)) for a in angles
        ]
        return rng.choice([phasors[:3]] * 30 + [phasors, phasors[:1], [], [None], None])

    step = rng.choice([50, 100, 100]) * MILLISECOND
    time = midpoint_us - 8 * SECOND
    freq_hz = 50.0
    volts = 1_000.0
    stat = 0
    jitter = 0.002
    while time < midpoint_us + 8 * SECOND:
        if rng.random() < 0.06:
            freq_hz = rng.choice([50.0, 50.0, 50.15, 50.3, 49.85, 49.6])
            volts = rng.choice([1_000.0, 910.0, 850.0])
            jitter = rng.choice([0, 0.002, 0.002])
            stat = rng.choice([0, 0, 0, 0x0800])
        angle = (time - midpoint_us) / SECOND * (4 + pmu_id / 10)
        yield (
            pmu_id,
            time,
            time + rng.choice([0, 30, 100, 101, 1_000, 1_001]) * MILLISECOND,
            rng.choice([stat] * 60 + [None, 0x2000, 0x4000, -1]),
            maybe_corrupt(freq_hz + rng.gauss(0, jitter)),
            maybe_corrupt(rng.gauss(0, 0.01)),
            generate_phasors(rng.choice([volts] * 9 + [910.0]), angle),
            generate_phasors(100.0, angle - 0.3),
        )
        time += rng.choice([step] * 80 + [250 * MILLISECOND, SECOND, SECOND + step])


def readings(rng: random.Random) -> list[tuple]:
    midpoints = [0, MIDNIGHT, MIDNIGHT + TIME_BLOCK_US, (SOC >> 16 << 16) * SECOND]
    return _with_duplicates(
        [
            row
            for pmu in PMU_IDS
            for ts in midpoints
            for row in _generate_recording(rng, pmu, ts)
        ],
        rng,
    )


def reading_backfills(rng: random.Random) -> list[tuple]:
    uploads = [
        row
        for _ in range(3)
        for row in _generate_recording(rng, 1, MIDNIGHT)
        if rng.random() < 0.3
    ]
    return _with_duplicates(
        [(-index, *row) for index, row in enumerate(uploads, 1)], rng
    )


def recorder_readings(rng: random.Random) -> list[tuple]:
    return [
        (pmu_id, time, stat, freq_hz)
        for pmu_id, time, _, stat, freq_hz, *_ in readings(rng)
    ]


def review_windows(_: random.Random) -> list[tuple]:
    return [
        (-1, 1, -DAY, 50 * 365 * DAY, None),
        (-2, 1, MIDNIGHT, MIDNIGHT, "normal"),
        (-3, 1, MIDNIGHT + SECOND, MIDNIGHT - SECOND, "normal"),
        (-4, 2, MIDNIGHT - 2 * SECOND, MIDNIGHT + 2 * SECOND, ""),
        (-5, 2, -3 * SECOND, 3 * SECOND, "only in a test window"),
    ]


def endpoints(_: random.Random) -> list[tuple]:
    return [
        ("", "a.invalid", 4712, None),
        ("odd/é*", "a.invalid", 4712, 65_536),
        ("odd-b", None, 4712, 0),
    ]


def pmu_sites(rng: random.Random) -> list[tuple]:
    areas = ["odd", "odd", "odd", "odd", "Odd", "", None, None]
    volts = [1_000.0] * 5 + [0.0, math.nan, None]
    return [
        (
            pmu,
            ENDPOINTS[n % 3],
            n // 3,
            rng.choice([" NORTH ", "", None]),
            areas[n],
            50 if n != 3 else None,
            volts[n],
        )
        for n, pmu in enumerate(PMU_IDS[:-1])
    ]


def grid_lines(_: random.Random) -> list[tuple]:
    pmu_pairs = [
        (-2, -1),
        (-1, -2),
        (-1, 0),
        (0, 1),
        (1, -2),
        (1, 2),
        (3, 2),
        (3, 4),
        (4, 4),
        (5, None),
        (6, 99),
        (5, 6),
    ]
    impedances = [(1.0, 8.0)] * 7 + [
        (0.0, 0.0),
        (1.0, 8.0),
        (1.0, 8.0),
        (2.0, 5.0),
        (None, math.inf),
    ]
    return [
        (-n, *pair, *z, n != 3)
        for n, (pair, z) in enumerate(zip(pmu_pairs, impedances), 1)
    ]


ROW_GENERATORS = {
    generator.__name__: generator
    for generator in (
        frames,
        chunks,
        device_sessions,
        commands,
        readings,
        reading_backfills,
        recorder_readings,
        review_windows,
        endpoints,
        pmu_sites,
        grid_lines,
    )
}


def edge_case_rows(table_name: str, seed: int = 1) -> list[tuple]:
    """Generate edge-case rows for the given input table."""
    return ROW_GENERATORS[table_name](random.Random(seed))
