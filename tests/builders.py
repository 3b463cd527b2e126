"""Test frame builders based on ``struct``. All devices and values in the tests are synthetic."""

import random
import struct
from binascii import crc_hqx
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

SOC = 1_704_067_200
DATA = 0x01
HEADER = 0x11
CONFIG_1 = 0x21
CONFIG_2 = 0x31
COMMAND = 0x41
CONFIG_3 = 0x52


@dataclass(frozen=True)
class Pmu:
    """A PMU configuration. Defaults to three rectangular floating-point phasors."""

    station: str = "NORTH"
    idcode: int = 1
    format: int = 0xE
    phasors: int = 3
    analogs: int = 0
    digitals: int = 0
    nominal_hz: int = 50
    scale: int = 100_000

    def announce(self) -> bytes:
        channel_names = [
            f"CH{i}" for i in range(self.phasors + self.analogs + 16 * self.digitals)
        ]
        units = [
            (i % 4 << 24) + (self.scale & 0xFFFFFF)
            for i in range(self.phasors + self.analogs)
        ]
        units += [0x00FF_F0FF] * self.digitals
        return b"".join(
            [
                self.station.encode("latin-1").ljust(16),
                struct.pack(
                    ">5H",
                    self.idcode,
                    self.format,
                    self.phasors,
                    self.analogs,
                    self.digitals,
                ),
                *(name.encode().ljust(16, b"\0") for name in channel_names),
                struct.pack(f">{len(units)}I2H", *units, self.nominal_hz == 50, 7),
            ]
        )

    def value_format(self) -> str:
        """Return the ``struct`` format of the PMU's block in a data frame."""
        phasor = "ff" if self.format & 2 else "Hh" if self.format & 1 else "hh"
        freq, analog = ("f" if self.format & bit else "h" for bit in (8, 4))
        return f">H{phasor * self.phasors}{freq * 2}{analog * self.analogs}{'H' * self.digitals}"

    def measure(self, freq: float = 0, stat: int = 0, word: int = 0) -> bytes:
        values = [
            stat,
            *[3, 4] * self.phasors,
            freq,
            0,
            *[5] * self.analogs,
            *[word] * self.digitals,
        ]
        return struct.pack(self.value_format(), *values)

    def noise(self, rng: random.Random) -> bytes:
        """Return a data block filled with random bytes."""
        return rng.randbytes(struct.calcsize(self.value_format()))


def frame(
    kind: int, body: bytes = b"", soc: int = SOC, fraction: int = 0, quality: int = 0
) -> bytes:
    header = struct.pack(
        ">BBHHII", 0xAA, kind, len(body) + 16, 9, soc, quality << 24 | fraction
    )
    return header + body + struct.pack(">H", crc_hqx(header + body, 0xFFFF))


def config_frame(
    *pmus: Pmu, time_base: int = 1_000_000, rate: int = 50, soc: int = SOC
) -> bytes:
    blocks = b"".join(pmu.announce() for pmu in pmus)
    return frame(
        CONFIG_2,
        struct.pack(">IH", time_base, len(pmus)) + blocks + struct.pack(">h", rate),
        soc,
    )


def data_frame(*blocks: bytes, **time_fields: int) -> bytes:
    return frame(DATA, b"".join(blocks), **time_fields)


def flip_bit(data: bytes, bit: int = 100) -> bytes:
    """Return ``data`` with one bit flipped to simulate corruption."""
    return (int.from_bytes(data) ^ 1 << bit).to_bytes(len(data))


def overlapping_frames(count: int) -> bytes:
    """Build intact 100-byte frames at a 60-byte stride, so each overlaps the previous one.

    Splitting yields either all even or all odd frames and never resynchronizes to the other set.
    """
    data = bytearray(60 * count + 40)
    for start in range(0, 60 * count, 60):
        data[start : start + 4] = b"\xaa\x11\x00\x64"
    for start in range(0, 60 * count, 60):
        data[start + 98 : start + 100] = struct.pack(
            ">H", crc_hqx(data[start : start + 98], 0xFFFF)
        )
    return bytes(data)


def split_into_chunks(
    data: bytes, sizes: Sequence[int], rng: random.Random, start_offset: int = 0
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, payload)`` chunks with lengths sampled from ``sizes``."""
    position = 0
    while position < len(data):
        size = rng.choice(sizes)
        yield start_offset + position, data[position : position + size]
        position += size
