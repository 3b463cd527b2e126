"""Connection handshake: stop data transmission, request the configuration, then start it again."""

import re
import struct
import time
from binascii import crc_hqx
from collections.abc import Callable

from phasorlake.functions.checksum import INITIAL
from phasorlake.functions.config import has_valid_body_length
from phasorlake.functions.header import MAX_FRAME_BYTES
from phasorlake.operators.commands import (
    COMMAND_PREFIX,
    SEND_CONFIG_2,
    START_DATA,
    STOP_DATA,
)

# Matches the sync byte followed by the Config-2 frame type (any version), and captures FRAMESIZE.
_CONFIG_RESPONSE_PATTERN = re.compile(rb"\xaa(?=[\x30-\x3f\xb0-\xbf](..))", re.DOTALL)


def build_command_frame(idcode: int, command: int) -> bytes:
    """Build a command frame with the current timestamp."""
    seconds, micros = divmod(time.time_ns() // 1000, 1_000_000)
    frame = COMMAND_PREFIX + struct.pack(">HIIH", idcode, seconds, micros, command)
    return frame + struct.pack(">H", crc_hqx(frame, INITIAL))


class Handshake:
    """Requests Config-2, retrying on a corrupt or malformed response or an ``answer_s`` timeout.

    If ``answer_s`` is None, it sends one request and starts transmission without waiting.
    """

    def __init__(self, send: Callable[[int], None], answer_s: float | None) -> None:
        self._send, self._answer_s = send, answer_s
        self._heard, self._asked_at = b"", 0.0
        self.requests, self.is_done = 0, False

    def open(self) -> None:
        """Send the initial handshake commands."""
        self._send(STOP_DATA)
        self._ask()
        if self._answer_s is None:
            self._start()

    def _ask(self) -> None:
        self._send(SEND_CONFIG_2)
        self.requests, self._asked_at = self.requests + 1, time.monotonic()

    def _start(self) -> None:
        self._send(START_DATA)
        self._heard, self.is_done = b"", True

    def hear(self, data: bytes) -> None:
        """Advance the handshake with the next bytes from the device. ``data`` may be empty."""
        if self.is_done:
            return
        buffer = self._heard + data
        has_invalid_response = False
        for match in _CONFIG_RESPONSE_PATTERN.finditer(buffer if data else b""):
            end = match.start() + int.from_bytes(match[1])
            if len(self._heard) < end <= len(buffer):
                frame = buffer[match.start() : end]
                if crc_hqx(frame, INITIAL) == 0 and has_valid_body_length(frame):
                    self._start()
                    return
                has_invalid_response = True
        self._heard = buffer[-MAX_FRAME_BYTES:]
        if has_invalid_response or time.monotonic() - self._asked_at >= self._answer_s:
            self._ask()
